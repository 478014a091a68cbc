"""Built-in license templates: generated short notices, and standard license texts and file headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The names that notices use for each license, keyed by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("the Zero-Clause BSD License",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": (
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL v2.1",
    ),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License, Version 2.0",
    ),
    "Unlicense": ("the Unlicense",),
}
NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# The grant clause of each license, or its recommended file header.
STANDARD_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written permission.",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def template_texts() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(license, text)`` pairs."""
    notices = [
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ]
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES
    ]
    return [*notices, *tags, *STANDARD_TEXTS.items()]


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    lines = explode(split(lit("\n".join(map("\t".join, template_texts()))), "\n"))
    fields = (
        spark.range(1, numPartitions=1)
        .select(lines.alias("line"))
        .select(split("line", "\t").alias("fields"))
    )
    return fields.selectExpr("fields[0] AS license", "fields[1] AS text")
