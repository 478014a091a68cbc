"""Extract the main text of web pages using a wrapper inferred for each host from all of its pages.

Pages with the same wrapper expression are combined map-side, so only a few small wrappers are shuffled and no
HTML. Each host's wrappers are then aligned in a three-level tree reduction, so no single task has to process a
skewed host, even one with a third of all pages, all different. Alignment order depends on hashes, not partitioning.
"""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod
from xxhash import xxh64_intdigest

from fleetgrain.llm.frames import empty_if_null, unique_column_name
from fleetgrain.llm.html_blocks import parse_blocks
from fleetgrain.llm.main_text import extract_article_text
from fleetgrain.llm.tasks import map_stream, with_computed_columns
from fleetgrain.llm.url_filter import extract_host
from fleetgrain.llm.wrappers import Wrapper
from fleetgrain.operators.joins import join_lookup

# Maximum number of wrappers left per host after each merge level.
_MERGE_LEVELS = (4096, 64, 1)
# A task flushes its buffered wrappers once their expressions exceed this many characters.
_MAX_BUFFERED_CHARS = 2**21
_SCHEMA = "host string, place bigint, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` per ``host`` from rows of ``url`` and ``html``. Pages without a host are skipped."""
    sources = pages.select(
        extract_host(empty_if_null("url")).alias("host"),
        empty_if_null("html").alias("html"),
    ).filter("host != ''")
    wrappers = map_stream(sources, _build_page_wrappers, _SCHEMA)
    for num_branches in _MERGE_LEVELS:
        branches = wrappers.select(
            "host", pmod("place", lit(num_branches)).alias("branch"), "place", "wrapper"
        )
        sorted_branches = branches.repartition("host", "branch").sortWithinPartitions(
            "host", "branch", "place"
        )
        wrappers = map_stream(sorted_branches, _merge_branches, _SCHEMA)
    return wrappers.drop("place")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace each page's ``html`` with its article ``text``. ``wrappers`` are inferred if not provided.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and comments are removed.
    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with
    newlines in document order.

    Null or empty HTML yields empty text, and pages are parsed in full regardless of length or depth. A page whose
    ``url`` is null, has no host, or has a host without a wrapper is processed on its own. Duplicate rows are
    preserved and each counts as a page; ties in region weight go to the first region. Other columns pass through,
    except an existing ``text``. Empty input yields an empty DataFrame.
    """
    host_col = unique_column_name(pages, "_host")
    wrapper_col = unique_column_name(pages, "_wrapper")
    wrappers = (
        (infer_wrappers(pages) if wrappers is None else wrappers)
        .select("host", "wrapper")
        .toDF(host_col, wrapper_col)
    )
    joined = join_lookup(
        pages.withColumn(host_col, extract_host(empty_if_null("url"))),
        wrappers,
        [host_col],
        "left",
    )
    inputs = {"html": empty_if_null("html"), "wrapper": col(wrapper_col)}
    return with_computed_columns(
        joined,
        inputs,
        _extract_text_batch,
        "text string",
        drop=["html", host_col, wrapper_col],
    )


def _build_page_wrappers(pages: Iterator[tuple]) -> Iterator[tuple]:
    buffer, buffered_chars = {}, 0
    for host, html in pages:
        wrapper = Wrapper.of(parse_blocks(html)).trimmed()
        expression = wrapper.expression()
        existing = buffer.setdefault(
            (host, xxh64_intdigest(expression.encode()) >> 1), wrapper
        )
        if existing is not wrapper:
            existing.generalise(wrapper)
        elif (buffered_chars := buffered_chars + len(expression)) > _MAX_BUFFERED_CHARS:
            yield from ((*key, _to_json(buffered)) for key, buffered in buffer.items())
            buffer, buffered_chars = {}, 0
    yield from ((*key, _to_json(buffered)) for key, buffered in buffer.items())


def _merge_branches(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, branch in groupby(rows, itemgetter(0, 1)):
        merged_by_hash = (
            _merged(_from_json(row[-1]) for row in group)
            for _, group in groupby(branch, itemgetter(2))
        )
        yield *key, _to_json(_merged(merged_by_hash))


def _merged(wrappers: Iterable[Wrapper]) -> Wrapper:
    return reduce(lambda acc, wrapper: acc.generalise(wrapper).trimmed(), wrappers)


def _extract_text_batch(batch: pa.RecordBatch) -> list:
    parse_wrapper = lru_cache(None)(_from_json)
    pages = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
    return [
        [
            extract_article_text(parse_blocks(html), wrapper and parse_wrapper(wrapper))
            for html, wrapper in pages
        ]
    ]


def _to_json(wrapper: Wrapper) -> str:
    return json.dumps(wrapper.to_lists(), separators=(",", ":"))


def _from_json(text: str) -> Wrapper:
    return Wrapper.from_lists(json.loads(text))
