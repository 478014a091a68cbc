"""Synthetic pings, feed messages and CSV lines. All data quality issues are intentional."""

import random
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetgrain.schema import PING_FIELDS, UNLABELLED_FIELDS

NOON = 1704110400
HEADER = ",".join(field.header for field in PING_FIELDS)

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
_PING_ARROW_FIELDS = [
    (field.name, _ARROW_TYPES[field.type]) for field in UNLABELLED_FIELDS
]
SCHEMAS = {
    "train_pings": pa.schema(
        [("seq", pa.int64()), *_PING_ARROW_FIELDS, ("y", pa.float64())]
    ),
    "test_pings": pa.schema([("seq", pa.int64()), *_PING_ARROW_FIELDS]),
    "ping_feed": pa.schema(
        [
            ("seq", pa.int64()),
            ("received_at", pa.timestamp("us", "UTC")),
            ("dataset", pa.string()),
            *_PING_ARROW_FIELDS,
        ]
    ),
    "ping_csv_lines": pa.schema(
        [
            ("seq", pa.int64()),
            ("file_name", pa.string()),
            ("dataset", pa.string()),
            ("raw_line", pa.string()),
        ]
    ),
}

# Maps each CSV line to its expected status or rejection reason when parsed by column name under HEADER.
EDGE_CASE_LINES = {
    "7,100,1,110.5,30.25,90,12,3.5,0,0.5": "accepted",
    ' 7 ,"160", +2 ," 110.5 ",-3e-1,1.,.5,NA,NULL,NaN\r': "accepted",
    '7,220,"",,,,,,,"NA"': "accepted",
    "-9223372036854775808,-1,9223372036854775807,1E2,0,0,0,0,-2147483648,0": "accepted",
    "": "blank",
    "   \r": "blank",
    "7,100,1": "shape",
    "7,100,1,110.5,30.25,90,12,3.5,0,0.5,": "shape",
    '7,100,1,"110.5,30.25,90,12,3.5,0,0.5': "shape",
    "~?" * 20000: "shape",
    HEADER: "number",
    "7,100.0,1,110.5,30.25,90,12,3.5,0,0.5": "number",
    "7,9223372036854775808,1,110.5,30.25,90,12,3.5,0,0.5": "number",
    "7,100,1,110.5,30.25,90,12,3.5,2147483648,0.5": "number",
    "7,100,1,1e999,30.25,90,12,3.5,0,0.5": "number",
    "7,100,1,Infinity,30.25,90,12,3.5,0,0.5": "number",
    "7,100,1,nan,30.25,90,12,3.5,0,0.5": "number",
    "7,100,1,110.5d,30.25,90,12,3.5,0,0.5": "number",
    "7,100,1,110.5,30.25,90,12,3.5,0,0.5\r\r": "number",
    "7,\t100,1,110.5,30.25,90,12,3.5,0,0.5": "number",
    "７,100,1,110.5,30.25,90,12,3.5,0,0.5": "number",
    '7,100,1,"110,5",30.25,90,12,3.5,0,0.5': "number",
    ",100,x,110.5,30.25,90,12,3.5,0,0.5": "number",
    "NA,100,1,110.5,30.25,90,12,3.5,0,0.5": "key",
    ",,,,,,,,,": "key",
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the Parquet tables of a data directory. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_messages_df(spark, *event_times):
    """Build a DataFrame of feed messages for one driver, all received at noon."""
    pings = [
        {"driver_id": 1, "seq": ts, "epoch_s": ts, "longitude": 9.0, "latitude": 9.0}
        for ts in event_times
    ]
    return make_pings_df(spark, pings).selectExpr(
        "*", f"timestamp_seconds({NOON}) AS received_at"
    )


def make_pings_df(spark, pings: list[dict]):
    """Build a DataFrame of pings. ``dataset`` defaults to train and ``seq`` to the 1-based list position."""
    rows = [
        {"dataset": "train", "seq": seq, **ping} for seq, ping in enumerate(pings, 1)
    ]
    schema = SCHEMAS["train_pings"].insert(0, pa.field("dataset", pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Build the ``ping_csv_lines`` rows for a delivery, taking each file's dataset from its name prefix."""
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {
            "seq": 3 * seq,
            "file_name": name,
            "dataset": name.split("_")[0],
            "raw_line": line,
        }
        for seq, (name, line) in enumerate(lines)
    ]


def _generate_track(
    rng: random.Random, driver_id: int, num_pings: int, start_s: int
) -> list[dict]:
    epoch_s, trip_id, lon, lat, pings = (
        start_s,
        rng.choice([0, 1]),
        rng.choice([-0.03, 110.08]),
        30.08,
        [],
    )
    for _ in range(num_pings):
        epoch_s += rng.choice(
            [0, 0, 15, 15, 20, 30, 60, 60, 300, 1199, 1200, 1201, 40000, 900000]
        )
        trip_id += rng.random() < 0.1
        lon, lat = (
            round(coord + rng.choice([-0.004, 0, 0, 0.004]), 6) for coord in (lon, lat)
        )
        ping = {
            "driver_id": driver_id,
            "epoch_s": epoch_s,
            "trip_id": trip_id,
            "longitude": lon,
            "latitude": lat,
            "direction": rng.choice([-1.0, 0.0, 10.0, 180.0, 350.0]),
            "height": rng.choice([0.0, -0.0, -5.0, round(rng.uniform(0, 90), 1)]),
            "speed": rng.choice([0.0, -1.0, round(rng.uniform(0, 30), 2)]),
            "call_state": rng.choice([-1, 0, 0, 1, 2, 4]),
        }
        if rng.random() < 0.05:
            ping["longitude"], ping["latitude"] = rng.choice(
                [(0.0, 0.0), (181.0, 91.0), (None, None), (180.0, -90.0)]
            )
        for field in UNLABELLED_FIELDS:
            if rng.random() < 0.04:
                ping[field.name] = (
                    rng.choice([None, nan, inf, -inf])
                    if field.type == "double"
                    else None
                )
        pings.append(ping)
    return pings


def generate_edge_case_pings(rng: random.Random, start_s: int = NOON) -> list[dict]:
    """Generate shuffled, skewed pings. Driver 1 has a third of them, and most of driver 2's share a timestamp."""
    pings = _generate_track(rng, 1, 300, start_s) + _generate_track(rng, 2, 10, start_s)
    pings += [
        {**ping, "epoch_s": start_s} for ping in _generate_track(rng, 2, 120, start_s)
    ]
    for driver_id in (-4, 0, 2**40, *range(3, 25)):
        pings += _generate_track(rng, driver_id, rng.choice([1, 2, 20, 40]), start_s)
    pings += _generate_track(rng, 30, 12, -2000)
    for driver_id, name in enumerate(
        ("trip_id", "longitude", "height", "speed", "call_state", "epoch_s"), 31
    ):
        pings += [
            {**ping, name: None} for ping in _generate_track(rng, driver_id, 8, start_s)
        ]
    pings += rng.sample(pings, 40)
    rng.shuffle(pings)
    return [{**ping, "seq": 7 * index - 500} for index, ping in enumerate(pings)]


def _add_labels(rng: random.Random, pings: list[dict]) -> list[dict]:
    labels = {
        driver_id: [rng.choice([0.0, 0.0, round(rng.expovariate(1), 3)])]
        for driver_id in range(40)
    }
    labels |= {3: [None], 4: [0.0, 0.4], 5: [-0.05], 6: [4e-6]}
    return [
        {**ping, "y": rng.choice(labels.get(ping["driver_id"], [1.5]) * 9 + [nan])}
        for ping in pings
    ]


def generate_edge_case_feed(
    rng: random.Random, history: dict[str, list[dict]]
) -> list[dict]:
    """Generate on-time, early and late messages for new and resent pings in ``seq`` order, then append duplicates."""
    messages = []
    for dataset, existing_pings in history.items():
        new_pings = [
            ping
            for ping in generate_edge_case_pings(rng, NOON + 50 * 86400)
            if ping["driver_id"] in (None, 1, 2, 7, 8, 33)
        ]
        resent_pings = [
            {**ping, "speed": 44.0} for ping in rng.sample(existing_pings, 6)
        ]
        for ping in new_pings + _generate_track(rng, 900, 15, NOON + 50 * 86400):
            # Wrap event times into three calendar days to keep the number of stored partitions small.
            wrapped_epoch_s = ping["epoch_s"] and NOON + 50 * 86400 + (
                ping["epoch_s"] - NOON
            ) % (2 * 86400)
            messages.append({**ping, "dataset": dataset, "epoch_s": wrapped_epoch_s})
        messages += [{**ping, "dataset": dataset} for ping in resent_pings]
    rng.shuffle(messages)
    for seq, message in enumerate(messages):
        arrival_s = (message["epoch_s"] or NOON) + rng.choice(
            [-30, 2.5, 2.5, 9, 3600.9, 3601, 86400.9, 86401]
        )
        message.update(seq=seq - 40, received_at=datetime.fromtimestamp(arrival_s, UTC))
    return messages + rng.sample(messages, 30)


def _generate_edge_case_csv_files(rng: random.Random) -> dict[str, list[str]]:
    def to_csv_lines(pings, fields, quote=""):
        rows = [[field.header for field in fields]] + [
            [ping.get(field.name) for field in fields] for ping in pings
        ]
        return [
            ",".join(f"{quote}{'' if cell is None else cell}{quote}" for cell in row)
            for row in rows
        ]

    pings = generate_edge_case_pings(rng)
    note = '"ä, ""so"" ' + 'long, "" ' * 9000 + '"'
    return {
        "train_large": to_csv_lines(pings[:500], PING_FIELDS)
        + list(EDGE_CASE_LINES)
        + to_csv_lines(pings[500:600], PING_FIELDS),
        "train_reordered": to_csv_lines(pings[600:700], PING_FIELDS[::-1]),
        "train_no_height": to_csv_lines(
            pings[700:730], PING_FIELDS[:6] + PING_FIELDS[7:9]
        ),
        "train_lower_case": [
            line.lower() for line in to_csv_lines(pings[:5], PING_FIELDS)
        ],
        "train_only_header": [HEADER],
        "train_notes": [
            "TERMINALNO,NOTE,TIME,TIME,TRIP_ID",
            f"7,{note},100,x,1",
            f"7,{note[:-1]},100,x,1",
        ],
        "train_blank_header": ["", "7,100", "7"],
        "test_quoted": to_csv_lines(pings[:60], UNLABELLED_FIELDS, '"'),
        "test_marked": [
            "\N{BYTE ORDER MARK}TERMINALNO, TIME\r",
            "7,100\r",
            "\r",
            "8,100,5\r",
        ],
    }


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case pings, feed messages and CSV lines to a data directory."""
    rng = random.Random(7)
    history = {
        "train": _add_labels(rng, generate_edge_case_pings(rng)),
        "test": generate_edge_case_pings(rng),
    }
    lines = make_line_rows(_generate_edge_case_csv_files(rng))
    rng.shuffle(lines)
    feed = generate_edge_case_feed(rng, history)
    ping_tables = {f"{dataset}_pings": rows for dataset, rows in history.items()}
    return write_tables(data_dir, **ping_tables, ping_feed=feed, ping_csv_lines=lines)


def generate_learnable_pings(num_drivers: int, seed: int) -> list[dict]:
    """Generate clean pings in file order, with labels that increase with driver speed."""
    rng, pings = random.Random(seed), []
    for driver_id in range(num_drivers):
        mean_speed = rng.uniform(2, 30)
        y = round(max(0.0, (mean_speed - 16) / 8 + rng.gauss(0, 0.1)), 4)
        for step in range(rng.randint(4, 9)):
            position = {
                "longitude": 110 + rng.random(),
                "latitude": 30 + rng.random(),
                "height": rng.uniform(0, 50),
            }
            readings = {
                "direction": 0.0,
                "speed": mean_speed + rng.gauss(0, 0.5),
                "call_state": rng.choice([0, 0, 1]),
            }
            keys = {"driver_id": driver_id, "epoch_s": NOON + 60 * step, "trip_id": 1}
            pings.append({**keys, **position, **readings, "y": y})
    return [{**ping, "seq": seq} for seq, ping in enumerate(pings)]
