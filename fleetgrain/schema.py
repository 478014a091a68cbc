"""Names and types of the ping columns, shared by every reader and operator."""

from collections.abc import Iterable
from typing import NamedTuple


class PingField(NamedTuple):
    """A ping column definition: table column name, CSV header name and Spark type."""

    name: str
    header: str
    type: str


# Ping CSV columns in their default order. Only train files have the label, Y.
PING_FIELDS = (
    PingField("driver_id", "TERMINALNO", "bigint"),
    PingField("epoch_s", "TIME", "bigint"),
    PingField("trip_id", "TRIP_ID", "bigint"),
    PingField("longitude", "LONGITUDE", "double"),
    PingField("latitude", "LATITUDE", "double"),
    PingField("direction", "DIRECTION", "double"),
    PingField("height", "HEIGHT", "double"),
    PingField("speed", "SPEED", "double"),
    PingField("call_state", "CALLSTATE", "int"),
    PingField("y", "Y", "double"),
)
UNLABELLED_FIELDS = PING_FIELDS[:-1]

TRAIN = "train"
TEST = "test"
FIELDS_BY_DATASET = {TRAIN: PING_FIELDS, TEST: UNLABELLED_FIELDS}

# Driver IDs are only unique within a dataset, so drivers need a composite key.
DRIVER_KEY = ("dataset", "driver_id")
# File order (``seq``) breaks ties between pings with the same timestamp.
TIME_ORDER = ("epoch_s", "seq")
POSITION_COLUMNS = ("longitude", "latitude")
READING_COLUMNS = (
    "trip_id",
    "longitude",
    "latitude",
    "direction",
    "height",
    "speed",
    "call_state",
)

# A gap of at least this many seconds between two pings counts as a break, not driving time.
TRIP_GAP_S = 1200


def to_ddl(fields: Iterable[PingField]) -> str:
    """Format the fields as a DDL column list."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


FEED_SCHEMA = f"seq bigint, received_at timestamp_ltz, dataset string, {to_ddl(UNLABELLED_FIELDS)}"
LINES_SCHEMA = "seq bigint, file_name string, dataset string, raw_line string"
