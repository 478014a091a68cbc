"""Reference SQL for the queries in :mod:`fleetgrain.plans.deliveries`."""

from collections.abc import Mapping

from fleetgrain.operators.features import FINAL
from fleetgrain.plans.common_sql import READINGS
from fleetgrain.plans.features_sql import columns, distinct_features_sql
from fleetgrain.schema import PING_FIELDS, PingField

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_SPLIT_LINES = r"""(
    SELECT *, row_number() OVER file AS line_no, first_value(fields) OVER file AS names
    FROM (SELECT *, regexp_replace(raw_line, '^\x{FEFF}|\r$', '', 'g') AS content,
              CASE WHEN len(string_split(content, '"')) % 2 = 1 THEN list_transform(
                  regexp_extract_all(content || ',', '((?:[^,"]|"[^"]*")*),', 1),
                  lambda field: trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')) END AS fields
          FROM ping_csv_lines)
    WINDOW file AS (PARTITION BY file_name ORDER BY seq))"""


def _validate_lines_sql(
    field_positions: Mapping[PingField, str], is_malformed: str
) -> str:
    """Build a subquery that adds each line's typed values and validation status (``verdict``)."""
    value_exprs, error_conditions = [], []
    for field, pos in field_positions.items():
        raw_value = f"fields[{pos}]"
        pattern = _DECIMAL if field.type == "double" else _INTEGER
        typed_value = f"try_cast({raw_value} AS {field.type})"
        is_valid = (
            f"regexp_full_match({raw_value}, '{pattern}') AND isfinite({typed_value})"
        )
        value_exprs.append(f"if({is_valid}, {typed_value}, NULL) AS {field.name}")
        error_conditions.append(
            f"({field.name} IS NULL AND {raw_value} NOT IN ('', 'NA', 'NULL', 'NaN'))"
        )
    return f"""(
        SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN trim(content, ' ') = '' THEN 'blank'
                       WHEN fields IS NULL OR {is_malformed} THEN 'shape' WHEN {" OR ".join(error_conditions)} THEN 'number'
                       WHEN driver_id IS NULL OR epoch_s IS NULL THEN 'key' ELSE 'accepted' END AS verdict
        FROM (SELECT *, {", ".join(value_exprs)} FROM {_SPLIT_LINES}))"""


_HEADER_POSITIONS = {
    field: f"list_position(names, '{field.header}')" for field in PING_FIELDS
}
_PARSED_BY_NAME = _validate_lines_sql(
    _HEADER_POSITIONS, "len(fields) IS DISTINCT FROM len(names)"
)
_PARSED_BY_POSITION = _validate_lines_sql(
    {field: str(pos) for pos, field in enumerate(PING_FIELDS, 1)},
    "len(fields) <> if(dataset = 'train', 10, 9)",
)
_TYPED_COLUMNS = f"seq, file_name, dataset, driver_id, epoch_s, {READINGS}, y"
_IS_REJECTED = "verdict IN ('shape', 'number', 'key')"

CSV_SCAN = f"SELECT {_TYPED_COLUMNS} FROM {_PARSED_BY_NAME} WHERE verdict = 'accepted'"
CSV_SCAN_POSITIONAL = (
    f"SELECT {_TYPED_COLUMNS} FROM {_PARSED_BY_POSITION} WHERE verdict = 'accepted'"
)
CSV_REJECTED_LINES = f"SELECT seq, file_name, line_no, verdict AS reason, raw_line FROM {_PARSED_BY_NAME} WHERE {_IS_REJECTED}"
CSV_TO_FEATURES = (
    f"SELECT {columns(FINAL)} FROM {distinct_features_sql(f'({CSV_SCAN})')}"
)

CSV_SCAN_COLUMNS = f"""
SELECT seq, dataset, driver_id, epoch_s, trip_id
FROM {_validate_lines_sql({field: _HEADER_POSITIONS[field] for field in PING_FIELDS[:3]}, "NOT list_contains(names, 'TRIP_ID')")}
WHERE verdict = 'accepted'"""

CSV_FILE_AUDIT = f"""
SELECT *
FROM (SELECT file_name, dataset, coalesce(array_to_string(list_filter(
          {[field.header for field in PING_FIELDS]},
          lambda name: list_position(names, name) IS NULL AND (name <> 'Y' OR dataset = 'train')
      ), ','), '') AS missing_columns
      FROM {_SPLIT_LINES} WHERE line_no = 1)
JOIN (SELECT file_name, count(*) - 1 AS data_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
          count(*) FILTER (verdict = 'accepted') AS accepted_lines, count(*) FILTER ({_IS_REJECTED}) AS rejected_lines,
          count(DISTINCT driver_id) FILTER (verdict = 'accepted') AS drivers,
          min(epoch_s) FILTER (verdict = 'accepted') AS first_s, max(epoch_s) FILTER (verdict = 'accepted') AS last_s
      FROM {_PARSED_BY_NAME} GROUP BY file_name) USING (file_name)"""
