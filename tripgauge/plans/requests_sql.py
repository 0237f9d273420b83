"""What the jobs in :mod:`tripgauge.plans.requests` return, in plain DuckDB SQL. The tests compare the two.

DuckDB's JSON reader lets trailing commas and NaN pass and takes the first of repeated fields, so those cases are
tested against Python's reader instead.
"""

from tripgauge.columns import TRIP_TABLE_COLUMNS, TRIP_TIMES
from tripgauge.plans.scoring_sql import add_rates_sql, add_predictions_sql

_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_INTEGER = "('BIGINT', 'UBIGINT')"
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _cast_field_sql(name: str) -> str:
    kind = f"json_type(record, '{name}')"
    text = f"(record ->> '{name}')"
    if name == "vehicle_id":
        return f"CASE WHEN {kind} IN {_INTEGER} THEN try_cast({text} AS BIGINT) END"
    if name == "trip_id":
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END"
    if name in TRIP_TIMES:
        return f"""make_timestamp(CASE
            WHEN {kind} IN {_NUMBER} THEN try_cast(try_cast({text} AS DECIMAL(24, 6)) * 1000000 AS BIGINT)
            WHEN regexp_full_match({text}, '{_ISO_TIME}') THEN epoch_us(try_cast({text} AS TIMESTAMP))
            WHEN regexp_full_match({text}, '{_ISO_TIME}{_ZONE}') THEN epoch_us(try_cast({text} AS TIMESTAMPTZ)) END)"""
    return f"CASE WHEN {kind} IN {_NUMBER} THEN try_cast({text} AS DOUBLE) END"


def _cast_records_sql(records: str) -> str:
    """Typed fields of each JSON ``record``, and whether any record of its request has a ``breach``."""
    fields = ", ".join(
        f"{_cast_field_sql(name)} AS {name}" for name in TRIP_TABLE_COLUMNS
    )
    lost = " OR ".join(
        f"({name} IS NULL AND json_type(record, '{name}') <> 'NULL')"
        for name in TRIP_TABLE_COLUMNS
    )
    return f"""
    SELECT * EXCLUDE (record), bool_or(coalesce({lost}, false)) OVER (PARTITION BY request_id) AS breach
    FROM (SELECT request_id, record_no, record, {fields} FROM ({records}))
    """


_PARSED_PAYLOADS = "SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM scoring_requests"

_RECORD_ARRAYS = f"""
SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN [body]
               WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
               THEN json_extract(body, '$[*]') END AS records
FROM ({_PARSED_PAYLOADS})
"""

_RECORDS = _cast_records_sql(
    f"SELECT *, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record FROM ({_RECORD_ARRAYS})"
)

REQUEST_RECORDS = f"SELECT * EXCLUDE (breach) FROM ({_RECORDS}) WHERE NOT breach"

REJECTED_REQUESTS = rf"""
SELECT request_id, received_at,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'no_payload'
            WHEN body IS NULL THEN 'malformed'
            WHEN records IS NULL THEN 'bad_shape'
            WHEN request_id IN (SELECT request_id FROM ({_RECORDS}) WHERE breach) THEN 'bad_field' END AS reason,
       payload
FROM ({_RECORD_ARRAYS})
WHERE reason IS NOT NULL
"""

_LENGTHS = ", ".join(
    f"CASE WHEN json_type(body, '{name}') = 'ARRAY' THEN json_array_length(body, '{name}')::INT "
    f"WHEN json_exists(body, '{name}') THEN -1 END"
    for name in TRIP_TABLE_COLUMNS
)
_ELEMENTS = ", ".join(
    f"'{name}', body -> '{name}' -> record_no" for name in TRIP_TABLE_COLUMNS
)
_TRANSPOSED = f"""
SELECT *, json_object({_ELEMENTS}) AS record
FROM (SELECT *, unnest(range(list_min(lengths)))::INT AS record_no
      FROM (SELECT *, [{_LENGTHS}] AS lengths FROM ({_PARSED_PAYLOADS}) WHERE json_type(body) = 'OBJECT')
      WHERE list_min(lengths) = list_max(lengths))
"""

COLUMN_REQUEST_RECORDS = f"SELECT * EXCLUDE (breach) FROM ({_cast_records_sql(_TRANSPOSED)}) WHERE NOT breach"

SCORED_RECORDS = add_predictions_sql(add_rates_sql(REQUEST_RECORDS))


def _aggregate_predictions_sql(scored_records: str) -> str:
    return f"""
    SELECT request_id, count(*)::INT AS n,
           string_agg(rtrim(rtrim(prediction::DECIMAL(30, 4)::VARCHAR, '0'), '.'), ',' ORDER BY record_no) AS numbers
    FROM ({scored_records})
    GROUP BY request_id
    """


COLUMN_REPLIES = f"""
SELECT request_id,
       list_min(lengths) = list_max(lengths) AND (list_max(lengths) = 0 OR n IS NOT NULL) AS accepted,
       CASE WHEN accepted THEN coalesce(n, 0) END AS n_records,
       CASE WHEN accepted THEN '[' || coalesce(numbers, '') || ']' END AS reply
FROM (SELECT request_id, [{_LENGTHS}] AS lengths FROM ({_PARSED_PAYLOADS}) WHERE json_type(body) = 'OBJECT')
LEFT JOIN ({_aggregate_predictions_sql(add_predictions_sql(add_rates_sql(COLUMN_REQUEST_RECORDS)))}) USING (request_id)
WHERE list_max(lengths) >= 0
"""

REPLIES = f"""
WITH answers AS ({_aggregate_predictions_sql(SCORED_RECORDS)})
SELECT request_id, reason IS NULL AS accepted, CASE WHEN accepted THEN coalesce(n, 0) END AS n_records,
       CASE WHEN accepted THEN '[' || coalesce(numbers, '') || ']' END AS reply
FROM (SELECT DISTINCT request_id FROM scoring_requests)
LEFT JOIN ({REJECTED_REQUESTS}) USING (request_id)
LEFT JOIN answers USING (request_id)
"""
