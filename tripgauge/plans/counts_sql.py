"""DuckDB reference queries for the jobs in :mod:`tripgauge.plans.counts`, used in tests to verify their output."""

from tripgauge.columns import BRAKES_3, BRAKES_10, EVENT_COUNTS

_CELL = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

_CELLS_BY_HEADER = ", ".join(
    f"nullif(nullif(cells[list_position(header, '{name}')], ''), 'NA') AS {name}"
    for name in ("trip_id", *EVENT_COUNTS)
)
_BAD_NUMBER = " OR ".join(
    f"NOT (regexp_full_match({name}, '{_NUMBER}') AND isfinite(try_cast({name} AS DOUBLE)))"
    for name in EVENT_COUNTS
)

_CHECKED_LINES = rf"""
WITH lines AS (
    SELECT file_id, received_at, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line_text
    FROM (SELECT DISTINCT file_id, received_at,
                 regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\r?\n') AS texts
          FROM accel_files)
), cut AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CELL}(?:,{_CELL})*') THEN
                  [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
                   FOR cell IN regexp_extract_all(line_text || ',', '({_CELL}),', 1)] END AS cells
    FROM lines
), bound AS (
    SELECT *, {_CELLS_BY_HEADER}
    FROM cut JOIN (SELECT file_id, cells AS header FROM cut WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND line_text <> ''
)
SELECT *, CASE WHEN list_has_all(header, ['trip_id', '{BRAKES_10}', '{BRAKES_3}']) IS NOT true THEN 'bad_header'
               WHEN len(cells) IS DISTINCT FROM len(header) THEN 'cell_count'
               WHEN trip_id IS NULL THEN 'no_trip_id'
               WHEN {_BAD_NUMBER} THEN 'bad_number' END AS reason
FROM bound
"""

DELIVERED_COUNTS = f"""
SELECT file_id, line_no, trip_id, {", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in EVENT_COUNTS)}
FROM ({_CHECKED_LINES})
WHERE reason IS NULL
"""

REJECTED_LINES = f"SELECT file_id, line_no, reason, line_text FROM ({_CHECKED_LINES}) WHERE reason IS NOT NULL"

MERGED_COUNTS = f"""
WITH latest AS (
    SELECT trip_id, {BRAKES_10}, {BRAKES_3}, file_id
    FROM ({DELIVERED_COUNTS}) JOIN (SELECT DISTINCT file_id, received_at FROM accel_files) USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT trip_id, {BRAKES_10}, {BRAKES_3}, NULL FROM accel ANTI JOIN latest USING (trip_id)
"""
