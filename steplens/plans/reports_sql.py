"""DuckDB SQL equivalents of the folder reports."""

from steplens.plans.common_sql import (
    CHECKED_FILES,
    DIRECTIONS,
    DISCOVERED_STEPS,
    DURATIONS,
    FILE_ELEMENTS,
    SPANS,
    SUMMARY,
)

_READABLE_EVENTS = f"""{FILE_ELEMENTS},
readable AS (SELECT * FROM elements WHERE source_file NOT IN (SELECT source_file FROM elements WHERE bad_time))"""

_FIRST_TIME = (
    "first(ts_ms ORDER BY source_file, pos) FILTER (WHERE ts_ms IS NOT NULL) AS ts_ms"
)

_FILE_FIRST_TIMES = f"""{_READABLE_EVENTS},
firsts AS (SELECT run_id, state, {_FIRST_TIME} FROM readable GROUP BY run_id, state)"""

STEP_RUNTIME_REPORT = f"""
WITH {_FILE_FIRST_TIMES}, {DURATIONS}
SELECT step_code || '.' || from_state || ' -> ' || to_state AS step, {SUMMARY}
FROM declared_steps LEFT JOIN durations USING (step_code)
GROUP BY step_code, from_state, to_state
"""

STEP_TOP_RUNS_REPORT = f"""
WITH {_FILE_FIRST_TIMES}, {DURATIONS}, {DIRECTIONS}
SELECT direction, step_code || '.' || step AS step, run_id, duration_ms,
       rank() OVER (PARTITION BY direction, step_code ORDER BY sign * duration_ms) AS "rank"
FROM durations, directions
QUALIFY "rank" <= 5
"""

PROCESSING_SPAN_REPORT = f"""
WITH {_FILE_FIRST_TIMES}, {SPANS}
SELECT *, processing_ms / 60000 AS processing_minutes FROM spans
"""

TOP_DURATIONS_OVERALL = f"""
WITH {_READABLE_EVENTS},
firsts AS (
    SELECT run_id, state, {_FIRST_TIME}
    FROM readable
    WHERE run_id IS NOT NULL AND ends_with(source_file, '.json')
    GROUP BY run_id, state
), {DURATIONS}, {DIRECTIONS},
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY direction ORDER BY sign * duration_ms, run_id, step) AS place
    FROM durations, directions
    QUALIFY place <= 5
)
SELECT direction, place, row_number() OVER (PARTITION BY direction ORDER BY step, place) AS line_no,
       run_id, step, duration_ms
FROM leaders
"""

DISCOVERED_STEP_REPORT = f"WITH {CHECKED_FILES}, {DISCOVERED_STEPS}"

TOP_RUNS_BY_SPAN = f"""
WITH {CHECKED_FILES}, {DIRECTIONS},
pairs AS (
    SELECT e.source_file, e.ts_ms - s.ts_ms AS span_ms
    FROM (SELECT * FROM accepted_events WHERE state = 'PIPELINE_FINISHED') e
    ASOF JOIN (SELECT * FROM accepted_events WHERE state = 'PRE_PROCESSING') s
        ON e.source_file = s.source_file AND e.pos > s.pos
),
totals AS (
    SELECT id AS run_id, coalesce(sum(span_ms), 0)::BIGINT AS processing_ms
    FROM (SELECT id, max(source_file) AS source_file FROM accepted GROUP BY id) LEFT JOIN pairs USING (source_file)
    GROUP BY id
)
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY sign * processing_ms, run_id) AS place,
       run_id, processing_ms, 'ID:' || run_id || ', PROCESSING_TIME:' || processing_ms AS line
FROM totals, directions
QUALIFY place <= 5
"""

TOP_RUNS_BY_ELAPSED = f"""
WITH {CHECKED_FILES}, {DIRECTIONS},
gaps AS (SELECT doc_id, ts_ms - lag(ts_ms) OVER (PARTITION BY source_file ORDER BY pos) AS gap FROM accepted_events),
totals AS (SELECT doc_id AS run_id, sum(gap)::BIGINT AS elapsed_ms FROM gaps WHERE gap IS NOT NULL GROUP BY doc_id)
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY sign * elapsed_ms, run_id) AS place,
       run_id, elapsed_ms, 'ID: ' || run_id AS line
FROM totals, directions
QUALIFY place <= 5
"""

WORKER_ERROR_REPORT = f"""
WITH {CHECKED_FILES},
worked AS (
    SELECT doc_id, state, ts_ms, (element -> '$.error.retry')::VARCHAR = 'true' AS retry,
           if(json_type(element, '$.worker') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), element ->> 'worker', NULL) AS worker,
           if(json_type(element, '$.error.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), element ->> '$.error.code', NULL)
               AS error_code
    FROM elements SEMI JOIN accepted USING (source_file)
)
SELECT worker, error_code, count(*) AS failures, count(DISTINCT doc_id) AS runs, count(*) FILTER (retry) AS retryable,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, worker_events, failures / worker_events AS failure_rate
FROM (SELECT *, count(*) OVER (PARTITION BY worker) AS worker_events FROM worked)
WHERE state = 'FAILED'
GROUP BY worker, error_code, worker_events
"""
