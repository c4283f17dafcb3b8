"""DuckDB batch queries for the expected contents of the live tables after all input is processed."""

from steplens.plans.common_sql import (
    CHECKED_FILES,
    DIRECTIONS,
    DURATIONS,
    EVENTS,
    FIRST_TIMES,
)
from steplens.plans.feed_sql import PAIRED_SPAN_TOTAL, TOTAL_ELAPSED

STREAM_FILE_INGEST = f"""
WITH {CHECKED_FILES}
SELECT source_file, if(reason IS NULL, 'accepted', 'rejected') AS status, if(reason IS NULL, id, NULL) AS doc_id,
       count(pos) AS events, max(ts_ms) AS latest_ms
FROM checked LEFT JOIN accepted_events USING (source_file)
GROUP BY source_file, reason, id
"""

STREAM_STATE_COUNTS = f"""
WITH {EVENTS}
SELECT floor(ts_ms / 300000)::BIGINT * 300000 AS period_ms, state, count(*) AS events, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE received_ms - ts_ms > 3600000) AS late_events
FROM ev
GROUP BY period_ms, state
"""

STREAM_RUN_STATUS = f"""
WITH {EVENTS}
SELECT run_id, last(state ORDER BY ts_ms, seq) AS state, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(*) AS events, bool_or(state = 'DOCUMENT_PROCESSED') AS processed
FROM ev
GROUP BY run_id
"""

STREAM_STEP_STATS = f"""
WITH {FIRST_TIMES}, {DURATIONS}
SELECT step_code, count(*) AS runs, min(duration_ms) AS "min", max(duration_ms) AS "max", avg(duration_ms) AS mean
FROM durations
GROUP BY step_code
"""

STREAM_SPAN_TOTALS = PAIRED_SPAN_TOTAL

STREAM_DEADLINE_ALERTS = f"""
WITH {EVENTS}
SELECT s.seq, s.run_id, s.ts_ms AS start_ms, s.ts_ms + 300000 AS deadline_ms
FROM (SELECT * FROM ev WHERE state = 'PRE_PROCESSING') s
ASOF LEFT JOIN (SELECT * FROM ev WHERE state = 'PIPELINE_FINISHED') e ON s.run_id = e.run_id AND s.ts_ms <= e.ts_ms
WHERE (e.ts_ms IS NULL OR e.ts_ms > deadline_ms) AND deadline_ms < (SELECT max(ts_ms) FROM ev)
"""

STREAM_TOP_RUNS = f"""
WITH totals AS ({TOTAL_ELAPSED}), {DIRECTIONS}
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY sign * elapsed_ms, run_id) AS place,
       run_id, elapsed_ms
FROM totals, directions
QUALIFY place <= 5
"""
