"""Single-pass DuckDB SQL for the expected final contents of the maintained tables."""

from steplens.plans.common_sql import (
    ALL_FIRST_TIMES,
    CHECKED_FILES,
    COMPLETE_DOCUMENTS,
    DURATIONS,
    SUMMARY,
)
from steplens.plans.steps_sql import PIVOT_STATES

INGEST_AUDIT = f"""
WITH {CHECKED_FILES}
SELECT source_file, if(reason IS NULL, 'accepted', 'rejected') AS status, reason FROM checked
"""

INGEST_EVENT_TABLE = f"""
WITH {CHECKED_FILES}
SELECT *, epoch_ms(ts_ms)::DATE AS event_date FROM accepted_events
"""

RESUMABLE_INGEST = f"""
WITH {CHECKED_FILES}
SELECT make_timestamp(epoch_us(modified_at))::DATE AS landed_date, count(*) AS files,
       count(*) - count(reason) AS accepted, count(reason) AS rejected, coalesce(sum(events), 0)::BIGINT AS events
FROM checked
LEFT JOIN (SELECT source_file, count(*) AS events FROM accepted_events GROUP BY source_file) USING (source_file)
GROUP BY landed_date
"""

LATEST_DOCUMENT_UPSERT = f"""
WITH {CHECKED_FILES}, {COMPLETE_DOCUMENTS},
versions AS (
    SELECT id, source_file, len(stats) AS events, stats[-1].utctimestamp AS last_ms, true AS stored FROM complete
    UNION ALL
    SELECT id, source_file, count(pos), arg_max(ts_ms, pos), false
    FROM accepted LEFT JOIN accepted_events USING (source_file)
    GROUP BY id, source_file
)
SELECT id, source_file, events, last_ms,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated' ELSE 'inserted' END
           AS "action"
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, stored DESC) = 1
"""

STATE_MATRIX_MERGE = PIVOT_STATES

DAILY_STEP_STATS_REFRESH = f"""
WITH {ALL_FIRST_TIMES}, {DURATIONS}
SELECT epoch_ms(from_ms)::DATE AS start_date, step_code, count(*) AS runs, {SUMMARY}
FROM durations
GROUP BY start_date, step_code
"""

EVENT_TABLE_RETENTION = """
SELECT DISTINCT seq, run_id, state, ts_ms, make_timestamp(epoch_us(received_at))::DATE AS received_date
FROM state_events
QUALIFY epoch_us(if(run_id IS NULL, received_at, max(received_at) OVER (PARTITION BY run_id)))
        >= epoch_us(max(received_at) OVER ()) - 336 * 3600000000
"""
