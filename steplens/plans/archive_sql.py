"""DuckDB SQL equivalents of the archive queries."""

from steplens.plans.common_sql import (
    COMPLETE_DOCUMENTS,
    DISCOVERED_STEPS,
    FILE_ELEMENTS,
)

_FLAT_EVENTS = """
flat AS (
    SELECT source_file, pos - 1 AS pos, id AS doc_id, e.id AS run_id, e.state, e.utctimestamp AS ts_ms,
           e IS NOT NULL AS present
    FROM (SELECT source_file, id, unnest(stats) AS e, generate_subscripts(stats, 1) AS pos FROM run_docs)
)"""

FLATTEN_RUN_EVENTS = f"WITH {_FLAT_EVENTS} SELECT * EXCLUDE (present) FROM flat"

UNION_EVENT_BATCHES = f"""
WITH {_FLAT_EVENTS}
SELECT run_id, state, ts_ms, NULL::BIGINT AS seq, source_file, pos FROM flat
UNION ALL
SELECT run_id, state, ts_ms, seq, NULL, NULL FROM state_events
"""

RUN_TIME_TOTALS = f"""
WITH {_FLAT_EVENTS}, {COMPLETE_DOCUMENTS},
walked AS (
    SELECT source_file, state, ts_ms - lag(ts_ms) OVER w AS gap,
           ts_ms - last_value(CASE WHEN state = 'PRE_PROCESSING' THEN ts_ms END IGNORE NULLS) OVER w AS since_start
    FROM flat
    WINDOW w AS (PARTITION BY source_file ORDER BY pos)
),
files AS (
    SELECT id, source_file, sum(gap) AS elapsed,
           coalesce(sum(since_start) FILTER (WHERE state = 'PIPELINE_FINISHED'), 0) AS processing
    FROM complete LEFT JOIN walked USING (source_file)
    GROUP BY id, source_file
)
SELECT id AS run_id, count(*) AS documents, arg_max(processing, source_file)::BIGINT AS processing_ms,
       sum(elapsed)::BIGINT AS elapsed_ms
FROM files
GROUP BY id
"""

DISCOVERED_STEP_STATS = f"""
WITH {_FLAT_EVENTS}, {COMPLETE_DOCUMENTS},
accepted_events AS (SELECT * FROM flat SEMI JOIN complete USING (source_file)), {DISCOVERED_STEPS}
"""

RUN_VARIANTS = f"""
WITH {COMPLETE_DOCUMENTS}
SELECT array_to_string(list_transform(stats, lambda e: e.state), ' -> ') AS route, count(*) AS documents,
       count(*) / sum(count(*)) OVER () AS document_share,
       avg(stats[-1].utctimestamp - stats[1].utctimestamp) AS mean_elapsed_ms,
       rank() OVER (ORDER BY count(*) DESC) AS "rank"
FROM complete
WHERE len(stats) > 0
GROUP BY route
"""

DOCUMENT_ID_AUDIT = f"""
WITH {_FLAT_EVENTS},
marked AS (SELECT *, CASE WHEN run_id IS DISTINCT FROM doc_id THEN run_id END AS foreign_id FROM flat WHERE present)
SELECT source_file, doc_id, count(*) AS events, count(*) - count(run_id) AS anonymous_events,
       count(foreign_id) AS foreign_events, count(DISTINCT foreign_id) AS foreign_ids,
       arg_min(foreign_id, pos) FILTER (WHERE foreign_id IS NOT NULL) AS first_foreign_id
FROM marked
GROUP BY source_file, doc_id
HAVING anonymous_events + foreign_events > 0
"""

SUPERSEDED_DOCUMENTS = f"""
WITH {COMPLETE_DOCUMENTS},
histories AS (
    SELECT source_file, id, list_transform(stats, lambda e: e.utctimestamp || ':' || e.state) AS history,
           max(source_file) OVER (PARTITION BY id) AS current_file
    FROM complete
)
SELECT old.source_file, old.id, old.current_file,
       CASE WHEN old.history = new.history THEN 'copy'
            WHEN old.history = new.history[1:len(old.history)] THEN 'snapshot'
            WHEN new.history = old.history[1:len(new.history)] THEN 'longer'
            ELSE 'different' END AS relation
FROM histories old JOIN histories new ON new.source_file = old.current_file
WHERE old.source_file != old.current_file
"""

LINKED_RUN_GROUPS = f"""
WITH RECURSIVE {_FLAT_EVENTS},
mentions AS (
    SELECT source_file, run_id FROM flat WHERE run_id IS NOT NULL
    UNION
    SELECT source_file, id FROM run_docs WHERE id IS NOT NULL
),
links AS MATERIALIZED (SELECT DISTINCT a.run_id, b.run_id AS other FROM mentions a JOIN mentions b USING (source_file)),
reach(origin, run_id) AS (
    SELECT run_id, run_id FROM links GROUP BY run_id HAVING run_id = min(other)
    UNION
    SELECT origin, other FROM reach JOIN links USING (run_id) WHERE other > origin
)
SELECT run_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY run_id
"""

JSON_FIELD_PROFILE = f"""
WITH RECURSIVE {FILE_ELEMENTS},
fields(source_file, field_path, item) AS (
    SELECT source_file, child.key, child.value FROM objects, json_each(doc) child
    UNION ALL
    SELECT source_file, field_path || if(json_type(item) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM (SELECT * FROM fields WHERE json_type(item) IN ('ARRAY', 'OBJECT')), json_each(item) child
)
SELECT field_path,
       CASE coalesce(json_type(item), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer' WHEN 'NULL' THEN 'null' ELSE lower(json_type(item))
       END AS json_type,
       count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM fields
GROUP BY ALL
"""
