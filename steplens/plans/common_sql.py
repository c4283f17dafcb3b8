"""Common table expressions (CTEs) and select lists shared by the DuckDB queries."""

EVENTS = """
ev AS (
    SELECT DISTINCT seq, run_id, state, ts_ms, epoch_us(received_at) // 1000 AS received_ms
    FROM state_events
    WHERE run_id IS NOT NULL AND state IS NOT NULL AND ts_ms IS NOT NULL
)"""

FIRST_TIMES = f"""{EVENTS},
firsts AS (SELECT run_id, state, arg_min(ts_ms, seq) AS ts_ms FROM ev GROUP BY run_id, state)"""

ALL_FIRST_TIMES = """
firsts AS (
    SELECT run_id, state, arg_min(ts_ms, seq) FILTER (WHERE ts_ms IS NOT NULL) AS ts_ms
    FROM state_events
    GROUP BY run_id, state
)"""

DURATIONS = """
durations AS (
    SELECT a.run_id, s.step_code, s.from_state || ' -> ' || s.to_state AS step,
           a.ts_ms AS from_ms, b.ts_ms - a.ts_ms AS duration_ms
    FROM declared_steps s
    JOIN firsts a ON a.state = s.from_state
    JOIN firsts b ON b.state = s.to_state AND b.run_id IS NOT DISTINCT FROM a.run_id
    WHERE a.ts_ms IS NOT NULL AND b.ts_ms IS NOT NULL
)"""

SPANS = """
spans AS (
    SELECT run_id,
           max(ts_ms) FILTER (WHERE state = 'PRE_PROCESSING') AS start_ms,
           max(ts_ms) FILTER (WHERE state = 'PIPELINE_FINISHED') AS end_ms,
           end_ms - start_ms AS processing_ms
    FROM firsts
    GROUP BY run_id
)"""

SPAN_PAIRS = """
span_pairs AS (
    SELECT e.seq, e.run_id, s.ts_ms AS start_ms, e.ts_ms AS end_ms, e.ts_ms - s.ts_ms AS span_ms
    FROM (SELECT * FROM ev WHERE state = 'PIPELINE_FINISHED') e
    ASOF JOIN (SELECT * FROM ev WHERE state = 'PRE_PROCESSING') s ON e.run_id = s.run_id AND e.seq > s.seq
)"""

CHAIN = """
chain AS (
    SELECT 0::BIGINT AS state_no, arg_min(from_state, step_code) AS state FROM declared_steps
    UNION ALL
    SELECT row_number() OVER (ORDER BY step_code), to_state FROM declared_steps
)"""

DIRECTIONS = "directions(direction, sign) AS (VALUES ('slowest', -1), ('fastest', 1))"

COMPLETE_DOCUMENTS = """
complete AS (
    SELECT * FROM run_docs
    WHERE id IS NOT NULL AND len(list_filter(stats, lambda e: e.state IS NULL OR e.utctimestamp IS NULL)) = 0
)"""

FILE_ELEMENTS = """
objects AS (
    SELECT file_name AS source_file, modified_at, content,
           CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content::JSON END END AS doc
    FROM run_files
    WHERE left(file_name, 1) NOT IN ('_', '.')
),
elements AS (
    SELECT source_file, pos - 1 AS pos, doc_id, element ->> 'id' AS run_id, element ->> 'state' AS state,
           json_type(element) NOT IN ('OBJECT', 'NULL') AS stray,
           coalesce(json_type(element, '$.utcTimeStamp'), 'NULL') AS time_type,
           if(time_type IN ('BIGINT', 'UBIGINT'), try_cast(element ->> 'utcTimeStamp' AS BIGINT), NULL) AS ts_ms,
           time_type != 'NULL' AND ts_ms IS NULL AS bad_time, element
    FROM (
        SELECT source_file, doc_id, unnest(items) AS element, generate_subscripts(items, 1) AS pos
        FROM (SELECT source_file, doc ->> 'id' AS doc_id, json_extract(doc, '$.stats[*]') AS items FROM objects)
    )
)"""

CHECKED_FILES = f"""{FILE_ELEMENTS},
checked AS (
    SELECT source_file, modified_at,
           CASE WHEN content = '' THEN 'empty file'
                WHEN doc IS NULL OR json_type(doc, '$.stats') NOT IN ('ARRAY', 'NULL')
                     OR source_file IN (SELECT source_file FROM elements WHERE stray OR bad_time) THEN 'malformed'
                WHEN (doc ->> 'id') IS NULL OR json_type(doc, '$.stats') IS DISTINCT FROM 'ARRAY'
                     OR source_file IN (SELECT source_file FROM elements WHERE state IS NULL OR ts_ms IS NULL)
                     THEN 'missing field'
           END AS reason,
           doc ->> 'id' AS id
    FROM objects
    WHERE ends_with(source_file, '.json')
),
accepted AS (SELECT source_file, id FROM checked WHERE reason IS NULL),
accepted_events AS (
    SELECT source_file, pos, doc_id, run_id, state, ts_ms FROM elements SEMI JOIN accepted USING (source_file)
)"""

SUMMARY = """
    min(duration_ms) AS "min", max(duration_ms) AS "max", avg(duration_ms) AS mean,
    quantile_cont(duration_ms, 0.1) AS percentile10,
    quantile_cont(duration_ms, 0.5) AS percentile50,
    quantile_cont(duration_ms, 0.9) AS percentile90"""

# Includes the final SELECT. Must follow a WITH clause that defines the accepted_events CTE.
DISCOVERED_STEPS = f"""
visits AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, state ORDER BY pos) AS visit,
           row_number() OVER (ORDER BY source_file, pos) AS seen
    FROM accepted_events
),
steps AS (
    SELECT row_number() OVER w AS step_no, state AS from_state, lead(state) OVER w AS to_state
    FROM visits
    GROUP BY state
    WINDOW w AS (ORDER BY min(seen))
),
durations AS (
    SELECT step_no, b.ts_ms - a.ts_ms AS duration_ms
    FROM steps
    JOIN visits a ON a.state = from_state
    JOIN visits b ON b.state = to_state AND b.source_file = a.source_file AND b.visit = a.visit
)
SELECT step_no, from_state || ' -> ' || to_state AS step, count(duration_ms) AS durations, {SUMMARY}
FROM steps LEFT JOIN durations USING (step_no)
WHERE to_state IS NOT NULL
GROUP BY step_no, from_state, to_state
"""
