"""DuckDB SQL equivalents of the event feed queries."""

from steplens.plans.common_sql import (
    ALL_FIRST_TIMES,
    CHAIN,
    EVENTS,
    FIRST_TIMES,
    SPAN_PAIRS,
    SPANS,
)

_GAPS = """
gaps AS (
    SELECT seq, run_id, lag(state) OVER w AS prev_state, state, ts_ms - lag(ts_ms) OVER w AS gap_ms
    FROM ev
    WINDOW w AS (PARTITION BY run_id ORDER BY seq)
    QUALIFY prev_state IS NOT NULL
)"""

FIRST_STATE_EVENTS = """
SELECT run_id, state, count(DISTINCT seq) AS visits,
       arg_min(ts_ms, seq) FILTER (WHERE ts_ms IS NOT NULL) AS first_ms, min(ts_ms) AS earliest_ms
FROM state_events
WHERE state IS NOT NULL
GROUP BY run_id, state
"""

EVENT_GAPS = f"WITH {EVENTS}, {_GAPS} SELECT * FROM gaps"

ASOF_SPAN_PAIRS = f"WITH {EVENTS}, {SPAN_PAIRS} SELECT * FROM span_pairs"

PAIRED_SPAN_TOTAL = f"""
WITH {EVENTS}, {SPAN_PAIRS}
SELECT run_id, count(span_ms) AS pairs, coalesce(sum(span_ms), 0)::BIGINT AS processing_ms
FROM (SELECT DISTINCT run_id FROM ev) LEFT JOIN span_pairs USING (run_id)
GROUP BY run_id
"""

TOTAL_ELAPSED = f"WITH {EVENTS}, {_GAPS} SELECT run_id, sum(gap_ms)::BIGINT AS elapsed_ms FROM gaps GROUP BY run_id"

SPAN_DURATION = f"WITH {ALL_FIRST_TIMES}, {SPANS} SELECT * FROM spans"

OCCURRENCE_DURATIONS = f"""
WITH {EVENTS},
visits AS (SELECT *, row_number() OVER (PARTITION BY run_id, state ORDER BY seq) AS occurrence FROM ev)
SELECT a.run_id, step_code, a.occurrence, b.ts_ms - a.ts_ms AS duration_ms
FROM declared_steps
JOIN visits a ON a.state = from_state
JOIN visits b ON b.state = to_state AND b.run_id = a.run_id AND b.occurrence = a.occurrence
"""

STATE_TIMESTAMP_LISTS = f"""
WITH {EVENTS}
SELECT run_id, state, count(*) AS visits, string_agg(ts_ms::VARCHAR, ',' ORDER BY seq) AS timestamps
FROM ev
GROUP BY run_id, state
"""

STATE_ORDER = """
SELECT row_number() OVER (ORDER BY min(seq)) AS state_no, state FROM state_events WHERE state IS NOT NULL GROUP BY state
"""

DISCOVER_STEPS = """
WITH states AS (
    SELECT row_number() OVER w AS step_no, state AS from_state, lead(state) OVER w AS to_state
    FROM state_events
    WHERE state IS NOT NULL
    GROUP BY state
    WINDOW w AS (ORDER BY min(seq))
)
SELECT step_no, from_state || ' -> ' || to_state AS step, from_state, to_state FROM states WHERE to_state IS NOT NULL
"""

RUN_COUNTS = f"""
WITH {ALL_FIRST_TIMES}, {SPANS}
SELECT count(*) AS runs, count(run_id) AS runs_with_id, count(processing_ms) AS runs_with_span FROM spans
"""

STATE_FUNNEL = f"""
WITH {EVENTS}, {CHAIN},
visits AS (
    SELECT state_no, row_number() OVER (PARTITION BY run_id ORDER BY state_no) = state_no + 1 AS unbroken,
           state_no = max(state_no) OVER (PARTITION BY run_id) AS is_last
    FROM (SELECT DISTINCT run_id, state_no FROM ev JOIN chain USING (state))
)
SELECT state_no, state, count(is_last) AS reached, count(*) FILTER (WHERE unbroken) AS reached_all,
       count(*) FILTER (WHERE is_last) AS furthest
FROM chain LEFT JOIN visits USING (state_no)
GROUP BY state_no, state
"""

TRANSITION_GRAPH = f"""
WITH {EVENTS}, {_GAPS}
SELECT prev_state AS from_state, state AS to_state, count(*) AS moves, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE gap_ms < 0) AS negative_gaps, quantile_cont(gap_ms, 0.5) AS median_gap_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_state) AS out_share, count(step_code) > 0 AS declared
FROM gaps LEFT JOIN declared_steps s ON s.from_state = prev_state AND s.to_state = state
GROUP BY prev_state, state
"""

CHAIN_CONFORMANCE = f"""
WITH {EVENTS}, {CHAIN},
walked AS (
    SELECT run_id, state_no, lag(state_no) OVER (PARTITION BY run_id, state_no IS NULL ORDER BY seq) AS previous
    FROM ev LEFT JOIN chain USING (state)
),
runs AS (
    SELECT run_id, (SELECT count(*) FROM chain) - count(DISTINCT state_no) AS missing_states,
           count(state_no) - count(DISTINCT state_no) AS repeat_visits, count(*) - count(state_no) AS foreign_events,
           count(*) FILTER (WHERE state_no < previous) AS backward_moves
    FROM walked
    GROUP BY run_id
)
SELECT *, greatest(missing_states, repeat_visits, foreign_events, backward_moves) = 0 AS conforms FROM runs
"""

RUN_ATTEMPTS = f"""
WITH {EVENTS},
marked AS (SELECT *, state IN ('NEW', 'RETRY_SCHEDULED') OR seq = min(seq) OVER (PARTITION BY run_id) AS opens FROM ev),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY run_id ORDER BY seq) AS attempt FROM marked),
attempts AS (
    SELECT run_id, attempt, count(*) AS events, arg_min(ts_ms, seq) AS start_ms, arg_max(ts_ms, seq) AS end_ms,
           arg_max(state, seq) AS last_state
    FROM numbered
    GROUP BY run_id, attempt
)
SELECT run_id, attempt, events, start_ms, end_ms - start_ms AS elapsed_ms, last_state,
       start_ms - lag(end_ms) OVER (PARTITION BY run_id ORDER BY attempt) AS wait_ms
FROM attempts
"""

EVENT_LOG_QUALITY = """
WITH distinct_events AS (
    SELECT seq, run_id, state, ts_ms, epoch_us(received_at) // 1000 AS received_ms, count(*) - 1 AS copies
    FROM state_events
    GROUP BY ALL
),
walked AS (SELECT *, max(ts_ms) OVER (PARTITION BY run_id ORDER BY seq) AS latest_ms FROM distinct_events)
SELECT epoch_ms(received_ms)::DATE AS received_date, count(*) AS events, sum(copies)::BIGINT AS copies,
       count(*) - count(run_id) AS null_run_ids, count(*) - count(state) AS null_states,
       count(*) - count(ts_ms) AS null_times, count(*) FILTER (WHERE received_ms - ts_ms > 3600000) AS late_events,
       count(run_id) FILTER (WHERE ts_ms < latest_ms) AS out_of_order
FROM walked
GROUP BY received_date
"""

STATE_OUTAGES = f"""
WITH {CHAIN}
SELECT state, lag(end_ms) OVER (PARTITION BY state ORDER BY end_ms) AS start_ms, end_ms, end_ms - start_ms AS silent_ms
FROM (SELECT state, epoch_us(received_at) // 1000 AS end_ms FROM state_events SEMI JOIN chain USING (state))
QUALIFY silent_ms > 1800000
"""

FAST_CLOCK_RUNS = f"""
WITH {EVENTS}
SELECT run_id, count(*) AS events, arg_min(state, seq) AS first_state, max(ts_ms - received_ms) AS ahead_ms
FROM ev
WHERE ts_ms - received_ms > 60000
GROUP BY run_id
"""

SPELLING_VARIANTS = """
WITH counts AS (
    SELECT 'run_id' AS column_name, run_id AS spelling, count(*) AS deliveries FROM state_events GROUP BY run_id
    UNION ALL
    SELECT 'state', state, count(*) FROM state_events GROUP BY state
)
SELECT *, first_value(spelling) OVER alike AS usual_spelling
FROM counts
WINDOW alike AS (PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' '))) ORDER BY deliveries DESC, spelling)
QUALIFY spelling != usual_spelling
"""

HOURLY_QUEUE_BACKLOG = f"""
WITH {FIRST_TIMES},
entries AS (SELECT run_id, ts_ms FROM firsts WHERE state = 'QUEUED_FOR_PROCESSING'),
changes AS (
    SELECT ts_ms, 1 AS change FROM entries
    UNION ALL
    SELECT greatest(e.ts_ms, f.ts_ms), -1 FROM entries e JOIN firsts f USING (run_id) WHERE state = 'PRE_PROCESSING'
)
SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) FILTER (WHERE change = 1) AS entered,
       count(*) FILTER (WHERE change = -1) AS picked_up, (sum(sum(change)) OVER (ORDER BY hour_ms))::BIGINT AS backlog
FROM changes
GROUP BY hour_ms
"""

COMPLETION_SURVIVAL = f"""
WITH {FIRST_TIMES}, {SPANS},
runs AS (
    SELECT floor((coalesce(end_ms, (SELECT max(ts_ms) FROM ev)) - start_ms) / 1000)::BIGINT AS age_s, end_ms FROM spans
),
ages AS (
    SELECT age_s, (sum(count(*)) OVER (ORDER BY age_s DESC))::BIGINT AS at_risk, count(end_ms) AS finished,
           count(*) - count(end_ms) AS censored
    FROM runs
    WHERE age_s >= 0
    GROUP BY age_s
)
SELECT *, product(1 - finished / at_risk) OVER (ORDER BY age_s) AS unfinished_share FROM ages
"""

STALLED_RUNS = f"""
WITH {EVENTS},
latest AS (
    SELECT run_id, state, ts_ms AS last_ms, max(received_ms) OVER () - ts_ms AS idle_ms
    FROM ev
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts_ms DESC, seq DESC) = 1
)
SELECT * FROM latest WHERE state NOT IN ('DOCUMENT_PROCESSED', 'FAILED', 'CANCELLED') AND idle_ms > 3600000
"""

STATE_OUTAGES_BY_LOAD = f"""
WITH {EVENTS}, {CHAIN},
used AS (SELECT *, floor(ts_ms / 3600000)::BIGINT AS hour FROM ev SEMI JOIN chain USING (state)),
dates AS (SELECT DISTINCT floor(hour / 24)::BIGINT * 24 AS midnight FROM used),
counts AS (
    SELECT state, hour, count(seq) AS events
    FROM (SELECT unnest(range(midnight, midnight + 24)) AS hour FROM dates)
    CROSS JOIN chain
    LEFT JOIN used USING (state, hour)
    GROUP BY state, hour
),
loads AS (SELECT state, (hour % 168 + 168) % 168 AS slot, quantile_cont(events, 0.5) AS usual FROM counts GROUP BY ALL),
silences AS (
    SELECT state, ts_ms AS start_ms, lead(ts_ms) OVER w IS NULL AS ongoing,
           coalesce(lead(ts_ms) OVER w, (SELECT max(received_ms) FROM used)) AS end_ms
    FROM (SELECT DISTINCT state, ts_ms FROM used)
    WINDOW w AS (PARTITION BY state ORDER BY ts_ms)
),
spanned AS (
    SELECT *, unnest(generate_series(floor(start_ms / 3600000)::BIGINT, floor(end_ms / 3600000)::BIGINT)) AS hour
    FROM silences
    WHERE start_ms < end_ms
)
SELECT state, start_ms, end_ms,
       sum(usual * (least(end_ms, (hour + 1) * 3600000) - greatest(start_ms, hour * 3600000))) / 3600000
           AS expected_events,
       ongoing
FROM (SELECT *, (hour % 168 + 168) % 168 AS slot FROM spanned) JOIN loads USING (state, slot)
GROUP BY state, start_ms, end_ms, ongoing
HAVING expected_events >= 20
"""
