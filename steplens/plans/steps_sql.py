"""DuckDB SQL equivalents of the step queries."""

from steplens.plans.common_sql import (
    ALL_FIRST_TIMES,
    CHAIN,
    DURATIONS,
    FIRST_TIMES,
    SPANS,
    SUMMARY,
)

_RUN_STEP_GRID = f"""{ALL_FIRST_TIMES}, {DURATIONS},
grid AS (
    SELECT r.run_id, s.step_code, s.from_state || ' -> ' || s.to_state AS step, d.duration_ms
    FROM (SELECT DISTINCT run_id FROM state_events) r
    CROSS JOIN declared_steps s
    LEFT JOIN durations d ON d.step_code = s.step_code AND d.run_id IS NOT DISTINCT FROM r.run_id
)"""

_STEP_COLUMNS = ", ".join(
    f"max(duration_ms) FILTER (WHERE step_code = '{code}') AS {code.lower()}_ms"
    for code in "ABCDEFGHIJK"
)

_TIME_COLUMNS = ", ".join(
    f"max(ts_ms) FILTER (WHERE state_no = {state_no}) AS after_{code}_ms"
    for state_no, code in enumerate("abcdefghijk", 1)
)

_TOP_RUNS_TEMPLATE = f"""
WITH {ALL_FIRST_TIMES}, {DURATIONS}
SELECT step_code || '.' || step AS step, run_id, duration_ms,
       rank() OVER (PARTITION BY step_code ORDER BY duration_ms {{order}}) AS "rank"
FROM durations
QUALIFY "rank" <= 5
"""

SLOWEST_PER_STEP = _TOP_RUNS_TEMPLATE.format(order="DESC")

FASTEST_PER_STEP = _TOP_RUNS_TEMPLATE.format(order="ASC")

PIVOT_STATES = f"""
WITH {ALL_FIRST_TIMES}, {CHAIN}
SELECT run_id, max(ts_ms) FILTER (WHERE state_no = 0) AS start_ms, {_TIME_COLUMNS}
FROM firsts LEFT JOIN chain USING (state)
GROUP BY run_id
"""

STEP_STATS = f"""
WITH {ALL_FIRST_TIMES}, {DURATIONS}
SELECT step_code || '.' || from_state || ' -> ' || to_state AS step, count(duration_ms) AS runs, {SUMMARY},
       ceil(percentile10::DECIMAL(22, 2))::BIGINT AS ceil10,
       ceil(percentile50::DECIMAL(22, 2))::BIGINT AS ceil50,
       ceil(percentile90::DECIMAL(22, 2))::BIGINT AS ceil90
FROM declared_steps LEFT JOIN durations USING (step_code)
GROUP BY step_code, from_state, to_state
"""

STEP_DURATIONS_WIDE = (
    f"WITH {_RUN_STEP_GRID} SELECT run_id, {_STEP_COLUMNS} FROM grid GROUP BY run_id"
)

STEP_DURATIONS_LONG = f"WITH {_RUN_STEP_GRID} SELECT * FROM grid"

SPAN_REPORT_PREVIEW = f"""
WITH {ALL_FIRST_TIMES}, {SPANS}
SELECT row_number() OVER (ORDER BY processing_ms DESC, run_id NULLS LAST) AS place, run_id,
       strftime(epoch_ms(start_ms), '%Y-%m-%d %H:%M:%S') AS start_utc,
       strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS end_utc,
       processing_ms, processing_ms / 60000 AS processing_minutes,
       'ID:' || coalesce(run_id, 'null') || ', PROCESSING_TIME:' || processing_ms AS line
FROM spans
WHERE processing_ms IS NOT NULL
QUALIFY place <= 100
"""

STATE_PAIR_SPANS = f"""
WITH {FIRST_TIMES}, {CHAIN},
pairs AS (SELECT a.state AS from_state, b.state AS to_state FROM chain a JOIN chain b ON a.state_no < b.state_no),
durations AS (
    SELECT a.state AS from_state, b.state AS to_state, b.ts_ms - a.ts_ms AS duration_ms
    FROM firsts a JOIN firsts b USING (run_id)
)
SELECT from_state, to_state, count(duration_ms) AS runs, {SUMMARY}
FROM pairs LEFT JOIN durations USING (from_state, to_state)
GROUP BY from_state, to_state
"""

STEP_DURATION_HISTOGRAM = f"""
WITH {FIRST_TIMES}, {DURATIONS}
SELECT step_code,
       CASE WHEN duration_ms < 0 THEN -1 WHEN duration_ms = 0 THEN 0
            ELSE pow(2, floor(log2(duration_ms)))::BIGINT END AS bucket_ms,
       count(*) AS runs,
       sum(count(*)) OVER (PARTITION BY step_code ORDER BY bucket_ms) / sum(count(*)) OVER (PARTITION BY step_code)
           AS cumulative_share
FROM durations
GROUP BY step_code, bucket_ms
"""

STEP_PERCENT_RANKS = f"""
WITH {FIRST_TIMES}, {DURATIONS}
SELECT run_id, step_code, duration_ms,
       rank() OVER (PARTITION BY step_code ORDER BY duration_ms) AS fast_rank,
       rank() OVER (PARTITION BY step_code ORDER BY duration_ms DESC) AS slow_rank,
       percent_rank() OVER (PARTITION BY step_code ORDER BY duration_ms) AS faster_share
FROM durations
"""

STEP_OUTLIER_RUNS = f"""
WITH {FIRST_TIMES}, {DURATIONS},
limits AS (
    SELECT step_code, 4 * quantile_cont(duration_ms, 0.75) - 3 * quantile_cont(duration_ms, 0.25) AS limit_ms
    FROM durations
    GROUP BY step_code
)
SELECT run_id, step_code, duration_ms, limit_ms FROM durations JOIN limits USING (step_code)
WHERE duration_ms > limit_ms
"""

RUN_BOTTLENECKS = f"""
WITH {FIRST_TIMES}, {DURATIONS}
SELECT run_id, step_code, duration_ms, (sum(duration_ms) OVER (PARTITION BY run_id))::BIGINT AS total_ms,
       duration_ms / total_ms AS time_share
FROM durations
WHERE duration_ms > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY duration_ms DESC, step_code) = 1
"""

SLOW_TAIL_ATTRIBUTION = f"""
WITH {FIRST_TIMES}, {DURATIONS},
runs AS (
    SELECT run_id, (rank() OVER (ORDER BY sum(duration_ms)) - 1) * 10 >= 9 * count(*) OVER () AS slow
    FROM durations
    GROUP BY run_id
    HAVING count(*) = (SELECT count(*) FROM declared_steps)
),
means AS (
    SELECT step_code, count(*) FILTER (WHERE slow) AS slow_runs, avg(duration_ms) FILTER (WHERE slow) AS slow_mean_ms,
           avg(duration_ms) FILTER (WHERE NOT slow) AS other_mean_ms
    FROM durations JOIN runs USING (run_id)
    GROUP BY step_code
)
SELECT *, (slow_mean_ms - other_mean_ms) / sum(slow_mean_ms - other_mean_ms) OVER () AS excess_share
FROM means
WHERE slow_runs > 0
"""

STEP_CORRELATIONS = f"""
WITH {FIRST_TIMES}, {DURATIONS},
logs AS (SELECT run_id, step_code, ln(duration_ms) AS x FROM durations WHERE duration_ms > 0),
points AS (SELECT a.step_code AS step_a, b.step_code AS step_b, a.x, b.x AS y FROM logs a JOIN logs b USING (run_id)),
pairs AS (
    SELECT a.step_code AS step_a, b.step_code AS step_b
    FROM declared_steps a JOIN declared_steps b ON a.step_code < b.step_code
)
SELECT step_a, step_b, count(x) AS runs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN points USING (step_a, step_b)
GROUP BY step_a, step_b
"""

WEEKLY_STEP_REGRESSIONS = f"""
WITH {FIRST_TIMES}, {DURATIONS},
weeks AS (
    SELECT step_code, date_trunc('week', epoch_ms(from_ms))::DATE AS week_start, count(*) AS runs,
           quantile_cont(duration_ms, 0.5) AS median_ms
    FROM durations
    GROUP BY step_code, week_start
)
SELECT w.*, p.median_ms AS previous_median_ms,
       coalesce(p.median_ms > 0 AND w.median_ms > 1.25 * p.median_ms, false) AS regressed
FROM weeks w LEFT JOIN weeks p ON p.step_code = w.step_code AND p.week_start = w.week_start - 7
"""

ROLLING_STEP_PERCENTILES = f"""
WITH {FIRST_TIMES}, {DURATIONS},
dated AS (SELECT step_code, epoch_ms(from_ms)::DATE AS start_date, duration_ms FROM durations)
SELECT step_code, end_date, count(*) AS runs, quantile_cont(duration_ms, 0.5) AS percentile50,
       quantile_cont(duration_ms, 0.9) AS percentile90
FROM (SELECT DISTINCT step_code, start_date AS end_date FROM dated) JOIN dated USING (step_code)
WHERE start_date BETWEEN end_date - 6 AND end_date
GROUP BY step_code, end_date
"""

SLOW_STEP_INCIDENTS = f"""
WITH {FIRST_TIMES}, {DURATIONS},
positive AS (
    SELECT step_code, floor(from_ms / 3600000)::BIGINT * 3600000 AS hour_ms, duration_ms,
           quantile_cont(duration_ms, 0.5) OVER (PARTITION BY step_code) AS usual_ms
    FROM durations
    WHERE duration_ms > 0
),
slow AS (
    SELECT step_code, hour_ms, count(*) AS runs, quantile_cont(duration_ms, 0.5) AS median_ms,
           lag(hour_ms) OVER (PARTITION BY step_code ORDER BY hour_ms) IS DISTINCT FROM hour_ms - 3600000 AS opens
    FROM positive
    GROUP BY step_code, hour_ms, usual_ms
    HAVING runs >= 3 AND median_ms > 3 * usual_ms
),
grouped AS (
    SELECT *, max(if(opens, hour_ms, NULL)) OVER (PARTITION BY step_code ORDER BY hour_ms) AS start_ms FROM slow
)
SELECT step_code, start_ms, count(*) AS slow_hours, sum(runs)::BIGINT AS runs, max(median_ms) AS worst_median_ms
FROM grouped
GROUP BY step_code, start_ms
"""

PEAK_STEP_CONCURRENCY = f"""
WITH {FIRST_TIMES}, {DURATIONS},
changes AS (
    SELECT step_code, from_ms AS at_ms, 1 AS change FROM durations WHERE duration_ms > 0
    UNION ALL
    SELECT step_code, from_ms + duration_ms, -1 FROM durations WHERE duration_ms > 0
),
levels AS (SELECT *, (sum(change) OVER (PARTITION BY step_code ORDER BY at_ms))::BIGINT AS inside FROM changes)
SELECT step_code, epoch_ms(at_ms)::DATE AS start_date, count(*) AS entered, max(inside) AS peak_runs,
       first(at_ms ORDER BY inside DESC, at_ms) AS peak_ms
FROM levels
WHERE change = 1
GROUP BY step_code, start_date
"""

STEP_BASELINE_COMPARISON = f"""
WITH live AS (WITH {FIRST_TIMES}, {DURATIONS} SELECT step_code, duration_ms FROM durations),
base AS (
    WITH firsts AS (
        SELECT e.id AS run_id, e.state, arg_min(e.utctimestamp, (source_file, pos)) AS ts_ms
        FROM (SELECT source_file, unnest(stats) AS e, generate_subscripts(stats, 1) AS pos FROM run_docs)
        WHERE e.id IS NOT NULL AND e.utctimestamp IS NOT NULL
        GROUP BY ALL
    ), {DURATIONS}
    SELECT step_code, duration_ms FROM durations
),
ranked AS (
    SELECT *, rank() OVER up + (count(*) OVER (PARTITION BY step_code, duration_ms) - 1) / 2 AS mid_rank,
           sum(is_live) OVER up / sum(is_live) OVER step - sum(1 - is_live) OVER up / sum(1 - is_live) OVER step AS gap
    FROM (SELECT *, 0 AS is_live FROM base UNION ALL SELECT *, 1 FROM live)
    WINDOW step AS (PARTITION BY step_code), up AS (PARTITION BY step_code ORDER BY duration_ms)
)
SELECT step_code, count(*) FILTER (is_live = 0) AS base_runs, count(*) FILTER (is_live = 1) AS live_runs,
       quantile_cont(duration_ms, 0.5) FILTER (is_live = 0) AS base_median_ms,
       quantile_cont(duration_ms, 0.5) FILTER (is_live = 1) AS live_median_ms,
       max(abs(gap)) AS distance,
       (sum(mid_rank * is_live) - live_runs * (live_runs + 1) / 2) / base_runs / live_runs AS slower_share
FROM ranked
GROUP BY step_code
HAVING base_runs > 0 AND live_runs > 0
"""
