"""DuckDB SQL equivalents of the staff queries."""

_EMPLOYEE_DETAILS = """
listed AS (
    SELECT e.employee_id, e.employee_name AS name, e.salary, d.division_name AS division, d.division_region AS region,
           e.manager_id, m.employee_name AS manager_name, e.salary::BIGINT - m.salary AS above_manager, e.division_id
    FROM employees e
    JOIN divisions d ON d.division_id = e.division_id
    LEFT JOIN employees m ON m.employee_id = e.manager_id
)"""

_INSERTS = """
inserts AS (
    SELECT insert_no, employee_id::VARCHAR AS employee_id, employee_name, division_id,
           manager_id::VARCHAR AS manager_id, salary
    FROM employee_inserts
)"""

THIRD_HIGHEST_SALARY = f"""
WITH {_EMPLOYEE_DETAILS}
SELECT * EXCLUDE (above_manager, division_id) FROM listed
QUALIFY row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id) = least(3, count(*) OVER ())
"""

NTH_SALARY_PER_DIVISION = f"""
WITH {_EMPLOYEE_DETAILS}
SELECT division_id, division, region, employee_id, name, salary, manager_name
FROM listed
WHERE salary IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY division_id ORDER BY salary DESC, employee_id) = 3
"""

EMPLOYEE_DIRECTORY = (
    f"WITH {_EMPLOYEE_DETAILS} SELECT * EXCLUDE (division_id) FROM listed"
)

SALARY_RANKING = f"""
WITH {_EMPLOYEE_DETAILS}
SELECT employee_id, salary, row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id) AS place,
       rank() OVER (ORDER BY salary DESC NULLS LAST) AS "rank",
       dense_rank() OVER (ORDER BY salary DESC NULLS LAST) AS salary_level
FROM listed
"""

SALARY_STATS_ROLLUP = f"""
WITH {_EMPLOYEE_DETAILS}
SELECT CASE grouping(region, division_id) WHEN 0 THEN 'division' WHEN 1 THEN 'region' ELSE 'company' END AS grain,
       region, division_id, count(*) AS headcount, sum(salary)::BIGINT AS payroll, max(salary) AS top_salary,
       quantile_cont(salary::DOUBLE, 0.5) AS median_salary
FROM listed
GROUP BY ROLLUP (region, division_id)
"""

MANAGEMENT_CHAINS = """
WITH RECURSIVE lines(employee_id, status, top_id, depth) AS (
    SELECT employee_id, if(manager_id IS NULL, 'top', 'broken'), employee_id, 0::BIGINT
    FROM employees e
    WHERE NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
    UNION ALL
    SELECT e.employee_id, status, top_id, depth + 1 FROM lines JOIN employees e ON e.manager_id = lines.employee_id
)
SELECT employee_id, coalesce(status, 'loop') AS status, top_id, depth FROM employees LEFT JOIN lines USING (employee_id)
"""

MANAGER_PAYROLL_ROLLUP = """
WITH RECURSIVE above(person, boss) AS (
    SELECT employee_id, manager_id FROM employees
    UNION
    SELECT person, manager_id FROM above JOIN employees ON employee_id = boss
)
SELECT boss AS employee_id, count(*) FILTER (WHERE e.manager_id = boss) AS direct_reports, count(*) AS headcount,
       sum(e.salary)::BIGINT AS payroll, max(e.salary) AS top_salary
FROM above JOIN employees e ON e.employee_id = person
WHERE person != boss AND boss IN (SELECT employee_id FROM employees)
GROUP BY boss
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {_INSERTS},
people AS (
    SELECT 'employees' AS table_name, employee_id AS row_key, * FROM employees
    UNION ALL BY NAME
    SELECT 'employee_inserts' AS table_name, insert_no::VARCHAR AS row_key, * EXCLUDE (insert_no) FROM inserts
),
cells AS (
    SELECT table_name, row_key, unnest(['employee_id', 'employee_name', 'division_id', 'manager_id']) AS column_name,
           unnest([employee_id, employee_name, division_id, manager_id]) AS cell, unnest([9, 9, 7, 9]) AS width,
           unnest([true, false, true, false]) AS required
    FROM people
    UNION ALL
    SELECT 'divisions', division_id, unnest(['division_id', 'division_name', 'division_region']),
           unnest([division_id, division_name, division_region]), unnest([7, 10, 7]), true
    FROM divisions
)
SELECT table_name, row_key, column_name, if(cell IS NULL, 'not_null', 'too_long') AS "rule",
       length(rtrim(cell, ' ')) AS value_length
FROM cells
WHERE (required AND cell IS NULL) OR value_length > width
"""

EMPLOYEE_TABLE_LOAD = f"""
WITH {_INSERTS}
SELECT employee_id, left(employee_name, 9) AS employee_name, left(division_id, 7) AS division_id, manager_id, salary
FROM inserts i
WHERE length(employee_id) <= 9 AND length(rtrim(i.division_id, ' ')) <= 7
  AND coalesce(length(rtrim(i.employee_name, ' ')), 0) <= 9 AND coalesce(length(manager_id), 0) <= 9
"""

EMPLOYEE_UPSERT = f"""
WITH {_INSERTS},
winners AS (
    SELECT * EXCLUDE (insert_no) FROM inserts
    WHERE employee_id IS NOT NULL AND division_id IS NOT NULL
    QUALIFY insert_no = max(insert_no) OVER (PARTITION BY employee_id)
)
SELECT *, if(employee_id IN (SELECT employee_id FROM employees), 'updated', 'inserted') AS "action" FROM winners
UNION ALL
SELECT *, 'kept' FROM employees ANTI JOIN winners USING (employee_id)
"""

REJECTED_EMPLOYEE_INSERTS = """
SELECT *, concat_ws(',',
    if(employee_id IS NULL, 'employee_id:not_null', NULL),
    if(length(employee_id::VARCHAR) > 9, 'employee_id:too_long', NULL),
    if(length(rtrim(employee_name, ' ')) > 9, 'employee_name:too_long', NULL),
    if(division_id IS NULL, 'division_id:not_null', NULL),
    if(length(rtrim(division_id, ' ')) > 7, 'division_id:too_long', NULL),
    if(length(manager_id::VARCHAR) > 9, 'manager_id:too_long', NULL)
) AS reasons
FROM employee_inserts
WHERE reasons != ''
"""
