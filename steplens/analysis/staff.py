"""Salary and reporting hierarchy analysis. IDs are matched exactly, so case, spaces and leading zeros matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steplens.operators.hierarchy import resolve_roots, aggregate_descendants
from steplens.operators.joins import join_null_safe, lookup
from steplens.operators.quantiles import compute_distribution
from steplens.operators.ranking import get_nth_row, number_rows
from steplens.operators.running import preceding_sum, add_running_aggregates


def _salary_order() -> list[Column]:
    return [F.desc_nulls_last("salary"), F.asc("employee_id")]


def _division_lookup(divisions: DataFrame) -> DataFrame:
    return divisions.selectExpr(
        "division_id", "division_name AS division", "division_region AS region"
    )


def _manager_lookup(employees: DataFrame) -> DataFrame:
    return employees.selectExpr(
        "employee_id AS manager_id",
        "employee_name AS manager_name",
        "salary AS manager_salary",
    )


def with_division(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add ``division`` and ``region``, dropping employees without a matching division."""
    return lookup(
        employees,
        _division_lookup(divisions),
        ["division_id"],
        spread_by="employee_id",
        how="inner",
    )


def with_manager(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``manager_name`` and ``manager_salary``; both are null if the manager is unknown."""
    return lookup(
        df, _manager_lookup(employees), ["manager_id"], spread_by="employee_id"
    )


def directory(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return employees in known divisions with their region, manager and salary difference from that manager."""
    return with_manager(with_division(employees, divisions), employees).selectExpr(
        "employee_id",
        "employee_name AS name",
        "salary",
        "division",
        "region",
        "manager_id",
        "manager_name",
        "CAST(salary AS BIGINT) - manager_salary AS above_manager",
    )


def nth_highest_paid(
    employees: DataFrame, divisions: DataFrame, n: int = 3, *, strict: bool = False
) -> DataFrame:
    """Return the ``n``-th highest-paid employee across all known divisions.

    With fewer than ``n`` employees, return the last-ranked one, or no rows if ``strict`` is set.
    """
    nth_employee = get_nth_row(
        with_division(employees, divisions), _salary_order(), n, strict=strict
    )
    manager = _manager_lookup(employees).join(
        F.broadcast(nth_employee), "manager_id", "semi"
    )
    return nth_employee.join(F.broadcast(manager), "manager_id", "left").selectExpr(
        "employee_id",
        "employee_name AS name",
        "salary",
        "division",
        "region",
        "manager_id",
        "manager_name",
    )


def nth_highest_paid_per_division(
    employees: DataFrame, divisions: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n``-th highest-paid employee in each division with at least ``n`` non-null salaries.

    Spark keeps only each task's top ``n`` rows per division before the shuffle, which limits skew from large divisions.
    """
    row_number = F.row_number().over(
        Window.partitionBy("division_id").orderBy(*_salary_order())
    )
    nth_employees = (
        employees.filter("salary IS NOT NULL")
        .withColumn("place", row_number)
        .filter(F.col("place") == n)
    )
    return (
        nth_employees.join(_division_lookup(divisions), "division_id")
        .join(_manager_lookup(employees), "manager_id", "left")
        .withColumnRenamed("employee_name", "name")
        .select(
            "division_id",
            "division",
            "region",
            "employee_id",
            "name",
            "salary",
            "manager_name",
        )
    )


def pay_ranking(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Rank employees in known divisions by salary: ``place`` (row number), ``rank``, ``salary_level`` (dense rank)."""
    # Nulls sort last because the sentinel is greater than any 32-bit salary, negated or not.
    salaries = with_division(employees, divisions).selectExpr(
        "employee_id",
        "salary",
        f"coalesce(-CAST(salary AS BIGINT), {2**32}) AS pay_order",
    )
    numbered = number_rows(salaries, ["pay_order", "employee_id"], "place")
    salary_ranks = (
        numbered.groupBy("pay_order")
        .agg(F.expr("min(place) AS rank"))
        .withColumn("one", F.lit(1))
    )
    dense_ranks = add_running_aggregates(
        salary_ranks, [], "pay_order", {"higher": preceding_sum("one")}
    )
    return lookup(
        numbered, dense_ranks, ["pay_order"], spread_by="employee_id"
    ).selectExpr("employee_id", "salary", "place", "rank", "higher + 1 AS salary_level")


def pay_rollup(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Roll up headcount, payroll, and maximum and exact median salary by known division, region and company."""
    keys = ["grain", "region", "division_id"]
    grains = "stack(3, 'division', region, division_id, 'region', region, NULL, 'company', NULL, NULL)"
    salary_counts = (
        employees.groupBy("division_id", "salary")
        .agg(F.expr("count(*) AS people"))
        .join(_division_lookup(divisions), "division_id")
        .selectExpr(f"{grains} AS ({', '.join(keys)})", "salary", "people")
    )
    default_company_row = employees.sparkSession.sql(
        "SELECT 'company' AS grain, 0L AS people"
    )
    totals = (
        salary_counts.unionByName(default_company_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("sum(people) AS headcount"),
            F.expr("sum(salary * people) AS payroll"),
            F.expr("max(salary) AS top_salary"),
        )
    )
    medians = compute_distribution(salary_counts, keys, "salary", [50], weight="people")
    return join_null_safe(
        totals, medians.selectExpr(*keys, "percentile50 AS median_salary"), keys, "left"
    )


def resolve_reporting_lines(employees: DataFrame) -> DataFrame:
    """Resolve each employee's root manager and depth, flagging broken or cyclic reporting lines."""
    nodes = employees.selectExpr("employee_id AS id", "manager_id AS parent")
    return resolve_roots(nodes).withColumnRenamed("id", "employee_id")


def manager_totals(employees: DataFrame) -> DataFrame:
    """Return each manager's direct report count, and the headcount, payroll and top salary of all descendants."""
    nodes = employees.selectExpr(
        "employee_id AS id", "manager_id AS parent", "salary AS amount"
    )
    return aggregate_descendants(nodes).toDF(
        "employee_id", "direct_reports", "headcount", "payroll", "top_salary"
    )
