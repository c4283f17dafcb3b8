"""Queries over the staff database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from steplens.analysis import staff
from steplens.jobs.staff import (
    EMPLOYEE_FIELDS,
    STAFF,
    find_constraint_violations,
    load_tables,
    upsert_staff,
    init_staff_table,
)
from steplens.operators.constraints import get_rejected_rows
from steplens.plans.inputs import open_store, resolve_store_path
from steplens.sources.dataset import read_parquet, read_table


def _read_staff_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(
        spark, data_dir, "divisions"
    )


def third_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third-highest-paid employee with their division, region and manager."""
    return staff.nth_highest_paid(*_read_staff_tables(spark, data_dir), n=3)


def nth_salary_per_division(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each division's ``n``-th highest-paid employee (third by default) with their manager's name."""
    return staff.nth_highest_paid_per_division(
        *_read_staff_tables(spark, data_dir), n=n
    )


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with their division, region, manager and salary difference from that manager."""
    return staff.directory(*_read_staff_tables(spark, data_dir))


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by salary, returning both row number and dense rank."""
    return staff.pay_ranking(*_read_staff_tables(spark, data_dir))


def salary_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and salary statistics at the division, region and company levels."""
    return staff.pay_rollup(*_read_staff_tables(spark, data_dir))


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting line to its root, flagging unknown managers and cycles."""
    return staff.resolve_reporting_lines(read_table(spark, data_dir, "employees"))


def manager_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, payroll and maximum salary across each manager's direct and indirect reports."""
    return staff.manager_totals(read_table(spark, data_dir, "employees"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing or incoming values that violate their column's NOT NULL or length constraint."""
    return find_constraint_violations(
        *_read_staff_tables(spark, data_dir),
        read_table(spark, data_dir, "employee_inserts"),
    )


def rejected_employee_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows that fail schema validation, with their original values and all rejection reasons."""
    return get_rejected_rows(
        read_table(spark, data_dir, "employee_inserts"), EMPLOYEE_FIELDS
    )


def employee_table_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Insert incoming rows that satisfy the constraints into the typed employee table and return its contents."""
    inserts = read_table(spark, data_dir, "employee_inserts")
    divisions = read_table(spark, data_dir, "divisions")
    employee_table, division_table = load_tables(
        inserts,
        divisions,
        resolve_store_path(spark, path),
        prefix=f"load_{uuid.uuid4().hex}_",
    )
    # Drop the catalog entries created for this call. The tables are external, so their data files are retained.
    for table in (employee_table, division_table):
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table.name})
    return read_parquet(spark, employee_table.location, "employees")


def employee_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert incoming employee records into the staff table and return one row per employee."""
    with open_store(spark, path) as store:
        if not store.has(STAFF):
            init_staff_table(store, read_table(spark, data_dir, "employees"))
        upsert_staff(store, read_table(spark, data_dir, "employee_inserts"))
    return store.read(STAFF).drop("insert_no")
