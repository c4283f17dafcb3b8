"""Schemas, constraint validation, loading and upserts for the staff and division tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steplens.jobs.upserts import upsert_latest
from steplens.operators.constraints import Field, split_valid, find_violations
from steplens.operators.events import union_batches
from steplens.sources.dataset import SCHEMAS
from steplens.sources.filesystem import Location
from steplens.sources.store import Store, Table

# The columns of the staff database, with their declared widths.
EMPLOYEE_FIELDS = (
    Field("employee_id", width=9, required=True),
    Field("employee_name", width=9),
    Field("division_id", width=7, required=True),
    Field("manager_id", width=9),
    Field("salary", "INT"),
)
DIVISION_FIELDS = (
    Field("division_id", width=7, required=True),
    Field("division_name", width=10, required=True),
    Field("division_region", width=7, required=True),
)

STAFF = Table(
    "staff",
    f"{SCHEMAS['employees']}, insert_no bigint, action string",
    key=("employee_id",),
)
REJECTED_INSERTS = Table(
    "rejected_inserts",
    f"insert_no bigint, {SCHEMAS['employees']}, reason string",
    key=("insert_no",),
)


@dataclass(frozen=True)
class TypedTable:
    """A Parquet table in the Spark catalog with an explicit schema. Rejected rows go to ``<location>_rejected``."""

    name: str
    location: str
    fields: Sequence[Field]

    @property
    def rejected_location(self) -> str:
        return f"{self.location}_rejected"

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist. Raises ``ValueError`` if it exists at a different location."""
        columns_ddl = ", ".join(field.ddl for field in self.fields)
        location = Location(spark, self.location).absolute()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :location",
            args={"name": self.name, "location": location},
        )
        metadata = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": self.name}
        ).collect()
        actual_location = {row.col_name: row.data_type for row in metadata}.get(
            "Location"
        )
        if actual_location != location:
            raise ValueError(
                f"Table {self.name} already exists, at {actual_location} instead of {location}"
            )

    def insert(self, df: DataFrame) -> None:
        """Append valid rows by column name, and quarantine invalid rows with their rejection reason.

        By default, Spark would fail the whole insert on one oversized value and would not enforce ``NOT NULL``.
        """
        valid_df, rejected_df = split_valid(df, self.fields)
        rejected_df.write.mode("append").parquet(self.rejected_location)
        valid_df.select(*df.sparkSession.table(self.name).columns).write.insertInto(
            self.name
        )


def load_tables(
    inserts_df: DataFrame, divisions_df: DataFrame, folder: str, prefix: str = ""
) -> tuple[TypedTable, ...]:
    """Create the ``employee`` and ``division`` tables under ``folder`` if missing, and insert the given rows.

    ``prefix`` is prepended to both table names and may specify a database, as in ``"hr."``.
    """
    employee_table = TypedTable(
        f"{prefix}employee", f"{folder}/employee", EMPLOYEE_FIELDS
    )
    division_table = TypedTable(
        f"{prefix}division", f"{folder}/division", DIVISION_FIELDS
    )
    for table, df in ((employee_table, inserts_df), (division_table, divisions_df)):
        table.create(df.sparkSession)
        table.insert(df)
    return employee_table, division_table


def find_constraint_violations(
    employees_df: DataFrame, divisions_df: DataFrame, inserts_df: DataFrame
) -> DataFrame:
    """Return all constraint violations in the existing and incoming data, by table and row."""
    violations_by_table = {
        "employees": find_violations(employees_df, EMPLOYEE_FIELDS, "employee_id"),
        "divisions": find_violations(divisions_df, DIVISION_FIELDS, "division_id"),
        "employee_inserts": find_violations(inserts_df, EMPLOYEE_FIELDS, "insert_no"),
    }
    return union_batches(
        *(
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in violations_by_table.items()
        )
    )


def init_staff_table(store: Store, employees_df: DataFrame) -> None:
    """Initialise the staff table that :func:`upsert_staff` maintains."""
    store.replace(
        STAFF,
        employees_df.selectExpr(
            "*", "CAST(NULL AS BIGINT) AS insert_no", "'kept' AS action"
        ),
    )


def upsert_staff(store: Store, inserts_df: DataFrame) -> None:
    """Upsert the latest record for each employee, and quarantine records that lack a required id.

    Column widths are not enforced here, because the existing staff data never conformed to them.
    """
    valid_df, rejected_df = split_valid(
        inserts_df, [replace(field, width=None) for field in EMPLOYEE_FIELDS]
    )
    store.upsert(REJECTED_INSERTS, rejected_df)
    upsert_latest(store, STAFF, valid_df, "insert_no")
