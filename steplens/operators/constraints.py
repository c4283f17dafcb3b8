"""Validate ``NOT NULL`` and ``VARCHAR(n)`` column constraints per row instead of failing a whole load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column definition. With a ``width`` it is text of at most that many code points, ignoring trailing spaces."""

    name: str
    data_type: str = "STRING"
    width: int | None = None
    required: bool = False

    @property
    def ddl(self) -> str:
        data_type = self.data_type if self.width is None else f"VARCHAR({self.width})"
        return f"`{self.name}` {data_type}{' NOT NULL' if self.required else ''}"


def coerce_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast columns to their declared types, so that a number sent for a text column becomes a decimal string."""
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.data_type) for field in fields}
    )


def find_violations(df: DataFrame, fields: Sequence[Field], key: str) -> DataFrame:
    """Return ``row_key, column_name, rule, value_length`` for every constraint violation."""
    violations = F.inline(_violated_rules(fields))
    return coerce_types(df, fields).select(
        F.col(key).cast("string").alias("row_key"), violations
    )


def split_valid(df: DataFrame, fields: Sequence[Field]) -> tuple[DataFrame, DataFrame]:
    """Coerce types and split into valid and invalid rows, the latter with a ``reason`` listing their violations."""
    reasons = F.transform(
        _violated_rules(fields),
        lambda v: F.concat_ws(": ", v["column_name"], v["rule"]),
    )
    checked_df = coerce_types(df, fields).withColumn(
        "reason", F.array_join(reasons, ", ")
    )
    return checked_df.filter("reason = ''").drop("reason"), checked_df.filter(
        "reason != ''"
    )


def get_rejected_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the invalid rows exactly as submitted, with all their ``reasons`` as ``column:rule,column:rule``."""
    reasons = F.transform(
        _violated_rules(fields), lambda v: F.concat_ws(":", v["column_name"], v["rule"])
    )
    coerced_df = coerce_types(df.select("*", F.struct("*").alias("_submitted")), fields)
    return coerced_df.select(
        "_submitted.*", F.array_join(reasons, ",").alias("reasons")
    ).filter("reasons != ''")


def _violated_rules(fields: Sequence[Field]) -> Column:
    def build_check(condition: str, field: Field, rule: str, length: str) -> str:
        details = f"'{field.name}' AS column_name, '{rule}' AS rule, CAST({length} AS BIGINT) AS value_length"
        return f"if({condition}, struct({details}), NULL)"

    checks = []
    for field in fields:
        if field.required:
            checks.append(
                build_check(f"`{field.name}` IS NULL", field, "not_null", "NULL")
            )
        if field.width is not None:
            length = f"length(rtrim(`{field.name}`))"
            checks.append(
                build_check(f"{length} > {field.width}", field, "too_long", length)
            )
    if not checks:
        raise ValueError("None of the fields declares a rule")
    return F.expr(f"array_compact(array({', '.join(checks)}))")
