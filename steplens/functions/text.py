"""Formatting helpers for step labels and printed report lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from steplens.chain import STEP_SEPARATOR

# Report line templates. A null value prints as "null".
SPAN_LINE_TEMPLATE = "ID:%s, PROCESSING_TIME:%s"
ELAPSED_LINE_TEMPLATE = "ID: %s"
STEP_LINE_TEMPLATE = "%s : min %s, max %s, mean %s, p10 %s, p50 %s, p90 %s (ms)"


def step_label(from_state: Column | str, to_state: Column | str) -> Column:
    """Build a ``FROM -> TO`` step label."""
    return F.concat(from_state, F.lit(STEP_SEPARATOR), to_state)


def map_lookup(key_col: str, mapping: Mapping[str, str]) -> Column:
    """Look up a column's values in a small static mapping, such as step code to label."""
    return F.element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))),
        F.col(key_col),
    )


def format_report_line(template: str, *values: Column | str) -> Column:
    """Format ``values`` with ``template`` into a string column named ``line``."""
    return F.format_string(template, *values).alias("line")
