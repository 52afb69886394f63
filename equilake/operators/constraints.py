"""Checks that report foreign key, primary key and column length violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each non-null child ``key`` missing from ``parent``, with its ``row_count``."""
    return (
        child.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .join(parent, key, "left_anti")
        .selectExpr(
            f"'{key}' AS column_name", f"{key} AS missing_id", "count AS row_count"
        )
    )


def key_violations(df: DataFrame, key: Sequence[str], arrival_col: str) -> DataFrame:
    """Return keys that contain a null field or are duplicated.

    ``delivery_count`` counts distinct ``arrival_col`` values, so 1 means a plain redelivery.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    violation_expr = f"CASE WHEN {has_null} THEN 'null_key' WHEN row_count > 1 THEN 'repeated_key' END"
    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(arrival_col).alias("delivery_count"),
        )
        .selectExpr(*key, f"{violation_expr} AS problem", "row_count", "delivery_count")
        .filter("problem IS NOT NULL")
    )


def width_violations(
    df: DataFrame, key: Sequence[str], widths: Mapping[str, int]
) -> DataFrame:
    """Return string values that exceed their column's width, measured in Unicode code points."""
    exceeds_width = " OR ".join(
        f"length({name}) > {width}" for name, width in widths.items()
    )
    stack_args = ", ".join(
        f"'{name}', length({name}), {widths[name]}, {name}" for name in widths
    )
    stack_expr = f"stack({len(widths)}, {stack_args}) AS (column_name, char_count, max_chars, full_text)"
    return (
        df.filter(exceeds_width)
        .selectExpr(*key, stack_expr)
        .filter("char_count > max_chars")
    )
