"""Insert and update operations that return the new contents of a table.

Both inputs must have unique, non-null keys. A null in an incoming row is treated as a regular
value and overwrites the stored value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def match_existing(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], how: str = "full_outer"
) -> DataFrame:
    """Join on ``key``, packing non-key columns into the ``stored`` and ``incoming`` structs.

    A struct is null if that side has no match, distinguishing a missing row from a row of nulls.
    """

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        value_cols_sql = ", ".join(
            f"`{name}`" for name in df.columns if name not in key
        )
        return df.selectExpr(*key, f"struct({value_cols_sql}) AS {struct_name}")

    return pack_values(stored, "stored").join(
        pack_values(incoming, "incoming"), list(key), how
    )


def upsert_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Upsert by key. No rows are deleted, and columns missing from ``incoming`` are preserved.

    If a ``version`` column is given, a stored row with a higher version is not overwritten.
    """
    keep_stored_sql = "incoming IS NULL" + (
        f" OR incoming.{version} < stored.{version}" if version else ""
    )

    def build_merge_expr(name: str) -> str:
        if name in key:
            return name
        if name not in incoming.columns:
            return f"stored.`{name}`"
        return f"IF({keep_stored_sql}, stored.`{name}`, incoming.`{name}`) AS `{name}`"

    return match_existing(stored, incoming, key).selectExpr(
        *map(build_merge_expr, stored.columns)
    )


def update_columns(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching stored rows with the column values from ``incoming``, including nulls.

    No rows are inserted, and all other rows and columns are unchanged.
    """
    update_cols = [name for name in incoming.columns if name not in key]
    updates = incoming.select(*key, F.struct(*update_cols).alias("incoming"))
    is_matched = F.col("incoming").isNotNull()
    update_exprs = {
        c: F.when(is_matched, F.col("incoming")[c]).otherwise(F.col(c))
        for c in update_cols
    }
    return (
        stored.join(updates, list(key), "left")
        .withColumns(update_exprs)
        .select(*stored.columns)
    )


def label_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Label each row of ``after`` with its ``change_kind`` relative to ``before``."""
    old, new = F.col("stored"), F.col("incoming")
    change_kind = (
        F.when(old.isNull(), INSERTED)
        .when(old.eqNullSafe(new), UNCHANGED)
        .otherwise(UPDATED)
    )
    matched = match_existing(before, after, key, "right")
    return matched.select(*key, "incoming.*", change_kind.alias("change_kind"))


def assign_ids(df: DataFrame, after: int) -> DataFrame:
    """Assign a unique surrogate ``id`` greater than ``after`` to every row without one.

    Ids are generated per partition, so they need no shuffle but are not consecutive. Apply this as
    the last step before a write, so that a retried task replaces its whole file, including the ids.
    """
    new_id = F.monotonically_increasing_id() + (after + 1)
    return df.withColumn(
        "id", F.coalesce("id", new_id) if "id" in df.columns else new_id
    )
