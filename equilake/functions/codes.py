"""Security and index identifiers: feed codes (``004117.SH``) and table ids (``004117-SH``)."""

from collections.abc import Collection
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each hyphen in an id doubles the number of feed codes that could map to it.
_MAX_HYPHENS = 4


def to_table_id(code: Column | str) -> Column:
    """Convert a feed code to a table id, without trimming or case folding."""
    return F.replace(code, F.lit("."), F.lit("-"))


def to_feed_code(table_id: Column | str) -> Column:
    """Convert a table id to a feed code. Inverts ``to_table_id`` for codes without a hyphen."""
    return F.replace(table_id, F.lit("-"), F.lit("."))


def matches_any_code(col_name: str, codes: Collection[str | None]) -> Column:
    """Return true where ``col_name`` maps to the same table id as any of ``codes``.

    The raw column is compared with every separator variant to allow predicate pushdown.
    """
    ids = sorted({code.replace(".", "-") for code in codes if code is not None})
    if any(table_id.count("-") > _MAX_HYPHENS for table_id in ids):
        return to_table_id(col_name).isin(ids)
    choices = ([".-" if char == "-" else char for char in table_id] for table_id in ids)
    return F.col(col_name).isin(
        ["".join(variant) for chars in choices for variant in product(*chars)]
    )


def exchange_suffix(table_id: Column | str) -> Column:
    """Return the substring after the last hyphen, or the whole id if it has none."""
    return F.substring_index(table_id, "-", -1)
