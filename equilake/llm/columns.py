"""Column helpers shared by the operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is evaluated once per row. With a plain projection, Spark would copy the expression
    into every downstream filter on one of its fields.
    """
    flattened = F.inline(F.array(struct_col))
    temp_names = {name: temp_column_name(name) for name in df.select(flattened).columns}
    return (
        df.select("*", flattened.alias(*temp_names.values()))
        .withColumns({name: F.col(temp_name) for name, temp_name in temp_names.items()})
        .drop(*temp_names.values())
    )


def named_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hex_digits(bits: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")
