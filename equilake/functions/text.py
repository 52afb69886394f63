"""String expressions for earnings forecasts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject line formats and the placeholder for a null forecast type.
SUBJECT_FORMAT = "%s (%s%% - %s%%)"
BOUND_FORMAT = "%.4f"
MISSING_TYPE = "None"


def _format_bound(bound: Column) -> Column:
    return (
        F.when(bound.isNull() | F.isnan(bound), "nan")
        .when(bound == math.inf, "inf")
        .when(bound == -math.inf, "-inf")
        .otherwise(F.format_string(BOUND_FORMAT, bound))
    )


def forecast_type(type_col: Column | str) -> Column:
    """Return the forecast type unchanged, or a placeholder if it is null."""
    return F.coalesce(type_col, F.lit(MISSING_TYPE))


def forecast_subject(type_col: Column, lower: Column, upper: Column) -> Column:
    """A forecast's type and range in one line, such as ``预增 (10.0000% - 20.5000%)``."""
    return F.format_string(
        SUBJECT_FORMAT,
        forecast_type(type_col),
        _format_bound(lower),
        _format_bound(upper),
    )


def character_ngrams(text: Column | str, length: int) -> Column:
    """Extract all character n-grams of the given ``length`` in a single pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
