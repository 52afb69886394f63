"""Conversion from daily feed units to bar units (shares and yuan)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit multipliers: feeds report volume in lots, amount in thousands of yuan and share counts
# in units of ten thousand.
SHARES_PER_LOT = 100
YUAN_PER_AMOUNT_UNIT = 1000
SHARES_PER_COUNT_UNIT = 10000

# Order size name in bar columns -> abbreviation in the money-flow feed.
ORDER_SIZES = {"small": "sm", "medium": "md", "large": "lg", "xlarge": "elg"}

FLOW_COLUMNS = {
    f"{side}_{size}": f"{side}_{abbreviation}_vol"
    for size, abbreviation in ORDER_SIZES.items()
    for side in ("buy", "sell")
}

# For each daily feed: bar column -> (feed column, multiplier).
BAR_MEASURES = {
    "daily": {
        "open": ("open", 1),
        "close": ("close", 1),
        "high": ("high", 1),
        "low": ("low", 1),
        "volume": ("vol", SHARES_PER_LOT),
        "amount": ("amount", YUAN_PER_AMOUNT_UNIT),
    },
    "daily_basic": {
        "total_shares": ("total_share", SHARES_PER_COUNT_UNIT),
        "float_shares": ("float_share", SHARES_PER_COUNT_UNIT),
    },
    "adj_factor": {"adj_factor": ("adj_factor", 1)},
    "moneyflow": {
        name: (source, SHARES_PER_LOT) for name, source in FLOW_COLUMNS.items()
    },
}


def scale_units(feed: str) -> list[Column]:
    """Scale the measures of ``feed`` to bar units. NaN becomes null only for money flow."""
    template = "nanvl({}, NULL)" if feed == "moneyflow" else "{}"
    return [
        F.expr(f"{template.format(source)} * {multiplier} AS {name}")
        for name, (source, multiplier) in BAR_MEASURES[feed].items()
    ]


def market_value(close: Column, total_share: Column) -> Column:
    """Compute market capitalisation in yuan from the closing price and the feed's share count."""
    return close * total_share * SHARES_PER_COUNT_UNIT
