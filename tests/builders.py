"""Builders for small test feeds. All codes, names and figures are synthetic."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from equilake.sources.schemas import INPUT_SCHEMAS, STATEMENT_MEASURES

CODE = "000001.SZ"
SECURITY = "000001-SZ"
AS_OF = date(2020, 12, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def build_feed_table(feed_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema. Arrival order defaults to list order."""
    fields = [field.split() for field in INPUT_SCHEMAS[feed_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    defaults = {"landed_on": date(2020, 1, 1), "ts_code": CODE, "security_id": SECURITY}
    records = [
        {**defaults, schema.names[0]: n, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_feeds(folder: Path, **feed_rows: list[dict]) -> str:
    assert feed_rows.keys() <= INPUT_SCHEMAS.keys()
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_feed_table(name, feed_rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def day(number: int) -> date:
    return date(2020, 1, 1) + timedelta(days=number)


def ymd(number: int) -> str:
    return f"{day(number):%Y%m%d}"


def listing_row(**values) -> dict:
    return {"exchange": "SZSE", "list_date": "20190101", "list_status": "L", **values}


def trading_day_row(cal_date: str, exchange: str = "SSE", **values) -> dict:
    return {"exchange": exchange, "cal_date": cal_date, "is_open": "1", **values}


def weight(
    index_code: str, con_code: str, trade_date: str = "20200103", value=1.0
) -> dict:
    return dict(
        index_code=index_code, con_code=con_code, trade_date=trade_date, weight=value
    )


def statement_feeds(
    end_date: str, figure: float = 1.0, feeds=tuple(STATEMENT_MEASURES), **values
):
    """Build one row per statement of a report, with every measure set to ``figure``."""
    return [
        {
            "feed": feed,
            "end_date": end_date,
            "update_flag": "0",
            **dict.fromkeys(STATEMENT_MEASURES[feed].values(), figure),
            **values,
        }
        for feed in feeds
    ]


def bar_feeds(*trade_dates: str, **values) -> dict[str, list[dict]]:
    """Build one row per trade date for each of the three required daily feeds."""
    rows = [
        {"trade_date": dt, "close": 1.0, "adj_factor": 1.0, **values}
        for dt in trade_dates
    ]
    return {feed: list(rows) for feed in ("daily", "adj_factor", "daily_basic")}


def price_feeds(closes_by_code: dict[str, list]) -> dict[str, list[dict]]:
    """Build quotes and adjustment factors from each code's closing prices on consecutive days."""
    rows = [
        {
            "ts_code": code,
            "trade_date": ymd(n),
            "close": close,
            "adj_factor": 1.0,
            "amount": 5.0,
        }
        for code, closes in closes_by_code.items()
        for n, close in enumerate(closes)
    ]
    return {"daily": rows, "adj_factor": rows}


def values(df, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if one column is given, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def max_partition_rows(df) -> int:
    """Return the row count of the DataFrame's largest partition."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())
