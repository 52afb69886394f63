"""Schema definitions for the raw feeds and warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from equilake.functions.units import BAR_MEASURES

METRICS = ("pb", "ps", "pe", "pcf")
SCORES = tuple(f"{metric}_{kind}" for metric in METRICS for kind in ("rate", "rank"))

SECURITY_DAY = ["security_id", "trade_date"]
SNAPSHOT_KEY = ["index_id", "trade_date"]
MEMBER_KEY = ["index_id", "security_id"]
REPORT_KEY = ["security_id", "end_date"]
PERIOD_KEY = ["security_id", "fiscal_year", "fiscal_period"]

# For each statement: financials column -> feed column.
STATEMENT_MEASURES = {
    "balancesheet": {"net_assets": "total_hldr_eqy_exc_min_int"},
    "income": {"revenue": "revenue", "net_profit": "n_income_attr_p"},
    "cashflow": {"operating_cash_flow": "n_cashflow_act"},
}
FINANCIAL_MEASURES = tuple(
    name for names in STATEMENT_MEASURES.values() for name in names
)


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


@dataclass(frozen=True)
class FeedSpec:
    """Schema and row validation rules for a raw feed.

    ``codes`` maps each required code column to its id column. ``dates`` must be valid feed dates;
    ``optional_dates`` may also be null.
    """

    fields: str
    codes: Mapping[str, str] = field(default_factory=lambda: {"ts_code": "security_id"})
    dates: tuple[str, ...] = ()
    optional_dates: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The DDL schema, including the arrival sequence and date columns common to all feeds."""
        return f"src_seq bigint, {self.fields}, landed_on date"

    @property
    def all_dates(self) -> tuple[str, ...]:
        return self.optional_dates + self.dates


def _daily_feed(feed: str) -> FeedSpec:
    measures_ddl = double_columns_ddl(
        source_col for source_col, _ in BAR_MEASURES[feed].values()
    )
    return FeedSpec(
        f"ts_code string, trade_date string, {measures_ddl}", dates=("trade_date",)
    )


DAILY_FEEDS = tuple(BAR_MEASURES)

FEEDS = {
    "trade_cal": FeedSpec(
        "exchange string, cal_date string, is_open string",
        codes={},
        dates=("cal_date",),
    ),
    "stock_basic": FeedSpec(
        "ts_code string, exchange string, symbol string, name string, "
        "list_date string, delist_date string, list_status string",
        optional_dates=("list_date", "delist_date"),
    ),
    "index_basic": FeedSpec(
        "ts_code string, name string, market string", codes={"ts_code": "index_id"}
    ),
    "index_weight": FeedSpec(
        "index_code string, con_code string, trade_date string, weight double",
        codes={"index_code": "index_id", "con_code": "security_id"},
        dates=("trade_date",),
    ),
    **{name: _daily_feed(name) for name in DAILY_FEEDS},
    "fin_statements": FeedSpec(
        "feed string, ts_code string, ann_date string, end_date string, "
        "total_hldr_eqy_exc_min_int double, revenue double, n_income_attr_p double, "
        "n_cashflow_act double, update_flag string",
        dates=("end_date",),
        optional_dates=("ann_date",),
    ),
    "express": FeedSpec(
        "ts_code string, ann_date string, end_date string, "
        "revenue double, total_hldr_eqy_exc_min_int double, is_audit int",
        dates=("end_date",),
        optional_dates=("ann_date",),
    ),
    "forecast": FeedSpec(
        "ts_code string, ann_date string, end_date string, type string, "
        "p_change_min double, p_change_max double, change_reason string",
        dates=("ann_date", "end_date"),
    ),
}

# Quote feed schema after id conversion and date parsing. Values are still in source units.
TYPED_QUOTES = (
    "src_seq bigint, security_id string, trade_date date, "
    "open double, close double, high double, low double, vol double, amount double, landed_on date"
)

# Delivered with the feeds, but already typed and keyed by table id.
VALUATION_HISTORY = "valuation_history"

INPUT_SCHEMAS = {
    **{name: spec.schema for name, spec in FEEDS.items()},
    VALUATION_HISTORY: f"bar_id bigint, security_id string, trade_date date, {double_columns_ddl(METRICS)}",
}


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and maximum string column lengths for a warehouse table."""

    schema: str
    key: tuple[str, ...]
    widths: Mapping[str, int]
    append_only: bool = False
    partition_by: str | None = None

    @property
    def has_ids(self) -> bool:
        """Whether the first column is a surrogate ``id``."""
        return self.schema.startswith("id ")


TABLES = {
    "exchanges": TableSpec(
        "exchange_id string, name string",
        key=("exchange_id",),
        widths={"exchange_id": 4, "name": 8},
    ),
    "trading_days": TableSpec(
        "id bigint, exchange_id string, trade_date date, run_no int",
        key=("id",),
        widths={"exchange_id": 4},
        append_only=True,
    ),
    "securities": TableSpec(
        "security_id string, exchange_id string, symbol string, name string, "
        f"listed_on date, delisted_on date, {double_columns_ddl(SCORES)}",
        key=("security_id",),
        widths={"security_id": 16, "exchange_id": 4, "symbol": 6, "name": 16},
    ),
    "indices": TableSpec(
        "index_id string, name string, kind string",
        key=("index_id",),
        widths={"index_id": 32, "name": 64, "kind": 1},
    ),
    "index_members": TableSpec(
        "id bigint, index_id string, security_id string, weight double",
        key=("id",),
        widths={"index_id": 16, "security_id": 16},
    ),
    "daily_bars": TableSpec(
        "id bigint, run_no int, security_id string, trade_date date, "
        f"{double_columns_ddl(name for names in BAR_MEASURES.values() for name in names)}, year int",
        key=("id",),
        widths={"security_id": 16},
        append_only=True,
        partition_by="year",
    ),
    "financials": TableSpec(
        "id bigint, security_id string, fiscal_year int, fiscal_period int, status string, "
        f"published_on date, {double_columns_ddl(FINANCIAL_MEASURES)}",
        key=tuple(PERIOD_KEY),
        widths={"security_id": 16, "status": 1},
    ),
    "forecasts": TableSpec(
        "id bigint, run_no int, security_id string, fiscal_year int, fiscal_period int, "
        "seq int, published_on date, subject string, content string",
        key=("id",),
        widths={"security_id": 16, "subject": 64, "content": 1024},
        append_only=True,
    ),
}
