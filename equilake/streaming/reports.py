"""Streaming jobs for financial statements and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.numbers import nan_to_null
from equilake.jobs.financials import join_statements
from equilake.operators.revisions import last_write_wins
from equilake.sources.feeds import usable_rows
from equilake.sources.schemas import (
    FINANCIAL_MEASURES,
    PERIOD_KEY,
    REPORT_KEY,
    double_columns_ddl,
)
from equilake.sources.tables import Table
from equilake.streaming.job import StreamJob


class Financials(StreamJob):
    """Maintains actual quarterly results as individual statements and revisions arrive.

    The state holds each report's deduplicated statements, and a report is emitted only once all
    three are present. Within a fiscal period, the report with the latest end date is kept.
    """

    feeds = ("fin_statements",)
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.results = Table(
            spark,
            f"{folder}/results",
            "security_id string, fiscal_year int, fiscal_period int, published_on date, "
            f"{double_columns_ddl(FINANCIAL_MEASURES)}, end_date date",
            partition_by="fiscal_year",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return join_statements(usable_rows(raw_df, "fin_statements"))

    def store(self, batch: DataFrame, label: str) -> None:
        self.results.upsert(
            last_write_wins(batch, PERIOD_KEY, "end_date"),
            PERIOD_KEY,
            label,
            "end_date",
        )

    def read(self) -> DataFrame:
        return self.results.read().drop("end_date")


class LatestForecasts(StreamJob):
    """Tracks each report's first and latest forecast, and whether their types differ."""

    feeds = ("forecast",)
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.forecasts = Table(
            spark,
            f"{folder}/forecasts",
            "security_id string, end_date date, first_on date, first_type string, "
            "latest_on date, latest_type string, p_change_min double, p_change_max double, "
            "version_count bigint, type_changed boolean, fiscal_year int",
            partition_by="fiscal_year",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        version_cols = ("ann_date", "src_seq", "type")
        bound_cols = ("p_change_min", "p_change_max")
        return (
            usable_rows(raw_df, "forecast")
            .groupBy(*REPORT_KEY)
            .agg(
                F.min(F.struct(*version_cols)).alias("first"),
                F.max(F.struct(*version_cols, *bound_cols)).alias("latest"),
                F.count("*").alias("version_count"),
            )
            .select(
                *REPORT_KEY,
                F.col("first.ann_date").alias("first_on"),
                F.col("first.type").alias("first_type"),
                F.col("latest.ann_date").alias("latest_on"),
                F.col("latest.type").alias("latest_type"),
                *[nan_to_null(f"latest.{bound}").alias(bound) for bound in bound_cols],
                "version_count",
                (~F.col("first.type").eqNullSafe(F.col("latest.type"))).alias(
                    "type_changed"
                ),
                F.year("end_date").alias("fiscal_year"),
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.forecasts.upsert(batch, REPORT_KEY, label)

    def read(self) -> DataFrame:
        return self.forecasts.read().drop("fiscal_year")
