"""Streaming jobs for the daily feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.codes import exchange_suffix
from equilake.functions.numbers import finite_or_null
from equilake.functions.units import SHARES_PER_LOT, YUAN_PER_AMOUNT_UNIT
from equilake.jobs.corrected_bars import CorrectedBars, to_bar_parts
from equilake.operators.revisions import deduplicate_by_arrival
from equilake.sources.feeds import OK, rejection_reason, typed_rows, usable_rows
from equilake.sources.schemas import DAILY_FEEDS, SECURITY_DAY, TYPED_QUOTES
from equilake.sources.tables import APPEND, PendingWrite, Table, write_tables
from equilake.streaming.job import StreamJob


class DailyBars(StreamJob):
    """Builds complete daily bars from four feeds whose rows arrive at different times.

    The target table is the only state: a late row completes its stored bar, and a correction
    overwrites only the values from its own feed.
    """

    feeds = DAILY_FEEDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = CorrectedBars(spark, f"{folder}/bars", DAILY_FEEDS)

    def transform(self, *raw_dfs: DataFrame) -> DataFrame:
        return to_bar_parts(
            {feed: usable_rows(df, feed) for feed, df in zip(self.feeds, raw_dfs)}
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.bars.merge(batch, label)

    def read(self) -> DataFrame:
        return self.bars.read().drop("change_kind")

    def _tables(self) -> list[Table]:
        return [self.bars.table]


class DedupedQuotes(StreamJob):
    """Writes each delivered quote exactly once, to either a typed table or a quarantine table.

    Duplicates share the same ``landed_on``, so both tables are partitioned by landing week and a
    batch is deduplicated only against the weeks it contains. An old redelivery adds one partition
    to the scan. Range partitioning on ``src_seq`` would not work, as it can have gaps of any size.
    """

    feeds = ("daily",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{TYPED_QUOTES}, week date"
        self.quotes = Table(spark, f"{folder}/quotes", schema, "week")
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"verdict string, {schema}", "week"
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        validated_df = typed_rows(
            raw_df.withColumn("verdict", rejection_reason("daily")), "daily"
        )
        return validated_df.withColumn("week", F.trunc("landed_on", "week"))

    def store(self, batch: DataFrame, label: str) -> None:
        def prepare_append(table: Table, df: DataFrame) -> PendingWrite:
            new_df = df.distinct().join(
                table.read_partitions_of(batch), "src_seq", "left_anti"
            )
            return PendingWrite(table, new_df.hint("rebalance", "week"), APPEND)

        is_rejected = F.col("verdict").isNotNull()
        valid_df = batch.filter(~is_rejected)
        rejected_df = batch.filter(is_rejected)
        write_tables(
            [
                prepare_append(self.quarantine, rejected_df),
                prepare_append(self.quotes, valid_df),
            ],
            label,
        )

    def read(self) -> DataFrame:
        valid_df = self.quotes.read()
        all_quotes = valid_df.withColumn("verdict", F.lit(OK)).unionByName(
            self.quarantine.read()
        )
        return all_quotes.select(
            "src_seq", "verdict", *valid_df.drop("src_seq", "week").columns
        )


class LatestQuotes(StreamJob):
    """Tracks each security's latest quote and the date from which a load would resume.

    A correction for the latest date replaces the quote. A late row for an earlier date does not.
    """

    feeds = ("daily",)
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = Table(
            spark,
            f"{folder}/latest",
            "security_id string, first_date date, last_date date, resume_from date, "
            "src_seq bigint, close double, volume double",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        quote = F.struct(
            "src_seq", "close", (F.col("vol") * SHARES_PER_LOT).alias("volume")
        )
        return (
            usable_rows(raw_df, "daily")
            .groupBy("security_id")
            .agg(
                F.min("trade_date").alias("first_date"),
                F.max("trade_date").alias("last_date"),
                F.max_by(quote, F.struct("trade_date", "src_seq")).alias("quote"),
            )
            .select("*", F.date_add("last_date", 1).alias("resume_from"), "quote.*")
            .drop("quote")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.latest.upsert(batch, ["security_id"], label)

    def read(self) -> DataFrame:
        return self.latest.read()


class WeeklyMarketTotals(StreamJob):
    """Aggregates weekly traded volume and amount per exchange suffix.

    A correction must retract the previous row's contribution, so the current quote for each
    security and date is also stored. Weeks affected by a batch are recomputed from those quotes.
    """

    feeds = ("daily",)
    _KEY = ("week_start", "suffix")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quotes = Table(
            spark,
            f"{folder}/quotes",
            "security_id string, trade_date date, src_seq bigint, vol double, amount double, "
            "week_start date",
            partition_by="week_start",
        )
        self.totals = Table(
            spark,
            f"{folder}/totals",
            "week_start date, suffix string, quote_count bigint, security_count bigint, "
            "volume double, amount double, year int",
            partition_by="year",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            usable_rows(raw_df, "daily")
            .select(*SECURITY_DAY, "src_seq", "vol", "amount")
            .withColumn("week_start", F.trunc("trade_date", "week"))
        )

    def store(self, batch: DataFrame, label: str) -> None:
        merged_quotes = self.quotes.merge(
            batch,
            lambda old, new: deduplicate_by_arrival(old.unionByName(new), SECURITY_DAY),
            label,
        )
        totals = (
            merged_quotes.withColumn("suffix", exchange_suffix("security_id"))
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("quote_count"),
                F.count_distinct("security_id").alias("security_count"),
                F.sum(finite_or_null("vol") * SHARES_PER_LOT).alias("volume"),
                F.sum(finite_or_null("amount") * YUAN_PER_AMOUNT_UNIT).alias("amount"),
            )
        )
        self.totals.upsert(
            totals.withColumn("year", F.year("week_start")), self._KEY, label
        )

    def read(self) -> DataFrame:
        return self.totals.read().drop("year")
