"""Dictionary-free extraction of recurring causes from forecast text.

A phrase is an n-gram of any length with a boundary on both sides: many distinct neighbouring
tokens, or frequently the clause edge (accessor variety; Feng, Chen, Deng and Zheng, 2004).
Clauses are segmented into phrases, and a cause is a subject phrase with a varied right context.
This excludes clause-final outcomes such as "improved steadily" and boilerplate, common prefixes
that only introduce a cause, and connectives that only follow one.

A clause with fixed wording looks like boilerplate. It still counts as a cause if it is strongly
associated with positive or with negative forecasts, which boilerplate is not.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.dates import fiscal_columns
from equilake.models.earnings import POSITIVE_FORECAST_TYPES, NEGATIVE_FORECAST_TYPES
from equilake.operators.revisions import union_feeds
from equilake.operators.skew import join_small_summary, join_summary, spread
from equilake.session import materialize
from equilake.sources.feeds import Feeds

# Standalone numbers become "#". Clauses split on punctuation and on spaces outside Latin text.
NUMBER_PATTERN = r"(?<![A-Za-z0-9])[0-9]++(?:\.[0-9]++)?+%?(?![A-Za-z])"
CLAUSE_DELIMITER_PATTERN = r"[^\p{L}\p{N}# ]+|(?<![A-Za-z0-9#]) +| ++(?![A-Za-z0-9#])"
# A token is one Chinese character, or a whole word in another script plus trailing spaces.
TOKEN_PATTERN = r"\p{IsHan}|[^\p{IsHan} ]+ *"
EDGE_MARKER = ""

MIN_CHARACTERS = 2
INITIAL_MAX_NGRAM_LENGTH = 16

# A boundary needs enough distinct neighbours with none dominant, or a minimum clause-edge share.
MIN_NEIGHBOURS = 3
MAX_NEIGHBOUR_SHARE = 0.9
MIN_EDGE_SHARE = 0.1

# Minimum same-polarity share and absolute z-score for a fixed clause to count as a cause.
MIN_POLARITY_SHARE = 0.85
MIN_STANDARD_ERRORS = 5

FISCAL_PERIOD = ["fiscal_year", "fiscal_period"]


def _weighted_share(condition: Column) -> Column:
    """Return an aggregate for the share of total ``uses`` that satisfies ``condition``."""
    return F.sum(F.when(condition, F.col("uses")).otherwise(0)) / F.sum("uses")


def _extract_ngrams(clauses: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Extract n-grams in the length range, with their neighbours, at each offset in ``starts``.

    N-grams carry the clause id instead of its text, so the cost is linear in clause length.
    """
    token_windows = F.transform(
        "starts",
        lambda start: F.struct(start, F.slice("padded", start + 1, max_length + 2)),
    )
    tokens, length = F.col("stretch"), F.col("length")
    return (
        clauses.select(
            "clause_id", "uses", F.inline(token_windows).alias("start", "stretch")
        )
        .filter(F.size(tokens) - 2 >= min_length)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(min_length), F.size(tokens) - 2))
        )
        .select(
            *("clause_id", "uses", "start", "length"),
            F.trim(F.array_join(F.slice(tokens, 2, length), "")).alias("phrase"),
            F.array(tokens[0], tokens[length + 1]).alias("neighbours"),
        )
    )


def _find_phrase_boundaries(ngrams: DataFrame) -> DataFrame:
    """Return the recurring n-grams that have a left boundary, with their context statistics.

    ``is_phrase`` marks those with a right boundary too. ``may_grow`` marks extension candidates.
    """
    neighbour_counts = (
        ngrams.select("*", F.posexplode("neighbours").alias("side", "neighbour"))
        .groupBy("phrase", "side", "neighbour")
        .agg(F.sum("uses").alias("uses"), F.count("*").alias("places"))
    )
    top_share = F.max("uses") / F.sum("uses")
    side_stats = neighbour_counts.groupBy("phrase", "side").agg(
        ((F.count("*") >= MIN_NEIGHBOURS) & (top_share <= MAX_NEIGHBOUR_SHARE)).alias(
            "varied"
        ),
        _weighted_share(F.col("neighbour") == EDGE_MARKER).alias("at_edge"),
        F.sum("places").alias("places"),
    )

    def get_side_value(side: int, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    is_boundary = F.col("varied") | (F.col("at_edge") >= MIN_EDGE_SHARE)
    return (
        side_stats.filter(F.col("places") >= MIN_NEIGHBOURS)
        .groupBy("phrase")
        .agg(
            get_side_value(0, is_boundary).alias("may_grow"),
            get_side_value(1, is_boundary).alias("is_phrase"),
            get_side_value(1, F.col("varied")).alias("goes_on"),
            get_side_value(0, F.col("at_edge")).alias("opens"),
            get_side_value(1, F.col("at_edge")).alias("closes"),
        )
        .filter("may_grow")
    )


def _extract_phrases(clauses: DataFrame) -> DataFrame:
    """Find all phrase occurrences, doubling the length limit while the longest n-grams recur."""
    padded = F.concat(
        F.lit([EDGE_MARKER]),
        F.regexp_extract_all("clause", F.lit(TOKEN_PATTERN), 0),
        F.lit([EDGE_MARKER]),
    )
    tokenised = spread(clauses, "clause_id").select(
        "clause_id", "uses", padded.alias("padded")
    )
    candidates = tokenised.withColumn(
        "starts", F.sequence(F.lit(0), F.size("padded") - 3)
    )
    phrase_dfs = []
    min_length = 1
    max_length = INITIAL_MAX_NGRAM_LENGTH
    while True:
        ngrams = _extract_ngrams(candidates, min_length, max_length)
        ngrams = join_small_summary(
            ngrams.drop("neighbours"), _find_phrase_boundaries(ngrams), ["phrase"]
        )
        is_max_length = F.col("length") == max_length
        ngrams = materialize(ngrams.filter(F.col("is_phrase") | is_max_length), "runs")
        phrase_dfs.append(ngrams.filter("is_phrase"))
        if ngrams.filter(is_max_length).isEmpty():
            return union_feeds(phrase_dfs)
        starts = (
            ngrams.filter(is_max_length)
            .groupBy("clause_id")
            .agg(F.collect_list("start"))
        )
        candidates = tokenised.join(starts.toDF("clause_id", "starts"), "clause_id")
        min_length = max_length + 1
        max_length = 2 * max_length


def _segment_clauses(phrases: DataFrame) -> DataFrame:
    """Greedily segment each clause, left to right, into phrases with a varied right context.

    At each offset, choose the shortest phrase directly followed by another, or else the longest.
    The ``next`` column holds the following segment.
    """
    phrase_starts = phrases.selectExpr("clause_id", "start AS end", "1 AS adjoined")
    priority = F.struct("adjoined", F.expr("IF(adjoined = 1, -length, length)"))
    segment = F.struct("start", "end", "phrase", "opens", "closes")
    candidates = (
        phrases.filter(F.col("goes_on") & (F.length("phrase") >= MIN_CHARACTERS))
        .withColumn("end", F.col("start") + F.col("length"))
        .join(phrase_starts.distinct(), ["clause_id", "end"], "left")
        .groupBy("clause_id", "uses", "start")
        .agg(F.max_by(segment, priority).alias("best"))
        .groupBy("clause_id", "uses")
        .agg(F.sort_array(F.collect_list("best")).alias("offered"))
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        overlaps = F.try_element_at(acc, F.lit(-1))["end"] > candidate["start"]
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(candidate)))

    return (
        candidates.withColumn(
            "taken",
            F.aggregate("offered", F.slice("offered", 1, 0), append_if_disjoint),
        )
        .select("*", F.posexplode("taken").alias("place", "own"))
        .select(
            "clause_id",
            "uses",
            "own.*",
            F.get("taken", F.col("place") + 1).alias("next"),
        )
    )


def _filter_subjects(segments: DataFrame) -> DataFrame:
    """Drop clause-final phrases, introductory prefixes and phrases that rarely come first."""
    segments = materialize(
        segments.filter(F.col("closes") < 2 * MIN_EDGE_SHARE), "segments"
    )
    next_segment = F.col("next")
    next_is_substantive = (F.length(next_segment.phrase) >= F.length("phrase")) | (
        next_segment.opens > 0
    )
    is_prefix = (
        (next_segment.start == F.col("end"))
        & (next_segment.closes < 2 * MIN_EDGE_SHARE)
        & next_is_substantive
    )
    clause_initial = segments.filter(F.col("opens") > MAX_NEIGHBOUR_SHARE)
    prefixes = (
        clause_initial.groupBy("phrase")
        .agg(_weighted_share(is_prefix).alias("share"))
        .filter("share > 0.5")
    )
    subjects = join_small_summary(segments, prefixes, ["phrase"], "left_anti")
    first_offsets = subjects.groupBy("clause_id").agg(F.min("start").alias("first"))
    leading_phrases = (
        subjects.join(first_offsets, "clause_id")
        .groupBy("phrase")
        .agg(_weighted_share(F.col("start") == F.col("first")).alias("share"))
        .filter(F.col("share") >= MIN_EDGE_SHARE)
    )
    return join_small_summary(subjects, leading_phrases, ["phrase"], "left_semi")


def _find_polarised_clauses(clauses: DataFrame) -> DataFrame:
    """Return clauses strongly and significantly associated with positive or negative forecasts."""
    positive = F.col("better")
    total = F.col("better") + F.col("worse")
    base_rate = clauses.agg(F.try_divide(F.sum(positive), F.sum(total))).scalar()
    z_score = F.try_divide(
        positive - total * base_rate, F.sqrt(total * base_rate * (1 - base_rate))
    )
    is_polarised = F.greatest("better", "worse") >= MIN_POLARITY_SHARE * total
    return clauses.filter(is_polarised & (F.abs(z_score) >= MIN_STANDARD_ERRORS))


def extract_clause_causes(mentions: DataFrame) -> DataFrame:
    """Extract every ``cause`` mentioned in each distinct clause."""
    clauses = mentions.groupBy("clause_id", "clause").agg(
        F.count("*").alias("uses"),
        F.count_if(F.col("type").isin(*POSITIVE_FORECAST_TYPES)).alias("better"),
        F.count_if(F.col("type").isin(*NEGATIVE_FORECAST_TYPES)).alias("worse"),
    )
    clauses = materialize(clauses, "clauses")
    phrase_causes = _filter_subjects(
        _segment_clauses(_extract_phrases(clauses))
    ).select("clause_id", "phrase")
    clause_causes = (
        _find_polarised_clauses(clauses)
        .join(phrase_causes, "clause_id", "left_anti")
        .select("clause_id", "clause")
    )
    return phrase_causes.union(clause_causes).distinct().toDF("clause_id", "cause")


def cause_weights(forecasts: DataFrame) -> DataFrame:
    """Compute the forecast count and ``weight`` for each reporting period and cause.

    Each forecast counts once per cause, even if it repeats it. Weights sum to 1 per period.
    """
    clauses = F.split(
        F.regexp_replace("change_reason", NUMBER_PATTERN, "#"), CLAUSE_DELIMITER_PATTERN
    )
    clause = F.explode(F.array_remove(F.array_distinct(clauses), "")).alias("clause")
    mentions = forecasts.select("src_seq", "type", *fiscal_columns("end_date"), clause)
    mentions = mentions.withColumn("clause_id", F.md5("clause"))
    counts = (
        join_small_summary(mentions, extract_clause_causes(mentions), ["clause_id"])
        .groupBy(*FISCAL_PERIOD, "cause")
        .agg(
            F.count_distinct("src_seq").alias("forecast_count"),
            F.min("clause").alias("example"),
        )
    )
    counts = materialize(counts, "cause-counts")
    totals = counts.groupBy(*FISCAL_PERIOD).agg(F.sum("forecast_count").alias("total"))
    weight = (F.col("forecast_count") / F.col("total")).alias("weight")
    return join_summary(counts, totals, FISCAL_PERIOD).select(
        *FISCAL_PERIOD, "cause", "forecast_count", weight, "example"
    )


def forecast_reason_topics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the causes of earnings changes cited in forecasts, with their weight per period."""
    return cause_weights(Feeds(spark, feed_dir).usable("forecast"))
