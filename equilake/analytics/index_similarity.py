"""Index similarity and clustering, based on the members of each index's latest snapshot."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.analytics.series import current_members
from equilake.operators.components import merge_components, relabel
from equilake.operators.ranking import rank_within
from equilake.operators.skew import join_summary
from equilake.operators.tiles import ordered_pair, pairs_within_group
from equilake.session import materialize
from equilake.sources.feeds import Feeds

# Minimum Jaccard similarity for two indices to count as near duplicates.
NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)

# MinHash LSH settings. They only affect performance: the exact search finds any missed links.
BANDS, HASHES_PER_BAND = 4, 3

# Securities per membership bitmap, one for each bit of a long.
BUNDLE_SIZE = 64

PAIR_KEY = ["first", "second"]


def _load_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    return materialize(
        current_members(Feeds(spark, feed_dir).usable("index_weight")), "members"
    )


def _count_members(members: DataFrame) -> DataFrame:
    return members.groupBy("index_id").agg(F.count("*").alias("size"))


def _with_sizes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    for side in PAIR_KEY:
        pairs = join_summary(
            pairs, _count_members(members).toDF(side, f"{side}_size"), [side]
        )
    return pairs


def _union_size() -> Column:
    return F.col("first_size") + F.col("second_size") - F.col("shared")


def _is_near_duplicate() -> Column:
    return (
        F.col("shared") * NEAR_DUPLICATE_THRESHOLD.denominator
        >= _union_size() * NEAR_DUPLICATE_THRESHOLD.numerator
    )


def _build_holding_bitmaps(members: DataFrame) -> DataFrame:
    """Encode each index's members as one ``holding`` bitmap per ``bundle`` of securities.

    MinHash groups securities held by similar sets of indices into the same bundle. Near-duplicate
    indices are then paired once per bundle instead of once per member.
    """
    minhashes = [
        F.min(F.xxhash64(F.lit(name), "index_id")).alias(name)
        for name in ("kin", "near")
    ]
    securities = materialize(members.groupBy("security_id").agg(*minhashes), "holders")
    bitmasks = rank_within(securities, ["kin"], ["near", "security_id"]).selectExpr(
        "security_id",
        f"struct(kin, rows_below DIV {BUNDLE_SIZE}) AS bundle",
        f"shiftleft(1L, CAST(rows_below % {BUNDLE_SIZE} AS INT)) AS bit",
    )
    return (
        join_summary(members, bitmasks, ["security_id"])
        .groupBy("bundle", "index_id")
        .agg(F.bit_or("bit").alias("bits"))
        .select("bundle", F.struct("index_id", "bits").alias("holding"))
    )


def index_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute overlap metrics for every pair of indices that share a member.

    Indices are paired only within bundles where both have members. Shared members are counted
    from the bitwise AND of their bitmaps.
    """
    members = _load_members(spark, feed_dir)
    shared_count = F.col("shared")
    pairs = (
        pairs_within_group(_build_holding_bitmaps(members), "bundle", "holding")
        .withColumn("shared", F.expr("bit_count(first.bits & second.bits)"))
        .filter(shared_count > 0)
        .groupBy(*ordered_pair("first.index_id", "second.index_id"))
        .agg(F.sum(shared_count).alias("shared"))
    )
    return _with_sizes(pairs, members).select(
        F.col("first").alias("index_a"),
        F.col("second").alias("index_b"),
        F.col("first_size").alias("size_a"),
        F.col("second_size").alias("size_b"),
        shared_count.alias("shared_count"),
        (shared_count / _union_size()).alias("jaccard"),
        (shared_count / F.least("first_size", "second_size")).alias("containment"),
    )


def _verified_links(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Filter candidate pairs to near duplicates; ``is_exact`` flags identical member sets."""
    shared_counts = (
        candidates.select(*ordered_pair(*PAIR_KEY))
        .distinct()
        .join(members.withColumnRenamed("index_id", "second"), "second")
        .join(members.withColumnRenamed("index_id", "first"), ["first", "security_id"])
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("shared"))
    )
    links = _with_sizes(shared_counts, members).filter(_is_near_duplicate())
    return links.select(*PAIR_KEY, (F.col("shared") == _union_size()).alias("is_exact"))


def _find_minhash_candidates(members: DataFrame) -> DataFrame:
    """Pair each index (``second``) with the lowest index id (``first``) in each of its LSH buckets.

    One extra signature hashes the full member set, so exact duplicates always share a bucket.
    """
    signatures = [F.bit_xor(F.xxhash64("security_id"))]
    for band in range(BANDS):
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        signatures.append(
            F.xxhash64(*[F.min(F.xxhash64(F.lit(s), "security_id")) for s in seeds])
        )
    buckets = (
        members.groupBy("index_id")
        .agg(F.array(*signatures).alias("signatures"))
        .select(
            F.col("index_id").alias("second"),
            F.explode("signatures").alias("signature"),
        )
    )
    min_ids = buckets.groupBy("signature").agg(F.min("second").alias("first"))
    return join_summary(buckets, min_ids, ["signature"]).filter(
        F.col("first") != F.col("second")
    )


def _find_prefix_candidates(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Find all pairs of labelled indices that could still link two different components.

    Uses prefix filtering: with members sorted by ascending frequency, near duplicates must share
    a member in their prefixes (Bayardo, Ma and Srikant, WWW 2007). Securities held by all indices
    sort last and so generate no candidates.
    """
    frequencies = members.groupBy("security_id").agg(F.count("*").alias("holders"))
    ranked = rank_within(
        materialize(
            join_summary(members, frequencies, ["security_id"]), "member-rarity"
        ),
        ["index_id"],
        ["holders", "security_id"],
    )
    size = F.col("group_size")
    remaining = F.col("group_size") - F.col("rows_below")
    prefixes = ranked.filter(
        remaining * NEAR_DUPLICATE_THRESHOLD.denominator
        >= size * NEAR_DUPLICATE_THRESHOLD.numerator
    )
    prefixes = join_summary(prefixes, labels, ["index_id"]).select(
        "security_id", "component", "index_id", size, remaining.alias("left")
    )
    prefixes = materialize(prefixes, "rarest-members")

    components = prefixes.select("security_id", "component").distinct()
    pairs = pairs_within_group(components, "security_id", "component")
    pairs = pairs.withColumnsRenamed({side: f"{side}_component" for side in PAIR_KEY})
    for side in PAIR_KEY:
        join_key = ["security_id", f"{side}_component"]
        pairs = pairs.join(
            prefixes.toDF(*join_key, side, f"{side}_size", f"{side}_left"), join_key
        )
    return pairs.withColumn("shared", F.least("first_left", "second_left")).filter(
        _is_near_duplicate()
    )


def cluster_indices(members: DataFrame) -> DataFrame:
    """Assign each index to a family: its connected component in the near-duplicate graph.

    To avoid all-pairs comparison in large families, each index is first checked against a few
    MinHash candidates. An exact search then looks only for links between the resulting components.
    It skips exact duplicates, which have the same links as their representative.
    """
    indices = _count_members(members).withColumn("component", F.col("index_id"))
    lsh_links = materialize(
        _verified_links(_find_minhash_candidates(members), members), "likely-links"
    )
    labels = materialize(merge_components(indices, lsh_links), "likely-families")

    duplicates = lsh_links.filter("is_exact").select(F.col("second").alias("index_id"))
    representatives = labels.join(duplicates, "index_id", "left_anti")
    links = _verified_links(_find_prefix_candidates(members, representatives), members)
    for side in PAIR_KEY:
        links = relabel(
            links, side, labels.select("index_id", "component").toDF("node", "leader")
        )
    labels = merge_components(labels, links)

    summary = labels.groupBy("component").agg(
        F.min("index_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_summary(labels, summary, ["component"]).select(
        "index_id", "family_id", "family_size", F.col("size").alias("member_count")
    )


def index_families(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster near-duplicate indices into families, each identified by its lowest index id."""
    return cluster_indices(_load_members(spark, feed_dir))
