"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.operators.tiles import ordered_pair
from equilake.session import materialize

# With a fixed node ordering, a star graph contracts in two passes. Reseeding the ordering then
# shortens any chains left by the previous one.
PASSES_PER_ORDER = 3


def relabel(df: DataFrame, col_name: str, leaders: DataFrame) -> DataFrame:
    """Map ``col_name`` from ``node`` to ``leader``, keeping values absent from ``leaders``."""
    mapping = leaders.select(
        F.col("node").alias(col_name), F.col("leader").alias("new_label")
    )
    return (
        df.join(mapping, col_name, "left")
        .withColumn(col_name, F.coalesce("new_label", col_name))
        .select(*df.columns)
    )


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``component`` to all ``labels`` rows whose components are connected.

    Each edge connects component ``first`` to component ``second``. In each pass, every node maps
    to the node with the lowest hash among itself and its neighbours. Chains therefore contract
    in a logarithmic number of passes, and a hub's neighbours are never collected in one task.
    The mappings are composed in reverse, smallest first, so ``labels`` is joined only once.
    """
    src, dst = F.col("first"), F.col("second")
    mappings: list[DataFrame] = []
    while True:
        canonical_edges = edges.filter(src != dst).select(*ordered_pair(src, dst))
        edges = materialize(canonical_edges.distinct(), "links")
        if edges.isEmpty():
            break
        seed = F.lit(len(mappings) // PASSES_PER_ORDER)
        hashed_endpoints = [
            F.struct(F.xxhash64(seed, endpoint).alias("draw"), endpoint.alias("node"))
            for endpoint in (src, dst)
        ]
        leaders = (
            edges.withColumn("node", F.explode(F.array(src, dst)))
            .groupBy("node")
            .agg(F.min(F.least(*hashed_endpoints))["node"].alias("leader"))
        )
        mappings.append(materialize(leaders, "leaders"))
        edges = relabel(relabel(edges, "first", mappings[-1]), "second", mappings[-1])
    if not mappings:
        return labels
    final_mapping = reduce(
        lambda acc, mapping: relabel(mapping, "leader", acc), reversed(mappings)
    )
    return relabel(labels, "component", final_mapping)
