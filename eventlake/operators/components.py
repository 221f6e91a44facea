"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import settle


def _to_smallest_neighbour(links: DataFrame, keep: str) -> tuple[DataFrame, DataFrame]:
    """Re-point the neighbours of every node at the smallest of them and itself.

    ``links`` has rows (node, other) for each direction that counts; ``keep``
    selects which neighbours are re-pointed.  Returns the re-pointed links and
    each node's smallest neighbour.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low")
    )
    moved = links.where(keep).join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved, smallest


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links``; component is its smallest reachable node.

    ``links`` has two long columns, a row per undirected link; nulls and
    self-links are ignored, repeated links count once, and no links give no
    rows.  Every pass re-points links at smaller nodes with two grouped minima
    and joins, so a node with very many links is pre-aggregated and its join
    rows can be split; the passes needed grow with the logarithm of the
    longest chain.
    """
    a, b = links.columns
    pairs = settle(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    mark = _mark(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        wide, _ = _to_smallest_neighbour(both, "other > node")
        wide = wide.where("node != other").distinct()
        narrow, smallest = _to_smallest_neighbour(wide, "true")
        pairs = settle(
            narrow.unionByName(smallest.select("node", F.col("low").alias("other"))).where("node != other").distinct()
        )
        before, mark = mark, _mark(pairs)
        if mark == before:
            break
    stars = pairs.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _mark(pairs: DataFrame) -> tuple:
    """Row count and order-free checksum of the links, to see when nothing moves any more."""
    row = pairs.agg(
        F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node, other))").alias("x"), F.sum(F.expr("other % 1000003"))
    ).first()
    return tuple(row)
