"""Near-duplicate vectors: a tiled cosine comparison that reads principal components first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import settle
from eventlake.operators.components import connected_components

# Vectors on each side of a tile; a task holds two sides.
TILE_ROWS = 8192
# Pairs whose dot products are held at a time.
PAIRS_AT_ONCE = 1 << 18
# Rounding error allowed for before a pair is decided on the vectors as given.
SLACK = 1e-9


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors scaled to length 1, as a matrix; missing trailing components are 0."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of all unit vectors, the one that holds most of their length first.

    Only ``width`` squared sums reach the driver.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(batch["vector"], width)
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(width * width), "total": total.ravel()})

    sums = vectors.select("vector").mapInPandas(moments, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    matrix = np.zeros(width * width)
    for cell, total in sums.collect():
        matrix[cell] = total
    return np.linalg.eigh(matrix.reshape(width, width))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row pairs (i, j) of two sets of vectors whose dot product may reach ``least``, with the product.

    Components are added a quarter at a time.  What is still missing cannot
    exceed the product of the lengths of both remainders, so a pair is dropped
    as soon as that cannot lift it to ``least``.
    """
    width = a.shape[1]
    edges = [*range(0, width, max(4, -(-width // 4))), width]
    rest_a, rest_b = (
        np.sqrt(np.maximum(np.stack([(x[:, e:] ** 2).sum(axis=1) for e in edges[1:]]), 0)) for x in (a, b)
    )
    product = a[:, : edges[1]] @ b[:, : edges[1]].T
    i, j = np.nonzero(product + rest_a[0][:, None] * rest_b[0] >= least)
    if 4 * len(i) > product.size:
        product += a[:, edges[1] :] @ b[:, edges[1] :].T
        i, j = np.nonzero(product >= least)
        return i, j, product[i, j]
    dots = product[i, j]
    for k in range(1, len(edges) - 1):
        part = slice(edges[k], edges[k + 1])
        dots = dots + np.einsum("ij,ij->i", a[i, part], b[j, part])
        open_ = dots + rest_a[k][i] * rest_b[k][j] >= least
        i, j, dots = i[open_], j[open_], dots[open_]
    return i, j, dots


def join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each pair (i, j); ``group`` names every row's group by its smallest member."""
    while True:
        low, high = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def _compare(axes: np.ndarray, threshold: float):
    """Compare the two sides of a tile; a row per linked vector with its links and the smallest id it reaches here."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("first_id", ignore_index=True)
        ids, copies = tile["first_id"].to_numpy(), tile["copies"].to_numpy()
        given = unit_rows(tile["vector"], len(axes))
        turned = given @ axes
        inside = (tile["low"] == tile["high"]).iloc[0]
        left = np.flatnonzero(tile["side"] == tile["low"])
        right = left if inside else np.flatnonzero(tile["side"] == tile["high"])
        links, group = np.zeros(len(ids)), np.arange(len(ids))
        step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
        for at in range(0, len(left), step):
            rows = left[at : at + step]
            i, j, dots = close_pairs(turned[rows], turned[right], threshold - SLACK)
            i, j = rows[i], right[j]
            unsure = np.abs(dots - threshold) <= SLACK
            dots[unsure] = np.einsum("ij,ij->i", given[i[unsure]], given[j[unsure]])
            found = (dots >= threshold) & ((i < j) if inside else True)
            i, j = i[found], j[found]
            links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            join_groups(group, i, j)
        return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "reached": ids[group]})[links > 0]

    return run


def near_duplicate_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what the links connect.

    Returns a row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether it is that smallest one).

    Equal vectors are compared once.  All others are compared in tiles of two
    sides with at most about ``TILE_ROWS`` vectors each, so the work grows with
    the square of the number of different vectors while a task's memory does
    not grow.

    A vector that is null, empty, all zero, or holds a null or non-finite
    component links with nothing, and so does a row without id, which has a
    null component and is kept.  Shorter vectors count as followed by zeros.  A
    repeated row counts as another vector; an empty table gives no rows.
    """
    given = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = F.expr(
        "id is not null and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    classes = settle(
        given.where(usable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    number, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    sides = max(1, -(-number // TILE_ROWS))
    axes = principal_axes(classes, width or 1)
    tiles = (
        classes.withColumn("side", F.expr(f"int(pmod(xxhash64(first_id), {sides}))"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
        .select("*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    found = settle(
        tiles.groupBy("low", "high").applyInPandas(_compare(axes, threshold), "id long, links long, reached long")
    )
    groups = connected_components(found.select("id", "reached"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = (
        classes.join(links, F.col("first_id") == F.col("id"), "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first_id").alias("component"),
        )
    )
    lone = given.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")
    )
    linked = given.where(usable).join(members, "vector", "left").select("id", "n_links", "component")
    return linked.unionByName(lone).select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )
