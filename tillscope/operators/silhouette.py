"""Euclidean silhouette of one or several labellings of the same points.

The silhouette needs every point's mean distance to every cluster, a
quadratic amount of work. Points are hashed into blocks of bounded size; a
task takes one unordered pair of blocks and computes its distance matrix once
in NumPy. Read by rows and by columns, that matrix gives the points of both
blocks their distance sums to the other block's clusters, for every labelling at
once. Pairs are never emitted: the shuffle carries one array of sums per point and
block, and a second aggregation finishes ``a``, ``b`` and ``s`` per point. Each
point is copied once per block, so no task ever holds more than two blocks.

Distances are plain (not squared) Euclidean. A point alone in its cluster
scores 0, as does a point with ``a = b = 0``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points per block: a task holds at most two blocks and one block-pair
# distance matrix (BLOCK_SIZE squared doubles, 32 MiB).
BLOCK_SIZE = 2048
# Sampled estimates score this many points (all of them below it).
SAMPLE_TARGET = 10_000

_PARTIAL_SCHEMA = "group string, product_code string, labels array<int>, sums array<double>"


def _pairs(labelled: DataFrame, block_count: int, scored: Column) -> DataFrame:
    """Every point once for each block it is held against, keyed by the pair of blocks, the lower first."""
    block = F.pmod(F.xxhash64("product_code", F.lit("silhouette-block")), F.lit(block_count)).cast("int")
    base = labelled.select("group", "product_code", "scaled", "labels", scored.alias("scored"), block.alias("block"))
    copies = base.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))
    return copies.select(
        "group", "product_code", "scaled", "labels", "scored",
        F.least("block", "other").alias("lb"), F.greatest("block", "other").alias("rb"), (F.col("block") <= F.col("other")).alias("is_left"),
    )


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] - 2.0 * (x @ y.T) + (y * y).sum(1)[None, :]
    return np.sqrt(np.maximum(squares, 0.0, out=squares), out=squares)


def _block_pair_sums(first_cluster: list[int], clusters: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per scored point of a pair of blocks: summed distances to each cluster's members in the other block.

    Sums of all labellings lie side by side, each beginning at its ``first_cluster``.
    """

    nothing = pd.DataFrame(columns=["group", "product_code", "labels", "sums"])

    def membership(points: pd.DataFrame) -> np.ndarray:
        held = np.zeros((len(points), clusters))
        labels = np.stack(points["labels"].to_numpy())
        places = labels + np.array(first_cluster[: labels.shape[1]])  # a small group may have fewer labellings
        held[np.arange(len(points))[:, None], places] = 1.0
        return held

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["is_left"]], pdf[~pdf["is_left"]]]
        if pdf["lb"].iloc[0] == pdf["rb"].iloc[0]:
            pairs = [(sides[0], sides[0])]
        elif sides[0].empty or sides[1].empty:
            return nothing
        else:
            pairs = [(sides[0], sides[1]), (sides[1], sides[0])]
        points_of = lambda side: np.stack(side["scaled"].to_numpy())
        whole = None
        if len(pairs) == 1 or pdf["scored"].all():  # one matrix serves all points of both sides
            whole = _distances(*map(points_of, pairs[0]))
            if len(pairs) == 1:
                np.fill_diagonal(whole, 0.0)
        found = []
        for i, (points, others) in enumerate(pairs):
            wanted = points["scored"].to_numpy(dtype=bool)
            if not wanted.any():
                continue
            points = points[wanted]
            distance = _distances(points_of(points), points_of(others)) if whole is None else (whole.T if i else whole)[wanted]
            found.append(points[["group", "product_code", "labels"]].assign(sums=list(distance @ membership(others))))
        return pd.concat(found, ignore_index=True) if found else nothing

    return sums


def point_silhouettes(labelled: DataFrame, scored: Column | None = None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Silhouette ``s`` of each point, or of the ``scored`` ones, under each labelling.

    ``labelled``: ``group, product_code, scaled array<double>, labels array<int>``.
    Points are compared only within their group. Returns
    ``group, product_code, labelling, s``.
    """
    # One row per group, labelling and cluster.
    members = labelled.select("group", F.posexplode("labels").alias("labelling", "cluster")).groupBy("group", "labelling", "cluster").agg(F.count(F.lit(1)).alias("members")).collect()
    labellings = max((r.labelling for r in members), default=-1) + 1
    widths = [max(r.cluster for r in members if r.labelling == i) + 1 for i in range(labellings)]
    first_cluster = [sum(widths[:i]) for i in range(labellings)]
    n = max((sum(r.members for r in members if (r.group, r.labelling) == key) for key in {(r.group, r.labelling) for r in members}), default=0)
    block_count = max(1, math.ceil(n / block_size))
    pairs = _pairs(labelled, block_count, F.lit(True) if scored is None else scored)
    partial = pairs.groupBy("group", "lb", "rb").applyInPandas(_block_pair_sums(first_cluster, sum(widths)), _PARTIAL_SCHEMA)
    sizes = labelled.sparkSession.createDataFrame(
        [(r.group, first_cluster[r.labelling] + r.cluster, r.labelling, r.cluster, r.members) for r in members],
        "group string, place int, labelling int, cluster int, members long",
    )
    per_cluster = (
        partial.select("group", "product_code", "labels", F.posexplode("sums").alias("place", "dist_sum"))
        .join(F.broadcast(sizes), ["group", "place"])
        .groupBy("group", "product_code", "labelling", "cluster", "members", (F.get("labels", F.col("labelling")) == F.col("cluster")).alias("is_own"))
        .agg(F.sum("dist_sum").alias("dist_sum"))
    )
    is_own = F.col("is_own")
    result = per_cluster.groupBy("group", "product_code", "labelling").agg(
        F.max(F.when(is_own, F.col("members"))).alias("own_members"),
        F.max(F.when(is_own, F.col("dist_sum"))).alias("own_sum"),
        F.min(F.when(~is_own, F.col("dist_sum") / F.col("members"))).alias("b"),
    )
    a = F.col("own_sum") / (F.col("own_members") - 1)
    b = F.col("b")
    s = (
        F.when((F.col("own_members") <= 1) | b.isNull(), F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return result.select("group", "product_code", "labelling", s.alias("s"))


def silhouette_scores(labelled: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Mean silhouette per group and labelling: ``group, labelling, silhouette``."""
    return (
        point_silhouettes(labelled, block_size=block_size)
        .groupBy("group", "labelling")
        .agg(F.avg("s").alias("silhouette"))
    )


def sampled_silhouette(labelled: DataFrame, target: int = SAMPLE_TARGET, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Silhouette estimate from about ``target`` points scored against all points.

    Below ``target`` points every point is scored and the value is exact.
    The sample is a hash sample of product codes, so it is reproducible.
    Returns ``group, labelling, silhouette_estimate, sampled_products``.
    """
    n = labelled.count()
    fraction = 1.0 if n <= target else target / n
    scored = None
    if fraction < 1.0:
        u = (F.pmod(F.xxhash64("product_code", F.lit("silhouette-sample")), F.lit(1 << 30)) / float(1 << 30))
        scored = u < F.lit(fraction)
    scores = point_silhouettes(labelled, scored=scored, block_size=block_size)
    return scores.groupBy("group", "labelling").agg(
        F.avg("s").alias("silhouette_estimate"), F.count(F.lit(1)).alias("sampled_products")
    )
