"""Segmenting products: the k sweep, the choice of k, the final labels and profiles.

A run scales each segment group on its own, fits every (group, k, restart)
candidate together (see ``kmeans``), scores every k's winning fit with the
exact silhouette (see ``silhouette``), keeps the best-silhouette k of each
group (smallest k on ties) and reuses that sweep's fit for the labels: no
refit. Group labels are offset so they never collide (``general`` first,
then ``excise``). A group with fewer than ``k_min + 1`` products is a single
cluster without scaling or scores; an empty group has no cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CLUSTER_FEATURES, PROFILE_COLUMNS
from . import kmeans, scaling, silhouette

GENERAL, EXCISE, ALL = "general", "excise", "all"
GROUP_ORDER = [GENERAL, EXCISE, ALL]

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("segment_group", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("inertia", T.DoubleType()),
        T.StructField("silhouette", T.DoubleType()),
    ]
)


class NotEnoughSamplesError(ValueError):
    """Too few products for the requested range of k."""


@dataclass
class Segmentation:
    """Result of a clustering run.

    ``labels``: product_code, segment_group, cluster.
    ``scores``: segment_group, k, inertia, silhouette (every k swept).
    ``chosen``: segment group -> chosen k (0 for an empty group).
    ``centres``: segment_group, cluster, n_products, centroid, inertia.
    ``stats``: per group scaling statistics (group, feature, position, mean, std, constant).
    ``labelled``: group, product_code, scaled, labels (one label per swept k).
    """

    labels: DataFrame
    scores: DataFrame
    chosen: dict[str, int]
    centres: DataFrame
    stats: DataFrame
    labelled: DataFrame | None


def segment_group(features: DataFrame, by_excise: bool) -> Column:
    """``excise`` for excise goods when segmenting them apart, else ``general`` or ``all``."""
    if not by_excise:
        return F.lit(ALL)
    return F.when(F.coalesce(F.col("is_excise"), F.lit(False)), F.lit(EXCISE)).otherwise(F.lit(GENERAL))


def k_range(n: int, k_min: int, k_max: int) -> list[int]:
    """Candidate k values for ``n`` points: ``k_min`` .. ``min(k_max, n - 1)``."""
    return list(range(k_min, min(k_max, n - 1) + 1))


def cluster_centroids(points: DataFrame, dim: int, key: list[str] | None = None) -> DataFrame:
    """Size, centre and inertia per cluster of ``scaled`` points with a ``cluster`` label."""
    key = key or ["cluster"]
    centres = points.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_products"),
        F.array(*[F.avg(F.col("scaled")[i]) for i in range(dim)]).alias("centroid"),
    )
    # One row per cluster (at most k_max per group): a bounded broadcast.
    sq = F.aggregate(
        F.zip_with("scaled", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    )
    inertia = points.join(F.broadcast(centres.select(*key, "centroid")), key).groupBy(*key).agg(F.sum(sq).alias("inertia"))
    return centres.join(inertia, key).select(*key, "n_products", "centroid", "inertia")


def run_segmentation(
    features: DataFrame,
    by_excise: bool = True,
    k_min: int = 2,
    k_max: int = 10,
    restarts: int = 20,
    seed: int = 42,
    max_iter: int = 300,
    log_transform: bool = True,
    columns: list[str] | None = None,
) -> Segmentation:
    """Scale, sweep k, choose by silhouette and label, per segment group."""
    spark = features.sparkSession
    columns = columns or CLUSTER_FEATURES
    dim = len(columns)
    scaling.require_valid(features, columns, log_transform)
    group_col = segment_group(features, by_excise)
    sizes = {r["g"]: r["count"] for r in features.groupBy(group_col.alias("g")).count().collect()}
    groups = [g for g in GROUP_ORDER if g in ([GENERAL, EXCISE] if by_excise else [ALL])]
    ks = {g: k_range(sizes.get(g, 0), k_min, k_max) for g in groups if sizes.get(g, 0) >= k_min + 1}
    if not by_excise and ALL not in ks:
        raise NotEnoughSamplesError(
            f"Not enough samples: {sizes.get(ALL, 0)} products leave no k between {k_min} and {k_max}"
        )
    ks = {g: v for g, v in ks.items() if v}

    scaled = scaling.scale_features(features, columns, log_transform, group=group_col, validate=False)
    score_rows: list[tuple] = []
    chosen: dict[str, int] = {}
    labelled = None
    if ks:
        points = kmeans.prepare_points(scaled.points.filter(F.col("group").isin(list(ks))))
        fit = kmeans.fit_candidates(points, ks, dim, restarts=restarts, seed=seed, max_iter=max_iter)
        labelled = kmeans.assign_labels(points, fit, ks).persist(StorageLevel.MEMORY_AND_DISK)
        sil = {(r["group"], r["labelling"]): r["silhouette"] for r in silhouette.silhouette_scores(labelled).collect()}
        for g, klist in ks.items():
            best = None
            for i, k in enumerate(klist):
                s = float(sil.get((g, i), 0.0))
                score_rows.append((g, k, float(fit.fits[(g, k)].inertia), s))
                if best is None or s > best[1]:
                    best = (k, s)
            chosen[g] = best[0]
        points.unpersist()

    offsets: dict[str, int] = {}
    offset = 0
    for g in groups:
        n = sizes.get(g, 0)
        if g not in chosen:
            chosen[g] = 1 if n > 0 else 0
        offsets[g] = offset
        offset += chosen[g]

    base = features.select("product_code", group_col.alias("segment_group"))
    label_parts = []
    if labelled is not None:
        picks = F.create_map(*[x for g in ks for x in (F.lit(g), F.lit(ks[g].index(chosen[g])))])
        offs = F.create_map(*[x for g in ks for x in (F.lit(g), F.lit(offsets[g]))])
        label_parts.append(
            labelled.select(
                "product_code",
                F.col("group").alias("segment_group"),
                (F.get("labels", picks[F.col("group")]) + offs[F.col("group")]).cast("int").alias("cluster"),
            )
        )
    small = [g for g in groups if g not in ks and sizes.get(g, 0) > 0]
    if small:
        offs = F.create_map(*[x for g in small for x in (F.lit(g), F.lit(offsets[g]))])
        label_parts.append(
            base.filter(F.col("segment_group").isin(small)).select(
                "product_code", "segment_group", offs[F.col("segment_group")].cast("int").alias("cluster")
            )
        )
    if label_parts:
        labels = label_parts[0]
        for part in label_parts[1:]:
            labels = labels.unionByName(part)
    else:
        labels = spark.createDataFrame([], "product_code string, segment_group string, cluster int")

    scores = spark.createDataFrame(score_rows, SCORES_SCHEMA)
    scaled_labelled = scaled.points.join(labels.withColumnRenamed("segment_group", "group"), ["group", "product_code"])
    centres = cluster_centroids(
        scaled_labelled.filter(F.col("group").isin(list(ks))).withColumnRenamed("group", "segment_group"),
        dim,
        ["segment_group", "cluster"],
    )
    return Segmentation(
        labels=labels, scores=scores, chosen=chosen, centres=centres, stats=scaled.stats, labelled=labelled
    )


def fit_k(features: DataFrame, k: int, restarts: int = 20, seed: int = 42, max_iter: int = 300, columns: list[str] | None = None) -> DataFrame:
    """Partition all products into ``k`` clusters, best of the restarts: product_code, cluster.

    With fewer distinct products than ``k`` there is a cluster for each of those.
    """
    columns = columns or CLUSTER_FEATURES
    points = kmeans.prepare_points(scaling.scale_features(features, columns).points)
    fit = kmeans.fit_candidates(points, {ALL: [k]}, len(columns), restarts=restarts, seed=seed, max_iter=max_iter)
    points.unpersist()
    return kmeans.assign_labels(points, fit, {ALL: [k]}).select("product_code", F.get("labels", F.lit(0)).alias("cluster"))


def assign_products(
    products: DataFrame, labels: DataFrame, centres: DataFrame, stats: DataFrame, by_excise: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Label products by the stored result of a run, without fitting: product_code, segment_group, cluster.

    Features are scaled with the run's own statistics, and a product gets the label
    of its group's nearest centre. A group that the run left whole gives its one
    label, and a group that the run did not have gives null.
    """
    columns = columns or CLUSTER_FEATURES
    scaling.require_valid(products, columns)
    # One row per segment group each: bounded tables, safe to broadcast.
    scale = stats.groupBy(F.col("group").alias("segment_group")).agg(
        F.array_sort(F.collect_list(F.struct("position", "mean", F.when(F.col("constant"), 1.0).otherwise(F.col("std")).alias("std")))).alias("scale")
    )
    known = centres.groupBy("segment_group").agg(F.collect_list(F.struct("cluster", "centroid")).alias("centres"))
    only = labels.groupBy("segment_group").agg(F.min("cluster").alias("only"))
    values = F.array(*[F.log1p(F.col(c).cast("double")) for c in columns])
    rows = products.select("product_code", segment_group(products, by_excise).alias("segment_group"), values.alias("x"))
    for table in (scale, known, only):
        rows = rows.join(F.broadcast(table), "segment_group", "left")
    rows = rows.withColumn("z", F.zip_with("x", "scale", lambda x, s: (x - s["mean"]) / s["std"]))
    distance = lambda c: F.aggregate(F.zip_with("z", c["centroid"], lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)
    nearest = F.array_min(F.transform("centres", lambda c: F.struct(distance(c).alias("distance"), c["cluster"].alias("cluster"))))
    return rows.select("product_code", "segment_group", F.coalesce(nearest["cluster"], "only").alias("cluster"))


def select_optimal_k(scores: DataFrame) -> DataFrame:
    """The row with the highest silhouette, the smallest k on ties: ``k, silhouette``."""
    return scores.orderBy(F.desc("silhouette"), F.asc("k")).limit(1).select("k", "silhouette")


def profiles(features: DataFrame, labels: DataFrame, with_group: bool = False) -> DataFrame:
    """Per cluster: size, unweighted means, revenue and share of all revenue.

    Rows are ordered by total revenue descending, then cluster. The share's
    denominator is a window over the per-cluster rows (one row per cluster).
    """
    key = ["segment_group", "cluster"] if with_group else ["cluster"]
    joined = features.join(labels.select("product_code", *key), "product_code")
    per_cluster = joined.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_products"),
        F.avg("total_quantity_sold").alias("avg_quantity_sold"),
        F.avg("total_revenue").alias("avg_revenue"),
        F.avg("average_price").alias("avg_price"),
        F.avg("transaction_count").alias("avg_transaction_count"),
        F.avg("average_quantity_per_transaction").alias("avg_qty_per_txn"),
        F.avg("revenue_per_transaction").alias("avg_revenue_per_txn"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    everything = Window.partitionBy()
    share = F.try_divide(F.col("total_revenue").cast("double"), F.sum("total_revenue").over(everything))
    columns = (["segment_group"] if with_group else []) + PROFILE_COLUMNS
    return (
        per_cluster.withColumn("revenue_share", share)
        .select(*columns)
        .orderBy(F.desc("total_revenue"), F.asc("cluster"))
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Products per cluster, in label order."""
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_products")).orderBy("cluster")
