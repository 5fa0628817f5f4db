"""Jobs over the product feature stage (``feature_exports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pca, reports, scaling, segmentation, silhouette
from ..schemas import CLUSTER_FEATURES, PRODUCT_FEATURE_COLUMNS, PRODUCT_FEATURES_SCHEMA
from ..session import read_table, stage_dir
from ..sources.stages import conform, read_parquet_stage, read_stage_table as read_stage, write_parquet_stage
from . import lines

# Number of segments for the single-k fit when none is given.
DEFAULT_K = 4


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product feature stage, checked against its declared schema."""
    return conform(read_table(spark, data_dir, "feature_exports"), PRODUCT_FEATURES_SCHEMA, "product_features")


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, non-finite and negative counts per clustering feature."""
    return scaling.validate_features(product_table(spark, data_dir))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one table of a job's result and return it as read back."""
    write_parquet_stage(df, f"{folder}/{name}")
    return read_parquet_stage(df.sparkSession, f"{folder}/{name}", name)


def store_run(run: segmentation.Segmentation, folder: str) -> segmentation.Segmentation:
    """Write a run's labels, k scores, centres and scaling statistics, and return it as read back."""
    stored = {name: _stored(getattr(run, name), folder, name) for name in ("labels", "scores", "centres", "stats")}
    if run.labelled is not None:
        run.labelled.unpersist()
    return segmentation.Segmentation(chosen=run.chosen, labelled=None, **stored)


def scale_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scaled feature vector of every product (all scaled together); writes the scaling statistics beside it."""
    folder = f"{stage_dir(spark, output_dir)}/scaled_features"
    scaled = scaling.scale_features(product_table(spark, data_dir))
    _stored(scaled.stats, folder, "stats")
    return _stored(scaled.points.select("product_code", "scaled"), folder, "points")


def cluster_products_run(spark: SparkSession, data_dir: str, **kwargs) -> segmentation.Segmentation:
    """The all-products clustering run."""
    return segmentation.run_segmentation(product_table(spark, data_dir), by_excise=False, **kwargs)


def segmented_run(spark: SparkSession, data_dir: str, **kwargs) -> segmentation.Segmentation:
    """The segmented run (excise goods apart)."""
    return segmentation.run_segmentation(product_table(spark, data_dir), by_excise=True, **kwargs)


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = 42, restarts: int = 20) -> DataFrame:
    """K-Means partition of all products into ``k`` segments, best of the restarts."""
    return segmentation.fit_k(product_table(spark, data_dir), k, restarts=restarts, seed=seed)


def cluster_products(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labels of the all-products run; writes its k scores, centres and scaling statistics beside them."""
    run = store_run(cluster_products_run(spark, data_dir), f"{stage_dir(spark, output_dir)}/all_products_run")
    return run.labels.select("product_code", "cluster")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, size and inertia of each all-products cluster."""
    run = cluster_products_run(spark, data_dir)
    return run.centres.select("cluster", "n_products", "centroid", "inertia")


def _labelled_from(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    scaled = scaling.scale_features(product_table(spark, data_dir), validate=False).points
    return scaled.join(labels.select("product_code", "cluster"), "product_code").select(
        "group", "product_code", "scaled", F.array(F.col("cluster")).alias("labels")
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the all-products labelling."""
    labels = cluster_products(spark, data_dir)
    labelled = _labelled_from(spark, data_dir, labels)
    k = labels.select(F.count_distinct("cluster")).scalar()
    return silhouette.silhouette_scores(labelled).select(k.cast("int").alias("k"), "silhouette")


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette estimate of the all-products labelling from a sample of products."""
    labels = cluster_products(spark, data_dir)
    labelled = _labelled_from(spark, data_dir, labels)
    k = labels.select(F.count_distinct("cluster")).scalar()
    return silhouette.sampled_silhouette(labelled).select(
        k.cast("int").alias("k"), "silhouette_estimate", "sampled_products"
    )


def evaluate_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette for every k of the all-products sweep."""
    return cluster_products_run(spark, data_dir).scores.select("k", "inertia", "silhouette").orderBy("k")


def select_optimal_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen number of segments and its silhouette."""
    return segmentation.select_optimal_k(cluster_products_run(spark, data_dir).scores)


def segmented_clustering(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labels of the segmented run; writes its k scores, centres and scaling statistics beside them."""
    run = store_run(segmented_run(spark, data_dir), f"{stage_dir(spark, output_dir)}/segmented_run")
    return run.labels.select("product_code", "segment_group", "cluster")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the all-products segments."""
    products = product_table(spark, data_dir)
    return segmentation.profiles(products, cluster_products(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per all-products segment."""
    return segmentation.cluster_sizes(cluster_products(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the segmented run's clusters."""
    products = product_table(spark, data_dir)
    return segmentation.profiles(products, segmented_run(spark, data_dir).labels, with_group=True)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of every product, with its segmented-run label."""
    products = product_table(spark, data_dir)
    labels = segmented_run(spark, data_dir).labels
    return project_labelled(products, labels)


def project_labelled(products: DataFrame, labels: DataFrame) -> DataFrame:
    """PCA of all products scaled together, joined to ``labels`` (needs ``cluster``)."""
    if "cluster" not in labels.columns:
        raise ValueError("the labels have no 'cluster' column")
    points = scaling.scale_features(products, validate=False).points
    comps = pca.fit_components(points, len(CLUSTER_FEATURES))
    projected = pca.project(points, comps)
    return projected.join(labels.select("product_code", "cluster"), "product_code").select(
        "product_code", "cluster", "pc1", "pc2"
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratios of the first two components."""
    points = scaling.scale_features(product_table(spark, data_dir)).points
    return pca.explained_variance(spark, pca.fit_components(points, len(CLUSTER_FEATURES)))


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 histograms of product units and revenue."""
    return reports.sales_histograms(product_table(spark, data_dir))


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each scaled clustering feature."""
    points = scaling.scale_features(product_table(spark, data_dir)).points
    long_values = points.select(
        F.posexplode("scaled").alias("position", "value")
    ).select(
        F.element_at(F.array(*[F.lit(c) for c in CLUSTER_FEATURES]), F.col("position") + 1).alias("feature"), "value"
    )
    return reports.box_stats(long_values)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of unscaled clustering features."""
    return reports.feature_correlation(product_table(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each unscaled clustering feature."""
    return reports.approx_quantiles(product_table(spark, data_dir))


def read_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature stage read with its declared schema, in stored order."""
    stage = read_stage(spark, f"{data_dir.rstrip('/')}/feature_exports.parquet", "product_features")
    return stage.select(*PRODUCT_FEATURE_COLUMNS).orderBy(F.desc("total_revenue"), F.asc("product_code"))


def segment_k_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elbow and silhouette curve of each segment group of the segmented run."""
    return segmented_run(spark, data_dir).scores.orderBy("segment_group", "k")


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, size and inertia of each cluster of the segmented run, in its group's scaled space."""
    return segmented_run(spark, data_dir).centres.orderBy("cluster")


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each log1p feature, per segment group."""
    products = product_table(spark, data_dir)
    stats = scaling.scale_features(products, group=segmentation.segment_group(products, by_excise=True)).stats
    return stats.select(
        F.col("group").alias("segment_group"), "feature", "position", "mean", "std", "constant"
    ).orderBy("segment_group", "position")


def assign_new_products(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label products that only occur in the sales lines with the stored segmented run of the product stage."""
    known = product_table(spark, data_dir)
    run = store_run(segmented_run(spark, data_dir), f"{stage_dir(spark, output_dir)}/assigned_run")
    new = lines.product_features(spark, data_dir).join(known.select("product_code"), "product_code", "left_anti")
    assigned = segmentation.assign_products(new, run.labels, run.centres, run.stats)
    old = run.labels.select("product_code", F.lit(False).alias("is_new"), "segment_group", "cluster")
    return old.unionByName(assigned.select("product_code", F.lit(True).alias("is_new"), "segment_group", "cluster"))
