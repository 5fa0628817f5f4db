"""Stage-to-stage jobs and the whole segmentation run.

The run writes each stage so that it can restart from any of them:

``receipt logs -> transactions_raw -> transactions (+ cleaning_report)
-> product_features -> product_clusters (+ cluster_profiles, scores, centres)
-> report tables``.

Stages go under ``output_dir`` (by default the ``stages`` folder of the
session's shared checkpoint folder) and replace earlier copies.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning, features, pca, reports, scaling, segmentation
from ..schemas import CLUSTER_FEATURES, PRODUCT_FEATURE_COLUMNS, PRODUCT_FEATURES_SCHEMA, TEXT_LINES_SCHEMA
from ..session import read_table, stage_dir
from ..sources import receipt_logs
from ..sources.stages import conform, read_csv_stage, read_parquet_stage, write_csv_stage, write_parquet_stage
from . import receipts

YEAR = 2025


def _text_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported transactions stage, read with its declared all-text schema."""
    return conform(read_table(spark, data_dir, "line_exports"), TEXT_LINES_SCHEMA, "transactions_raw_text")


def clean_and_audit(raw: DataFrame, out: str, year: int = YEAR) -> DataFrame:
    """Write the clean stage and its audit from one grading of the raw rows."""
    graded = cleaning.graded_lines(raw, year).persist(StorageLevel.MEMORY_AND_DISK)
    columns = [c for c in graded.columns if c not in ("n", "reason")]
    flag_type = dict(raw.dtypes).get("is_excise", "string")
    clean = cleaning.finish_clean(graded, columns, flag_type)
    write_parquet_stage(clean, f"{out}/transactions")
    write_parquet_stage(cleaning.report_from_graded(graded), f"{out}/cleaning_report")
    graded.unpersist()
    return read_parquet_stage(raw.sparkSession, f"{out}/transactions", "transactions")


def raw_stage_to_clean_stage(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR) -> DataFrame:
    """Restart from the raw stage: clean it, write the clean stage and its audit."""
    return clean_and_audit(_text_stage(spark, data_dir), stage_dir(spark, output_dir), year)


def _write_features(clean: DataFrame, out: str) -> DataFrame:
    write_parquet_stage(features.product_features(clean), f"{out}/product_features")
    stage = read_parquet_stage(clean.sparkSession, f"{out}/product_features", "product_features_any")
    return stage.select(*PRODUCT_FEATURE_COLUMNS).orderBy(F.desc("total_revenue"), F.asc("product_code"))


def clean_stage_to_feature_stage(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR) -> DataFrame:
    """Build the product feature stage from the cleaned transactions and write it."""
    out = stage_dir(spark, output_dir)
    return _write_features(clean_and_audit(_text_stage(spark, data_dir), out, year), out)


def cluster_stage(products: DataFrame, out: str, **kwargs) -> DataFrame:
    """Validate, segment (excise apart) and write clusters, profiles, scores and centres."""
    run = segmentation.run_segmentation(products, by_excise=True, **kwargs)
    clustered = products.join(run.labels, "product_code").select(
        *products.columns, "segment_group", F.col("cluster").cast(T.IntegerType())
    )
    write_parquet_stage(clustered, f"{out}/product_clusters")
    write_parquet_stage(segmentation.profiles(products, run.labels, with_group=True), f"{out}/cluster_profiles")
    write_parquet_stage(run.scores, f"{out}/cluster_scores")
    write_parquet_stage(run.centres, f"{out}/cluster_centres")
    write_parquet_stage(run.stats, f"{out}/scaling_stats")
    if run.labelled is not None:
        run.labelled.unpersist()
    spark = products.sparkSession
    return spark.read.parquet(f"{out}/product_clusters").orderBy(F.desc("total_revenue"), F.asc("product_code"))


def feature_stage_to_cluster_stage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Restart from the feature stage: segment products and write the cluster stages."""
    products = conform(read_table(spark, data_dir, "feature_exports"), PRODUCT_FEATURES_SCHEMA, "product_features")
    return cluster_stage(products, stage_dir(spark, output_dir))


def export_stage_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR) -> DataFrame:
    """Write the five stages as headered UTF-8 CSV and report the rows written."""
    out = stage_dir(spark, output_dir) + "/csv"
    parquet_out = stage_dir(spark, output_dir)
    raw = _text_stage(spark, data_dir)
    clean = cleaning.clean_transactions(raw, year)
    clusters = feature_stage_to_cluster_stage(spark, data_dir, output_dir)
    profiles = spark.read.parquet(f"{parquet_out}/cluster_profiles").orderBy(F.desc("total_revenue"), F.asc("cluster"))
    stages = {
        "transactions_raw": raw,
        "transactions": clean,
        "product_features": features.product_features(clean),
        "product_clusters": clusters,
        "cluster_profiles": profiles,
    }
    rows = []
    for name, df in stages.items():
        write_csv_stage(df, f"{out}/{name}")
        rows.append((name, read_csv_stage(spark, f"{out}/{name}", df.schema).count()))
    return spark.createDataFrame(rows, "stage string, rows bigint")


def _write_reports(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    rows = []
    for name, df in tables.items():
        write_parquet_stage(df, f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table string, rows bigint")


def report_tables(products: DataFrame, labels: DataFrame, run: segmentation.Segmentation) -> dict[str, DataFrame]:
    """The numbers behind every chart of the segmentation report."""
    points = scaling.scale_features(products, validate=False).points
    comps = pca.fit_components(points, len(CLUSTER_FEATURES))
    long_scaled = points.select(F.posexplode("scaled").alias("position", "value")).select(
        F.element_at(F.array(*[F.lit(c) for c in CLUSTER_FEATURES]), F.col("position") + 1).alias("feature"), "value"
    )
    spark = products.sparkSession
    return {
        "top_products_by_quantity": reports.top_products_by_quantity(products),
        "top_products_by_revenue": reports.top_products_by_revenue(products),
        "sales_histograms": reports.sales_histograms(products),
        "feature_box_stats": reports.box_stats(long_scaled),
        "feature_correlation": reports.feature_correlation(products),
        "elbow_and_silhouette": run.scores,
        "pca_projection": pca.project(points, comps).join(labels.select("product_code", "cluster"), "product_code").select(
            "product_code", "cluster", "pc1", "pc2"
        ),
        "pca_explained_variance": pca.explained_variance(spark, comps),
        "cluster_sizes": segmentation.cluster_sizes(labels),
    }


def cluster_report_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report job: from clustered products, redo the all-products sweep and write every chart's numbers."""
    out = stage_dir(spark, output_dir)
    products = conform(read_table(spark, data_dir, "feature_exports"), PRODUCT_FEATURES_SCHEMA, "product_features")
    clustered = cluster_stage(products, out)
    labels = clustered.select("product_code", "cluster")
    sweep = segmentation.run_segmentation(products, by_excise=False)
    tables = report_tables(products, labels, sweep)
    result = _write_reports(spark, tables, f"{out}/reports")
    if sweep.labelled is not None:
        sweep.labelled.unpersist()
    return result


def segmentation_run(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR) -> DataFrame:
    """The whole run: logs to raw, clean, feature, cluster and profile stages, audit and reports."""
    out = stage_dir(spark, output_dir)
    logs = receipt_logs.scan_receipt_logs(receipts.deliveries(spark, data_dir))
    raw = receipts.write_raw_stage(logs, f"{out}/transactions_raw")
    clean = clean_and_audit(raw, out, year)
    products = _write_features(clean, out)
    clustered = cluster_stage(products, out)
    labels = clustered.select("product_code", "cluster")
    sweep = segmentation.run_segmentation(products, by_excise=False)
    tables = {
        "cleaning_report": spark.read.parquet(f"{out}/cleaning_report"),
        "dataset_summary": reports.line_summary(clean),
        **report_tables(products, labels, sweep),
    }
    result = _write_reports(spark, tables, f"{out}/reports")
    if sweep.labelled is not None:
        sweep.labelled.unpersist()
    return result
