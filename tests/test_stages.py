"""Stage tables: text round trips, declared schemas and the stage jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillscope.plans import clusters, pipeline
from tillscope.schemas import PRODUCT_FEATURES_SCHEMA
from tillscope.sources import stages


def test_csv_round_trip_keeps_codes_and_text(spark, scratch_dir):
    # Made-up rows with leading zeros, quotes, commas, outer spaces and nulls.
    rows = [("0357330", ' say "hi", ok ', None, 1.5), ("0000017", "", "x", None)]
    df = spark.createDataFrame(rows, "product_code string, product_name string, note string, v double")
    stages.write_csv_stage(df, f"{scratch_dir}/t")
    back = stages.read_csv_stage(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_feature_stage_schema_is_checked(spark, sf001, scratch_dir):
    products = clusters.product_table(spark, sf001)
    products.drop("monthly_cv").write.parquet(f"{scratch_dir}/broken")
    with pytest.raises(stages.StageSchemaError, match="monthly_cv"):
        stages.read_stage_table(spark, f"{scratch_dir}/broken")
    products.write.parquet(f"{scratch_dir}/ok")
    back = stages.read_stage_table(spark, f"{scratch_dir}/ok")
    assert back.schema == PRODUCT_FEATURES_SCHEMA
    assert back.filter(F.col("product_code").startswith("0")).count() == products.filter(
        F.col("product_code").startswith("0")
    ).count()


def test_clean_stage_and_audit_agree(spark, sf001, scratch_dir):
    clean = pipeline.raw_stage_to_clean_stage(spark, sf001, output_dir=scratch_dir)
    audit = spark.read.parquet(f"{scratch_dir}/cleaning_report").first()
    assert audit.rows_out == clean.count()
    assert audit.rows_in == sum(audit[c] for c in audit.asDict() if c not in ("rows_in",))


def test_export_stage_tables(spark, tiny, scratch_dir):
    result = {r.stage: r.rows for r in pipeline.export_stage_tables(spark, tiny, output_dir=scratch_dir).collect()}
    assert set(result) == {"transactions_raw", "transactions", "product_features", "product_clusters", "cluster_profiles"}
    assert result["transactions_raw"] == spark.read.parquet(f"{tiny}/line_exports.parquet").count()
    assert result["product_clusters"] == spark.read.parquet(f"{tiny}/feature_exports.parquet").count()
