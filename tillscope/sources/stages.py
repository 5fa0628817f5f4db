"""Stage tables: written between jobs so a run can resume from any stage.

Stages are written as Parquet for the jobs themselves and as headered UTF-8
CSV for export. Both kinds are read back with a declared schema, so product
codes stay text with their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import PRODUCT_FEATURES_SCHEMA, RAW_LINES_SCHEMA

# Time format of timestamp columns in text stages.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TEXT_TIME_FORMAT,
    "timestampFormat": TEXT_TIME_FORMAT,
}

# Reading: an unquoted empty field is null and a quoted one ("") an empty
# string; a null marker that never occurs keeps the two apart. Quoted text may
# hold line breaks.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}

# Declared column names of each stage; types are those of the schema when one
# is fixed for the stage.
STAGE_SCHEMAS: dict[str, T.StructType] = {
    "transactions_raw": RAW_LINES_SCHEMA,
    "product_features": PRODUCT_FEATURES_SCHEMA,
}


class StageSchemaError(ValueError):
    """A stage lacks a declared column."""


def check_columns(df: DataFrame, required: list[str], stage: str) -> None:
    """Raise :class:`StageSchemaError` unless every required column is present."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise StageSchemaError(f"stage {stage!r} lacks declared column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, stage: str) -> DataFrame:
    """Check and cast ``df`` to a declared schema, in declared column order."""
    check_columns(df, schema.fieldNames(), stage)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet_stage(df: DataFrame, path: str) -> None:
    """Write a stage as Parquet, replacing any earlier copy."""
    df.write.mode("overwrite").parquet(path)


def read_parquet_stage(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Read a Parquet stage; stages with a declared schema are checked and cast."""
    df = spark.read.parquet(path)
    schema = STAGE_SCHEMAS.get(stage)
    return conform(df, schema, stage) if schema is not None else df


def write_csv_stage(df: DataFrame, path: str) -> None:
    """Write a stage as headered UTF-8 CSV with standard quoting, replacing it."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV stage with a declared schema (codes stay text)."""
    return spark.read.options(**_CSV_READ_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def read_stage_table(spark: SparkSession, path: str, stage: str = "product_features", fmt: str = "parquet") -> DataFrame:
    """Resume from a written stage: read it with the stage's declared schema.

    Raises :class:`StageSchemaError` when a declared column is missing.
    """
    schema = STAGE_SCHEMAS[stage]
    if fmt == "csv":
        # Column names come from the header line; values are read typed below.
        check_columns(spark.read.options(**_CSV_READ_OPTIONS).csv(path), schema.fieldNames(), stage)
        return read_csv_stage(spark, path, schema)
    return conform(spark.read.parquet(path), schema, stage)
