"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillscope.session import shared_dir


def fresh_folder(df: DataFrame, kind: str) -> str:
    """A new path for one run's files below the shared checkpoint folder."""
    return f"{shared_dir(df.sparkSession)}/{kind}/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """The table written to shared storage and read back.

    This cuts the lineage, so the loss of an executor costs no recomputation, and
    lets Spark plan what follows by the table's measured size.
    """
    path = fresh_folder(df, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
