"""Validation and scaling of the clustering features.

Scaling is ``log1p`` (optional) followed by a z-score with the *population*
standard deviation, per segment group. The per-group statistics are one row
per group and feature, so joining them back is a broadcast of a table whose
size is fixed by the number of groups, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CLUSTER_FEATURES


class InvalidFeaturesError(ValueError):
    """A clustering feature holds missing, non-finite or (under log1p) negative values."""


def validate_features(features: DataFrame, columns: list[str] | None = None, log_transform: bool = True) -> DataFrame:
    """Per feature: counts of nulls, NaNs, infinities and finite negatives, and validity."""
    columns = columns or CLUSTER_FEATURES
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        aggs += [
            F.count_if(v.isNull()).alias(f"nulls_{i}"),
            F.count_if(F.isnan(v)).alias(f"nans_{i}"),
            F.count_if(F.abs(v) == F.lit(float("inf"))).alias(f"inf_{i}"),
            F.count_if(finite & (v < 0)).alias(f"neg_{i}"),
        ]
    wide = features.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        nulls, nans, infs, negs = (F.col(f"{p}_{i}") for p in ("nulls", "nans", "inf", "neg"))
        valid = (nulls == 0) & (nans == 0) & (infs == 0)
        if log_transform:
            valid = valid & (negs == 0)
        rows.append(
            F.struct(
                F.lit(c).alias("feature"),
                nulls.alias("nulls"),
                nans.alias("nans"),
                infs.alias("infinities"),
                negs.alias("negatives"),
                valid.alias("valid"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def require_valid(features: DataFrame, columns: list[str] | None = None, log_transform: bool = True) -> None:
    """Raise :class:`InvalidFeaturesError` unless every feature is valid."""
    report = validate_features(features, columns, log_transform).collect()
    bad = [r for r in report if not r["valid"]]
    if bad:
        detail = "; ".join(
            f"{r['feature']}: {r['nulls']} null, {r['nans']} NaN, {r['infinities']} infinite, {r['negatives']} negative"
            for r in bad
        )
        hint = " (features must be non-negative when log_transform is on)" if log_transform else ""
        raise InvalidFeaturesError(f"invalid clustering features{hint}: {detail}")


@dataclass
class ScaledFeatures:
    """Scaled vectors and the statistics that produced them.

    ``points``: ``group, product_code, scaled array<double>``;
    ``stats``: ``group, feature, position, mean, std, constant``.
    """

    points: DataFrame
    stats: DataFrame
    columns: list[str]


def _transformed(columns: list[str], log_transform: bool) -> list[Column]:
    out = []
    for c in columns:
        v = F.col(c).cast("double")
        out.append((F.log1p(v) if log_transform else v).alias(c))
    return out


def scale_features(
    features: DataFrame,
    columns: list[str] | None = None,
    log_transform: bool = True,
    group: Column | None = None,
    validate: bool = True,
) -> ScaledFeatures:
    """``log1p`` then population z-scores, fitted separately within each group.

    A constant feature (all values equal within the group) scales to 0.
    """
    columns = columns or CLUSTER_FEATURES
    if validate:
        require_valid(features, columns, log_transform)
    group = group if group is not None else F.lit("all")
    base = features.select(group.alias("group"), "product_code", *_transformed(columns, log_transform))
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"), (F.max(c) == F.min(c)).alias(f"{c}__const")]
    wide = base.groupBy("group").agg(*aggs)
    stats = wide.select(
        "group",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(i).alias("position"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__std").alias("std"),
                        F.col(f"{c}__const").alias("constant"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s"),
    ).select("group", "s.*")
    # One row per group: a bounded table, safe to broadcast.
    joined = base.join(F.broadcast(wide), "group")
    scaled = F.array(
        *[
            F.when(F.col(f"{c}__const"), F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std"))
            for c in columns
        ]
    )
    points = joined.select("group", "product_code", scaled.alias("scaled"))
    return ScaledFeatures(points=points, stats=stats, columns=list(columns))
