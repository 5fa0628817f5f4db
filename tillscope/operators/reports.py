"""Report tables: rankings, headline counts, descriptions and distributions.

These are the numbers behind the charts of a segmentation report, returned
as DataFrames. All are aggregations with bounded output; the only rows that
reach one task are the already-aggregated ones (one per feature, bin or
column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CLUSTER_FEATURES

QUARTILES = [0.25, 0.5, 0.75]


def top_products(features: DataFrame, by: str, n: int = 15, extra: list[str] | None = None) -> DataFrame:
    """The ``n`` products highest on ``by``, ties by code, with their 1-based rank."""
    columns = ["product_code", "product_name", *(extra or [by])]
    top = features.orderBy(F.desc(by), F.asc("product_code")).limit(n).select(*columns)
    ranked = top.withColumn("rank", F.row_number().over(_rank_window(by)).cast(T.IntegerType()))
    return ranked.select("rank", *columns)


def _rank_window(by: str) -> WindowSpec:
    # Ranks the n rows kept by the limit above; the frame holds n rows only.
    return Window.orderBy(F.desc(by), F.asc("product_code"))


def top_products_by_quantity(features: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products that sold the most units."""
    return top_products(features, "total_quantity_sold", n)


def top_products_by_revenue(features: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products that earned the most, with units and receipts."""
    return top_products(
        features, "total_revenue", n, ["total_quantity_sold", "total_revenue", "transaction_count"]
    )


def line_summary(lines: DataFrame) -> DataFrame:
    """Headline counts: lines, log files, receipts and products (codes as exact text)."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("transaction_uid").alias("receipts"),
        F.count_distinct("product_code").alias("products"),
    )


# ---------------------------------------------------------------- describe

def describe_lines(clean: DataFrame) -> DataFrame:
    """One row per column: counts, top value, mean, quartiles, extremes, spread.

    Text and flag columns are unpivoted to (column, value) and counted by
    value with map-side combining, so the most frequent value of a column is
    found without gathering the column in one place. Numeric columns get
    exact quartiles with linear interpolation from :func:`exact_quantiles`.
    Times are described as seconds since 1970-01-01 wall-clock.
    """
    dtypes = dict(clean.dtypes)
    text_cols = [c for c in clean.columns if dtypes[c] in ("string", "boolean")]
    num_cols = [c for c in clean.columns if c not in text_cols]

    def as_number(c: str) -> Column:
        if dtypes[c].startswith("timestamp"):
            # Wall-clock seconds since 1970-01-01, whatever the session time zone.
            ts = F.col(c).cast("timestamp_ntz")
            days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
            seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
            return (days.cast("double") * 86400 + seconds).alias(c)
        return F.col(c).cast("double").alias(c)

    parts = []
    if text_cols:
        texts = clean.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in text_cols])
            ).alias("kv")
        ).select("kv.*")
        counts = texts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = F.min(
            F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
        )
        text_stats = counts.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("count"),
            F.count("value").alias("distinct_values"),
            best.alias("best"),
        )
        parts.append(
            text_stats.select(
                "column_name",
                F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                F.col("distinct_values").cast("long"),
                F.col("best.value").alias("top"),
                (-F.col("best.neg")).cast("long").alias("freq"),
                *[F.lit(None).cast("double").alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max", "std")],
            )
        )
    if num_cols:
        numbers = clean.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), as_number(c).alias("value")) for c in num_cols])
            ).alias("kv")
        ).select("kv.*")
        # Nulls stay as their own group so every column keeps a row.
        counts = numbers.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        v = F.col("value")
        n = F.when(v.isNotNull(), F.col("n"))
        total = F.coalesce(F.sum(n), F.lit(0))
        mean = F.sum(v * n) / total
        # Sample variance from frequency-weighted sums, centred on the mean to keep precision.
        stats = counts.groupBy("column_name").agg(
            total.alias("count"),
            mean.alias("mean"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        )
        quartiles = exact_quantiles(numbers.filter(v.isNotNull()), "column_name", QUARTILES)
        stats = stats.join(quartiles, "column_name", "left").withColumn("q", F.array("q0", "q1", "q2"))
        # One row per column: a bounded broadcast.
        spread = (
            counts.join(F.broadcast(stats.select("column_name", "mean", "count")), "column_name")
            .groupBy("column_name")
            .agg(
                F.sqrt(F.try_divide(F.sum(n * (v - F.col("mean")) * (v - F.col("mean"))), F.first("count") - 1)).alias(
                    "std"
                )
            )
        )
        numeric = stats.join(spread, "column_name", "left")
        is_time = F.col("column_name").isin([c for c in num_cols if dtypes[c].startswith("timestamp")])
        parts.append(
            numeric.select(
                "column_name",
                F.col("count").cast("long"),
                F.lit(None).cast("long").alias("distinct_values"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("freq"),
                "mean",
                "min",
                F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"),
                "max",
                F.when(~is_time, F.col("std")).alias("std"),
            )
        )
    described = parts[0]
    for part in parts[1:]:
        described = described.unionByName(part)
    # The rows come from the table's columns, so a table without lines has them too.
    columns = clean.sparkSession.createDataFrame([(c, c in text_cols) for c in clean.columns], "column_name string, is_text boolean")
    return columns.join(described, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("distinct_values", F.when(F.col("is_text"), 0)).cast("long").alias("distinct_values"),
        *described.columns[3:],
    )


# ------------------------------------------------------- feature reports


def feature_correlation(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of features; null when either is constant."""
    columns = columns or CLUSTER_FEATURES
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(F.stddev_pop(a).alias(f"sd_{i}"))
        for j, b in enumerate(columns):
            if j >= i:
                aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cov_{i}_{j}"))
    wide = features.agg(*aggs)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            r = F.when((sd_a > 0) & (sd_b > 0), F.try_divide(F.col(f"cov_{lo}_{hi}"), sd_a * sd_b))
            rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def sales_histograms(features: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width log10 histograms of product units and revenue, all bins listed."""
    metrics = ["total_quantity_sold", "total_revenue"]
    values = features.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("mv")
    ).select("mv.*")
    logs = values.filter(F.col("value") > 0).select("metric", F.log10("value").alias("v"))
    ranges = logs.groupBy("metric").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    # One row per metric: bounded, so broadcasting it back is safe.
    width = (F.col("hi") - F.col("lo")) / bins
    guess = F.floor((F.col("v") - F.col("lo")) / width).cast("int")

    def edge(k: Column) -> Column:
        return F.col("lo") + k * width

    fixed = (
        F.when(F.col("v") < edge(guess), guess - 1)
        .when(F.col("v") >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    binned = logs.join(F.broadcast(ranges), "metric").select(
        "metric",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).alias("bin"),
    )
    counts = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select(
        "metric",
        "lo",
        "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    )
    return all_bins.join(counts, ["metric", "bin"], "left").select(
        "metric",
        F.col("bin").cast("int"),
        F.pow(F.lit(10.0), lower).alias("lower"),
        F.pow(F.lit(10.0), upper).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def unpivot_features(df: DataFrame, columns: list[str], key: str = "product_code") -> DataFrame:
    """Long form ``(key, feature, value)`` of the given numeric columns."""
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(key, F.explode(F.array(*cells)).alias("fv")).select(key, "fv.*")


def box_stats(long_values: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts per feature of ``(feature, value)`` rows."""
    quart = exact_quantiles(long_values.filter(F.col("value").isNotNull()), "feature", QUARTILES)
    # One row per feature: bounded, so broadcasting it back is safe.
    fences = quart.select(
        "feature",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value")
    return (
        long_values.join(F.broadcast(fences), "feature")
        .groupBy("feature", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(v >= low, v)).alias("lower_whisker"),
            F.max(F.when(v <= high, v)).alias("upper_whisker"),
            F.count_if(v < low).alias("outliers_low"),
            F.count_if(v > high).alias("outliers_high"),
        )
    )


def approx_quantiles(features: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each feature with rank error at most 1/accuracy of n.

    ``percentile_approx`` keeps a mergeable summary per task, so nothing but
    the summaries is shuffled; returned values are actual feature values.
    """
    columns = columns or CLUSTER_FEATURES
    long_values = unpivot_features(features, columns)
    return (
        long_values.groupBy("feature")
        .agg(F.percentile_approx("value", QUARTILES, accuracy).alias("q"))
        .select("feature", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def approx_distinct_receipts(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct receipts per product from mergeable HLL sketches.

    Each task builds a small sketch per product and only sketches are
    shuffled, so a product on a third of all lines costs one sketch per task.
    With 2^14 buckets the relative standard error is under 1%; sketches hold
    exact coupon lists while small, so small counts come out exact.
    """
    return clean.groupBy("product_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_uid", lg_config_k)).alias("receipts_estimate")
    )


# ------------------------------------------------------- exact quantiles

# Sketch accuracy used to bracket exact order statistics: a bracket spans
# about 4 / QUANTILE_SKETCH_ACCURACY of the rows, so only the distinct values
# of that narrow slice are ever gathered in one place.
QUANTILE_SKETCH_ACCURACY = 10_000
# Shares of the rows that a bracket may reach to each side of its rank. A key
# uses the least that covers two ranks and the sketch's error; the last covers
# all rows.
BRACKET_MARGINS = [0.0004, 0.004, 0.04, 1.0]


def exact_quantiles(values: DataFrame, key: str, qs: list[float], accuracy: int = QUANTILE_SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per ``key``.

    ``values``: ``key, value`` with non-null doubles. Returns ``key`` and
    ``q0 .. q{len(qs)-1}``. A mergeable ``percentile_approx`` sketch (rank error
    at most 1/accuracy of the rows) brackets each target rank between two
    values; rows below a bracket are counted, and only the distinct values
    inside it are gathered and ranked. No task ever holds a whole large column.
    """
    probes = sorted({min(1.0, max(0.0, q + side * m)) for q in qs for m in BRACKET_MARGINS for side in (-1, 1)})
    sketch = values.groupBy(key).agg(
        F.percentile_approx("value", probes, accuracy).alias("probe"), F.count(F.lit(1)).alias("rows")
    )
    reach = 2 / F.col("rows") + 2.0 / accuracy

    def bound(q: float, side: int) -> Column:
        """The bracket's end on one side, at the least margin that is wide enough."""
        end = F.lit(side * float("inf"))
        for m in reversed(BRACKET_MARGINS):
            if 0.0 < q + side * m < 1.0:
                end = F.when(reach <= m, F.col("probe")[probes.index(q + side * m)]).otherwise(end)
        return end

    brackets = []
    for qi, q in enumerate(qs):
        rank = (F.col("rows") - 1) * F.lit(q)
        brackets.append(
            F.struct(
                F.lit(qi).alias("qi"),
                bound(q, -1).alias("lo"),
                bound(q, 1).alias("hi"),
                F.floor(rank).alias("r_lo"),
                F.ceil(rank).alias("r_hi"),
                (rank - F.floor(rank)).alias("frac"),
            )
        )
    # One row per key and quantile: a bounded broadcast.
    bounds = sketch.select(key, F.explode(F.array(*brackets)).alias("b")).select(key, "b.*")
    # One aggregation counts both: rows below a bracket share one slot at
    # minus infinity, rows inside keep their value, rows above are dropped.
    # The target ranks lie inside the bracket, so the slot is never picked.
    tagged = values.join(F.broadcast(bounds), key).filter(F.col("value") <= F.col("hi"))
    slot = F.when(F.col("value") < F.col("lo"), F.lit(float("-inf"))).otherwise(F.col("value"))
    counted = tagged.groupBy(key, "qi", slot.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Cumulative counts over the bracket's distinct values only.
    order = Window.partitionBy(key, "qi").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(F.broadcast(bounds.select(key, "qi", "r_lo", "r_hi", "frac")), [key, "qi"]).withColumn(
        "upto", F.sum("n").over(order)
    )
    # The value at 0-based rank r is the first whose cumulative count exceeds r.
    picked = ranked.groupBy(key, "qi", "frac").agg(
        F.min(F.when(F.col("upto") > F.col("r_lo"), F.col("value"))).alias("v_lo"),
        F.min(F.when(F.col("upto") > F.col("r_hi"), F.col("value"))).alias("v_hi"),
    )
    result = picked.select(key, "qi", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("v"))
    return (
        result.groupBy(key)
        .agg(*[F.max(F.when(F.col("qi") == i, F.col("v"))).alias(f"q{i}") for i in range(len(qs))])
    )
