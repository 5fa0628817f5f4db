"""Per-product sales features built from clean transaction lines.

Every feature is a grouped aggregation. What the feature table needs is summed
up once, in a single pass over the clean lines: sales per product, day and name,
and receipts per product (see :func:`product_sales`). That small table is written
to shared storage, and all features, the whole table's last trading day and number
of trading days among them, are read from it. A product on a third of all lines is
spread over its days and receipts and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PRODUCT_FEATURE_COLUMNS
from ..session import written


def sale_date() -> Column:
    """Calendar date of the receipt's wall-clock time."""
    return F.to_date("transaction_datetime").alias("sale_date")


def is_weekend(date_col: Column | str) -> Column:
    """Saturday or Sunday (weekday 5 or 6, Monday being 0)."""
    return F.weekday(date_col) >= 5


def aggregate_products(clean: DataFrame) -> DataFrame:
    """Per product code: unit, revenue and discount sums and the line counts."""
    return (
        clean.groupBy("product_code")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.coalesce(F.sum("line_discount"), F.lit(0)).alias("total_discount"),
            F.count_distinct("transaction_uid").alias("transaction_count"),
            F.count_if(F.col("line_discount") > 0).alias("discounted_lines"),
            F.count(F.lit(1)).alias("line_count"),
            F.bool_or("is_excise").alias("is_excise"),
        )
        .withColumn("average_price", F.try_divide(F.col("total_revenue").cast("double"), F.col("total_quantity_sold")))
    )


def product_sales(clean: DataFrame) -> DataFrame:
    """Sales per product, day and name, and the receipts of each product, from one pass over the lines.

    Lines are grouped by (product, day, name) and by (product, receipt) at once. The
    second grouping is then counted, which leaves a row per product with its number of
    distinct ``receipts``; there ``sale_date`` and the sums are null.
    """
    day, receipt = F.col("sale_date"), F.col("transaction_uid")
    lines = clean.withColumn("sale_date", F.to_date("transaction_datetime"))
    once = lines.groupingSets([["product_code", "sale_date", "product_name"], ["product_code", "transaction_uid"]], "product_code", day, "product_name", receipt).agg(
        F.grouping("transaction_uid").alias("by_day"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("revenue"),
        F.sum("line_discount").alias("discount"),
        F.count_if(F.col("line_discount") > 0).alias("discounted_lines"),
        F.bool_or("is_excise").alias("is_excise"),
    )
    by_day = F.col("by_day") == 1
    sums = [F.sum(F.when(by_day, F.col(c))).alias(c) for c in ("lines", "quantity", "revenue", "discount", "discounted_lines")]
    return once.groupBy("product_code", "sale_date", "product_name").agg(
        *sums, F.bool_or(F.when(by_day, F.col("is_excise"))).alias("is_excise"), F.sum(F.when(~by_day, 1)).alias("receipts")
    )


def _products_from_sales(sales: DataFrame) -> DataFrame:
    """What :func:`aggregate_products` gives, from :func:`product_sales`."""
    return (
        sales.groupBy("product_code")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("revenue").alias("total_revenue"),
            F.coalesce(F.sum("discount"), F.lit(0)).alias("total_discount"),
            F.max("receipts").alias("transaction_count"),
            F.sum("discounted_lines").alias("discounted_lines"),
            F.sum("lines").alias("line_count"),
            F.bool_or("is_excise").alias("is_excise"),
        )
        .withColumn("average_price", F.try_divide(F.col("total_revenue").cast("double"), F.col("total_quantity_sold")))
    )


def dominant_product_name(clean: DataFrame, lines: Column | None = None) -> DataFrame:
    """The name on most lines of each code; ties go to the smallest name. ``lines`` is a row's number of lines, else 1."""
    lines = lines if lines is not None else F.lit(1).cast("long")
    named = clean.groupBy("product_code", "product_name").agg(F.sum(lines).alias("name_lines"))
    best = F.min(F.struct((-F.col("name_lines")).alias("neg"), F.col("product_name").alias("name")))
    return (
        named.groupBy("product_code")
        .agg(best.alias("best"))
        .select("product_code", F.col("best.name").alias("product_name"), (-F.col("best.neg")).alias("name_lines"))
    )


def product_day_quantities(clean: DataFrame) -> DataFrame:
    """Units per product and sale date: the grain behind the temporal features."""
    return clean.groupBy("product_code", sale_date()).agg(F.sum("quantity").alias("quantity"))


def trading_day_count(sales: DataFrame) -> Column:
    """Distinct sale dates in the whole table, as a scalar subquery."""
    return sales.select(F.count_distinct("sale_date")).scalar()


def last_trading_day(sales: DataFrame) -> Column:
    """Latest sale date in the whole table, as a scalar subquery."""
    return sales.select(F.max("sale_date")).scalar()


def ratio_features(clean: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Per-receipt volume and revenue, discount rates and receipts per trading day."""
    sales = sales if sales is not None else written(product_sales(clean))
    products = _products_from_sales(sales)
    days = F.greatest(trading_day_count(sales), F.lit(1))
    count = F.col("transaction_count")
    return products.select(
        "product_code",
        F.try_divide(F.col("total_quantity_sold").cast("double"), count).alias("average_quantity_per_transaction"),
        F.try_divide(F.col("total_revenue").cast("double"), count).alias("revenue_per_transaction"),
        F.try_divide(F.col("discounted_lines").cast("double"), F.col("line_count")).alias("discount_frequency"),
        F.try_divide(F.col("total_discount").cast("double"), F.col("line_count")).alias("average_discount"),
        F.try_divide(count.cast("double"), days).alias("sales_frequency_per_day"),
    )


def active_days(clean: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Distinct calendar days on which each product sold."""
    days = days if days is not None else product_day_quantities(clean)
    return days.groupBy("product_code").agg(F.count(F.lit(1)).alias("active_days"))


def recency_days(clean: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Days from each product's last sale to the table's last trading day."""
    days = days if days is not None else written(product_day_quantities(clean))
    last = last_trading_day(days)
    return days.groupBy("product_code").agg(
        F.date_diff(last, F.max("sale_date")).cast(T.LongType()).alias("recency_days")
    )


def monthly_product_quantity(clean: DataFrame) -> DataFrame:
    """Units and revenue per product and calendar month with sales."""
    month = F.trunc(F.to_date("transaction_datetime"), "month").alias("month")
    return clean.groupBy("product_code", month).agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("revenue")
    )


def monthly_cv(clean: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Population std / mean of monthly units, over months with sales; 0 for one month."""
    days = days if days is not None else product_day_quantities(clean)
    months = days.groupBy("product_code", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").alias("quantity")
    )
    cv = F.try_divide(F.stddev_pop("quantity"), F.avg("quantity"))
    return months.groupBy("product_code").agg(F.coalesce(cv, F.lit(0.0)).alias("monthly_cv"))


def weekend_ratio(clean: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Share of each product's units sold on Saturdays and Sundays; 0 if none."""
    days = days if days is not None else product_day_quantities(clean)
    weekend = F.sum(F.when(is_weekend("sale_date"), F.col("quantity")).otherwise(F.lit(0)))
    ratio = F.try_divide(weekend.cast("double"), F.sum("quantity"))
    return days.groupBy("product_code").agg(F.coalesce(ratio, F.lit(0.0)).alias("weekend_ratio"))


def temporal_features(days: DataFrame) -> DataFrame:
    """active_days, recency_days and weekend_ratio in one pass over units per product and day."""
    last = last_trading_day(days)
    weekend = F.sum(F.when(is_weekend("sale_date"), F.col("quantity")).otherwise(F.lit(0)))
    return days.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.date_diff(last, F.max("sale_date")).cast(T.LongType()).alias("recency_days"),
        F.coalesce(F.try_divide(weekend.cast("double"), F.sum("quantity")), F.lit(0.0)).alias("weekend_ratio"),
    )


def product_features(clean: DataFrame) -> DataFrame:
    """The sixteen-column product feature table, revenue descending then code."""
    sales = written(product_sales(clean))
    dated = sales.filter(F.col("sale_date").isNotNull())
    days = dated.groupBy("product_code", "sale_date").agg(F.sum("quantity").alias("quantity"))
    features = (
        _products_from_sales(sales)
        .join(dominant_product_name(dated, F.col("lines")).drop("name_lines"), "product_code", "left")
        .join(ratio_features(clean, sales), "product_code", "left")
        .join(temporal_features(days), "product_code", "left")
        .join(monthly_cv(clean, days), "product_code", "left")
    )
    return features.select(*PRODUCT_FEATURE_COLUMNS).orderBy(F.desc("total_revenue"), F.asc("product_code"))


def product_name_variants(clean: DataFrame) -> DataFrame:
    """Codes printed under more than one name, with each name's line count."""
    named = clean.groupBy("product_code", "product_name").agg(F.count(F.lit(1)).alias("lines"))
    per_code = named.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("code_names"),
        F.min(F.struct((-F.col("lines")).alias("neg"), F.col("product_name").alias("name"))).alias("best"),
    )
    return (
        named.join(per_code.filter(F.col("code_names") >= 2), "product_code")
        .select(
            "product_code",
            "product_name",
            "lines",
            (F.col("product_name") == F.col("best.name")).alias("is_dominant"),
            "code_names",
        )
    )


def station_daily_summary(clean: DataFrame) -> DataFrame:
    """Receipts, lines, units, revenue and discount per station and sale date."""
    return clean.groupBy("station", sale_date()).agg(
        F.count_distinct("transaction_uid").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("revenue"),
        F.coalesce(F.sum("line_discount"), F.lit(0)).alias("discount"),
    )


def product_daily_sales(clean: DataFrame) -> DataFrame:
    """Lines, receipts, units and revenue per product and sale date."""
    return (
        clean.groupBy("product_code", sale_date())
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("transaction_uid").alias("receipts"),
            F.sum("quantity").alias("quantity"),
            F.sum("line_total").alias("revenue"),
        )
        .withColumn("weekend", is_weekend("sale_date"))
    )
