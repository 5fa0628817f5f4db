"""Whether promotions pay: each product's receipts with and without a discount on it.

Lines are first combined per receipt and product, so what meets for one receipt is
bounded by the range of products, and a product on every receipt is combined again
within tasks before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .features import dominant_product_name


def promotion_effect(clean: DataFrame) -> DataFrame:
    """Per product: receipts, units, price and the rest of the basket, promoted and plain.

    A receipt is promoted for a product when any of its lines there has a discount.
    ``rest`` is what the receipt's other products come to. Figures of a kind that the
    product has no receipt of are null, and so is the price of nothing sold.
    """
    sold = written(
        clean.groupBy("transaction_uid", "product_code", "product_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("line_total").alias("total"),
            F.sum("line_discount").alias("discount"),
            F.coalesce(F.bool_or(F.col("line_discount") > 0), F.lit(False)).alias("promoted"),
        )
    )
    held = sold.groupBy("transaction_uid", "product_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("total").alias("total"), F.sum("discount").alias("discount"), F.bool_or("promoted").alias("promoted")
    )
    others = F.sum("total").over(Window.partitionBy("transaction_uid")) - F.col("total")
    held = held.withColumn("rest", others)

    def of(kind: Column, column: str) -> Column:
        return F.sum(F.when(kind, F.col(column))).cast("double")

    figures = []
    for name, kind in (("promoted", F.col("promoted")), ("plain", ~F.col("promoted"))):
        receipts = F.count_if(kind)
        figures += [
            receipts.alias(f"{name}_receipts"),
            F.try_divide(of(kind, "quantity"), receipts).alias(f"{name}_units"),
            F.try_divide(of(kind, "total"), of(kind, "quantity")).alias(f"{name}_price"),
            F.try_divide(of(kind, "rest"), receipts).alias(f"{name}_rest"),
        ]
    products = held.groupBy("product_code").agg(*figures, F.coalesce(F.sum("discount"), F.lit(0)).cast("double").alias("total_discount"))
    pairs = [f"{name}_{figure}" for figure in ("receipts", "units", "price", "rest") for name in ("promoted", "plain")]
    return products.join(dominant_product_name(sold, F.col("lines")), "product_code").select("product_code", "product_name", *pairs, "total_discount")
