"""Products sold on the same receipt.

A receipt is gathered into one row with its distinct products, so its size is
bounded by the range of products however often one is scanned. Pairs are made
inside that row, one product against those after it, and counted in the same
task before they are shuffled. No table is joined with itself on the receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .features import dominant_product_name

def baskets(lines: DataFrame) -> DataFrame:
    """Each receipt's distinct product codes in ascending order: transaction_uid, products."""
    return lines.groupBy("transaction_uid").agg(F.array_sort(F.collect_set("product_code")).alias("products"))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Every pair of products that share a receipt, with how often and how far beyond chance.

    ``share_of_a`` is the part of product_a's receipts that hold product_b too, and
    ``lift`` how many times more receipts hold both than if they sold independently.
    No pair or product is left out for being rare or common.
    """
    lines = written(clean.select("transaction_uid", "product_code", "product_name"))
    held = written(baskets(lines))
    receipts = held.count()
    one = F.posexplode("products").alias("place", "product_a")
    rest = held.select("products", one).select("product_a", F.slice("products", F.col("place") + 2, F.size("products")).alias("others"))
    pairs = rest.select("product_a", F.explode("others").alias("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts_together"))
    sold = held.select(F.explode("products").alias("product_code")).groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    products = written(sold.join(dominant_product_name(lines), "product_code").select("product_code", "product_name", F.col("n").cast("double").alias("n")))
    for side in "ab":
        pairs = pairs.join(products.toDF(f"product_{side}", f"name_{side}", f"n_{side}"), f"product_{side}")
    together = F.col("receipts_together")
    return pairs.select(
        "product_a",
        "product_b",
        "name_a",
        "name_b",
        "receipts_together",
        (together / F.col("n_a")).alias("share_of_a"),
        (together / F.col("n_b")).alias("share_of_b"),
        (together * F.lit(float(receipts)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
