"""Daily demand of each product for the weeks ahead, with a test on held-out days.

A product's forecast for a date is its mean units per trading day, moved towards the
mean of that weekday as far as its weekdays differ by more than chance. The ratio of
the variance between weekdays to that within them says how much they differ, and
the number of trading days how high chance alone may take it. A product without a
weekly rhythm thus keeps its plain mean, and one sold on Saturdays only is expected
on Saturdays.

All a product needs is a few sums over its days, which are combined within tasks.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .features import product_day_quantities

DAYS_AHEAD = 28
HELD_OUT_SHARE = 10
"""One trading day in this many, the last ones, is held out."""


def _chance_ratio(between: int, within: int) -> float:
    """What the ratio of variances rarely exceeds by chance: three standard deviations above its mean.

    The arguments are the degrees of freedom of an F distribution, whose deviation
    is finite from five within on; below that no ratio tells rhythm from chance.
    """
    if between < 1 or within < 5:
        return math.inf
    mean = within / (within - 2)
    return mean + 3 * mean * math.sqrt(2 * (between + within - 2) / (between * (within - 4)))


def _weekday_forecasts(prefix: str, trading_days: list[dt.date]) -> Column:
    """Expected units on each weekday, Monday first, from the sums named ``prefix``."""
    days = Counter(day.weekday() for day in trading_days)
    n = len(trading_days)
    sums = {w: F.col(f"{prefix}_{w}") for w in days}
    mean = reduce(add, sums.values()) / n
    chance = _chance_ratio(len(days) - 1, n - len(days))
    if math.isinf(chance):
        return F.array(*[mean] * 7)
    explained = reduce(add, [sums[w] * sums[w] / days[w] for w in days])
    between = (explained - mean * mean * n) / (len(days) - 1)
    by_chance = chance * F.greatest(F.col(f"{prefix}_squares") - explained, F.lit(0.0)) / (n - len(days))
    rhythm = F.when(between > by_chance, 1 - by_chance / between).otherwise(0.0)
    return F.array(*[F.greatest(mean + rhythm * (sums[w] / days[w] - mean), F.lit(0.0)) if w in days else mean for w in range(7)])


def forecast_product_demand(clean: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Units per product and day: columns product_code, sale_date, backtest, units, forecast.

    Rows with ``backtest`` cover the held-out trading days with the units sold then and a
    forecast from the days before; the others cover the calendar days after the last
    trading day. A forecast holds for a day on which the shop trades. Days without a
    sale of a product count as 0 units. The list of trading days, at most 366 a year,
    is read by the driver. A table without lines gives no rows.
    """
    sales = written(product_day_quantities(clean))
    trading = sorted(row.sale_date for row in sales.select("sale_date").distinct().collect())
    held_out = trading[len(trading) - math.ceil(len(trading) / HELD_OUT_SHARE) :]
    earlier = trading[: len(trading) - len(held_out)]
    ahead = [trading[-1] + dt.timedelta(days=i + 1) for i in range(days_ahead)] if trading else []

    units, date = F.col("quantity").cast("double"), F.col("sale_date")
    spans = {"all": (F.lit(True), trading, ahead)}
    if earlier:
        spans["earlier"] = (date <= F.lit(earlier[-1]), earlier, held_out)
    sums = []
    for prefix, (span, _, _) in spans.items():
        sums += [F.sum(F.when(span & (F.weekday(date) == w), units).otherwise(0.0)).alias(f"{prefix}_{w}") for w in range(7)]
        sums += [F.sum(F.when(span, units * units).otherwise(0.0)).alias(f"{prefix}_squares"), F.count_if(span).alias(f"{prefix}_days")]
    is_held_out = date >= F.lit(held_out[0] if held_out else None).cast("date")
    sold = F.map_from_entries(F.collect_list(F.when(is_held_out, F.struct("sale_date", "quantity")))).alias("sold")
    products = sales.groupBy("product_code").agg(*sums, sold)

    rows = []
    for prefix, (_, learned_from, dates) in spans.items():
        if not learned_from:
            continue
        backtest = prefix == "earlier"
        known = products.filter(F.col(f"{prefix}_days") > 0).select("product_code", "sold", _weekday_forecasts(prefix, learned_from).alias("weekdays"))
        dated = known.select("product_code", "sold", "weekdays", F.explode(F.array(*map(F.lit, dates))).alias("sale_date"))
        then = F.coalesce(F.try_element_at("sold", F.col("sale_date")), F.lit(0)) if backtest else F.lit(None)
        rows.append(dated.select("product_code", "sale_date", F.lit(backtest).alias("backtest"), then.cast("long").alias("units"), F.get("weekdays", F.weekday("sale_date")).alias("forecast")))
    if not rows:
        nothing = F.lit(None)
        return products.select("product_code", nothing.cast("date").alias("sale_date"), F.lit(False).alias("backtest"), nothing.cast("long").alias("units"), nothing.cast("double").alias("forecast"))
    return reduce(DataFrame.unionByName, rows)
