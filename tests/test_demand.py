"""The demand forecast: its error on held-out days, and what it may and may not learn from."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tillscope.operators import demand
from tillscope.plans import lines

from .conftest import data_root

SCHEMA = "product_code string, transaction_datetime timestamp_ntz, quantity long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_error_against_plain_means(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    sold = defaultdict(dict)
    for r in lines.product_daily_sales(spark, data_dir).collect():
        sold[r.product_code][r.sale_date] = r.quantity
    days = sorted({day for product in sold.values() for day in product})
    cut = len(days) - math.ceil(len(days) / 10)
    rows = lines.forecast_product_demand(spark, data_dir).collect()
    means = {code: sum(q for day, q in by_day.items() if day < days[cut]) / cut for code, by_day in sold.items() if min(by_day) < days[cut]}
    tested = {(r.product_code, r.sale_date): r for r in rows if r.backtest}
    assert tested.keys() == {(code, day) for code in means for day in days[cut:]}
    assert all(r.units == sold[code].get(day, 0) for (code, day), r in tested.items())
    error = sum((r.units - r.forecast) ** 2 for r in tested.values())
    plain = sum((r.units - means[code]) ** 2 for (code, _), r in tested.items())
    assert error <= 1.05 * plain
    ahead = {(r.product_code, r.sale_date) for r in rows if not r.backtest}
    assert ahead == {(code, days[-1] + dt.timedelta(days=i)) for code in sold for i in range(1, 29)}
    assert len(rows) == len(tested) + len(ahead)
    assert all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)


def made_up_sales(last_days: int) -> list[tuple]:
    """150 days of bread daily and cake on Saturdays; the held-out days sell ``last_days`` loaves."""
    draw, rows = random.Random(5), []
    for i in range(150):
        day = dt.datetime(2025, 1, 1, 10) + dt.timedelta(days=i)
        rows.append(("bread", day, last_days if i >= 135 else draw.randint(5, 15)))
        if day.weekday() == 5:
            rows.append(("cake", day, draw.randint(1, 9)))
    return rows


def test_rhythm_is_learned_and_held_out_days_are_not(spark):
    few, many = (demand.forecast_product_demand(spark.createDataFrame(made_up_sales(n), SCHEMA)).collect() for n in (1, 900))
    tested = lambda rows: sorted((r.product_code, r.sale_date, r.forecast) for r in rows if r.backtest)
    assert tested(few) == tested(many)
    cake = defaultdict(set)
    for r in few:
        if r.product_code == "cake" and not r.backtest:
            cake[r.sale_date.weekday()].add(r.forecast)
    assert min(cake.pop(5)) > 3 and max(map(max, cake.values())) < 0.5


@pytest.mark.parametrize("days", [0, 1, 2])
def test_few_trading_days(spark, days):
    rows = [("bread", dt.datetime(2025, 1, 1 + i, 10), 4) for i in range(days)]
    got = demand.forecast_product_demand(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.backtest, r.units, r.forecast) for r in got if r.backtest) == [(True, 4, 4.0)] * (days == 2)
    assert [r.forecast for r in got if not r.backtest] == [4.0] * (28 if days else 0)
