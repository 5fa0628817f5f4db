"""Product features on small tables with hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest

from tillscope.operators import cleaning, features

from .sales import APRIL, LINE_SCHEMA, LINES


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_product_features_worked_out_by_hand(sales):
    rows = features.product_features(cleaning.clean_transactions(sales)).collect()
    assert [r.product_name for r in rows] == ["RICE 5KG", "CIGARS", "MATCHES"]
    rice, cigars, matches = rows
    assert (rice.total_quantity_sold, rice.total_revenue, rice.transaction_count, rice.active_days) == (8, 475000, 3, 3)
    assert rice.average_price == 59375 and rice.monthly_cv == pytest.approx(1 / 4)  # 3 units, then 5
    assert rice.discount_frequency == pytest.approx(1 / 3) and rice.average_discount == pytest.approx(5000 / 3)
    assert (rice.weekend_ratio, rice.recency_days, rice.sales_frequency_per_day) == (0.25, 0, 1)
    assert (cigars.transaction_count, cigars.average_quantity_per_transaction, cigars.revenue_per_transaction) == (1, 3, 90000)
    assert (cigars.is_excise, cigars.recency_days, cigars.weekend_ratio, cigars.monthly_cv) == (True, 35, 0, 0)
    assert (matches.recency_days, matches.weekend_ratio) == (37, 1)
    assert matches.sales_frequency_per_day == pytest.approx(1 / 3)


def test_each_removed_line_counts_against_one_step(spark):
    rice = dict(zip([c.split()[0] for c in LINE_SCHEMA.split(", ")], LINES[0], strict=True))
    wrong = [rice, rice | {"quantity": 0}, rice | {"line_total": -5}, rice | {"product_name": " "}, rice | {"transaction_datetime": APRIL.replace(year=2026)}]
    report = cleaning.cleaning_report(spark.createDataFrame(LINES + [tuple(r.values()) for r in wrong], LINE_SCHEMA)).first()
    assert (report.rows_in, report.rows_out) == (11, 6)
    assert [report[c] for c in cleaning.CLEANING_REPORT_COLUMNS[1:6]] == [1] * 5


def test_cleaning_clean_lines_changes_nothing(sales):
    once = cleaning.clean_transactions(sales)
    assert once.count() == len(LINES) and once.exceptAll(cleaning.clean_transactions(once)).isEmpty()


def test_flag_spellings(spark):
    # Made-up flag spellings as exporting stations write them.
    values = ["True", "true", "1", " TRUE ", "yes", "False", "false", "0", "no", "N", "Y", "t", None]
    df = spark.createDataFrame([(v,) for v in values], "is_excise string")
    flags = {r.raw_value: r.flag for r in cleaning.normalize_flags(df).collect()}
    assert [flags[v] for v in values] == [True] * 5 + [False] * 8


def test_text_coercion(spark):
    rows = [
        ("4000", "  ABC\t ", "2025-02-28 10:00:00"),
        ("4000.0", "ABC", "2025-02-29 10:00:00"),
        ("NaN", None, "NaT"),
        ("abc", "", None),
        (" -1 ", "A  B", "2025-01-01 23:59:60"),
    ]
    df = spark.createDataFrame(rows, "quantity string, product_name string, transaction_datetime string")
    got = cleaning.coerce_transaction_types(df).collect()
    assert [r.quantity for r in got] == [4000.0, 4000.0, None, None, -1.0]
    assert [r.product_name for r in got] == ["ABC", "ABC", None, "", "A  B"]
    assert [r.transaction_datetime for r in got] == [dt.datetime(2025, 2, 28, 10), None, None, None, None]


def test_year_is_judged_by_receipt_time_in_any_time_zone(spark):
    late = spark.createDataFrame(
        [LINES[0][:8] + (dt.datetime(2025, 1, 1, 0, 30),), LINES[0][:8] + (dt.datetime(2024, 12, 31, 23, 30),)],
        LINE_SCHEMA,
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Jakarta", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert cleaning.filter_analysis_year(cleaning.coerce_transaction_types(late)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
