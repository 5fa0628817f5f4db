"""Report queries against exact or NumPy computations of the same numbers."""

from __future__ import annotations

import numpy as np
import pytest

from tillscope.operators import pca, reports, scaling
from tillscope.plans import clusters, lines, receipts
from tillscope.schemas import CLUSTER_FEATURES
from tillscope.sources import receipt_logs



def test_distinct_receipt_estimates_within_bounds(spark, sf001):
    estimates = {r.product_code: r.receipts_estimate for r in lines.approx_distinct_receipts_per_product(spark, sf001).collect()}
    exact = {r.product_code: r.transaction_count for r in lines.aggregate_products(spark, sf001).collect()}
    assert estimates.keys() == exact.keys()
    errors = []
    for code, n in exact.items():
        if n <= 100:
            assert estimates[code] == n
        errors.append(abs(estimates[code] - n) / n)
    errors = np.array(errors)
    assert (errors <= 0.05).mean() >= 0.99 and errors.max() <= 0.15


def test_a_table_without_lines_is_described_by_its_columns(spark):
    none = spark.createDataFrame([], "transaction_uid string, is_excise boolean, quantity long, transaction_datetime timestamp_ntz")
    rows = {r.column_name: tuple(r)[1:] for r in reports.describe_lines(none).collect()}
    unknown = (None,) * 9
    assert rows == {c: (0, 0 if c in ("transaction_uid", "is_excise") else None, *unknown) for c in none.columns}


def test_quantile_rank_error(spark, sf001):
    products = clusters.product_table(spark, sf001).toPandas()
    n = len(products)
    for r in clusters.approx_feature_quantiles(spark, sf001).collect():
        values = products[r.feature].to_numpy(dtype=float)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in set(values)
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_histograms_match_numpy(spark, sf001):
    products = clusters.product_table(spark, sf001).toPandas()
    rows = clusters.sales_histograms(spark, sf001).collect()
    for metric in ("total_quantity_sold", "total_revenue"):
        values = products[metric].to_numpy(dtype=float)
        logs = np.log10(values[values > 0])
        counts, edges = np.histogram(logs, bins=50)
        got = sorted((r.bin, r.n, r.lower, r.upper) for r in rows if r.metric == metric)
        assert [g[1] for g in got] == counts.tolist()
        assert [g[2] for g in got] == pytest.approx((10 ** edges[:-1]).tolist(), rel=1e-9)
        assert got[-1][3] == pytest.approx(10 ** edges[-1], rel=1e-9)


def test_pca_matches_numpy(spark, sf001):
    products = clusters.product_table(spark, sf001)
    points = {r.product_code: np.array(r.scaled) for r in scaling.scale_features(products).points.collect()}
    codes = sorted(points)
    x = np.array([points[c] for c in codes])
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    order = np.argsort(values)[::-1]
    top = vectors[:, order[:2]].T
    top *= np.sign(top[np.arange(2), np.abs(top).argmax(1)])[:, None]
    expected = centred @ top.T
    got = {r.product_code: (r.pc1, r.pc2) for r in clusters.pca_projection(spark, sf001).collect()}
    assert np.allclose(np.array([got[c] for c in codes]), expected, atol=1e-9)
    ratios = pca.fit_components(scaling.scale_features(products).points, len(CLUSTER_FEATURES)).explained_variance_ratio
    assert ratios[:2] == pytest.approx((values[order[:2]] / values.sum()).tolist(), abs=1e-9)


def test_receipt_totals_add_up_the_lines(spark, sf001):
    expected: dict[str, list] = {}
    for r in receipts.raw_lines(receipt_logs.scan_receipt_logs(receipts.deliveries(spark, sf001))).collect():
        t = expected.setdefault(r.transaction_uid, [0, 0, 0, 0])
        t[0] += 1
        t[1] += r.quantity
        t[2] += r.line_total
        t[3] += r.line_discount
    got = {r.transaction_uid: [r.lines, r.quantity, r.revenue, r.discount] for r in receipts.receipt_totals(spark, sf001).collect()}
    assert got == expected
    summary = receipts.raw_stage_summary(spark, sf001).first()
    assert summary.receipts == len(expected)
    assert summary.lines == sum(t[0] for t in expected.values())


def test_exact_quantiles_small_and_bracketed(spark):
    from tillscope.operators import reports

    rng = np.random.default_rng(3)
    data = {
        "tiny": rng.integers(0, 5, 7).astype(float),
        "mid": rng.normal(size=999),
        "big": np.round(rng.exponential(size=60_000), 2),
        "ties": np.repeat([1.0, 2.0, 3.0], 25_000),
    }
    rows = [(k, float(x)) for k, v in data.items() for x in v]
    df = spark.createDataFrame(rows, "key string, value double")
    got = {r.key: (r.q0, r.q1, r.q2) for r in reports.exact_quantiles(df, "key", [0.25, 0.5, 0.75]).collect()}
    for key, values in data.items():
        assert np.allclose(got[key], np.quantile(values, [0.25, 0.5, 0.75]), rtol=0, atol=1e-12), key
