"""Scaling, K-Means, silhouette, PCA and segmentation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.operators import pca, scaling, segmentation, silhouette
from tillscope.plans import clusters
from tillscope.schemas import CLUSTER_FEATURES

# Made-up products: three that sell a lot, three that hardly sell, and two excise goods.
VOLUMES = {"A": 900, "B": 1100, "C": 1000, "D": 4, "E": 6, "F": 5, "X": 50, "Y": 70}


@pytest.fixture(scope="module")
def few_products(spark):
    rows = []
    for i, (code, units) in enumerate(VOLUMES.items()):
        values = [units, units * 1000.0 + i, 1000.0 + 7 * i, max(1, units // 3), 3.0 + i / 10, 0.1 * (i % 3), 0.2 + i / 50, 0.5 + (i * i % 5) / 10]
        rows.append((code, code in "XY", *map(float, values)))
    names = ", ".join(f"{c} double" for c in CLUSTER_FEATURES)
    return spark.createDataFrame(rows, f"product_code string, is_excise boolean, {names}").cache()


def scaled_matrix(products) -> tuple[list[str], np.ndarray]:
    """Codes and z-scores of log1p features, by NumPy."""
    rows = sorted(products.collect(), key=lambda r: r.product_code)
    x = np.log1p(np.array([[r[c] for c in CLUSTER_FEATURES] for r in rows]))
    return [r.product_code for r in rows], (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))


def best_two_parts(x: np.ndarray) -> tuple[float, np.ndarray]:
    """Least inertia of any split in two, by trying all."""
    splits = (np.array((0, *rest)) for rest in itertools.product([0, 1], repeat=len(x) - 1) if any(rest))
    return min(((sum(((x[lab == c] - x[lab == c].mean(0)) ** 2).sum() for c in (0, 1)), lab.tolist()) for lab in splits))


def partition(labels_rows) -> set[frozenset]:
    groups: dict[int, set] = {}
    for r in labels_rows:
        groups.setdefault(r.cluster, set()).add(r.product_code)
    return {frozenset(g) for g in groups.values()}


def np_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_scaling_matches_numpy(few_products):
    codes, x = scaled_matrix(few_products)
    points = {r.product_code: r.scaled for r in scaling.scale_features(few_products).points.collect()}
    assert np.allclose([points[c] for c in codes], x, atol=1e-12)


def test_sweep_scores_and_labels_match_brute_force(few_products):
    codes, x = scaled_matrix(few_products)
    run = segmentation.run_segmentation(few_products, by_excise=False)
    scores = {r.k: r for r in run.scores.collect()}
    assert sorted(scores) == [2, 3, 4, 5, 6, 7]
    inertia, split = best_two_parts(x)
    assert scores[2].inertia == pytest.approx(inertia)
    assert scores[2].silhouette == pytest.approx(np_silhouette(x, np.array(split)))
    best = min(scores, key=lambda k: (-scores[k].silhouette, k))
    assert run.chosen == {"all": best} and segmentation.select_optimal_k(run.scores).first().k == best
    labels = {r.product_code: r.cluster for r in run.labels.collect()}
    assert np_silhouette(x, np.array([labels[c] for c in codes])) == pytest.approx(scores[best].silhouette)
    sizes = [(r.cluster, r.n_products) for r in segmentation.cluster_sizes(run.labels).collect()]
    assert sizes == [(c, list(labels.values()).count(c)) for c in range(best)]
    for centre in run.centres.collect():
        members = x[[labels[c] == centre.cluster for c in codes]]
        assert np.allclose(centre.centroid, members.mean(0)) and centre.n_products == len(members)
        assert centre.inertia == pytest.approx(((members - members.mean(0)) ** 2).sum(), abs=1e-9)


def test_excise_goods_are_segmented_apart(few_products):
    run = segmentation.run_segmentation(few_products, by_excise=True)
    labels = run.labels.collect()
    general = [r for r in labels if r.segment_group == "general"]
    assert partition(general) == {frozenset("ABC"), frozenset("DEF")} and run.chosen == {"general": 2, "excise": 1}
    assert {r.product_code: r.cluster for r in labels if r.segment_group == "excise"} == {"X": 2, "Y": 2}


def test_stored_run_labels_old_and_new_products(few_products):
    run = segmentation.run_segmentation(few_products, by_excise=True)
    again = segmentation.assign_products(few_products, run.labels, run.centres, run.stats)
    expected = {r.product_code: r.cluster for r in run.labels.collect()}
    assert {r.product_code: r.cluster for r in again.collect()} == expected
    new = few_products.where("product_code in ('B', 'E', 'X')").withColumn("product_code", F.concat(F.lit("new "), "product_code"))
    found = {r.product_code: r.cluster for r in segmentation.assign_products(new, run.labels, run.centres, run.stats).collect()}
    assert found == {f"new {c}": expected[c] for c in "BEX"}


def test_fit_with_as_many_clusters_as_products_or_more(spark, few_products):
    assert len(partition(segmentation.fit_k(few_products, k=8).collect())) == 8
    assert len(partition(segmentation.fit_k(few_products, k=11).collect())) == 8
    repeated = few_products.withColumn("copy", F.explode(F.array(F.lit("1"), F.lit("2"), F.lit("3")))).where("product_code in ('A', 'D', 'X')")
    repeated = repeated.withColumn("product_code", F.concat("product_code", "copy"))
    parts = partition(segmentation.fit_k(repeated, k=5, max_iter=20).collect())
    assert parts == {frozenset(f"{c}{i}" for i in "123") for c in "ADX"}


def test_invalid_features_are_refused(spark):
    df = spark.createDataFrame([("a", *([1.0] * 8)), ("b", -1.0, *([1.0] * 7))], ["product_code", *CLUSTER_FEATURES])
    with pytest.raises(scaling.InvalidFeaturesError, match="non-negative"):
        segmentation.run_segmentation(df, by_excise=False)
    zeros = spark.createDataFrame([("a", *([0.0] * 8)), ("b", *([0.0] * 8))], ["product_code", *CLUSTER_FEATURES])
    with pytest.raises(segmentation.NotEnoughSamplesError, match="Not enough samples"):
        segmentation.run_segmentation(zeros, by_excise=False, k_min=5)


def test_fit_is_a_fixed_point_and_repeatable(spark, sf001):
    products = clusters.product_table(spark, sf001)
    points = {r.product_code: np.array(r.scaled) for r in scaling.scale_features(products).points.collect()}
    labels = {r.product_code: r.cluster for r in clusters.fit_kmeans(spark, sf001, k=4).collect()}
    again = {r.product_code: r.cluster for r in clusters.fit_kmeans(spark, sf001, k=4).collect()}
    assert labels == again
    codes = sorted(points)
    x = np.array([points[c] for c in codes])
    lab = np.array([labels[c] for c in codes])
    assert len(set(lab)) == 4
    centres = np.array([x[lab == c].mean(0) for c in range(4)])
    d2 = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    own = d2[np.arange(len(x)), lab]
    assert np.all(own <= d2.min(1) + 1e-9)


def test_inertia_close_to_best_of_many_restarts(spark, sf001):
    products = clusters.product_table(spark, sf001)
    x = np.array([r.scaled for r in scaling.scale_features(products).points.collect()])
    run = segmentation.run_segmentation(products, by_excise=False, k_min=3, k_max=3)
    ours = run.scores.first().inertia
    rng = np.random.default_rng(7)
    best = np.inf
    for _ in range(20):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < 3:
            d2 = ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=d2 / d2.sum())]])
        for _ in range(300):
            lab = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == c].mean(0) if (lab == c).any() else centres[c] for c in range(3)])
            if np.allclose(new, centres):
                break
            centres = new
        best = min(best, ((x - centres[lab]) ** 2).sum())
    assert ours <= best * 1.01


def test_silhouette_matches_brute_force(spark, sf001):
    products = clusters.product_table(spark, sf001)
    points = scaling.scale_features(products).points
    labels = clusters.fit_kmeans(spark, sf001, k=3)
    labelled = points.join(labels, "product_code").select(
        "group", "product_code", "scaled", F.array("cluster").alias("labels")
    )
    rows = labelled.collect()
    x = np.array([r.scaled for r in rows])
    lab = np.array([r.labels[0] for r in rows])
    expected = np_silhouette(x, lab)
    got = silhouette.silhouette_scores(labelled, block_size=64).first().silhouette
    assert got == pytest.approx(expected, abs=1e-9)
    sampled = silhouette.sampled_silhouette(labelled, target=200, block_size=64).first()
    assert sampled.sampled_products < len(rows)
    assert abs(sampled.silhouette_estimate - expected) <= max(0.02, 0.05 * abs(expected))
    exact = silhouette.sampled_silhouette(labelled, target=len(rows), block_size=64).first()
    assert exact.sampled_products == len(rows)
    assert exact.silhouette_estimate == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("block_size", [2048, 30, 7])
def test_every_point_of_several_labellings_and_groups(spark, block_size):
    draw = np.random.default_rng(1)
    rows = [(g, f"{g}{i}", draw.normal(size=3).tolist(), [i % 2, int(draw.integers(0, 3))][:labellings]) for g, n, labellings in (("x", 90, 2), ("y", 25, 1)) for i in range(n)]
    points = spark.createDataFrame(rows, "group string, product_code string, scaled array<double>, labels array<int>")
    expected = {}
    for group in "xy":
        own = [r for r in rows if r[0] == group]
        x = np.array([r[2] for r in own])
        distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
        for labelling in range(len(own[0][3])):
            labels = np.array([r[3][labelling] for r in own])
            for i, row in enumerate(own):
                mean = {c: distance[i, labels == c].sum() / ((labels == c).sum() - (c == labels[i])) for c in set(labels.tolist())}
                a = mean.pop(int(labels[i]))
                expected[row[1], labelling] = (min(mean.values()) - a) / max(a, min(mean.values()))
    for scored in (None, F.col("product_code").endswith("3")):
        got = {(r.product_code, r.labelling): r.s for r in silhouette.point_silhouettes(points, scored, block_size).collect()}
        assert got == pytest.approx({key: s for key, s in expected.items() if scored is None or key[0].endswith("3")}, abs=1e-7)
