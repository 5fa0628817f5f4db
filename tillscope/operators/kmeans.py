"""Batched Euclidean K-Means over distributed points.

Every candidate fit - one per (segment group, k, restart) - advances together:
each pass is one Spark job in which every task reads its share of the points
once, assigns them for all active candidates with NumPy on Arrow batches,
and emits per-partition sums, counts and squared errors. Spark reduces those
partial sums; only centre-sized aggregates (candidates x k x features) reach
the driver, whatever the number of points.

* Seeding is k-means++: each step draws one point per candidate with
  probability proportional to its squared distance to the nearest chosen
  centre, using exponential race keys from a hash of the product code, so
  the draw is reproducible and independent of partitioning.
* Lloyd iterations run for every candidate until its centres move less than
  a tolerance (a fraction of the mean feature variance) or ``max_iter``
  passes; converged candidates retire from later passes. Then the winner of
  each (group, k) - the lowest inertia - is iterated on until no assignment
  changes: a fixed point, where every point is nearest its own centre and
  every centre is its members' mean.
* An empty cluster is re-seeded at the point farthest from its centre; if
  every point sits on a centre (fewer distinct points than k) it stays empty.
* Per (group, k) the restart with the lowest inertia wins; its clusters are
  numbered by size descending, then by centre.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A squared distance up to this is rounding noise: the point sits on its centre.
ON_CENTRE = 1e-9

_SEED_SCHEMA = pa.schema(
    [("cand", pa.int32()), ("kind", pa.int32()), ("key", pa.float64()), ("vec", pa.list_(pa.float64()))]
)


def _lloyd_schema(dim: int) -> pa.Schema:
    fields = [
        ("cand", pa.int32()),
        ("cluster", pa.int32()),
        ("n", pa.int64()),
        ("sse", pa.float64()),
        ("changed", pa.int64()),
        ("far", pa.float64()),
        ("fvec", pa.list_(pa.float64())),
    ]
    return pa.schema(fields + [(f"s{j}", pa.float64()) for j in range(dim)])


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _uniforms(hashes: np.ndarray, seed: int, cands: np.ndarray, step: int) -> np.ndarray:
    """Reproducible uniforms in (0, 1): one row per point, one column per candidate."""
    with np.errstate(over="ignore"):
        salt = (
            np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
            + cands.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
            + np.uint64(step) * np.uint64(0x8CB92BA72F3D8DD7)
        )
        x = _mix64(hashes.astype(np.uint64)[:, None] ^ salt[None, :])
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _matrix(batch: pa.RecordBatch, column: str, dim: int) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(-1, dim)


def _partial_scores(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """``|c|^2 - 2 c.x``, centres by points: squared distance less the point's own ``|x|^2``.

    The missing term is the same for every centre, so the row-wise argmin is
    the nearest centre; adding ``|x|^2`` back gives the squared distance.
    """
    scores = centres @ x.T
    scores *= -2.0
    scores += (centres * centres).sum(axis=1)[:, None]
    return scores


@dataclass
class Candidate:
    cand: int
    group: str
    k: int
    restart: int
    centres: list = field(default_factory=list)
    previous: np.ndarray | None = None
    done: bool = False
    exact: bool = False
    iterations: int = 0
    inertia: float = math.inf
    sizes: np.ndarray | None = None


@dataclass
class KMeansResult:
    """Winning fit per (group, k): centres, sizes, inertia and label order."""

    fits: dict[tuple[str, int], Candidate]
    dim: int


def _group_rows(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Row positions of each segment group in a batch."""
    groups = np.asarray(batch.column("group").to_pylist(), dtype=object)
    return {g: np.nonzero(groups == g)[0] for g in set(groups.tolist())}


def _stacked(plan: list[tuple[int, str, np.ndarray]]) -> dict[str, tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Per group: all candidates' centres in one matrix and each candidate's (cand, offset, k)."""
    out: dict[str, tuple[list, list]] = {}
    for cand, group, centres in plan:
        mats, index = out.setdefault(group, ([], []))
        offset = sum(m.shape[0] for m in mats)
        mats.append(centres)
        index.append((cand, offset, centres.shape[0]))
    return {g: (np.vstack(m) if m else np.zeros((0, 0)), idx) for g, (m, idx) in out.items()}


def _seed_pass(points: DataFrame, cands: list[Candidate], step: int, seed: int, dim: int) -> dict[int, np.ndarray]:
    """One k-means++ draw for every candidate still short of k centres."""
    active = [c for c in cands if len(c.centres) < c.k]
    by_group: dict[str, list] = {}
    for c in active:
        by_group.setdefault(c.group, []).append(c.cand)
    chosen = _stacked([(c.cand, c.group, np.array(c.centres, dtype=np.float64).reshape(-1, dim)) for c in active if c.centres])

    def draw(batches):
        best: dict[tuple[int, int], tuple[float, np.ndarray]] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, "scaled", dim)
            h = batch.column("h").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for group, rows in _group_rows(batch).items():
                ids = by_group.get(group)
                if not ids or rows.size == 0:
                    continue
                xs = x[rows]
                keys = -np.log(_uniforms(h[rows], seed, np.array(ids), step))
                column = {cand: j for j, cand in enumerate(ids)}
                for j, cand in enumerate(ids):
                    i = int(np.argmin(keys[:, j]))
                    if (cand, 1) not in best or keys[i, j] < best[(cand, 1)][0]:
                        best[(cand, 1)] = (float(keys[i, j]), xs[i])
                if group in chosen:
                    matrix, index = chosen[group]
                    scores = _partial_scores(xs, matrix)
                    xx = (xs * xs).sum(axis=1)
                    for cand, offset, k in index:
                        w = np.maximum(scores[offset : offset + k].min(axis=0) + xx, 0.0)
                        with np.errstate(divide="ignore"):
                            weighted = np.where(w > ON_CENTRE, keys[:, column[cand]] / np.where(w > ON_CENTRE, w, 1.0), np.inf)
                        i = int(np.argmin(weighted))
                        if np.isfinite(weighted[i]) and ((cand, 0) not in best or weighted[i] < best[(cand, 0)][0]):
                            best[(cand, 0)] = (float(weighted[i]), xs[i])
        if best:
            keys = list(best)
            yield pa.RecordBatch.from_pydict(
                {
                    "cand": [k[0] for k in keys],
                    "kind": [k[1] for k in keys],
                    "key": [best[k][0] for k in keys],
                    "vec": [best[k][1].tolist() for k in keys],
                },
                schema=_SEED_SCHEMA,
            )

    schema = "cand int, kind int, key double, vec array<double>"
    drawn = points.mapInArrow(draw, schema)
    rows = drawn.groupBy("cand", "kind").agg(F.min_by("vec", "key").alias("vec")).collect()
    picked: dict[int, tuple[int, np.ndarray]] = {}
    for r in rows:
        if r["cand"] not in picked or r["kind"] < picked[r["cand"]][0]:
            picked[r["cand"]] = (r["kind"], np.array(r["vec"], dtype=np.float64))
    return {cand: vec for cand, (kind, vec) in picked.items()}


def _lloyd_pass(points: DataFrame, cands: list[Candidate], dim: int) -> list:
    """One assignment pass for every active candidate; returns reduced rows."""
    active = [c for c in cands if not c.done]
    current = _stacked([(c.cand, c.group, np.array(c.centres, dtype=np.float64)) for c in active])
    previous = _stacked([(c.cand, c.group, c.previous) for c in active if c.previous is not None])

    def assign(batches):
        acc: dict[int, dict] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, "scaled", dim)
            for group, rows in _group_rows(batch).items():
                if group not in current or rows.size == 0:
                    continue
                xs = x[rows]
                xx = (xs * xs).sum(axis=1)
                matrix, index = current[group]
                scores = _partial_scores(xs, matrix)
                before = {}
                if group in previous:
                    pmatrix, pindex = previous[group]
                    pscores = _partial_scores(xs, pmatrix)
                    before = {cand: pscores[off : off + k].argmin(axis=0) for cand, off, k in pindex}
                span = np.arange(rows.size)
                for cand, offset, k in index:
                    block = scores[offset : offset + k]
                    label = block.argmin(axis=0)
                    own = np.maximum(block[label, span] + xx, 0.0)
                    a = acc.setdefault(
                        cand,
                        {"n": np.zeros(k, np.int64), "s": np.zeros((k, dim)), "sse": np.zeros(k), "changed": 0, "far": -1.0, "fvec": None},
                    )
                    a["n"] += np.bincount(label, minlength=k)
                    for j in range(dim):
                        a["s"][:, j] += np.bincount(label, weights=xs[:, j], minlength=k)
                    a["sse"] += np.bincount(label, weights=own, minlength=k)
                    a["changed"] += int((before[cand] != label).sum()) if cand in before else rows.size
                    i = int(own.argmax())
                    if own[i] > a["far"]:
                        a["far"], a["fvec"] = float(own[i]), xs[i]
        out = {"cand": [], "cluster": [], "n": [], "sse": [], "changed": [], "far": [], "fvec": []}
        out.update({f"s{j}": [] for j in range(dim)})
        for cand, a in acc.items():
            k = a["n"].size
            for c in range(k):
                out["cand"].append(cand)
                out["cluster"].append(c)
                out["n"].append(int(a["n"][c]))
                out["sse"].append(float(a["sse"][c]))
                out["changed"].append(a["changed"] if c == 0 else 0)
                out["far"].append(a["far"] if c == 0 else -1.0)
                out["fvec"].append(a["fvec"].tolist() if c == 0 and a["fvec"] is not None else None)
                for j in range(dim):
                    out[f"s{j}"].append(float(a["s"][c, j]))
        if out["cand"]:
            yield pa.RecordBatch.from_pydict(out, schema=_lloyd_schema(dim))

    sums = ", ".join(f"s{j} double" for j in range(dim))
    schema = f"cand int, cluster int, n long, sse double, changed long, far double, fvec array<double>, {sums}"
    partial = points.mapInArrow(assign, schema)
    reduced = (
        partial.groupBy("cand", "cluster")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sse").alias("sse"),
            F.sum("changed").alias("changed"),
            F.max("far").alias("far"),
            F.max_by("fvec", "far").alias("fvec"),
            *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)],
        )
    )
    return reduced.collect()


def _update(cands: list[Candidate], rows: list, dim: int, max_iter: int, tolerance: dict[str, float] | None) -> None:
    """Move centres to member means; retire candidates that converged.

    With ``tolerance`` (per group), a candidate also retires once its
    centres move less than the tolerance in total squared distance; without
    it, only an exact fixed point (no assignment changed) retires it.
    """
    by_cand: dict[int, list] = {}
    for r in rows:
        by_cand.setdefault(r["cand"], []).append(r)
    for c in cands:
        if c.done or c.cand not in by_cand:
            continue
        rs = sorted(by_cand[c.cand], key=lambda r: r["cluster"])
        old = np.array(c.centres, dtype=np.float64)
        n = np.array([r["n"] for r in rs], dtype=np.int64)
        sums = np.array([[r[f"s{j}"] for j in range(dim)] for r in rs], dtype=np.float64)
        head = rs[0]
        changed = int(head["changed"])
        new = old.copy()
        filled = n > 0
        new[filled] = sums[filled] / n[filled][:, None]
        reseeded = False
        empty = np.nonzero(~filled)[0]
        if empty.size and head["far"] is not None and head["far"] > ON_CENTRE and head["fvec"] is not None:
            new[empty[0]] = np.array(head["fvec"], dtype=np.float64)
            reseeded = True
        c.iterations += 1
        c.inertia = float(sum(r["sse"] for r in rs))
        c.sizes = n
        if changed == 0 and not reseeded:
            c.done = c.exact = True
            continue
        shift = float(((new - old) ** 2).sum())
        c.previous = old
        c.centres = [row for row in new]
        if c.iterations >= max_iter or (tolerance is not None and not reseeded and shift <= tolerance[c.group]):
            c.done = True


def prepare_points(scaled: DataFrame) -> DataFrame:
    """Points for fitting: ``group, product_code, scaled, h`` persisted in few partitions.

    ``h`` is a 64-bit hash of the product code that drives reproducible draws.
    """
    n = scaled.count()
    parallelism = scaled.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(4 * parallelism, math.ceil(n / 50_000)))
    prepared = scaled.select("group", "product_code", "scaled", F.xxhash64("product_code").alias("h")).repartition(
        partitions, "product_code"
    )
    return prepared.persist(StorageLevel.MEMORY_AND_DISK)


def fit_candidates(
    points: DataFrame,
    ks: dict[str, list[int]],
    dim: int,
    restarts: int = 20,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
) -> KMeansResult:
    """Fit every (group, k, restart) candidate together and keep the best restart per (group, k)."""
    cands: list[Candidate] = []
    for group in sorted(ks):
        for k in ks[group]:
            for r in range(restarts):
                cands.append(Candidate(cand=len(cands), group=group, k=k, restart=r))
    if not cands:
        return KMeansResult(fits={}, dim=dim)
    for step in range(max(c.k for c in cands)):
        drawn = _seed_pass(points, cands, step, seed, dim)
        for c in cands:
            if len(c.centres) < c.k and c.cand in drawn:
                c.centres.append(drawn[c.cand])
    # Phase 1: every candidate until its centres settle (tolerance as a
    # fraction of the mean feature variance, as in common K-Means practice).
    variance = _mean_variance(points, dim)
    tolerance = {g: tol * variance.get(g, 1.0) for g in ks}
    while any(not c.done for c in cands):
        _update(cands, _lloyd_pass(points, cands, dim), dim, max_iter, tolerance)
    best: dict[tuple[str, int], Candidate] = {}
    for c in cands:
        key = (c.group, c.k)
        if key not in best or c.inertia < best[key].inertia:
            best[key] = c
    # Phase 2: the winners only, until no assignment changes.
    winners = list(best.values())
    for c in winners:
        c.done = c.exact or c.iterations >= max_iter
    while any(not c.done for c in winners):
        _update(winners, _lloyd_pass(points, winners, dim), dim, max_iter, None)
    return KMeansResult(fits=best, dim=dim)


def _mean_variance(points: DataFrame, dim: int) -> dict[str, float]:
    """Mean over features of the population variance, per group."""
    aggs = [F.var_pop(F.col("scaled")[i]) for i in range(dim)]
    rows = points.groupBy("group").agg(*[a.alias(f"v{i}") for i, a in enumerate(aggs)]).collect()
    return {r["group"]: float(np.mean([r[f"v{i}"] or 0.0 for i in range(dim)])) for r in rows}


def label_order(c: Candidate) -> np.ndarray:
    """Map from fitted cluster index to label: non-empty clusters by size desc, then centre."""
    centres = np.array(c.centres, dtype=np.float64)
    sizes = c.sizes if c.sizes is not None else np.zeros(len(centres), np.int64)
    order = sorted(range(len(centres)), key=lambda i: (-int(sizes[i]), tuple(centres[i])))
    mapping = np.empty(len(centres), dtype=np.int64)
    for label, i in enumerate(order):
        mapping[i] = label
    return mapping


def assign_labels(points: DataFrame, result: KMeansResult, ks: dict[str, list[int]]) -> DataFrame:
    """Labels of every point under each winning fit of its group.

    Returns ``group, product_code, scaled, labels array<int>`` with one label
    per k of ``ks[group]``, in that order.
    """
    dim = result.dim
    plan = {
        group: [
            (np.array(result.fits[(group, k)].centres, dtype=np.float64), label_order(result.fits[(group, k)]))
            for k in klist
        ]
        for group, klist in ks.items()
    }

    def label(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, "scaled", dim)
            labels: list = [None] * batch.num_rows
            for group, rows in _group_rows(batch).items():
                fits = plan.get(group)
                if fits is None or rows.size == 0:
                    continue
                cols = [mapping[_partial_scores(x[rows], centres).argmin(axis=0)] for centres, mapping in fits]
                stacked = np.stack(cols, axis=1) if cols else np.zeros((rows.size, 0), np.int64)
                for pos, row in enumerate(rows):
                    labels[row] = stacked[pos].tolist()
            yield pa.RecordBatch.from_pydict(
                {
                    "group": batch.column("group"),
                    "product_code": batch.column("product_code"),
                    "scaled": batch.column("scaled"),
                    "labels": pa.array(labels, type=pa.list_(pa.int32())),
                }
            )

    return points.mapInArrow(label, "group string, product_code string, scaled array<double>, labels array<int>")
