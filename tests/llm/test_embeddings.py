"""Operators on embeddings against numpy on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives, whitening

COLUMNS = "vec_id bigint, embedding array<float>, label int, vector string, part string"


def made_up_rows(n=230, dims=6):
    """Clustered vectors with copies, gaps, a short and a very large one."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, dims))
    rows = [(i, (centres[i % 4] + 0.3 * rng.normal(size=dims)).astype("f4").tolist(), i % 5) for i in range(n)]
    rows[7] = (7, rows[3][1], 3)
    rows += [(n + i, rows[20][1], i % 2) for i in range(40)]
    rows += [rows[0], (900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * dims, 1), (903, [], 2),
             (904, [0.5, 0.25], 2), (905, rows[1][1], None), (906, [float("inf")] * dims, 1), (907, [900.0] * dims, 3)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], COLUMNS).repartition(3)


def whole(rows, dims=6):
    """Ids, labels and ``floor(256 * x)`` of the rows that take part."""
    ok = [(i, v + [0.0] * (dims - len(v)), label) for i, v, label in rows
          if v is not None and None not in v and np.isfinite(v).all()]
    return [i for i, _, _ in ok], [label for *_, label in ok], np.floor(256 * np.array([v for _, v, _ in ok])).astype(int)


def expected_negatives(rows, positives, negatives, low, high):
    ids, labels, x = whole({row[0]: row for row in rows if row[2] is not None}.values())
    out = set()
    for a in range(len(ids)):
        if ids[a] % 10:
            continue
        score = [int(s) for s in x @ x[a]]
        order = sorted(range(len(ids)), key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:positives]:
            fits = [j for j in order if labels[j] != labels[a] and low * score[p] <= 100 * score[j] <= high * score[p]]
            out |= {(ids[a], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("sizes", [(1024, 1 << 17, 1 << 16), (16, 50, 9)])
def test_hard_negatives_equal_brute_force(vectors, rows, sizes, monkeypatch):
    for name, size in zip(("BLOCK_ROWS", "SHELF_ROWS", "GROUP_ANCHORS"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    found = [tuple(row) for row in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected_negatives(rows, 3, 4, 30, 90)


def test_bounds_leave_out_far_blocks(spark):
    """Two distant clusters: an anchor's search must not read the other one."""
    import pyarrow as pa

    near, far = np.array([[100, 0], [110, 5]]), np.array([[-100, 0], [-90, 4]])
    blocks = pa.table({"low": [b.min(0).tolist() for b in (near, far)], "high": [b.max(0).tolist() for b in (near, far)]})
    anchor = pa.table({"least": [5000], "most": [1 << 60]})
    assert hard_negatives.worth_reading(anchor, np.array([[100, 1]]), blocks).tolist() == [[True, False]]


def test_neighbours_on_the_hilbert_curve_touch():
    """Over a full grid of cells the curve visits each once, one step at a time."""
    cells = np.array([(a, b) for a in np.linspace(-3, 3, 61) for b in np.linspace(-3, 3, 61)])
    cells = cells[np.abs(np.hypot(*cells.T) - 2) < 0.3]
    keys = hard_negatives.hilbert_keys(cells)
    order = sorted(range(len(keys)), key=keys.__getitem__)
    steps = np.diff(np.unwrap(np.arctan2(*cells[order].T)))
    assert np.median(np.abs(steps)) < 0.05


def test_no_hard_negatives_without_rows(vectors):
    mine = hard_negatives.mine_hard_negatives
    assert mine(vectors.where("false"), F.col("vec_id") > 0).count() == 0
    assert mine(vectors, F.lit(None).cast("boolean")).count() == 0


def test_whitening_equals_eigenvectors(vectors, rows):
    ids, _, x = whole(rows)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whitened_vectors(vectors, components=3).toPandas().sort_values(["vec_id", "deviation"])
    assert len(got) == 3 * len(ids) and (got.n == n).all() and got.identity_error.max() < 1e-9
    order = np.argsort(ids, kind="stable")
    for k in range(3):
        own = got[got.component == k + 1]
        want = ((x - total / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k]))[order]
        white = own.whitened.to_numpy()
        assert min(np.abs(white - want).max(), np.abs(white + want).max()) < 1e-8
        assert np.allclose(own.explained, values[-1 - k] / values.sum())
        assert [int(d) for d in own.deviation] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], total)) for i in order]


def test_whitening_leaves_out_axes_without_variance(spark):
    rng = np.random.default_rng(1)
    flat = [(i, [float(a), float(a), 3.0, float(b)]) for i, (a, b) in enumerate(rng.normal(size=(50, 2)))]
    table = spark.createDataFrame(flat, "vec_id bigint, embedding array<double>")
    got = whitening.whitened_vectors(table).toPandas()
    assert set(got.component) == {1, 2} and got.identity_error.max() < 1e-9
    assert np.isclose(got.groupby("component").explained.first().sum(), 1)
    for same in (table.where("vec_id = 3"), table.where("false"), table.withColumn("embedding", F.lit(None).cast("array<double>"))):
        assert whitening.whitened_vectors(same).count() == 0
