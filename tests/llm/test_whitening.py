"""Whitening and its eigenvectors against NumPy, on vectors made up for these tests."""

import numpy as np
import pytest

from cargolens.llm import whitening
from cargolens.llm.eigen import leading_eigenvectors

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("case", ["random", "equal values", "one direction", "zero", "single"])
def test_leading_eigenvectors(case):
    pick = np.random.default_rng(4)
    turn = np.linalg.qr(pick.normal(size=(30, 30)))[0]
    values = {"random": np.arange(30.0), "equal values": np.repeat([9.0, 5, 1], 10), "one direction": np.eye(30)[0], "zero": np.zeros(30)}
    matrix = turn @ np.diag(values.get(case, np.ones(30))) @ turn.T if case != "single" else np.array([[3.0]])
    found, axes = leading_eigenvectors(matrix, 4)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-13)


def test_whitened_embeddings(spark, tmp_path):
    pick = np.random.default_rng(5)
    vectors = (pick.normal(size=(200, 6)) @ pick.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    rows += [(i, rows[0][1]) for i in range(300, 700)]  # copies, which must not pull the axes
    rows += [(800, [1.0, 2.0])]  # counts as zero in the other dimensions
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")

    x = np.array([np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))) for _, v in rows]).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = (a[..., ::-1][..., :4] for a in np.linalg.eigh(covariance))
    expected = (x - sums / n) @ axes / np.sqrt(values)
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in rows]].to_numpy()
    assert len(got) == 4 * len(rows) and set(got.n) == {n}
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-10)
    first = got[got.component == 1].set_index("vec_id")
    assert first.deviation.loc[[i for i, _ in rows]].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.groupby("component").explained.first(), values / np.trace(covariance), rtol=1e-12)
    assert got.identity_error.max() < 1e-9


def test_few_directions_and_no_vectors(spark):
    def places(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        fit = whitening.fit_whitening(df, "embedding")
        return fit, [r.w for r in whitening.usable_vectors(df, "embedding").select(whitening.whitened("embedding", fit).alias("w")).collect()]

    line, found = places([(i, [float(i), 2.0 * i, 0.0]) for i in range(9)])
    assert len(line.explained) == 1 and abs(line.explained[0] - 1) < 1e-12 and len(found) == 9
    same, found = places([(i, [1.0, 2.0]) for i in range(5)])
    assert same.explained == [] and [len(w.whitened) for w in found] == [0] * 5
    assert places([])[0].n == places([(1, None)])[0].n == places([(1, [])])[0].n == 0
    huge, found = places([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 5.0])])
    assert huge.n == 3 and all(np.isfinite(w.whitened).all() for w in found)
