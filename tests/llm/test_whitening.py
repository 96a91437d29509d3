import numpy as np

from tidegraph.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, vector array<long>, component string"


def whitened(spark, vectors, **settings):
    rows = spark.createDataFrame([(i, None if v is None else [c if c is None else int(c) for c in v], "x")
                                  for i, v in enumerate(vectors)], SCHEMA)
    return whiten(rows, **settings).collect()


def test_matches_direct_eigenvectors(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((400, 40)) * np.linspace(300, 100, 40)).astype(int) + 1_000_000
    vectors = [*x.tolist(), *[x[0].tolist()] * 50, None, [None] * 40]
    rows = whitened(spark, vectors, components=5)
    assert len(rows) == 450 * 5 and {r["n"] for r in rows} == {400}
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 400)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    want = centred @ directions / np.sqrt(values)
    got = np.array([r["whitened"] for r in sorted(rows, key=lambda r: (r["vec_id"], r["component"]))]).reshape(450, 5)
    signs = np.sign((got[:400] * want).sum(axis=0))
    assert np.abs(got[:400] * signs - want).max() < 1e-10
    assert np.abs(got[400:] - got[0]).max() < 1e-12
    assert max(r["identity_error"] for r in rows) < 1e-10
    shares = {r["component"]: r["explained"] for r in rows}
    assert np.allclose([shares[i] for i in range(1, 6)], values / (centred ** 2).sum() * 400, rtol=1e-12)
    sums = x.sum(axis=0)
    assert {r["vec_id"]: r["deviation"] for r in rows if r["vec_id"] < 400} == {
        i: sum((400 * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}


def test_spectra_of_all_shapes():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    for values in (np.linspace(2, 1, 90), np.geomspace(1e6, 1e-3, 90), np.r_[100.0, np.full(30, 2.0), np.ones(59)],
                   np.r_[5.0, 4.0, np.zeros(88)]):
        matrix = turn * values @ turn.T
        got, directions = leading_eigenpairs(lambda block: matrix @ block, 90, 16)
        assert np.allclose(got, values[:16], rtol=0, atol=1e-12 * values[0])
        assert np.linalg.norm(matrix @ directions - directions * got, axis=0).max() < 1e-12 * values[0]


def test_few_and_equal_vectors(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [None, []]) == []
    assert whitened(spark, [[3, 4]] * 7) == []
    rows = whitened(spark, [[1, 0], [3], [3, 0]])
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in rows) and {r["component"] for r in rows} == {1}
    huge = whitened(spark, [[2 ** 40, 1], [-2 ** 40, 2], [5, 3]])
    assert {r["deviation"] for r in huge} >= {None}
