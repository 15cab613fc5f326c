import numpy as np
from logbarn.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_equals_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(900, 10)) @ rng.normal(size=(10, 12)) * np.geomspace(1, 1e-2, 12)).astype(np.float32)
    made[:, 3] = 2.5  # a dimension without variance
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    rows += [(7, made[7].tolist(), 0), (2000, None, 0), (2001, [None] * 12, 0), (2002, [float("nan")] * 12, 0)]
    rows += [(2003, [float("inf")] + [0.0] * 11, 0), (2004, [], 0), (2005, [1.0, 2.0], 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(np.vstack((made, made[7:8])).astype(float) * 1024).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - sums / n) @ axes / np.sqrt(values)
    assert len(got) == 8 * n and set(got["component"]) == set(range(1, 9)) and set(got["n"]) == {n}
    for component, part in got.groupby("component"):
        part = part.sort_values(["vec_id"])
        column = np.insert(want[:-1, component - 1], 7, want[7, component - 1])
        assert min(np.abs(part["whitened"] - column).max(), np.abs(part["whitened"] + column).max()) < 1e-6
        assert abs(part["explained"].iloc[0] / (values[component - 1] / np.trace(np.cov(x.T, bias=True))) - 1) < 1e-9
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert (got.groupby("vec_id")["deviation"].first().to_numpy() == deviation[:-1]).all()
    assert got["identity_error"].iloc[0] < 1e-9


def test_nothing_to_whiten(spark, tmp_path):
    for name, rows in [("none", []), ("one", [(1, [1.0, 2.0], 0)]), ("equal", [(i, [0.5, 0.25], 0) for i in range(9)])]:
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = whitening.whiten_embeddings(spark, f"{tmp_path}/{name}")
        assert got.count() == 0 and "identity_error" in got.columns


def test_general_vectors(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(500, 3)) * [1, 5, 1e-4] + 1e6
    table = spark.createDataFrame([(i, v.tolist(), 3) for i, v in enumerate(made)], "id long, v array<double>, whitened int")
    model = whitening.fit(table, "v", components=3)
    rows = np.array([r.whitened for r in whitening.whitened(table, "v", model).collect()])
    assert np.abs(rows.T @ rows / 500 - np.eye(3)).max() < 1e-5
