import numpy as np
import pytest

from pawnstorm.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def direct(vectors):
    """Deviations, whitened vectors and explained shares from one decomposition of the covariance."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    return ((n * x - sums) ** 2).sum(1), centred @ directions / np.sqrt(values), values / values.sum()


def test_whole_table_equals_direct_decomposition(spark, data_root):
    rows = whitening.whitened_embeddings(spark, f"{data_root}/sf0.01").toPandas().sort_values(["vec_id", "component"])
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").toPandas().sort_values("vec_id")
    deviation, whitened, explained = direct(np.stack(table.embedding))
    assert (rows.deviation.to_numpy().reshape(-1, 32)[:, 0] == deviation).all()
    np.testing.assert_allclose(np.abs(rows.whitened.to_numpy().reshape(-1, 32)), np.abs(whitened[:, :32]), atol=1e-8)
    np.testing.assert_allclose(rows.explained[:32], explained[:32], rtol=1e-9)
    assert rows.identity_error.max() < 1e-10


def test_rank_one_updates_keep_the_decomposition():
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(60, 7)) * [1, 1, 1e-4, 0, 30, 2, 2]
    rows[10:20] = rows[0]  # repeated rows
    rows[20:25] = 0
    state = np.vstack([np.zeros(7), np.eye(7)])
    for row in rows:
        state = whitening.add_vectors(state, row[None])
    values, vectors = state[0], state[1:]
    np.testing.assert_allclose(vectors * values @ vectors.T, rows.T @ rows, atol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(7), atol=1e-12)


@pytest.mark.parametrize("rows, n", [([], 0), ([None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]], 0), ([[1.0, 2.0]] * 3, 3)])
def test_nothing_to_fit(spark, rows, n):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], SCHEMA)
    model = whitening.fit_whitening(vectors)
    assert (model.n if model else 0) == n
    if model:  # equal vectors: no direction has variance
        assert [r.whitened for r in whitening.whiten(vectors, model).collect()] == [[0.0, 0.0]] * 3


def test_odd_rows_and_clashing_columns(spark):
    draw = np.random.default_rng(1)
    good = draw.normal(size=(40, 3)).astype(np.float32).tolist()
    rows = [*good, None, [1.0], [1.0, None, 2.0], [float("nan")] * 3]
    vectors = spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened int").repartition(7)
    model = whitening.fit_whitening(vectors)
    found = sorted(whitening.whiten(vectors, model).collect())
    deviation, whitened, _ = direct(good)
    assert [r.vec_id for r in found] == list(range(40))
    assert [r.deviation for r in found] == deviation.tolist()
    np.testing.assert_allclose(np.abs([r.whitened for r in found]), np.abs(whitened), atol=1e-9)
