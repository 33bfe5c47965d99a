"""Whitening of embeddings: principal directions, each scaled to variance one.

Entries are turned into integers, so counts and sums are exact and every
vector is centred at the true mean. Each task keeps the eigendecomposition of
the vectors it has seen and adds to it by rank-one updates, solving the secular
equation; the tasks' spectra are then joined by further rank-one updates, a few
at a time. One more pass over all vectors refines the directions
(Rayleigh-Ritz), and a last one measures how white the result is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.storage import Scratch, table

COMPONENTS = 32
STEPS, SHIFT = 64, 1_000_000  # an entry c becomes floor(STEPS * c) + SHIFT
LARGEST = 1 << 40  # of an entry's steps; beyond it an entry counts as this
MERGED = 16  # tasks' results that one task joins
NO_VARIANCE = 1e-13  # of the largest variance; directions with less have none


def integers(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Vectors of a list column as integers: (rows that can be used, matrix of those, every row's length).

    Rows that are NULL, empty or hold a NULL or non-finite entry cannot be used, nor can rows of
    another length than ``width``. Without ``width`` there is no matrix.
    """
    ends = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    stops = np.cumsum(ends)
    good = (ends > 0) & (bad[stops] == bad[stops - ends])
    if width is None:
        return np.flatnonzero(good), None, ends
    rows = np.flatnonzero(good & (ends == width))
    values = flat[(stops - ends)[rows, None] + np.arange(width)]
    return rows, np.clip(np.floor(values * STEPS), -LARGEST, LARGEST).astype(np.int64) + SHIFT, ends


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + z zT, and d minus each of them, for ascending distinct ``d`` and squares ``z2`` over 0.

    Each root lies between two neighbours of ``d``. It is sought as a distance
    from the nearer one, which keeps its leading digits.
    """
    upper = np.append(d[1:], d[-1] + z2.sum())
    half = (upper - d) / 2
    left = 1 + (z2 / (d - (d + half)[:, None])).sum(1) >= 0
    left[-1] = True
    origin = np.where(left, np.arange(len(d)), np.arange(len(d)) + 1)
    gaps = d - d[origin][:, None]
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    high[-1] *= 2
    pole = z2[origin]
    others = np.where(np.arange(len(d)) == origin[:, None], 0, z2)
    at = (low + high) / 2
    for _ in range(80):
        apart = gaps - at[:, None]
        share = np.divide(others, apart, out=np.zeros_like(apart), where=others > 0)
        rest = 1 + share.sum(1)
        value = at * rest - pole  # the secular function times the distance: no pole at 0
        slope = rest + at * np.divide(share, apart, out=np.zeros_like(apart), where=others > 0).sum(1)
        above = (value >= 0) == (at > 0)
        high, low = np.where(above, at, high), np.where(above, low, at)
        new = at - np.divide(value, slope, out=np.full_like(at, np.inf), where=slope != 0)
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        done = np.abs(new - at) <= 1e-13 * np.abs(at)
        at = new
        if done.all():
            break
    return d[origin] + at, gaps - at[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding v vT."""
    z = vectors.T @ v
    total = z @ z
    if not total:
        return values, vectors
    small = 1e-15 * max(values[-1], total)
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= small):  # deflation: equal eigenvalues share one entry of z
        r = np.hypot(z[i], z[i + 1])
        if r:
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, r
    moving = np.flatnonzero(z * z > small * 1e-3)  # deflation: the other directions stay as they are
    if not len(moving):
        return values, vectors
    d = values[moving]
    roots, apart = secular_roots(d, z[moving] ** 2)
    # The z that has exactly these roots gives eigenvectors at right angles.
    between = np.abs(d - d[:, None]) + np.eye(len(d))
    exact = np.exp((np.log(np.maximum(np.abs(apart), 1e-300)).sum(0) - np.log(between).sum(0)) / 2)
    turn = np.copysign(exact, z[moving])[:, None] / np.where(apart == 0, 1e-300, apart).T
    values = values.copy()
    values[moving] = roots
    vectors[:, moving] = vectors[:, moving] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def add_vectors(spectrum: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Add the outer products of ``rows`` to a spectrum: a matrix of eigenvalues in the first row, eigenvectors below.

    Many rows are first turned into as many as they have columns, with the same sum of outer products.
    """
    values, vectors = spectrum[0], spectrum[1:]
    for v in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
        values, vectors = add_rank_one(values, vectors, v)
    return np.vstack([values, vectors])


def join_spectra(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return add_vectors(a, (b[1:] * np.sqrt(np.maximum(b[0], 0))).T)


MATRIX = T.StructType([T.StructField("matrix", T.BinaryType())])


def over_all(vectors: DataFrame, tasks: int, shape: tuple[int, int], start: np.ndarray,
             add: Callable[[np.ndarray, pa.Array], np.ndarray], join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One matrix for all ``vectors``: each task folds its batches into one, then ``MERGED`` at a time are joined."""
    def fold(use: Callable[[np.ndarray, pa.Array], np.ndarray]):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state, any_ = start, False
            for batch in batches:
                state, any_ = use(state, batch.column(0)), any_ or len(batch) > 0
            if any_:
                yield pa.RecordBatch.from_arrays([pa.array([state.tobytes()])], ["matrix"])
        return run

    def use_matrix(state: np.ndarray, column: pa.Array) -> np.ndarray:
        for other in column.to_pylist():
            state = join(state, np.frombuffer(other).reshape(shape))
        return state

    found = vectors.mapInArrow(fold(add), MATRIX)
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        found = found.repartition(tasks).mapInArrow(fold(use_matrix), MATRIX)
    return np.frombuffer(found.head()[0]).reshape(shape)


@dataclass
class Whitening:
    """Mean and principal directions of a set of vectors, and how well they whiten it."""

    n: int
    sums: np.ndarray  # of each entry, exact
    directions: np.ndarray  # columns, by falling variance
    variances: np.ndarray
    total: float  # variance in all directions
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole steps are taken off first, so that no digit is lost."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def scale(self) -> np.ndarray:
        """Directions over the root of their variance; those without variance become zero."""
        varied = self.variances > NO_VARIANCE * self.variances[0]
        return np.where(varied, self.directions / np.sqrt(np.where(varied, self.variances, 1)), 0)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sum)^2 over the entries, exact; NULL where it passes 64 bits."""
        whole = self.sums // self.n
        rest = self.sums - whole * self.n
        apart = (x - whole) * self.n - rest
        about = (((x - whole) * float(self.n) - rest) ** 2).sum(1)
        return pa.array((apart * apart).sum(1), mask=about > 9.2e18)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Principal directions of all usable vectors of ``column``; None if there are none.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out, and so are those of another length than most (of two lengths equally
    frequent, the greater counts).
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    lists = vectors.select(F.col(column).alias("vector"))
    summed = T.StructType([T.StructField("width", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("sums", T.ArrayType(T.LongType()))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            good, _, widths = integers(batch.column(0))
            for width in np.unique(widths[good]).tolist():
                _, x, _ = integers(batch.column(0), width)
                n, sums = found.get(width, (0, 0))
                found[width] = (n + len(x), sums + x.sum(0))
        yield pa.RecordBatch.from_pylist([{"width": w, "n": n, "sums": s.tolist()} for w, (n, s) in found.items()],
                                         pa.schema([("width", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = scratch.save(lists.mapInArrow(add_up, summed))
    most = parts.groupBy("width").agg(F.sum("n").alias("n"), F.count("*").alias("tasks")).orderBy(F.desc("n"), F.desc("width")).head()
    if most is None:
        return None
    width, n, tasks = most
    entries = parts.filter(F.col("width") == width).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos")
    model = Whitening(n, np.array([r[1] for r in entries.collect()]), np.eye(width), np.ones(width), 0.0, 0.0)

    def centred(column: pa.Array) -> np.ndarray:
        return model.centred(integers(column, width)[1])

    none = np.vstack([np.zeros(width), np.eye(width)])
    spectrum = over_all(lists, tasks, none.shape, none, lambda state, c: add_vectors(state, centred(c)), join_spectra)
    rough = np.linalg.qr(spectrum[1:])[0]

    def covariance(directions: np.ndarray) -> np.ndarray:
        def add(state: np.ndarray, column: pa.Array) -> np.ndarray:
            x = centred(column) @ directions
            return state + x.T @ x
        shape = (directions.shape[1],) * 2
        return over_all(lists, tasks, shape, np.zeros(shape), add, np.add) / n

    within = covariance(rough)
    values, turn = np.linalg.eigh((within + within.T) / 2)
    best = np.argsort(-values, kind="stable")[:components]
    fitted = Whitening(n, model.sums, rough @ turn[:, best], np.maximum(values[best], 0), float(np.trace(within)), 0.0)
    scale = fitted.scale()
    scale = scale[:, scale.any(0)]
    if scale.shape[1]:
        fitted.identity_error = float(np.abs(covariance(scale) - np.eye(scale.shape[1])).max())
    return fitted


WHITE = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number for each direction) and ``deviation`` to the vectors that can be used; drop the others.

    ``deviation`` is the exact squared distance from the mean, times n squared,
    or NULL where that passes 64 bits. Directions without variance give 0.
    Columns of these names are replaced.
    """
    width, scale, fields = len(model.sums), model.scale(), vars(model)

    @F.arrow_udf(WHITE)
    def white(column: pa.Array) -> pa.Array:
        rows, x, _ = integers(column, width)
        known = Whitening(**fields)
        values = pa.array((known.centred(x) @ scale).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * scale.shape[1]), values)
        place = np.full(len(column), -1)
        place[rows] = np.arange(len(rows))
        found = pa.StructArray.from_arrays([known.deviation(x), lists], WHITE.names)
        return found.take(pa.array(place, mask=place < 0))

    kept = [c for c in vectors.columns if c.lower() not in WHITE.names]
    return (vectors.select(F.struct(*kept).alias("row"), white(F.col(column)).alias("white"))
            .filter("white IS NOT NULL").select("row.*", "white.*"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on each of the first principal directions, with how much each of those explains."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total) if model.total else 0.0) for v in model.variances))
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
