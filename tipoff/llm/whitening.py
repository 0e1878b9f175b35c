"""Whitening vectors along the leading principal components of their distinct values.

Vectors lie on an integer grid, so sums over them are exact in any order and a
lost task changes nothing.  Only sums over dimensions and pairs of dimensions
reach the driver, where the leading eigenvalues of the covariance are isolated
by counting eigenvalues above a bound, and refined one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.session import materialize

PIVOT_RATIO = (1 + 17 ** 0.5) / 8
LARGEST = float(1 << 62)


def on_grid(vector: str, steps: int, shift: int) -> Column:
    """``floor(steps * c) + shift`` for every entry; null for a null vector or one with a null, non-finite or overlong entry."""
    scaled = F.transform(vector, lambda c: F.lit(float(steps)) * c.cast("double"))
    return F.when(F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))), F.transform(scaled, lambda c: F.floor(c) + F.lit(shift).cast("long")))


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of an LDL factorisation of the shifted matrix.

    A pivot is the largest diagonal entry, or a two-by-two block around a larger
    one beside the diagonal, which holds one positive and one negative eigenvalue.
    """
    rest, positive = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        at = int(np.argmax(np.diagonal(size)))
        largest = size[at, at]
        np.fill_diagonal(size, 0)
        pair = list(np.unravel_index(np.argmax(size), size.shape))
        if largest == size[*pair] == 0:
            break
        pivot = [at] if largest >= PIVOT_RATIO * size[*pair] else pair
        positive += 1 if len(pivot) == 2 else int(rest[at, at] > 0)
        columns = rest[:, pivot]
        rest = rest - columns @ np.linalg.solve(rest[np.ix_(pivot, pivot)], columns.T)
        rest = np.delete(np.delete(rest, pivot, 0), pivot, 1)
    return positive


def refine(matrix: np.ndarray, found: np.ndarray, start: float, close: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``start``, at right angles to the columns of ``found``, by Rayleigh quotient iteration."""
    vector = np.random.default_rng(len(matrix)).normal(size=len(matrix))
    value, best = start, (np.inf, start, vector)
    for step in range(16):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the value is exact; a neighbouring one gives the vector
            vector = np.linalg.solve(matrix - (value + close) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step > 2 and error >= best[0]:
            break
        if error < best[0]:
            best = error, quotient, vector
        value = quotient if step > 0 else start
    return best[1:]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Bisection with ``eigenvalues_above`` leaves one eigenvalue in an interval (or
    several equal ones), iteration refines it, and two more counts confirm its
    number.  If they don't, the interval is halved again.  Eigenvalues that are
    zero up to rounding are left out.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    close = top * np.finfo(float).eps * 8 * max(size, 1)
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, eigenvalues_above(matrix, close) if top else 0) + 1):
        low, high = close, top
        below, above = size, 0
        while True:
            while (below != number or above != number - 1) and high - low > close:
                middle = (low + high) / 2
                n = eigenvalues_above(matrix, middle)
                low, below, high, above = (middle, n, high, above) if n >= number else (low, below, middle, n)
            value, vector = refine(matrix, vectors, (low + high) / 2, close)
            inside = low - close <= value <= high + close
            if high - low <= close or inside and eigenvalues_above(matrix, value - close) >= number > eigenvalues_above(matrix, value + close):
                break
            below = size + 1  # not confirmed: halve the interval again
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of integers."""
    largest = int(np.abs(rows).max(initial=0))
    if largest ** 2 * len(rows) < 1 << 53:
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def sum_cells(vectors: DataFrame, make: Callable[[np.ndarray], np.ndarray], size: int, kind: T.DataType) -> np.ndarray:
    """The sum of ``make(rows)``, an array of ``size`` cells, over all batches of ``vectors``.

    Every task adds up its own batches, and Spark adds up the tasks for each cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + make(vectors_of(batch.column(0))).ravel()
        if not isinstance(total, int):
            values = pa.array(total.tolist()) if kind == T.DoubleType() else pa.array([str(x) for x in total])
            yield pa.RecordBatch.from_arrays([pa.array(range(size)), values], names=["cell", "value"])

    text = T.DoubleType() if kind == T.DoubleType() else T.StringType()
    cells = vectors.mapInArrow(run, T.StructType([T.StructField("cell", T.LongType()), T.StructField("value", text)]))
    summed = cells.groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    found = np.zeros(size, dtype=float if kind == T.DoubleType() else object)
    for row in summed:
        found[row.cell] = row.value if kind == T.DoubleType() else int(row.value)
    return found


def whiten(rows: DataFrame, vector: str = "vector", count: int = 16) -> DataFrame:
    """One row for each row of ``rows`` and component: its columns without ``vector``, and six more.

    ``vector`` holds integers, as ``on_grid`` makes them.  Each distinct vector
    enters the fit once: ``n`` of them.  ``component`` numbers the components from
    1 by falling variance, ``whitened`` is the row's centred vector along the
    component in units of its standard deviation, ``explained`` the component's
    share of the whole variance.  ``deviation``, a decimal, is the exact sum over
    dimensions of (n x - sum)^2.  ``identity_error`` is the largest entry by which
    the covariance of ``whitened``, measured over the fit, departs from the identity.

    Rows with a null vector are left out, as are those of another length than
    most distinct vectors have (of equally frequent lengths, the longest counts).
    There are at most as many components as dimensions that vary, so equal
    vectors or an empty table give no rows.  New columns replace those of the same name.
    """
    spark = rows.sparkSession
    given = rows.where(F.col(vector).isNotNull())
    distinct = materialize(given.select(F.col(vector).alias("vector")).distinct())
    lengths = distinct.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    size, n = (most["size"], most["n"]) if most else (0, 0)
    fit = distinct.where(F.size("vector") == size)
    exact = T.DecimalType(38, 0)

    sums = sum_cells(fit, lambda x: x.astype(object).sum(axis=0), size, exact) if size else np.zeros(0, dtype=object)
    pivot = np.array([round(s / n) for s in sums.tolist()], dtype=np.int64)
    rest = sums - n * pivot.astype(object)
    crossed = sum_cells(fit, lambda x: products(x - pivot), size * size, exact).reshape(size, size) if size else np.zeros((0, 0))
    covariance = ((n * crossed - np.outer(rest, rest)) / (n * n)).astype(float) if size else np.zeros((0, 0))
    values, axes = leading_components(covariance, count)
    explained = values / np.trace(covariance) if len(values) else values
    axes = axes / np.sqrt(values)

    def centred(x: np.ndarray) -> np.ndarray:
        """n x - sum, in plain integers unless their squares would overflow."""
        from_pivot = x - pivot
        wide = (float(np.abs(from_pivot).max(initial=0)) * n + n) ** 2 * size >= LARGEST
        return n * from_pivot.astype(object) - rest if wide else n * from_pivot - rest.astype(np.int64)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (centred(x) / n).astype(float) @ axes

    k = len(values)
    spread = sum_cells(fit, lambda x: (w := whitened(x)).T @ w, k * k, T.DoubleType()).reshape(k, k) / n if k else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(k)).max(initial=0))

    made = {"component": T.IntegerType(), "n": T.LongType(), "deviation": exact, "whitened": T.DoubleType(),
            "explained": T.DoubleType(), "identity_error": T.DoubleType()}
    others = [c for c in rows.columns if c not in made and c != vector]
    schema = T.StructType([*[rows.schema[c] for c in others], *[T.StructField(c, t) for c, t in made.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and k:
                x = vectors_of(batch.column(len(others)))
                deviation = pa.array([str(d) for d in (centred(x) ** 2).sum(axis=1)]).cast(pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                columns = [batch.column(i).take(each) for i in range(len(others))] + [
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)), deviation.take(each),
                    pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    if not k:
        return spark.createDataFrame([], schema)
    return given.where(F.size(vector) == size).select(*others, vector).mapInArrow(run, schema)
