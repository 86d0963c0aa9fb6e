"""Whitening of embeddings: uncorrelated components of variance one.

Each block of centred vectors is reduced to the small triangle R of its QR
decomposition, and triangles are stacked and reduced again until one is left.
Its right singular vectors are the eigenvectors of the covariance, found without
ever forming it, so that small components keep their digits:

1. Householder reflections turn R into a bidiagonal matrix.
2. The dqds algorithm finds the singular values of that matrix to high relative
   accuracy.
3. A twisted factorisation at each singular value gives its vector.

Only triangles of the vectors' width reach Spark's driver, a bounded number at a
time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config

#: Components returned unless the caller asks for more.
COMPONENTS = 16
#: Triangles that one task stacks, and the most that reach Spark's driver.
STACK = 32
EPS = np.finfo(float).eps

SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, with r = U B V' and both U and V orthogonal."""
    a = r.copy()
    size = a.shape[1]
    v = np.eye(size)
    for k in range(size):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < size - 2:
            u = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection moves ``x`` onto its first axis; zeros if ``x`` is zero."""
    u = x.astype(float)
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    length = np.linalg.norm(u)
    return u / length if length else u


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of the singular values of an upper bidiagonal matrix, in falling order (dqds).

    Works on the squares q of the diagonal and e of the upper diagonal. A pass
    with shift s leaves the values less s; the sum of the shifts is added back
    when a value splits off at the end. A pass without shift also bounds the least value
    from below, by 1 / sum(1 / d), which is the next shift: it never overshoots.
    """
    found: list[float] = []
    pieces = [(list(diagonal**2), list(upper**2), 0.0)]
    while pieces:
        q, e, shifted = pieces.pop()
        while q:
            small = [i for i in range(len(e)) if e[i] <= (EPS * EPS) * (shifted + min(q[i], q[i + 1]))]
            if small:
                at = small[-1] + 1
                pieces.append((q[:at], e[: at - 1], shifted))
                q, e = q[at:], e[at:]
            if len(q) == 1:
                found.append(shifted + q[0])
                break
            q, e, pivots = _qd_pass(q, e, 0.0)
            bound = 0.0 if min(pivots) <= 0 else 1 / sum(1 / d for d in pivots)
            while bound > EPS * (shifted + bound):
                next_q, next_e, pivots = _qd_pass(q, e, bound)
                if min(pivots) >= 0:
                    q, e, shifted = next_q, next_e, shifted + bound
                    break
                bound /= 2  # only rounding can make the bound too large
    return np.sort(found)[::-1]


def _qd_pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference pass; also returns its pivots d."""
    new_q, new_e = [], []
    d = q[0] - shift
    pivots = [d]
    for e_here, q_next in zip(e, q[1:], strict=True):
        total = d + e_here
        ratio = q_next / total if total else 1.0
        new_q.append(total)
        new_e.append(e_here * ratio)
        d = d * ratio - shift if total else q_next - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, square: float, others: np.ndarray) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    Factors T - square * I, T = B'B, from the top and from the bottom. Where the
    two meet with the least pivot, the vector is read off in both directions. It
    is made orthogonal to ``others`` (rows), the vectors of values close by; if
    little is left, the next best meeting point is taken.
    """
    size = len(diagonal)
    main = diagonal**2
    main[1:] += upper**2
    off = diagonal[:-1] * upper
    tiny = EPS * EPS * max(main.max(), np.finfo(float).tiny)
    down, up = main - square, main - square
    for i in range(1, size):
        down[i] -= off[i - 1] ** 2 / (down[i - 1] or tiny)
    for i in range(size - 2, -1, -1):
        up[i] -= off[i] ** 2 / (up[i + 1] or tiny)
    best = None
    for k in np.argsort(np.abs(down + up - (main - square)), kind="stable"):
        z = np.zeros(size)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -off[i] * z[i + 1] / (down[i] or tiny)
        for i in range(k + 1, size):
            z[i] = -off[i - 1] * z[i - 1] / (up[i] or tiny)
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= others.T @ (others @ z)
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = (left, z / left if left else z)
        if left > 0.1:
            break
    return best[1]


def principal_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of r and its right singular vectors (columns), largest first.

    At most ``components``, and none for values that are zero up to rounding.
    """
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((r.shape[1], 0))
    square = np.zeros((r.shape[1], r.shape[1]))
    square[: len(r)] = r / scale  # fewer rows than columns leave rows of zeros
    diagonal, upper, v = bidiagonalize(square)
    squares = squared_singular_values(diagonal, upper)
    squares = squares[squares > squares[0] * (EPS * len(squares)) ** 2][:components]
    vectors = np.zeros((0, len(diagonal)))
    for n, value in enumerate(squares):
        close = vectors[squares[:n] - value < 1e-3 * value]
        vectors = np.vstack([vectors, twisted_vector(diagonal, upper, value, close)])
    return squares * scale**2, v @ vectors.T


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def triangle(rows: DataFrame, width: int, centre: list[int], n: int, turn: np.ndarray | None = None) -> np.ndarray:
    """R of the centred rows' QR decomposition; ``turn`` maps each centred row to other coordinates first.

    ``rows`` has one column ``x`` of whole-number lists. Each task reduces its
    rows, then groups of triangles are stacked and reduced through written
    tables until few are left.
    """
    centres, wide = np.array(centre), turn.shape[1] if turn is not None else width

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, wide))
        for batch in batches:
            x = (_matrix(batch.column("x"), width) * n - centres) / n
            r = np.linalg.qr(np.vstack([r, x if turn is None else x @ turn]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])

    def reduce_triangles(group: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.reshape(r, (-1, wide)) for r in group["r"]])
        return pd.DataFrame({"block": group["block"].iloc[:1] // STACK, "r": [np.linalg.qr(stacked, mode="r").ravel()]})

    blocks = rows.mapInArrow(reduce_rows, "r array<double>").withColumn("block", F.spark_partition_id().cast("long"))
    blocks = config.materialize(blocks, "triangles")
    while blocks.agg(F.max("block")).first()[0] >= STACK:
        grouped = blocks.groupBy(F.floor(F.col("block") / STACK).alias("stack")).applyInPandas(
            reduce_triangles, "block long, r array<double>"
        )
        blocks = config.materialize(grouped, "triangles")
    last = [np.reshape(row["r"], (-1, wide)) for row in blocks.orderBy("block").select("r").collect()]
    return np.linalg.qr(np.vstack(last), mode="r")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's largest components, scaled to variance one over the distinct vectors.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers (quantised
    embeddings). Rows with a null vector or a null in it are dropped, and so are
    those of another length than the longest. Copies of a vector count once in
    the mean and covariance, so that a vector repeated a million times doesn't
    set the directions; every row is returned.

    Returns per row and component vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (the sum over dimensions of
    (n * x - sum of x) squared; null if too large for a long), whitened,
    explained (the component's share of the variance) and identity_error (how far
    the whitened components' covariance is from the identity). Components
    without variance are left out, so a single distinct vector gives no rows, nor
    does an empty table.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull())
    )
    fit = config.materialize(whole.select("x").distinct(), "distinct-vectors")
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    fit = fit.where(F.size("x") == width)
    totals = fit.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("sum"), F.count("c").alias("n"))
    totals = totals.orderBy("at").collect()
    if not totals:
        return spark.createDataFrame([], SCHEMA)
    n, sums = totals[0]["n"], [row["sum"] for row in totals]
    r = triangle(fit, width, sums, n)
    squares, directions = principal_directions(r, components)
    count = len(squares)
    if not count:
        return spark.createDataFrame([], SCHEMA)
    explained = squares / (r**2).sum()
    turn = directions / np.sqrt(squares / n)
    white = triangle(fit, width, sums, n, turn)
    error = float(np.abs(white.T @ white / n - np.eye(count)).max())
    centres = np.array(sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = _matrix(batch.column("x"), width) * n - centres
            fits = (centred.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((centred**2).sum(1), mask=~fits)
            rows = np.repeat(np.arange(batch.num_rows), count)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(rows), n)),
                deviation.take(pa.array(rows)),
                pa.array((centred / n @ turn).ravel()),
                pa.array(np.tile(explained, batch.num_rows)),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])

    return whole.where(F.size("x") == width).mapInArrow(project, SCHEMA)
