"""Principal components of embedding vectors, and the vectors whitened by them.

Vectors are rounded to whole numbers, so sums over them are exact however Spark
splits the work. The covariance matrix is as wide as a vector, and its leading
eigenvectors are found by contour integration: for some points on a circle around
an interval, a shifted system is solved, and the weighted sum of the solutions
holds, of a few random vectors, only what belongs to eigenvalues in the interval.
A small eigenproblem in that space (Rayleigh-Ritz) gives the components. How many eigenvalues an
interval holds is known beforehand from the inertia of the matrix, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.plans.staging import stored

SCALE = 256
# Entries from here on don't fit whole numbers of 64 bits with room for differences.
TOO_LARGE = 2.0 ** 53
_POINTS = 12
_INTERVAL = 16


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1:] -= np.outer(v, 2 / size * (v @ a[k + 1:]))
            a[:, k + 1:] -= np.outer(a[:, k + 1:] @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, above = 1.0, 0
    for d, s in zip(diagonal.tolist(), [0.0, *side.tolist()]):
        pivot = d - shift - s * s / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += pivot > 0
    return above


def intervals(matrix: np.ndarray, components: int) -> list[tuple[float, float, int]]:
    """Bounds and number of eigenvalues of intervals that hold at least the ``components`` greatest, from the top.

    Bounds lie in the widest gaps near by, found by bisection.
    """
    diagonal, side = tridiagonal(matrix)
    beside = np.abs(np.concatenate([[0.0], side, [0.0]]))
    spread = (beside[:-1] + beside[1:]).max(initial=0.0)
    low, high = diagonal.min() - spread - 1e-9 * abs(diagonal).max(), diagonal.max() + spread + 1e-9 * abs(diagonal).max()

    def eigenvalue(rank: int) -> float:
        a, b = low, high
        while b - a > 1e-4 * max(abs(a), abs(b)) and b - a > 1e-12 * (high - low):
            middle = (a + b) / 2
            a, b = (middle, b) if count_above(diagonal, side, middle) >= rank else (a, middle)
        return (a + b) / 2

    out, done, top = [], 0, high
    while done < components:
        ranks = range(min(done + min(_INTERVAL // 2, components - done), len(diagonal)), min(done + _INTERVAL, len(diagonal)) + 1)
        values = [eigenvalue(r) for r in ranks] + [low if ranks[-1] == len(diagonal) else eigenvalue(ranks[-1] + 1)]
        at = int(np.argmax(-np.diff(values)))
        bound = (values[at] + values[at + 1]) / 2
        held = count_above(diagonal, side, bound) - done
        if held:
            out.append((bound, top, held))
        done, top = done + held, bound
        if done == len(diagonal) or not held:
            break
    return out


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, held: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``held`` eigenvalues between the bounds in falling order, and their unit eigenvectors as columns."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(_POINTS)
    turns = radius * np.exp(1j * np.pi / 2 * (1 - places))
    inverses = [np.linalg.inv((centre + t) * np.eye(size) - matrix) for t in turns]
    space = np.random.default_rng(1).standard_normal((size, min(size, held + held // 2 + 4)))
    best, least = None, np.inf
    for _ in range(rounds):
        space = sum(w / 2 * (t * (inverse @ space)).real for w, t, inverse in zip(weights, turns, inverses))
        basis, _ = np.linalg.qr(space)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        if len(inside) == held:
            error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max()
            if error >= least / 2:
                return best
            best, least = (values[inside], space[:, inside]), error
    if best is None:
        raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, but not all were found")
    return best


def leading_components(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix and their eigenvectors as columns; those that are zero but for rounding are left out."""
    found = [eigenpairs_within(matrix, *interval) for interval in intervals(matrix, min(components, len(matrix)))] if matrix.any() else []
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([v for v, _ in found])[:components], np.hstack([v for _, v in found])[:, :components]
    real = values > len(matrix) * np.finfo(float).eps * values[0]
    return values[real], vectors[:, real]


@dataclass
class Whitening:
    """What the distinct rounded vectors say: their number, sums, leading components and their variances."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the whole part is taken off before anything is rounded."""
        whole, rest = zip(*(divmod(s, self.rows) for s in self.sums))
        return (x - np.array(whole, np.int64)).astype(float) - np.array(rest, float) / self.rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector the exact sum of the squares of ``rows * x - sums``."""
        whole, rest = zip(*(divmod(s, self.rows) for s in self.sums))
        y, r = x - np.array(whole, np.int64), np.array(rest, np.int64)
        if float(np.abs(y).max(initial=1)) * max(float(np.abs(y).max(initial=1)), self.rows) * len(r) >= 2.0 ** 62:
            y, r = y.astype(object), r.astype(object)
        squares, mixed, own = (y * y).sum(axis=1).tolist(), (y * r).sum(axis=1).tolist(), sum(v * v for v in map(int, rest))
        return [self.rows ** 2 * a - 2 * self.rows * b + own for a, b in zip(squares, mixed)]


def _summed(vectors: DataFrame, width: int, part) -> np.ndarray:
    """The sum over all batches of ``part(x)``, a matrix with ``width`` rows of numbers."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(np.stack(batch["x"]))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"line": range(width), "numbers": list(total)})

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": rows["line"].iloc[:1], "numbers": [np.sum(np.stack(rows["numbers"]), axis=0)]})

    kind = "line int, numbers array<double>"
    lines = vectors.select("x").mapInPandas(parts, kind).groupBy("line").applyInPandas(together, kind).collect()
    return np.array([r["numbers"] for r in sorted(lines, key=lambda r: r["line"])])


def rounded(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, each entry times ``SCALE`` rounded down, without rows that have no such vector."""
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE / SCALE))
    return vectors.where((F.size(entries) > 0) & usable).withColumn("x", F.transform(entries, lambda c: F.floor(c * SCALE)))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the distinct vectors ``x`` of one length; None for an empty table."""
    fit = stored(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    if first is None:
        return None
    width = len(first["x"])
    entries = fit.select(F.posexplode("x").alias("line", "c")).groupBy("line").agg(
        F.sum(F.col("c").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("line").collect()
    model = Whitening(entries[0]["n"], [int(r["s"]) for r in entries], np.zeros(0), np.zeros((width, 0)), 0.0)
    covariance = _summed(fit, width, lambda x: model.centred(x).T @ model.centred(x)) / model.rows
    covariance = (covariance + covariance.T) / 2
    model.values, model.vectors = leading_components(covariance, components)
    model.trace = float(np.trace(covariance))
    found = len(model.values)
    if found:
        again = _summed(fit, found, lambda x: model.whitened(x).T @ model.whitened(x)) / model.rows
        model.identity_error = float(np.abs(again - np.eye(found)).max())
    return model


def whiten(vectors: DataFrame, components: int = 4, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` projected on their leading components, each scaled to variance 1.

    Added columns, which replace columns of the same names: ``n``, the number of
    distinct rounded vectors the fit is made from; ``deviation``, the exact sum of
    the squares of ``n`` times the vector less the sum of all;
    ``whitened`` and ``explained``, a number per component, the greatest
    variance first; ``identity_error``, how far the whitened covariance is from
    the identity. Rows are dropped if the vector is null, empty, or holds null,
    non-finite or huge entries, or is not as long as most are. With fewer distinct vectors
    than components, or none that vary, there are fewer components. An
    empty table gives an empty result.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    own = [c for c in vectors.columns if c not in (*added, "x")]
    rows = rounded(vectors, vector_col)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    model = fit_whitening(rows.where(F.size("x") == lengths["size"]), components) if lengths else None
    kept = rows.where(F.size("x") == (lengths["size"] if lengths else 0))

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def projected(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"deviation": [], "whitened": []}, dtype=object)
        x = np.stack(column)
        return pd.DataFrame({"deviation": [Decimal(d) for d in model.deviations(x)], "whitened": list(model.whitened(x))})

    shares = (model.values / model.trace).tolist() if model and model.trace else []
    return kept.select(*own, projected("x").alias("__p")).select(
        *own, F.lit(model.rows if model else 0).cast("long").alias("n"), "__p.deviation", "__p.whitened",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """The four leading components of all embeddings, one row per vector and component.

    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return rows.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
