"""Whitening of vectors by components that come from an exact characteristic polynomial.

Vectors are rounded to whole steps, so their scatter matrix is exact. Its
characteristic polynomial is worked out modulo many primes and put together by
the Chinese remainder theorem; counting its roots beyond a place, which sign changes
do exactly, finds each variance to as many digits as wanted. A component is
the direction that scatter less its variance takes to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import packed, stored, unpacked

STEPS = 64
"""Whole steps to one unit of a vector's entries."""
LIMIT = 1 << 40
"""Entries beyond this many steps count as this many, so that sums over any table stay exact."""
BLOCK = 4_096
"""Vectors multiplied at a time: products of 20-bit digits then add up exactly in double precision."""
DIGIT = 20
FRACTION = 64
"""Binary places to which variances are found, in units of the whole-number scatter."""
ADDED = ("n", "deviation", "whitened", "explained", "identity_error")


@dataclass(frozen=True)
class Whitening:
    """Rounded vectors x become (x - sums / n) @ directions / sqrt(variances)."""

    n: int
    sums: list[int]
    directions: np.ndarray  # (dimensions, components)
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.n for s in self.sums])
        return (x - centre) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n x - sums) squared, exactly."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if x.shape[1] * largest ** 2 < 1 << 63 else object
        away = self.n * x.astype(kind) - np.array(self.sums, kind)
        return (away * away).sum(axis=1).tolist()


def rounded(vector: Column) -> Column:
    """A vector's entries as whole steps; null if the vector or an entry is null or not finite."""
    steps = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(
        F.lit(float(LIMIT)), c.cast("double") * STEPS))).cast("long"))
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return F.when(~bad, steps)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of at most ``BLOCK`` vectors in whole numbers of any size."""
    size, sign = np.abs(x), np.sign(x)
    digits = [sign * (size >> DIGIT * k & (1 << DIGIT) - 1) for k in range(3)]
    digits = [(k, d.astype(float)) for k, d in enumerate(digits) if k == 0 or d.any()]
    return sum((a.T @ b).astype("i8").astype(object) << DIGIT * (i + j) for i, a in digits for j, b in digits)


def scatter_sums(fit: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and products of the vectors in ``x``; only one number for each pair of dimensions leaves Spark."""
    upper = np.triu_indices(dimensions + 1)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            x = np.ones((batch.num_rows, dimensions + 1), "i8")
            x[:, 1:] = batch.column(0).flatten().to_numpy().reshape(-1, dimensions)
            for at in range(0, len(x), BLOCK):
                total += exact_products(x[at:at + BLOCK])
        values = pa.array([Decimal(v) for v in total[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype="i4")), values], names=["pair", "total"])

    rows = (fit.select("x").mapInArrow(part, "pair int, total decimal(38,0)")
            .groupBy("pair").agg(F.sum("total").alias("total")).collect())
    products = np.zeros((dimensions + 1, dimensions + 1), object)
    for pair, total in rows:
        products[upper[0][pair], upper[1][pair]] = products[upper[1][pair], upper[0][pair]] = int(total)
    return products[0, 0], products[0, 1:].tolist(), products[1:, 1:]


def characteristic_residue(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients modulo the prime ``p`` (below 2**31), constant first, by reduction to Hessenberg form."""
    h = (matrix % p).astype("i8")
    d = len(h)
    for k in range(1, d - 1):
        nonzero = np.flatnonzero(h[k:, k - 1])
        if not len(nonzero):
            continue
        pivot = k + nonzero[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), "i8")  # polynomials of the leading blocks
    leading[0, 0] = 1
    below = np.ones(0, "i8")  # products of the entries below the diagonal, down to the current row
    for k in range(d):
        below = np.append(below * h[k, k - 1] % p, 1) if k else np.ones(1, "i8")
        weights = h[:k + 1, k] * below % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[d].tolist()


def primes_below(top: int) -> Iterator[int]:
    """Odd primes under ``top`` (at most 2**31), largest first."""
    for p in range(top - 1 | 1, 2, -2):
        odd = p - 1
        turns = (odd & -odd).bit_length() - 1
        for base in (2, 3, 5, 7):  # enough for every number of this size
            x = pow(base, odd >> turns, p)
            if p != base and x != 1 and all(pow(x, 1 << i, p) != odd for i in range(turns)):
                break
        else:
            yield p


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a symmetric matrix of whole numbers without negative eigenvalues.

    Tasks take a prime each; what they return grows with the dimensions, not the table.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    bound = 2 * (1 + -(-trace // d)) ** d  # twice the largest coefficient that such a trace allows
    primes, modulus = [], 1
    for p in primes_below(1 << 31):
        if modulus > bound:
            break
        primes.append(p)
        modulus *= p

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch.p, "residues": [characteristic_residue(matrix, int(p)) for p in batch.p]})

    rows = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 32))
            .mapInPandas(reduce, "p long, residues array<long>").collect())
    coefficients, modulus = [0] * (d + 1), 1
    for p, residues in rows:
        inverse = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * inverse % p) for c, r in zip(coefficients, residues)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_beyond(coefficients: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes after a shift, which is exact where all roots are real."""
    shifted = coefficients[::-1]  # highest power first
    for end in range(len(shifted), 1, -1) if at else ():
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, fraction: int = FRACTION) -> list[int]:
    """The largest positive roots in units of 2**-fraction, repeated ones repeated, largest first.

    All roots must be real. Each comes as the upper end of an interval that holds it and whose
    width is one unit, or 2**-fraction of the root if that is more.
    """
    d = len(coefficients) - 1
    scaled = [c << fraction * (d - i) for i, c in enumerate(coefficients)]
    top = 1 << max((abs(c).bit_length() for c in scaled[:-1]), default=0) + 1
    top = min(top, (abs(scaled[-2]) if d else 0) + 1)  # no root exceeds their sum
    beyond = {0: roots_beyond(scaled, 0), top: 0}
    roots = []
    for k in range(1, min(count, beyond[0]) + 1):
        low = max(at for at, n in beyond.items() if n >= k)
        high = min(at for at, n in beyond.items() if n < k)
        while high - low > max(1, high >> fraction):
            middle = (low + high) // 2
            if beyond[low] - beyond[high] > 1:
                beyond[middle] = roots_beyond(scaled, middle)
            else:  # one root left: the sign at the middle tells its side
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                passed = value != 0 and (value > 0) == (beyond[low] % 2 == 0)
                beyond[middle] = beyond[low] if passed else beyond[high]
            if beyond[middle] >= k:
                low = middle
            else:
                high = middle
        roots.append(high)
    return roots


def null_direction(matrix: np.ndarray, root: int, earlier: list[np.ndarray], fraction: int = FRACTION) -> np.ndarray:
    """Unit vector, in steps of 2**-bits, that ``matrix`` only stretches by ``root``, at right angles to ``earlier`` ones.

    Inverse iteration in fixed point: each turn solves with the matrix less its root, which blows up that direction.
    """
    d, bits = len(matrix), 4 * fraction
    scale = max(1, int(np.abs(matrix).max())).bit_length()
    a = (matrix << bits) >> scale
    a[np.diag_indices(d)] -= (root << bits) >> (scale + fraction)
    order, factors = [], []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k:] -= (factor[:, None] * a[k, k:]) >> bits
        order.append(pivot)
        factors.append(factor)
    v = np.array([(2654435761 * (i + 1) % 1_000_003 - 500_001 << bits) // 1_000_003 for i in range(d)], object)
    for _ in range(3):
        for k in range(d):
            v[[k, order[k]]] = v[[order[k], k]]
            v[k + 1:] -= (factors[k] * v[k]) >> bits
        for k in range(d - 1, -1, -1):
            v[k] = ((v[k] - (int((a[k, k + 1:] * v[k + 1:]).sum()) >> bits)) << bits) // a[k, k]
        for _ in range(2):
            length = math.isqrt(int((v * v).sum())) or 1
            v = (v << bits) // length
            for other in earlier:
                v = v - ((int((v * other).sum()) >> bits) * other >> bits)
    length = math.isqrt(int((v * v).sum())) or 1
    return (v << bits) // length


def fitted(spark: SparkSession, fit: DataFrame, dimensions: int, components: int) -> Whitening:
    """Mean, directions and variances of the vectors in ``fit.x``, exact but for the last rounding."""
    n, sums, products = scatter_sums(fit, dimensions)
    empty = Whitening(n, sums, np.zeros((dimensions, 0)), np.zeros(0), np.zeros(0))
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))  # n squared times the covariance
    trace = int(np.trace(scatter)) if dimensions else 0
    if not trace:
        return empty
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_direction(scatter, root, found))
    directions = np.array([[int(x) / (1 << 4 * FRACTION) for x in v] for v in found]).T
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(roots))])
    return Whitening(n, sums, directions, np.array([root / (n * n << FRACTION) for root in roots]),
                     np.array([root / (trace << FRACTION) for root in roots]))


def _steps(x: pa.Array, dimensions: int) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), dimensions)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance less the identity, over the vectors it was fitted to."""
    d, k = len(model.sums), len(model.variances)
    if not k:
        return 0.0

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = np.column_stack([np.ones(batch.num_rows), model.apply(_steps(batch.column(0), d))])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype="i4")), pa.array(total.ravel())],
                                         names=["pair", "total"])

    rows = (fit.select("x").mapInArrow(part, "pair int, total double").groupBy("pair").agg(F.sum("total")).collect())
    total = np.zeros((k + 1) ** 2)
    for pair, value in rows:
        total[pair] = value
    total = total.reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 16) -> DataFrame:
    """Add ``whitened``: each vector's place along the first ``components`` directions, in standard deviations.

    Entries are rounded down to whole steps first, and each distinct rounded vector counts once
    in the mean and covariance. ``explained`` lists the directions' shares of the whole variance, ``n`` is the
    number of distinct vectors, ``deviation`` the exact sum of (n x - sums) squared (null beyond a long),
    and ``identity_error`` how far the whitened covariance is from the identity.

    Rows whose vector is null or holds a null or non-finite entry are left out, and so are those whose length is not
    the commonest one (the longer of equals). Directions without variance are left out too, so equal
    vectors, a single one or empty ones get an empty ``whitened``. Repeated rows are treated alike; an empty table gives an empty result.
    Other columns stay, but for the added ones.
    """
    spark = vectors.sparkSession
    rows = vectors.select(packed(vectors, *ADDED), rounded(F.col(f"`{column}`")).alias("x")).where("x is not null")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = sizes["size"] if sizes else 0
    rows = rows.where(F.size("x") == dimensions)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fitted(spark, fit, dimensions, components)
    error = identity_error(fit, model)

    @F.arrow_udf("deviation long, whitened array<double>")
    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _steps(batch, dimensions)
            white = model.apply(x)
            ends = pa.array(np.arange(len(x) + 1, dtype="i4") * white.shape[1])
            yield pa.StructArray.from_arrays(
                [pa.array([v if v < 1 << 63 else None for v in model.deviations(x)], pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(white.ravel(), pa.float64()))], names=["deviation", "whitened"])

    found = rows.select("row", placed.asNondeterministic()(F.col("x")).alias("placed"))
    shares = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return found.select(*unpacked(vectors, *ADDED), F.lit(model.n).cast("long").alias("n"), F.col("placed.deviation").alias("deviation"),
                        F.col("placed.whitened").alias("whitened"), shares.alias("explained"), F.lit(error).alias("identity_error"))
