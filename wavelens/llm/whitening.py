"""Whitening of embeddings with exact integer statistics.

The scatter of all distinct vectors is a matrix of whole numbers, so its
characteristic polynomial is known exactly: each of many primes gives its
coefficients modulo that prime, by reduction to Hessenberg form, and Chinese
remaindering joins them.  The polynomial has real roots only, so the sign changes
of its coefficients, moved to any point, count the roots beyond that point.
Halving intervals by that count gives the variances as precisely as wanted, and
inverse iteration next to each gives its direction.

Spark reads the vectors and adds up the scatter.  The matrix has one row a
dimension, whatever the number of vectors, and is solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps that a vector's entries are rounded down to, for one unit.
STEPS = 64
#: Directions that are kept.
COMPONENTS = 16
#: Bits to which a variance is found, relative to itself, and bits behind the point when directions are worked out.
ROOT_BITS, POINT = 100, 320
#: Sums cross the shuffle in parts of so many bits, so that they can't overflow.
PART_BITS = 40


class Whitening(NamedTuple):
    """How to whiten vectors of one length: number, largest entry and sums of the fitted ones, directions, shares of variance, and error.

    ``directions`` has a column a component, scaled to unit variance; ``error`` is the
    largest entry by which the whitened vectors' covariance differs from the identity.
    """

    n: int
    largest: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    error: float


# ------------------------------------------------------------ characteristic polynomial


def _primes(bound: int) -> np.ndarray:
    """Primes under 2^31, largest first, whose product is over ``bound``."""
    small = np.flatnonzero(_sieve(1 << 16))
    found, product, top = [], 1, 1 << 31
    while product <= bound:
        low = top - (1 << 16)
        prime = np.ones(top - low, bool)
        for p in small.tolist():
            prime[-low % p :: p] = False
        for p in (low + np.flatnonzero(prime)[::-1]).tolist():
            found.append(p)
            product *= p
            if product > bound:
                break
        top = low
    return np.array(found)


def _sieve(size: int) -> np.ndarray:
    prime = np.ones(size, bool)
    prime[:2] = False
    for p in range(2, isqrt(size) + 1):
        prime[p * p :: p] &= not prime[p]
    return prime


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(x, -1, p) if x else 0 for x, p in zip(values.tolist(), primes.tolist(), strict=True)])


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), constant first, of a symmetric integer matrix without negative eigenvalues."""
    d = len(matrix)
    # The largest a coefficient can be: all eigenvalues equal.  Twice that tells its sign too.
    trace = sum(matrix[k][k] for k in range(d))
    bound = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = _primes(2 * bound)
    p = primes[:, None]
    a = np.array([[[x % q for x in row] for row in matrix] for q in primes.tolist()], np.int64).reshape(len(primes), d, d)
    every = np.arange(len(primes))
    for k in range(d - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(1)
        rows, columns = a[every, pivot], a[every, k + 1]
        a[every, pivot], a[every, k + 1] = columns, rows
        rows, columns = a[every, :, pivot], a[every, :, k + 1]
        a[every, :, pivot], a[every, :, k + 1] = columns, rows
        factor = a[:, k + 2 :, k] * _inverse(a[:, k + 1, k], primes)[:, None] % p
        a[:, k + 2 :] = (a[:, k + 2 :] - factor[:, :, None] * a[:, None, k + 1] % p[:, :, None]) % p[:, :, None]
        added = factor[:, None] * a[:, :, k + 2 :] % p[:, :, None]
        a[:, :, k + 1] = (a[:, :, k + 1] + added.sum(2)) % p
    # Polynomials of the leading blocks, each from those before it.
    blocks = [np.zeros((len(primes), d + 1), np.int64)]
    blocks[0][:, 0] = 1
    for k in range(d):
        new = np.roll(blocks[k], 1, 1) - a[:, k, k, None] * blocks[k] % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % primes
            new -= (below * a[:, i, k] % primes)[:, None] * blocks[i] % p
        blocks.append(new % p)
    product = 1
    for q in primes.tolist():
        product *= q
    weights = [product // q * pow(product // q, -1, q) for q in primes.tolist()]
    whole = [sum(w * int(x) for w, x in zip(weights, column, strict=True)) % product for column in blocks[d].T]
    return [x - product if 2 * x > product else x for x in whole]


# ------------------------------------------------------------ roots


def roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """Roots over point / 2^bits, each as often as it counts, of a polynomial with real roots only.

    They are as many as the sign changes among its coefficients once the point is moved to zero.
    """
    top = len(polynomial) - 1
    moved = [x * point**k << (top - k) * bits if point else x for k, x in enumerate(polynomial)]
    if point:
        for k in range(top):
            moved[k:] = list(accumulate(reversed(moved[k:])))[::-1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int, int]]:
    """The largest positive roots as (number, bits, how often), falling; a root is about number / 2^bits.

    Roots that agree in ``ROOT_BITS`` bits count as one.
    """
    positive = roots_above(polynomial, 0, 0)
    top = 1 << (-polynomial[-2]).bit_length()  # more than the sum of all roots
    found: list[tuple[int, int, int]] = []
    # Intervals (low, high] in units of 2^-bits, with the roots over low and over high; the highest is looked at first.
    open_ones = [(0, top, 0, positive, 0)] if positive else []
    while open_ones and sum(x[2] for x in found) < wanted:
        low, high, bits, over_low, over_high = open_ones.pop()
        if low.bit_length() > ROOT_BITS and high - low == 1:
            found.append((2 * low + 1, bits + 1, over_low - over_high))
            continue
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        over = roots_above(polynomial, middle, bits)
        if over_low > over:
            open_ones.append((low, middle, bits, over_low, over))
        if over > over_high:
            open_ones.append((middle, high, bits, over, over_high))
    return found


# ------------------------------------------------------------ directions


def _solver(matrix: list[list[int]], number: int, bits: int):
    """Solve (matrix - number / 2^bits) x = b for whole numbers of 2^-POINT, by elimination with row exchange."""
    d = len(matrix)
    a = np.array([[x << POINT for x in row] for row in matrix], object).reshape(d, d)
    for k in range(d):
        a[k, k] -= number << POINT >> bits
    steps = []
    for k in range(d):
        best = max(range(k, d), key=lambda i: abs(a[i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << POINT) // a[k, k]
        a[k + 1 :, k + 1 :] -= factor[:, None] * a[k, k + 1 :] >> POINT
        steps.append((best, factor))

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for k, (best, factor) in enumerate(steps):
            x[[k, best]] = x[[best, k]]
            x[k + 1 :] -= factor * x[k] >> POINT
        for k in range(d - 1, -1, -1):
            x[k] = ((x[k] - ((a[k, k + 1 :] * x[k + 1 :]).sum() >> POINT)) << POINT) // a[k, k]
        return x

    return solve


def _unit(x: np.ndarray) -> np.ndarray:
    """The vector at length 2^POINT."""
    x = x << max(0, POINT - max(abs(v) for v in x).bit_length())
    return (x << POINT) // isqrt((x * x).sum())


def directions(matrix: list[list[int]], roots: list[tuple[int, int, int]]) -> np.ndarray:
    """Unit eigenvectors, a column each; a root that counts several times gets as many, at right angles."""
    rng, found = np.random.default_rng(1), []
    for number, bits, times in roots:
        solve, own = _solver(matrix, number, bits), []
        for _ in range(times):
            x = _unit(np.array([int(v) << POINT - 20 for v in rng.integers(1, 1 << 20, len(matrix))], object))
            for _ in range(3):
                x = _unit(solve(x))
                for y in own:
                    x = _unit(x - (y * ((x * y).sum() >> POINT) >> POINT))
            own.append(x)
        found += own
    return np.array([[float(v / (1 << POINT)) for v in x] for x in found]).reshape(len(found), len(matrix)).T


def fit(n: int, sums: list[int], squares: list[list[int]], components: int = COMPONENTS) -> Whitening:
    """The whitening of ``n`` integer vectors with these sums and sums of products; directions without variance are left out."""
    d = len(sums)
    scatter = [[n * squares[i][j] - sums[i] * sums[j] for j in range(d)] for i in range(d)]
    roots = largest_roots(characteristic_polynomial(scatter), components) if d else []
    vectors = directions(scatter, roots)[:, :components]
    values = [x for number, bits, times in roots for x in [number / (n * n << bits)] * times][:components]
    variances, trace = np.array(values), sum(scatter[k][k] for k in range(d)) / n**2
    scaled = vectors / np.sqrt(variances)
    covariance = np.array([[x / n**2 for x in row] for row in scatter]).reshape(d, d)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    # No entry's square is over its column's sum of squares.
    largest = 1 + isqrt(max((squares[k][k] for k in range(d)), default=0))
    return Whitening(n, largest, np.array(sums, object), scaled, variances / trace if trace else variances, float(error))


# ------------------------------------------------------------ over tables


def rounded(vector: Column | str, steps: int = STEPS) -> Column:
    """The vector in whole steps, rounded down; null if it is null or has an entry that is null or not finite."""
    x = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(x, lambda c: F.floor(c.cast("double") * steps)))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the batch's vectors ``x``, for each length that they have."""
    lists = batch.column("x")
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    lengths = np.diff(offsets)
    for d in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == d)
        yield rows, flat[offsets[rows][:, None] + np.arange(d)]


def scatter_sums(vectors: DataFrame) -> dict[int, tuple[int, list[int], list[list[int]]]]:
    """By vector length: how many distinct integer vectors ``x`` there are, their sums and their sums of products."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch):
                # With a one at its end, a vector's products hold its entries and its count too.
                x = np.column_stack([x, np.ones(len(x), np.int64)])
                d = x.shape[1]
                limit = float(np.abs(x.astype(np.float64)).max())
                if limit**2 * len(x) < 2**53:  # whole numbers up to here are exact as doubles
                    products = (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64)
                else:
                    products = x.T.astype(object) @ x.astype(object)
                totals[d - 1] = totals.get(d - 1, 0) + products[np.triu_indices(d)].astype(object)
        rows = [
            (d, place, part, (1 if v > 0 else -1) * (abs(v) >> part * PART_BITS & (1 << PART_BITS) - 1))
            for d, total in totals.items()
            for place, v in enumerate(total.tolist())
            for part in range(-(-v.bit_length() // PART_BITS))
        ]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], pa.int64()) for k in range(4)], ["d", "place", "part", "value"])

    parts = vectors.select("x").distinct().mapInArrow(add_up, "d long, place long, part long, value long")
    found: dict[int, dict[int, int]] = {}
    for d, place, part, value in parts.groupBy("d", "place", "part").agg(F.sum("value")).collect():
        own = found.setdefault(d, {})
        own[place] = own.get(place, 0) + (value << part * PART_BITS)
    out = {}
    for d, own in found.items():
        whole = [[0] * (d + 1) for _ in range(d + 1)]
        for place, (i, j) in enumerate(zip(*np.triu_indices(d + 1), strict=True)):
            whole[i][j] = whole[j][i] = own.get(place, 0)
        out[d] = whole[d][d], whole[d][:d], [row[:d] for row in whole[:d]]
    return out


def whiten(
    spark: SparkSession, table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS
) -> DataFrame:
    """Every vector's whitened components, largest variance first, and how far it lies from the mean.

    Entries are rounded down to whole steps first.  The fit takes each distinct
    rounded vector once, so copies don't weigh more.  ``whitened`` lists the components,
    ``explained`` the share of all variance that each has, ``n`` the fitted vectors,
    ``deviation`` the sum of (n * entry - sum of entries)^2 in steps (null beyond a long), and
    ``identity_error`` how far the whitened vectors' covariance is from the identity, at most.

    One row per input row, repeated ones included, with the id and these columns
    only; rows whose vector is null or has an entry that is null or not finite are left
    out.  Vectors of different lengths are whitened apart.  There are fewer components
    where the vectors vary in fewer directions, and none for a single vector.
    """
    rows = table.select(F.col(id_column).alias("id"), rounded(vector, steps).alias("x")).where("x is not null")
    models = spark.sparkContext.broadcast({d: fit(*x, components=components) for d, x in scatter_sums(rows).items()})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _by_length(batch):
                m = models.value[x.shape[1]]
                kind = np.int64 if m.n * m.largest < 2**61 else object
                moved = m.n * x.astype(kind) - m.sums.astype(kind)
                whitened = (moved / m.n).astype(np.float64) @ m.directions
                fits = (moved.astype(np.float64) ** 2).sum(1) < 2**63 - 2**20
                squares = np.where(fits, (moved * moved).sum(1), 0).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(places)),
                    "n": pa.array([m.n] * len(x), pa.int64()),
                    "deviation": pa.array(squares, mask=~fits),
                    "whitened": _lists(whitened),
                    "explained": _lists(np.tile(m.explained, (len(x), 1))),
                    "identity_error": pa.array([m.error] * len(x)),
                })

    schema = (
        f"id {table.schema[id_column].dataType.simpleString()}, n long, deviation long, "
        "whitened array<double>, explained array<double>, identity_error double"
    )
    return rows.mapInArrow(apply, schema).withColumnRenamed("id", id_column)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each embedding and component."""
    found = whiten(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )
