"""Whitening of embeddings: projection on their principal components, each scaled to unit variance.

Entries become whole numbers, ``floor(1024 * entry) + 100000``, so every sum over the table
is exact and the result does not depend on how Spark splits the rows.

* Tasks sum the products of all pairs of dimensions; Spark adds the sums up.  They give the
  integer scatter matrix ``n * sum(x x') - s s'``, which is n² times the covariance.
* Its characteristic polynomial is found exactly: modulo many primes, each in a Spark task,
  by reduction to Hessenberg form, then joined by the Chinese remainder theorem.
* All roots are real, so the sign changes of the polynomial's coefficients, shifted to a
  point, count the roots above it.  Bisection isolates each wanted root and narrows it to
  ``ROOT_BITS`` binary places.
* A component spans the null space of the scatter matrix minus its root.  Inverse iteration
  with numbers of ``ROOT_BITS`` binary places finds it; a repeated root gets as many orthogonal
  components as it has copies.

What reaches the driver grows with the number of dimensions, never with the number of rows.

Rows whose vector is null or empty, or holds a null or non-finite entry, are left out, as are vectors of
another length than most.  Entries too large for a 64-bit integer count as non-finite.  Repeated rows count
each time.  A component without variance (all vectors alike in that direction) has null
whitened values.  A table without a usable vector gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.documents import stored

SCALE, OFFSET = 1024, 100_000
ROOT_BITS = 128
#: Sums are added up in Spark as digits of this many bits.
DIGIT_BITS = 31
#: Entries are multiplied as pieces of this many bits, this many rows at a time: their sums are exact as doubles.
PIECE_BITS, EXACT_ROWS = 20, 4096


def whole_numbers(vectors: pa.Array, dimensions: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row numbers, entries)`` of the usable vectors, one matrix for each length, or for the given length only.

    Entries are ``floor(1024 * entry)``, without the offset.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for length in [dimensions] if dimensions else np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        with np.errstate(invalid="ignore", over="ignore"):
            entries = np.floor(SCALE * entries)
            usable = (np.abs(entries) < 2.0**62).all(axis=1)
        yield rows[usable], entries[usable].astype(np.int64)


class Scatter(NamedTuple):
    """Exact sums over ``n`` vectors, without the offset, and n² times their covariance."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray


def _products(entries: np.ndarray) -> np.ndarray:
    """Exact sum of the outer products of the rows, the first column being one: sums stand in the first row."""
    entries = np.concatenate([np.ones((len(entries), 1), np.int64), entries], axis=1)
    total = np.zeros((entries.shape[1],) * 2, object)
    for start in range(0, len(entries), EXACT_ROWS):
        pieces, rest = [], entries[start : start + EXACT_ROWS]
        while np.abs(rest).max() >= 1 << PIECE_BITS:
            pieces.append(rest & ((1 << PIECE_BITS) - 1))
            rest = rest >> PIECE_BITS
        pieces = [piece.astype(float) for piece in [*pieces, rest]]
        for i, a in enumerate(pieces):
            for j, b in enumerate(pieces):
                total += (a.T @ b).astype(np.int64).astype(object) << PIECE_BITS * (i + j)
    return total


def scatter(vectors: DataFrame) -> Scatter | None:
    """Sums over the usable rows of ``vectors (vector array<double>)`` of the most common length; None without any."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = defaultdict(int)
        for batch in batches:
            for _, entries in whole_numbers(batch.column(0)):
                if len(entries):
                    totals[entries.shape[1]] += _products(entries)
        for length, total in totals.items():
            values, digit = total[np.triu_indices(length + 1)], 0
            while np.any(values):
                last = not np.any(np.abs(values) >> DIGIT_BITS)
                digits = values if last else values & ((1 << DIGIT_BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(values), length, np.int32)),
                        pa.array(np.arange(len(values), dtype=np.int32)),
                        pa.array(np.full(len(values), digit, np.int32)),
                        pa.array(digits.astype(np.int64)),
                    ],
                    ["length", "place", "digit", "value"],
                )
                values, digit = (values >> DIGIT_BITS) * (not last), digit + 1

    digits = vectors.mapInArrow(add_up, "length int, place int, digit int, value long")
    totals: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for row in digits.groupBy("length", "place", "digit").agg(F.sum("value").alias("value")).collect():
        totals[row.length][row.place] += row.value << DIGIT_BITS * row.digit
    if not totals:
        return None
    length = max(totals, key=lambda k: (totals[k][0], k))
    full = np.zeros((length + 1, length + 1), object)
    for place, (i, j) in enumerate(zip(*np.triu_indices(length + 1), strict=True)):
        full[i, j] = full[j, i] = totals[length][place]
    n, sums = full[0, 0], full[0, 1:]
    return Scatter(n, sums, n * full[1:, 1:] - np.outer(sums, sums))


def is_prime(n: int) -> bool:
    """For odd numbers above 7 and below 3 billion."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        power = pow(base, (n - 1) >> twos, n)
        if power not in (1, n - 1) and not any((power := power * power % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, the highest power's last."""
    a, n = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, n - 1):
        below = np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        a[[k, pivot]] = a[[pivot, k]]
        a[:, [k, pivot]] = a[:, [pivot, k]]
        factors = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, prime) % prime
        a[k + 1 :] = (a[k + 1 :] - factors[:, None] * a[k] % prime) % prime
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factors % prime).sum(axis=1)) % prime
    # The polynomial of each leading block of a Hessenberg matrix follows from those of the smaller ones.
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, n + 1):
        factors, product = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = int(a[i, k - 1]) * product % prime
            product = product * int(a[i, i - 1]) % prime
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (leading[:k] * factors[:, None] % prime).sum(axis=0)) % prime
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semi-definite integer matrix, the highest power's first."""
    n, trace = len(matrix), int(np.trace(matrix))
    # Of all matrices of this trace, one with equal roots has the largest coefficients.
    bound = (trace // n + 2) ** n
    primes = list(islice((p for p in count(2**31 - 1, -2) if is_prime(p)), bound.bit_length() // 30 + 1))

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, primes[k]) for k in batch.column(0).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tolist() for f in found])], ["id", "found"])

    tasks = min(len(primes), max(1, spark.sparkContext.defaultParallelism))
    modulus, out = 1, [0] * (n + 1)
    for k, found in spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "id long, found array<long>").collect():
        inverse = pow(modulus, -1, primes[k])
        for power, value in enumerate(reversed(found)):
            # Signs alternate from the highest power on, so the sizes are what is joined.
            value = -value if power % 2 else value
            out[power] += modulus * ((value - out[power]) * inverse % primes[k])
        modulus *= primes[k]
    return [-size if power % 2 else size for power, size in enumerate(out)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``point``."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """``(root * 2**ROOT_BITS, copies)`` of the largest roots above zero, ``wanted`` with copies if there are so many."""
    scaled = [value << ROOT_BITS * power for power, value in enumerate(polynomial)]

    def value(point: int) -> int:
        total = 0
        for coefficient in scaled:
            total = total * point + coefficient
        return total

    found, have = [], 0
    # Ranges (low, high] with the number of roots above each end, the highest range last.
    ranges = [(0, -scaled[1] + 1, roots_above(scaled, 0), 0)]
    while ranges and have < wanted:
        low, high, above_low, above_high = ranges.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1 and value(high):
            positive = value(high) > 0
            while high - low > 1:
                middle = (low + high) // 2
                here = value(middle)
                low, high = (low, middle) if here == 0 or (here > 0) == positive else (middle, high)
        if high - low <= 1:
            found.append((high, above_low - above_high))
            have += above_low - above_high
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: int, copies: int) -> np.ndarray:
    """``copies`` orthogonal unit vectors, as rows, that ``matrix`` multiplies by ``root / 2**ROOT_BITS``."""
    n = len(matrix)
    rng = np.random.default_rng(n)
    vectors = rng.integers(-(2**30), 2**30, (n, copies)).astype(object) << ROOT_BITS
    shifted = matrix << ROOT_BITS
    shifted[np.diag_indices(n)] -= root
    for _ in range(2):
        rows = np.concatenate([shifted, vectors], axis=1)
        for k in range(n):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1
            factors = (rows[k + 1 :, k] << ROOT_BITS) // rows[k, k]
            rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> ROOT_BITS
        for k in range(n - 1, -1, -1):
            known = (rows[k, k + 1 : n, None] * vectors[k + 1 :]).sum(axis=0) if k < n - 1 else 0
            vectors[k] = ((rows[k, n:] << ROOT_BITS) - known) // rows[k, k]
        excess = max(0, int(np.abs(vectors).max()).bit_length() - 2 * ROOT_BITS)
        vectors = vectors >> excess
    largest = np.abs(vectors).max(axis=0)
    base, _ = np.linalg.qr((vectors / largest).astype(float))
    return (base * np.sign(base[np.abs(base).argmax(axis=0), np.arange(copies)])).T


class Component(NamedTuple):
    """A unit eigenvector of the covariance, its eigenvalue, and its share of the whole variance."""

    direction: np.ndarray
    variance: float
    explained: float


def principal_components(spark: SparkSession, found: Scatter, wanted: int) -> list[Component]:
    """The components of most variance, by falling variance; those without variance are left out."""
    trace = int(np.trace(found.matrix))
    out: list[Component] = []
    for root, copies in largest_roots(characteristic_polynomial(spark, found.matrix), wanted) if trace else []:
        variance, explained = root / (found.n**2 << ROOT_BITS), root / (trace << ROOT_BITS)
        out += [Component(direction, variance, explained) for direction in null_space(found.matrix, root, copies)]
    return out[:wanted]


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` for every usable row of ``rows (id, vector)``.

    ``whitened`` and ``explained`` are arrays with an entry for each component, at most as
    many as there are dimensions.  ``deviation`` is n² times the squared distance from the mean.
    ``identity_error`` is the largest difference between the covariance of the whitened
    values, as computed from them, and the identity matrix; it is the same in every row.
    """
    spark = rows.sparkSession
    vectors = rows.select("id", F.col("vector").cast("array<double>").alias("vector"))
    found = scatter(vectors.select("vector"))
    out = "deviation decimal(38,0), whitened array<double>"
    kind = rows.schema["id"].dataType.simpleString()
    if found is None:
        empty = f"id {kind}, n long, {out}, explained array<double>, identity_error double"
        return spark.createDataFrame([], empty)
    dimensions = len(found.sums)
    known = principal_components(spark, found, min(components, dimensions))
    missing = min(components, dimensions) - len(known)
    directions = np.array([c.direction / np.sqrt(c.variance) for c in known]).reshape(-1, dimensions)
    whole, part = found.sums // found.n, (found.sums % found.n / found.n).astype(float)
    largest_sum = int(np.abs(found.sums).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, entries in whole_numbers(batch.column(1), dimensions):
                if not len(entries):
                    continue
                bound = found.n * int(np.abs(entries).max()) + largest_sum
                exact = np.int64 if bound**2 * dimensions < 1 << 63 else object
                apart = found.n * entries.astype(exact) - found.sums.astype(exact)
                deviation = (apart * apart).sum(axis=1)
                if exact is object:
                    deviation = pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0))
                else:
                    deviation = pa.array(deviation).cast(pa.decimal128(38, 0))
                whitened = ((entries - whole.astype(np.int64)) - part) @ directions.T
                listed = np.concatenate([whitened, np.full((len(entries), missing), np.nan)], axis=1)
                values = pa.array(listed.ravel(), from_pandas=True)
                ends = pa.array(np.arange(len(entries) + 1, dtype=np.int32) * listed.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(numbers)), deviation, pa.ListArray.from_arrays(ends, values)],
                    ["id", "deviation", "whitened"],
                )

    projected = stored(vectors.mapInArrow(project, f"id {kind}, {out}"), "whitened")
    return projected.select(
        "id",
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(e)) for e in [c.explained for c in known] + [0.0] * missing]).alias("explained"),
        F.lit(identity_error(projected, len(known))).alias("identity_error"),
    )


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened`` minus the identity, over its first ``components`` entries."""
    if not components:
        return 0.0
    value = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    sums = whitened.agg(*[F.avg(v) for v in value], *[F.avg(value[i] * value[j]) for i, j in pairs]).first()
    means, products = sums[:components], sums[components:]
    return max(abs(p - means[i] * means[j] - (i == j)) for (i, j), p in zip(pairs, products, strict=True))


def component_rows(whitened: DataFrame) -> DataFrame:
    """One row for each row and component of a :func:`whiten` result, components numbered from 1."""
    return whitened.select(
        "id",
        "n",
        "deviation",
        "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry"),
    ).select(
        "id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "entry.whitened",
        "entry.explained",
        "identity_error",
    )
