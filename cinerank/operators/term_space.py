"""Matrices with one row per term, cut into blocks of rows that stay in the cluster.

``SpreadRows`` keeps them as RDDs of (block number, array) and hands the driver only
matrices as small as their width; ``WholeRows`` does the same with single arrays.
``Gramian`` multiplies them by ``X^T X`` for a sparse matrix X of movies and terms: movies
are cut into parts, and a part meets only the rows of its own terms, a few columns at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import checkpoint_root

TERMS_PER_BLOCK = 512
BLOCKS_PER_TASK = 8
ENTRIES_PER_PART = 500_000
COLUMNS_AT_ONCE = 32
ENTRIES_AT_ONCE = 50_000
LOST = 1e-13  # relative length below which a direction holds only rounding errors


class WholeRows:
    """Each matrix is one array."""

    def start(self, size: int, width: int) -> np.ndarray:
        return np.eye(size) if width == size else np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]

    def apply(self, f: Callable[..., np.ndarray], *matrices: np.ndarray) -> np.ndarray:
        return f(*matrices)

    def inner(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.T @ b

    def orthonormal(self, a: np.ndarray) -> np.ndarray:
        return np.linalg.qr(a / np.linalg.norm(a, axis=0))[0]

    def hold(self, *matrices: np.ndarray, cut: bool = False) -> None:
        pass


def _triangle(blocks: Iterable[np.ndarray]) -> list[np.ndarray]:
    """R of the QR decomposition of all blocks, one above the other; nothing without blocks."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack((r, block)), "r")
    return [] if r is None else [r]


class SpreadRows:
    """Each matrix is an RDD of (block number, array), stored until ``hold`` lets go of it."""

    def __init__(self, rows: DataFrame, size: int) -> None:
        checkpoint_root(rows.sparkSession)
        self.context, self.size = rows.sparkSession.sparkContext, size
        blocks = -(-size // TERMS_PER_BLOCK)
        self.partitions = -(-blocks // BLOCKS_PER_TASK)
        self.numbers = self.context.parallelize([(i, None) for i in range(blocks)], self.partitions).partitionBy(self.partitions)
        self.stored: list[RDD] = []

    def store(self, matrix: RDD) -> RDD:
        self.stored.append(matrix.persist(StorageLevel.MEMORY_AND_DISK))
        return matrix

    def build(self, f: Callable[[int, int], np.ndarray]) -> RDD:
        """The matrix whose rows from ``first`` up to ``end`` are ``f(first, end)``."""
        size = self.size
        return self.store(self.numbers.map(lambda block: (block[0], f(
            block[0] * TERMS_PER_BLOCK, min(size, (block[0] + 1) * TERMS_PER_BLOCK))), preservesPartitioning=True))

    def start(self, size: int, width: int) -> RDD:
        if width == size:
            return self.build(lambda first, end: np.eye(end - first, size, first))
        return self.orthonormal(self.orthonormal(self.build(
            lambda first, end: np.random.default_rng(first).standard_normal((end - first, width)))))

    def apply(self, f: Callable[..., np.ndarray], *matrices: RDD) -> RDD:
        """``f`` of the same rows of all matrices, block by block."""
        rows = matrices[0].mapValues(lambda a: (a,))
        for other in matrices[1:]:
            rows = rows.join(other, self.partitions).mapValues(lambda pair: (*pair[0], pair[1]))
        return self.store(rows.mapValues(lambda own: f(*own)))

    def inner(self, a: RDD, b: RDD) -> np.ndarray:
        return (a.join(b, self.partitions).values()
                .mapPartitions(lambda pairs: [sum(x.T @ y for x, y in pairs)]).treeReduce(np.add))

    def orthonormal(self, a: RDD) -> RDD:
        """Orthonormal columns that span those of ``a``, up to rounding; random ones stand in for dependent columns."""
        r = a.values().mapPartitions(_triangle).treeReduce(lambda x, y: _triangle((x, y))[0])
        lengths = np.linalg.norm(r, axis=0)
        lengths[lengths == 0] = 1
        _, found, turn = np.linalg.svd(r / lengths)
        lost = found <= LOST * found[0]
        size, turn = self.size, turn.T / lengths[:, None] / np.where(lost, 1, found)

        def turned(block: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            out = block[1] @ turn
            if lost.any():
                out[:, lost] = np.random.default_rng((block[0], 1)).standard_normal((len(out), lost.sum())) / np.sqrt(size)
            return block[0], out

        return self.store(a.map(turned, preservesPartitioning=True))

    def hold(self, *matrices: RDD, cut: bool = False) -> None:
        """Compute these matrices and drop all others; ``cut`` also saves them to the shared folder and forgets their past."""
        if cut:
            for matrix in matrices:
                matrix.checkpoint()
        self.context.union(list(matrices)).count()
        for matrix in self.stored:
            if all(matrix is not m for m in matrices):
                matrix.unpersist()
        self.stored = list(matrices)


def _summed(source: np.ndarray, taken: np.ndarray, weights: np.ndarray, given: np.ndarray, size: int) -> np.ndarray:
    """Row ``given[i]`` of the result gets ``weights[i] * source[taken[i]]``; ``given`` ascends."""
    out = np.zeros((size, source.shape[1]))
    for i in range(0, len(given), ENTRIES_AT_ONCE):
        at = slice(i, i + ENTRIES_AT_ONCE)
        rows, starts = np.unique(given[at], return_index=True)
        out[rows] += np.add.reduceat(source[taken[at]] * weights[at, None], starts)
    return out


class Part:
    """The sparse rows of some movies; ``terms`` are the distinct terms in them."""

    def __init__(self, movies: Iterable[tuple[int, list[int], list[float]]]) -> None:
        ids, columns, weights = zip(*movies, strict=True)
        self.ids, self.weights = np.array(ids), np.concatenate(weights)
        self.movie = np.repeat(np.arange(len(ids)), [len(c) for c in columns])
        self.terms, self.term = np.unique(np.concatenate(columns), return_inverse=True)
        self.by_term = np.argsort(self.term, kind="stable")

    def times(self, x: np.ndarray) -> np.ndarray:
        return _summed(x, self.term, self.weights, self.movie, len(self.ids))

    def transposed_times(self, y: np.ndarray) -> np.ndarray:
        order = self.by_term
        return _summed(y, self.movie[order], self.weights[order], self.term[order], len(self.terms))

    def blocks(self) -> Iterator[tuple[int, slice]]:
        """Which of ``terms`` lie in each block of rows."""
        numbers, starts = np.unique(self.terms // TERMS_PER_BLOCK, return_index=True)
        for number, start, end in zip(numbers.tolist(), starts, [*starts[1:], len(self.terms)], strict=True):
            yield number, slice(start, end)


class Gramian:
    """``X^T X`` for sparse rows (movie_id, cols, ws) of X, known by its products; it is never built."""

    def __init__(self, rows: DataFrame, space: SpreadRows, width: int) -> None:
        entries = rows.agg(F.sum(F.size("cols"))).first()[0]
        parts = -(-entries // ENTRIES_PER_PART)
        self.space, self.width = space, width
        self.tasks = parts * -(-width // COLUMNS_AT_ONCE)
        keyed = rows.select(F.pmod(F.xxhash64("movie_id"), F.lit(parts)).cast("int"), "movie_id", "cols", "ws").rdd
        self.parts = keyed.map(lambda r: (r[0], tuple(r[1:]))).groupByKey(parts).mapValues(Part).persist(StorageLevel.MEMORY_AND_DISK)
        self.wanted = (self.parts.flatMap(lambda p: [(number, (p[0], p[1].terms[at] - number * TERMS_PER_BLOCK)) for number, at in p[1].blocks()])
                       .groupByKey(space.partitions).mapValues(list).persist(StorageLevel.MEMORY_AND_DISK))

    def _meet(self, matrix: RDD, columns: int) -> RDD:
        """(first column, part, the matrix's rows for the part's terms) for every part and ``columns`` columns at a time."""
        width = self.width
        sent = matrix.join(self.wanted, self.space.partitions).flatMap(lambda block: [
            ((part, first), (block[0], block[1][0][at, first:first + columns]))
            for part, at in block[1][1] for first in range(0, block[1][0].shape[1], columns)])
        parts = self.parts.flatMap(lambda p: [((p[0], first), p[1]) for first in range(0, width, columns)])
        return parts.join(sent.groupByKey(self.tasks), self.tasks).map(lambda met: (
            met[0][1], met[1][0], np.vstack([rows for _, rows in sorted(met[1][1], key=lambda x: x[0])])))

    def times(self, matrix: RDD) -> RDD:
        """``X^T X matrix``, spread like ``matrix``."""
        size = self.space.size

        def product(met: tuple[int, Part, np.ndarray]) -> Iterator[tuple[int, tuple[int, np.ndarray, np.ndarray]]]:
            first, part, x = met
            z = part.transposed_times(part.times(x))
            for number, at in part.blocks():
                yield number, (first, part.terms[at] - number * TERMS_PER_BLOCK, z[at])

        def added(block: tuple[int, Iterable[tuple[int, np.ndarray, np.ndarray]]]) -> tuple[int, np.ndarray]:
            number, shares = block[0], list(block[1])
            out = np.zeros((min(TERMS_PER_BLOCK, size - number * TERMS_PER_BLOCK), max(f + z.shape[1] for f, _, z in shares)))
            for first, at, z in shares:
                out[at, first:first + z.shape[1]] += z
            return number, out

        return self.space.store(self._meet(matrix, COLUMNS_AT_ONCE).flatMap(product).groupByKey(self.space.partitions)
                                .map(added, preservesPartitioning=True))

    def project(self, matrix: RDD) -> RDD:
        """(movie_id, row of ``X matrix`` scaled to unit length; zeros stay)."""
        def rows(met: tuple[int, Part, np.ndarray]) -> Iterator[tuple[int, list[float]]]:
            y = met[1].times(met[2])
            norms = np.linalg.norm(y, axis=1, keepdims=True)
            return zip(met[1].ids.tolist(), (y / np.where(norms > 0, norms, 1)).tolist(), strict=True)

        return self._meet(matrix, self.width).flatMap(rows)
