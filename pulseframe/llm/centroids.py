"""Exact k-means over integer vectors, with Ptolemy's inequality to skip distances.

For vectors x and c and two fixed pivots p and q, Ptolemy's inequality gives

    |x - c| >= | |x - p| |c - q| - |x - q| |c - p| | / |p - q|

Each vector's distances to the pivots are computed once and stored with it. In
every round they bound its distance to each centroid from below; only centroids
whose bound does not exceed the best distance so far are compared in full. Bounds
are rounded down by more than floating-point error, and all distances, sums and
means are whole-number arithmetic, so results are those of comparing everything.

Tasks send one sum per centroid, so a round moves as much data as there are
centroids and tasks, however many vectors one centroid attracts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.session import work_root

WIDTH = 64
SCALE = 1024
PIVOTS = 4
LARGEST = 1 << 27  # components beyond this would overflow squared distances
MARGIN = 1e-9  # by which bounds are rounded down, relative to what they are computed from


def whole_vectors(embeddings: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """vec_id and vector (ARRAY<BIGINT>, each component floor(scale * x)) of the usable ``embeddings``.

    Rows without exactly ``width`` components, or with one that is null or not
    finite, are left out. A component too large for exact distances is an error.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    floor = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    fits = F.transform(floor, lambda v: F.when(F.abs(v) <= LARGEST, v).otherwise(
        F.raise_error(F.lit("a component is too large to cluster"))))
    return embeddings.where((F.size(x) == width) & finite).select(F.col("vec_id").cast("bigint"), fits.alias("vector"))


def squared(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x`` to those of ``c`` (or to one vector)."""
    difference = x - c
    return np.einsum("ij,ij->i", difference, difference)


@dataclass
class Centroids:
    """Centroids with their pivots; ``nearest`` assigns vectors to them."""

    centres: np.ndarray  # k x width
    pivots: np.ndarray

    def __post_init__(self):
        apart = {(p, q): float(squared(self.pivots[p:p + 1], self.pivots[q])[0]) ** 0.5
                 for p, q in combinations(range(len(self.pivots)), 2)}
        self.pairs = [(p, q, d) for (p, q), d in apart.items() if d > 0]
        self.reach = np.stack([squared(self.centres, p) for p in self.pivots], axis=1) ** 0.5

    def bounds(self, reach: np.ndarray) -> np.ndarray:
        """Lower bounds of squared distances (vectors x centroids) from the vectors' distances to the pivots."""
        best = np.zeros((len(reach), len(self.centres)))
        for p, q, apart in self.pairs:
            one, other = np.outer(reach[:, p], self.reach[:, q]), np.outer(reach[:, q], self.reach[:, p])
            np.maximum(best, (np.abs(one - other) - MARGIN * (one + other)) / apart, out=best)
        return best ** 2 * (1 - MARGIN)

    def nearest(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; the smaller number on ties."""
        bounds, rows = self.bounds(reach), np.arange(len(x))
        number = bounds.argmin(axis=1)
        distance = squared(x, self.centres[number])
        for c, centre in enumerate(self.centres):
            left = rows[(bounds[:, c] <= distance) & (number != c)]
            found = squared(x[left], centre)
            better = (found < distance[left]) | ((found == distance[left]) & (c < number[left]))
            number[left[better]], distance[left[better]] = c, found[better]
        return number, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _with_reach(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with their distances to the pivots."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), np.int64)
            reach = np.stack([squared(x, p) for p in pivots], axis=1) ** 0.5
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(reach.ravel()))],
                                             ["vec_id", "vector", "reach"])

    return vectors.mapInArrow(each, "vec_id bigint, vector array<bigint>, reach array<double>")


def _per_task(vectors: DataFrame, centroids: Centroids, value: Callable[[np.ndarray, np.ndarray], np.ndarray]
              ) -> np.ndarray:
    """Sums by centroid: how many vectors it has, then the columns that ``value`` makes of vectors and distances."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = [0] * len(known.centres)
        for batch in batches:
            x = _matrix(batch.column(1), np.int64)
            number, distance = known.nearest(x, _matrix(batch.column(2), float))
            added = np.column_stack([np.ones(len(x), np.int64), value(x, distance)])
            total = [old + added[number == c].sum(axis=0).astype(object) for c, old in enumerate(total)]
        rows = [(c, i, str(v)) for c, sums in enumerate(total) if not isinstance(sums, int) for i, v in enumerate(sums)]
        yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(
            zip(*rows, strict=True) if rows else ([], [], []), (pa.int32(), pa.int32(), pa.string()), strict=True)],
            ["cluster", "place", "total"])

    sums = (vectors.mapInArrow(each, "cluster int, place int, total string").groupBy("cluster", "place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = np.zeros((len(centroids.centres), 1 + max((r.place for r in sums), default=0)), object)
    for row in sums:
        found[row.cluster, row.place] = int(row.total)
    return found


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster ``vectors`` (vec_id, vector of whole numbers) around ``k`` centroids.

    They start as the vectors whose ``seed:vec_id`` has the smallest SHA-256 and
    move to the floor of their vectors' mean after each of ``rounds`` assignments;
    one without vectors stays. Fewer vectors than ``k`` make as many centroids,
    none an empty result. Repeated rows count as often as they occur; a null vec_id
    counts as an empty text.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (sums
    of distance over the cluster and over all), centroid_sha256 (of the final
    centroid's components, parted by commas).
    """
    work_root(vectors.sparkSession)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = vectors.orderBy(F.sha2(name, 256), "vector").limit(k).collect()
    shape = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], shape)
    centres = np.array([row.vector for row in first], np.int64)
    pivots = centres[:PIVOTS]
    vectors = _with_reach(vectors, pivots).checkpoint()
    for _ in range(rounds):
        sums = _per_task(vectors, Centroids(centres, pivots), lambda x, distance: x)
        centres = np.array([[int(s) // int(row[0]) for s in row[1:]] if row[0] else old
                            for row, old in zip(sums, centres.tolist(), strict=True)], np.int64)
    final = Centroids(centres, pivots)
    inertia = [int(row[-1]) if row[0] else 0 for row in _per_task(vectors, final, lambda x, distance: distance)]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    shared = vectors.sparkSession.sparkContext.broadcast(final)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = shared.value.nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = vectors.mapInArrow(each, "vec_id bigint, cluster int, distance bigint")
    return assigned.select("*", F.array(*map(F.lit, inertia))[F.col("cluster")].cast("bigint").alias("cluster_inertia"),
                           F.lit(sum(inertia)).cast("bigint").alias("inertia"),
                           F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids."""
    return cluster(whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
