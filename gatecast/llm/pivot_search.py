"""Exact top-k inner product search using a pivot-based distance index.

Every vector is keyed by its nearest pivot and its distance to it, and the index is sorted by that
key, so consecutive rows form an annulus around a pivot. By the triangle inequality, a vector at
distance ``r`` from a pivot is at least ``|r - d|`` from a query at distance ``d``. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, that bounds its score. A query scans outward and inward from
its own distance, and stops in each direction when the bound falls below its k-th best score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from gatecast.llm.annuli import (
    NO_ID,
    NO_SCORE,
    TopKAccumulator,
    pairwise_distances,
    search_annuli,
)
from gatecast.llm.batches import find_group_bounds
from gatecast.plans.staging import new_scratch_path, stage
from gatecast.sources.tables import read_or_empty

INDEX_SCHEMA = "pivot long, distance double, id long, vector array<long>"
RESULT_SCHEMA = "query_id long, rank int, id long, score long"

# Pivots are k-means centroids, fitted on a sample of this many vectors per pivot.
SAMPLE_PER_PIVOT = 64
PIVOT_ITERATIONS = 8


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """An index of integer vectors, sorted by nearest pivot and distance.

    Both ``build`` and ``search`` take two columns: an id and a vector. Rows in which either is null
    are dropped. Shorter vectors are treated as zero-padded. The choice of pivots affects only
    performance; every search is exact.
    """

    pivots: np.ndarray
    rows: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, n_pivots: int = 32) -> "PivotIndex":
        """Build the index. Only the pivot sample, ``64 * n_pivots`` vectors, is collected to the driver."""
        vectors = _clean_vectors(vectors)
        sample = (
            vectors.orderBy(xxhash64("id"), "id")
            .limit(SAMPLE_PER_PIVOT * n_pivots)
            .toArrow()
        )
        pivots = _fit_centroids(_to_matrix(sample["vector"].combine_chunks()), n_pivots)

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pivot_distances = pairwise_distances(
                    _to_matrix(batch["vector"]), pivots
                )
                keys = {
                    "pivot": pivot_distances.argmin(axis=1),
                    "distance": pivot_distances.min(axis=1),
                }
                yield pa.record_batch(
                    keys | {"id": batch["id"], "vector": batch["vector"]}
                )

        # Include the id so that duplicate vectors can spread across range partitions.
        sort_key = ("pivot", "distance", "id")
        indexed = (
            vectors.mapInArrow(assign_pivots, INDEX_SCHEMA)
            .repartitionByRange(*sort_key)
            .sortWithinPartitions(*sort_key)
        )
        return cls(pivots, stage(indexed, "pivot-index"))

    def search(self, queries: DataFrame, k: int, block_size: int = 16_384) -> DataFrame:
        """Return ``query_id, rank, id, score`` for the top ``k`` inner products of each query.

        Ties go to the smaller id, and rows with the query's own id are excluded. Queries are
        deduplicated by id, keeping the greatest vector; duplicate index rows count as separate matches.
        Queries are processed in blocks of about ``block_size`` to bound the broadcast size.
        """
        spark = self.rows.sparkSession
        queries = stage(
            _clean_vectors(queries).groupBy("id").agg(F.max("vector").alias("vector")),
            "queries",
        )
        n_blocks = math.ceil(queries.count() / block_size)
        path = new_scratch_path(spark, "neighbours")
        for block_index in range(n_blocks):
            block = (
                queries.where(pmod(xxhash64("id"), lit(n_blocks)) == block_index)
                .toArrow()
                .sort_by("id")
            )
            self._search_block(
                block["id"].to_numpy(),
                _to_matrix(block["vector"].combine_chunks()),
                k,
                path,
            )
        return read_or_empty(spark, path, RESULT_SCHEMA)

    def _search_block(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, path: str
    ) -> None:
        """Search each query's nearest pivot first, then use its k-th score to prune the other pivots."""
        pivots = self.pivots
        sc = self.rows.sparkSession.sparkContext
        # Assign pivots once on the driver, because executors that round differently could disagree on a tie.
        nearest_pivots = pairwise_distances(vectors, pivots).argmin(axis=1)
        broadcasts = []

        def scan_index(scan_nearest: bool, thresholds: np.ndarray) -> DataFrame:
            broadcast = sc.broadcast((ids, vectors, thresholds))
            broadcasts.append(broadcast)

            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                query_ids, queries, query_thresholds = broadcast.value
                top_k = TopKAccumulator(query_ids, queries, query_thresholds, k)
                pivot_distances = pairwise_distances(queries, pivots)
                for batch in batches:
                    batch = batch.sort_by(
                        [("pivot", "ascending"), ("distance", "ascending")]
                    )
                    for start, end in zip(
                        *find_group_bounds(batch["pivot"].to_numpy()), strict=True
                    ):
                        rows = batch[start:end]
                        pivot = batch["pivot"][start].as_py()
                        query_indices = np.flatnonzero(
                            (nearest_pivots == pivot) == scan_nearest
                        )
                        candidates = (
                            rows["id"].to_numpy(),
                            _to_matrix(rows["vector"]),
                            rows["distance"].to_numpy(),
                        )
                        search_annuli(
                            top_k,
                            query_indices,
                            pivot_distances[query_indices, pivot],
                            *candidates,
                        )
                yield top_k.to_batch()

            return self.rows.mapInArrow(
                search_partition, "query_id long, id long, score long"
            )

        thresholds = np.tile([NO_SCORE, NO_ID], (len(ids), 1))
        initial_top_k = stage(_select_top_k(scan_index(True, thresholds), k), "nearby")
        kth_best = initial_top_k.where(col("rank") == k).toArrow()
        thresholds[ids.searchsorted(kth_best["query_id"].to_numpy())] = np.column_stack(
            [kth_best["score"], kth_best["id"]]
        )
        _select_top_k(
            scan_index(False, thresholds).unionByName(initial_top_k.drop("rank")), k
        ).write.mode("append").parquet(path)
        for broadcast in broadcasts:
            broadcast.destroy()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.toDF("id", "vector")
        .selectExpr("bigint(id)", "CAST(vector AS ARRAY<BIGINT>)")
        .dropna()
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    sample = np.unique(sample, axis=0)
    if not sample.size:
        return np.zeros((1, 0))
    centroids = sample[:: math.ceil(len(sample) / n_centroids)].astype(float)
    for _ in range(PIVOT_ITERATIONS):
        assignments = pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
