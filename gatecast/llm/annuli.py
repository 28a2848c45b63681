"""Per-task pivot search: scan annuli for a batch of queries and keep the top-k rows for each query."""

import numpy as np
import pyarrow as pa

ANNULUS_ROWS = 256

NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max

# Bounds are widened by this fraction of the squared norms to cover all rounding error in the distances.
ROUNDING_TOLERANCE = 1e-6

# Doubles represent integers exactly up to this magnitude.
MAX_EXACT_DOUBLE_INT = 2**53


class TopKAccumulator:
    """Tracks the top ``k`` rows per query, accepting only rows that beat the query's ``(score, id)`` threshold."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.bars = thresholds
        self.squares = squared_norms(queries)
        self.scores, self.ids = (
            np.repeat(column[:, None], k, axis=1) for column in thresholds.T
        )
        self.n_compared = 0

    def compare(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidate rows against the queries at ``query_indices`` and update their top-k results."""
        score_bound = np.sqrt(
            self.squares[query_indices].max() * squared_norms(vectors).max()
        )
        if score_bound >= NO_ID:
            raise OverflowError("inner products of these vectors do not fit in 64 bits")
        dtype = float if score_bound < MAX_EXACT_DOUBLE_INT else np.int64
        scores = inner_products(
            self.queries[query_indices].astype(dtype), vectors.astype(dtype)
        ).astype(np.int64)
        self.n_compared += scores.size

        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        query_pos, row_pos = np.nonzero(
            is_better & (ids != self.query_ids[query_indices, None])
        )
        self._enter(query_indices[query_pos], ids[row_pos], scores[query_pos, row_pos])

    def to_batch(self) -> pa.RecordBatch:
        """Return ``query_id, id, score`` for the accepted rows."""
        is_filled = (self.scores != self.bars[:, :1]) | (self.ids != self.bars[:, 1:])
        query_ids = self.query_ids[np.nonzero(is_filled)[0]]
        return pa.record_batch(
            {
                "query_id": query_ids,
                "id": self.ids[is_filled],
                "score": self.scores[is_filled],
            }
        )

    def _enter(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.append(query_indices, np.repeat(affected_queries, k))
        ids = np.append(ids, self.ids[affected_queries])
        scores = np.append(scores, self.scores[affected_queries])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            query_indices[order].searchsorted(affected_queries)[:, None] + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )


def search_annuli(
    top_k: TopKAccumulator,
    query_indices: np.ndarray,
    query_radii: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    radii: np.ndarray,
) -> None:
    """Search one pivot's rows for the given queries, pruning annuli that cannot improve ``top_k``.

    ``query_radii`` and ``radii`` are the query and row distances to the pivot. Rows must be sorted
    by ascending radius.
    """
    annuli = [
        slice(start, start + ANNULUS_ROWS) for start in range(0, len(ids), ANNULUS_ROWS)
    ]
    start_annulus = radii.searchsorted(query_radii) // ANNULUS_ROWS
    sq_norm_sums = top_k.squares[query_indices] + squared_norms(vectors).max()
    sq_norm_sums += ROUNDING_TOLERANCE * (
        sq_norm_sums + query_radii**2 + radii[-1] ** 2
    )

    outward = [(annulus, start_annulus <= i) for i, annulus in enumerate(annuli)]
    inward = [(annulus, ~started) for annulus, started in reversed(outward)]
    for sweep in (outward, inward):
        active = np.ones(len(query_indices), bool)
        for annulus, started in sweep:
            min_distance = np.maximum(
                radii[annulus][0] - query_radii, query_radii - radii[annulus][-1]
            ).clip(min=0)
            active &= ~started | (
                (sq_norm_sums - min_distance**2) / 2 >= top_k.scores[query_indices, -1]
            )
            if (active & started).any():
                top_k.compare(
                    query_indices[active & started], ids[annulus], vectors[annulus]
                )


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row of ``a`` to each row of ``b``."""
    products = inner_products(a.astype(float), b.astype(float))
    return np.sqrt(
        (squared_norms(a)[:, None] + squared_norms(b) - 2 * products).clip(min=0)
    )


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise inner products of the rows of ``a`` and ``b``, treating shorter vectors as zero-padded."""
    n_dims = min(a.shape[1], b.shape[1])
    return a[:, :n_dims] @ b[:, :n_dims].T


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as a double."""
    return np.square(vectors, dtype=float).sum(axis=1)
