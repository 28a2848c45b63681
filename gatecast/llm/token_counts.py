"""Exact SentencePiece token counts, without materializing the tokens.

Texts are split into chunks at arbitrary characters. Each chunk is summarized as a state map, which
gives its token count and the transducer's exit state for every possible entry state. State maps
compose associatively, so a parallel prefix scan gives the cumulative count at every chunk.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gatecast.llm.batches import map_texts, cache_per_worker, encode_utf8
from gatecast.llm.piece_transducer import SPACE_MARK, START, PieceTransducer

CHUNK_CHARS = 256

# Compact representation of a state map. Only the head of a chunk, up to its first synchronizing
# symbol, depends on the entry state; the rest emits ``count`` tokens and ends in state ``exit``.
# Without such a symbol, the head spans the whole chunk and the exit state depends on the entry state.
STATE_MAP = np.dtype(
    [
        ("head_start", np.int64),
        ("head_end", np.int64),
        ("count", np.int64),
        ("exit", np.int64),
    ]
)
STATE_DEPENDENT = -1


def count_tokens(
    docs: DataFrame,
    model_path: str,
    limit: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``id_column, n_bytes, n_tokens, over_limit`` for every row, without a shuffle.

    A null text is treated as empty and has no tokens. Null ids and duplicate rows pass through, and
    other columns are ignored. ``over_limit`` flags texts with more than ``limit`` tokens.
    """
    counts = docs.select(
        id_column,
        length(encode_utf8(text_column)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, text_column, model_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens."""
    get_transducer = cache_per_worker(
        spark, PieceTransducer, read_piece_ranks(model_path)
    )

    def count_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            count_tokens_by_scan(
                get_transducer(), [text.decode(errors="replace") for text in texts]
            )
        )

    return map_texts(text, count_batch, "long")


def read_piece_ranks(model_path: str) -> dict[str, float]:
    """Read the merge ranks of a SentencePiece model, which must be BPE with byte fallback and no normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ranks = {
        model.id_to_piece(i): -model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }

    probe = " A  ﬁ\t"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    is_bpe = all(rank.is_integer() for rank in ranks.values())
    if not (preserves_text and is_bpe and any(map(model.is_byte, ids))):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalization"
        )
    return ranks


def count_tokens_by_scan(
    transducer: PieceTransducer, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Return the token count of each text by differencing the prefix sums at text boundaries."""
    transducer.trim()
    tape, text_ends = transducer.tape(texts)
    chunk_ends = np.union1d(np.arange(chunk_chars, len(tape), chunk_chars), text_ends)
    maps = StateMaps(transducer, tape)
    initial_map = np.array([(0, 0, 0, START)], STATE_MAP)
    prefixes = maps.prefix_scan(
        np.concatenate(
            [initial_map, maps.of_chunks(np.append(0, chunk_ends[:-1]), chunk_ends)]
        )
    )
    return np.diff(prefixes["count"][1 + chunk_ends.searchsorted(text_ends)], prepend=0)


class StateMaps:
    """Builds and composes arrays of state maps over a transducer's input tape."""

    def __init__(self, transducer: PieceTransducer, tape: np.ndarray):
        self._transducer = transducer
        self._tape = tape

    def of_chunks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the state map of each chunk, independently of its entry state."""
        maps = np.zeros(len(starts), STATE_MAP)
        maps["head_start"], maps["head_end"], maps["exit"] = (
            starts,
            ends,
            STATE_DEPENDENT,
        )

        sync_points = self._first_synchronizing(starts, ends)
        has_sync = sync_points < ends
        sync_points = sync_points[has_sync]
        states, _ = self._transducer.run(
            np.full(len(sync_points), START), self._tape, sync_points, sync_points + 1
        )
        maps["head_end"][has_sync] = sync_points + 1
        maps["exit"][has_sync], maps["count"][has_sync] = self._transducer.run(
            states, self._tape, sync_points + 1, ends[has_sync]
        )
        return maps

    def compose(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compose each state map in ``left`` with that of the following chunk in ``right``."""
        composed = right.copy()
        composed["head_start"] = left["head_start"]

        exit_known = left["exit"] != STATE_DEPENDENT
        left, right = left[exit_known], right[exit_known]
        states, counts = self._transducer.run(
            left["exit"], self._tape, right["head_start"], right["head_end"]
        )
        composed["head_end"][exit_known] = left["head_end"]
        composed["count"][exit_known] += left["count"] + counts
        composed["exit"][exit_known] = np.where(
            right["exit"] == STATE_DEPENDENT, states, right["exit"]
        )
        return composed

    def prefix_scan(self, maps: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under composition, in a logarithmic number of vectorized steps."""
        if len(maps) == 1:
            return maps
        prefixes = maps.copy()
        prefixes[1::2] = self.prefix_scan(self.compose(maps[:-1:2], maps[1::2]))
        prefixes[2::2] = self.compose(prefixes[1:-1:2], maps[2::2])
        return prefixes

    def _first_synchronizing(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # At position 0, index -1 wraps around to the last symbol of the tape, which is a text terminator.
        sync_points = starts.copy()
        pending = np.arange(len(starts))
        while len(pending):
            positions = sync_points[pending]
            pending = pending[
                ~self._transducer.synchronizes(
                    self._tape[positions - 1], self._tape[positions]
                )
            ]
            sync_points[pending] += 1
            pending = pending[sync_points[pending] < ends[pending]]
        return sync_points
