"""Grade document quality by ordinal regression on hashed text features.

A single weight vector scores a text, and ordered thresholds convert that score into a probability
for every grade. These give the expected grade, used for ranking, and the probability of reaching a
minimum grade, used for filtering. Binary labels are enough; with more grades, their order is used.
"""

import operator
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import size, xxhash64

from gatecast.llm.batches import map_texts, iter_text_blocks
from gatecast.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from gatecast.plans.staging import stage

N_SLOTS = 2**16

# Sequences of byte classes describe the layout of a text in any language. Unlisted ASCII bytes
# share one extra class, and non-ASCII bytes are treated as lowercase letters.
BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES, 1) if byte in chars), 0
    )
    for byte in range(256)
)
N_BYTE_CLASSES = len(BYTE_CLASSES) + 1

# The first feature slots hold byte-class trigrams and repetition metrics; words are hashed into the rest.
LAYOUT_SLOTS = N_BYTE_CLASSES**3
FIRST_WORD_SLOT = LAYOUT_SLOTS + 3


@dataclass(frozen=True, eq=False)
class QualityModel:
    """An ordinal model with ascending ``grades``, thresholds between adjacent grades, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_values: int = 5_000_000,
        penalty: float = 1e-5,
        max_iter: int = 50,
    ) -> "QualityModel":
        """Fit the model on a sample of ``text, label`` rows, where a higher label is a better grade.

        Features are computed on the cluster. Examples are collected to the driver in hash order, up
        to ``max_values`` feature values in total. Texts with no words and null labels are skipped.
        With a single grade the model always predicts that grade, and with none it predicts null.
        """
        features = map_texts(
            "text", _extract_features, "struct<slots: array<int>, values: array<float>>"
        )
        rows = (
            examples.where("label IS NOT NULL")
            .select("label", features.alias("x"))
            .select("label", "x.*")
        )
        running_window = Window.orderBy(xxhash64("slots"), "label").rowsBetween(
            Window.unboundedPreceding, 0
        )
        rows = stage(rows, "features").withColumn(
            "n_values", F.sum(size("slots")).over(running_window)
        )
        table = rows.where(f"size(slots) > 0 AND n_values <= {max_values}").selectExpr(
            "*", "size(slots) AS size"
        )
        table = table.toArrow()

        grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(N_SLOTS))
        slots, values = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("slots", "values")
        )
        feature_matrix = SparseRows(
            table["size"].to_numpy(), slots.astype(np.intp), values, N_SLOTS
        )
        weights, thresholds = fit_cumulative_link(
            feature_matrix, ranks, penalty, max_iter
        )
        return cls(grades, thresholds, weights)

    def assess(
        self,
        docs: DataFrame,
        min_grade: float,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``id_column, expected_grade, tail_probability, keep`` for every row, without a shuffle.

        The tail probability is ``P(grade >= min_grade)``, and a row is kept if it is at least 0.5.
        A text that is null or has no words gets the lowest grade and is never kept. A model without
        grades returns a null expected grade and keeps all other texts. Null ids and duplicate rows
        pass through, and other columns are ignored.
        """
        return docs.select(
            id_column, self.verdict(text_column, min_grade).alias("_")
        ).select(id_column, "_.*")

    def select(
        self, docs: DataFrame, min_grade: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to the rows that ``assess`` would keep, preserving all columns."""
        return docs.where(self.verdict(text_column, min_grade)["keep"])

    def verdict(self, text: Column | str, min_grade: float) -> Column:
        """Score the full text and return a struct of ``expected_grade``, ``tail_probability`` and ``keep``."""
        grades = self.grades
        thresholds = self.thresholds
        weights = self.weights

        def score_batch(texts: list[bytes]) -> pa.Array:
            features = map(text_features, texts)
            scores = np.array(
                [
                    weights[slots] @ values if len(slots) else -np.inf
                    for slots, values in features
                ]
            )
            if len(grades):
                grade_tail_probs = np.column_stack(
                    [np.ones(len(scores)), sigmoid(scores[:, None] - thresholds)]
                )
                expected = grade_tail_probs @ np.diff(grades, prepend=0)
                tail_prob = grade_tail_probs[:, grades >= min_grade].max(
                    axis=1, initial=0
                )
            else:
                expected = pa.nulls(len(scores), pa.float64())
                tail_prob = np.ones(len(scores))
            keep = (tail_prob >= 0.5) & np.isfinite(scores)
            return pa.StructArray.from_arrays(
                [expected, tail_prob, keep],
                ["expected_grade", "tail_probability", "keep"],
            )

        return map_texts(
            text,
            score_batch,
            "expected_grade double, tail_probability double, keep boolean",
        )


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature slots and values of the full text. Slots may repeat; their values are additive.

    Words and byte-class trigrams use the square root of their relative frequency to normalize for length.
    """
    word_counts = Counter()
    trigram_counts = np.zeros(LAYOUT_SLOTS)
    n_adjacent_repeats = 0
    for block in iter_text_blocks(text):
        block_words = block.lower().split()
        word_counts.update(block_words)
        n_adjacent_repeats += sum(map(operator.eq, block_words, block_words[1:]))
        classes = np.frombuffer(block.translate(BYTE_TO_CLASS), np.uint8).astype(
            np.uint16
        )
        trigram_counts += np.bincount(
            (classes[:-2] * N_BYTE_CLASSES + classes[1:-1]) * N_BYTE_CLASSES
            + classes[2:],
            minlength=LAYOUT_SLOTS,
        )
    if not word_counts:
        return np.zeros(0, int), np.zeros(0)

    counts = np.fromiter(word_counts.values(), float, len(word_counts))
    lines = text.splitlines()
    repetition = (
        n_adjacent_repeats / counts.sum(),
        (counts.max() - 1) / counts.sum(),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    )
    dense_features = np.append(np.sqrt(trigram_counts / len(text)), repetition)
    nonzero_slots = np.flatnonzero(dense_features)
    word_slots = FIRST_WORD_SLOT + np.fromiter(
        map(zlib.crc32, word_counts), int, len(word_counts)
    ) % (N_SLOTS - FIRST_WORD_SLOT)
    return np.append(nonzero_slots, word_slots), np.append(
        dense_features[nonzero_slots], np.sqrt(counts / counts.sum())
    )


def _extract_features(texts: list[bytes]) -> pa.Array:
    slots, values = zip(*map(text_features, texts), strict=True)
    columns = [
        pa.array(slots).cast(pa.list_(pa.int32())),
        pa.array(values).cast(pa.list_(pa.float32())),
    ]
    return pa.StructArray.from_arrays(columns, ["slots", "values"])
