"""Sums of pairwise slot products (Gram matrices), the sufficient statistics for a least-squares fit.

They take one aggregation, however many fits and iterations follow. Only pairs that co-occur in a row
are stored. The sums stay distributed unless they fit within the broadcast limit.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gatecast.operators.vectors import Vectors
from gatecast.plans.chunks import coalesce_batches
from gatecast.plans.limits import BROADCAST_BYTES
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import stage

LABEL_SLOT = -1

# Each task pre-aggregates the products of about this many values at a time before returning them to Spark.
VALUES_PER_CHUNK = 3_000_000

SUM_BYTES = 32
SUMS_PER_TASK = 500_000
MAX_SUMS_PER_TASK = 4_000_000
MIN_SUMS_PER_BLOCK = 2**16

# To limit skew, the sums of a slot that co-occurs with many others are partitioned into runs of at most this length.
LONGEST_RUN = 4096

# Above this many tasks, results are partially reduced on the executors before they are collected.
MAX_COLLECTED_TASKS = 64

# Takes a matrix with one vector per row, and a mapping from each part to the indices of the vectors that use it.
Multiplier = Callable[[np.ndarray, Mapping[int, Sequence[int]]], np.ndarray]


@dataclass(frozen=True)
class Moments:
    """A ``table`` of ``part, low, high, total``: the upper triangle of the Gram matrix of each fold or group.

    The ``width`` feature slots are followed by a label slot and a constant slot that is always 1.
    """

    table: DataFrame
    width: int

    @classmethod
    def of(
        cls,
        vectors: Vectors,
        label: str,
        by: str,
        slots: np.ndarray,
        shifts: Mapping[int, Mapping[int, float]],
    ) -> "Moments":
        """Compute the moments of the sorted ``slots`` (reindexed) and the SQL ``label``, grouped by the SQL ``by``.

        ``shifts`` maps every part to the offsets to subtract first from ``LABEL_SLOT`` and any other shifted slots.
        """
        parts = np.array(sorted(shifts), np.int64)
        size = len(slots) + 2
        columns = vectors.places
        rows_per_chunk = VALUES_PER_CHUNK // (len(columns) + 2)
        # The extra entry is for slot -1, which marks an empty position.
        slot_to_index = np.full(vectors.width + 1, -1, np.int32)
        slot_to_index[slots] = np.arange(len(slots))
        label_shifts = np.array([shifts[part][LABEL_SLOT] for part in parts])
        shifted_by_part = [
            [
                slot
                for slot in shifts[part]
                if slot != LABEL_SLOT and slot_to_index[slot] >= 0
            ]
            for part in parts
        ]
        shifted_slots = np.full(
            (max(map(len, shifted_by_part)), len(parts)), -1, np.int32
        )
        slot_shifts = np.zeros(shifted_slots.shape)
        for part_index, (part, part_slots) in enumerate(
            zip(parts, shifted_by_part, strict=True)
        ):
            shifted_slots[: len(part_slots), part_index] = slot_to_index[part_slots]
            slot_shifts[: len(part_slots), part_index] = [
                shifts[part][slot] for slot in part_slots
            ]

        def extract_positions(
            chunk: pa.RecordBatch, part_indices: np.ndarray
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            """Return the slots and shifted values at each vector position. Unselected slots get the value 0."""
            slot_indices = np.array(
                [slot_to_index[chunk[slot].to_numpy()] for slot, _ in columns]
            )
            values = np.array([chunk[value].to_numpy() for _, value in columns])
            values[slot_indices < 0] = 0
            positions = list(zip(slot_indices, values, strict=True))
            for slot, shift in zip(shifted_slots, slot_shifts, strict=True):
                slot, shift = slot[part_indices], shift[part_indices]
                np.subtract(
                    values,
                    shift,
                    out=values,
                    where=(is_shifted := slot_indices == slot),
                )
                positions.append((slot, np.where(is_shifted.any(axis=0), 0, -shift)))
            positions.append(
                (
                    np.full(len(chunk), size - 2),
                    chunk["label"].to_numpy() - label_shifts[part_indices],
                )
            )
            positions.append((np.full(len(chunk), size - 1), np.ones(len(chunk))))
            return [(slot, value) for slot, value in positions if value.any()]

        def aggregate_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            part_indices = parts.searchsorted(chunk["part"].to_numpy())
            positions = [
                (*_factorize_slots(slot), value)
                for slot, value in extract_positions(chunk, part_indices)
            ]
            for (a, a_codes, a_values), (
                b,
                b_codes,
                b_values,
            ) in combinations_with_replacement(positions, 2):
                shape = len(parts), len(a), len(b)
                cells = (part_indices * len(a) + a_codes) * len(b) + b_codes
                nonzero_cells, totals = sum_by_cell(
                    cells, a_values * b_values, math.prod(shape)
                )
                part_index, i, j = np.unravel_index(nonzero_cells, shape)
                pairs = np.minimum(a[i], b[j]) * size + np.maximum(a[i], b[j])
                yield pa.record_batch(
                    {"part": parts[part_index], "pair": pairs, "total": totals}
                )

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, rows_per_chunk):
                yield from aggregate_chunk(chunk)

        input_df = vectors.by_place().selectExpr(
            f"bigint({by}) AS part", f"double({label}) AS label", *chain(*columns)
        )
        sums_df = input_df.mapInArrow(
            aggregate_partition, "part long, pair long, total double"
        )
        sums_df = sums_df.groupBy("part", "pair").agg(F.sum("total").alias("total"))
        index_exprs = (f"int(pair DIV {size}) AS low", f"int(pair % {size}) AS high")
        return cls(
            stage(sums_df.selectExpr("part", *index_exprs, "total"), "moments"),
            len(slots),
        )

    def cut(self, slots: np.ndarray) -> "Moments":
        """Restrict the moments to ``slots``, which must be in ascending order, and reindex them."""
        if len(slots) == self.width:
            return self
        old_slots = np.append(slots, [self.width, self.width + 1]).astype(np.int32)
        slot_mapping = pa.table(
            {"old": old_slots, "new": np.arange(len(old_slots), dtype=np.int32)}
        )
        lookup = LookupTable(
            self.table.sparkSession.createDataFrame(slot_mapping),
            len(old_slots),
            slot_mapping.nbytes,
        )
        joined_df = look_up(
            self.table, {"new_low": ("low", lookup), "new_high": ("high", lookup)}
        )
        table = joined_df.selectExpr(
            "part", "new_low AS low", "new_high AS high", "total"
        )
        return Moments(table.dropna(subset=["low", "high"]), len(slots))

    def pooled(self) -> "Moments":
        """Sum the moments of all parts into a single part with ID 0."""
        sums_df = self.table.groupBy("low", "high").agg(F.sum("total").alias("total"))
        return Moments(
            stage(sums_df.selectExpr("0L AS part", "*"), "moments"), self.width
        )

    def suit_one_task(self) -> bool:
        """Return whether the table is too small to be worth splitting across tasks."""
        return self.table.count() <= SUMS_PER_TASK

    def squares(self) -> dict[int, np.ndarray]:
        """Return the diagonal of each part's matrix."""
        parts = self.table.where("low = high").toArrow().to_pandas().groupby("part")
        return {
            part: np.bincount(part_pdf.low, part_pdf.total, self.width + 2)
            for part, part_pdf in parts
        }

    @contextmanager
    def multiplier(self) -> Iterator[Multiplier]:
        """Yield a function that multiplies many vectors in one pass, each by the sum of its parts' matrices."""
        # Each block also costs a pass over the whole vector, so the block size scales with the width.
        sums_per_block = max(MIN_SUMS_PER_BLOCK, 4 * self.width)

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, sums_per_block):
                parts, *columns = (column.to_numpy() for column in batch.columns)
                for part in np.unique(parts):
                    low, high, total = (column[parts == part] for column in columns)
                    starts = np.flatnonzero(np.diff(low, prepend=-1))
                    runs = np.array(
                        [low[starts], starts, np.diff(starts, append=len(low))],
                        np.int32,
                    )
                    packed = ([column.tobytes()] for column in (runs, high, total))
                    yield pa.record_batch(
                        [[part], *packed], ["part", "runs", "high", "total"]
                    )

        def multiply(
            blocks: Iterable[tuple],
            vectors: np.ndarray,
            indices_by_part: Mapping[int, Sequence[int]],
        ) -> np.ndarray:
            """Multiply the vectors by the blocks. Each run shares a low slot, so it needs one reduction and one lookup."""
            products = np.zeros_like(vectors)
            for part, runs, highs, totals in blocks:
                if part not in indices_by_part:
                    continue
                low, starts, lengths = (
                    np.frombuffer(runs, np.int32).astype(np.intp).reshape(3, -1)
                )
                high = np.frombuffer(highs, np.int32).astype(np.intp)
                total = np.frombuffer(totals)
                for i in indices_by_part[part]:
                    products[i, low] += np.add.reduceat(
                        total * vectors[i].take(high), starts
                    )
                    products[i] += np.bincount(
                        high, total * vectors[i, low].repeat(lengths), vectors.shape[1]
                    )
            return products

        # Every entry is applied as both (low, high) and (high, low), so halve the diagonal to avoid double counting.
        table = self.table.withColumn("total", expr("IF(low = high, total / 2, total)"))
        spark, n_sums = table.sparkSession, table.count()
        if n_sums * SUM_BYTES <= BROADCAST_BYTES.of(spark):
            sorted_table = table.toArrow().sort_by(
                [("part", "ascending"), ("low", "ascending")]
            )
            batches = pack_blocks(sorted_table.to_batches(sums_per_block))
            yield partial(
                multiply,
                [tuple(row.values()) for batch in batches for row in batch.to_pylist()],
            )
            return

        n_cores = min(
            math.ceil(n_sums / SUMS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        n_tasks = n_cores * math.ceil(n_sums / n_cores / MAX_SUMS_PER_TASK)
        partitioned_df = table.repartition(
            n_tasks, "low", expr(f"high DIV {LONGEST_RUN}")
        ).sortWithinPartitions("part", "low")
        packed_df = partitioned_df.mapInArrow(
            pack_blocks, "part long, runs binary, high binary, total binary"
        )
        blocks = packed_df.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

        def multiply_distributed(
            vectors: np.ndarray, indices_by_part: Mapping[int, Sequence[int]]
        ) -> np.ndarray:
            broadcast_args = spark.sparkContext.broadcast((vectors, indices_by_part))
            products = blocks.mapPartitions(
                lambda partition: [multiply(partition, *broadcast_args.value)]
            )
            total = products.treeReduce(
                np.add, depth=1 if n_tasks <= MAX_COLLECTED_TASKS else 2
            )
            broadcast_args.destroy()
            return total

        try:
            yield multiply_distributed
        finally:
            blocks.unpersist()


def sum_by_cell(
    cells: np.ndarray, values: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their sums, omitting all-zero cells. Skip hash aggregation if ``n_cells`` is small."""
    if n_cells <= 4 * len(cells):
        totals = np.bincount(cells, values)
        nonzero_cells = np.flatnonzero(totals != 0)
        return nonzero_cells, totals[nonzero_cells]
    nonzero_entries = pa.table({"cell": cells, "value": values}).filter(values != 0)
    sums = nonzero_entries.group_by("cell", use_threads=False).aggregate(
        [("value", "sum")]
    )
    return sums["cell"].to_numpy(), sums["value_sum"].to_numpy()


def _factorize_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``slots``, returning the distinct slots and each input's index into them."""
    encoded = pa.array(slots).dictionary_encode()
    return encoded.dictionary.to_numpy().astype(np.int64), encoded.indices.to_numpy()
