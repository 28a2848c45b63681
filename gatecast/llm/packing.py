"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Pieces are placed longest first, each into the open sequence with the least free space that fits it,
regardless of that sequence's length. If none fits, a new sequence is opened at the length with the
lowest expected cost per token. Finally, each sequence is resized to the cheapest length that fits it.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from gatecast.plans.staging import stage

# Sequence cost is fixed overhead + tokens + quadratic attention. The last two are equal at length ATTENTION_PARITY.
SEQUENCE_OVERHEAD = 64
ATTENTION_PARITY = 24_576

# Number of low bits in a sequence id that hold its index within the shard. The high bits hold the shard number.
SEQUENCE_BITS = 32


def estimate_training_costs(lengths: Iterable[int]) -> dict[int, float]:
    """Estimate the cost, in tokens, of training on one sequence of each length."""
    return {
        length: SEQUENCE_OVERHEAD + length + length**2 / ATTENTION_PARITY
        for length in lengths
    }


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float],
    shard_pieces: int = 20_000,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Return ``id_column, piece_no, token_start, n_tokens, sequence_id, capacity, offset`` for each packed piece.

    ``costs`` maps each allowed sequence length to its cost. Only documents over the maximum length are
    split, into full-length pieces and a remainder, so every token is placed exactly once. Pieces are
    hash-partitioned into shards of about ``shard_pieces``, which are packed independently.

    A document with a zero or null length yields one empty piece with no sequence. Duplicate rows and
    rows with a null id are packed normally: duplicates are shuffled as chunks with a row count, each
    sent to a different shard, so no shard is too large for one task. Ties are broken by ascending id.
    """
    max_length = max(costs)
    docs = doc_lengths.select(
        col(id_column).alias("id"),
        greatest(length_column, lit(0)).cast("long").alias("size"),
    )
    docs = docs.groupBy("id", "size").count()
    pieces = docs.selectExpr(
        "*",
        f"explode(sequence(0, int((size - 1) DIV {max_length} * sign(size)))) AS piece_no",
    )
    pieces = pieces.selectExpr(
        "id", "piece_no", f"piece_no * {max_length}L AS token_start", "size", "count"
    )
    pieces = stage(
        pieces.withColumn("size", least(expr("size - token_start"), lit(max_length))),
        "pieces",
    )

    n_shards = math.ceil((pieces.agg(F.sum("count")).first()[0] or 1) / shard_pieces)
    sharded = pieces.selectExpr(
        "*", f"explode(sequence(0, (count - 1) DIV {shard_pieces})) AS lot_no"
    ).selectExpr(
        "* EXCEPT (count, lot_no)",
        f"least(count - lot_no * {shard_pieces}, {shard_pieces}) AS copies",
        f"(pmod(xxhash64(id, piece_no, size), {n_shards}) + lot_no) % {n_shards} AS shard",
    )
    output_template = sharded.selectExpr(
        "* EXCEPT (copies)", "0L AS sequence_id", "0L AS capacity", "0L AS offset"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("size", "descending"), ("id", "ascending"), ("piece_no", "ascending")]
        )
        shard = shard.take(
            np.repeat(np.arange(len(shard)), shard["copies"].to_numpy())
        ).drop_columns("copies")
        sizes = shard["size"].to_numpy()
        sequence_ids, capacities, offsets = pack_best_fit(sizes, costs)
        sequence_ids += shard["shard"][0].as_py() << SEQUENCE_BITS
        for name, values in {
            "sequence_id": sequence_ids,
            "capacity": capacities,
            "offset": offsets,
        }.items():
            shard = shard.append_column(name, pa.array(values, mask=sizes == 0))
        return shard

    packed = (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, output_template.schema.toNullable())
        .drop("shard")
    )
    return packed.withColumnsRenamed({"id": id_column, "size": "n_tokens"})


def pack_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's sequence id, final sequence capacity and offset. ``sizes`` must be sorted descending."""
    negated_sizes = (-sizes).tolist()
    suffix_sums = np.append(np.cumsum(sizes[::-1])[::-1], 0).tolist()

    def choose_sequence_length(piece: int, size: int) -> int:
        def cost_per_token(length: int) -> float:
            eligible_tokens = suffix_sums[
                bisect_left(negated_sizes, size - length, lo=piece + 1)
            ]
            return costs[length] / min(length, size + eligible_tokens)

        return min(
            (length for length in sorted(costs) if length >= size), key=cost_per_token
        )

    sequence_ids, capacities, offsets = np.zeros((3, len(sizes)), np.int64)
    loads, open_sequences = [], []
    for piece, size in enumerate(sizes[sizes > 0].tolist()):
        if (best_fit_index := bisect_left(open_sequences, (size,))) < len(
            open_sequences
        ):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space = choose_sequence_length(piece, size)
            sequence_id = len(loads)
            loads.append(0)
        sequence_ids[piece], offsets[piece] = sequence_id, loads[sequence_id]
        loads[sequence_id] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))

    final_lengths = np.array(
        [min((n for n in sorted(costs) if n >= load), key=costs.get) for load in loads],
        np.int64,
    )
    capacities[sizes > 0] = final_lengths[sequence_ids[sizes > 0]]
    return sequence_ids, capacities, offsets
