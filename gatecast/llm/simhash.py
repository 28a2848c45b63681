"""Near-duplicate detection with SimHash.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints within
Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint bit bands, so bands serve as
bucket keys. Oversized buckets are split recursively on their remaining bits, so no pair is missed
and no task gets a large group. Within each bucket, distances are computed on bit planes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from gatecast.functions.sql import array
from gatecast.llm.batches import (
    map_texts,
    find_group_bounds,
    iter_text_blocks,
    encode_utf8,
    rebatch_by_key,
)
from gatecast.llm.bit_planes import BITS, unpack_bits, find_hamming_pairs
from gatecast.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    label_connected_components,
)
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import stage


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    over half the XXH64 shingle hashes, duplicates included. A text shorter than ``shingle_words`` is
    one shingle. A text that is null or has no words gets fingerprint zero and is linked like any other.
    ``bucket_size`` limits the fingerprints compared per bucket; results do not depend on it.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_size: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < BITS
            or self.bucket_size < 2**self.radius
        ):
            raise ValueError(
                "SimHash needs shingle_words >= 1, 0 <= radius < 64 and bucket_size >= 2^radius"
            )

    def components(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``id_column, fingerprint, component_id`` for every row.

        ``component_id`` is the smallest non-null id in the component. Rows with a null id are still
        grouped, duplicate rows are preserved, and other columns are ignored.
        """
        members = docs.select(
            col(id_column).alias("member"),
            self.fingerprint(text_column).alias("fingerprint"),
        )
        return self.with_leaders(members).toDF(id_column, "fingerprint", "component_id")

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per component, with all its columns: the one with the smallest id, nulls last."""
        member = struct(
            isnull(id_column).alias("unnamed"),
            col(id_column).alias("id"),
            xxhash64(encode_utf8(text_column)).alias("text_hash"),
        ).alias("member")
        assignments = self.with_leaders(
            docs.select(member, self.fingerprint(text_column).alias("fingerprint"))
        )
        member_stats = assignments.groupBy("member").agg(
            expr("every(member = leader) AS leads"), count("*").alias("n_rows")
        )
        duplicates = stage(
            member_stats.where("NOT leads OR n_rows > 1").select("member", "leads"),
            "duplicates",
        )

        keyed_docs = docs.select(struct("*").alias("doc"), member)
        deduplicated = look_up(
            keyed_docs, {"leads": ("member", LookupTable.measure(duplicates))}
        ).where("leads IS NOT FALSE")
        if not duplicates.where("leads").isEmpty():
            deduplicated = deduplicated.where("leads IS NULL").unionByName(
                deduplicated.where("leads").dropDuplicates(["member"])
            )
        return deduplicated.select("doc.*")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit fingerprint of the full text as a signed long."""
        return map_texts(
            text,
            partial(
                _compute_fingerprints, shingle_words=self.shingle_words, seed=self.seed
            ),
            "long",
        )

    def with_leaders(self, members: DataFrame) -> DataFrame:
        """Add ``leader``, the smallest member of the connected component, to ``member, fingerprint`` rows."""
        members = stage(members, "fingerprints")
        nodes = members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("n_rows")
        )
        # XXH64 is one-to-one on 64-bit integers, so it permutes the nodes without collisions.
        nodes = stage(nodes.withColumn("node", xxhash64("fingerprint")), "distinct")

        edges = (
            self._buckets(nodes.select("fingerprint"))
            .repartition("mask", "shared_bits")
            .sortWithinPartitions("mask", "shared_bits")
            .withColumn("node", xxhash64("fingerprint"))
            .mapInArrow(partial(_find_bucket_edges, radius=self.radius), EDGE_SCHEMA)
        )
        labelled = nodes.join(label_connected_components(edges), "node", "left").where(
            "label IS NOT NULL OR n_rows > 1"
        )
        grouped = stage(
            labelled.selectExpr(
                "fingerprint", "first", "coalesce(label, node) AS label"
            ),
            "grouped",
        )
        leader_by_label = LookupTable.measure(
            grouped.groupBy("label").agg(F.min("first"))
        )
        leaders = look_up(grouped, {"leader": ("label", leader_by_label)}).select(
            "fingerprint", "leader"
        )
        assignments = look_up(
            members,
            {"leader": ("fingerprint", LookupTable.measure(stage(leaders, "leaders")))},
        )
        return assignments.selectExpr(
            "member", "fingerprint", "coalesce(leader, member) AS leader"
        )

    def _buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Assign fingerprints to size-limited buckets, returning ``fingerprint, mask, shared_bits``.

        Any two fingerprints within ``radius`` share a bucket. Splitting terminates because a bucket
        with ``n`` bits outside its mask has at most ``2^n`` members.
        """
        pending, masks, completed = (
            fingerprints.selectExpr("fingerprint", "0L AS mask"),
            {0},
            [],
        )
        while True:
            child_masks = {mask: self._finer_masks(mask) for mask in masks}
            cases = " ".join(
                f"WHEN {_to_long_literal(mask)} THEN {array(map(_to_long_literal, children))}"
                for mask, children in child_masks.items()
            )
            bucketed = pending.selectExpr(
                "fingerprint", f"explode(CASE mask {cases} END) AS mask"
            )
            bucketed = bucketed.withColumn("shared_bits", expr("fingerprint & mask"))
            sizes = (
                bucketed.groupBy("mask", "shared_bits")
                .count()
                .where(col("count") > self.bucket_size)
            )
            oversized = LookupTable.measure(
                sizes.selectExpr("struct(mask, shared_bits)", "count")
            )
            if not oversized.n_entries:
                return reduce(DataFrame.unionByName, completed, bucketed)
            bucketed = stage(
                look_up(bucketed, {"size": ("struct(mask, shared_bits)", oversized)}),
                "buckets",
            )
            completed.append(bucketed.where("size IS NULL").drop("size"))
            pending, masks = bucketed.where("size IS NOT NULL"), set().union(
                *child_masks.values()
            )

    def _finer_masks(self, mask: int) -> list[int]:
        free_bits = np.array([bit for bit in range(BITS) if not mask >> bit & 1], int)
        return [
            mask | sum(1 << bit for bit in band.tolist())
            for band in np.array_split(free_bits, self.radius + 1)
        ]


def _compute_fingerprints(
    texts: list[bytes], shingle_words: int, seed: int
) -> pa.Array:
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    n_shingles = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts):
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
            )
            bit_counts[row] += unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
            n_shingles[row] += len(hashes)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles of a text, one block at a time."""
    overlap, n_words = [], 0
    for block in iter_text_blocks(text):
        words = overlap + block.lower().split()
        n_words += len(words) - len(overlap)
        yield zip(*(words[offset:] for offset in range(size)), strict=False)
        overlap = words[max(0, len(words) - size + 1) :]
    if 0 < n_words < size:
        yield [overlap]


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, ["mask", "shared_bits"]):
        starts, ends = find_group_bounds(
            batch["mask"].to_numpy(), batch["shared_bits"].to_numpy()
        )
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes = batch["node"].to_numpy()
        left, right = find_hamming_pairs(
            fingerprints, np.repeat(ends, ends - starts), radius
        )
        yield to_star_edges(nodes[left], nodes[right])


def _to_long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{int.from_bytes(bits.to_bytes(8), signed=True)}L"
