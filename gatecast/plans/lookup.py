"""Lookup joins against tables that grow with the data, such as category dictionaries."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from gatecast.plans.limits import BROADCAST_BYTES
from gatecast.plans.staging import stage

# Per-entry overhead of a broadcast hash table, excluding the key and value.
ENTRY_OVERHEAD_BYTES = 64

# Skew handling for shuffle joins: the number of hot keys to salt and the number of salts per key.
BUSY_KEYS = 2048
SALTS = 512

# Spark's xxhash64 returns its seed for null input.
HASH_OF_NULL = 42

# Each key sets three bits in one Bloom filter word. The six hash bits at each offset give a bit position.
FILTER_SHIFTS = (46, 52, 58)
FILTER_WORD_BYTES = ENTRY_OVERHEAD_BYTES + 16


@dataclass(frozen=True)
class LookupTable:
    """A two-column table of unique keys and their values, with size statistics.

    ``usual_keys`` lists up to ``BUSY_KEYS`` expected hot keys. Streaming joins rely on them
    because a stream's key frequencies cannot be computed in advance.
    """

    entries: DataFrame
    n_entries: int
    payload_bytes: int
    usual_keys: DataFrame | None = None

    @classmethod
    def measure(cls, entries: DataFrame) -> "LookupTable":
        """Build a lookup table with the row count and byte size of ``entries``, which should be cheap to rescan."""
        size_stats = entries.selectExpr(
            "count(*)", "coalesce(sum(octet_length(string(struct(*)))), 0)"
        )
        return cls(entries, *size_stats.first())

    @property
    def can_broadcast(self) -> bool:
        """Whether the table's estimated size is within the broadcast threshold."""
        estimated_bytes = self.payload_bytes + ENTRY_OVERHEAD_BYTES * self.n_entries
        return estimated_bytes <= BROADCAST_BYTES.of(self.entries.sparkSession)

    def hash_of(self, key: str) -> Column:
        """Hash the SQL expression ``key``, cast to the table's key type so that equal keys have equal hashes."""
        return xxhash64(
            expr(key).try_cast(self.entries.schema.toNullable()[0].dataType)
        )


def look_up(
    rows: DataFrame, lookups: Mapping[str, tuple[str, LookupTable]]
) -> DataFrame:
    """Add a column for each ``name: (key SQL, table)`` with the matching value, or null if unmatched.

    Small tables are broadcast. Large tables use a shuffle join, with hot keys salted to avoid
    skew. For streaming input, keys that a Bloom filter identifies as absent from the table,
    such as a new placeholder value, are also salted.
    """
    shuffle_lookups = {
        name: (key, table)
        for name, (key, table) in lookups.items()
        if not table.can_broadcast
    }
    hot_key_hashes = (
        _find_hot_key_hashes(rows, shuffle_lookups.values()) if shuffle_lookups else []
    )
    if hot_key_hashes:
        rows = rows.withColumn("_row_salt", expr(f"pmod(xxhash64(*), {SALTS})"))
    in_hot_hashes = f"IN ({', '.join(map(str, hot_key_hashes))})"

    for name, (key, table) in lookups.items():
        entries = table.entries.toDF("_key", name)
        join_condition = f"{key} = _key"
        if name not in shuffle_lookups:
            entries = broadcast(entries)
        elif hot_key_hashes:
            salts = expr(
                f"explode(sequence(0, IF(xxhash64(_key) {in_hot_hashes}, {SALTS - 1}, 0)))"
            )
            entries = entries.withColumn("_salt", salts).hint("merge")
            rows = _mark_missing(
                rows.withColumn("_key_hash", table.hash_of(key)), table
            )
            join_condition += (
                f" AND IF(_missing OR _key_hash {in_hot_hashes}, _row_salt, 0) = _salt"
            )
        else:
            entries = entries.hint("merge")
        rows = rows.join(entries, expr(join_condition), "left").drop(
            "_key", "_salt", "_key_hash", "_missing"
        )
    return rows.drop("_row_salt")


def _mark_missing(rows: DataFrame, table: LookupTable) -> DataFrame:
    """Add a ``_missing`` flag that is true only if no key in the table matches the row's ``_key_hash``.

    Flagged rows are safe to salt because they are unmatched under any salt. Batch rows are never
    flagged, since their hot keys are found by counting.
    """
    if not rows.isStreaming:
        return rows.withColumn("_missing", lit(False))
    return mark_missing_hashes(
        rows,
        table.entries.toDF("key", "value").selectExpr("xxhash64(key) AS _key_hash"),
    )


def mark_missing_hashes(rows: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Add a ``_missing`` flag for rows whose ``_key_hash`` is definitely absent from ``known_hashes``.

    Uses a Bloom filter sized to the broadcast threshold, so false positives leave some absent hashes unflagged.
    """
    n_words = BROADCAST_BYTES.of(rows.sparkSession) // FILTER_WORD_BYTES
    if n_words < 1:
        return rows.withColumn("_missing", lit(False))
    word_index = expr(f"pmod(_key_hash, {n_words})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
        for shift in FILTER_SHIFTS
    )
    bloom = stage(
        known_hashes.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        ),
        "key-filter",
    )
    joined = rows.join(broadcast(bloom), word_index == col("_word"), "left")
    return joined.withColumn(
        "_missing", expr(f"(({mask}) & ~coalesce(_bits, 0L)) != 0")
    ).drop("_word", "_bits")


def _find_hot_key_hashes(
    rows: DataFrame, lookups: Collection[tuple[str, LookupTable]]
) -> list[int]:
    """Return the hashes of the most frequent keys. For a stream, use null and each table's ``usual_keys``."""
    if rows.isStreaming:
        hot_keys = [
            table.usual_keys for _, table in lookups if table.usual_keys is not None
        ]
        return [
            HASH_OF_NULL,
            *(
                row[0]
                for keys in hot_keys
                for row in keys.selectExpr("xxhash64(*)").take(BUSY_KEYS)
            ),
        ]
    hashes = rows.select(
        explode(array(*(table.hash_of(key) for key, table in lookups))).alias(
            "key_hash"
        )
    )
    hash_counts = hashes.groupBy("key_hash").count().orderBy(desc("count"))
    return [row.key_hash for row in hash_counts.take(BUSY_KEYS)]
