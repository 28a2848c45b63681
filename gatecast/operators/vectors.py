"""Sparse feature vectors stored as two array columns, so SQL expressions can access their elements."""

from dataclasses import dataclass, replace
from itertools import chain

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from gatecast.functions.sql import array, struct
from gatecast.plans.codegen import break_codegen_stage
from gatecast.plans.lookup import BUSY_KEYS, LookupTable, look_up
from gatecast.plans.staging import new_scratch_path

VECTOR_COLUMNS = ("slots", "slot_values")


def slot_value_expr(slot: str) -> str:
    """Return SQL for a row's value at the slot given by the SQL expression ``slot``."""
    return f"coalesce(get(slot_values, int(array_position(slots, {slot})) - 1), 0D)"


def position_columns(n_positions: int) -> list[tuple[str, str]]:
    """Return the slot and value column names for each vector position."""
    return [(f"_slot_at_{i}", f"_value_at_{i}") for i in range(n_positions)]


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors: each row holds its non-zero ``slots`` in ascending order and their ``slot_values``.

    ``width`` is the number of slots and may grow with the data. ``max_active`` is the maximum number
    of non-zeros per row; it is fixed by the number of input columns and alone determines per-row cost.
    A row has at most one active slot in each of the ``one_hot_blocks``; lower slots are more frequent.

    Vectors assembled directly from input columns also have ``placed``: the same rows with a fixed
    position for each input column. Positional access avoids removing zeros and searching arrays.
    """

    rows: DataFrame
    width: int
    max_active: int
    one_hot_blocks: tuple[range, ...] = ()
    placed: DataFrame | None = None

    def with_rows(self, rows: DataFrame) -> "Vectors":
        """Return a copy with the given rows and the same vector layout."""
        return replace(self, rows=rows, placed=None)

    def where(self, condition: str) -> "Vectors":
        """Filter the rows by a SQL condition."""
        positional = None if self.placed is None else self.placed.where(condition)
        return replace(self, rows=self.rows.where(condition), placed=positional)

    @property
    def places(self) -> list[tuple[str, str]]:
        """The slot and value columns added by ``by_place``. Empty positions hold -1 and 0."""
        return position_columns(self.max_active)

    def by_place(self) -> DataFrame:
        """Return the rows with their vectors expanded into the positional columns in ``places``."""
        if self.placed is not None:
            return self.placed
        slots = (
            f"coalesce(get(slots, {i}), -1) AS {slot}"
            for i, (slot, _) in enumerate(self.places)
        )
        values = (
            f"coalesce(get(slot_values, {i}), 0D) AS {value}"
            for i, (_, value) in enumerate(self.places)
        )
        return break_codegen_stage(self.rows).selectExpr("*", *slots, *values)

    def entries(self, *passthrough: str) -> DataFrame:
        """Explode to one row per non-zero value: the ``passthrough`` expressions, ``slot`` and ``value``."""
        rows = self.rows
        if self.placed is not None:
            slots, values = (
                expr(array(columns)) for columns in zip(*self.places, strict=True)
            )
            rows = self.placed.withColumns({"slots": slots, "slot_values": values})
        # Fusing with the explode would recompute the values per slot; zipping the arrays would box each value.
        exploded = break_codegen_stage(rows).selectExpr(
            "*", "posexplode_outer(slots) AS (_place, _slot)"
        )
        return exploded.where("_slot >= 0").selectExpr(
            *passthrough, "_slot AS slot", "get(slot_values, _place) AS value"
        )

    def entries_by_value(self) -> DataFrame:
        """Return ``slot, value`` as in ``entries``, clustered by the value of the one-hot blocks.

        Normalization gives all blocks in a row the same value, so one sort clusters them all. Each
        task then aggregates few distinct entries at a time, with little overlap between tasks.
        """
        if self.placed is None or not self.one_hot_blocks:
            return self.entries()
        _, value_column = self.places[-1]
        rebalanced = self.placed.select(*chain(*self.places)).hint(
            "rebalance", value_column
        )
        return replace(
            self, placed=rebalanced.sortWithinPartitions(value_column)
        ).entries()

    def placed_value(self, slot: int) -> str:
        """Return SQL for a ``placed`` row's value at ``slot``. One-hot blocks occupy the last positions."""
        n_numeric = self.max_active - len(self.one_hot_blocks)
        slots_by_position = [*([i] for i in range(n_numeric)), *self.one_hot_blocks]
        matches = (
            position
            for position, slots in zip(self.places, slots_by_position, strict=True)
            if slot in slots
        )
        return next(
            (
                f"IF({slot_column} = {slot}, {value_column}, 0D)"
                for slot_column, value_column in matches
            ),
            "0D",
        )

    def look_up(self, table: LookupTable) -> tuple[DataFrame, list[str]]:
        """Look up each active slot in ``table`` and return the joined rows and the new column names.

        While the table is too large to broadcast, its widest one-hot block is split off and joined
        on the row's only slot in that block, so only high-cardinality columns require a shuffle.
        """
        remaining, remaining_width, block_lookups = table, self.width, {}
        for block in sorted(self.one_hot_blocks, key=len, reverse=True):
            if remaining.can_broadcast:
                break
            in_block = f"slot >= {block.start} AND slot < {block.stop}"
            remaining_width = remaining_width - len(block)
            hot_slots = self.rows.sparkSession.range(
                block.start, block[:BUSY_KEYS].stop
            ).selectExpr("int(id)")
            block_table = replace(
                _filter_lookup_table(remaining, in_block, len(block)),
                usual_keys=hot_slots,
            )
            block_lookups[f"_block_{len(block_lookups)}"] = (
                f"get(filter(slots, slot -> {in_block}), 0)",
                block_table,
            )
            remaining = _filter_lookup_table(
                remaining, f"NOT ({in_block})", remaining_width
            )

        position_lookups = {
            f"_found_{i}": (f"get(slots, {i})", remaining)
            for i in range(self.max_active)
        }
        joined = look_up(
            break_codegen_stage(self.rows), block_lookups | position_lookups
        )
        for name, (block_slot, _) in block_lookups.items():
            merged = {
                c: expr(f"IF({slot} = _slot, {name}, {c})")
                for c, (slot, _) in position_lookups.items()
            }
            joined = (
                joined.withColumn("_slot", expr(block_slot))
                .withColumns(merged)
                .drop("_slot", name)
            )
        return break_codegen_stage(joined), list(position_lookups)

    def to_mllib(self, *passthrough: str, partition_by: str | None = None) -> DataFrame:
        """Return a staged table of the ``passthrough`` columns and ``features``, an MLlib sparse vector.

        The vectors are written in MLlib's Parquet layout and read back as ``VectorUDT``, so no rows
        are serialized to Python. MLlib rejects zero-width vectors, so the width is at least one.
        """
        spark = self.rows.sparkSession
        path = new_scratch_path(spark, "mllib")
        partition_cols = [partition_by] if partition_by else []
        layout = {
            "type": "0Y",
            "size": str(max(self.width, 1)),
            "indices": "slots",
            "values": "slot_values",
        }
        df = self.rows.select(
            *passthrough, expr(f"{struct(layout)} AS features"), *partition_cols
        )
        (df.hint("rebalance", *partition_cols) if partition_cols else df).write.parquet(
            path, partitionBy=partition_cols
        )
        fields = [
            StructField(field.name, VectorUDT()) if field.name == "features" else field
            for field in df.schema
        ]
        return spark.read.schema(StructType(fields)).parquet(path)


def _filter_lookup_table(
    table: LookupTable, condition: str, n_slots: int
) -> LookupTable:
    """Filter the table to at most ``n_slots`` matching slots, estimating size from the average entry size."""
    n_entries = min(table.n_entries, n_slots)
    payload_bytes = table.payload_bytes * n_entries // max(table.n_entries, 1)
    return LookupTable(
        table.entries.toDF("slot", "value").where(condition), n_entries, payload_bytes
    )
