"""Index categories, one-hot encode them and assemble them with numeric columns into vectors.

The category index grows with the data, so it is kept as a DataFrame and applied with joins.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, octet_length

from gatecast.functions.sql import array, packed, quoted, text
from gatecast.operators.profiling import value_counts
from gatecast.operators.vectors import Vectors, position_columns
from gatecast.plans.codegen import break_codegen_stage
from gatecast.plans.limits import UNSORTED_CATEGORIES
from gatecast.plans.lookup import BUSY_KEYS, LookupTable, look_up
from gatecast.plans.ranking import running_total
from gatecast.plans.staging import stage
from gatecast.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class CategoryIndex:
    """Zero-based category indices per column, ordered by descending frequency, then by code point.

    ``table`` has columns ``column_name, category, category_no, n_rows``. ``n_categories`` and
    ``n_bytes`` hold each column's cardinality and total category size in bytes, in column order.
    """

    table: DataFrame
    n_categories: Mapping[str, int]
    n_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """Index the non-null values of the given string ``columns``."""
        return cls.from_counts(stage(value_counts(df, columns), "counts"), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """Build the index from a ``value_counts`` table, which is scanned twice."""
        counts = counts.where("category IS NOT NULL")
        n_categories = dict.fromkeys(columns, 0)
        n_bytes = dict.fromkeys(columns, 0)
        sizes = counts.groupBy("column_name").agg(
            count("*"), F.sum(octet_length("category"))
        )
        for column, cardinality, total_bytes in sizes.collect():
            n_categories[column], n_bytes[column] = cardinality, total_bytes
        ranked = running_total(
            counts,
            by=["column_name"],
            order=[desc("n_rows"), "category"],
            max_rows=sum(n_categories.values()),
        )
        table = ranked.selectExpr(
            "column_name", "category", "int(running - 1) AS category_no", "n_rows"
        )
        return cls(stage(table, "categories"), n_categories, n_bytes)

    @property
    def outputs(self) -> dict[str, str]:
        """Mapping from each index column name, ``<column>_index``, to its categorical column."""
        return {f"{column}_index": column for column in self.n_categories}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the index columns. Null and unseen categories get a null index."""
        return look_up(
            df, {name: (quoted(c), self._of(c)) for name, c in self.outputs.items()}
        )

    def restore(self, indexed: DataFrame) -> DataFrame:
        """Add the categorical columns back from their indices. A null index maps to null."""
        tables = {column: self._of(column) for column in self.n_categories}
        reverse = {
            column: LookupTable(
                table.entries.select("category_no", "category"),
                table.n_entries,
                table.payload_bytes,
            )
            for column, table in tables.items()
        }
        return look_up(
            break_codegen_stage(indexed),
            {c: (quoted(name), reverse[c]) for name, c in self.outputs.items()},
        )

    def stage(self, indexed: DataFrame) -> DataFrame:
        """Stage indexed rows, packing the indices to reduce per-column write overhead."""
        indices = (f"coalesce({quoted(name)}, -1)" for name in self.outputs)
        words, unpacked = packed("_numbers", indices, max(self.n_categories.values()))
        staged = stage(
            indexed.withColumns({w: expr(sql) for w, sql in words.items()}).drop(
                *self.outputs
            ),
            "indexed",
        )
        decoded = {
            name: expr(f"nullif({sql}, -1)")
            for name, sql in zip(self.outputs, unpacked, strict=True)
        }
        return staged.withColumns(decoded).select(*map(quoted, indexed.columns))

    def cluster(self, indexed: DataFrame, tie_breaker: str) -> DataFrame:
        """Sort indexed rows by the highest-cardinality column if it exceeds ``UNSORTED_CATEGORIES``.

        Partial aggregation is more effective when each task sees few categories, so this shuffle
        avoids a larger one in every later pass. ``tie_breaker`` spreads a hot key across partitions.
        """
        name, column = max(
            self.outputs.items(), key=lambda output: self.n_categories[output[1]]
        )
        if self.n_categories[column] <= UNSORTED_CATEGORIES.of(indexed.sparkSession):
            return indexed
        return indexed.orderBy(name, tie_breaker)

    def count_unseen(self) -> Column:
        """Return an expression that counts the unseen non-null categories in each indexed row."""
        unseen = (
            f"{quoted(c)} IS NOT NULL AND {quoted(n)} IS NULL"
            for n, c in self.outputs.items()
        )
        return expr(" + ".join(f"int({condition})" for condition in unseen))

    def _of(self, column: str) -> LookupTable:
        entries = self.table.where(f"column_name = {text(column)}").select(
            "category", "category_no"
        )
        most_frequent = entries.where(f"category_no < {BUSY_KEYS}").select("category")
        return LookupTable(
            entries, self.n_categories[column], self.n_bytes[column], most_frequent
        )


@dataclass(frozen=True)
class Encoder:
    """Defines the vector layout: one slot per numeric column, then a one-hot block per categorical column.

    ``drop_last`` omits each column's least frequent category so that its block does not sum to a
    constant. Dropped and unseen categories are encoded as an all-zero block.
    """

    numeric: Sequence[str]
    index: CategoryIndex
    drop_last: bool = True

    @property
    def blocks(self) -> dict[str, range]:
        """The slot range of each categorical column."""
        blocks, start = {}, len(self.numeric)
        for column, n_categories in self.index.n_categories.items():
            n_slots = max(n_categories - 1, 0) if self.drop_last else n_categories
            blocks[column] = range(start, start + n_slots)
            start += n_slots
        return blocks

    @property
    def width(self) -> int:
        """The number of slots."""
        return len(self.numeric) + sum(map(len, self.blocks.values()))

    def slots(self) -> DataFrame:
        """Return ``slot, column_name, category``, mapping each slot to its source column and category."""
        numeric = create_local_dataframe(
            self.index.table.sparkSession,
            ((slot, column, None) for slot, column in enumerate(self.numeric)),
            "slot int, column_name string, category string",
        )
        cases = " ".join(
            f"WHEN {text(column)} THEN IF(category_no < {len(block)}, {block.start}, NULL)"
            for column, block in self.blocks.items()
        )
        one_hot = self.index.table.selectExpr(
            f"CASE column_name {cases} END + category_no AS slot",
            "column_name",
            "category",
        )
        return numeric.unionByName(one_hot.where("slot IS NOT NULL"))

    def assemble(self, indexed: DataFrame, norm: float | None = None) -> Vectors:
        """Assemble feature vectors from the numeric columns and category indices."""
        blocks = dict(zip(self.index.outputs, self.blocks.values(), strict=True))
        return assemble(indexed, self.numeric, blocks, norm)


def assemble(
    df: DataFrame,
    numeric: Sequence[str],
    one_hot: Mapping[str, range] | None = None,
    norm: float | None = None,
) -> Vectors:
    """Assemble vectors from the ``numeric`` columns and a one-hot block for each index column.

    If ``norm`` is p, each vector is divided by its p-norm. Normalization is per row, not per
    column: signs are preserved and zero vectors are unchanged.
    """
    slots = [str(slot) for slot in range(len(numeric))]
    values = [_require_non_null(column) for column in numeric]
    width = len(numeric)
    for index_column, block in (one_hot or {}).items():
        slots.append(f"{block.start} + {quoted(index_column)}")
        values.append(f"IF({quoted(index_column)} < {len(block)}, 1D, 0D)")
        width += len(block)

    # The JVM does not JIT-compile large generated methods, so emit each value expression only once.
    names = [f"_value_{i}" for i in range(len(values))]
    rows = df.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in zip(names, values, strict=True))
    )
    slot_exprs = [
        f"IF({name} = 0, -1, {slot})" for name, slot in zip(names, slots, strict=True)
    ]
    value_exprs = names
    if norm is not None:
        rows = rows.selectExpr(
            "*", f"greatest({_p_norm(names, norm)}, {sys.float_info.min}D) AS _norm"
        )
        value_exprs = [f"{name} / _norm" for name in names]
    slot_columns, value_columns = zip(*position_columns(len(values)), strict=True)
    positional = rows.selectExpr(
        *map(quoted, df.columns),
        f"array_remove({array(slot_exprs)}, -1) AS slots",
        f"array_remove({array(value_exprs)}, 0D) AS slot_values",
        *(
            f"{sql} AS {name}"
            for sql, name in zip(
                slot_exprs + value_exprs, slot_columns + value_columns, strict=True
            )
        ),
    )
    rows = positional.drop(*slot_columns, *value_columns)
    return Vectors(
        rows,
        width,
        len(values),
        one_hot_blocks=tuple((one_hot or {}).values()),
        placed=positional,
    )


def find_unseen_categories(
    df: DataFrame, reference: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``value_counts`` for non-null values that are absent from the same column of ``reference``."""
    counts = value_counts(df, columns).where("category IS NOT NULL")
    return counts.join(
        value_counts(reference, columns), ["column_name", "category"], "left_anti"
    )


def _require_non_null(column: str) -> str:
    """Return SQL that casts the column to a non-nullable double. Null and NaN fail the job."""
    value = f"double({quoted(column)})"
    error_message = text(f"fill the gaps in {column} before encoding it")
    return f"coalesce(IF({value} < double('inf'), {value}, raise_error({error_message})), 0D)"


def _p_norm(values: Sequence[str], p: float) -> str:
    if p == 1:
        return " + ".join(f"abs({value})" for value in values)
    return (
        f"pow({' + '.join(f'pow(abs({value}), {p}D)' for value in values)}, {1 / p}D)"
    )
