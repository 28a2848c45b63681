"""Helpers for building expressions as SQL strings.

Operators that repeat an expression across many columns generate SQL, because every ``Column``
method call is a separate JVM round trip and a few hundred of them take seconds.
"""

from collections.abc import Iterable, Mapping
from itertools import batched


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(elements)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct with one named field per SQL expression."""
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"


def numeric_array_literal(values: Iterable[float], element_type: str = "DOUBLE") -> str:
    """Build a constant numeric array that is a single plan node regardless of its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def packed(
    prefix: str, exprs: Iterable[str], max_abs: int
) -> tuple[dict[str, str], list[str]]:
    """Bit-pack SQL integer expressions with absolute values up to ``max_abs`` into long columns.

    Return the packed expressions by column name, and one expression to unpack each input.
    """
    bits = max_abs.bit_length() + 1
    packed_columns = {}
    unpack_exprs = []
    for i, batch in enumerate(batched(exprs, 64 // bits)):
        column, shifts = f"{prefix}_{i}", range(0, bits * len(batch), bits)
        parts = (
            f"shiftleft(bigint({sql}) & {2**bits - 1}L, {shift})"
            for sql, shift in zip(batch, shifts, strict=True)
        )
        packed_columns[column] = " | ".join(parts)
        left_aligned = (
            f"shiftleft(coalesce({column}, 0L), {64 - bits - shift})"
            for shift in shifts
        )
        unpack_exprs += (f"int(shiftright({sql}, {64 - bits}))" for sql in left_aligned)
    return packed_columns, unpack_exprs
