"""Keep Spark's generated methods small enough to be JIT-compiled.

Whole-stage codegen fuses adjacent operators into one method. The JVM does not JIT-compile methods
over 8,000 bytes, and one lookup per vector element is enough to reach that limit.
"""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

ALL_PARTITIONS = 2**24


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing or shuffling the rows."""
    return df.coalesce(ALL_PARTITIONS)


def with_columns_batched(
    df: DataFrame, columns: Mapping[str, str], per_method: int
) -> DataFrame:
    """Add a column for each ``name: SQL`` entry, with at most ``per_method`` in each generated method."""
    for batch in batched(columns, per_method):
        df = break_codegen_stage(
            df.withColumns({name: expr(columns[name]) for name in batch})
        )
    return df
