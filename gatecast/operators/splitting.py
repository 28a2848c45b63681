"""Train/test splits and cross-validation folds.

Both split methods use hashing instead of a random number generator. Assignments are therefore
independent of partitioning and row order, and deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatecast.functions.sql import quoted

BUCKETS = 10_000
RECORD_ID = "record_id"
IS_TRAIN = "side = 'train'"
IS_TEST = "side = 'test'"


def with_record_id(distinct_rows: DataFrame) -> DataFrame:
    """Add a full-row hash as an ID, so rows stay distinguishable if later steps make their values equal."""
    hash_inputs = ", ".join(
        f"{c}, {c} IS NULL" for c in map(quoted, distinct_rows.columns)
    )
    return distinct_rows.withColumn(RECORD_ID, expr(f"xxhash64({hash_inputs})"))


@dataclass(frozen=True)
class Splitter:
    """Adds ``bucket``, ``side`` (train or test) and ``fold`` (null for test rows)."""

    train_share: float = 0.7
    n_folds: int = 3
    seed: int = 10

    def at_random(self, df: DataFrame) -> DataFrame:
        """Split pseudo-randomly on a seeded hash of ``record_id``, ignoring all other columns."""
        return self._assign(df, f"xxhash64({self.seed}, {RECORD_ID})")

    def by_key(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign rows with equal keys to the same split, using MD5 so other systems can reproduce it."""
        hash_inputs = ", ".join(f"coalesce(string({quoted(key)}), '')" for key in keys)
        digest = f"md5(concat_ws('|', '{self.seed}', {hash_inputs}))"
        return self._assign(df, f"bigint(conv(left({digest}, 8), 16, 10))")

    def _assign(self, df: DataFrame, hash_expr: str) -> DataFrame:
        is_train = f"bucket < {round(self.train_share * BUCKETS)}"
        return df.selectExpr(
            "*", f"int(pmod({hash_expr}, {BUCKETS})) AS bucket"
        ).selectExpr(
            "*",
            f"IF({is_train}, 'train', 'test') AS side",
            f"IF({is_train}, bucket % {self.n_folds}, NULL) AS fold",
        )
