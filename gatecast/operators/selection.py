"""Univariate feature selection using the regression F-test.

Slots are scored once, using only their non-zero values, and all rules share the scores. Scores
and selections are kept as DataFrames, so there is no limit on vector width.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gatecast.functions.sql import array, quoted, struct, text
from gatecast.functions.statistics import f_test_p_value, is_non_constant
from gatecast.operators.vectors import VECTOR_COLUMNS, Vectors
from gatecast.plans.lookup import LookupTable
from gatecast.plans.ranking import running_total
from gatecast.plans.staging import stage
from gatecast.sources.tables import create_local_dataframe

# Each rule's threshold for the p-value at rank ``running`` among ``m`` slots: false positive
# rate, false discovery rate (Benjamini-Hochberg) and family-wise error rate (Bonferroni).
SELECTION_RULES = {
    "fpr": "p_value < {alpha}D",
    "fdr": "p_value <= {alpha}D * running / {m}",
    "fwe": "p_value < {alpha}D / {m}",
}
SELECTORS = tuple(SELECTION_RULES)

# A squared correlation this close to 1 is indistinguishable from 1 in double precision.
PERFECT_FIT = 1 - 1e-14


def f_scores(vectors: Vectors, label: str) -> DataFrame:
    """Return ``slot, f_value, p_value`` for each slot that can be tested against the non-null ``label``.

    Constant slots are omitted. The result is empty if the label is constant or there are fewer
    than three rows.
    """
    y = f"double({quoted(label)})"
    n, y_mean, y_variance, y_varies = vectors.rows.selectExpr(
        "count(*)", f"avg({y})", f"var_pop({y})", is_non_constant(y)
    ).first()
    if n < 3 or not y_varies:
        empty_df = vectors.entries().where("false")
        return empty_df.selectExpr("slot", "value AS f_value", "value AS p_value")

    # A slot's sum of squares is the within-group term of its non-zeros plus the between-group term
    # of non-zeros and zeros. Zeros add nothing to the sum of products because the label is centred.
    sxx = f"count(*) * (var_pop(value) + pow(avg(value), 2) * ({n} - count(*)) / {n})"
    return (
        vectors.entries(f"{y} - {y_mean}D AS centred")
        .groupBy("slot")
        .agg(
            expr(f"count(*) < {n} OR {is_non_constant('value')} AS slot_varies"),
            expr(
                f"try_divide(pow(sum(value * centred), 2), {sxx} * {n * y_variance}D) AS r2"
            ),
        )
        .where("slot_varies")
        .selectExpr(
            "slot",
            f"IF(r2 < {PERFECT_FIT}D, r2 / (1 - r2) * {n - 2}, double('inf')) AS f_value",
        )
        .selectExpr("*", f"{f_test_p_value('f_value', n - 2)} AS p_value")
    )


@dataclass(frozen=True)
class Selection:
    """The slots selected by each selector.

    ``kept`` has columns ``selector, slot, kept_no, f_value``, where ``kept_no`` reindexes a selector's
    slots from 0 in ascending order. ``sizes`` holds the number of selected slots per selector.
    """

    kept: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        vectors: Vectors,
        label: str,
        selectors: Sequence[str] = SELECTORS,
        alpha: float = 0.05,
    ) -> "Selection":
        """Score the slots against ``label`` and apply the selectors at significance level ``alpha``."""
        scores = stage(f_scores(vectors, label), "scores")
        return cls.from_scores(scores, vectors.width, selectors, alpha)

    @classmethod
    def from_scores(
        cls,
        scores: DataFrame,
        width: int,
        selectors: Sequence[str] = SELECTORS,
        alpha: float = 0.05,
    ) -> "Selection":
        """Rank slots by p-value and, for each rule, select up to the last one that meets its threshold."""
        candidates = scores.where(f"p_value <= {alpha}D").selectExpr(
            f"explode({array(map(text, selectors))}) AS selector", "*"
        )
        max_rows = width * len(selectors)
        ranked = running_total(
            candidates, by=["selector"], order=["p_value", "slot"], max_rows=max_rows
        )
        rules = {
            name: SELECTION_RULES[name].format(alpha=alpha, m=width)
            for name in selectors
        }
        cutoffs = (
            ranked.where(_build_selector_predicate(rules))
            .groupBy("selector")
            .max("running", "p_value")
        )

        sizes = dict.fromkeys(selectors, 0)
        predicates = dict.fromkeys(selectors, "false")
        for selector, rank, p_value in cutoffs.collect():
            sizes[selector], predicates[selector] = rank, f"p_value <= {p_value}D"
        selected = running_total(
            candidates.where(_build_selector_predicate(predicates)),
            by=["selector"],
            order=["slot"],
            max_rows=sum(sizes.values()),
        ).selectExpr("selector", "slot", "int(running - 1) AS kept_no", "f_value")
        return cls(stage(selected, "selection"), sizes)

    @classmethod
    def of_all(cls, vectors: Vectors, selector: str = "none") -> "Selection":
        """Create a selection with a single selector that selects every slot."""
        selected = vectors.rows.sparkSession.range(vectors.width).selectExpr(
            f"{text(selector)} AS selector",
            "int(id) AS slot",
            "int(id) AS kept_no",
            "double(NULL) AS f_value",
        )
        return cls(selected, {selector: vectors.width})

    @cached_property
    def slots(self) -> dict[str, np.ndarray]:
        """Each selector's sorted slots, collected to label MLlib model weights, which take twice the memory."""
        selected = (
            self.kept.select("selector", "slot").toArrow().sort_by("slot").to_pandas()
        )
        return {
            name: selected.slot[selected.selector == name].to_numpy()
            for name in self.sizes
        }

    def feature_counts(self, width: int) -> DataFrame:
        """Return ``selector, n_features``, starting with a ``none`` row for the ``width`` before selection."""
        counts = {"none": width, **self.sizes}
        return create_local_dataframe(
            self.kept.sparkSession, counts.items(), "selector string, n_features int"
        )

    def only(self, selectors: Sequence[str]) -> "Selection":
        """Return the selection filtered to the given selectors."""
        selected = self.kept.where(col("selector").isin(list(selectors)))
        return Selection(
            selected, {selector: self.sizes[selector] for selector in selectors}
        )

    def numbers_by_slot(self) -> LookupTable:
        """Return a ``slot, numbers`` lookup of each selected slot's ``kept_no`` per selector (null if dropped)."""
        indices = array(
            f"max(kept_no) FILTER (WHERE selector = {text(selector)})"
            for selector in self.sizes
        )
        entries = self.kept.groupBy("slot").agg(expr(f"{indices} AS numbers"))
        n_entries = sum(self.sizes.values())
        return LookupTable(
            entries, n_entries, payload_bytes=n_entries * 8 * len(self.sizes)
        )

    def transform(self, vectors: Vectors) -> DataFrame:
        """Return each row once per selector, with its sliced vector in ``selector, width, kept_nos, slot_values``.

        Values are not renormalized, and rows with no selected slots are retained.
        """
        joined, lookup_columns = vectors.look_up(self.numbers_by_slot())
        selectors = array(
            struct({"_no": str(i), "selector": text(selector), "width": str(size)})
            for i, (selector, size) in enumerate(self.sizes.items())
        )
        indices = [f"{column}[_no]" for column in lookup_columns]
        values = (
            f"IF({index} IS NULL, 0D, slot_values[{i}])"
            for i, index in enumerate(indices)
        )
        return joined.selectExpr("*", f"inline({selectors})").selectExpr(
            *(
                quoted(column)
                for column in vectors.rows.columns
                if column not in VECTOR_COLUMNS
            ),
            "selector",
            "width",
            f"array_compact({array(indices)}) AS kept_nos",
            f"array_remove({array(values)}, 0D) AS slot_values",
        )

    def cut(self, vectors: Vectors, selector: str) -> Vectors:
        """Slice the vectors to one selector's slots, reindexed by ``kept_no``."""
        rows = self.only([selector]).transform(vectors).drop("selector", "width")
        return Vectors(
            rows.withColumnRenamed("kept_nos", "slots"),
            self.sizes[selector],
            vectors.max_active,
        )


def _build_selector_predicate(conditions: Mapping[str, str]) -> str:
    return " OR ".join(
        f"selector = {text(name)} AND {sql}" for name, sql in conditions.items()
    )
