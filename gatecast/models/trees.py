"""Node representation and prediction for regression trees and forests."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gatecast.functions.sql import numeric_array_literal, struct
from gatecast.operators.vectors import slot_value_expr
from gatecast.plans.codegen import break_codegen_stage, with_columns_batched
from gatecast.sources.tables import create_local_dataframe

ROOT_ID = 1
NODE_SCHEMA = (
    "tree_no int, node_id int, slot int, threshold double, n_rows bigint, prediction double,"
    " gain double"
)

# Models with at most this many nodes are inlined as nested IF expressions.
MAX_INLINED_NODES = 2048

# Spark splits a long expression into methods small enough for the JVM to compile only if it contains a lambda.
ZERO_BY_LAMBDA = "transform(array(0D), zero -> zero)[0]"


class Node(NamedTuple):
    """A node's training statistics and split. Leaves have no split.

    Node ``i`` sends a row to node ``2i`` if its value in ``slot`` is at most ``threshold``, and
    otherwise to ``2i + 1``. ``gain`` is the split's reduction in squared error.
    """

    n_rows: int
    label_sum: float
    slot: int | None = None
    threshold: float | None = None
    gain: float | None = None

    @property
    def prediction(self) -> float:
        """The mean label of the node's training rows."""
        return self.label_sum / self.n_rows


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of one or more regression trees whose predictions are averaged."""

    trees: Sequence[Tree]

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        get_value_expr: Callable[[int], str] | None = None,
    ) -> DataFrame:
        """Add a prediction column, using generated code unless the model is too large to inline.

        ``get_value_expr`` returns SQL that reads a slot directly. Without it, the row's slots are searched.
        """
        slot_counts = Counter(
            node.slot for tree in self.trees for node in tree.values()
        )
        if slot_counts.total() > MAX_INLINED_NODES:
            return df.withColumn(output_col, self.prediction())
        slot_cols = {
            slot: f"_slot_{slot}"
            for slot, _ in slot_counts.most_common(17)
            if slot is not None and not get_value_expr
        }

        def subtree_expr(tree: Tree, i: int = ROOT_ID) -> str:
            if (slot := tree[i].slot) is None:
                return f"{tree[i].prediction}D"
            value = (
                get_value_expr(slot)
                if get_value_expr
                else slot_cols.get(slot) or slot_value_expr(str(slot))
            )
            return f"IF({value} > {tree[i].threshold}D, {subtree_expr(tree, 2 * i + 1)}, {subtree_expr(tree, 2 * i)})"

        df = with_columns_batched(
            break_codegen_stage(df),
            {col: slot_value_expr(str(slot)) for slot, col in slot_cols.items()},
            16,
        )
        total = " + ".join([ZERO_BY_LAMBDA, *map(subtree_expr, self.trees)])
        return df.withColumn(output_col, expr(f"({total}) / {len(self.trees)}D")).drop(
            *slot_cols.values()
        )

    def prediction(self) -> Column:
        """Return a prediction expression that stores the nodes in array literals, bounded by the hyperparameters."""
        nodes = {
            (tree_idx, i): node
            for tree_idx, tree in enumerate(self.trees)
            for i, node in sorted(tree.items())
        }
        indices = {key: idx for idx, key in enumerate(nodes)}

        # A leaf is its own left child and always branches left, so all traversals can run to the same depth.
        left_children = (
            indices.get((tree_idx, 2 * i), idx)
            for (tree_idx, i), idx in indices.items()
        )
        bindings = {
            "values": "map_from_arrays(slots, slot_values)",
            "roots": numeric_array_literal(
                (indices[tree_idx, ROOT_ID] for tree_idx in range(len(self.trees))),
                "INT",
            ),
            "lefts": numeric_array_literal(left_children, "INT"),
            "slots": numeric_array_literal(
                (node.slot or 0 for node in nodes.values()), "INT"
            ),
            "thresholds": numeric_array_literal(
                inf if node.slot is None else node.threshold for node in nodes.values()
            ),
            "means": numeric_array_literal(node.prediction for node in nodes.values()),
        }
        child = "_walk.lefts[place] + int(coalesce(_walk.values[_walk.slots[place]], 0D) > _walk.thresholds[place])"
        depth = max(i for _, i in nodes).bit_length() - 1
        leaf = f"aggregate(array_repeat(0, {depth}), root, (place, level) -> {child})"
        total = (
            f"aggregate(_walk.roots, 0D, (total, root) -> total + _walk.means[{leaf}])"
        )
        return expr(
            f"transform(array({struct(bindings)}), _walk -> {total})[0] / {len(self.trees)}"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node."""
        rows = (
            (
                tree_idx,
                node_id,
                node.slot,
                node.threshold,
                node.n_rows,
                node.prediction,
                node.gain,
            )
            for tree_idx, tree in enumerate(self.trees)
            for node_id, node in tree.items()
        )
        return create_local_dataframe(spark, rows, NODE_SCHEMA)
