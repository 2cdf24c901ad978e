"""A random forest trained with Spark ML and scored as a plain SQL expression, which also works in array functions."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, lit, transform, when

from peerlens.functions.literals import literal
from peerlens.storage.scratch import materialize, scoped_scratch

# Matches a split or a leaf in a tree's ``toDebugString``, which lists nodes in preorder.
_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\S+)"
)
_NODES_SCHEMA = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)


@dataclass(frozen=True)
class Forest:
    """A forest flattened into one node array, which keeps the query plan small regardless of model size.

    A split stores its child indices in ``low`` and ``high``. A leaf points to itself and has a ``vote`` of 0 or 1.
    """

    nodes: Sequence[dict]
    roots: Sequence[int]
    depth: int

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "Forest":
        nodes = []
        roots = [
            _add_subtree(_DEBUG_NODE_PATTERN.finditer(tree.toDebugString), nodes)
            for tree in model.trees
        ]
        return cls(nodes, roots, model.getMaxDepth())

    def scores(self, feature_rows: Column | str) -> Column:
        """Return the fraction of trees that predict 1 for each feature array in ``feature_rows``."""
        nodes = literal(self.nodes, _NODES_SCHEMA)
        roots = literal(self.roots, "array<int>")

        def score(features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return nodes[
                    when(features[node.feature] <= node.threshold, node.low).otherwise(
                        node.high
                    )
                ]

            def add_vote(votes: Column, root: Column) -> Column:
                return (
                    votes
                    + aggregate(
                        array_repeat(root, self.depth), nodes[root], descend
                    ).vote
                )

            return aggregate(roots, lit(0.0), add_vote) / len(self.roots)

        return transform(feature_rows, score)


def fit_forest(
    examples: DataFrame, *, trees: int, depth: int, max_examples: int, seed: int = 0
) -> Forest:
    """Fit on ``features`` (doubles) and ``label`` (0 or 1) of at most ``max_examples`` rows with the lowest ``draw``.

    Rows are sorted so that the model does not depend on partitioning. With no examples, it always predicts 1.
    """
    with scoped_scratch(examples.sparkSession):
        sample = materialize(
            examples.orderBy("draw", "label").limit(max_examples), "examples"
        )
        if sample.isEmpty():
            return Forest([{"vote": 1.0}], [0], 0)
        sample = sample.coalesce(1).sortWithinPartitions("draw", "label")
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
        )
        return Forest.of(
            classifier.fit(
                sample.withColumn("features", array_to_vector(col("features")))
            )
        )


def _add_subtree(matches: Iterator[re.Match], nodes: list[dict]) -> int:
    match, node_id = next(matches), len(nodes)
    if match["vote"]:
        nodes.append({"low": node_id, "high": node_id, "vote": float(match["vote"])})
    else:
        nodes.append(
            {"feature": int(match["feature"]), "threshold": float(match["threshold"])}
        )
        nodes[node_id] |= {
            "low": _add_subtree(matches, nodes),
            "high": _add_subtree(matches, nodes),
        }
    return node_id
