"""Regression trees: training with MLlib, best-first pruning, prediction and inspection."""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, unwrap_udt

from fleetgrain.concurrency import run_concurrently

MLLIB_MAX_DEPTH = 30
# Maximum number of levels a single MLlib fit may grow beyond the depth of a balanced tree.
_SPARE_LEVELS = 4
# Approximate number of rows MLlib samples to compute split thresholds, regardless of input size.
_THRESHOLD_ROWS = 10_000
# Rows per task when fitting a branch. Tasks are kept few because each reports to the Spark driver twice per level.
_BRANCH_TASK_ROWS = 20_000
_AS_LEAF = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}
_SIDES = ("leftChild", "rightChild")


class _PathStep(NamedTuple):
    """One step in a decision path: a split and the ``side`` taken."""

    side: str
    feature: int
    threshold: float

    @classmethod
    def of(cls, node: dict, side: str) -> _PathStep:
        return cls(
            side,
            node["split"]["featureIndex"],
            node["split"]["leftCategoriesOrThreshold"][0],
        )

    def condition(self, values: str) -> str:
        """Return this step's SQL predicate on the array column ``values``."""
        return f"{values}[{self.feature}] {'<=' if self.side == 'leftChild' else '>'} {self.threshold!r}d"


_Path = tuple[_PathStep, ...]


class _Branch(NamedTuple):
    """A subtree to grow ``levels`` deep at ``path``. ``rows`` is the row count at that node (unused for the root)."""

    path: _Path
    levels: int
    rows: int


def assemble_feature_vector(inputs: Sequence[str]) -> Column:
    """Assemble the input columns, which must be non-null, into an MLlib vector."""
    return array_to_vector(array(*inputs).cast("array<double>"))


class _TreeSerializer:
    """Transfers whole trees to and from the JVM as a single JSON list of MLlib ``NodeData`` records."""

    def __init__(self) -> None:
        jvm = SparkContext._gateway.jvm
        jackson = jvm.com.fasterxml.jackson
        class_name = "org.apache.spark.ml.tree.DecisionTreeModelReadWrite"
        self._json = jackson.databind.ObjectMapper().registerModule(
            jackson.module.scala.DefaultScalaModule()
        )
        self._json.configure(jackson.databind.MapperFeature.AUTO_DETECT_GETTERS, False)
        annotation = jackson.annotation
        self._json.setVisibility(
            annotation.PropertyAccessor.FIELD, annotation.JsonAutoDetect.Visibility.ANY
        )
        self._storage, self._records = (
            getattr(getattr(jvm, class_name + suffix), "MODULE$")
            for suffix in ("$", "$NodeData$")
        )
        self._list_class = jvm.java.lang.Class.forName(f"[L{class_name}$NodeData;")
        self.tree_class = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel

    def read(self, tree: JavaObject) -> list[dict]:
        """Return a tree's node records indexed by ``id``, with parents before their children."""
        return json.loads(
            self._json.writeValueAsString(self._records.build(tree.rootNode(), 0)._1())
        )

    def tree(self, records: list[dict], features: int) -> JavaObject:
        """Build a JVM tree from node records; the inverse of :meth:`read`."""
        root = self._storage.buildTreeFromNodes(
            self._json.readValue(json.dumps(records), self._list_class), "variance"
        )
        return self.tree_class("pruned_tree", root, features)


def _index_nodes_by_path(
    records: list[dict], path: _Path, place: int = 0
) -> dict[_Path, dict]:
    """Index the node at ``path`` and its descendants by path, excluding zero-weight rows from ``rawCount``."""
    node = records[place]
    nodes = {path: {**node, "rawCount": round(node["impurityStats"][0])}}
    for side in _SIDES if node["leftChild"] >= 0 else ():
        nodes |= _index_nodes_by_path(
            records, (*path, _PathStep.of(node, side)), node[side]
        )
    return nodes


def _select_best_first_splits(nodes: dict[_Path, dict], max_splits: int) -> list[_Path]:
    """Greedily select up to ``max_splits`` known splits from the root, by largest reduction in squared error."""
    selected, frontier = [], [(0.0, ())]
    while frontier and len(selected) < max_splits:
        _, path = heapq.heappop(frontier)
        if nodes[path]["leftChild"] >= 0:
            selected.append(path)
        for child in _child_paths(nodes, path):
            heapq.heappush(
                frontier, (-nodes[child]["gain"] * nodes[child]["rawCount"], child)
            )
    return selected


def _grow_best_first_tree(
    grow: Callable[[list[_Branch]], list[dict[_Path, dict]]],
    max_leaves: int,
    max_depth: int,
    min_leaf_rows: int,
    expected_depth: int,
) -> list[dict]:
    """Grow a tree best-first and return its node records.

    ``grow`` fits one or more branches from the front of a list and returns their nodes. It is called for the root,
    then for the selected splits in the last level grown, until the limits allow no further splits below them.
    """
    levels = (max_leaves - 1).bit_length() + _SPARE_LEVELS
    # The last level holds up to half of all nodes, so the root fit includes it only if the tree should reach it.
    root_levels = min(levels, max(levels - 1, expected_depth + 1), max_depth)
    nodes, fitted_depth, pending = {}, {}, [_Branch((), root_levels, 0)]
    while pending:
        for branch, subtree in zip(pending, grow(pending)):
            nodes |= subtree
            fitted_depth |= dict.fromkeys(subtree, len(branch.path) + branch.levels)
        selected, pending = _select_best_first_splits(nodes, max_leaves - 1), []
        for rank, path in enumerate(selected):
            target_depth = min(
                len(path) + min(levels, max_leaves - 1 - rank), max_depth
            )
            can_split = any(
                nodes[child]["rawCount"] >= 2 * min_leaf_rows
                for child in _child_paths(nodes, path)
            )
            if len(path) + 1 == fitted_depth[path] < target_depth and can_split:
                pending.append(
                    _Branch(path, target_depth - len(path), nodes[path]["rawCount"])
                )
    pruned_records = []

    def copy_subtree(path: _Path) -> int:
        pruned_records.append(record := {**nodes[path], "id": len(pruned_records)})
        children = _child_paths(nodes, path) if path in selected else ()
        record |= {
            child[-1].side: copy_subtree(child) for child in children
        } or _AS_LEAF
        return record["id"]

    copy_subtree(())
    return pruned_records


def _child_paths(nodes: dict[_Path, dict], path: _Path) -> list[_Path]:
    return [
        (*path, _PathStep.of(nodes[path], side))
        for side in _SIDES
        if nodes[path][side] >= 0
    ]


@contextmanager
def _branch_examples(
    examples: DataFrame, path: _Path, rows: int, total_rows: int
) -> Iterator[DataFrame]:
    """Yield all ``rows`` examples matching ``path`` with ``weight`` 1, plus a sample of the rest with weight 0.

    Zero-weight rows do not affect split statistics. They only expose the bins that are empty in this branch, so
    that MLlib places thresholds at bin edges, as it does for the root. They need only make up a third of its input.
    """
    on_path = expr(" AND ".join(step.condition("inputs") for step in path))
    examples = examples.withColumn("inputs", unwrap_udt("features")["values"])
    columns = "features", "label", on_path.cast("double").alias("weight")
    sample_size = max(_THRESHOLD_ROWS, rows // 2)
    if rows + sample_size >= total_rows:
        yield examples.select(*columns)
        return
    # The ``lot`` hash is uniformly distributed over the signed 64-bit range.
    is_sampled = col("lot") < sample_size * 2**64 // total_rows - 2**63
    cached_df = examples.filter(on_path | is_sampled).select(*columns).persist()
    try:
        # Populate the cache before coalescing, so that the filter runs at full parallelism on the source partitions.
        cached_df.write.format("noop").mode("append").save()
        yield cached_df.coalesce(max((rows + sample_size) // _BRANCH_TASK_ROWS, 1))
    finally:
        cached_df.unpersist()


class Node(NamedTuple):
    """A tree node with the label mean and variance of its ``drivers``. ``gain`` is its split's variance reduction."""

    value: float
    variance: float
    drivers: int
    feature: int | None = None
    gain: float = 0.0
    children: tuple[Node, ...] = ()

    @classmethod
    def of(cls, records: list[dict], place: int = 0) -> Node:
        """Build the subtree rooted at index ``place`` from MLlib node records."""
        node = records[place]
        stats = node["prediction"], node["impurity"], node["rawCount"]
        if node["leftChild"] < 0:
            return cls(*stats)
        children = (
            cls.of(records, node["leftChild"]),
            cls.of(records, node["rightChild"]),
        )
        return cls(*stats, node["split"]["featureIndex"], node["gain"], children)

    @property
    def depth(self) -> int:
        """The number of splits on the longest path to a leaf."""
        return max(depth for depth, _ in self.leaves())

    def leaves(self, depth: int = 0) -> list[tuple[int, Node]]:
        """Return ``(depth, leaf)`` pairs from left to right."""
        return [
            leaf for child in self.children for leaf in child.leaves(depth + 1)
        ] or [(depth, self)]

    def splits(self) -> Iterator[tuple[int, float]]:
        """Yield each split's feature index and its reduction in the sum of squared errors."""
        if self.children:
            yield self.feature, self.gain * self.drivers
        for child in self.children:
            yield from child.splits()

    def paths(self) -> Iterator[list[tuple[int, float]]]:
        """Yield each leaf's decision path, left to right, as (feature index, change in value) pairs."""
        if not self.children:
            yield []
        for child in self.children:
            for subpath in child.paths():
                yield [(self.feature, child.value - self.value), *subpath]


class TreeSeries:
    """Builds equally weighted trees with leaf and depth limits from ``features`` and ``label`` columns.

    MLlib grows trees level-wise and has no leaf limit. However, a node's best split is independent of the rest
    of the tree, so pruning a sufficiently deep MLlib tree gives the best-first tree. If more depth is needed, only
    the branches that survive pruning are extended. Extending all of them would make the node count grow with the
    data, and every task shuffles a histogram for every node. A branch's passes and tasks scale with its own row
    count rather than the tree's. This requires dense vectors and a ``lot`` hash on each row. A single branch
    uses few tasks and leaves most of the cluster idle, so up to ``parallelism`` branches are fitted concurrently.

    This class uses MLlib's JVM objects directly. Only they can assemble trees into a ``GBTRegressionModel``, and
    the Python wrappers copy every parameter on every call, which takes longer than fitting a small tree.
    """

    def __init__(
        self,
        learner: DecisionTreeRegressor,
        weight: float,
        max_leaves: int,
        max_depth: int | None,
        parallelism: int = 1,
    ) -> None:
        learner._transfer_params_to_java()
        self._learner = learner
        self._weight = float(weight)
        self._leaves = max_leaves
        self._trees = []
        self._depth_limit = min(
            max_depth or MLLIB_MAX_DEPTH, max_leaves - 1, MLLIB_MAX_DEPTH
        )
        self._at_once = parallelism
        self._features = self._rows = self._deepest = 0
        self._gateway = SparkContext._gateway
        self._records = _TreeSerializer()
        self._ensemble_class = (
            self._gateway.jvm.org.apache.spark.ml.regression.GBTRegressionModel
        )

    def __len__(self) -> int:
        return len(self._trees)

    def grow(self, examples: DataFrame) -> Node:
        """Fit the next tree and return its root."""
        min_leaf_rows = self._learner.getMinInstancesPerNode()
        expected_depth = self._deepest if self._trees else self._depth_limit
        records = _grow_best_first_tree(
            partial(self._branches, examples),
            self._leaves,
            self._depth_limit,
            min_leaf_rows,
            expected_depth,
        )
        return self._add(self._records.tree(records, self._features), Node.of(records))

    def take_next(self, model: BoostedTrees) -> Node:
        """Reuse the next tree from ``model`` instead of fitting it. The model must begin with this series' trees."""
        tree = model.ensemble._java_obj.trees()[len(self)]
        return self._add(tree, Node.of(self._records.read(tree)))

    def _add(self, tree: JavaObject, root: Node) -> Node:
        self._trees.append(tree)
        self._deepest = max(self._deepest, root.depth)
        return root

    def _branches(
        self, examples: DataFrame, pending: list[_Branch]
    ) -> list[dict[_Path, dict]]:
        fits = [
            partial(self._branch, examples, *branch)
            for branch in pending[: self._at_once]
        ]
        return (
            run_concurrently(examples.sparkSession, fits)
            if len(fits) > 1
            else [fits[0]()]
        )

    def _branch(
        self, examples: DataFrame, path: _Path, levels: int, rows: int
    ) -> dict[_Path, dict]:
        """Fit a subtree up to ``levels`` deep at ``path``. ``rows`` is that node's row count (unused for the root)."""
        base_learner = self._learner._java_obj
        learner = base_learner.copy(base_learner.extractParamMap()).setMaxDepth(levels)
        if not path:
            tree = (
                learner.setWeightCol("")
                .setMinWeightFractionPerNode(0.0)
                .fit(examples._jdf)
            )
            nodes = _index_nodes_by_path(self._records.read(tree), path)
            self._features, self._rows = tree.numFeatures(), nodes[path]["rawCount"]
            return nodes
        min_weight_fraction = (self._learner.getMinInstancesPerNode() - 0.5) / rows
        with _branch_examples(examples, path, rows, self._rows) as weighted_df:
            tree = (
                learner.setWeightCol("weight")
                .setMinWeightFractionPerNode(min_weight_fraction)
                .fit(weighted_df._jdf)
            )
        return _index_nodes_by_path(self._records.read(tree), path)

    def residuals(self, examples: DataFrame, start: int) -> DataFrame:
        """Subtract the predictions of the trees from index ``start`` onwards from each example's label."""
        if start == len(self):
            return examples
        predictions = DataFrame(
            self._assemble(self._trees[start:]).transform(examples._jdf),
            examples.sparkSession,
        )
        return predictions.selectExpr("lot", "features", "label - prediction AS label")

    def errors(self, examples: DataFrame, start: int) -> list[float]:
        """Compute the mean squared error after each tree from index ``start`` onwards, in a single pass."""
        return list(
            self._assemble(self._trees[start:]).evaluateEachIteration(
                examples._jdf, "squared"
            )
        )

    def ensemble(self, num_trees: int) -> GBTRegressionModel:
        """Assemble the first ``num_trees`` trees into a model."""
        return GBTRegressionModel(self._assemble(self._trees[:num_trees]))

    def _assemble(self, trees: Sequence[JavaObject]) -> JavaObject:
        java_trees = self._gateway.new_array(self._records.tree_class, len(trees))
        java_weights = self._gateway.new_array(self._gateway.jvm.double, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i], java_weights[i] = tree, self._weight
        return self._ensemble_class(
            "boosted_trees", java_trees, java_weights, trees[0].numFeatures()
        )


class FeatureImportance(NamedTuple):
    """A feature's split count, share of total gain and rank."""

    feature: str
    splits: int
    gain_share: float
    place: int


@dataclass(frozen=True)
class BoostedTrees:
    """A model that predicts ``intercept`` plus the weighted sum of its trees."""

    inputs: tuple[str, ...]
    intercept: float
    ensemble: GBTRegressionModel

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.ensemble.getNumTrees

    @cached_property
    def roots(self) -> list[Node]:
        """The root node of each tree."""
        serializer = _TreeSerializer()
        return [
            Node.of(serializer.read(tree)) for tree in self.ensemble._java_obj.trees()
        ]

    def predict(self, rows: DataFrame, name: str = "pred") -> DataFrame:
        """Add a prediction column to a DataFrame containing the model's input columns."""
        predictions = self.ensemble.transform(
            rows.withColumn("features", assemble_feature_vector(self.inputs))
        )
        return predictions.select(
            *rows.columns, (col("prediction") + self.intercept).alias(name)
        )

    def importances(self) -> list[FeatureImportance]:
        """Return the importance of every feature, ranked by descending split count, then by name."""
        splits, gains = Counter(), Counter()
        for root in self.roots:
            for feature, gain in root.splits():
                splits[self.inputs[feature]] += 1
                gains[self.inputs[feature]] += gain
        ranking = sorted(self.inputs, key=lambda name: (-splits[name], name))
        total_gain = gains.total() or 1.0
        return [
            FeatureImportance(name, splits[name], gains[name] / total_gain, rank)
            for rank, name in enumerate(ranking, 1)
        ]
