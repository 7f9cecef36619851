"""Decision trees and random forests.

Models are trained with MLlib and stored as a human-readable node table with feature names and
category values. Scoring uses only built-in Spark SQL expressions.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rowcast.frames import cached, create_local_dataframe
from rowcast.functions.values import flag, quoted, text_sql
from rowcast.operators.features.dictionaries import fit_dictionary
from rowcast.operators.features.encoding import Features
from rowcast.operators.splits import DEFAULT_SEED
from rowcast.storage import make_run_path

MAX_BINS = 32
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000
ROOT_NODE_ID = 1
NODE_SCHEMA = (
    "tree_id int, node_id int, n_rows bigint, mean_label double, "
    "feature string, threshold double, left_values array<string>, gain double"
)


@dataclass(frozen=True)
class Node:
    """A tree node with statistics of its training rows (from the bootstrap sample in a forest).

    Node ``n`` routes a row to child ``2n`` if its ``feature`` is at most ``threshold`` or is in
    ``left_values``, and to ``2n + 1`` otherwise. ``gain`` is the split's impurity reduction per
    row. All split fields are None for a leaf.
    """

    tree_id: int
    node_id: int
    n_rows: int
    mean_label: float
    feature: str | None = None
    threshold: float | None = None
    left_values: Sequence[str] | None = None
    gain: float | None = None

    @property
    def goes_left_sql(self) -> str:
        if self.left_values is None:
            return f"{quoted(self.feature)} <= {self.threshold}D"
        return f"string({quoted(self.feature)}) IN ({', '.join(map(text_sql, self.left_values))})"


class TreeEnsemble:
    """A fitted decision tree or random forest."""

    def __init__(self, nodes: Sequence[Node]):
        self._nodes = dict(
            sorted(((node.tree_id, node.node_id), node) for node in nodes)
        )
        self._roots = [
            node for node in self._nodes.values() if node.node_id == ROOT_NODE_ID
        ]

    def leaf(self, tree_id: int = 0) -> Column:
        """Return each row's 0-based leaf index in the given tree, numbered left to right."""
        leaf_ids = [
            n.node_id
            for n in self._nodes.values()
            if n.tree_id == tree_id and not n.feature
        ]
        # A node ID's bits encode its path, so sorting by binary string orders leaves left to right.
        leaf_indices = {
            node_id: str(index)
            for index, node_id in enumerate(sorted(leaf_ids, key=bin))
        }
        return F.expr(self._descend_sql(tree_id, ROOT_NODE_ID, leaf_indices))

    def mean_label(self) -> Column:
        """Return the mean training label of each row's leaf, averaged over the trees.

        For a binary label, this is the probability of class 1.
        """
        means_by_tree: dict[int, dict[int, str]] = {
            root.tree_id: {} for root in self._roots
        }
        for node in self._nodes.values():
            means_by_tree[node.tree_id][node.node_id] = f"{node.mean_label}D"
        tree_exprs = [
            self._descend_sql(tree_id, ROOT_NODE_ID, means)
            for tree_id, means in means_by_tree.items()
        ]
        if len(tree_exprs) == 1:
            return F.expr(tree_exprs[0])
        # A plain sum of all trees generates one method too large for the JVM to compile. Repeating
        # each tree triggers subexpression elimination, which generates a separate method per tree.
        sum_sql = " + ".join(f"greatest({expr}, {expr})" for expr in tree_exprs)
        return F.expr(f"({sum_sql}) / {len(tree_exprs)}")

    def predicted_class(self) -> Column:
        """Return 1 where the probability of class 1 exceeds 0.5, otherwise 0."""
        return flag(self.mean_label() > 0.5)

    def importances(self) -> dict[str, float]:
        """Return each split feature's impurity reduction, normalised per tree and then averaged."""
        splits = [node for node in self._nodes.values() if node.feature]
        gain_by_tree, importances = Counter(), Counter()
        for node in splits:
            gain_by_tree[node.tree_id] += node.gain * node.n_rows
        for node in splits:
            importances[node.feature] += (
                node.gain * node.n_rows / gain_by_tree[node.tree_id] / len(gain_by_tree)
            )
        return dict(importances)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with one column per ``Node`` field."""
        return create_local_dataframe(
            spark, map(astuple, self._nodes.values()), NODE_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table as Parquet to ``path``, which must not already exist."""
        self.to_frame(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            [
                Node(*row)
                for row in spark.read.schema(NODE_SCHEMA).parquet(path).collect()
            ]
        )

    def _descend_sql(
        self, tree_id: int, node_id: int, leaf_values: Mapping[int, str]
    ) -> str:
        node = self._nodes[tree_id, node_id]
        if node.feature is None:
            return leaf_values[node_id]
        left, right = (
            self._descend_sql(tree_id, 2 * node_id + offset, leaf_values)
            for offset in (0, 1)
        )
        return f"if({node.goes_left_sql}, {left}, {right})"


class TreeTrainer:
    """Fits multiple tree models on the same cached training data. Created by ``tree_grower``."""

    def __init__(
        self,
        training_df: DataFrame,
        features: Features,
        values: Mapping[str, list[str]],
        n_rows: int,
    ):
        self._examples = training_df
        self._names = (*features.categorical, *features.numeric)
        self._values = values
        self._n_rows = n_rows

    def tree(self, max_depth: int, seed: int = DEFAULT_SEED) -> TreeEnsemble:
        """Fit a decision tree classifier for a 0/1 label using Gini impurity."""
        return self._grow(DecisionTreeClassifier(maxDepth=max_depth, seed=seed))

    def forest(
        self, n_trees: int, max_depth: int, seed: int = DEFAULT_SEED
    ) -> TreeEnsemble:
        """Fit a random forest of bootstrapped Gini trees, sampling sqrt(n_features) per split."""
        estimator = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        return self._grow(estimator, n_trees)

    def regression_tree(self, max_depth: int, seed: int = DEFAULT_SEED) -> TreeEnsemble:
        """Fit a regression tree for a numeric label using variance reduction."""
        return self._grow(DecisionTreeRegressor(maxDepth=max_depth, seed=seed))

    def _grow(self, estimator: Estimator, n_trees: int = 1) -> TreeEnsemble:
        if self._n_rows == 0:
            return TreeEnsemble(
                [Node(tree_id, ROOT_NODE_ID, 0, 0.0) for tree_id in range(n_trees)]
            )
        estimator.setMaxBins(max([MAX_BINS, *map(len, self._values.values())]))
        is_regression = isinstance(estimator, DecisionTreeRegressor)
        label = "label" if is_regression else _as_nominal("label", 2)
        model = estimator.fit(self._examples.select("features", label))
        mllib_nodes = _extract_model_nodes(self._examples.sparkSession, model)

        nodes = []
        stack = [(tree_id, 0, ROOT_NODE_ID) for tree_id in range(n_trees)]
        while stack:
            tree_id, mllib_id, node_id = stack.pop()
            mllib_node = mllib_nodes[tree_id, mllib_id]
            nodes.append(self._named_node(mllib_node, tree_id, node_id, is_regression))
            if nodes[-1].feature:
                stack.append((tree_id, mllib_node.leftChild, 2 * node_id))
                stack.append((tree_id, mllib_node.rightChild, 2 * node_id + 1))
        return TreeEnsemble(nodes)

    def _named_node(
        self, mllib_node: Row, tree_id: int, node_id: int, is_regression: bool
    ) -> Node:
        # impurityStats is [count, sum, sum of squares] for regression, otherwise per-class counts.
        stats = [*mllib_node.impurityStats, 0.0]
        n_rows = round(stats[0] if is_regression else sum(stats))
        base_fields = (tree_id, node_id, n_rows, stats[1] / max(n_rows, 1))
        if mllib_node.leftChild < 0:
            return Node(*base_fields)
        feature = self._names[mllib_node.split.featureIndex]
        split_values = mllib_node.split.leftCategoriesOrThreshold
        if mllib_node.split.numCategories < 0:
            return Node(
                *base_fields, feature, threshold=split_values[0], gain=mllib_node.gain
            )
        left_values = sorted(self._values[feature][int(code)] for code in split_values)
        return Node(
            *base_fields, feature, left_values=left_values, gain=mllib_node.gain
        )


@contextmanager
def tree_grower(
    rows: DataFrame, features: Features, label: str = "label", key: Sequence[str] = ()
) -> Iterator[TreeTrainer]:
    """Yield a ``TreeTrainer`` whose training data stays cached until the context exits.

    ``rows`` must have no missing values. Categorical features are treated as nominal rather than
    one-hot encoded, so a split can route any subset of their values to the left child.

    MLlib samples per partition, so rows are repartitioned and sorted by a hash of their values to
    make training independent of file layout and core count. ``key`` columns are added to the hash
    to distribute otherwise identical rows across partitions.
    """
    required_cols = [label, *features.categorical, *features.numeric]
    n_rows = rows.count()
    partitioned_df = (
        rows.select(*required_cols, xxhash64(*key, *required_cols).alias("_hash"))
        .repartition(max(MIN_PARTITIONS, n_rows // ROWS_PER_PARTITION), "_hash")
        .sortWithinPartitions("_hash")
    )
    with cached(partitioned_df.select(required_cols)) as cached_df:
        dictionary = fit_dictionary(cached_df, features.categorical)
        code_cols = {name: f"_code_{name}" for name in features.categorical}
        encoded_df = dictionary.encode(cached_df, code_cols).select(
            col(label).alias("_label"),
            *[
                _as_nominal(code_col, dictionary.sizes[name])
                for name, code_col in code_cols.items()
            ],
            *features.numeric,
        )
        assembler = VectorAssembler(
            inputCols=encoded_df.columns[1:], outputCol="_features"
        )
        training_df = assembler.transform(encoded_df).selectExpr(
            "_features AS features", "_label AS label"
        )
        yield TreeTrainer(training_df, features, dictionary.values(), n_rows)


def _extract_model_nodes(
    spark: SparkSession, model: Model
) -> dict[tuple[int, int], Row]:
    """Return nodes keyed by (tree ID, MLlib node ID). PySpark only exposes them in saved models."""
    path = make_run_path(spark, "trees")
    model.save(path)
    model_df = spark.read.parquet(f"{path}/data")
    is_forest = "treeID" in model_df.columns
    nodes_df = (
        model_df.selectExpr("treeID", "nodeData.*")
        if is_forest
        else model_df.selectExpr("0", "*")
    )
    return {(node[0], node.id): node for node in nodes_df.collect()}


def _as_nominal(name: str, n_values: int) -> Column:
    """Attach MLlib metadata that marks an index-encoded column as categorical."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_values}}
    return col(name).cast("double").alias(name, metadata=metadata)
