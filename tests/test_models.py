"""Exact neighbours, SMOTE placement, pruning invariants and ensemble scoring."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from tabsight.operators import trees


def _points(spark, n=600, seed=2):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"id": [f"p{i}" for i in range(n)], "a": rng.normal(0, 10, n), "b": rng.normal(0, 1, n),
                        "c": rng.integers(0, 2, n).astype(float)})
    pdf["y"] = (pdf.a + 3 * pdf.b + rng.normal(0, 2, n) > 4).astype(int)
    return spark.createDataFrame(pdf), pdf


def test_pruning_path_shrinks_and_importances_sum_to_one(spark):
    df, _ = _points(spark, n=1500)
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df) \
        .withColumn("label", df.y.cast("double"))
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(data)
    nodes = trees.parse_tree(model.toDebugString)
    assert len(nodes) == model.numNodes
    leaf = trees.leaf_counts(df, nodes, ["a", "b", "c"], "y")
    assert sum(v.sum() for v in leaf.values()) == 1500
    path, counts = trees.cost_complexity_path(nodes, leaf)
    sizes = [len(t.leaves) for t in path]
    alphas = [t.alpha for t in path]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == 1
    assert alphas == sorted(alphas)
    imp = trees.impurity_importances(nodes, path[0].leaves, counts, ["a", "b", "c"])
    assert sum(v for _, v, _ in imp) == pytest.approx(1.0)
    assert imp[0][0] == "a"
