"""Decision-tree workflow around MLlib: node tables, cost-complexity pruning,
rules and impurity importances.

MLlib grows one tree.  Its printed structure (public ``toDebugString``) is
read into a node table; a nested ``when`` expression routes each row to its
leaf, so one ``groupBy(leaf, label)`` per split gives every node's weighted
class counts.  Minimal cost-complexity pruning (Breiman's weakest link,
impurity-based as in common libraries) then runs on that node table, which
is sized by the tree, not the data, and every alpha on the path is scored
from the same leaf counts with no further pass over the rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import q

_IF = re.compile(r"^\s*If \(feature (\d+) <= (.+)\)$")
_ELSE = re.compile(r"^\s*Else \(feature (\d+) > (.+)\)$")
_PREDICT = re.compile(r"^\s*Predict: (.+)$")


@dataclass
class Node:
    id: int
    depth: int
    parent: int | None
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None


def parse_tree(debug: str) -> list[Node]:
    """Nodes of a printed MLlib tree with continuous splits, root first."""
    lines = [ln for ln in debug.splitlines()[1:] if ln.strip()]
    nodes: list[Node] = []
    pos = 0

    def build(depth: int, parent: int | None) -> int:
        nonlocal pos
        line = lines[pos]
        nid = len(nodes)
        node = Node(nid, depth, parent)
        nodes.append(node)
        m = _IF.match(line)
        if m is None:
            if _PREDICT.match(line) is None:
                raise ValueError(f"unsupported tree line: {line!r}")
            pos += 1
            return nid
        node.feature, node.threshold = int(m.group(1)), float(m.group(2))
        pos += 1
        node.left = build(depth + 1, nid)
        if _ELSE.match(lines[pos]) is None:
            raise ValueError(f"expected Else at line {pos}: {lines[pos]!r}")
        pos += 1
        node.right = build(depth + 1, nid)
        return nid

    build(0, None)
    return nodes


def leaf_expression(nodes: list[Node], features: Sequence[str]) -> Column:
    """The id of the leaf each row reaches, as nested comparisons."""
    def expr(nid: int) -> Column:
        n = nodes[nid]
        if n.is_leaf:
            return F.lit(nid)
        return F.when(q(features[n.feature]).cast("double") <= F.lit(n.threshold), expr(n.left)) \
            .otherwise(expr(n.right))
    return expr(0)


def leaf_counts(df: DataFrame, nodes: list[Node], features: Sequence[str], label: str,
                weight: str | None = None) -> dict[int, np.ndarray]:
    """{leaf id: [weight of class 0, weight of class 1]} from one aggregation."""
    w = q(weight) if weight else F.lit(1.0)
    rows = df.select(leaf_expression(nodes, features).alias("_leaf"), q(label).cast("int").alias("_y"),
                     w.cast("double").alias("_w")) \
        .groupBy("_leaf").agg(F.sum(F.when(F.col("_y") == 0, F.col("_w")).otherwise(0.0)).alias("w0"),
                              F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0.0)).alias("w1")).collect()
    return {r["_leaf"]: np.array([r["w0"], r["w1"]]) for r in rows}


def _subtree_counts(nodes: list[Node], leaf: dict[int, np.ndarray]) -> list[np.ndarray]:
    out = [np.zeros(2) for _ in nodes]
    for n in reversed(nodes):  # children come after parents
        out[n.id] = leaf.get(n.id, np.zeros(2)).copy() if n.is_leaf else out[n.left] + out[n.right]
    return out


def gini(c: np.ndarray) -> float:
    tot = c.sum()
    return 0.0 if tot <= 0 else float(1.0 - ((c / tot) ** 2).sum())


@dataclass
class PrunedTree:
    alpha: float
    leaves: frozenset  # ids of nodes acting as leaves
    depth: int


def cost_complexity_path(nodes: list[Node], train_leaf: dict[int, np.ndarray]) -> tuple[list[PrunedTree], list]:
    """Breiman's weakest-link sequence of subtrees with their effective alphas.

    Subtree risks and leaf counts are kept per node and updated along the
    path to the root after each prune, so each step costs one vectorised
    minimum over the nodes.
    """
    counts = _subtree_counts(nodes, train_leaf)
    total = counts[0].sum()
    k = len(nodes)
    risk = np.array([counts[i].sum() / total * gini(counts[i]) if total > 0 else 0.0 for i in range(k)])
    is_leaf = np.array([n.is_leaf for n in nodes])
    sub_risk = risk.copy()
    sub_leaves = np.ones(k)
    for n in reversed(nodes):
        if not n.is_leaf:
            sub_risk[n.id] = sub_risk[n.left] + sub_risk[n.right]
            sub_leaves[n.id] = sub_leaves[n.left] + sub_leaves[n.right]
    internal = ~is_leaf
    alive = np.ones(k, dtype=bool)
    leaves = set(np.nonzero(is_leaf)[0].tolist())
    depth = np.array([n.depth for n in nodes])

    def current_depth():
        return int(max(depth[x] for x in leaves))

    path = [PrunedTree(0.0, frozenset(leaves), current_depth())]
    while len(leaves) > 1:
        cand = internal & alive
        alpha = np.where(cand, (risk - sub_risk) / np.maximum(sub_leaves - 1, 1e-300), np.inf)
        best = int(np.argmin(alpha))
        a = float(alpha[best])
        stack = [nodes[best].left, nodes[best].right]
        while stack:
            x = stack.pop()
            if alive[x]:
                alive[x] = False
                leaves.discard(x)
                if not nodes[x].is_leaf:
                    stack += [nodes[x].left, nodes[x].right]
        d_risk = sub_risk[best] - risk[best]
        d_leaves = sub_leaves[best] - 1
        internal[best] = False
        leaves.add(best)
        x = best
        while x is not None:
            sub_risk[x] -= d_risk
            sub_leaves[x] -= d_leaves
            x = nodes[x].parent
        path.append(PrunedTree(max(a, 0.0), frozenset(leaves), current_depth()))
    return path, counts


def leaf_owner(nodes: list[Node], kept: frozenset) -> dict[int, int]:
    """Map each original leaf to the node that acts as its leaf in a pruned tree."""
    owner = {}
    for n in nodes:
        if n.is_leaf:
            x = n.id
            anc = x
            while x is not None:
                if x in kept:
                    anc = x
                x = nodes[x].parent
            owner[n.id] = anc
    return owner


def class1_counts(nodes, kept, node_counts, leaf_split: dict[int, np.ndarray]) -> tuple[float, float, float, float]:
    """tp, fp, fn, tn (unweighted) of a pruned tree on one split's leaf counts.

    A node predicts 1 when its weighted class-1 share of training weight is
    above 0.5.
    """
    owner = leaf_owner(nodes, kept)
    tp = fp = fn = tn = 0.0
    for leaf, c in leaf_split.items():
        o = node_counts[owner[leaf]]
        pred = 1 if o.sum() > 0 and o[1] / o.sum() > 0.5 else 0
        if pred:
            tp, fp = tp + c[1], fp + c[0]
        else:
            fn, tn = fn + c[1], tn + c[0]
    return tp, fp, fn, tn


def rates(tp, fp, fn, tn) -> dict[str, float]:
    tp, fp, fn, tn = float(tp), float(fp), float(fn), float(tn)
    n = tp + fp + fn + tn
    precision = tp / (tp + fp) if tp + fp > 0 else 0.0
    recall = tp / (tp + fn) if tp + fn > 0 else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall > 0 else 0.0
    return {"n_rows": int(round(n)), "accuracy": (tp + tn) / n if n else 0.0, "recall": recall,
            "precision": precision, "f1": f1}


def tree_rules(nodes: list[Node], kept: frozenset, node_counts, features: Sequence[str]) -> list[tuple]:
    """(leaf, rule text, weight of class 0, weight of class 1, prediction) per kept leaf."""
    out = []
    for leaf in sorted(kept):
        conds = []
        x = leaf
        while nodes[x].parent is not None:
            p = nodes[nodes[x].parent]
            op = "<=" if p.left == x else ">"
            conds.append(f"{features[p.feature]} {op} {p.threshold!r}")
            x = p.id
        c = node_counts[leaf]
        pred = 1 if c.sum() > 0 and c[1] / c.sum() > 0.5 else 0
        out.append((int(leaf), " AND ".join(reversed(conds)) or "(all rows)", float(c[0]), float(c[1]), pred))
    return out


def impurity_importances(nodes: list[Node], kept: frozenset, node_counts, features: Sequence[str]) -> list[tuple]:
    """(feature, importance, rank): weighted Gini decrease per feature, summing to 1."""
    alive = set()
    stack = [0]
    while stack:
        x = stack.pop()
        alive.add(x)
        if x not in kept and not nodes[x].is_leaf:
            stack += [nodes[x].left, nodes[x].right]
    score = np.zeros(len(features))
    for x in alive:
        n = nodes[x]
        if x in kept or n.is_leaf:
            continue
        c, cl, cr = node_counts[x], node_counts[n.left], node_counts[n.right]
        score[n.feature] += c.sum() * gini(c) - cl.sum() * gini(cl) - cr.sum() * gini(cr)
    total = score.sum()
    imp = score / total if total > 0 else score
    order = sorted(range(len(features)), key=lambda i: (-imp[i], features[i]))
    return [(features[i], float(imp[i]), r + 1) for r, i in enumerate(order)]


def leaf_counts_by(df: DataFrame, nodes: list[Node], features: Sequence[str], label: str, by: str,
                   weight: str | None = None) -> dict:
    """{by value: ({leaf: class counts}, {leaf: class weights})} from one aggregation."""
    w = q(weight) if weight else F.lit(1.0)
    y = q(label).cast("int")
    rows = df.select(q(by).alias("_by"), leaf_expression(nodes, features).alias("_leaf"), y.alias("_y"),
                     w.cast("double").alias("_w")) \
        .groupBy("_by", "_leaf").agg(
            F.count_if(F.col("_y") == 0).alias("c0"), F.count_if(F.col("_y") == 1).alias("c1"),
            F.sum(F.when(F.col("_y") == 0, F.col("_w")).otherwise(0.0)).alias("w0"),
            F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0.0)).alias("w1")).collect()
    out: dict = {}
    for r in rows:
        counts, weights = out.setdefault(r["_by"], ({}, {}))
        counts[r["_leaf"]] = np.array([float(r["c0"]), float(r["c1"])])
        weights[r["_leaf"]] = np.array([r["w0"], r["w1"]])
    return out
