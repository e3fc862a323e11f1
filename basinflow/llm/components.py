"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from basinflow.operators.joins import lookup_join, with_join_hint
from basinflow.storage import materialize

NODE = "node"


class UnionFind:
    """Union-find over one task's nodes, so the task can emit each node's root instead of all its edges."""

    def __init__(self, n_nodes: int) -> None:
        self.roots = np.arange(n_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Assign each `node` in the materialised edge list (`node`, `other`) a `label`: a node of its component.

    In each round every node is merged into the node with the smallest hash among itself and its neighbours, which
    shrinks any graph by a constant factor on average. Rounds are materialised to avoid recomputation when an executor
    is lost. Once the contracted graph has at most `max_local_edges` edges, a single task labels the remainder.
    """
    round_labels = []
    for seed in count():
        endpoints = edges.selectExpr(
            "explode(array(node, other)) AS member", "node", "other"
        )
        candidate_sql = (
            f"if(xxhash64({seed}, node) < xxhash64({seed}, other), node, other)"
        )
        representatives = endpoints.groupBy(col("member").alias(NODE)).agg(
            expr(f"min_by({candidate_sql}, xxhash64({seed}, {candidate_sql})) AS label")
        )
        round_labels.append(materialize(representatives, "leaders"))
        contracted = _relabel(
            _relabel(edges, NODE, round_labels[-1], "other"),
            "other",
            round_labels[-1],
            NODE,
        )
        new_edges = contracted.where("node != other").selectExpr(
            "least(node, other) node", "greatest(node, other) other"
        )
        edges = materialize(new_edges.distinct(), "links")
        if (n_edges := edges.count()) <= max_local_edges:
            break
    if n_edges:
        round_labels.append(
            materialize(
                edges.coalesce(1).mapInArrow(
                    _label_local_components, "node long, label long"
                ),
                "leaders",
            )
        )
    labels = round_labels.pop()
    for previous_labels in reversed(round_labels):
        labels = materialize(_relabel(previous_labels, "label", labels, NODE), "labels")
    return labels.select(NODE, "label")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that represent multiple rows or have an edge, adding `component_id` and `leads`.

    `nodes` has a unique `node`, its row count `copies` and its minimum id `least_id`. `component_id` is the minimum
    id in the component, and `leads` flags the single node with that id, or the smallest node if all ids are null.
    """
    labelled = nodes.join(
        with_join_hint(connected_components(edges)), NODE, "left"
    ).where("label IS NOT NULL OR copies > 1")
    members = materialize(
        labelled.withColumn("label", coalesce("label", NODE)), "members"
    )
    leaders = members.groupBy("label").agg(
        expr("min(struct(least_id IS NULL, least_id, node)) AS first")
    )
    lookup = materialize(
        leaders.selectExpr(
            "label", "first.least_id AS component_id", "first.node AS leader"
        ),
        "groups",
    )
    joined = lookup_join(members, lookup, ["label"], spread_by=NODE)
    return materialize(
        joined.withColumn("leads", expr("node = leader")).drop("label", "leader"),
        "members",
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace nodes in `column` with their labels, if any. High-degree nodes are spread across tasks to avoid skew."""
    lookup = labels.select(col(NODE).alias(column), col("label").alias("replacement"))
    joined = lookup_join(df, lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("replacement", column)).drop(
        "replacement"
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes, endpoints = np.unique(
        np.concatenate([edges[NODE], edges["other"]]), return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.link(*endpoints.reshape(2, -1))
    yield pa.record_batch({NODE: nodes, "label": nodes[union_find.roots]})
