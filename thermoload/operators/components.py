"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.operators.joins import LookupTable, lookup_join
from thermoload.runtime.scratch import materialize_with_size

# Ordering by node ID contracts cliques, and stars centered on their smallest node, in one step.
STEPS_IN_NODE_ORDER = 2


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbors under this step's ordering."""
    candidates = edges.selectExpr("a AS node", "explode(array(a, b)) AS candidate")
    sort_key = (
        "candidate"
        if step < STEPS_IN_NODE_ORDER
        else F.xxhash64(F.lit(step), "candidate")
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", sort_key).alias("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected integer edges ``a``, ``b`` with its ``component``.

    The label is one of the component's node IDs. Each step merges every node into its
    representative, removing a constant fraction of the nodes. Even a long chain converges in a
    logarithmic number of steps, and no task collects all edges of a high-degree node. Labels are
    then propagated back through the steps in reverse order.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    edges, remaining_size = materialize_with_size(symmetric_edges)
    step_mappings = []
    while remaining_size:
        representatives = LookupTable.of(
            _find_representatives(edges, len(step_mappings))
        )
        step_mappings.append(representatives.rows)
        for endpoint in "ab":
            edges = representatives.renamed(endpoint, f"{endpoint}_leader").join(
                edges, [endpoint]
            )
        contracted = edges.selectExpr("a_leader AS a", "b_leader AS b")
        edges, remaining_size = materialize_with_size(
            contracted.filter("a != b").distinct()
        )

    labels = (step_mappings.pop() if step_mappings else edges).toDF("node", "component")
    for representatives in reversed(step_mappings):
        parent_labels = lookup_join(
            representatives, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = parent_labels.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels
