"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.lookup import LookupTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its component's smallest node as ``label``.

    Labels never increase and always refer to a node in the same component, so they have converged
    once an iteration changes none. Each iteration propagates a node's grandparent (its label's
    label) to itself, its neighbours and their labels. With this hooking and shortcutting (FastSV:
    Zhang, Azad and Hu, 2020), the iteration count is logarithmic in the length of the longest path.
    """
    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    initial_labels = directed_edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("label")
    )
    labels = LookupTable(initial_labels, "labels", changed=F.count("*"))
    while labels.measured["changed"]:
        num_changed = F.count_if(F.col("label") != F.col("old_label"))
        labels = LookupTable(
            _propagate_min_labels(directed_edges, labels), "labels", changed=num_changed
        )
    return labels.rows.select("node", "label")


def _propagate_min_labels(directed_edges: DataFrame, labels: LookupTable) -> DataFrame:
    def join_label(df: DataFrame, node_col: str, label_col: str) -> DataFrame:
        lookup_df = labels.rows.select(
            F.col("node").alias(node_col), F.col("label").alias(label_col)
        )
        return labels.attach_to(df, [node_col], ["node", "neighbour"], using=lookup_df)

    self_loops = labels.rows.select("node", F.col("node").alias("neighbour"))
    pairs = join_label(directed_edges.unionByName(self_loops), "node", "label")
    pairs = join_label(join_label(pairs, "neighbour", "near"), "near", "offer")
    candidate_labels = pairs.select(
        "offer",
        F.stack(F.lit(2), "node", "label", "label", F.lit(None)).alias(
            "node", "old_label"
        ),
    )
    return candidate_labels.groupBy("node").agg(
        F.min("offer").alias("label"), F.min("old_label").alias("old_label")
    )
