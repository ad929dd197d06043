"""Cluster similar pairs into connected components without shuffling the pairs themselves."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import releasing_shuffles
from orderlake.operators.components import connected_components
from orderlake.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "id long, anchor long, n_links long"


class LinkSummary:
    """Task-local union-find that tracks each node's degree and connected component.

    A clique of a thousand nodes is summarised in a thousand rows instead of half a million edges.
    ``weights`` is the number of copies each node represents.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray | None = None):
        self._ids = ids
        self._weights = np.ones(len(ids), np.int64) if weights is None else weights
        self.n_links = np.zeros(len(ids), np.int64)
        self._root = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links between the nodes at the given indices. Each link must be added only once."""
        np.add.at(self.n_links, left, self._weights[right])
        np.add.at(self.n_links, right, self._weights[left])
        while (unmerged := self._root[left] != self._root[right]).any():
            left = self._root[left[unmerged]]
            right = self._root[right[unmerged]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def anchors(self) -> np.ndarray:
        """Return the minimum id in each node's connected component."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._root, self._ids)
        return min_ids[self._root]

    def rows(self) -> pa.RecordBatch:
        """Return a ``LINK_SUMMARY_SCHEMA`` batch of the nodes with at least one link."""
        has_links = self.n_links > 0
        columns = {"id": self._ids, "anchor": self.anchors(), "n_links": self.n_links}
        return pa.record_batch(
            {name: values[has_links] for name, values in columns.items()}
        )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Return each linked ``id`` with ``n_links`` and ``component_id``, its component's min id."""
    merged = summaries.groupBy("id", "anchor").agg(F.sum("n_links").alias("n_links"))
    with releasing_shuffles(summaries.sparkSession):
        merged = materialize(merged, "links")
    components = connected_components(merged.selectExpr("id AS a", "anchor AS b"))
    degrees = merged.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return degrees.join(
        components.selectExpr("node AS id", "label AS component_id"), "id"
    )
