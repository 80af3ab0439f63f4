"""Group near duplicates into connected components from similarity join links, without materializing the links.

Identical rows form a *duplicate group* and are compared only once. A group's ``node`` is a struct whose first field
is its minimum id, so the minimum node of a connected component holds the component id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lumenfold.functions.sql import exprs
from lumenfold.llm.staging import ScratchSpace, stage

LINK_SUMMARY_SCHEMA = (
    "node struct<id: long, tag: long>, root struct<id: long, tag: long>, n_links long"
)
NULL_ID_SENTINEL = (1 << 63) - 1


def digest_group_node(id_column: str) -> Column:
    """Return the aggregate expression that builds the ``node`` for rows grouped by ``digest``."""
    return expr(
        f"named_struct('id', coalesce(min({id_column}), {NULL_ID_SENTINEL}), 'tag', xxhash64(digest)) AS node"
    )


class LinkAccumulator:
    """Reduces the links between duplicate groups in one task to per-group link counts and a spanning forest."""

    def __init__(self, groups: pa.Table):
        self._nodes = groups["node"].combine_chunks()
        self._copies = groups["copies"].to_numpy()
        self._n_links = np.zeros(len(groups), np.int64)
        self._ascending = np.lexsort(
            [self._nodes.field(name).to_numpy() for name in ("tag", "id")]
        )
        self._ranks = np.argsort(self._ascending)
        self._roots = np.arange(len(groups))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between pairs of row indices. Each pair must be added at most once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        left = self._ranks[left]
        right = self._ranks[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def rows(self) -> pa.Table:
        """Return one ``LINK_SUMMARY_SCHEMA`` row for each group that has links."""
        linked = np.flatnonzero(self._n_links)
        roots = self._ascending[self._roots[self._ranks[linked]]]
        columns = [
            self._nodes.take(linked),
            self._nodes.take(roots),
            self._n_links[linked],
        ]
        return pa.table(columns, ["node", "root", "n_links"])


def assign_component_ids(
    groups: DataFrame, link_summaries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Stage and return ``digest, n_links, component_id, leads`` for each group whose rows link to any other row.

    ``n_links`` is the number of other rows linked to each row of the group, including its exact duplicates. ``leads``
    flags the single group that provides the component id.
    """
    link_summaries = scratch.stage(link_summaries)
    link_counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(link_summaries.select("node", "root"), scratch)
    joined = (
        groups.select("digest", "node", "copies")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    labels = joined.selectExpr(
        "digest",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        f"nullif(coalesce(root, node).id, {NULL_ID_SENTINEL}) AS component_id",
        "root IS NULL AS leads",
    )
    return stage(labels.filter("n_links > 0"), "components")


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its component's minimum node, ``root``. Roots are omitted.

    In each iteration, every node selects its smallest neighbour as its parent and is then attached to its grandparent.
    All other edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019), so long paths halve in length.
    Parents are computed by partial aggregation and staged, so that adaptive execution can split joins on a hot key.
    """
    edges = _orient_edges(edges.toDF("a", "b"))
    while True:
        parent_aggs = exprs("min(low) AS parent", "min(low) != max(low) AS forks")
        parents = scratch.stage(edges.groupBy("high").agg(*parent_aggs))
        low_parents = parents.selectExpr("high AS low", "parent AS low_parent")
        if (
            parents.join(low_parents, expr("parent = low"), "left")
            .filter("forks OR low IS NOT NULL")
            .isEmpty()
        ):
            return parents.selectExpr("high AS node", "parent AS root")
        with_parents = edges.join(parents, "high").join(low_parents, "low", "left")
        rewired = with_parents.selectExpr(
            "if(low = parent, high, parent) AS a", "coalesce(low_parent, low) AS b"
        )
        edges = scratch.stage(_orient_edges(rewired).distinct())


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
