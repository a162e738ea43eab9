"""Traversal of arbitrarily long link chains by pointer doubling.

``links`` always has columns ``source`` and ``target``, with one row per source. Each iteration
self-joins the links, doubling the distance covered, so a million hops take twenty iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame

from jobloom.operators.joins import skew_join
from jobloom.session import materialize


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Return the terminal node (``end``) and the number of ``hops`` to it for each ``source``.

    Both are null if the chain leads to a cycle.
    """
    chains = materialize(
        links.selectExpr("source", "target", "1L AS hops", "false AS ended")
    )
    unresolved_count = None
    while unresolved_count != 0:
        chains = materialize(_double_pointers(chains))
        previous_count = unresolved_count
        unresolved_count = chains.filter("NOT ended").count()
        # Each iteration resolves at least one remaining acyclic chain, so no progress means
        # only cycles are left.
        if unresolved_count == previous_count:
            break
    return chains.selectExpr(
        "source", "if(ended, target, NULL) AS end", "if(ended, hops, NULL) AS hops"
    )


def _double_pointers(chains: DataFrame) -> DataFrame:
    successors = chains.selectExpr(
        "source AS target", "struct(target, hops, ended) AS onward"
    )
    extended = skew_join(
        chains.filter("NOT ended"), successors, "target", spread_by="source"
    ).selectExpr(
        "source",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )
    return chains.filter("ended").unionByName(extended)


def find_reachable_nodes(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` in or reachable from ``start_nodes``. ``links`` must be acyclic."""
    node_dfs = [materialize(start_nodes.select("node"))]
    while True:
        links = materialize(links)
        visited = reduce(DataFrame.union, node_dfs)
        frontier = links.join(
            visited.selectExpr("node AS source"), "source", "left_semi"
        )
        frontier = materialize(frontier.selectExpr("target AS node").distinct())
        if frontier.isEmpty():
            return visited.distinct()
        node_dfs.append(frontier)
        successors = links.selectExpr("source AS target", "target AS onward")
        links = skew_join(links, successors, "target", spread_by="source", how="inner")
        links = links.selectExpr("source", "onward AS target")
