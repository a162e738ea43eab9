"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import skew_join
from jobloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    ``edges`` has columns ``a`` and ``b``. Each iteration maps every node to the node with the
    smallest hash among itself and its neighbours, which shrinks the graph by a constant factor
    regardless of its diameter.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = skew_join(edges, mapping.toDF("a", "new_a"), "a", spread_by="b")
        edges = skew_join(edges, mapping.toDF("b", "new_b"), "b", spread_by="a")
        edges = _normalize_edges(edges.selectExpr("new_a AS a", "new_b AS b"))

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labelled = skew_join(
            mapping, labels.toDF("moved_to", "component"), "moved_to", spread_by="node"
        )
        labels = labelled.selectExpr(
            "node", "coalesce(component, moved_to) AS component"
        )
        labels = materialize(labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.filter("a != b")
        .selectExpr("least(a, b)", "greatest(a, b)")
        .toDF("a", "b")
    )
    return materialize(ordered.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS offer",
    )
    min_neighbour = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS moved_to")
    return candidates.groupBy("node").agg(min_neighbour)
