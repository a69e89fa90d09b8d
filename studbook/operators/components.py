"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of graph shape, so the number of iterations
is logarithmic in the size of the largest component rather than proportional to its diameter.
"""

from itertools import count

from pyspark.sql import DataFrame

from studbook.functions.sql import aliased_columns, explode_structs, struct_of
from studbook.operators.joins import Lookup, lookup_join
from studbook.scratch import staging


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a ``component``, identified by a member node."""
    leader_lookups = []
    with staging(edges.sparkSession) as stage:
        edges = stage(edges.select("a", "b"))
        for seed in count():
            leader_lookups.append(Lookup(_choose_representatives(edges, seed)))
            edges = stage(_contract_edges(edges, leader_lookups[-1]))
            if edges.isEmpty():
                break

    components = leader_lookups.pop().table.toDF("node", "component")
    for lookup in reversed(leader_lookups):
        leader_components = components.toDF("leader", "component")
        joined_df = lookup_join(
            lookup.table, leader_components, ["leader"], "left", spread_by=["node"]
        )
        components = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the representative it is merged into."""
    ranked_endpoints = (
        struct_of(rank=f"xxhash64({seed}, {endpoint})", node=endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode_structs([struct_of(node="a"), struct_of(node="b")]),
        *aliased_columns(offer=f"least({', '.join(ranked_endpoints)})"),
    )
    return candidates.groupBy("node").agg(*aliased_columns(leader="min(offer).node"))


def _contract_edges(edges: DataFrame, leader_lookup: Lookup) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        renames = {"node": endpoint, "leader": f"leader_{endpoint}"}
        edges = leader_lookup.join_to(
            edges, [endpoint], spread_by=["a", "b"], renamed=renames
        )
    remaining_edges = edges.filter("leader_a != leader_b")
    ordered_endpoints = aliased_columns(
        a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
    )
    return remaining_edges.select(*ordered_endpoints).distinct()
