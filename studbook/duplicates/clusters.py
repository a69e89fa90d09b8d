"""Clustering of likely duplicate breeds, linked transitively by shared names and image URLs."""

from pyspark.sql import DataFrame

from studbook.functions.sql import aliased_columns
from studbook.functions.text import normalize_text
from studbook.operators.components import connected_components
from studbook.operators.joins import lookup_join
from studbook.scratch import checkpoint


def cluster_breeds(silver_df: DataFrame) -> DataFrame:
    """Return each non-null id with its cluster id (the minimum member id) and cluster size.

    Ids with the same normalized name map to one node, and nodes sharing an image URL form a star
    graph. Edges exist only where an image links different names, which avoids pairwise id edges.
    """
    name_expr = f"nullif({normalize_text('breed_name')}, '')"
    node_expr = f"coalesce(concat('name ', {name_expr}), concat('id ', id))"
    breeds_df = checkpoint(
        silver_df.filter("id IS NOT NULL").select(
            "id", "image_url", *aliased_columns(node=node_expr)
        )
    )

    with_image_df = breeds_df.filter("image_url != ''")
    hubs_df = (
        with_image_df.groupBy("image_url")
        .agg(*aliased_columns(hub="min(node)", last="max(node)"))
        .filter("hub != last")
        .drop("last")
    )
    edges_df = lookup_join(
        with_image_df, hubs_df, ["image_url"], spread_by=["id"]
    ).filter("node != hub")
    components_df = connected_components(edges_df.selectExpr("node AS a", "hub AS b"))

    members_df = lookup_join(
        breeds_df, components_df, ["node"], "left", spread_by=["id"]
    ).selectExpr("id", "coalesce(component, node) AS component")
    members_df = checkpoint(members_df)
    clusters_df = (
        members_df.groupBy("component")
        .agg(*aliased_columns(cluster_id="min(id)", cluster_size="count(*)"))
        .filter("cluster_size > 1")
    )
    return lookup_join(
        members_df, clusters_df, ["component"], "left", spread_by=["id"]
    ).selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
