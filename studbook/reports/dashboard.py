"""Dashboard metrics for the wide table, where a breed has many rows but must be counted once."""

from pyspark.sql import DataFrame

from studbook.catalogue import FLAGS, WEIGHT_CLASSES
from studbook.functions.ordering import nulls_first
from studbook.functions.sql import array_of, aliased_columns
from studbook.operators.aggregates import distinct_entity_metrics
from studbook.operators.joins import lookup_join
from studbook.plans.gold import breed_facets

FLAG_COUNTS = {
    "family_breeds": "good_for_families",
    "apartment_breeds": "good_for_apartments",
}

_BREED_COUNTS = {
    "num_breeds": "count(*)",
    **{name: f"count_if({flag})" for name, flag in FLAG_COUNTS.items()},
}


def scorecard(attributes: DataFrame) -> DataFrame:
    """Compute breed counts, suitability percentages and mean life span per wide-table group."""
    means = {"avg_life_span_years": "life_span_avg_years"}
    group_metrics = distinct_entity_metrics(
        attributes, "breed_id", ["breed_group"], FLAG_COUNTS, means
    )
    return group_metrics.selectExpr(
        "breed_group",
        "num_rows",
        "num_entities AS num_breeds",
        *FLAG_COUNTS,
        "100 * family_breeds / num_entities AS pct_families",
        "100 * apartment_breeds / num_entities AS pct_apartments",
        *means,
    )


def _explode_filter_slices(breeds: DataFrame) -> DataFrame:
    """Explode each breed into one row per ``breed_group`` and ``trait`` slice; null means all.

    A breed appears once per slice, so plain counts can replace the wide table's distinct counts.
    """
    return breed_facets(breeds).selectExpr(
        "* EXCEPT (breed_group)",
        "explode(array_append(groups, NULL)) AS breed_group",
        "explode(array_append(temperament_list, NULL)) AS trait",
    )


def totals(breeds: DataFrame) -> DataFrame:
    """Count breeds by the wide table's group, trait and weight class, including all subtotals."""
    group_keys = ["breed_group", "trait", "weight_class"]
    slices = _explode_filter_slices(breeds).selectExpr(
        "* EXCEPT (weight_class)", "explode(array(weight_class, NULL)) AS weight_class"
    )
    return slices.groupBy(*group_keys).agg(*aliased_columns(**_BREED_COUNTS))


def evaluate_chart_filters(breeds: DataFrame, chart_filters: DataFrame) -> DataFrame:
    """Count the wide-table rows and distinct breeds that match each saved filter.

    Each filter is exploded into the slices it selects, then equi-joined to the breeds. A breed
    that matches several slices of a filter is deduplicated by keeping only the first slice.
    """

    def selected_or_default(selection: str, default: str) -> str:
        distinct_values = f"array_distinct(array_compact({selection}))"
        return f"if(array_size({selection}) > 0, {distinct_values}, {default})"

    def matching_values(values: str, selection: str) -> str:
        return f"if(array_size({selection}) > 0, array_intersect({values}, {selection}), {values})"

    join_keys = {
        "group_key": nulls_first("breed_group"),
        "trait_key": nulls_first("trait"),
    }
    filter_slices = chart_filters.selectExpr(
        "filter_id",
        "breed_groups",
        "traits",
        f"explode({selected_or_default('breed_groups', 'array(NULL)')}) AS breed_group",
        f"explode({selected_or_default('traits', 'array(NULL)')}) AS trait",
        f"explode({selected_or_default('weight_classes', array_of(WEIGHT_CLASSES))}) AS weight_class",
        *(
            f"explode(if({f} IS NULL, array(true, false), array({f}))) AS {f}"
            for f in FLAGS
        ),
    ).select("*", *aliased_columns(**join_keys))

    matches = lookup_join(
        _explode_filter_slices(breeds).select("*", *aliased_columns(**join_keys)),
        filter_slices.drop("breed_group", "trait"),
        [*join_keys, "weight_class", *FLAGS],
        spread_by=["breed_id"],
    )
    overlap_cols = aliased_columns(
        passing_groups=matching_values("groups", "breed_groups"),
        passing_traits=matching_values("temperament_list", "traits"),
    )
    counts = (
        matches.select("*", *overlap_cols)
        .filter("breed_group IS NULL OR breed_group = array_min(passing_groups)")
        .filter("trait IS NULL OR trait = array_min(passing_traits)")
        .groupBy("filter_id")
        .agg(
            *aliased_columns(
                num_rows="sum(size(passing_groups) * size(passing_traits))",
                **_BREED_COUNTS,
            )
        )
    )
    return chart_filters.select("filter_id").join(counts, "filter_id", "left").fillna(0)
