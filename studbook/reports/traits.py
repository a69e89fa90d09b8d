"""Temperament trait reports: frequency, lift, co-occurrence, similarity and suitability flags."""

from fractions import Fraction

from pyspark.sql import DataFrame

from studbook.catalogue import FAMILY_TRAITS, FLAG_DEFINITIONS
from studbook.functions.rules import has_any_tag, matches_tag_rule
from studbook.functions.sql import literal, aliased_columns, explode_structs, struct_of
from studbook.operators.aggregates import tag_frequency
from studbook.operators.itemsets import cooccurrence, frequent_itemsets
from studbook.operators.joins import lookup_join
from studbook.operators.neighbours import find_nearest_neighbours
from studbook.scratch import checkpoint_with_metrics


def common_family_traits(breeds: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` traits of family breeds, excluding those that define the flag."""
    ranked = tag_frequency(
        breeds.filter("good_for_families"), "temperament_list", FAMILY_TRAITS, k
    )
    return ranked.toDF("place", "trait", "num_breeds")


def family_lift(breeds: DataFrame) -> DataFrame:
    """Compute each trait's lift: the family-friendly share of its breeds over the overall share."""
    # Append a null trait to every breed to compute the overall share in the same pass.
    counts = (
        breeds.selectExpr("explode(array_append(temperament_list, NULL)) AS trait", "*")
        .groupBy("trait")
        .agg(
            *aliased_columns(
                num_breeds="count(*)", family_breeds="count_if(good_for_families)"
            )
        )
    )
    share = "family_breeds / num_breeds"
    counts, overall = checkpoint_with_metrics(
        counts, share=f"max(if(trait IS NULL, {share}, NULL))"
    )
    lift = f"try_divide({share}, {literal(overall['share'])})"
    return counts.filter("trait IS NOT NULL").select("*", *aliased_columns(lift=lift))


def flag_sensitivity(breeds: DataFrame) -> DataFrame:
    """For each trait in a flag's rule, count breeds whose flag would flip if it were removed."""
    metric_structs = []
    for flag, rule in FLAG_DEFINITIONS.items():
        for role in ("any_of", "none_of"):
            for trait in rule.get(role, ()):
                reduced_rule = rule | {
                    role: [other for other in rule[role] if other != trait]
                }
                is_flipped = (
                    f"{flag} != {matches_tag_rule('temperament_list', **reduced_rule)}"
                )
                metrics = struct_of(
                    flag=literal(flag),
                    role=literal(role),
                    trait=literal(trait),
                    num_breeds=f"count_if({has_any_tag('temperament_list', [trait])})",
                    flipped_breeds=f"count_if({is_flipped})",
                )
                metric_structs.append(metrics)
    return breeds.select(explode_structs(metric_structs))


def trait_pairs(breeds: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of traits."""
    pairs = cooccurrence(breeds, "temperament_list")
    return pairs.toDF(
        "trait_a", "trait_b", "num_breeds", "breeds_a", "breeds_b", "lift"
    )


def trait_sets(
    breeds: DataFrame, min_breeds: int = 5, min_share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find trait sets that meet the minimum support, with their family-friendly breed counts."""
    itemsets = frequent_itemsets(
        breeds,
        "temperament_list",
        min_breeds,
        min_share,
        family_breeds="good_for_families",
    )
    return itemsets.selectExpr(
        "itemset AS traits",
        "size(itemset) AS num_traits",
        "support AS num_breeds",
        "family_breeds",
    )


def similar_temperaments(breeds: DataFrame, k: int = 3) -> DataFrame:
    """Find each breed's ``k`` nearest neighbours by trait overlap."""
    matches = find_nearest_neighbours(breeds, "breed_name", "temperament_list", k)
    return matches.toDF("breed_name", "place", "similar_name", "similarity")


def apply_flag_rules(silver: DataFrame, flag_rules: DataFrame) -> DataFrame:
    """Return one row per rule and matching breed.

    A breed matches if it has an ``any_of`` trait, no ``none_of`` trait and a weight within limit.
    An equi-join on the ``any_of`` traits avoids a cross join. A pair that matches on several
    traits is kept only for the first of them, which avoids a separate deduplication step.
    """
    rules = flag_rules.selectExpr(
        "flag_name",
        "any_of",
        "coalesce(array_compact(none_of), array()) AS none_of",
        "max_weight_kg",
        "explode(array_distinct(array_compact(any_of))) AS trait",
    )
    breed_traits = silver.selectExpr("*", "explode(temperament_list) AS trait")
    return (
        lookup_join(breed_traits, rules, ["trait"], spread_by=["id"])
        .filter("max_weight_kg IS NULL OR weight_metric_max_kg <= max_weight_kg")
        .filter("NOT arrays_overlap(temperament_list, none_of)")
        .filter("trait = array_min(array_intersect(temperament_list, any_of))")
        .select("flag_name", "id", "breed_name")
    )
