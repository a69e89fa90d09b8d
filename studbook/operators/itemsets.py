"""Item co-occurrence and frequent itemset mining."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import listed, aliased_columns, quoted
from studbook.operators.joins import Lookup, union_all
from studbook.scratch import checkpoint_with_metrics, staging


def _aggregate_baskets(
    df: DataFrame, items: str, **counts: str
) -> tuple[DataFrame, int]:
    """Return each distinct ``basket`` with its ``support`` and ``counts``, plus the total row count."""
    baskets = df.groupBy(
        *aliased_columns(basket=f"sort_array(array_distinct({quoted(items)}))")
    )
    basket_counts = baskets.agg(*aliased_columns(support="count(*)", **counts))
    baskets, metrics = checkpoint_with_metrics(
        basket_counts, rows="coalesce(sum(support), 0)"
    )
    return baskets, metrics["rows"]


_EXPLODE_ITEMS = "posexplode(basket) AS (position, item)"
_REMAINING_ITEMS = "slice(basket, position + 2, size(basket))"
_EXTENDED_ITEMSET = "array_append(itemset, item) AS itemset"


def cooccurrence(df: DataFrame, items: str) -> DataFrame:
    """Return each co-occurring item pair with its joint support, per-item supports and ``lift``."""
    baskets, total_rows = _aggregate_baskets(df, items)
    basket_items = baskets.selectExpr("*", _EXPLODE_ITEMS)
    item_supports = Lookup(
        basket_items.groupBy("item").agg(*aliased_columns(single="sum(support)"))
    )
    pairs = (
        basket_items.selectExpr(
            "item AS item_a", f"explode({_REMAINING_ITEMS}) AS item_b", "support"
        )
        .groupBy("item_a", "item_b")
        .agg(*aliased_columns(support="sum(support)"))
    )
    for side in ("a", "b"):
        renames = {"item": f"item_{side}", "single": f"support_{side}"}
        pairs = item_supports.join_to(
            pairs, [f"item_{side}"], spread_by=["item_a", "item_b"], renamed=renames
        )
    lift = f"double(support) * {total_rows} / (double(support_a) * support_b) AS lift"
    return pairs.selectExpr(
        "item_a", "item_b", "support", "support_a", "support_b", lift
    )


def frequent_itemsets(
    df: DataFrame, items: str, min_rows: int, min_share: Fraction, **conditions: str
) -> DataFrame:
    """Return every ``itemset`` of any size that meets the minimum support, with its ``support``.

    Each entry in ``conditions`` adds a count of the supporting rows that satisfy it. Itemsets grow by
    one item per iteration. Each frequent itemset keeps its projected baskets, pruned to the items
    that form frequent extensions, so an iteration only scans baskets that contain the itemset.
    """
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    baskets, total_rows = _aggregate_baskets(df, items, **counts)
    min_support = max(min_rows, math.ceil(min_share * total_rows))
    sum_aggs = aliased_columns(
        **{name: f"sum({name})" for name in ("support", *counts)}
    )

    def find_frequent_extensions(projected_baskets: DataFrame) -> Lookup:
        candidates = projected_baskets.selectExpr(
            "*", "explode(basket) AS item"
        ).groupBy("itemset", "item")
        frequent_df = candidates.agg(*sum_aggs).filter(f"support >= {min_support}")
        extensions_agg = aliased_columns(
            found=f"collect_list(struct({listed(['item', 'support', *counts])}))"
        )
        return Lookup(frequent_df.groupBy("itemset").agg(*extensions_agg))

    def project_baskets(projected_baskets: DataFrame, level: Lookup) -> DataFrame:
        return (
            level.join_to(projected_baskets, ["itemset"], spread_by=["basket"])
            .selectExpr(
                "* EXCEPT (basket, found)",
                "array_intersect(basket, found.item) AS basket",
            )
            .selectExpr("*", _EXPLODE_ITEMS)
            .filter("position + 1 < size(basket)")
            .groupBy(
                F.expr(_EXTENDED_ITEMSET), *aliased_columns(basket=_REMAINING_ITEMS)
            )
            .agg(*sum_aggs)
        )

    projected_baskets = baskets.selectExpr("*", "slice(basket, 1, 0) AS itemset")
    levels = [find_frequent_extensions(projected_baskets)]
    with staging(df.sparkSession) as stage:
        while not levels[-1].is_empty:
            projected_baskets = stage(project_baskets(projected_baskets, levels[-1]))
            levels.append(find_frequent_extensions(projected_baskets))
    extensions = union_all(level.table for level in levels).selectExpr(
        "itemset", "inline(found)"
    )
    return extensions.selectExpr(_EXTENDED_ITEMSET, "support", *counts)
