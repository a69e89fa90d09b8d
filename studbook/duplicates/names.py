"""Exact and fuzzy name matching. A placeholder name shared by many ids can cause heavy skew."""

from pyspark.sql import DataFrame

from studbook.functions.ordering import nulls_first
from studbook.functions.sql import aliased_columns
from studbook.functions.text import jaccard, normalize_text, extract_words
from studbook.operators.aggregates import distinct_rows
from studbook.operators.edit_distance import find_one_edit_pairs
from studbook.operators.joins import Lookup
from studbook.operators.ranking import with_duplicate_rank
from studbook.operators.windows import group_first, group_sum
from studbook.scratch import checkpoint
from studbook.session import shuffle_partitions

BLOCK_SPELLINGS = 1000

MERGED_COLUMNS = (
    "breed_group",
    "origin",
    "temperament",
    "life_span",
    "weight_metric",
    "height_metric",
    "image_url",
)

# Tie-break order that the gold layer uses when deduplicating by name.
_ID_SORT_KEY = nulls_first("id")


def review_duplicate_names(silver_df: DataFrame) -> DataFrame:
    """Rank the ids that share a name, and compare each description with the top-ranked id's.

    A Jaccard ``similarity`` near 1 suggests a true duplicate; a low one suggests distinct breeds.
    """
    ranked_df = with_duplicate_rank(
        checkpoint(silver_df.select("id", "breed_name", "description")),
        ["breed_name"],
        _ID_SORT_KEY,
        "name_rank",
        num_ids=group_sum("1"),
        owner=group_first("struct(id, description)"),
    )
    word_columns = aliased_columns(
        own_words=extract_words("description"),
        owner_words=extract_words("owner.description"),
    )
    return (
        ranked_df.filter("num_ids > 1")
        .select("*", *word_columns)
        .selectExpr(
            "id",
            "breed_name",
            "num_ids",
            "name_rank",
            "owner.id AS first_id",
            f"{jaccard('own_words', 'owner_words')} AS similarity",
        )
    )


def merge_duplicate_names(silver_df: DataFrame) -> DataFrame:
    """Merge records by normalized name, taking each column's first non-null value in id order."""
    first_non_null_exprs = {
        column: f"min_by({column}, if({column} IS NULL, NULL, precedence))"
        for column in MERGED_COLUMNS
    }
    return (
        silver_df.select(
            "*",
            *aliased_columns(
                name_key=normalize_text("breed_name"), precedence=_ID_SORT_KEY
            ),
        )
        .groupBy("name_key")
        .agg(
            *aliased_columns(
                kept_id="min_by(id, precedence)",
                breed_name="min_by(breed_name, precedence)",
                num_ids="count(*)",
                **first_non_null_exprs,
            )
        )
    )


def find_similar_names(silver_df: DataFrame) -> DataFrame:
    """Return pairs of distinct names at edit distance 0 or 1 after normalizing case and spacing."""
    names_df = checkpoint(
        distinct_rows(silver_df, ["breed_name"]).select(
            "*", *aliased_columns(form=normalize_text("breed_name"))
        )
    )
    variant_counts_df = names_df.groupBy("form").count().filter("count > 1")
    block_count_lookup = Lookup(
        variant_counts_df.select(
            "form", *aliased_columns(blocks=f"ceil(count / {BLOCK_SPELLINGS})")
        )
    )
    pairs_df = block_count_lookup.table.selectExpr(
        "form AS text_a", "form AS text_b", "0 AS distance"
    )
    pairs_df = pairs_df.unionByName(
        find_one_edit_pairs(names_df, "form").selectExpr("*", "1 AS distance")
    )

    # Hash each normalized name's variants into blocks so block pairs can be exploded in parallel.
    block_columns = aliased_columns(block="pmod(hash(breed_name), coalesce(blocks, 1))")
    variants_df = block_count_lookup.join_to(
        names_df, ["form"], "left", spread_by=["breed_name"]
    )
    block_lookup = Lookup(
        variants_df.groupBy("form", *block_columns).agg(
            *aliased_columns(names="collect_list(breed_name)")
        )
    )
    partition_keys = ["text_a", "text_b"]
    for side in ("a", "b"):
        column_mapping = {
            "form": f"text_{side}",
            "block": f"block_{side}",
            "names": f"names_{side}",
        }
        pairs_df = block_lookup.join_to(
            pairs_df, [f"text_{side}"], spread_by=partition_keys, renamed=column_mapping
        )
        partition_keys = [*partition_keys, f"block_{side}"]
    return (
        pairs_df.repartition(
            shuffle_partitions(silver_df.sparkSession), *partition_keys
        )
        .selectExpr("explode(names_a) AS one", "explode(names_b) AS other", "distance")
        .filter("distance = 1 OR one < other")
        .selectExpr(
            "least(one, other) AS name_a", "greatest(one, other) AS name_b", "distance"
        )
    )
