"""Keyword analysis: overlap with the suitability flags, and distinctive words per breed group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.catalogue import BREED_GROUPS_EXPR
from studbook.functions.sql import literal, aliased_columns, explode_structs, struct_of
from studbook.functions.text import extract_words
from studbook.operators.joins import lookup_join
from studbook.operators.ranking import top_k_per_group
from studbook.scratch import checkpoint_with_metrics

PROSE_WORDS = extract_words("concat_ws(' ', description, history)")

# Candidate proxy keyword for each suitability flag.
FLAG_KEYWORDS = {"family": "good_for_families", "apartment": "good_for_apartments"}


def count_mentions(silver_df: DataFrame) -> DataFrame:
    """Count the breeds whose text contains each keyword, and how many also have its flag set."""
    count_structs = []
    for keyword, flag in FLAG_KEYWORDS.items():
        in_description = f"contains(description, {literal(keyword)})"
        in_history = f"contains(history, {literal(keyword)})"
        count_structs.append(
            struct_of(
                keyword=literal(keyword),
                in_description=f"count_if({in_description})",
                in_history=f"count_if({in_history})",
                in_either=f"count_if({in_description} OR {in_history})",
                also_flagged=f"count_if({flag} AND ({in_description} OR {in_history}))",
                num_breeds="count(*)",
            )
        )
    lowercase_columns = aliased_columns(
        description="lower(description)", history="lower(history)"
    )
    return silver_df.select(*FLAG_KEYWORDS.values(), *lowercase_columns).select(
        explode_structs(count_structs)
    )


def top_tfidf_words(breeds_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per group by TF-IDF, counting each word once per breed.

    ``breeds_df`` must contain silver rows, since gold drops the free-text columns.
    """
    # Also count each breed under a null group and a null word to compute all totals in one pass.
    counts_df = (
        breeds_df.selectExpr(
            f"array_append(coalesce({BREED_GROUPS_EXPR}, array()), NULL) AS groups",
            f"array_append(array_distinct({PROSE_WORDS}), NULL) AS words",
        )
        .selectExpr("explode(groups) AS breed_group", "explode(words) AS word")
        .groupBy("breed_group", "word")
        .agg(*aliased_columns(group_breeds="count(*)"))
    )
    counts_df, totals = checkpoint_with_metrics(counts_df, breeds="max(group_breeds)")
    word_counts_df = counts_df.filter("word IS NOT NULL")
    overall_counts_df = word_counts_df.filter("breed_group IS NULL").selectExpr(
        "word", "group_breeds AS all_breeds"
    )
    group_counts_df = word_counts_df.filter("breed_group IS NOT NULL")
    scored_df = lookup_join(
        group_counts_df, overall_counts_df, ["word"], spread_by=["breed_group"]
    ).selectExpr(
        "*", f"group_breeds * ln({literal(totals['breeds'])} / all_breeds) AS score"
    )
    return top_k_per_group(
        scored_df, ["breed_group"], [F.desc("score"), F.asc("word")], k
    ).selectExpr("breed_group", "place", "word", "group_breeds", "all_breeds", "score")
