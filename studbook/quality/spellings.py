"""Profile the spellings and formats of groups, traits and measures across the source history.

The results are used to keep the parsers and aliases up to date. Snapshots contain many repeated
values, so each job aggregates identical strings first and parses only the distinct ones.
"""

from pyspark.sql import DataFrame

from studbook.catalogue import GROUP_ALIASES, GROUP_SEPARATOR
from studbook.functions.ranges import mask_numbers, extract_numbers
from studbook.functions.sql import literal, aliased_columns, explode_structs, struct_of
from studbook.functions.text import canonicalize, split_compound, split_list
from studbook.operators.aggregates import distinct_rows

PARSED_COLUMNS = ("life_span", "weight__metric", "height__metric")


def audit_group_spellings(history: DataFrame) -> DataFrame:
    """Return each group spelling with its canonical name, usage counts and first load id."""
    rows = history.filter("breed_group IS NOT NULL")
    return (
        distinct_rows(rows, ["raw_row_id", "load_id", "id", "breed_group"])
        .groupBy("id", "breed_group")
        .agg(*aliased_columns(uses="count(*)", since="min(load_id)"))
        .select(
            "*", *aliased_columns(tokens=split_compound("breed_group", GROUP_SEPARATOR))
        )
        .selectExpr("*", "explode(array_distinct(tokens)) AS token")
        .groupBy("token")
        .agg(
            *aliased_columns(
                canonical=canonicalize("token", GROUP_ALIASES),
                num_rows="sum(uses)",
                compound_rows="sum(if(size(tokens) > 1, uses, 0))",
                num_ids="count(DISTINCT id)",
                first_load_id="min(since)",
            )
        )
    )


def find_trait_spelling_variants(history: DataFrame) -> DataFrame:
    """Find traits with multiple spellings, marking the one used by most ids as ``preferred``."""
    rows = history.filter("temperament IS NOT NULL")
    window_spec = "PARTITION BY trait ORDER BY num_ids DESC, spelling"
    return (
        distinct_rows(rows, ["raw_row_id", "id", "temperament"])
        .groupBy("id", "temperament")
        .count()
        .selectExpr(
            "*", f"explode(array_distinct({split_list('temperament')})) AS spelling"
        )
        .groupBy("spelling")
        .agg(*aliased_columns(num_rows="sum(count)", num_ids="count(DISTINCT id)"))
        .selectExpr("lower(spelling) AS trait", "*")
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) = 1 AS preferred",
            "count(*) OVER (PARTITION BY trait) AS spellings",
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def profile_measure_formats(history: DataFrame) -> DataFrame:
    """Return each measure format with counts, an example and the range of parsed numbers."""
    measure_structs = (
        struct_of(column_name=literal(column), text=column) for column in PARSED_COLUMNS
    )
    return (
        distinct_rows(history, ["raw_row_id", *PARSED_COLUMNS])
        .select(explode_structs(measure_structs))
        .filter("text IS NOT NULL")
        .groupBy("column_name", "text")
        .count()
        .select(
            "*",
            *aliased_columns(
                shape=mask_numbers("text"), numbers=extract_numbers("text")
            ),
        )
        .groupBy("column_name", "shape")
        .agg(
            *aliased_columns(
                num_rows="sum(count)",
                num_texts="count(*)",
                example="min(text)",
                min_number="min(array_min(numbers))",
                max_number="max(array_max(numbers))",
            )
        )
    )
