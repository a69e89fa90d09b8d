"""Silver layer: one current, typed row per breed.

The model is defined as a sequence of projections shared by the DataFrame and the catalog view.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from studbook.catalogue import (
    ATTRIBUTE_COLUMNS,
    FLAG_DEFINITIONS,
    LINEAGE_COLUMNS,
    OPTIONAL_ATTRIBUTES,
    VERSION_KEY,
)
from studbook.functions.ranges import midpoint, extract_numbers, safe_long
from studbook.functions.rules import matches_tag_rule
from studbook.functions.sql import aliased_exprs, aliased_columns
from studbook.functions.statistics import latest_value
from studbook.functions.text import parse_tags
from studbook.operators.collapse import (
    scan_in_slices,
    latest_non_null,
    repartition_by_key,
)
from studbook.operators.projection import NULL_TEXT, ensure_columns, drop_null_rows

RAW_COLUMNS = (
    *LINEAGE_COLUMNS,
    *(c for c in ATTRIBUTE_COLUMNS if c != "bred_for"),
    *OPTIONAL_ATTRIBUTES,
)

SILVER_COLUMNS = (
    "id",
    "breed_name",
    "breed_group",
    "species_id",
    "origin",
    "country_code",
    "description",
    "history",
    "perfect_for",
    "temperament",
    "temperament_list",
    "life_span",
    "life_span_min_years",
    "life_span_max_years",
    "life_span_avg_years",
    "weight_imperial",
    "weight_metric",
    "weight_metric_min_kg",
    "weight_metric_max_kg",
    "weight_metric_avg_kg",
    "height_imperial",
    "height_metric",
    "height_metric_min_cm",
    "height_metric_max_cm",
    "image_url",
    "load_id",
    "raw_row_id",
    "good_for_families",
    "good_for_apartments",
)

# Columns derived from the parsed range bounds and traits.
DERIVED_VALUES = {
    "life_span_avg_years": midpoint("life_span_min_years", "life_span_max_years"),
    "weight_metric_avg_kg": midpoint("weight_metric_min_kg", "weight_metric_max_kg"),
    **{
        flag: matches_tag_rule("temperament_list", **rule)
        for flag, rule in FLAG_DEFINITIONS.items()
    },
}

# Each step adds columns that later steps can reuse, so each string is parsed only once.
_TYPING_STEPS = (
    {
        "breed_name": "name",
        **{
            column.replace("__", "_"): column
            for column in RAW_COLUMNS
            if "__" in column
        },
        "temperament_list": parse_tags("temperament"),
        "_years": extract_numbers("life_span"),
        "_kg": extract_numbers("weight__metric"),
        "_cm": extract_numbers("height__metric"),
    },
    {
        "life_span_min_years": safe_long("array_min(_years)"),
        "life_span_max_years": safe_long("array_max(_years)"),
        "weight_metric_min_kg": "array_min(_kg)",
        "weight_metric_max_kg": "array_max(_kg)",
        "height_metric_min_cm": "array_min(_cm)",
        "height_metric_max_cm": "array_max(_cm)",
    },
    DERIVED_VALUES,
)


def current_values(
    history_df: DataFrame, columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the latest non-null value of each column per id. Later nulls never overwrite it."""
    df = scan_in_slices(ensure_columns(history_df, columns), ["id"])
    return latest_non_null(df, ["id"], VERSION_KEY, columns, **extra_aggs)


def parse_breeds(current_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each id's current raw values into a silver row, passing through the ``carry`` columns.

    Ids that never had a name are dropped.
    """
    breeds_df = drop_null_rows(ensure_columns(current_df, RAW_COLUMNS), ["name"])
    for step in _TYPING_STEPS:
        breeds_df = breeds_df.select("*", *aliased_columns(**step))
    return breeds_df.selectExpr(*SILVER_COLUMNS, *carry)


def build_silver(history_df: DataFrame) -> DataFrame:
    """Aggregate the raw history to one row per breed, with parsed ranges, traits and flags."""
    return parse_breeds(current_values(history_df, RAW_COLUMNS))


def build_silver_repartitioned(history_df: DataFrame, num_partitions: int) -> DataFrame:
    """Build silver in a single scan, for a history whose loads are in separate large files."""
    df = ensure_columns(history_df, RAW_COLUMNS).select("id", *RAW_COLUMNS)
    df = repartition_by_key(df, ["id"], num_partitions)
    return parse_breeds(latest_non_null(df, ["id"], VERSION_KEY, RAW_COLUMNS))


def silver_view_query(
    relation: str, columns: Collection[str], slice_predicates: Sequence[str] = ("true",)
) -> str:
    """Return the SQL equivalent of ``build_silver`` for a relation with the given columns.

    ``slice_predicates`` takes the output of ``build_slice_predicates``.
    """
    latest_exprs = {
        name: latest_value(name, "_version") if name in columns else NULL_TEXT
        for name in RAW_COLUMNS
    }
    query = " UNION ALL ".join(
        f"SELECT * FROM stored WHERE {predicate}" for predicate in slice_predicates
    )
    query = f"SELECT *, {VERSION_KEY} AS _version FROM ({query})"
    query = f"SELECT id, {', '.join(aliased_exprs(latest_exprs))} FROM ({query}) GROUP BY id"
    for step in _TYPING_STEPS:
        query = f"SELECT *, {', '.join(aliased_exprs(step))} FROM ({query})"
    query = f"SELECT {', '.join(SILVER_COLUMNS)} FROM ({query}) WHERE name IS NOT NULL"
    return f"WITH stored AS (SELECT * FROM {relation}) {query}"
