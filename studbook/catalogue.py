"""Domain constants for the breed catalogue: columns, vocabularies and data quality rules."""

from studbook.functions.ordering import sort_key
from studbook.functions.rules import bucketize
from studbook.functions.text import canonical_parts

DEFAULT_DATASET = "dog_breeds"

# Raw history schema: lineage columns, the breed id, then the attributes. All columns are strings.
LINEAGE_COLUMNS = ("raw_row_id", "load_id")
ATTRIBUTE_COLUMNS = (
    "name",
    "breed_group",
    "bred_for",
    "species_id",
    "origin",
    "country_code",
    "description",
    "history",
    "temperament",
    "life_span",
    "weight__imperial",
    "weight__metric",
    "height__imperial",
    "height__metric",
    "image__url",
)
HISTORY_COLUMNS = (*LINEAGE_COLUMNS, "id", *ATTRIBUTE_COLUMNS)

# Attributes that the models read but that the raw schema lacks until a load populates them.
OPTIONAL_ATTRIBUTES = ("perfect_for",)

# Sorts raw rows from oldest to newest.
VERSION_KEY = sort_key("load_id", "raw_row_id")

# Numeric measures derived for each breed in the silver layer.
MEASURE_COLUMNS = (
    "life_span_min_years",
    "life_span_max_years",
    "life_span_avg_years",
    "weight_metric_min_kg",
    "weight_metric_max_kg",
    "weight_metric_avg_kg",
    "height_metric_min_cm",
    "height_metric_max_cm",
)

# The traits and the weight limit that define the two suitability flags.
FAMILY_TRAITS = (
    "affectionate",
    "friendly",
    "gentle",
    "playful",
    "devoted",
    "patient",
    "docile",
    "good-natured",
    "sweet-tempered",
    "calm",
)
LOW_ENERGY_TRAITS = ("calm", "docile", "adaptable", "gentle", "easygoing")
HIGH_ENERGY_TRAITS = ("energetic", "athletic", "work-focused")
FLAG_DEFINITIONS = {
    "good_for_families": {"any_of": FAMILY_TRAITS},
    "good_for_apartments": {
        "any_of": LOW_ENERGY_TRAITS,
        "none_of": HIGH_ENERGY_TRAITS,
        "guard": "weight_metric_max_kg <= 25",
    },
}
FLAGS = tuple(FLAG_DEFINITIONS)

# Weight classes, based on a breed's maximum weight. Upper bounds are inclusive.
WEIGHT_CLASS_LIMITS_KG = (10, 25, 45)
KNOWN_WEIGHT_CLASSES = (
    "Small (<=10kg)",
    "Medium (10-25kg)",
    "Large (25-45kg)",
    "Giant (>45kg)",
)
UNKNOWN_CLASS = "Unknown"
WEIGHT_CLASSES = (*KNOWN_WEIGHT_CLASSES, UNKNOWN_CLASS)
WEIGHT_CLASS_EXPR = bucketize(
    "weight_metric_max_kg", WEIGHT_CLASS_LIMITS_KG, KNOWN_WEIGHT_CLASSES, UNKNOWN_CLASS
)

# Delimiter pattern for multi-valued groups, and a map of spelling variants to canonical names.
GROUP_SEPARATOR = r"[&/|]|(?<![A-Za-z0-9_])(?i:and)(?![A-Za-z0-9_])"
GROUP_ALIASES = {
    "Mixed breed": "Mixed",
    "Scent Hound": "Scenthound",
    "Spitz-type": "Spitz",
    "Primitive Types": "Primitive",
}
BREED_GROUPS_EXPR = canonical_parts("breed_group", GROUP_SEPARATOR, GROUP_ALIASES)

# Plausible life span range in years (inclusive).
LIFE_SPAN_BOUNDS_YEARS = (1, 25)
_LIFE_SPAN_OUT_OF_RANGE = "NOT BETWEEN {} AND {}".format(*LIFE_SPAN_BOUNDS_YEARS)

# Maps each quarantine reason to the SQL predicate that excludes a breed from the gold layer.
ROW_RULES = {
    "empty temperament_list": "size(temperament_list) = 0",
    "life_span_min_years out of range": f"life_span_min_years {_LIFE_SPAN_OUT_OF_RANGE}",
    "life_span_max_years out of range": f"life_span_max_years {_LIFE_SPAN_OUT_OF_RANGE}",
    **{
        comparison: comparison
        for comparison in (
            "life_span_min_years > life_span_max_years",
            "weight_metric_min_kg <= 0",
            "weight_metric_max_kg <= 0",
            "weight_metric_min_kg > weight_metric_max_kg",
            "height_metric_min_cm <= 0",
            "height_metric_max_cm <= 0",
            "height_metric_min_cm > height_metric_max_cm",
        )
    },
}
DUPLICATE_NAME_REASON = (
    "duplicate breed_name (kept one row, string-order tie-break on id)"
)
