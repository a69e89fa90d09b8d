"""The data dictionary that every build stores in the catalog with the models."""

from studbook.catalogue import FAMILY_TRAITS, FLAG_DEFINITIONS, WEIGHT_CLASSES
from studbook.sources.external_tables import Description

_APARTMENT_FLAG_RULE = FLAG_DEFINITIONS["good_for_apartments"]

# Column descriptions are shared across models unless a model overrides them.
_COLUMN_DESCRIPTIONS = {
    "raw_row_id": "The loader's id of a raw row. Within a load, greater text is newer.",
    "load_id": "The snapshot that a row came in. It is text, and greater text is newer.",
    "id": "The service's id of the breed, kept as text.",
    "breed_id": "The breed's id, as in silver_breeds.",
    "breed_name": "The breed's newest name.",
    "breed_group": "The group as the service writes it, which may join several.",
    "species_id": "The service's code for the species. It is a label, not a number.",
    "perfect_for": "Whom the service says the breed suits. Null until a load supplies it.",
    "temperament_list": "The distinct traits in the temperament text, in lower case and sorted.",
    "life_span_min_years": "The least number in the life-span text, rounded to whole years.",
    "life_span_max_years": "The greatest number in the life-span text, rounded to whole years.",
    "life_span_avg_years": "The middle of the life-span range, not an observed mean.",
    "weight_metric_min_kg": "The least number in the metric weight text, of either sex.",
    "weight_metric_max_kg": "The greatest number in the metric weight text, of either sex.",
    "weight_metric_avg_kg": "The middle of the weight range, to one decimal.",
    "height_metric_min_cm": "The least number in the metric height text, of either sex.",
    "height_metric_max_cm": "The greatest number in the metric height text, of either sex.",
    "good_for_families": f"A heuristic: the traits include one of {', '.join(FAMILY_TRAITS)}.",
    "good_for_apartments": (
        f"A heuristic: the traits include one of {', '.join(_APARTMENT_FLAG_RULE['any_of'])} and none of "
        f"{', '.join(_APARTMENT_FLAG_RULE['none_of'])}, and {_APARTMENT_FLAG_RULE['guard']}. "
        "False if the weight is unknown."
    ),
    "exclusion_reasons": "Every quality rule that the breed breaks.",
    "trait": "One trait of the breed, in lower case.",
    "weight_class": f"By the greatest weight, one of {', '.join(WEIGHT_CLASSES)}.",
    "num_breeds": "The accepted breeds in the class.",
    "pct_of_total": "Their share of all accepted breeds, in percent.",
    "avg_weight_kg": "The mean of the breeds' weight midpoints. Null for the unknown class.",
    "avg_life_span_years": "The mean of the breeds' life-span midpoints.",
}
_GROUP_COLUMN_DESCRIPTIONS = _COLUMN_DESCRIPTIONS | {
    "breed_group": "One group of the breed, with spelling variants folded."
}

DESCRIPTIONS = {
    "bronze_breeds": Description(
        "One row per record and load, exactly as stored. Breeds repeat across loads.",
        _COLUMN_DESCRIPTIONS,
    ),
    "silver_breeds": Description(
        "One row per breed id that ever had a name, with each column's newest non-null value.",
        _COLUMN_DESCRIPTIONS,
    ),
    "gold_breeds": Description(
        "One row per breed that passes every quality rule; names are unique. "
        "All other breeds are in gold_breeds_excluded.",
        _COLUMN_DESCRIPTIONS,
    ),
    "gold_breeds_excluded": Description(
        "One row per breed that is kept out of gold_breeds, with all its reasons.",
        _COLUMN_DESCRIPTIONS,
    ),
    "gold_breed_groups": Description(
        "One row per accepted breed and group.", _GROUP_COLUMN_DESCRIPTIONS
    ),
    "gold_breed_temperaments": Description(
        "One row per accepted breed and trait.", _COLUMN_DESCRIPTIONS
    ),
    "gold_breed_attributes": Description(
        "One row per accepted breed, group and trait, so that all charts can filter each other. "
        "A breed has many rows: counts and shares must use distinct breed_id.",
        _GROUP_COLUMN_DESCRIPTIONS,
    ),
    "gold_weight_class_summary": Description(
        "One row per weight class that has accepted breeds.", _COLUMN_DESCRIPTIONS
    ),
    "audit_data_tests": Description("One row per data test that the latest build ran."),
}
