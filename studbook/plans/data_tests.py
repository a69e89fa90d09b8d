"""The 38 data tests that validate the raw table and the models.

Invariants that gold guarantees by construction have error severity. Duplicate names are a known
source data quality issue that gold resolves, so they only trigger a warning in silver.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation

from studbook.catalogue import FLAGS, LIFE_SPAN_BOUNDS_YEARS, WEIGHT_CLASSES
from studbook.functions.sql import Scalar, aliased_columns
from studbook.operators import assertions
from studbook.operators.assertions import (
    Check,
    Relations,
    PrecomputedCounts,
    run_checks,
)
from studbook.plans.models import (
    DIMENSION,
    GROUP_BRIDGE,
    QUARANTINE,
    RAW,
    SILVER,
    SUMMARY,
    TRAIT_BRIDGE,
    WIDE_TABLE,
)

NOT_NULL_COLUMNS = {
    RAW: ("name",),
    SILVER: ("id", "breed_name", "breed_group", "species_id", "image_url"),
    DIMENSION: ("breed_id", "breed_name"),
    QUARANTINE: ("id", "exclusion_reasons"),
    GROUP_BRIDGE: ("breed_id", "breed_name", "breed_group"),
    TRAIT_BRIDGE: ("breed_id", "breed_name", "trait"),
    WIDE_TABLE: ("breed_id", "breed_name", "breed_group", "trait", "weight_class"),
    SUMMARY: ("weight_class", "num_breeds", "avg_life_span_years"),
}
UNIQUE_COLUMNS = (
    (SILVER, "id", "error"),
    (SILVER, "breed_name", "warn"),
    (DIMENSION, "breed_id", "error"),
    (DIMENSION, "breed_name", "error"),
    (QUARANTINE, "id", "error"),
)
BODY_RANGES = (
    ("weight_metric_min_kg", "weight_metric_max_kg"),
    ("height_metric_min_cm", "height_metric_max_cm"),
)
LIFE_RANGE = ("life_span_min_years", "life_span_max_years")


def unaccounted_breeds(relations: Relations) -> DataFrame:
    """Return the silver ids that are not in exactly one of the dimension and quarantine tables."""
    targets = [(relations[DIMENSION], "breed_id"), (relations[QUARANTINE], "id")]
    return assertions.check_reconciled(relations[SILVER], targets, "id")


def wide_table_mismatch(relations: Relations) -> DataFrame:
    """Return one row with the wide table and dimension breed counts if they differ."""
    counts_df = assertions.check_entity_count(
        relations[WIDE_TABLE], relations[DIMENSION], "breed_id"
    )
    return counts_df.toDF("attr_breeds", "gold_breeds_count")


def _find_ids_missing_from_silver(relations: Relations) -> DataFrame:
    return assertions.check_relationship(
        relations[DIMENSION], "breed_id", relations[SILVER], "id"
    )


def _unique_check(relation: str, column: str, severity: str) -> Check:
    def find_duplicates(relations: Relations) -> DataFrame:
        return assertions.check_unique(relations[relation], column)

    return Check(relation, "unique", column, find_duplicates, severity)


def _accepted_values_check(
    relation: str, column: str, values: Sequence[Scalar]
) -> Check:
    return Check(
        relation, "accepted_values", column, assertions.is_not_accepted(column, values)
    )


DATA_TESTS = (
    *(
        Check(relation, "not_null", column, assertions.is_missing(column))
        for relation, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    *(_unique_check(*spec) for spec in UNIQUE_COLUMNS),
    *(_accepted_values_check(SILVER, flag, (True, False)) for flag in FLAGS),
    _accepted_values_check(SUMMARY, "weight_class", WEIGHT_CLASSES),
    Check(DIMENSION, "relationships", "breed_id", _find_ids_missing_from_silver),
    Check(SILVER, "assert", "check_body_size", assertions.is_not_positive(BODY_RANGES)),
    Check(
        SILVER,
        "assert",
        "check_life_span",
        assertions.is_out_of_bounds(*LIFE_RANGE, *LIFE_SPAN_BOUNDS_YEARS),
    ),
    Check(
        SILVER,
        "assert",
        "check_temperament_not_empty",
        assertions.is_empty("temperament_list"),
    ),
    Check(DIMENSION, "assert", "accounted", unaccounted_breeds),
    Check(WIDE_TABLE, "assert", "check_attribute_breed_count", wide_table_mismatch),
)


class WriteObserver:
    """Collects row counts and row-level test violation counts while models are written."""

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def over(self, model: str, df: DataFrame) -> DataFrame:
        """Attach an observation. The result must be fully written before calling ``tallies``."""
        self._observations[model] = observation = Observation()
        return df.observe(
            observation,
            *aliased_columns(**assertions.build_check_aggregates(DATA_TESTS, model)),
        )

    def tallies(self) -> PrecomputedCounts:
        """Return the counts so far. Spark omits DataFrames known to be empty before execution."""
        return {
            model: metrics
            for model, observation in self._observations.items()
            if (metrics := observation.get)
        }


def run_data_tests(
    relations: Relations,
    relation_names: Collection[str] | None = None,
    precomputed_counts: PrecomputedCounts | None = None,
) -> DataFrame:
    """Run all data tests, or only those on ``relation_names``. See ``run_checks``."""
    selected_tests = [
        test
        for test in DATA_TESTS
        if relation_names is None or test.relation in relation_names
    ]
    return run_checks(selected_tests, relations, precomputed_counts)
