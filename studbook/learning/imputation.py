"""Imputation of missing breed attributes.

Labelled breeds whose id ends in 0 or 5 are held out of training and scored with the role
``holdout``, so every result includes the data needed to evaluate the model.
"""

from pyspark.sql import DataFrame

from studbook.catalogue import BREED_GROUPS_EXPR
from studbook.functions.sql import aliased_columns
from studbook.operators.classification import classify
from studbook.prose.words import PROSE_WORDS
from studbook.scratch import checkpoint

# The group model bins numeric features on a log scale, with this many bins per factor of e.
_BANDS = {
    "weight_metric_avg_kg": 3,
    "height_metric_max_cm": 6,
    "life_span_avg_years": 6,
}


def _classify_breeds(
    silver: DataFrame, tokens: str, label: str, is_missing: str
) -> DataFrame:
    role = (
        f"CASE WHEN {is_missing} THEN 'missing' WHEN label IS NULL THEN NULL "
        "WHEN right(id, 1) IN ('0', '5') THEN 'holdout' ELSE 'training' END"
    )
    examples = checkpoint(
        silver.filter("id IS NOT NULL")
        .select("*", *aliased_columns(label=label))
        .select("id", "label", *aliased_columns(role=role, tokens=tokens))
    )
    return classify(
        examples.filter("role = 'training'"), examples.filter("role != 'training'")
    )


def predict_groups(silver: DataFrame) -> DataFrame:
    """Predict the breed group from traits and measurements, training on single-group breeds."""
    bin_exprs = (
        f"concat('{name} ', floor({scale} * log1p({name})))"
        for name, scale in _BANDS.items()
    )
    predictions = _classify_breeds(
        silver.select("*", *aliased_columns(groups=BREED_GROUPS_EXPR)),
        tokens=f"concat(temperament_list, array_compact(array({', '.join(bin_exprs)})))",
        label="if(size(groups) = 1, nullif(groups[0], ''), NULL)",
        is_missing="breed_group IS NULL",
    )
    return predictions.selectExpr(
        "id", "role", "label AS known_group", "predicted AS predicted_group"
    )


def score_family_fit(silver: DataFrame) -> DataFrame:
    """Score family-friendliness from free text only. Without training rows, all scores are 0.5."""
    predictions = _classify_breeds(
        silver.filter("description IS NOT NULL"),
        tokens=f"array_distinct({PROSE_WORDS})",
        label="if(size(temperament_list) > 0, good_for_families, NULL)",
        is_missing="label IS NULL",
    )
    score = "coalesce(if(predicted, probability, 1 - probability), 0.5d)"
    return predictions.selectExpr(
        "id", "role", "label AS known_flag", f"round({score}, 9) AS score"
    )
