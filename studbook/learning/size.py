"""Regression and clustering on body size. Both jobs read the breed dimension table."""

import math

from pyspark.sql import DataFrame

from studbook.catalogue import KNOWN_WEIGHT_CLASSES, WEIGHT_CLASS_EXPR
from studbook.functions.sql import literal, aliased_columns
from studbook.operators.clustering import k_means
from studbook.operators.regression import fit_least_squares
from studbook.scratch import checkpoint, checkpoint_with_metrics

WEIGHT = "weight_metric_avg_kg"
HEIGHT = "height_metric_max_cm"
LIFE_SPAN = "life_span_avg_years"


def predict_life_spans(breeds: DataFrame) -> DataFrame:
    """Regress life span on weight and height, and predict it for every breed that has both.

    The coefficients are repeated in each row. All are null if the fit has no unique solution.
    """
    selected = breeds.select("breed_name", WEIGHT, HEIGHT, LIFE_SPAN)
    examples = checkpoint(selected.dropna(subset=[WEIGHT, HEIGHT]))
    coefficients = (
        fit_least_squares(examples, [WEIGHT, HEIGHT], LIFE_SPAN) or [None] * 3
    )
    weight_coef, height_coef, intercept = (
        f"double({literal(value)})" for value in coefficients
    )
    return examples.select(
        "breed_name",
        LIFE_SPAN,
        *aliased_columns(
            predicted_years=f"{weight_coef} * {WEIGHT} + {height_coef} * {HEIGHT} + {intercept}",
            years_per_kg=weight_coef,
            years_per_cm=height_coef,
            intercept=intercept,
        ),
    )


def segment_by_size(breeds: DataFrame) -> DataFrame:
    """Cluster breeds with no missing measurements into four segments, from lightest to heaviest.

    Features are standardized, and k-means is initialized from the predefined weight classes.
    """
    features = [WEIGHT, HEIGHT, LIFE_SPAN]
    examples = breeds.dropna(subset=features).select(
        "breed_name", *features, *aliased_columns(weight_class=WEIGHT_CLASS_EXPR)
    )
    stat_exprs = {
        c: f"array(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))"
        for c in features
    }
    examples, stats = checkpoint_with_metrics(examples, **stat_exprs)
    scaled = {f"scaled_{name}": _standardize(name, *stats[name]) for name in features}
    points = examples.select("*", *aliased_columns(**scaled))
    segmented = k_means(
        points, list(scaled), start="weight_class", k=len(KNOWN_WEIGHT_CLASSES)
    )
    return segmented.select("breed_name", *features, "segment")


def _standardize(column: str, mean: float | None, stddev: float) -> str:
    if not 0 < stddev < math.inf:
        return "double(0)"
    return f"({column} - {literal(mean)}) / {literal(stddev)}"
