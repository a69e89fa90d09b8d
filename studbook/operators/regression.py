"""Ordinary least squares computed from a single aggregation.

MLlib's estimator silently falls back to an iterative solver when the features are collinear. This
implementation reports that there is no unique solution instead.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from studbook.functions.sql import aliased_columns, quoted

_SINGULARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> list[float] | None:
    """Fit on complete rows and return the slopes followed by the intercept, or None if not unique."""
    columns = [f"double({quoted(name)})" for name in (*features, target)]
    feature_columns = columns[:-1]
    covariance_exprs = (
        f"covar_pop({x}, {y})" for x in feature_columns for y in columns
    )
    complete_df = df.dropna(subset=[*features, target])
    moments = complete_df.agg(
        *aliased_columns(
            all_vary=" AND ".join(f"min({x}) < max({x})" for x in feature_columns),
            means=f"array({', '.join(f'avg({x})' for x in columns)})",
            covariances=f"array({', '.join(covariance_exprs)})",
        )
    ).first()
    if not moments.all_vary or not np.isfinite(moments.covariances).all():
        return None

    cov_matrix = np.reshape(moments.covariances, (len(feature_columns), len(columns)))
    feature_cov = cov_matrix[:, :-1]
    target_cov = cov_matrix[:, -1]
    std_devs = np.sqrt(np.diag(feature_cov))
    correlations = feature_cov / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations).min() < _SINGULARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, target_cov / std_devs) / std_devs
    return [*slopes.tolist(), float(moments.means[-1] - slopes @ moments.means[:-1])]
