"""Naive Bayes over token sets. The model is a table of counts, so it can scale to any size.

Training is a single aggregation and scoring is a single join on tokens. Each row is scored only
against labels it shares a token with, plus the two most frequent so that it always gets a prediction.
"""

from pyspark.sql import DataFrame

from studbook.functions.ordering import nulls_first
from studbook.functions.sql import aliased_columns
from studbook.operators.joins import lookup_join
from studbook.scratch import checkpoint_with_metrics

# Log weights are summed as integer multiples of this unit to make the sum order-independent.
_ROUNDING_UNIT = 1e-9

# Append a null sentinel token to every row to count the rows per label in the same pass.
_EXPLODE_TOKENS = (
    "explode(array_append(array_distinct(array_compact(tokens)), NULL)) AS token"
)


def classify(training_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Train on the ``tokens`` and ``label`` of ``training_df`` and predict labels for ``input_df``.

    Adds ``predicted``, the most likely label, and its ``probability``. Both are null if there is no
    training data. ``input_df`` needs a unique ``id`` and is read twice, so it should be checkpointed.
    """
    token_label_counts = (
        training_df.selectExpr("label", _EXPLODE_TOKENS)
        .groupBy("token", "label")
        .count()
    )
    counts_by_token = token_label_counts.groupBy("token").agg(
        *aliased_columns(seen="collect_list(struct(count, label))")
    )
    model, metrics = checkpoint_with_metrics(
        counts_by_token, vocabulary="greatest(count(token), 1)"
    )

    # With Laplace smoothing, a token's log-likelihood is ln(1 + count) plus that of an unseen token.
    label_aggs = aliased_columns(
        prior="ln(sum(if(token IS NULL, count, 0)))",
        unseen=f"-ln(sum(if(token IS NULL, 0, count)) + {metrics['vocabulary']})",
    )
    label_stats = (
        model.selectExpr("token", "inline(seen)").groupBy("label").agg(*label_aggs)
    )
    join_key = nulls_first("token")
    top_labels = "slice(sort_array(seen, false).label, 1, 2)"
    fallback = f"transform({top_labels}, label -> struct(0L AS count, label AS label))"
    candidates = f"if(token IS NULL, {fallback}, seen)"
    input_tokens = input_df.selectExpr("id", _EXPLODE_TOKENS).select(
        "id", *aliased_columns(key=join_key)
    )
    label_weights = (
        lookup_join(
            input_tokens,
            model.select(*aliased_columns(key=join_key, seen=candidates)),
            ["key"],
            spread_by=["id"],
        )
        .selectExpr("id", "seen", "count(*) OVER (PARTITION BY id) - 1 AS known")
        .selectExpr("id", "known", "inline(seen)")
        .groupBy("id", "known", "label")
        .agg(*aliased_columns(weight=f"sum(bigint(log1p(count) / {_ROUNDING_UNIT}))"))
    )
    scores = lookup_join(
        label_weights, label_stats, ["label"], spread_by=["id"]
    ).select(
        "id",
        "label",
        *aliased_columns(score=f"prior + known * unseen + weight * {_ROUNDING_UNIT}"),
    )
    ranked = aliased_columns(
        ranked="sort_array(collect_list(struct(score, label)), false)"
    )
    normalizer = "aggregate(ranked.score, 0d, (total, score) -> total + exp(score - ranked[0].score))"
    prediction_columns = aliased_columns(
        predicted="ranked[0].label", probability=f"1 / {normalizer}"
    )
    return input_df.join(
        scores.groupBy("id").agg(*ranked).select("id", *prediction_columns),
        "id",
        "left",
    )
