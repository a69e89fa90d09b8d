from itertools import islice, product

import numpy as np
import pytest

from studbook.learning import queries
from studbook.learning.imputation import predict_groups, score_family_fit
from studbook.plans.models import load_silver
from studbook.plans.silver import build_silver
from tests.made_up_tables import make_history_df
from tests.support import assert_matches_sql, query_expected_rows, collect_sorted_tuples

HOLDOUT_PREDICATE = "right(id, 1) IN ('0', '5')"


def test_group_predictions_cover_holdout_and_missing_group_rows(spark, data_dir):
    expected_sql = f"""
        SELECT id, if(breed_group IS NULL, 'missing', 'holdout') AS role,
            min(canonical) AS known_group
        FROM silver_breeds LEFT JOIN group_text_parts ON text = breed_group
        WHERE id IS NOT NULL
        GROUP BY id, breed_group
        HAVING breed_group IS NULL
            OR (count(DISTINCT canonical) = 1 AND known_group <> '' AND {HOLDOUT_PREDICATE})
    """
    predictions_df = queries.predict_missing_group(spark, data_dir).dropna(
        subset="predicted_group"
    )
    assert_matches_sql(predictions_df.drop("predicted_group"), data_dir, expected_sql)


def test_family_scores_cover_holdout_and_missing_temperament_rows(spark, data_dir):
    expected_sql = f"""
        SELECT id, if(temperament IS NULL, 'missing', 'holdout') AS role,
            if(temperament IS NULL, NULL, good_for_families) AS known_flag
        FROM silver_breeds
        WHERE id IS NOT NULL AND description IS NOT NULL AND (temperament IS NULL OR {HOLDOUT_PREDICATE})
    """
    scores_df = queries.family_flag_from_text(spark, data_dir)
    assert_matches_sql(
        scores_df.filter("score BETWEEN 0 AND 1").drop("score"), data_dir, expected_sql
    )


def test_group_predictions_meet_accuracy_threshold_without_label_leakage(
    spark, sample_dir
):
    predictions_df = queries.predict_missing_group(spark, sample_dir)
    holdout_rows = predictions_df.filter("role = 'holdout'").collect()
    assert (
        np.mean([row.known_group == row.predicted_group for row in holdout_rows]) > 0.65
    )

    relabel_expr = f"if({HOLDOUT_PREDICATE} AND breed_group = 'Drover', 'Sledge', breed_group) AS breed_group"
    silver_df = load_silver(spark, sample_dir).selectExpr(
        "* EXCEPT (breed_group)", relabel_expr
    )
    rerun_df = predict_groups(silver_df.repartition(5))
    assert collect_sorted_tuples(rerun_df.drop("known_group")) == collect_sorted_tuples(
        predictions_df.drop("known_group")
    )


def test_family_scores_meet_auc_threshold_without_label_leakage_or_case_sensitivity(
    spark, sample_dir
):
    scores_df = queries.family_flag_from_text(spark, sample_dir)
    rows = scores_df.collect()
    positive_scores = [row.score for row in rows if row.known_flag is True]
    negative_scores = [row.score for row in rows if row.known_flag is False]
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 > 0.85

    silver_df = load_silver(spark, sample_dir).selectExpr(
        "* EXCEPT (good_for_families, description)",
        f"good_for_families != ({HOLDOUT_PREDICATE}) AS good_for_families",
        "upper(description) AS description",
    )
    rerun_df = score_family_fit(silver_df.repartition(5))
    assert collect_sorted_tuples(rerun_df.drop("known_flag")) == collect_sorted_tuples(
        scores_df.drop("known_flag")
    )


@pytest.mark.parametrize(
    ("training", "group", "score"),
    [([], None, 0.5), ([{"breed_group": "Marsh", "temperament": "Aloof"}], "Marsh", 0)],
)
def test_models_handle_empty_or_single_row_training_set(spark, training, group, score):
    examples = [
        {"id": "1", "name": "Known", "description": "", **record} for record in training
    ]
    unlabelled_record = {"id": "2", "name": "Bare", "description": ""}
    silver_df = build_silver(make_history_df(spark, unlabelled_record, *examples))
    assert collect_sorted_tuples(predict_groups(silver_df)) == [
        ("2", "missing", None, group)
    ]
    assert collect_sorted_tuples(score_family_fit(silver_df)) == [
        ("2", "missing", None, score)
    ]


def test_predict_groups_supports_600_classes(spark):
    breeds = (
        {
            "id": str(n),
            "name": "n",
            "breed_group": f"G{n // 10}",
            "temperament": f"t{n // 10}, x",
        }
        for n in range(6000)
    )
    predictions = predict_groups(
        build_silver(make_history_df(spark, *breeds))
    ).collect()
    assert len(predictions) == 1200
    assert all(row.known_group == row.predicted_group for row in predictions)


def test_rarest_word_in_large_vocabulary_affects_score(spark):
    common_words = " ".join(
        map("".join, islice(product("bcdfghjklmnpqrst", repeat=4), 40_000))
    )
    labelled = [
        ("Calm", f"{common_words} cuddly"),
        ("Calm", common_words),
        ("Aloof", common_words),
        ("Aloof", common_words),
    ]
    examples = [*labelled, (None, "cuddly"), (None, "unheard")]
    breeds = (
        {"id": f"{n}1", "name": str(n), "temperament": traits, "description": text}
        for n, (traits, text) in enumerate(examples)
    )
    scores = collect_sorted_tuples(
        score_family_fit(build_silver(make_history_df(spark, *breeds))).drop("role")
    )
    assert [score for *_, score in scores] == pytest.approx([2 / 3, 1 / 2], abs=1e-4)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_converge_with_inertia_no_higher_than_weight_classes(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_sql = """
        SELECT breed_name, weight_class FROM classed_breeds
        WHERE weight_metric_avg_kg + height_metric_max_cm + life_span_avg_years IS NOT NULL
        ORDER BY breed_name
    """
    names, weight_classes = zip(
        *(row.values() for row in query_expected_rows(data_dir, expected_sql))
    )
    actual = collect_sorted_tuples(queries.breed_size_segments(spark, data_dir))
    assert tuple(row[0] for row in actual) == names
    assert actual == collect_sorted_tuples(queries.breed_size_segments(spark, data_dir))

    points, segments = np.array([row[1:4] for row in actual]), np.array(
        [row[4] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels):
        clusters = (points[np.array(labels) == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (nearest_segments == segments).mean() >= 0.99
    assert compute_inertia(segments) <= compute_inertia(weight_classes)


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert queries.breed_size_segments(spark, empty_dir).isEmpty()
