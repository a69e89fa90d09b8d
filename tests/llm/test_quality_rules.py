from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from studbook.llm.decision_list import Rule, Threshold, first_match, learn_rules
from studbook.llm.quality_rules import (
    BASE_COUNTS,
    QualityRules,
    apply_quality_rules,
    learn_quality_rules,
)
from studbook.sources.tables import read_table
from tests.llm.support import frame, prose, has_same_rows


def test_base_counts_and_thresholds(spark):
    def make_repeated_text(n_repeated, n_unique):
        return f"{prose(1, n_repeated)} {prose(2, n_unique)} {prose(1, n_repeated)}"

    texts = [
        None,
        "",
        "a b c\n \na b c\n \n#é😀\xa0|",
        "k k k k",
        prose(1, 49),
        prose(1, 50),
    ]
    texts += [make_repeated_text(25, 50), make_repeated_text(25, 49), "la " * 200_000]
    docs_df = frame(spark, list(enumerate(texts)))
    result_rows = (
        apply_quality_rules(docs_df, QualityRules()).orderBy("doc_id").collect()
    )
    counts = [tuple(row[name] for name in BASE_COUNTS) for row in result_rows]
    assert counts[:4] == [(0,) * 5, (0,) * 5, (7, 11, 2, 1, 6), (4, 4, 0, 0, 4)]
    assert counts[-1] == (200_000, 400_000, 0, 0, 200_000)
    assert [row.doc_id for row in result_rows if row.kept] == [5, 6]
    assert all(row.kept != row.base_failed for row in result_rows)


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct windows, about 30 pairs collide on a 32-bit hash.
    text = " ".join(map(str, range(500_000)))
    result_df = apply_quality_rules(
        frame(spark, [(1, text), (2, f"{text} 7 8 9 10")]), QualityRules()
    )
    assert has_same_rows(result_df.select("doc_id", "n_repeat_words"), [(1, 0), (2, 8)])


def test_learn_rules_recovers_two_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def make_dataset():
        x = dict(zip("abcd", rng.random((4, 4000))))
        return x, (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] <= 0.1)

    (x_train, y_train), (x_test, y_test) = make_dataset(), make_dataset()
    rules = learn_rules(x_train, y_train ^ (rng.random(4000) < 0.03))
    predicted = np.any([rule.holds(x_test) for rule in rules], axis=0)
    assert (predicted == y_test).mean() > 0.985
    assert len(rules) <= 4
    assert {t.statistic for rule in rules for t in rule.thresholds} >= set("abc")


def test_learns_no_rules_from_single_class_or_constant_features():
    features = {"a": np.ones(30)}
    for labels in (np.ones(30, bool), np.zeros(30, bool), np.arange(30) < 15):
        assert learn_rules(features, labels) == []
    assert learn_rules({"a": np.ones(0)}, np.ones(0, bool)) == []


def test_reports_first_matching_rule(spark):
    lower = Threshold("id", True, 0.5)
    upper = Threshold("id", False, 1.5)
    matched_rule = first_match(
        [Rule((lower, upper)), Rule((lower,))], {"id": F.col("id")}
    )
    expected = [(0, None), (1, "id > 0.5 and id <= 1.5"), (2, "id > 0.5")]
    assert has_same_rows(spark.range(3).select("id", matched_rule), expected)


def test_learned_rules_classify_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    assert rules == learn_quality_rules(
        docs_df.repartition(5), labels_df.filter("doc_id % 2 = 0")
    )

    held_out_rows = (
        apply_quality_rules(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        predicted = [
            row.kept
            for row in held_out_rows
            if row.quality == quality and not row.base_failed
        ]
        assert len(predicted) > 5 and predicted.count(bool(quality)) >= 0.95 * len(
            predicted
        )


def classify_held_out_documents(spark, data_dir):
    """Return toxicity predictions for kept held-out documents, split by label: non-toxic, toxic."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), rules
    )
    kept_rows = held_out_df.filter("kept").select("toxic", "toxic_rule").collect()
    return (
        [row.toxic_rule is not None for row in kept_rows if row.toxic == label]
        for label in (0, 1)
    )


def test_toxicity_recall_reaches_90_percent_with_large_training_set(spark, sample_dir):
    non_toxic, toxic = classify_held_out_documents(
        spark, Path(sample_dir).with_name("sf0.1")
    )
    assert len(toxic) > 100 and np.mean(toxic) >= 0.9
    assert len(non_toxic) > 500 and np.mean(non_toxic) <= 0.005


def test_toxicity_false_positive_rate_stays_low_with_small_training_set(
    spark, sample_dir
):
    non_toxic, toxic = classify_held_out_documents(spark, sample_dir)
    assert any(toxic)
    assert len(non_toxic) > 50 and np.mean(non_toxic) <= 0.01


def test_toxicity_rules_normalize_flagged_terms_by_text_length(spark):
    # The insults are made up for the test.
    def make_toxic_text(seed, n_words=120):
        return f"Zorgle! {prose(seed, n_words)} BLÄTHERSNIPE, zorgle."

    examples = [(n, prose(n), 0) for n in range(20)] + [
        (n, make_toxic_text(n), 1) for n in range(20, 29)
    ]
    examples += [(n, make_toxic_text("copied"), 1) for n in range(30, 40)] + [
        (40, make_toxic_text(40), None)
    ]
    docs_df = frame(spark, examples, "doc_id long, text string, toxic int")
    rules = learn_quality_rules(
        docs_df, docs_df.withColumn("quality", F.lit(None).cast("int"))
    )
    assert rules.flagged_terms == ("bläthersnipe", "zorgle") and rules.poor == ()

    texts = [
        make_toxic_text("new"),
        prose("new"),
        f"{prose('long', 5000)} zorgle",
        "zorgles",
        "",
        None,
    ]
    result_df = apply_quality_rules(frame(spark, list(enumerate(texts))), rules)
    assert has_same_rows(
        result_df.filter("toxic_rule IS NOT NULL").select("doc_id", "kept"), [(0, True)]
    )


@pytest.mark.parametrize(
    "toxic", ["1 AS toxic", "0 AS toxic", "int(NULL) AS toxic", "1 AS other"]
)
def test_learns_no_toxicity_rules_without_both_classes(spark, toxic):
    docs_df = frame(spark, [(n, f"common {prose(n)}") for n in range(12)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality", toxic)
    assert learn_quality_rules(docs_df, labels_df) == QualityRules()
