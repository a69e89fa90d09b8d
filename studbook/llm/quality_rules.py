"""Quality filtering by two fixed thresholds and decision lists learned from labelled documents.

One list detects low-quality documents from text statistics. If toxicity labels are available, a
second detects toxic documents from their share of terms associated with the toxic examples.
Features and predictions are Spark expressions, so classifying a corpus is one scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from studbook.functions.sql import aliased_columns
from studbook.llm.decision_list import Rule, first_match, learn_rules
from studbook.llm.frames import (
    quoted_col,
    make_struct,
    text_or_empty,
    with_derived_columns,
)
from studbook.llm.text_statistics import (
    flagged_ratios,
    extract_terms,
    text_counts,
    text_ratios,
)
from studbook.scratch import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 10_000
# To be flagged, a term needs a minimum count and fraction of toxic examples among those with it.
MIN_TERM_EXAMPLES, MIN_TERM_PRECISION = 5, 0.8
MAX_FLAGGED_TERMS = 5_000
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Decision lists for low-quality and toxic text, and the terms the toxicity rules count."""

    poor: Sequence[Rule] = ()
    toxic: Sequence[Rule] = ()
    flagged_terms: Sequence[str] = ()


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_flagged_terms: int = MAX_FLAGGED_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    toxic_col: str = "toxic",
) -> QualityRules:
    """Learn rules that detect low-quality (quality = 0) and toxic (toxic = 1) documents.

    Up to ``max_examples`` labelled documents are sampled by a hash of their ids. Only their labels
    are broadcast, and only their statistics are collected to the driver, together with the
    ``max_flagged_terms`` most frequent flagged terms.

    Labels that are null or have a null id are ignored, and an id with conflicting labels counts as
    low-quality or toxic. A decision list is empty unless both of its classes occur. The toxic
    column is optional.
    """
    toxic_label = quoted_col(toxic_col) if toxic_col in labels.columns else F.lit(None)
    labels_by_id = labels.groupBy(quoted_col(id_col).alias("id")).agg(
        F.bool_or(quoted_col(label_col).cast("int") == 0).alias("poor"),
        F.bool_or(toxic_label.cast("int") == 1).alias("toxic"),
    )
    texts = docs.select(
        quoted_col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    matched_labels = texts.select("id").join(
        labels_by_id.dropna("all", subset=["poor", "toxic"]), "id"
    )
    sampled_labels = (
        matched_labels.distinct().orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )

    def derive_features(counts: Column) -> dict[str, Column]:
        return {
            "form": make_struct(**text_ratios(counts)),
            "terms": make_struct(**flagged_ratios(counts)),
        }

    with staged(
        docs.sparkSession, texts.join(F.broadcast(sampled_labels), "id")
    ) as labelled_docs:
        terms = _learn_flagged_terms(labelled_docs, max_flagged_terms)
        features = with_derived_columns(
            labelled_docs, text_counts(F.col("text"), terms), derive_features
        )
        deduplicated = features.drop("text").distinct()
        sample = (
            deduplicated.orderBy(F.xxhash64("id", "form")).limit(max_examples).collect()
        )
    toxic_rules = _learn_decision_list(sample, "terms", "toxic")
    low_quality_rules = _learn_decision_list(sample, "form", "poor")
    return QualityRules(low_quality_rules, toxic_rules, terms if toxic_rules else ())


def _learn_flagged_terms(labelled_docs: DataFrame, limit: int) -> tuple[str, ...]:
    """Return the terms associated with the toxic examples. Duplicate texts count once."""
    texts = labelled_docs.filter("toxic IS NOT NULL").select("text", "toxic").distinct()
    doc_terms = texts.select(
        F.explode(F.array_distinct(extract_terms(F.col("text")))).alias("term"), "toxic"
    )
    term_counts = doc_terms.groupBy("term").agg(
        *aliased_columns(toxic="count_if(toxic)", examples="count(*)")
    )
    flagged_terms = term_counts.filter(
        f"toxic >= {MIN_TERM_EXAMPLES} AND toxic >= {MIN_TERM_PRECISION} * examples"
    )
    return tuple(
        row.term for row in flagged_terms.orderBy(F.desc("toxic"), "term").take(limit)
    )


def _learn_decision_list(
    sample: list[Row], features_col: str, label_col: str
) -> tuple[Rule, ...]:
    """Learn rules that predict ``label_col`` from the fields of the ``features_col`` struct."""
    labelled_rows = [row for row in sample if row[label_col] is not None]
    if not labelled_rows:
        return ()
    feature_matrix = np.array([row[features_col] for row in labelled_rows], float)
    examples = dict(zip(labelled_rows[0][features_col].asDict(), feature_matrix.T))
    return tuple(
        learn_rules(examples, np.array([row[label_col] for row in labelled_rows]))
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules, text_col: str = "text"
) -> DataFrame:
    """Add the ``BASE_COUNTS``, ``base_failed``, ``rule``, ``kept`` and ``toxic_rule`` columns.

    ``base_failed`` is true if the text has fewer than 50 words (including null and empty text), or
    over half of its words are in repeated windows. ``rule`` is the first matching low-quality rule,
    or null. ``kept`` is true if neither applies. ``toxic_rule`` is the first matching toxicity
    rule, or null, and does not affect ``kept``. Rows are evaluated independently, so duplicates
    get identical results.
    """

    def derive_columns(counts: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
        )
        base_failed = (counts.n_words < MIN_WORDS) | is_repetitive
        rule = first_match(rules.poor, text_ratios(counts))
        return {name: counts[name] for name in BASE_COUNTS} | {
            "base_failed": base_failed,
            "kept": ~base_failed & rule.isNull(),
            "rule": rule,
            "toxic_rule": first_match(rules.toxic, flagged_ratios(counts)),
        }

    return with_derived_columns(
        docs, text_counts(text_or_empty(text_col), rules.flagged_terms), derive_columns
    )
