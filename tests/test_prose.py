"""Tests for topic tagging and fact extraction on synthetic descriptions and histories."""

import random

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from studbook.operators.topic_model import TERMS_PER_BLOCK, with_topic_mixtures
from studbook.plans.silver import build_silver
from studbook.prose import queries
from studbook.prose.facts import extract_facts
from studbook.prose.topics import tag_topics
from studbook.scratch import checkpoint
from tests.made_up_tables import make_history_df
from tests.support import query_expected_rows, collect_sorted_tuples

TOPIC_VOCABULARIES = [
    "river nets swims ducks reeds boats marsh tide".split(),
    "sheep flock pasture herds fold lambs crook wool".split(),
    "snow sledge harness frost trail tundra ice pulls".split(),
]

SAMPLE_TEXT = (
    "The salt-traders of Upper Vémdöz raised it in the 1670s for gathering ewes. "
    "It was later crossed with birch dogs from Jofrim. A stud book was opened at Vemnah in 1798. "
    "Only 166 were left after a poor harvest in 1958. One family of monks kept the line alive."
)


def build_breeds_with_texts(spark, column, texts):
    records = (
        {"id": str(i), "name": f"Breed {i}", column: text}
        for i, text in enumerate(texts)
    )
    return build_silver(make_history_df(spark, *records))


def test_tag_topics_recovers_known_topics_deterministically(spark):
    rng = random.Random(0)
    texts = [
        f"The dog {' and '.join(rng.sample(TOPIC_VOCABULARIES[i % 3], 5))}."
        for i in range(150)
    ]
    silver_df = build_breeds_with_texts(
        spark, "description", [*texts, None, "", "42", "Unheard-of words"]
    )
    tags_df = tag_topics(silver_df, num_topics=3)

    top_tags = tags_df.filter("place = 1").collect()
    assert sorted(int(tag.id) for tag in top_tags) == [*range(150), 153]
    known_topic_tags = (tag for tag in top_tags if tag.id != "153")
    assert all(
        set(tag.topic_words) <= set(TOPIC_VOCABULARIES[int(tag.id) % 3])
        for tag in known_topic_tags
    )
    assert collect_sorted_tuples(
        tag_topics(silver_df.repartition(3), num_topics=3)
    ) == collect_sorted_tuples(tags_df)


def test_tag_topics_separates_two_equally_frequent_topics(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.sample(TOPIC_VOCABULARIES[i % 2], 7)) for i in range(200)]
    top_tags = (
        tag_topics(build_breeds_with_texts(spark, "description", texts))
        .filter("place = 1")
        .collect()
    )
    assert len(top_tags) == 200
    assert all(
        set(tag.topic_words) <= set(TOPIC_VOCABULARIES[int(tag.id) % 2])
        for tag in top_tags
    )


def test_blockwise_inference_matches_mllib_topic_mixtures(spark):
    rng = random.Random(0)
    vocab_size = TERMS_PER_BLOCK // 20
    documents = [
        rng.sample(range(i % 3 * 30, i % 3 * 30 + 40), 1 + i % 20) for i in range(200)
    ]
    vectors = [
        Vectors.sparse(vocab_size, {term: 0.1 + rng.random() for term in doc})
        for doc in documents
    ]
    vectors.append(Vectors.sparse(vocab_size, dict.fromkeys(range(vocab_size), 0.001)))
    features_df = spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    corpus_df = checkpoint(features_df.repartition(5, features_df.id % 3))

    lda_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "optimizeDocConcentration": False,
    }
    model = LDA(k=4, seed=7, maxIter=3, **lda_params).fit(corpus_df)
    expected = dict(
        model.transform(corpus_df).select("id", "topicDistribution").collect()
    )
    actual = collect_sorted_tuples(
        with_topic_mixtures(corpus_df, num_topics=4, passes=3, seed=7)
    )
    assert [doc_id for doc_id, _ in actual] == sorted(expected)
    for doc_id, mixture in actual:
        np.testing.assert_allclose(mixture, expected[doc_id].toArray(), atol=1e-8)


def test_topic_weights_are_ranked_and_sum_to_at_most_one_per_breed(spark, data_dir):
    weights = {}
    for breed_id, _, rank, _, words, weight in collect_sorted_tuples(
        queries.description_topics(spark, data_dir)
    ):
        weights.setdefault(breed_id, []).append(weight)
        assert rank == len(weights[breed_id]) <= 3 and words
    assert all(
        w == sorted(w, reverse=True) and 0 < sum(w) < 1.001 for w in weights.values()
    )

    has_words = r"regexp_matches(concat(description, history), '\pL')"
    breeds_with_text = query_expected_rows(
        data_dir, f"SELECT id FROM silver_breeds WHERE {has_words}"
    )
    assert {breed["id"] for breed in breeds_with_text} == weights.keys()


def test_extracts_every_fact_type_with_details(spark):
    facts_df = extract_facts(
        build_breeds_with_texts(
            spark, "history", [SAMPLE_TEXT, None, "", "Nobody knows."]
        )
    )
    assert collect_sorted_tuples(
        facts_df.select("id", "fact", "value", "place", "year", "quantity")
    ) == [
        ("0", "ancestry", "birch dogs", "Jofrim", None, None),
        ("0", "decline", "poor harvest", None, 1958, 166),
        ("0", "era", "in the 1670s", None, 1670, None),
        ("0", "founders", "salt-traders", "Upper Vémdöz", None, None),
        ("0", "keepers", "monks", None, None, None),
        ("0", "original_work", "gathering ewes", None, None, None),
        ("0", "stud_book", "stud book", "Vemnah", 1798, None),
    ]
    assert all(fact.evidence in SAMPLE_TEXT for fact in facts_df.collect())


def test_long_history_is_fully_parsed_and_facts_are_deduplicated(spark):
    text = "It was crossed with ash dogs. " * 3000 + "It descends from hill curs"
    facts_df = extract_facts(build_breeds_with_texts(spark, "history", [text]))
    assert collect_sorted_tuples(facts_df.select("value")) == [
        ("ash dogs",),
        ("hill curs",),
    ]


def test_every_sample_history_sentence_yields_a_fact(spark, sample_dir):
    facts_by_breed = {}
    for fact in queries.history_fact_extraction(spark, sample_dir).collect():
        facts_by_breed.setdefault(fact.id, []).append(fact)

    for breed in query_expected_rows(
        sample_dir, "SELECT id, history FROM silver_breeds WHERE history <> ''"
    ):
        breed_facts, sentences = facts_by_breed.pop(breed["id"]), breed[
            "history"
        ].rstrip(". ").split(". ")
        assert all(
            any(fact.evidence in sentence for fact in breed_facts)
            for sentence in sentences
        )
        original_work = [
            fact.value for fact in breed_facts if fact.fact == "original_work"
        ]
        assert original_work == [sentences[0].partition(" for ")[2]]
    assert not facts_by_breed
