"""Topic modeling of descriptions and histories with latent Dirichlet allocation (LDA).

The model is fit on every word of every document. Feature hashing bounds the model size, and term
weighting reduces the influence of rare names, stop words and boilerplate shared by all documents.
"""

import numpy as np
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    StopWordsRemover,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import array_of, aliased_columns
from studbook.operators.joins import lookup_join
from studbook.operators.projection import create_literal_df
from studbook.operators.ranking import top_k_per_group
from studbook.operators.topic_model import with_topic_mixtures
from studbook.prose.words import PROSE_WORDS
from studbook.scratch import checkpoint, checkpoint_with_metrics
from studbook.session import shuffle_partitions

TAG_SCHEMA = "id string, breed_name string, place int, topic int, topic_words array<string>, weight double"

NUM_HASH_FEATURES = 1 << 15
_NUM_PASSES = 12
_WORDS_PER_TOPIC = 6
# Relative document frequency at which a word's weight is halved, and the minimum word weight.
_RARE_SHARE, _LEAST_WEIGHT = 0.01, 0.02


def tag_topics(
    silver_df: DataFrame,
    num_topics: int = 12,
    max_topics_per_breed: int = 3,
    min_weight: float = 0.15,
    num_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Tag each breed with its top topic and the next-ranked topics that reach ``min_weight``.

    Each topic is labeled with the most representative words of its breeds. Only breeds whose text
    contains no words are left untagged.
    """
    spark = silver_df.sparkSession
    # Deterministic partitioning and row order make the model's seeded sampling reproducible.
    docs_df, metrics = checkpoint_with_metrics(
        silver_df.select(
            "id", "breed_name", *aliased_columns(words=f"array_distinct({PROSE_WORDS})")
        )
        .filter("size(words) > 0")
        .repartition(shuffle_partitions(spark), "id")
        .sortWithinPartitions("id"),
        texts="count(*)",
    )
    if not metrics["texts"]:
        return create_literal_df(spark, [], TAG_SCHEMA)

    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    corpus_df = checkpoint(
        _with_idf_features(docs_df, metrics["texts"], stop_words, num_features)
    )

    ranked_topics = "sort_array(transform(mixture, (weight, topic) -> struct(weight, topic)), false)"
    tags_df = checkpoint(
        with_topic_mixtures(corpus_df, num_topics, _NUM_PASSES, seed=0)
        .selectExpr(
            "*",
            f"posexplode(slice({ranked_topics}, 1, {max_topics_per_breed})) AS (position, tag)",
        )
        .filter(f"position = 0 OR tag.weight >= {min_weight}")
        .select(
            *("id", "breed_name", "words"),
            *aliased_columns(
                place="position + 1",
                topic="tag.topic + 1",
                weight="round(tag.weight, 4)",
            ),
        )
    )
    labeled_df = lookup_join(
        tags_df, _top_topic_words(tags_df, stop_words), ["topic"], spread_by=["id"]
    )
    return labeled_df.select(
        "id", "breed_name", "place", "topic", "topic_words", "weight"
    )


def _with_idf_features(
    docs_df: DataFrame, num_docs: int, stop_words: list[str], num_features: int
) -> DataFrame:
    """Add a ``features`` vector of inverse document frequencies, down-weighting very rare words."""
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="present"
    )
    hashed_df = hashing_tf.transform(docs_df)
    idf = IDF(inputCol="present", outputCol="unused").fit(hashed_df).idf.toArray()
    doc_fraction = np.maximum((num_docs + 1) / np.exp(idf) - 1, 0) / num_docs
    weights = idf * doc_fraction**2 / (doc_fraction**2 + _RARE_SHARE**2)
    weights[[hashing_tf.indexOf(word) for word in stop_words]] = 0
    scaling_vector = Vectors.dense(np.maximum(weights, _LEAST_WEIGHT))
    scaler = ElementwiseProduct(
        scalingVec=scaling_vector, inputCol="present", outputCol="weighted"
    )
    # Drop empty hash buckets: each adds its prior to every topic, which dominates a small corpus.
    used_indices = np.flatnonzero(doc_fraction * num_docs > 0.5).tolist()
    slicer = VectorSlicer(
        indices=used_indices, inputCol="weighted", outputCol="features"
    )
    return slicer.transform(scaler.transform(hashed_df)).drop("present", "weighted")


def _top_topic_words(tags_df: DataFrame, stop_words: list[str]) -> DataFrame:
    """Return the top ``topic_words`` per ``topic``, ranked by frequency and exclusivity."""
    by_word_topic = tags_df.selectExpr(
        "topic", "weight", "explode(words) AS word"
    ).groupBy("word", "topic")
    scored_df = by_word_topic.agg(
        *aliased_columns(mass="double(sum(bigint(weight * 10000)))")
    ).select(
        "*",
        *aliased_columns(score="mass * mass / sum(mass + 1) OVER (PARTITION BY word)"),
    )
    order_by = [
        F.expr(f"array_contains({array_of(stop_words)}, word)"),
        F.desc("score"),
        "word",
    ]
    top_words_df = top_k_per_group(scored_df, ["topic"], order_by, _WORDS_PER_TOPIC)
    return top_words_df.groupBy("topic").agg(
        *aliased_columns(
            topic_words="sort_array(collect_list(struct(place, word))).word"
        )
    )
