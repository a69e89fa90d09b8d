"""Latent Dirichlet allocation using online variational Bayes, vectorized across documents.

MLlib's ``LDA`` runs inference per document, so small-matrix overhead dominates its runtime. Here
each task runs inference on blocks of documents, and Spark aggregates the per-term statistics. The
updates and seeded random draws match MLlib's, so the mixtures agree up to floating-point error.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from studbook.scratch import checkpoint

# Maximum number of terms per inference block, unless a single document exceeds it.
TERMS_PER_BLOCK = 1 << 16

_TERM_COLUMNS = ("_indices", "_values")
_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
_TOLERANCE = 1e-3


def with_topic_mixtures(
    corpus: DataFrame, num_topics: int, passes: int, seed: int
) -> DataFrame:
    """Fit LDA on the sparse, non-empty ``features`` and replace that column with ``mixture``."""
    spark = corpus.sparkSession
    vector = F.unwrap_udt("features")
    docs_df = corpus.withColumns(
        {name: vector[name[1:]] for name in _TERM_COLUMNS}
    ).drop("features")
    terms_df = checkpoint(docs_df.select(*_TERM_COLUMNS))

    # An untrained model only uses the corpus to determine the vocabulary size.
    initial_model = LDA(k=num_topics, seed=seed, maxIter=0).fit(corpus.limit(1))
    topics = initial_model.topicsMatrix().toArray()
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()  # Skip the first seed, which was used to initialize the topics.
    for iteration in range(1, passes + 1):
        sample_df = terms_df.sample(
            withReplacement=True, fraction=1.0, seed=rng.nextLong()
        )
        base_seed = rng.nextLong()
        partition_weights = _init_topic_weights(
            spark,
            range(base_seed, base_seed + terms_df.rdd.getNumPartitions()),
            num_topics,
        )
        rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        topics = (1 - rate) * topics + rate * (
            _compute_topic_term_counts(sample_df, topics, partition_weights)
            + 1 / num_topics
        )

    # MLlib transforms all documents from the same initial weights, drawn with a separate seed.
    base_seed = initial_model._java_obj.oldLocalModel().seed()
    (initial_weights,) = _init_topic_weights(
        spark, range(base_seed, base_seed + 1), num_topics
    )
    likelihoods_bc = spark.sparkContext.broadcast(_term_likelihoods(topics))

    def infer_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures = np.empty((batch.num_rows, num_topics))
            for rows, indices, values in _iter_padded_blocks(batch):
                mixtures[rows] = _infer_topic_weights(
                    likelihoods_bc.value[indices], values, initial_weights
                )
            mixtures /= mixtures.sum(axis=1, keepdims=True)
            column = pa.array(list(mixtures), pa.list_(pa.float64()))
            yield batch.drop_columns(list(_TERM_COLUMNS)).append_column(
                "mixture", column
            )

    schema = StructType(list(docs_df.drop(*_TERM_COLUMNS).schema)).add(
        "mixture", ArrayType(DoubleType())
    )
    return docs_df.mapInArrow(infer_mixtures, schema)


def _init_topic_weights(
    spark: SparkSession, seeds: range, num_topics: int
) -> np.ndarray:
    """Draw random initial topic weights for inference, one row per seed."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    basis = distributions.RandBasis
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    # A small Python integer would reach Java as an int, which seeds differently from a long.
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    weights = []
    for seed in seeds:
        seed_words[0], seed_words[1] = (
            (word + 2**31) % 2**32 - 2**31 for word in (seed >> 32, seed)
        )
        sampler = gamma(100.0, 0.01, basis(mersenne_twister(seed_words)))
        weights.append([sampler.draw() for _ in range(num_topics)])
    return np.array(weights)


def _compute_topic_term_counts(
    docs_df: DataFrame, topics: np.ndarray, partition_weights: np.ndarray
) -> np.ndarray:
    """Compute expected term counts per topic, using separate initial weights for each partition."""
    likelihoods_bc = docs_df.sparkSession.sparkContext.broadcast(
        _term_likelihoods(topics)
    )
    topic_columns = [f"topic{i}" for i in range(topics.shape[1])]

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = likelihoods_bc.value
        initial_weights = partition_weights[TaskContext.get().partitionId()]
        totals = np.zeros(model.T.shape)
        for _, indices, values in (
            block for batch in batches for block in _iter_padded_blocks(batch)
        ):
            likelihoods = model[indices]
            proportions = _exp_digamma(
                _infer_topic_weights(likelihoods, values, initial_weights)
            )
            ratios = _term_likelihood_ratios(likelihoods, values, proportions)
            for total, proportion in zip(totals, proportions.T):
                total += np.bincount(
                    indices.ravel(), (ratios * proportion[:, None]).ravel(), len(model)
                )
        observed_terms = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [observed_terms, *(totals * model.T)[:, observed_terms]],
            ["term", *topic_columns],
        )

    schema = ", ".join(["term long", *(f"{name} double" for name in topic_columns)])
    terms, *sums = (
        docs_df.mapInArrow(compute_partition_counts, schema)
        .groupBy("term")
        .sum(*topic_columns)
        .toArrow()
        .columns
    )
    likelihoods_bc.destroy()
    counts = np.zeros(topics.shape)
    counts[terms.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return counts


def _iter_padded_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row numbers, term indices and zero-padded values for documents of similar length."""
    indices, values = (batch[name].flatten().to_numpy() for name in _TERM_COLUMNS)
    lengths = batch[_TERM_COLUMNS[0]].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        width = lengths[pending[0]]
        rows, pending = np.split(pending, [max(TERMS_PER_BLOCK // width, 1)])
        mask = np.arange(width) < lengths[rows, None]
        positions = offsets[rows, None] + np.arange(width) * mask
        yield rows, indices[positions], values[positions] * mask


def _infer_topic_weights(
    likelihoods: np.ndarray, values: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Infer topic weights iteratively, checking convergence separately for each document."""
    weights = np.tile(initial_weights, (len(values), 1))
    uniform = np.full(len(initial_weights), 1 / len(initial_weights))
    final_weights, rows, active = (
        weights.copy(),
        np.arange(len(values)),
        np.ones(len(values), bool),
    )
    while len(rows):
        proportions = _exp_digamma(weights)
        previous = weights
        ratios = _term_likelihood_ratios(likelihoods, values, proportions)
        weights = proportions * (ratios[:, None, :] @ likelihoods)[:, 0] + 1 / len(
            initial_weights
        )
        converged = active & ~(np.abs(weights - previous) @ uniform > _TOLERANCE)
        final_weights[rows[converged]] = weights[converged]
        active &= ~converged
        # Dropping documents copies the block, so defer it until enough of them have converged.
        if np.count_nonzero(active) < 0.75 * len(active):
            state = (likelihoods, values, weights, rows, active)
            likelihoods, values, weights, rows, active = [
                array[active] for array in state
            ]
    return final_weights


def _term_likelihood_ratios(
    likelihoods: np.ndarray, values: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Divide each term's value by its likelihood under the document's topic proportions."""
    return values / ((likelihoods @ proportions[:, :, None])[:, :, 0] + 1e-100)


def _term_likelihoods(topics: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each term's probability in each topic, one row per term."""
    return np.ascontiguousarray(_exp_digamma(topics) / _exp_digamma(topics.sum(axis=0)))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` from the asymptotic series at ``x + 6``.

    The six recurrence terms are subtracted in pairs. Applied to a document's topic weights, this
    gives its topic proportions up to a common factor, which cancels in every update.
    """
    shifted, product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    series = inverse_squared * (691 / 32760)
    for coefficient in (-1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coefficient
        series *= inverse_squared
    series -= 0.5 * inverse
    series -= (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return shifted * np.exp(series, out=series)
