"""Entry points for running text analysis jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.operators.quarantine import accepted_rows
from studbook.plans.gold import apply_quality_rules_without_shuffle
from studbook.plans.models import load_silver
from studbook.prose import facts, topics, words
from studbook.sources.tables import NOTES, read_table


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breeds whose description or history mentions families or apartments."""
    return words.count_mentions(load_silver(spark, data_dir))


def group_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by TF-IDF for the accepted breeds in each group."""
    return words.top_tfidf_words(
        accepted_rows(apply_quality_rules_without_shuffle(load_silver(spark, data_dir)))
    )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to descriptions and histories and tag each breed with its top topics."""
    return topics.tag_topics(load_silver(spark, data_dir))


def history_fact_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract founders, era, original work, ancestry and declines from the breed histories."""
    return facts.extract_facts(load_silver(spark, data_dir))


def note_fact_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract facts from the free-form historical notes, using the same rules as for histories."""
    return facts.extract_facts(
        read_table(spark, data_dir, NOTES), "note", ("note_id", "id")
    )
