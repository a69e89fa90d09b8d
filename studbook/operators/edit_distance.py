"""Find all pairs of strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame

from studbook.functions.sql import aliased_columns, quoted
from studbook.scratch import checkpoint


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return each pair of distinct column values at edit distance 1, with ``text_a`` < ``text_b``.

    Variants are generated by deleting one character from a string. Two strings differ by a
    substitution if they share a variant at the same position, and by an insertion if one is a variant
    of the other. Every match is therefore a result, and the alphabet size bounds how many strings
    share a variant. Only variant hashes are shuffled; pairs are verified against the original strings.
    """
    distinct_texts = (
        df.select(*aliased_columns(text=quoted(column))).dropna().distinct()
    )
    texts = checkpoint(distinct_texts.selectExpr("text", "xxhash64(text) AS text_id"))
    variants = (
        texts.filter("text != ''")
        .selectExpr("*", "explode(sequence(1, length(text))) AS gap")
        .selectExpr("text_id", "gap", "xxhash64(overlay(text, '', gap, 1)) AS variant")
    )
    substitutions = (
        variants.withColumnRenamed("text_id", "id_a")
        .join(
            variants.withColumnRenamed("text_id", "id_b").hint("merge"),
            ["variant", "gap"],
        )
        .filter("id_a < id_b")
        .select("id_a", "id_b")
    )
    insertions = variants.selectExpr("text_id AS id_a", "variant AS id_b").join(
        texts.selectExpr("text_id AS id_b"), "id_b", "left_semi"
    )
    return (
        substitutions.unionByName(insertions)
        .join(texts.toDF("one", "id_a"), "id_a")
        .join(texts.toDF("other", "id_b"), "id_b")
        .filter("levenshtein(one, other, 1) = 1")
        .selectExpr("least(one, other) AS text_a", "greatest(one, other) AS text_b")
        .distinct()
    )
