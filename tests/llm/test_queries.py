"""Test jobs against reference SQL on the sample tables, and on edge-case and empty tables."""

import pytest

from studbook.llm import queries, statements
from studbook.llm.bpe import encode_texts
from studbook.llm.decontamination import decontaminate
from studbook.llm.html_extraction import extract_main_text
from studbook.llm.line_dedup import remove_repeated_lines
from studbook.llm.quality_rules import QualityRules, apply_quality_rules
from studbook.llm.simhash import drop_near_duplicates
from studbook.llm.substring_dedup import remove_repeated_substrings
from studbook.llm.token_counts import count_tokens
from studbook.llm.url_filters import filter_urls
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    BPE_PATH,
    CONFLICTING_COLUMNS,
    PIECES_PATH,
    frame,
    prose,
    has_same_rows,
)
from tests.support import assert_same_rows, rows, run_sql

JOBS = (
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.bpe_round_trip,
    queries.url_verdicts,
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.main_texts,
)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_lines, statements.REPEATED_LINES_SQL),
        (queries.quality_verdicts, statements.BASE_QUALITY_SQL),
        (queries.url_verdicts, statements.MATCHED_URL_RULES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    expected = run_sql(sample_dir, statement)
    assert_same_rows(rows(job(spark, sample_dir).select(*expected[0])), expected)


@pytest.mark.parametrize("job", JOBS)
def test_job_preserves_row_count_on_edge_case_and_empty_input(
    spark, awkward_corpus, empty_corpus, job
):
    edge_case_df = job(spark, awkward_corpus)
    empty_df = job(spark, empty_corpus)
    assert len(rows(edge_case_df)) == len(EDGE_CASE_DOCUMENTS)
    assert rows(empty_df) == [] and empty_df.dtypes == edge_case_df.dtypes


def test_only_small_tables_are_repartitioned(spark, awkward_corpus, monkeypatch):
    repartitioned_df = queries.read_texts(spark, awkward_corpus, "documents")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert has_same_rows(repartitioned_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)

    monkeypatch.setattr(queries, "SMALL_TABLE_BYTES", 0)
    assert (
        queries.read_texts(spark, awkward_corpus, "documents").rdd.getNumPartitions()
        == 1
    )


@pytest.mark.parametrize(
    "job", [queries.quality_verdicts, queries.repeated_lines, queries.url_verdicts]
)
def test_job_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, capsys, job):
    job(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in "Python Arrow Pandas Cartesian NestedLoop".split()
    )


@pytest.mark.parametrize(
    "operator, own",
    [
        (
            lambda df: decontaminate(df, df.selectExpr("1 item_id", "text")),
            "n_words contaminated",
        ),
        (lambda df: apply_quality_rules(df, QualityRules()), "n_words kept rule"),
        (remove_repeated_substrings, "kept"),
        (remove_repeated_lines, ""),
        (lambda df: encode_texts(df, BPE_PATH), "n_tokens token_ids"),
        (lambda df: filter_urls(df, df.selectExpr("url", "true AS bad")), "host rule"),
        (lambda df: count_tokens(df, PIECES_PATH), "n_tokens"),
        (drop_near_duplicates, ""),
        (extract_main_text, ""),
    ],
)
def test_operator_overwrites_only_its_output_columns(spark, as_if_huge, operator, own):
    extra_columns = [*CONFLICTING_COLUMNS, "_salt"]
    extra_ddl = "".join(f", `{name}` string" for name in extra_columns)
    record = (1, prose(1), "http://a.com/", "<p>x", *["mine"] * len(extra_columns))
    docs_df = frame(
        spark,
        [record],
        f"doc_id long, text string, url string, html string{extra_ddl}",
        1,
    )
    result_df = operator(docs_df)
    (row,) = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {name for name in extra_columns if row[name] != "mine"} == set(own.split())
