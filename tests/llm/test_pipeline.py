import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from studbook.sources.versions import list_active_versions
from tests.llm.support import BPE_PATH, CONFLICTING_COLUMNS, prose, write_corpus


def test_stages_remove_expected_documents_and_rerun_reuses_outputs(
    spark, tmp_path, monkeypatch
):
    item_text = prose("item", 20, 20)
    shared_text = prose("shared", 36)
    long_text = prose("long", 600)
    clean = {n: prose(n) for n in range(20)} | {
        20: f"{prose(20)}\n{shared_text}",
        21: long_text,
    }
    low_quality = {n: prose(n).replace(" ", "$$$ ") for n in range(30, 40)}
    # Nonsense words stand in for toxic language.
    toxic = {n: f"{prose(n)} Zorgle, blathersnipe!" for n in range(50, 60)}
    stage_cases = {
        40: "too short",
        41: f"{shared_text}\n{prose(41)}",
        42: prose(0),
        43: long_text.replace("\n", " "),
        44: f"{prose(44)}\n{item_text}",
        45: f"{prose(45, 900)}\n{item_text}",
    }
    labels = [(n, 1, 0) for n in range(12)] + [(n, 0, 0) for n in range(30, 36)]
    labels += [(n, 1, 1) for n in range(50, 56)]
    documents = list((clean | low_quality | toxic | stage_cases).items())
    data_dir = write_corpus(
        tmp_path, documents, labels=labels, benchmark=[(1, item_text)]
    )
    tokenized_rows = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    remaining_ids = {doc_id for doc_id, _ in documents}
    removed_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(
            *list_active_versions(spark, f"{tmp_path}/out/{name}")
        )
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        rows = stage_df.collect()
        removed_by_stage.append(
            remaining_ids - (remaining_ids := {row.doc_id for row in rows})
        )
    assert removed_by_stage == [{*low_quality, *toxic, 40}, {42}, {43}, {44}]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}

    decode = Tokenizer.from_file(BPE_PATH).decode
    decoded_texts = {row.doc_id: decode(row.token_ids) for row in tokenized_rows}
    assert decoded_texts == clean | {41: prose(41), 45: f"{prose(45, 900)}\n"}

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == len(
        tokenized_rows
    )


@pytest.mark.parametrize("number, rows", list(enumerate([8, 13, 10, 13, 15])))
def test_stage_handles_edge_case_rows(spark, awkward_corpus, number, rows):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    assert len(stage(spark, docs_df, awkward_corpus).collect()) == rows


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
