import json
import os
import random
import struct
from hashlib import sha256
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from studbook.llm import bpe, queries
from studbook.llm.tasks import Memo
from studbook.llm.token_counts import PieceCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    BPE_PATH,
    PIECES_PATH,
    frame,
    has_same_rows,
)

FRAGMENTS = ["'s", "'ll", "'", " ", "  ", "\n", "\x1c", "\x85"]
FRAGMENTS += ["<|endoftext|>", "aaa", "0", "=", "ing"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BPE_PATH)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.read_tokenizer(BPE_PATH), bpe.library_splitter())


@pytest.fixture(scope="module")
def decoder():
    return bpe.Decoder(bpe.read_tokenizer(BPE_PATH))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=PIECES_PATH)


@pytest.fixture(scope="module")
def counter(pieces):
    return PieceCounter.of(pieces)


@pytest.fixture(scope="module")
def documents(tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    return [
        *zip(table["doc_id"], table["text"]),
        *EDGE_CASE_DOCUMENTS,
        (0, "a<|endoftext|> b"),
    ]


@settings(max_examples=500, deadline=None)
@given(text=EDGE_CASE_TEXTS)
def test_backtracking_encoder_matches_reference_tokenizer(
    library, encoder, decoder, text
):
    ids = encoder.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert decoder.decode(ids) == text


def test_encoding_matches_reference_for_long_words_and_unicode_scripts(
    library, encoder
):
    rng = random.Random(0)
    characters = [
        chr(codepoint)
        for codepoint in range(0, 0x34000, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ab", "etaoin", "-=*.", "01")
    ]
    for text in [
        *texts,
        "".join(f"a{character}'s 1{character}" for character in characters),
    ]:
        assert (
            encoder.encode(text).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(library, decoder, ids):
    assert decoder.decode(np.array(ids, int)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_round_trip_digests_match_reference_tokenizer(spark, library, documents):
    expected = []
    for doc_id, text in documents:
        ids = library.encode(text or "", add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(output).hexdigest() for output in outputs), ids)
        )
    assert has_same_rows(queries.tokenize_documents(frame(spark, documents)), expected)


def test_single_pass_encode_and_decode_matches_separate_passes(spark, capsys):
    docs_df = frame(spark, EDGE_CASE_DOCUMENTS)
    two_pass_df = bpe.decode_tokens(bpe.encode_texts(docs_df, BPE_PATH), BPE_PATH)
    single_pass_df = bpe.encode_and_decode(docs_df, BPE_PATH)
    assert has_same_rows(
        single_pass_df.select(two_pass_df.columns), map(tuple, two_pass_df.collect())
    )

    queries.tokenize_documents(docs_df).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_decoding_skips_null_and_unknown_ids(spark):
    records = [(1, None), (2, []), (3, [64, None, -1, 10**6])]
    tokens_df = frame(spark, records, "n int, token_ids array<int>")
    decoded_df = bpe.decode_tokens(tokens_df, BPE_PATH).select("n", "decoded")
    assert has_same_rows(decoded_df, [(1, ""), (2, ""), (3, "a")])


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    tokenizer = json.loads(Path(BPE_PATH).read_text(encoding="utf-8"))
    tokenizer["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="no earlier merge"):
        bpe.Encoder(tokenizer, bpe.library_splitter())


def build_reference_unigram(scores, byte_fallback):
    min_score = min(scores.values())
    fallback_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return models.Unigram(
        [*((token, min_score) for token in fallback_tokens), *scores.items()],
        0,
        byte_fallback,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("ab▁é😀", max_size=25),
    st.booleans(),
)
def test_counts_match_reference_unigram_with_ties_and_unknown_tokens(
    scores, text, byte_fallback
):
    expected = len(build_reference_unigram(scores, byte_fallback).tokenize(text))
    assert PieceCounter(scores, byte_fallback).count(text) == (expected, expected)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "abc": -2, "cd": -1}
    assert PieceCounter(scores, False).count("abcd") == (3, 3)


def test_line_token_counts_match_sentencepiece_unigram(pieces, documents):
    # SentencePiece sums scores in float32, where this model's -1e9 scores absorb all others.
    # Replace them with -4e4 to avoid that. The appended bytes set the model type to unigram.
    patched_proto = pieces.serialized_model_proto().replace(
        *(struct.pack("<f", s) for s in (-1e9, -4e4))
    )
    unigram = SentencePieceProcessor(model_proto=patched_proto + b"\x12\x02\x18\x01")
    counter = PieceCounter.of(unigram)
    for line in (line for _, text in documents[:100] for line in text.split("\n")):
        assert (
            counter.count(unigram.normalize(line)) == (len(unigram.encode(line)),) * 2
        )


def test_document_token_counts_match_reference_tokenizers(spark, pieces, documents):
    scores = {
        pieces.id_to_piece(i): pieces.get_score(i)
        for i in range(259, pieces.vocab_size())
    }
    unigram = build_reference_unigram(scores, byte_fallback=True)
    expected = [
        (
            doc_id,
            len(pieces.encode(text or "")),
            len(unigram.tokenize(pieces.normalize(text or ""))),
        )
        for doc_id, text in documents
    ]
    assert has_same_rows(
        count_tokens(frame(spark, documents), PIECES_PATH).drop("text"), expected
    )


@settings(max_examples=500, deadline=None)
@given(text=EDGE_CASE_TEXTS)
def test_bpe_token_counts_match_sentencepiece(pieces, counter, text):
    assert counter.count(pieces.normalize(text)).n_tokens == len(pieces.encode(text))


def test_counts_match_sentencepiece_for_long_words_and_whitespace_ties(pieces, counter):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ab", "etaoin", "-=*.", " a")
    ]
    for text in [*texts, *(f"a{' ' * n_spaces}the" for n_spaces in range(70))]:
        assert counter.count(pieces.normalize(text)).n_tokens == len(
            pieces.encode(text)
        )


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("ab▁é", max_size=25),
    st.booleans(),
)
def test_counts_match_naive_bpe_for_any_merge_order(scores, text, byte_fallback):
    def find_merges(tokens):
        return [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(tokens))
            if a + b in scores
        ]

    tokens = list(text)
    while find_merges(tokens):
        _, pos = min(find_merges(tokens))
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    unknown_runs = [
        "".join(run)
        for in_vocab, run in groupby(tokens, scores.__contains__)
        if not in_vocab
    ]
    n_fallback_tokens = (
        len("".join(unknown_runs).encode()) if byte_fallback else len(unknown_runs)
    )
    expected = sum(token in scores for token in tokens) + n_fallback_tokens
    assert (
        PieceCounter(scores, byte_fallback, merges=True).count(text).n_tokens
        == expected
    )


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(Memo, "GENERATION", 10)
    cache = Memo(len)
    words = [str(i % 70) for i in range(500)] + ["long" * 20]
    assert [cache[word] for word in words] == list(map(len, words))
    assert len(cache) + len(cache.older) <= 20 and words[-1] not in cache
