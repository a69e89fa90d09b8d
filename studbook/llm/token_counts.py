"""SentencePiece token counts, computed by a Viterbi search without materializing the tokens.

An Aho-Corasick automaton lists the pieces that end at each character, longest first. Each position
stores only the score and token count of its best path. A path is replaced only by a strictly
better one, so ties go to the longer last piece, as they do in SentencePiece and in the tokenizers
library. Scores are accumulated in double precision, matching tokenizers.

A BPE model does not choose the best-scoring path, because its scores only define merge priority.
For BPE, a second search over the same matches counts the only path that the merge order allows.
"""

import re
from collections.abc import Mapping
from math import inf
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from studbook.llm.frames import text_or_empty, with_derived_columns
from studbook.llm.merge_order import MergeOrder
from studbook.llm.tasks import Memo, broadcast_model, make_row_udf

# SentencePiece's whitespace marker, and the penalty below the lowest score for unknown pieces.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# A word's two counts are packed into one integer in this base, so a single sum totals both.
_BASE = 2**32

# (index of the piece's last character, (length, score, piece))
Match = tuple[int, tuple[int, float, str]]


class TokenCounts(NamedTuple):
    """Token counts for the model's own segmentation and for the best-scoring segmentation."""

    n_tokens: int
    n_unigram_tokens: int


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``n_unigram_tokens`` for the full text of each document.

    ``n_tokens`` follows the SentencePiece model's own tokenizer, and ``n_unigram_tokens`` the
    best-scoring segmentation. They match for unigram models and differ for BPE. The model file
    need not be on the executors. User-defined pieces are treated as normal pieces.

    Null and empty texts have 0 tokens. Rows are counted independently, so duplicates get equal counts.
    """
    processor = SentencePieceProcessor(model_file=model_path)
    model = broadcast_model(docs.sparkSession, (processor, PieceCounter.of(processor)))

    def count_text_tokens(text: str) -> TokenCounts:
        normalizer, counter = model.value
        return counter.count(normalizer.normalize(text))

    schema = ", ".join(f"{name} long" for name in TokenCounts._fields)
    token_counts = make_row_udf(docs.sparkSession, count_text_tokens, schema)(
        text_or_empty(text_col)
    )
    return with_derived_columns(
        docs,
        token_counts,
        lambda counts: {name: counts[name] for name in TokenCounts._fields},
    )


class PieceCounter:
    """Counts the pieces in normalized text, for a unigram model or, with ``merges``, a BPE model.

    With ``byte_fallback``, an unknown character counts as one token per byte. Without it, a run of
    unknown characters counts as one token.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, merges: bool = False
    ):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, piece))
        self.automaton.make_automaton()
        self.alphabet = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.merge_order = MergeOrder(scores) if merges else None

        # If no piece spans a word and the spaces after it, words can be tokenized independently.
        can_split_words = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        pattern = (
            f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+"
            if can_split_words
            else "(?s).+"
        )
        self.word_pattern, self.words = re.compile(pattern), Memo(self._count_word)

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "PieceCounter":
        """Build a counter from the normal (non-special) pieces of a SentencePiece model."""
        ids = range(model.vocab_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)), merges=not _is_unigram(model))

    def count(self, normalized_text: str) -> TokenCounts:
        """Count the tokens in the model's own segmentation and in the best-scoring one."""
        words = self.word_pattern.findall(normalized_text)
        return TokenCounts(*divmod(sum(map(self.words.__getitem__, words)), _BASE))

    def _count_word(self, word: str) -> int:
        matches = list(self.automaton.iter(word))
        if not self.alphabet.issuperset(word):
            unknown_chars = (
                (i, char) for i, char in enumerate(word) if char not in self.alphabet
            )
            matches += ((i, (1, self.unknown_score, char)) for i, char in unknown_chars)
            matches.sort(key=itemgetter(0))
        unigram_count = self._count_best_path(matches, len(word))
        model_count = (
            self._count_merged_path(matches, len(word))
            if self.merge_order
            else unigram_count
        )
        return model_count * _BASE + unigram_count

    def _count_best_path(self, matches: list[Match], size: int) -> int:
        # Entry i holds the path ending at character i. The last entry (-1) holds the empty path.
        best_scores = [-inf] * size + [0.0]
        counts = [0] * (size + 1)
        unknown_positions = set()
        unknown_score = self.unknown_score
        for end, (length, score, piece) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                n_tokens = (
                    1
                    if score > unknown_score
                    else self._unknown(piece, end, unknown_positions)
                )
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + n_tokens,
                )
        return counts[size - 1]

    def _count_merged_path(self, matches: list[Match], size: int) -> int:
        # Of the pieces that end at a character, exactly one can extend the preceding path.
        last_pieces = [""] * (size + 1)
        counts = [0] * (size + 1)
        unknown_positions = set()
        unknown_score = self.unknown_score
        allows = self.merge_order.allows
        for end, (length, score, piece) in matches:
            if not last_pieces[end] and allows[last_pieces[end - length], piece]:
                n_tokens = (
                    1
                    if score > unknown_score
                    else self._unknown(piece, end, unknown_positions)
                )
                last_pieces[end], counts[end] = piece, counts[end - length] + n_tokens
        return counts[size - 1]

    def _unknown(self, char: str, position: int, unknown_positions: set[int]) -> int:
        """Record that a path ends in an unknown character, and return how many tokens it adds."""
        unknown_positions.add(position)
        return (
            len(char.encode())
            if self.byte_fallback
            else position - 1 not in unknown_positions
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False
