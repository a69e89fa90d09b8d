"""Document-level text counts and ratios, computed with built-in Spark functions only."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from studbook.llm.frames import make_struct, let, index_range

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
TERM_PATTERN = r"[\p{L}\p{M}]+"


def extract_terms(text: Column) -> Column:
    """Extract each run of letters in the text as a lowercase term."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def text_counts(text: Column, flagged_terms: Collection[str] = ()) -> Column:
    """Return a struct of counts for the text. All counts are zero for empty text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any repeated word trigram, including its
    first occurrence. ``n_flagged`` counts the occurrences of ``flagged_terms`` among the terms
    returned by ``extract_terms``.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_flagged": _count_term_occurrences(text, flagged_terms),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in values.items()}
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_term_occurrences(text: Column, terms: Collection[str]) -> Column:
    if not terms:
        return F.lit(0)
    return F.size(F.filter(extract_terms(text), lambda term: term.isin(*terms)))


def _count_repeated_words(words: Column) -> Column:
    # Encode each n-gram as its words followed by its start index, so duplicates sort together.
    def encode_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return F.concat_ws(" ", *ngram_words, start.cast("string"))

    def count_covered_words(entries: Column, ngrams: Column) -> Column:
        def get_word_indices(index: Column) -> Column:
            start = F.substring_index(entries[index], " ", -1).cast("int")
            return F.sequence(start, start + REPEAT_WINDOW - 1)

        duplicate_indices = F.filter(
            index_range(F.size(ngrams) - 1), lambda i: ngrams[i] == ngrams[i + 1]
        )
        word_indices = F.transform(
            duplicate_indices,
            lambda i: F.concat(get_word_indices(i), get_word_indices(i + 1)),
        )
        return F.size(F.array_distinct(F.flatten(word_indices)))

    def count_repeats(entries: Column) -> Column:
        ngram_texts = F.transform(
            entries, lambda entry: F.substring_index(entry, " ", REPEAT_WINDOW)
        )
        return let(ngram_texts, lambda ngrams: count_covered_words(entries, ngrams))

    return let(
        F.sort_array(F.transform(_find_duplicate_hash_starts(words), encode_ngram)),
        count_repeats,
    )


def _find_duplicate_hash_starts(words: Column) -> Column:
    """Return the start indices of n-grams sharing a 32-bit hash: all repeats, plus rare collisions."""

    def pack_hash_and_start(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return F.shiftleft(F.xxhash64(*ngram_words), 32) + start

    def get_duplicate_starts(keys: Column) -> Column:
        def has_same_hash(key: Column, index: Column) -> Column:
            return F.shiftright(key.bitwiseXOR(F.get(keys, index)), 32) == 0

        duplicates = F.filter(
            keys, lambda key, i: has_same_hash(key, i - 1) | has_same_hash(key, i + 1)
        )
        return F.transform(
            duplicates, lambda key: key.bitwiseAND(2**32 - 1).cast("int")
        )

    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    return let(
        F.sort_array(F.transform(starts, pack_hash_and_start)), get_duplicate_starts
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Compute structural text statistics from ``text_counts``. A ratio of 0/0 evaluates to 0."""
    ratio = partial(_ratio, counts)
    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts.n_words.cast("double"),
    }


def flagged_ratios(counts: Column) -> dict[str, Column]:
    """Compute flagged-term statistics from ``text_counts``."""
    return {
        "flagged_terms_per_word": _ratio(counts, "n_flagged", "n_words"),
        "flagged_terms": counts.n_flagged.cast("double"),
    }


def _ratio(counts: Column, part: str, whole: str) -> Column:
    return counts[part] / F.greatest(counts[whole], F.lit(1))
