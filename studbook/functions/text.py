"""Normalization and tokenization of free-text fields."""

import re
from collections.abc import Mapping

from studbook.functions.sql import literal

# Spark's trim removes plain spaces only; the source also contains tabs and non-breaking spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_PATTERN = r"\p{L}+"
_PUNCTUATION = r"[^\p{L}\p{N}]+"

# Match a run only from its start to keep matching linear-time on whitespace-heavy text.
_SPACE_RUN = rf"(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++"
_OUTER_SPACE = rf"\A{WHITESPACE_PATTERN}++|{_SPACE_RUN}\z"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {literal(_OUTER_SPACE)}, '')"


def normalize_text(text: str) -> str:
    """Lowercase and trim the text, and collapse consecutive whitespace to a single space."""
    return f"trim(regexp_replace(lower({text}), {literal(_SPACE_RUN)}, ' '))"


def normalize_alphanumeric(text: str) -> str:
    """Lowercase the text and remove all non-alphanumeric characters."""
    return f"regexp_replace(lower({text}), {literal(_PUNCTUATION)}, '')"


def extract_words(text: str) -> str:
    """Tokenize the text into lowercase runs of letters, preserving order and duplicates."""
    return f"regexp_extract_all(lower({text}), {literal(WORD_PATTERN)}, 0)"


def split_compound(text: str, pattern: str) -> str:
    """Split the text on a regular expression and trim each part. Empty parts are kept."""
    padded_pattern = f"(?:{_SPACE_RUN})?(?:{pattern}){WHITESPACE_PATTERN}*+"
    return f"split({trim_whitespace(text)}, {literal(padded_pattern)})"


def split_list(text: str, sep: str = ", ") -> str:
    """Split the text on a literal separator and trim each item, without further normalization."""
    return split_compound(text, re.escape(sep))


def parse_tags(text: str, sep: str = ", ") -> str:
    """Parse delimited text into sorted, distinct, lowercase tags. Null yields an empty array."""
    return f"coalesce(sort_array(array_distinct({split_list(f'lower({text})', sep)})), array())"


def canonicalize(token: str, aliases: Mapping[str, str]) -> str:
    """Map an exact alias match to its canonical value, leaving other tokens unchanged."""
    if not aliases:
        return token
    cases = " ".join(
        f"WHEN {literal(alias)} THEN {literal(canonical)}"
        for alias, canonical in aliases.items()
    )
    return f"CASE {token} {cases} ELSE {token} END"


def canonical_parts(text: str, pattern: str, aliases: Mapping[str, str]) -> str:
    """Split a compound value, then canonicalize and deduplicate the parts. Null yields null."""
    parts = split_compound(text, pattern)
    return (
        f"array_distinct(transform({parts}, token -> {canonicalize('token', aliases)}))"
    )


def jaccard(left: str, right: str) -> str:
    """Return the Jaccard similarity of two arrays, or null if either is null or empty."""
    ratio = (
        f"size(array_intersect({left}, {right})) / size(array_union({left}, {right}))"
    )
    return f"if(array_size({left}) > 0 AND array_size({right}) > 0, {ratio}, NULL)"
