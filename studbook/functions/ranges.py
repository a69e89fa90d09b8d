"""Parsing of free-text numeric ranges, such as ``Male: 9-11; Female: 8-10``.

The source has no fixed format, so a range is parsed by extracting every number in its text.
Signs and commas are not part of a number: ``-5`` parses as 5, and ``1,200`` as 1 and 200.
"""

from studbook.functions.sql import literal

# An unsigned decimal in ASCII digits.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def extract_numbers(text: str) -> str:
    """Extract all numbers in the text, from left to right, as an array of doubles."""
    return f"cast(regexp_extract_all({text}, {literal(NUMBER_PATTERN)}, 0) AS array<double>)"


def min_number(text: str) -> str:
    """Return the smallest number in the text, or null if it has none."""
    return f"array_min({extract_numbers(text)})"


def max_number(text: str) -> str:
    """Return the largest number in the text, or null if it has none."""
    return f"array_max({extract_numbers(text)})"


def mask_numbers(text: str) -> str:
    """Replace each number in the text with ``#``."""
    return f"regexp_replace({text}, {literal(NUMBER_PATTERN)}, '#')"


def safe_long(number: str) -> str:
    """Round a double half up and cast it to bigint, returning null on overflow."""
    return f"if(abs({number}) < pow(2, 63), try_cast(round({number}) AS bigint), NULL)"


def midpoint(low: str, high: str) -> str:
    """Return the range midpoint rounded half up to one decimal, or null if either bound is null."""
    return f"(round((double({low}) + double({high})) / 2 * 10) / 10)"
