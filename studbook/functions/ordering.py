"""Order-preserving string sort keys. Spark compares a single string much faster than a struct."""


def sort_key(*exprs: str) -> str:
    """Build a composite key that sorts like the tuple of the given non-null strings.

    All but the last are hex-encoded, which preserves their order and ensures that the separator
    sorts before any encoded character.
    """
    *leading, last = exprs
    parts = [f"hex({expr}), '.'" for expr in leading]
    return f"concat({', '.join([*parts, last])})"


def nulls_first(text: str) -> str:
    """Build a non-null sort key that preserves string order and sorts nulls first."""
    return f"coalesce(concat('.', {text}), '')"


def sortable_number(number: str) -> str:
    """Encode a signed integer as 16 hex digits that sort in numeric order."""
    return f"lpad(hex(bigint({number}) ^ shiftleft(1L, 63)), 16, '0')"
