"""Safe embedding of identifiers and Python values in Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None


def quoted(name: str) -> str:
    """Quote a column, table or path name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, str):
        return "'" + "".join(map(_escape_char, value)) + "'"
    return str(value)


def _escape_char(character: str) -> str:
    if character in "\\'":
        return "\\" + character
    # Escape "$" so that Spark does not apply variable substitution to "${...}".
    if character == "$" or (not character.isprintable() and ord(character) <= 0xFFFF):
        return f"\\u{ord(character):04X}"
    return character


def array_of(values: Iterable[Scalar]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(**fields: str) -> str:
    """Build a struct with the given expressions as its fields."""
    return f"struct({', '.join(aliased_exprs(fields))})"


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return F.expr(f"inline(array({', '.join(structs)}))")


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Format each expression as an ``expr AS name`` select-list item."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert expressions to Columns for ``select`` or ``agg``, aliased by their keyword names."""
    return [F.expr(expr) for expr in aliased_exprs(expressions)]


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"
