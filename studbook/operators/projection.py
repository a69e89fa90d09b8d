"""Column projections driven by a DataFrame's runtime schema."""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from studbook.functions.sql import aliased_columns, quoted

NULL_TEXT = "cast(NULL AS string)"


def _leaf_paths(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        path = (*parent, field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, path)
        else:
            yield path


def _path_expr(path: Sequence[str]) -> str:
    return ".".join(map(quoted, path))


def flatten_structs(df: DataFrame, sep: str = "__") -> DataFrame:
    """Recursively flatten struct fields into ``parent__child`` columns, preserving their types."""
    paths = list(_leaf_paths(df.schema))
    columns = {sep.join(path): _path_expr(path) for path in paths}
    if len(columns) < len(paths):
        raise ValueError(
            f"Two fields of {df.schema.simpleString()} flatten to the same name"
        )
    return df.select(*aliased_columns(**columns))


def project_paths(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select dotted paths under new names. Missing paths become null string columns."""
    path_exprs = {".".join(path): _path_expr(path) for path in _leaf_paths(df.schema)}
    columns = {name: path_exprs.get(path, NULL_TEXT) for name, path in mapping.items()}
    return df.select(*aliased_columns(**columns))


def ensure_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    existing = set(df.columns)
    missing = {name: NULL_TEXT for name in columns if name not in existing}
    return df.select("*", *aliased_columns(**missing)) if missing else df


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame. Unlike ``createDataFrame``, this needs no Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(parsed)).limit(len(rows))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
