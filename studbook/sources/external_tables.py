"""Register Parquet folders as external tables, whose files the catalog never owns or deletes."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from studbook.functions.sql import literal, quoted
from studbook.scratch import is_scratch
from studbook.sources import files
from studbook.sources.load_folders import load_of_folder, partition_value, stored_loads


@dataclass(frozen=True)
class Description:
    """Catalog comments for a relation and its columns."""

    text: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)

    def declared(self, column: str, dtype: str = "") -> str:
        """Return the column's DDL definition, including its comment if it has one."""
        comment = (
            f" COMMENT {literal(self.columns[column])}"
            if column in self.columns
            else ""
        )
        return f"{quoted(column)} {dtype}{comment}"


def _get_namespace_location(spark: SparkSession, name: str) -> str | None:
    exists = spark.catalog.databaseExists(quoted(name))
    return spark.catalog.getDatabase(quoted(name)).locationUri if exists else None


def require_claimable(spark: SparkSession, name: str, folder: str) -> None:
    """Raise if a scratch folder would replace the namespace's permanent location."""
    current_location = is_scratch(folder) and _get_namespace_location(spark, name)
    if current_location and not is_scratch(current_location):
        raise ValueError(
            f"{name} is published from {current_location}; give a destination to replace it"
        )


def create_namespace(spark: SparkSession, name: str, folder: str) -> None:
    """Create the namespace if missing, or repoint it from a scratch location to a permanent one."""
    location = literal(files.absolute_path(spark, folder))
    current_location = _get_namespace_location(spark, name)
    if current_location is None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {location}")
    elif not is_scratch(current_location):
        require_claimable(spark, name, folder)
    elif not is_scratch(folder):
        spark.sql(f"ALTER SCHEMA {quoted(name)} SET LOCATION {location}")


def _get_table_description(spark: SparkSession, relation: str) -> str | None:
    if not spark.catalog.tableExists(relation):
        return None
    table = spark.catalog.getTable(relation)
    if table.tableType != "EXTERNAL":
        raise ValueError(
            f"{relation} is taken by something other than an external table"
        )
    return table.description or ""


def register_external_table(
    spark: SparkSession,
    relation: str,
    folder: str,
    dtypes: Iterable[tuple[str, str]],
    description: Description = Description(),
) -> None:
    """Register the folder as an external table with the given column names and types.

    If the definition is unchanged, only the table's location is updated, in a single statement.
    """
    location = literal(files.absolute_path(spark, folder))
    expected_schema = [
        (name, dtype, description.columns.get(name)) for name, dtype in dtypes
    ]
    current_comment = _get_table_description(spark, relation)
    if (
        current_comment == description.text
        and spark.sql(f"DESCRIBE {relation}").collect() == expected_schema
    ):
        spark.sql(f"ALTER TABLE {relation} SET LOCATION {location}")
        return
    if current_comment is not None:
        spark.sql(f"DROP TABLE {relation}")
    columns_ddl = ", ".join(
        description.declared(name, dtype) for name, dtype, _ in expected_schema
    )
    clauses = f"COMMENT {literal(description.text)} LOCATION {location}"
    spark.sql(f"CREATE TABLE {relation} ({columns_ddl}) USING parquet {clauses}")


def extend_load_table(
    spark: SparkSession, relation: str, folder: str, dtypes: Mapping[str, str]
) -> None:
    """Register the folder as an external table partitioned by ``load_id``.

    If it is already registered, only new columns and partitions are added, so the table stays
    readable throughout.
    """

    def build_columns_ddl(names: Iterable[str]) -> str:
        return ", ".join(f"{quoted(name)} {dtypes[name]}" for name in names)

    location, metadata = files.absolute_path(spark, folder), []
    if _get_table_description(spark, relation) is not None:
        metadata = [
            row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {relation}").collect()
        ]
    if ("Location", location) not in metadata:
        clauses = f"USING parquet PARTITIONED BY (load_id) LOCATION {literal(location)}"
        spark.sql(f"DROP TABLE IF EXISTS {relation}")
        spark.sql(f"CREATE TABLE {relation} ({build_columns_ddl(dtypes)}) {clauses}")
    elif new_columns := [
        name for name, dtype in dtypes.items() if (name, dtype) not in metadata
    ]:
        spark.sql(
            f"ALTER TABLE {relation} ADD COLUMNS ({build_columns_ddl(new_columns)})"
        )

    registered_loads = {
        load_of_folder(name)
        for (name,) in spark.sql(f"SHOW PARTITIONS {relation}").collect()
    }
    if new_loads := sorted(stored_loads(spark, folder).keys() - registered_loads):
        partition_specs = (
            f"PARTITION (load_id = {literal(partition_value(load))})"
            for load in new_loads
        )
        spark.sql(
            f"ALTER TABLE {relation} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    spark.catalog.refreshTable(relation)
