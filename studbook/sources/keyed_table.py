"""Upserts on plain Parquet, for tables that are updated incrementally between full rebuilds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from studbook.functions.sql import aliased_columns, quoted
from studbook.operators.collapse import latest_row
from studbook.operators.joins import null_safe_join, union_all
from studbook.operators.projection import create_literal_df
from studbook.sources import files
from studbook.sources.versions import CHANGES, list_active_versions, write_version

MAX_PENDING_CHANGES = 8

_DELETED = "_deleted"


@dataclass
class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key comparison.

    Writes are atomic. An upsert writes only a change set; once enough change sets accumulate,
    they are compacted into a new full snapshot. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | None = None
    """If set, the table reads as empty before its first write. Otherwise inferred from files."""

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_active_versions(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        version_paths = list_active_versions(self.spark, self.path)
        if version_paths:
            return self._combine(version_paths)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return create_literal_df(self.spark, [], self.schema.toDDL())

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows`` by writing a new full snapshot."""
        write_version(rows, self.path)
        self.schema = rows.schema

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        merge_by: str | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted``. Each input is evaluated once.

        ``merge_by`` names a SQL function that ignores nulls, such as ``greatest``. If set, it
        merges the incoming and existing values of each non-key column.
        """
        version_paths = list_active_versions(self.spark, self.path)
        if not version_paths:
            self.replace(rows)
            return
        snapshot_size, *change_sizes = (
            files.size_in_bytes(self.spark, path) for path in version_paths
        )
        if (
            len(change_sizes) >= MAX_PENDING_CHANGES
            or sum(change_sizes) > snapshot_size
        ):
            if merge_by and deleted is None:
                # A merge scans the whole table anyway, so compact in the same pass.
                self.replace(self._merged(rows, merge_by, "full"))
                return
            self.replace(self._combine(version_paths))

        if merge_by:
            rows = self._merged(rows, merge_by, "left")
        changes_df = rows.select("*", *aliased_columns(**{_DELETED: "false"}))
        if deleted is not None:
            tombstones_df = deleted.select(
                *self.keys, *aliased_columns(**{_DELETED: "true"})
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        write_version(changes_df, self.path, CHANGES)

    def _merged(self, rows: DataFrame, merge_by: str, how: str) -> DataFrame:
        """Merge ``rows`` with existing rows by key. A ``full`` join keeps all existing keys."""
        existing_df = self.read().select(
            *self.keys, *aliased_columns(_stored="struct(*)")
        )

        def build_merge_expr(column: str) -> str:
            incoming = quoted(column)
            existing = f"_stored.{quoted(column)}"
            if column in self.keys:
                return (
                    f"coalesce({incoming}, {existing})" if how == "full" else incoming
                )
            return f"{merge_by}({incoming}, {existing})"

        exprs = {column: build_merge_expr(column) for column in rows.columns}
        return null_safe_join(rows, existing_df, self.keys, how).select(
            *aliased_columns(**exprs)
        )

    def _combine(self, version_paths: Sequence[str]) -> DataFrame:
        snapshot_path, *change_paths = version_paths
        if self.schema is None:
            self.schema = self.spark.read.parquet(snapshot_path).schema
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not change_paths:
            return snapshot_df

        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_DELETED, BooleanType())
        )
        changes_df = union_all(
            reader.parquet(path).select("*", *aliased_columns(_batch=str(batch_index)))
            for batch_index, path in enumerate(change_paths)
        )
        unchanged_df = null_safe_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        latest_df = (
            latest_row(changes_df, self.keys, "_batch")
            if len(change_paths) > 1
            else changes_df
        )
        return unchanged_df.unionByName(
            latest_df.filter(f"NOT {_DELETED}").drop(_DELETED, "_batch")
        )
