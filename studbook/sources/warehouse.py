"""Publish models as catalog views and tables, with one namespace per layer."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import DEFAULT_DATASET
from studbook.descriptions import DESCRIPTIONS
from studbook.functions.sql import literal, quoted
from studbook.sources.external_tables import (
    Description,
    create_namespace,
    register_external_table,
    require_claimable,
)
from studbook.sources.versions import list_active_versions, write_version

DEVELOPMENT, PRODUCTION = "dev", "prod"


@dataclass(frozen=True)
class Warehouse:
    """Publishes and reads the models of one target. Model names are prefixed with their layer.

    Only the ``prod`` target writes to the namespaces that dashboards read. All other targets use
    ``_dev`` namespaces, so a mistyped target cannot affect production. A run that writes to a
    scratch directory also cannot take over a namespace published from a permanent destination.
    """

    spark: SparkSession
    destination: str
    target: str = DEVELOPMENT
    dataset: str = DEFAULT_DATASET

    def namespace(self, model: str) -> str:
        """Return the model's catalog namespace for this target."""
        layer = model.partition("_")[0]
        return f"{self.dataset}_{layer}" + ("" if self.target == PRODUCTION else "_dev")

    def relation(self, model: str) -> str:
        """Return the model's quoted, namespace-qualified SQL identifier."""
        return f"{quoted(self.namespace(model))}.{quoted(model)}"

    def read(self, model: str) -> DataFrame:
        """Read the published model from the catalog."""
        return self.spark.table(self.relation(model))

    def stored_table(self, model: str) -> DataFrame:
        """Read a table's latest committed version from its files, bypassing the catalog."""
        path = f"{self.destination}/{self.namespace(model)}/{model}"
        if not (version_paths := list_active_versions(self.spark, path)):
            raise FileNotFoundError(f"{model} has not been published at {path}")
        return self.spark.read.parquet(*version_paths)

    def require_claimable(self, models: Iterable[str]) -> None:
        """Fail fast, before anything is replaced, if any model's namespace cannot be claimed."""
        for namespace in set(map(self.namespace, models)):
            require_claimable(self.spark, namespace, self.destination)

    def materialization(self, model: str) -> str:
        """Return the model's materialization in the catalog: ``view`` or ``table``."""
        table_type = self.spark.catalog.getTable(self.relation(model)).tableType
        return "view" if table_type == "VIEW" else "table"

    def publish_view(
        self, model: str, query: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a view, and return it.

        Pass the query's ``columns`` if known, since Spark may open every file to infer them.
        """
        self._create_namespace(model)
        description = DESCRIPTIONS.get(model, Description())
        column_ddl = ", ".join(
            map(description.declared, columns or self.spark.sql(query).columns)
        )
        view_header = (
            f"{self.relation(model)} ({column_ddl}) COMMENT {literal(description.text)}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_header} AS {query}")
        return self.read(model)

    def publish_table(self, model: str, df: DataFrame) -> DataFrame:
        """Replace a table and return it. Readers see the old version until the write commits."""
        location = write_version(df, f"{self._create_namespace(model)}/{model}")
        description = DESCRIPTIONS.get(model, Description())
        register_external_table(
            self.spark, self.relation(model), location, df.dtypes, description
        )
        return self.read(model)

    def _create_namespace(self, model: str) -> str:
        location = f"{self.destination}/{self.namespace(model)}"
        create_namespace(self.spark, self.namespace(model), location)
        return location
