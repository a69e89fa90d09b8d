"""Full refresh: publish all eight models from the raw table and run the data tests."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from studbook.functions.sql import literal, aliased_columns
from studbook.operators.assertions import OUTCOME_SCHEMA
from studbook.operators.collapse import choose_partition_count, build_slice_predicates
from studbook.operators.joins import union_all
from studbook.operators.projection import create_literal_df
from studbook.plans.data_tests import WriteObserver, run_data_tests
from studbook.plans.gold import apply_quality_rules_without_shuffle
from studbook.plans.models import (
    BRONZE,
    DIMENSION,
    DIMENSION_DERIVED_MODELS,
    SILVER_DERIVED_MODELS,
    MODELS,
    RAW,
    SILVER,
    select_gold_inputs,
)
from studbook.plans.silver import (
    SILVER_COLUMNS,
    build_silver_repartitioned,
    silver_view_query,
)
from studbook.scratch import staging
from studbook.sources.load_folders import as_written
from studbook.sources.raw_table import in_usual_order
from studbook.sources.tables import HISTORY, parquet_relation, table_path
from studbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = "audit_data_tests"


@dataclass
class BuildReport:
    """The relations processed by a build and their data test results."""

    relations: dict[str, DataFrame] = field(default_factory=dict)
    tests: list[Row] = field(default_factory=list)

    @property
    def errors(self) -> list[Row]:
        """The test results with status ``error``."""
        return [test for test in self.tests if test.status == "error"]

    def status(self, model: str) -> str:
        """Return ``built``, ``failed`` (one of the model's own tests errored) or ``skipped``."""
        if model not in self.relations:
            return "skipped"
        return (
            "failed" if any(test.relation == model for test in self.errors) else "built"
        )

    def num_rows(self, model: str) -> int | None:
        """Return the model's row count from the test results, or None if it was skipped."""
        if model not in self.relations:
            return None
        relation = RAW if model == BRONZE else model
        return max(
            test.num_rows or 0 for test in self.tests if test.relation == relation
        )


class BuildError(RuntimeError):
    """Raised when data tests report errors during a blocking build."""

    def __init__(self, report: BuildReport):
        super().__init__(
            "Data tests failed: " + "; ".join(map(_format_test_result, report.errors))
        )
        self.report = report


def _format_test_result(test: Row) -> str:
    return (
        f"{test.test} {test.subject} on {test.relation} ({test.violations} violations)"
    )


def publish_bronze(
    warehouse: Warehouse, source: str, columns: Collection[str] = ()
) -> DataFrame:
    """Publish a pass-through view of raw relation ``source``, inferring ``columns`` if omitted."""
    column_names = in_usual_order(
        columns or warehouse.spark.sql(f"SELECT * FROM {source}").columns
    )
    query = f"SELECT {', '.join(as_written(column_names))} FROM {source}"
    return warehouse.publish_view(BRONZE, query, column_names)


def publish_silver(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Publish the silver view on top of the published bronze view."""
    slice_predicates = build_slice_predicates(bronze_df, ["id"])
    query = silver_view_query(
        warehouse.relation(BRONZE), bronze_df.columns, slice_predicates
    )
    return warehouse.publish_view(SILVER, query, SILVER_COLUMNS)


def _publish_tables(
    warehouse: Warehouse,
    upstream_df: DataFrame,
    models: Mapping[str, Callable[[DataFrame], DataFrame]],
    observer: WriteObserver,
) -> dict[str, DataFrame]:
    """Write tables with the same upstream input concurrently to improve cluster utilization."""

    def publish(model: str) -> DataFrame:
        return warehouse.publish_table(
            model, observer.over(model, models[model](upstream_df))
        )

    inherit_job_group = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(len(models)) as pool:
        futures = {
            model: pool.submit(inherit_job_group(publish), model) for model in models
        }
    return {model: future.result() for model, future in futures.items()}


def _publish_layers(
    warehouse: Warehouse,
    source: str,
    silver_df: DataFrame | None,
    load_folders: int,
    stage: Callable,
    observer: WriteObserver,
) -> Iterator[dict[str, DataFrame]]:
    """Lazily publish one layer at a time and yield its relations."""
    raw_df = warehouse.spark.sql(f"SELECT * FROM {source}")
    yield {RAW: raw_df}
    bronze_df = publish_bronze(warehouse, source, raw_df.columns)
    silver_view = publish_silver(warehouse, bronze_df)
    if silver_df is None and (
        num_partitions := choose_partition_count(bronze_df, load_folders)
    ):
        silver_df = build_silver_repartitioned(bronze_df, num_partitions)
    staged_df = stage(
        observer.over(
            SILVER, select_gold_inputs(silver_view if silver_df is None else silver_df)
        )
    )
    yield {BRONZE: bronze_df, SILVER: staged_df}
    yield _publish_tables(
        warehouse,
        apply_quality_rules_without_shuffle(staged_df),
        SILVER_DERIVED_MODELS,
        observer,
    )
    yield _publish_tables(
        warehouse, warehouse.read(DIMENSION), DIMENSION_DERIVED_MODELS, observer
    )


def build_warehouse(
    warehouse: Warehouse,
    source: str,
    blocking: bool = True,
    silver_df: DataFrame | None = None,
    load_folders: int = 0,
) -> BuildReport:
    """Rebuild every model from the raw relation named ``source`` without modifying it.

    A blocking build tests each layer before building the next. At the first error it raises
    ``BuildError`` and leaves downstream layers unchanged. A non-blocking build publishes everything
    and only reports test failures. Both modes publish the test results as ``audit_data_tests``.

    The history is aggregated once, or not at all if the caller provides ``silver_df``. If the
    source is partitioned by load, the ``load_folders`` count helps to plan that aggregation.
    """
    warehouse.require_claimable([*MODELS, TEST_RESULTS])
    report, observer = BuildReport(), WriteObserver()

    def run_tests(relation_names: Collection[str]) -> None:
        for result in run_data_tests(
            report.relations, relation_names, observer.tallies()
        ).collect():
            level = logging.DEBUG if result.status == "pass" else logging.WARNING
            log.log(level, "%s: %s", result.status, _format_test_result(result))
            report.tests.append(result)

    with staging(warehouse.spark) as stage:
        for layer in _publish_layers(
            warehouse, source, silver_df, load_folders, stage, observer
        ):
            report.relations |= layer
            if blocking:
                run_tests(layer)
                if report.errors:
                    break
        if not blocking:
            run_tests(report.relations)
    if SILVER in report.relations:
        report.relations[SILVER] = warehouse.read(SILVER)

    results = [result.asDict() for result in report.tests]
    warehouse.publish_table(
        TEST_RESULTS, create_literal_df(warehouse.spark, results, OUTCOME_SCHEMA)
    )
    log.info("Ran %d data tests, %d with errors", len(report.tests), len(report.errors))
    if blocking and report.errors:
        raise BuildError(report)
    return report


def build_from_folder(warehouse: Warehouse, data_dir: str) -> BuildReport:
    """Rebuild every model from the history in ``data_dir``, with non-blocking data tests."""
    source = parquet_relation(warehouse.spark, table_path(data_dir, HISTORY))
    return build_warehouse(warehouse, source, blocking=False)


def describe_models(warehouse: Warehouse, report: BuildReport) -> DataFrame:
    """List each model's namespace, materialization, row and breed counts for a complete build."""

    def describe(model: str) -> DataFrame:
        df = report.relations[model]
        key = next(
            (column for column in ("id", "breed_id") if column in df.columns), None
        )
        num_rows = "count(*)"
        num_ids = f"count(DISTINCT {key})" if key else "NULL"
        if model == SILVER:
            # Reuse the counts from the tests; counting the view would re-aggregate the history.
            violations = {
                (t.relation, t.test, t.subject): t.violations for t in report.tests
            }
            df, num_rows = warehouse.spark.range(1, numPartitions=1), report.num_rows(
                SILVER
            )
            num_ids = num_rows - violations[SILVER, "not_null", "id"]
        return df.select(
            *aliased_columns(
                model=literal(model),
                namespace=literal(warehouse.namespace(model)),
                materialization=literal(warehouse.materialization(model)),
                num_rows=f"bigint({num_rows})",
                num_ids=f"bigint({num_ids})",
            )
        )

    return union_all(map(describe, MODELS))


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """List the columns of each published model, with types and descriptions from the catalog."""
    spark, entries = warehouse.spark, []
    for model in MODELS:
        table = spark.catalog.getTable(warehouse.relation(model))
        entries += (
            {
                "model": table.name,
                "namespace": table.database,
                "column_name": column.col_name,
                "data_type": column.data_type,
                "model_description": table.description,
                "column_description": column.comment,
            }
            for column in spark.sql(f"DESCRIBE {warehouse.relation(model)}").collect()
        )
    return create_literal_df(
        spark, entries, ", ".join(f"{name} string" for name in entries[0])
    )
