"""Daily refresh job: ingest landed responses, then rebuild the warehouse."""

from pyspark.sql import DataFrame

from studbook.ingest.load import LoadReport, load_responses
from studbook.plans.build import BuildReport, build_warehouse
from studbook.plans.incremental import SilverStore
from studbook.plans.models import MODELS, SILVER
from studbook.sources.raw_table import RawTable
from studbook.sources.warehouse import Warehouse


def refresh(
    responses_df: DataFrame,
    raw_table: RawTable,
    warehouse: Warehouse,
    blocking: bool = True,
    incremental: bool = False,
) -> tuple[LoadReport, BuildReport]:
    """Append the responses to the raw table and rebuild every model from it.

    An ``incremental`` run publishes the same tables. It merges new loads into the persisted current
    state instead of aggregating all loads, so shuffle size does not grow with the history. Every
    step is idempotent, so an interrupted run can safely be restarted.
    """
    warehouse.require_claimable(MODELS)
    load_report = load_responses(responses_df, raw_table)
    silver_df = None
    if incremental:
        store = SilverStore(
            raw_table.spark, f"{warehouse.destination}/{warehouse.namespace(SILVER)}"
        )
        store.catch_up(raw_table)
        silver_df = store.silver()
    return load_report, build_warehouse(
        warehouse, raw_table.register(), blocking, silver_df, raw_table.num_loads()
    )
