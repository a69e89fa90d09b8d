"""Row-level change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studbook.functions.rules import quality_reasons
from studbook.functions.sql import listed, aliased_columns, quoted


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, using null-safe equality for both keys and values.

    ``change_type`` is insert, update or delete. ``before`` and ``after`` hold the non-key columns as
    structs and are null on the side where the key is missing. For updates, ``changed_columns`` lists
    the names of the columns that differ.
    """
    value_columns = [name for name in new_df.columns if name not in keys]
    row_struct = f"struct({listed(value_columns)})"
    combined_df = old_df.select(*keys, *aliased_columns(before=row_struct)).unionByName(
        new_df.select(*keys, *aliased_columns(after=row_struct)),
        allowMissingColumns=True,
    )
    change_conditions = {
        name: f"change_type = 'update' AND NOT (before.{quoted(name)} <=> after.{quoted(name)})"
        for name in sorted(value_columns)
    }
    change_type = (
        "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' END"
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            *aliased_columns(
                before="any_value(before, true)", after="any_value(after, true)"
            )
        )
        .filter("NOT (before <=> after)")
        .select("*", *aliased_columns(change_type=f"coalesce({change_type}, 'update')"))
        .select(
            "*", *aliased_columns(changed_columns=quality_reasons(change_conditions))
        )
    )
