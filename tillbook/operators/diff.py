"""Cell-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when


def diff_cells(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per changed cell: the key, column_name, change_type, old_value and new_value.

    A row in only one version is 'inserted' or 'deleted' with all its columns; a row in both is
    'updated' in the columns that differ. Comparison is null-safe and uses the original types;
    values are reported as strings. The key must be unique and non-null, so the join has no hot key.
    """
    columns = columns or [name for name in old.columns if name != key]
    before, after = col("_old"), col("_new")
    joined = old.select(key, struct(*columns).alias("_old")).join(
        new.select(key, struct(*columns).alias("_new")), key, "full"
    )
    change_type = when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    cells = [
        struct(
            lit(name).alias("column_name"),
            change_type.when(~before[name].eqNullSafe(after[name]), "updated").alias(
                "change_type"
            ),
            before[name].cast("string").alias("old_value"),
            after[name].cast("string").alias("new_value"),
        )
        for name in columns
    ]
    changed = joined.filter(~before.eqNullSafe(after))
    return changed.select(key, inline(array(*cells))).filter(
        col("change_type").isNotNull()
    )
