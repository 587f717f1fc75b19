"""Cascading deletes along the foreign keys declared in the schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tillbook.operators.joins import force_reshuffle, with_match_flag
from tillbook.operators.rows import union_all
from tillbook.schema import RETAIL_TABLES, OnDelete, Table, get_child_references
from tillbook.sources.scratch import materialize


class CascadeDelete:
    """The effect on all tables of deleting the rows `ids` from one table.

    `ids` is one column of distinct keys that exist in that table. Existing orphan rows are left
    unchanged. Tables that are missing from `tables` are treated as empty. Set `reused` when
    deriving several results from the cascade, so that intermediate keys are computed only once.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        table: str,
        ids: DataFrame,
        reused: bool = False,
    ):
        self._tables = {name: tables[name] for name in RETAIL_TABLES if name in tables}
        self._table = RETAIL_TABLES[table]
        self._ids = force_reshuffle(ids.toDF("target_id"))
        # The keys to delete per table, each with the requested id that cascades to it.
        self._doomed = {
            table: self._ids.select("target_id", col("target_id").alias("doomed_id"))
        }
        for parent in RETAIL_TABLES:
            for child, column in self._children(parent, OnDelete.CASCADE):
                if any(get_child_references(child.name, rule) for rule in OnDelete):
                    keys = self._pointing_rows(parent, child, column).select(
                        "target_id", child.key
                    )
                    self._doomed[child.name] = materialize(keys) if reused else keys

    def blockers(self) -> DataFrame:
        """Return blocking references: target_id, referenced_id, blocking_table, blocking_rows."""
        empty_df = self._ids.select(
            "*", "target_id", lit(""), lit(0).cast("long")
        ).limit(0)
        blocker_dfs = [
            self._tables[child.name]
            .groupBy(column)
            .count()
            .join(self._keys(parent, column), column)
            .select("target_id", column, lit(child.name), "count")
            for parent, child, column in self._links(OnDelete.BLOCK)
        ]
        columns = ("target_id", "referenced_id", "blocking_table", "blocking_rows")
        return union_all(df.toDF(*columns) for df in [empty_df, *blocker_dfs])

    def row_counts(self, **names: str) -> DataFrame:
        """Count rows deleted or set to null per id, in tables given as `result_column=table`."""
        foreign_keys = self._links(OnDelete.CASCADE) + self._links(OnDelete.SET_NULL)
        affected = [
            self._pointing_rows(parent, child, column).select(
                "target_id", lit(child.name)
            )
            for parent, child, column in foreign_keys
            if child.name in names.values()
        ]
        all_ids = self._ids.select("target_id", lit(""))
        df = union_all(
            part.toDF(self._table.key, "table_name") for part in (all_ids, *affected)
        )
        counts = [
            count_if(col("table_name") == names[name]).alias(name) for name in names
        ]
        return df.groupBy(self._table.key).agg(*counts)

    def new_tables(self) -> dict[str, DataFrame]:
        """Return the contents of every affected table after the delete. Does not check blockers."""
        name, key = self._table.name, self._table.key
        result = {name: self._tables[name].join(self._ids.toDF(key), key, "anti")}
        for parent, child, column in self._links(OnDelete.CASCADE):
            df = result.get(child.name, self._tables[child.name])
            remaining = df.join(self._keys(parent, column), column, "anti")
            result[child.name] = remaining.select(df.columns)
        for parent, child, column in self._links(OnDelete.SET_NULL):
            df = result.get(child.name, self._tables[child.name])
            flagged = with_match_flag(
                df, column, self._keys(parent, column).select(column), "_gone"
            )
            updated_fk = when(~col("_gone"), col(column))
            result[child.name] = flagged.withColumn(column, updated_fk).drop("_gone")
        return result

    def _keys(self, table: str, column: str) -> DataFrame:
        return self._doomed[table].toDF("target_id", column)

    def _children(self, parent: str, rule: OnDelete) -> list[tuple[Table, str]]:
        if parent not in self._doomed:
            return []
        return [
            ref
            for ref in get_child_references(parent, rule)
            if ref[0].name in self._tables
        ]

    def _links(self, rule: OnDelete) -> list[tuple[str, Table, str]]:
        return [
            (name, *ref) for name in self._doomed for ref in self._children(name, rule)
        ]

    def _pointing_rows(self, parent: str, child: Table, column: str) -> DataFrame:
        return self._tables[child.name].join(self._keys(parent, column), column)
