"""A directory of named Parquet tables with atomic multi-table commits.

Parquet files are immutable, and a job often modifies several tables at once. Each job therefore
stages its results in new directories with the standard Spark writer, then publishes a small JSON
manifest listing the directories of each table. A job that fails before publishing has no effect,
and previously read DataFrames remain valid. Nothing is ever overwritten or deleted.

Tables maintained by a stream are partitioned by key range. A micro-batch reads and rewrites only
the partitions that contain its keys.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from dataclasses import replace as changed

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.operators.rows import align_to_schema
from tillbook.schema import TABLES
from tillbook.session import run_in_parallel
from tillbook.sources.folder import Folder
from tillbook.sources.scratch import materialize, scratch_path
from tillbook.sources.stored import PartitionFolder, Partitioning, Stored
from tillbook.sources.tables import table_path


@dataclass(frozen=True)
class Upsert:
    """Rows to insert or update, or to delete where `remove` is true.

    `rows` must hold one complete row per non-null key. `by` partitions the table on a function of
    the key and defaults to the first key column.
    """

    rows: DataFrame
    key: Sequence[str]
    remove: Column | None = None
    by: Partitioning | None = None


@dataclass(frozen=True)
class Step:
    """A completed step of a run, with its resulting warehouse version and its options."""

    serial: int
    version: int
    options: str = ""


class Warehouse(Mapping[str, DataFrame]):
    """The tables at `location`, keyed by name, as of `version` (default: the latest commit).

    Each location supports a single writer application at a time; commits on a stale version fail.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.path
        self.version = self._latest_version() if version is None else version
        state = {"tables": {}, "counters": {}, "steps": {}}
        if self.version:
            state = json.loads(self._folder.read_text(_commit_path(self.version)))
        self._tables = {
            name: Stored.from_json(entry) for name, entry in state["tables"].items()
        }
        self._steps = {name: Step(**entry) for name, entry in state["steps"].items()}
        self._counters: dict[str, int] = state["counters"]
        self._running: tuple[str, int, str] | None = None
        self._lock = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"no table {name} in {self.location}")
        return self._tables[name].read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def as_of(self, version: int) -> "Warehouse":
        return Warehouse(self.spark, self.location, version)

    def counter(self, name: str) -> int:
        """Return the last committed value of a counter, such as an ID sequence, or 0 if unset."""
        return self._counters.get(name, 0)

    def changed_at(self, name: str) -> int:
        """Return the version that last modified a table."""
        return self._tables[name].version

    def near(self, name: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Read a table, pruned to the partitions that cover the `key` values in `keys_df`.

        A table that is not yet partitioned by `key` gets a one-time rewrite first.
        """
        with self._lock:
            if not self._tables[name].is_partitioned_by(key):
                self._publish(
                    {name: self.write(name, self[name], Partitioning(key))}, {}, None
                )
            table = self._tables[name]
        return table.within(table.partitioning.numbers_in(keys_df)).read(self.spark)

    def new_rows(self, name: str, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows whose key is not in table `name`, or all rows if it does not exist."""
        if name not in self:
            return df
        return df.join(self[name], list(key_cols), "anti").select(df.columns)

    def unused_folders(self) -> list[str]:
        """List data directories this version does not reference. Valid only while no job runs."""
        referenced_paths = {
            part.path for table in self._tables.values() for part in table.parts
        }
        referenced_paths |= {path.rpartition("/")[0] for path in referenced_paths}
        tables_dir = Folder(self.spark, f"{self.location}/tables")
        folders = [
            Folder(self.spark, f"{tables_dir.path}/{name}")
            for name in tables_dir.names()
        ]
        all_paths = [
            f"{folder.path}/{name}" for folder in folders for name in folder.names()
        ]
        return [path for path in all_paths if path not in referenced_paths]

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables, leaving existing tables unchanged."""
        missing = {
            name: Stored.of(schema)
            for name, schema in schemas.items()
            if name not in self
        }
        if missing:
            self._publish(missing, {}, None)

    def attach(self, data_dir: str, names: Iterable[str]) -> "Warehouse":
        """Register tables from `data_dir` without copying them. Their files are never modified."""
        source = Folder(self.spark, data_dir).path
        tables = {
            name: Stored.of(TABLES[name].struct, table_path(source, name))
            for name in names
        }
        self._publish(
            {name: tables[name] for name in tables if name not in self}, {}, None
        )
        return self

    def new_path(self, name: str) -> str:
        """Return a unique data directory path for table `name`."""
        return f"{self.location}/tables/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, by: Partitioning | None = None) -> Stored:
        """Stage rows for table `name`, optionally partitioned, without committing them."""
        path = self.new_path(name)
        if by is None:
            df.write.parquet(path)
            return Stored.of(df.schema, path)
        rebalanced_df = df.withColumn("key_range", by.number()).hint(
            "rebalance", "key_range"
        )
        rebalanced_df.write.partitionBy("key_range").parquet(path)
        partition_dirs = Folder(self.spark, path).partitions()
        parts = tuple(
            PartitionFolder(folder, number) for number, folder in partition_dirs.items()
        )
        return changed(Stored.of(df.schema), parts=parts, partitioning=by)

    def split(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[Stored, Stored]:
        """Stage rows in a single pass, split into those that match `condition` and the rest."""
        path = self.new_path(name)
        df.withColumn("kept", condition.eqNullSafe(True)).write.partitionBy(
            "kept"
        ).parquet(path)
        entries = Folder(self.spark, path).names()
        matched, unmatched = (
            Stored.of(
                df.schema,
                *(f"{path}/{entry}" for entry in entries if entry == dir_name),
            )
            for dir_name in ("kept=true", "kept=false")
        )
        return matched, unmatched

    def commit(
        self,
        replace: Mapping[str, DataFrame | Stored] | None = None,
        append: Mapping[str, DataFrame | Stored] | None = None,
        upsert: Mapping[str, Upsert] | None = None,
        counters: Mapping[str, int] | None = None,
        final: bool = True,
    ) -> None:
        """Commit table and counter changes atomically, creating any missing tables.

        Inside `once`, a `final` commit also marks the step as completed.
        """
        writers = (
            (self._replace, replace),
            (self._append, append),
            (self._upsert, upsert),
        )
        changes = {}
        for writer, tables in writers:
            for name, change in (tables or {}).items():
                if name in changes:
                    raise ValueError(f"{name} is changed twice in one commit")
                changes[name] = (writer, change)

        def stage_table(name: str) -> Stored:
            writer, change = changes[name]
            return writer(name, change)

        with self._lock:
            staged_tables = dict(run_in_parallel(self.spark, stage_table, changes))
            self._publish(
                staged_tables, counters or {}, self._running if final else None
            )

    def once(
        self, name: str, job: Callable[[], object], serial: int = 0, options: str = ""
    ) -> int:
        """Run `job` unless step `name` has reached `serial`, and return the step's commit version.

        Completion is recorded in the job's own commit, so a restart never applies a step twice. A
        job with multiple commits must either wrap each in a nested step, or be idempotent and mark
        only its last commit as final. Raises ValueError if the step completed with different
        `options`, since skipping it would be incorrect.
        """
        with self._lock:
            parent_step = self._running
            step = (self.step_name(name), serial, options)
            if not self.has_finished(name, serial):
                self._running = step
                try:
                    job()
                finally:
                    self._running = parent_step
            if not self.has_finished(name, serial):
                self._publish({}, {}, step)
            record = self._steps[step[0]]
        if record.options != options:
            raise ValueError(
                f"step {step[0]!r} has already run with the options {record.options}"
            )
        return record.version

    def step_name(self, name: str) -> str:
        """Return the qualified step name, prefixed with that of the running step, if any."""
        with self._lock:
            return f"{self._running[0]}/{name}" if self._running else name

    def has_finished(self, name: str, serial: int = 0) -> bool:
        record = self._steps.get(self.step_name(name))
        return record is not None and record.serial >= serial

    def _replace(self, name: str, data: DataFrame | Stored) -> Stored:
        return data if isinstance(data, Stored) else self.write(name, data)

    def _append(self, name: str, data: DataFrame | Stored) -> Stored:
        if name not in self:
            return self._replace(name, data)
        table = self._with_small_folders_merged(name, self._tables[name])
        if isinstance(data, Stored) and table.partitioning:
            data = data.read(self.spark)
        if isinstance(data, DataFrame):
            data = self.write(
                name, align_to_schema(data, table.struct), table.partitioning
            )
        return table.with_parts(
            [*table.parts, *(part._replace(tier=0) for part in data.parts)]
        )

    def _with_small_folders_merged(self, name: str, table: Stored) -> Stored:
        candidates = table.due_for_merging()
        if not candidates.parts:
            return table
        staged = self.write(
            name, candidates.read(self.spark).hint("rebalance"), table.partitioning
        )
        next_tiers = {part.partition: part.tier + 1 for part in candidates.parts}
        compacted_parts = (
            part._replace(tier=next_tiers[part.partition]) for part in staged.parts
        )
        return table.with_parts([*table.without(candidates).parts, *compacted_parts])

    def _upsert(self, name: str, change: Upsert) -> Stored:
        """Rewrite the partitions affected by an upsert. The source rows may have wider types."""
        keys = list(change.key)
        partitioning = change.by or Partitioning(change.key[0])
        df = materialize(change.rows)
        table = affected = self._tables.get(name) or Stored.of(df.schema)
        if table.is_partitioned_by(partitioning.key):
            partitioning = table.partitioning
            affected = table.within(partitioning.numbers_in(df))
        retain = lit(True) if change.remove is None else ~change.remove.eqNullSafe(True)
        merged_df = (
            affected.read(self.spark)
            .join(df, keys, "anti")
            .unionByName(df.filter(retain))
        )
        staged = self.write(name, merged_df.select(table.struct.names), partitioning)
        return staged.with_parts([*table.without(affected).parts, *staged.parts])

    def _publish(
        self,
        tables: dict[str, Stored],
        counters: Mapping[str, int],
        step: tuple[str, int, str] | None,
    ) -> None:
        with self._lock:
            version = self.version + 1
            versioned = {
                name: changed(table, version=version) for name, table in tables.items()
            }
            tables = self._tables | versioned
            counters = {**self._counters, **counters}
            steps = self._steps | (
                {step[0]: Step(step[1], version, step[2])} if step else {}
            )
            state = {"tables": tables, "counters": counters, "steps": steps}
            self._folder.create_text(
                _commit_path(version), json.dumps(state, default=asdict)
            )
            self.version, self._tables = version, tables
            self._counters, self._steps = counters, steps

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """
        version, stride = 0, 1
        while stride:
            if self._folder.exists(_commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"
