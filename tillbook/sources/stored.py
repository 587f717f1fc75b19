"""Table metadata: the Parquet directories that make up a table and are scanned directly on read."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillbook.operators.rows import empty_dataframe

# Number of appended directories in a tier that triggers compaction into one of the next tier.
FOLDERS_PER_TIER = 8


class Partitioning(NamedTuple):
    """Assigns ranges of `span` values of the integer expression `key` to partitions round-robin.

    IDs increase in arrival order, so a batch touches few partitions, and a late-arriving row
    touches at most one more.
    """

    key: str
    span: int = 100_000
    partitions: int = 1024

    def number(self) -> Column:
        return expr(
            f"int(pmod(coalesce({self.key}, 0) DIV {self.span}, {self.partitions}))"
        )

    def numbers_in(self, df: DataFrame) -> set[int]:
        return {
            partition for (partition,) in df.select(self.number()).distinct().collect()
        }


class PartitionFolder(NamedTuple):
    """A data directory of one partition. `tier` is its compaction count; None if not appended."""

    path: str
    partition: int = 0
    tier: int | None = None


@dataclass(frozen=True)
class Stored:
    """A table's schema, data directories and the warehouse version that last modified it."""

    schema: dict
    parts: tuple[PartitionFolder, ...] = ()
    partitioning: Partitioning | None = None
    version: int = 0

    @classmethod
    def of(cls, schema: StructType, *paths: str) -> "Stored":
        return cls(schema.toNullable().jsonValue(), tuple(map(PartitionFolder, paths)))

    @classmethod
    def from_json(cls, entry: dict) -> "Stored":
        partitioning = entry["partitioning"] and Partitioning(*entry["partitioning"])
        parts = tuple(PartitionFolder(*part) for part in entry["parts"])
        return cls(entry["schema"], parts, partitioning, entry["version"])

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def is_partitioned_by(self, key: str) -> bool:
        return self.partitioning is not None and self.partitioning.key == key

    def only(self, columns: Sequence[str]) -> "Stored":
        """Return a copy with the same directories and the schema projected to `columns`."""
        return replace(
            self, schema=StructType([self.struct[name] for name in columns]).jsonValue()
        )

    def with_parts(self, parts: Iterable[PartitionFolder]) -> "Stored":
        return replace(self, parts=tuple(parts))

    def within(self, partitions: Collection[int]) -> "Stored":
        return self.with_parts(
            part for part in self.parts if part.partition in partitions
        )

    def without(self, other: "Stored") -> "Stored":
        excluded_parts = set(other.parts)
        return self.with_parts(
            part for part in self.parts if part not in excluded_parts
        )

    def due_for_merging(self) -> "Stored":
        """Select the directories to compact: those in each partition's lowest full tier.

        Tiered compaction keeps both the directory count and the write amplification logarithmic
        in the number of appends.
        """
        parts_by_tier, candidates = defaultdict(list), {}
        for part in self.parts:
            if part.tier is not None:
                parts_by_tier[part.tier, part.partition].append(part)
        for (_, partition), parts in sorted(parts_by_tier.items()):
            if len(parts) >= FOLDERS_PER_TIER:
                candidates.setdefault(partition, parts)
        return self.with_parts(part for parts in candidates.values() for part in parts)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.parts:
            return empty_dataframe(spark, self.struct)
        paths = [part.path for part in self.parts]
        return spark.read.schema(self.struct).parquet(*paths).select(self.struct.names)
