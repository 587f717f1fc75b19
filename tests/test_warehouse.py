"""Commits are atomic, steps are idempotent, and nothing outside scratch space is deleted."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error

from tests.support.frames import assert_rows_equal, create_df, listed
from tillbook.sources import scratch
from tillbook.sources.stored import FOLDERS_PER_TIER, Partitioning
from tillbook.sources.warehouse import Upsert, Warehouse

LABELS_SCHEMA = "id long, label string"
ID_PARTITIONING = Partitioning("id", span=1, partitions=4)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    instance = Warehouse(spark, str(tmp_path / "a warehouse"))
    instance.commit(
        replace={"pairs": create_df(spark, LABELS_SCHEMA, [(1, "a"), (2, "b")])}
    )
    return instance


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.location)


def test_overwriting_table_from_itself_preserves_older_versions(warehouse):
    original_df = warehouse["pairs"]
    warehouse.commit(
        replace={"pairs": original_df.filter("id = 2")}, counters={"last": 9}
    )
    assert (
        listed(reopen_warehouse(warehouse)["pairs"]),
        reopen_warehouse(warehouse).counter("last"),
    ) == (
        [(2, "b")],
        9,
    )
    assert original_df.count() == warehouse.as_of(1)["pairs"].count() == 2


def test_failed_write_leaves_tables_unchanged(warehouse):
    pairs = warehouse["pairs"]
    failing_df = pairs.withColumn("label", raise_error(lit("no good")).cast("string"))
    with pytest.raises(PySparkException, match="no good"):
        warehouse.commit(
            replace={"pairs": pairs.limit(0)}, append={"other": failing_df}
        )
    assert list(reopen_warehouse(warehouse)) == ["pairs"]
    assert reopen_warehouse(warehouse)["pairs"].count() == 2


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.commit(
        append={"pairs": create_df(spark, "LABEL string, Id int", [("c", 3)])}
    )
    warehouse.commit(append={"pairs": create_df(spark, "id long", [(4,)])})
    assert_rows_equal(warehouse["pairs"], [(1, "a"), (2, "b"), (3, "c"), (4, None)])
    with pytest.raises(ValueError, match="unknown columns: colour"):
        warehouse.commit(append={"pairs": create_df(spark, "colour string", [])})


def test_upsert_inserts_updates_and_deletes_rows(spark, warehouse):
    expected = {1: "a", 2: "b"}
    for changes in (
        {2: "x", 3: "c"},
        {1: None, 3: "y"},
        {1: "back", 2: None},
        {9: None},
    ):
        changes_df = create_df(spark, LABELS_SCHEMA, changes.items())
        warehouse.commit(
            upsert={
                "pairs": Upsert(changes_df, ["id"], isnull("label"), ID_PARTITIONING)
            }
        )
        expected = {key: label for key, label in (expected | changes).items() if label}
        assert_rows_equal(reopen_warehouse(warehouse)["pairs"], expected.items())
    warehouse.commit(append={"pairs": create_df(spark, LABELS_SCHEMA, [(2, "again")])})
    assert_rows_equal(warehouse["pairs"], [*expected.items(), (2, "again")])


def test_key_lookup_prunes_partitions(spark, warehouse):
    pairs = create_df(
        spark, LABELS_SCHEMA, [(key, "x") for key in (None, -1, *range(8))]
    )
    warehouse.commit(
        replace={"pairs": warehouse.write("pairs", pairs, ID_PARTITIONING)}
    )
    pruned_df = reopen_warehouse(warehouse).near(
        "pairs", create_df(spark, LABELS_SCHEMA, [(3,), (3,)]), "id"
    )
    assert_rows_equal(pruned_df.select("id"), [(-1,), (3,), (7,)])
    assert_rows_equal(warehouse["pairs"], pairs)


def test_appends_are_compacted_without_rewriting_base_folder(spark, warehouse):
    base_files = set(warehouse["pairs"].inputFiles())
    for row_id in range(3, 3 + 2 * FOLDERS_PER_TIER + 1):
        warehouse.commit(
            append={"pairs": create_df(spark, LABELS_SCHEMA, [(row_id, "x")])}
        )
    files = set(reopen_warehouse(warehouse)["pairs"].inputFiles())
    assert base_files < files and len(files - base_files) == 3
    assert_rows_equal(warehouse["pairs"].select("id"), zip(range(1, row_id + 1)))


def test_split_preserves_schema_of_empty_output(spark, warehouse):
    matched, unmatched = warehouse.split("pairs", warehouse["pairs"], col("id") > 0)
    assert (matched.read(spark).count(), unmatched.read(spark).count()) == (2, 0)
    assert (
        matched.read(spark).dtypes
        == unmatched.read(spark).dtypes
        == warehouse["pairs"].dtypes
    )


def test_only_folders_of_older_versions_are_listed_as_unused(warehouse):
    [old_file, *_] = warehouse["pairs"].inputFiles()
    matched, unmatched = warehouse.split("pairs", warehouse["pairs"], col("id") > 1)
    warehouse.commit(replace={"pairs": matched, "others": unmatched})
    [unused] = warehouse.unused_folders()
    assert Path(unused).name == Path(old_file).parent.name


def test_commit_from_stale_writer_is_rejected(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.commit(counters={"first": 1})
    with pytest.raises(FileExistsError):
        stale_writer.commit(counters={"second": 1})
    assert reopen_warehouse(warehouse).counter("first") == 1


def test_step_interrupted_after_commit_is_not_reapplied(warehouse):
    def increment_and_fail(target: Warehouse) -> None:
        target.commit(counters={"runs": target.counter("runs") + 1})
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.once("step", lambda: increment_and_fail(warehouse))
    resumed = reopen_warehouse(warehouse)
    resumed.once("step", lambda: increment_and_fail(resumed))
    assert resumed.counter("runs") == 1
    with pytest.raises(InterruptedError):
        resumed.once("step", lambda: increment_and_fail(resumed), serial=1)
    assert resumed.counter("runs") == 2


def test_resume_skips_completed_nested_steps(warehouse):
    executed_steps = []

    def run_steps(fail: bool) -> None:
        warehouse.once(
            "first", lambda: (executed_steps.append("first"), warehouse.commit())
        )
        if fail:
            raise InterruptedError
        warehouse.once("second", lambda: executed_steps.append("second"))

    with pytest.raises(InterruptedError):
        warehouse.once("run", lambda: run_steps(fail=True))
    warehouse.once("run", lambda: run_steps(fail=False))
    warehouse.once("run", lambda: run_steps(fail=True))
    assert executed_steps == ["first", "second"]


def test_reopening_finds_latest_version(warehouse):
    for version in range(2, 20):
        warehouse.commit()
        assert reopen_warehouse(warehouse).version == version


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
    assert outer_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert (outer_file.exists(), scoped_file.exists()) == (True, False)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
