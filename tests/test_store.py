from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from steplens.sources import store as store_module
from steplens.sources.store import Store, Table
from steplens.sources.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.samples import make_df
from tests.support import assert_rows

LOG_TABLE = Table("log", "name string, value bigint")
KEYED_TABLE = Table("keyed", "name string, value bigint", key=("name",))
DAILY_TABLE = Table("daily", "day date, value bigint", date_column="day")


def test_commit_publishes_changes_atomically(spark, tmp_path):
    with Store(spark, tmp_path) as store:
        store.append(
            LOG_TABLE,
            make_df(spark, "extra int, value int, name string", [(0, 1, "a")]),
        )
        store.upsert(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [("a", 2)]))
        store.notes["batch"] = 4
        assert_rows(store.read(LOG_TABLE), [("a", 1)])
        assert not Store(spark, tmp_path).has(LOG_TABLE)
    reopened = Store(spark, tmp_path)
    assert_rows(
        reopened.read(LOG_TABLE).union(reopened.read(KEYED_TABLE)), [("a", 1), ("a", 2)]
    )
    assert reopened.notes == {"batch": 4}


def test_failed_job_leaves_tables_unchanged(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), Store(spark, tmp_path) as store:
        store.append(LOG_TABLE, make_df(spark, LOG_TABLE.schema, [("lost", 1)]))
        raise KeyboardInterrupt
    with Store(spark, tmp_path) as store:
        store.append(LOG_TABLE, make_df(spark, LOG_TABLE.schema, [("kept", 2)]))
    assert_rows(Store(spark, tmp_path).read(LOG_TABLE), [("kept", 2)])
    (orphaned_dir,) = store.unused_folders()
    assert_rows(spark.read.parquet(orphaned_dir), [("lost", 1)])


def test_upserts_survive_compaction_and_match_null_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    for i in range(6):
        updates = {None: i, f"k{i % 4}": i}
        expected |= updates
        with Store(spark, tmp_path) as store:
            store.upsert(
                KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, updates.items())
            )
        result_df = Store(spark, tmp_path).read(KEYED_TABLE)
        assert_rows(result_df, expected.items())
        assert len({Path(file).parent for file in result_df.inputFiles()}) <= 3


def test_small_commits_are_compacted_without_rewriting_large_base(spark, tmp_path):
    store = Store(spark, tmp_path)
    base_files = store.append(
        LOG_TABLE, spark.range(100_000).selectExpr("uuid() AS name", "0L AS value")
    ).inputFiles()
    for i in range(100):
        store.append(LOG_TABLE, make_df(spark, LOG_TABLE.schema, [("small", i)]))
        store.commit()
    result_df = Store(spark, tmp_path).read(LOG_TABLE)
    assert tuple(result_df.selectExpr("count(*)", "sum(value)").first()) == (
        100_100,
        sum(range(100)),
    )
    assert (
        len({Path(file).parent for file in result_df.inputFiles()})
        <= store_module.MAX_FOLDERS
    )
    assert set(base_files) <= set(result_df.inputFiles())


def test_merge_expressions_aggregate_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    totals_table = Table(
        "totals", KEYED_TABLE.schema, key=("name",), merge=("sum(value) AS value",)
    )
    for i in range(6):
        with Store(spark, tmp_path) as store:
            store.upsert(
                totals_table,
                make_df(spark, totals_table.schema, [(None, 1), (f"k{i % 2}", i)]),
            )
    reopened = Store(spark, tmp_path)
    assert_rows(
        reopened.read(reopened.tables["totals"]), [(None, 6), ("k0", 6), ("k1", 9)]
    )


def test_compacting_deltas_over_large_base_preserves_upsert_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = Store(spark, tmp_path)
    store.upsert(
        KEYED_TABLE,
        spark.range(50_000).selectExpr("string(id) AS name", "-1L AS value"),
    )
    for i in range(5):
        store.upsert(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [("7", i)]))
        assert_rows(store.read(KEYED_TABLE).filter("name = '7'"), [("7", i)])


def test_replace_dates_preserves_files_in_other_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    store = Store(spark, tmp_path / "store [1]")
    old_files = store.replace(
        DAILY_TABLE,
        make_df(spark, DAILY_TABLE.schema, [(day1, 1), (day2, 2), (day3, 3)]),
    ).inputFiles()
    store.replace_dates(
        DAILY_TABLE, make_df(spark, DAILY_TABLE.schema, [(day2, 20)]), [day2, day3]
    )
    assert_rows(store.read(DAILY_TABLE), [(day1, 1), (day2, 20)])
    assert {
        Path(file).parent.name
        for file in store.read(DAILY_TABLE).inputFiles()
        if file in old_files
    } == {"day=2025-03-01"}


def test_finds_latest_commit_for_any_history_length(spark, tmp_path):
    for i in range(19):
        with Store(spark, tmp_path) as store:
            assert (store.commits, store.notes.get("last", -1)) == (i, i - 1)
            store.notes["last"] = i
    Store(spark, tmp_path).commit()
    assert Store(spark, tmp_path).commits == 19


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.notes["writer"], second_writer.notes["writer"] = 1, 2
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Store(spark, tmp_path).notes == {"writer": 1}


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )
    assert checkpoint(spark.range(5)).count() == 5
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize(spark.range(5)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 5


def test_cluster_requires_shared_checkpoint_dir():
    def make_session(master, checkpoint_dir=None):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(
                master=master, getCheckpointDir=lambda: checkpoint_dir
            ),
        )

    assert shared_folder(make_session("local[2]")).startswith("file:")
    assert shared_folder(make_session("local[2]", "hdfs://shared")) == "hdfs://shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_session("yarn"))
