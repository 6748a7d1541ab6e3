from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from motormart.session import settings
from motormart.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_folder,
)
from motormart.storage.store import MissingTableError, WriteSpec, Store
from tests.comparing import assert_rows, configured


def test_draft_writes_are_isolated_until_published(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    snapshot_df = store.read("a")
    draft = store.draft()
    draft.write("a", spark.range(5))
    assert (draft.read("a").count(), Store(spark, store.root).read("a").count()) == (
        5,
        1,
    )

    draft.publish()
    reopened_store = Store(spark, store.root)
    assert (
        reopened_store.read("a").count(),
        reopened_store.read("b").count(),
        snapshot_df.count(),
    ) == (5, 1, 1)


def test_publish_is_atomic_when_one_write_fails(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(
            {
                "a": spark.range(5),
                "b": spark.range(1).selectExpr(
                    "INT(raise_error('made-up failure')) AS id"
                ),
            }
        )
    assert store.read("a").count() == 1
    with pytest.raises(MissingTableError):
        store.read("b")


def test_second_concurrent_writer_fails_to_publish(spark, store):
    first_draft = store.draft()
    second_draft = Store(spark, store.root).draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_current_returns_latest_release(spark, store):
    for version in range(1, 12):
        store.draft().publish(made=version)
        assert Store(spark, store.root).current().notes == {"made": version}


def test_append_preserves_rows_compacts_folders_and_skips_empty_input(spark, store):
    for start in range(0, 16, 2):
        draft = store.draft()
        draft.append("log", spark.range(start, start + 2))
        draft.publish()
    assert_rows(store.read("log"), spark.range(16))
    assert len(store.current().tables["log"].folders) == 4

    draft = store.draft()
    folders_before = store.files.names(f"{store.root}/log")
    draft.append("log", spark.range(0))
    assert (
        draft.tables == store.current().tables
        and store.files.names(f"{store.root}/log") == folders_before
    )


def test_write_parts_overwrites_only_specified_partitions(spark, store):
    draft = store.draft()
    draft.write_parts("t", spark.range(6), F.expr("id % 3"), None)
    untouched_files = draft.read("t", [0, 2]).inputFiles()
    draft.write_parts("t", spark.range(10, 11), F.expr("id % 3"), [1])
    assert_rows(draft.read("t"), [(0,), (2,), (3,), (5,), (10,)])
    assert sorted(draft.read("t", [0, 2]).inputFiles()) == sorted(untouched_files)


def test_temporary_settings_respect_session_config_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.cbo.enabled"
    preset_key = "spark.sql.shuffle.partitions"
    with settings(spark, {unset_key: "true", preset_key: "3"}):
        with settings(spark, {unset_key: "true"}):
            pass
        assert (spark.conf.get(unset_key), spark.conf.get(preset_key)) == ("true", "8")
    assert spark.conf.get(unset_key, None) is None


def test_empty_csv_table_is_written_with_header(spark, store, tmp_path):
    store.publish(
        {
            "none": WriteSpec(
                spark.range(3).where("id < 0").selectExpr("id", "'x' AS name"), "csv"
            )
        }
    )
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == ["id,name\n"]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_folder(fake_cluster_session)
