"""Warehouse tables: atomic replacement, upserts, compaction and catalog registration."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from quarterhouse.sources import warehouse as layers
from quarterhouse.sources.scratch import scratch_table, get_shared_folder
from quarterhouse.sources.warehouse import Warehouse
from tests.helpers import to_multiset, make_df, get_physical_plan, collect_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    empty_df = warehouse.read("absent", empty_as=KEY_VALUE_SCHEMA)
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    with pytest.raises(LookupError, match="absent"):
        warehouse.read("absent")


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
            F.raise_error("disk full")
        )
        warehouse.replace("numbers", spark.range(8).select(failing_col.alias("id")))

    assert sorted(collect_rows(warehouse.read("numbers"))) == [(0,), (1,)]
    assert spark.table(warehouse.catalog_name("numbers")).count() == 2
    assert warehouse.replace("numbers", spark.range(3)).count() == 3


def test_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", snapshot_df.selectExpr("string(id + 10) AS text"))
    assert sorted(collect_rows(snapshot_df)) == [(0,), (1,)]
    assert [Path(folder).name for folder in warehouse.unused_folders()] == ["_layer=1"]


def test_upsert_replaces_and_deletes_rows_by_key_and_adds_columns(spark, warehouse):
    warehouse.replace(
        "pairs",
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("c", 4)]),
    )
    changes_df = make_df(
        spark, f"{KEY_VALUE_SCHEMA}, note string", [("a", 5, "x"), ("d", 6, None)]
    )
    deleted_keys_df = make_df(spark, "key string", [("a",), ("b",)])

    result_df = warehouse.upsert("pairs", changes_df, ["key"], deleted_keys_df)

    expected = to_multiset([("a", 5, "x"), ("c", 4, None), ("d", 6, None)])
    assert to_multiset(result_df) == expected
    assert to_multiset(spark.table(warehouse.catalog_name("pairs"))) == expected
    with pytest.raises(ValueError, match="keyed by"):
        warehouse.upsert("pairs", changes_df, ["value"])


@pytest.mark.parametrize(
    "changed_share", [0, 1000], ids=["into the base", "with each other"]
)
def test_compaction_preserves_rows(spark, warehouse, monkeypatch, changed_share):
    monkeypatch.setattr(layers, "_MAX_CHANGE_LAYERS", 2)
    monkeypatch.setattr(layers, "_MAX_CHANGED_SHARE", changed_share)
    rng = random.Random(3)
    expected = dict.fromkeys("abcdefgh", 0)
    warehouse.replace(
        "pairs", make_df(spark, KEY_VALUE_SCHEMA, expected.items()).coalesce(1)
    )
    for step in range(1, 5):
        upserted_key, deleted_key = rng.sample("abcdefghij", 2)
        expected[upserted_key] = step
        expected.pop(deleted_key, None)
        deleted_keys_df = make_df(spark, "key string", [(deleted_key,)])
        result_df = warehouse.upsert(
            "pairs",
            make_df(spark, KEY_VALUE_SCHEMA, [(upserted_key, step)]),
            ["key"],
            deleted_keys_df,
        )
        assert to_multiset(result_df) == to_multiset(expected.items())
    assert to_multiset(spark.table(warehouse.catalog_name("pairs"))) == to_multiset(
        expected.items()
    )
    assert len({Path(file).parent for file in result_df.inputFiles()}) <= 3


def test_changed_keys_are_broadcast_only_within_threshold(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "_MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(layers, "_MAX_BROADCAST_ROWS", 3)
    warehouse = Warehouse(cluster_like, str(tmp_path), tmp_path.name)
    warehouse.replace("numbers", cluster_like.range(10))
    assert "Broadcast" in get_physical_plan(
        warehouse.upsert("numbers", cluster_like.range(3), ["id"])
    )
    over_threshold_df = warehouse.upsert("numbers", cluster_like.range(3), ["id"])
    assert "Broadcast" not in get_physical_plan(over_threshold_df)
    assert over_threshold_df.count() == 10


def test_batch_ids_are_committed_with_rows(spark, warehouse):
    assert not warehouse.has_batch("log", 0)
    warehouse.append("log", spark.range(2), batch_id=0)
    warehouse.append("log", spark.range(2), batch_id=1)
    assert [warehouse.has_batch("log", batch_id) for batch_id in range(3)] == [
        True,
        True,
        False,
    ]
    assert warehouse.read("log").count() == 4


def test_new_session_registers_existing_tables_in_catalog(spark, tmp_path):
    root = str(tmp_path / "it's 100% here")
    Warehouse(spark, root, "first_catalog").replace("numbers", spark.range(3))
    Warehouse(spark.newSession(), root, "second_catalog").publish()
    assert spark.table("second_catalog.numbers").count() == 3


def test_two_warehouses_cannot_share_a_database(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database)


def test_scratch_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch_table(spark.range(3)) as scratch_df:
        file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
