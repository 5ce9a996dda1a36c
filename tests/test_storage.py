"""Tests for table storage and checkpoint directories."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from tenura.operators.relations import local_table
from tenura.storage.files import FileSystem
from tenura.storage.parts import obsolete_folders
from tenura.storage.scratch import materialize, shared_folder
from tenura.storage.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    UpsertTable,
)
from tests.compare import input_folders, values
from tests.faults import stopped_at

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def pairs(spark):
    return lambda *rows: local_table(spark, rows, "key string, value int")


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        SnapshotTable(spark, str(tmp_path)).read()


def test_replaced_snapshot_remains_available_to_existing_readers(
    spark, tmp_path, pairs
):
    table = SnapshotTable(spark, f"{tmp_path}/t")
    first_snapshot_df = table.replace(pairs(("a", 1)))
    with stopped_at("t"):
        table.replace(pairs(("lost", 0)))
    assert values(table.read()) == [("a", 1)]
    table.replace(pairs(("b", 2)))
    assert values(SnapshotTable(spark, f"{tmp_path}/t").read()) == [("b", 2)]
    assert values(first_snapshot_df) == [("a", 1)]


def test_append_is_idempotent_per_batch(spark, tmp_path, pairs):
    table = AppendTable(spark, f"{tmp_path}/with space")
    for batch_id in (0, 1, 1, 10):
        assert values(table.append(pairs(("a", batch_id)), batch_id)) == [
            ("a", batch_id)
        ]
    assert values(table.read()) == [("a", 0), ("a", 1), ("a", 10)]
    assert values(table.read(before=10)) == [("a", 0), ("a", 1)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "month")
    schema = "month date, value int"
    table.replace_partitions(local_table(spark, [], schema))
    assert values(table.read()) == []
    table.replace_partitions(
        local_table(spark, [(JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 3)], schema)
    )
    table.replace_partitions(local_table(spark, [(FEBRUARY, 4)], schema))
    assert values(table.read()) == [(JANUARY, 1), (FEBRUARY, 4)]
    assert values(table.read_as_written({FEBRUARY: 1, JANUARY: 2})) == [
        (FEBRUARY, 2),
        (FEBRUARY, 3),
    ]


@pytest.mark.parametrize("max_parts", [2, 3, 16])
def test_upsert_results_are_independent_of_compaction_frequency(
    spark, tmp_path, pairs, max_parts
):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_parts)
    table.merge(pairs(("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 1), (None, 1)))
    table.merge(pairs(("b", 3), ("d", 1)), withdrawn=pairs(("c", 0), ("b", 0)))
    table.merge(pairs(("c", 5)), withdrawn=pairs(("d", 0)))
    table.merge(pairs(("ignored", 0)), batch=2)
    assert values(table.read()) == [("a", 1), ("a", 1), ("b", 3), ("c", 5), (None, 1)]
    assert values(table.read(before=2)) == [
        ("a", 1),
        ("a", 1),
        ("b", 3),
        ("d", 1),
        (None, 1),
    ]
    assert values(table.read_batch(1)) == [("b", 3), ("d", 1)]


def test_small_batches_never_rewrite_a_large_table(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_parts=3)
    table.merge(spark.range(100_000).selectExpr("string(id) AS key", "0 AS value"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 6):
        table.merge(pairs(("0", batch_id)), withdrawn=pairs((str(batch_id), 0)))
    assert base_files < set(table.read().inputFiles())
    assert len(input_folders(table.read())) == 3
    assert values(table.read().filter("int(key) < 7")) == [("0", 5), ("6", 0)]
    assert table.read().count() == 99_995


def test_upsert_rejects_out_of_order_batch(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.merge(pairs(("a", 2)), batch=2)
    with pytest.raises(ValueError, match="out of order"):
        table.merge(pairs(("a", 1)), batch=1)


def test_reading_table_with_long_history_avoids_directory_listing(
    spark, tmp_path, pairs
):
    for batch_id in range(20):
        AppendTable(spark, str(tmp_path), max_parts=4).append(pairs(("a", batch_id)))
    with patch.object(FileSystem, "folders_in") as mock_folders_in:
        df = AppendTable(spark, str(tmp_path)).read()
    assert not mock_folders_in.called and len(input_folders(df)) <= 4
    assert values(df) == [("a", batch_id) for batch_id in range(20)]


def test_obsolete_folders_exclude_those_needed_by_readers_and_replays(
    spark, tmp_path, pairs
):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/s")
    upsert_table = UpsertTable(spark, f"{tmp_path}/u", ["key"], 2)
    append_table = AppendTable(spark, f"{tmp_path}/deeper/a")
    for batch_id in range(5):
        for write in (snapshot_table.replace, upsert_table.merge, append_table.append):
            write(pairs(("a", batch_id)))
    reader_dfs = [
        table.read(before)
        for table in (snapshot_table, upsert_table, append_table)
        for before in (None, 4)
    ]
    folders_in_use = {
        path.split("/")[-2] for df in reader_dfs for path in df.inputFiles()
    }
    obsolete = [
        folder.split("/")[-2:] for folder in obsolete_folders(spark, str(tmp_path))
    ]
    assert [table for table, _ in obsolete] == ["s"] * 3 + ["u"] * 4
    assert folders_in_use.isdisjoint(name for _, name in obsolete)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "test")
    assert df.inputFiles() and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))
