"""Test that warehouse table writes are atomic."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.sources.files import Folder
from ledgerlake.sources.scratch import Scratch, get_scratch_root
from ledgerlake.sources.views import publish_live_view, publish_view
from ledgerlake.sources.warehouse import Table, read_table, write_table
from tests.support import make_df, sort_rows, collect_rows, stopping_at


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "a [table] 100%")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value int", list(rows))


def test_tables_are_resolved_by_layer_and_name(spark, tmp_path, pairs):
    write_table(pairs(("a", 1)), tmp_path, "gold", "pairs")
    write_table(pairs(("b", 2)), tmp_path, "gold", "pairs")
    publish_view(read_table(spark, tmp_path, "gold", "pairs"), "pairs")
    assert collect_rows(spark.sql("SELECT * FROM pairs")) == [("b", 2)]
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path, "silver", "pairs")


def test_table_can_be_overwritten_from_its_own_snapshot(table, pairs):
    table.replace(pairs(("a", 1)), datetime(2026, 9, 18))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert table.stamp == datetime(2026, 9, 18)


def test_failed_write_is_not_visible_to_readers(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "CAST(1 / (7 - id) AS int) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    with stopping_at(table, after_commit=False):
        table.append(pairs(("a", 2), ("b", 2)), replacing=["key"])
    assert collect_rows(table.read()) == [("a", 1)]


def test_append_is_idempotent_per_batch_id(table, pairs):
    for batch_id in (0, 0, 1, 1):
        table.append(pairs(("a", batch_id)), batch_id=batch_id)
    assert collect_rows(table.read()) == [("a", 0), ("a", 1)]


def test_finds_latest_of_many_commits(table, pairs):
    for day in range(1, 20):
        table.touch(pairs().schema, datetime(2026, 9, day))
        assert table.stamp == datetime(2026, 9, day)


def test_live_view_reflects_writes_from_any_session_until_replaced(spark, table, pairs):
    reader_session = spark.newSession()
    table.replace(pairs(("a", 1)))
    publish_live_view(
        reader_session,
        "pairs",
        [table.folder.path],
        Table(reader_session, table.folder.path).read,
    )
    table.append(pairs(("a", 2)), replacing=["key"])
    assert collect_rows(reader_session.table("pairs")) == [("a", 2)]

    publish_view(reader_session.range(1), "pairs")
    table.replace(pairs(("a", 3)))
    assert collect_rows(reader_session.table("pairs")) == [(0,)]


def test_append_rejects_schema_mismatch(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(ValueError, match="is not the schema"):
        table.append(pairs(("a", 1)).withColumn("value", F.lit("text")))


def test_upserts_keep_latest_values_and_compaction_preserves_rows(table, pairs):
    table.replace(pairs(*[(f"k{i}", i) for i in range(8)], (None, 8)).repartition(4))
    for updates in [("new", 99)], [("k3", None)], [(None, 0), ("k5", 50), ("new", 90)]:
        table.append(pairs(*updates), replacing=["key"])
    expected = {f"k{i}": i for i in range(8)} | {
        "k3": None,
        "k5": 50,
        None: 0,
        "new": 90,
    }
    assert collect_rows(table.read()) == sort_rows(expected.items())
    assert table.unused_folders() == []

    table.compact()
    assert collect_rows(table.read()) == sort_rows(expected.items())
    assert len(table.unused_folders()) == 4


def test_sparse_upsert_writes_only_updated_rows(spark, table):
    table.replace(spark.range(0, 16_000, 1, 16).selectExpr("id AS key", "0 AS value"))
    original_files = set(table.read().inputFiles())
    table.append(
        spark.range(0, 16_000, 100).selectExpr("id AS key", "1 AS value"),
        replacing=["key"],
    )
    parquet_files = Path(table.folder.path.removeprefix("file:")).rglob("*.parquet")
    assert original_files < set(table.read().inputFiles())
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) == 16_160
    assert collect_rows(table.read().groupBy("value").count()) == [
        (0, 15_840),
        (1, 160),
    ]


def test_large_upserts_are_not_broadcast_regardless_of_compressed_size(
    spark, table, capsys
):
    def upsert_and_check_broadcast(start: int, stop: int) -> bool:
        table.append(
            spark.range(start, stop).selectExpr("id AS key", "1 AS value"),
            replacing=["key"],
        )
        table.read().explain()
        return "Broadcast" in capsys.readouterr().out

    table.replace(spark.range(400_000).selectExpr("id AS key", "0 AS value"))
    assert upsert_and_check_broadcast(0, 150_000)
    assert not upsert_and_check_broadcast(100_000, 250_000)
    assert collect_rows(table.read().groupBy("value").count()) == [
        (0, 150_000),
        (1, 250_000),
    ]
    table.compact()
    assert upsert_and_check_broadcast(0, 10)


def test_superseded_folders_are_listed_but_not_deleted(table, pairs):
    table.replace(pairs(("a", 1)))
    table.replace(pairs(("a", 2)))
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder.removeprefix("file:")).is_dir()
    assert not any(
        Path(unused_folder).name in file for file in table.read().inputFiles()
    )


def test_concurrent_write_conflict_fails_second_commit(
    spark, table, pairs, monkeypatch
):
    table.replace(pairs(("a", 1)))
    commit = table.folder.create_text

    def commit_after_concurrent_write(name: str, text: str) -> None:
        Table(spark, table.folder.path).append(pairs(("other writer", 1)))
        commit(name, text)

    monkeypatch.setattr(table.folder, "create_text", commit_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.append(pairs(("a", 2)), replacing=["key"])
    assert collect_rows(table.read()) == [("a", 1), ("other writer", 1)]


def test_scratch_uses_shared_root_and_deletes_only_its_own_folder(spark, pairs):
    scratch_root = Folder(spark, get_scratch_root(spark))
    other_df = Scratch(spark, "test").keep(pairs(("a", 1)))
    existing_folders = set(scratch_root.names())
    with Scratch(spark, "test") as scratch:
        df = scratch.keep(pairs(("b", 2)))
        (scratch_folder,) = [
            name
            for name in set(scratch_root.names()) - existing_folders
            if name in df.inputFiles()[0]
        ]
    assert not scratch_root.exists(scratch_folder)
    assert collect_rows(other_df) == [("a", 1)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
