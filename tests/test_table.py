"""Tests for table reads after committed, failed, replayed and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from shutil import copytree, ignore_patterns
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cartwake.sources import files
from cartwake.sources.files import Folder, WriteFolder, CommitLog
from cartwake.sources.release import Release
from cartwake.sources.table import (
    TOMBSTONE_COLUMN,
    TableLayout,
    SourceOffset,
    Table,
    select_writes_to_compact,
)
from tests.building import make_df
from tests.comparing import to_multiset


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, "id bigint, name string")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name="table", **layout: Table(
        spark, str(tmp_path / name), TableLayout(**layout)
    )


def refuse(_) -> None:
    raise ArithmeticError("the check failed")


def test_reading_missing_table_raises(table):
    assert not table().exists()
    with pytest.raises(FileNotFoundError):
        table().read()


@pytest.mark.parametrize("layout", [{}, {"key": ["id"]}, {"partition_by": ["name"]}])
def test_create_makes_empty_table_with_schema_and_is_idempotent(table, rows, layout):
    table(**layout).create(rows().schema)
    assert table().read().schema == rows().schema
    assert table().read().isEmpty()
    table().append(rows((1, "a")))
    table().create(rows().schema)
    assert to_multiset(table().read()) == to_multiset([(1, "a")])


def test_empty_append_creates_table_but_adds_no_folder_to_existing_table(table, rows):
    assert [table().append(rows()) for _ in range(2)] == [0, 0]
    assert table().read().isEmpty()
    assert len(list(Path(table().path).glob("write=*"))) == 1


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    table().append(rows((1, "a")))
    snapshot_df = table().read()
    assert table().replace(rows((2, "b"), (2, "b"))) == 2
    assert to_multiset(table().read()) == to_multiset([(2, "b"), (2, "b")])
    assert to_multiset(snapshot_df) == to_multiset([(1, "a")])
    assert len(table().folders()) == 1


def test_failed_writes_leave_table_unchanged(spark, table, rows):
    table().replace(rows((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table().append(
            rows((2, "b")).withColumn("name", F.raise_error("disk full").cast("string"))
        )
    with pytest.raises(ArithmeticError):
        table().replace(rows((3, "c")), before_publishing=refuse)
    table().append(rows((4, "d")))
    assert to_multiset(table().read()) == to_multiset([(1, "a"), (4, "d")])
    assert [write.last for write in CommitLog(spark, table().path).unfinished()] == [
        2,
        3,
    ]


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    assert (
        table().append(
            spark.range(0, 50_000, numPartitions=2).mapInArrow(
                fail_first_attempt, "id bigint"
            )
        )
        == 50_000
    )
    assert to_multiset(table().read()) == to_multiset(zip(range(50_000)))


def test_replayed_batches_are_skipped_per_stream(table, rows):
    offsets = [
        SourceOffset("first", 0),
        SourceOffset("first", 1),
        SourceOffset("first", 1),
        SourceOffset("second", 0),
        SourceOffset("first", 0),
    ]
    assert [
        table().append(rows((row_id, None)), offset)
        for row_id, offset in enumerate(offsets)
    ] == [1, 1, 0, 1, 0]
    assert to_multiset(table().read().select("id")) == to_multiset([(0,), (1,), (3,)])


def test_upsert_inserts_updates_and_deletes_survive_compaction(table, rows):
    keyed_table = table(key=["id"])
    keyed_table.replace(rows((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    keyed_table.upsert(rows((1, None), (None, "e"), (4, "f")))
    keyed_table.upsert(
        rows((2, None), (5, "g")).withColumn(TOMBSTONE_COLUMN, F.col("id") == 2)
    )
    expected = to_multiset([(1, None), (3, "c"), (None, "e"), (4, "f"), (5, "g")])
    assert to_multiset(table().read()) == expected
    keyed_table.compact(writes=2)
    assert len(keyed_table.folders()) == 2
    assert to_multiset(table().read()) == expected


def test_upsert_requires_key(table, rows):
    with pytest.raises(ValueError, match="no key"):
        table().upsert(rows((1, "a")))


def test_compaction_is_deferred_while_write_is_in_progress(table, rows):
    def append_and_compact(_) -> None:
        table().append(rows((3, "c")), SourceOffset("stream", 1))
        table().compact(writes=2)

    table(partition_by=["name"]).append(rows((1, "a")), SourceOffset("stream", 0))
    table().append(rows((2, "b")), before_publishing=append_and_compact)
    assert len(table().folders()) == 3
    table().compact(writes=3)
    assert len(table().folders()) == 1
    assert to_multiset(table().read()) == to_multiset([(1, "a"), (2, "b"), (3, "c")])
    assert table().position("stream") == 1


def test_compacted_folders_are_recompacted_even_across_empty_and_failed_writes(
    table, rows
):
    for row_id in range(4):
        table().append(rows((row_id, "a")))
        table().compact(writes=2)
    assert len(table().folders()) == 1
    for row_id in range(4, 6):
        table().append(rows())
        with pytest.raises(ArithmeticError):
            table().append(rows((-1, "refused")), before_publishing=refuse)
        table().append(rows((row_id, "a")))
        table().compact(writes=2)
    assert len(table().folders()) <= 2
    assert to_multiset(table().read()) == to_multiset(
        (row_id, "a") for row_id in range(6)
    )


@pytest.mark.parametrize("step", [1, 3])
def test_compaction_bounds_folder_count_over_a_week_of_batches(step):
    active_folders, max_folder_count = [], 0
    for write_number in range(1, 20_000, step):
        active_folders.append(WriteFolder(write_number, write_number, ""))
        while to_compact := select_writes_to_compact(active_folders, 8):
            active_folders[-len(to_compact) :] = [
                WriteFolder(to_compact[0].first, to_compact[-1].last, "")
            ]
        max_folder_count = max(max_folder_count, len(active_folders))
    assert max_folder_count <= 35


def test_append_to_long_history_avoids_listing_and_limits_existence_checks(
    spark, table, rows
):
    table().append(rows((1, "a")))
    commit_log = CommitLog(spark, table().path)
    for _ in range(100):
        commit_log.abandon(commit_log.draft_next())
    for suffix in range(3000):
        Path(table().path, f"write=000000000-000000000-{suffix:x}").mkdir()
    with (
        mock.patch.object(Folder, "names") as mock_names,
        mock.patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as mock_has,
    ):
        table().append(rows((2, "b")))
    assert (mock_names.call_count, mock_has.call_count < 25) == (0, True)
    assert to_multiset(table().read()) == to_multiset([(1, "a"), (2, "b")])


def test_concurrent_writers_all_commit_with_unique_write_numbers(spark, tmp_path):
    def commit_write(_) -> None:
        commit_log = CommitLog(spark, str(tmp_path))
        commit_log.publish(commit_log.draft_next(), {})

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit_write, range(24)))
    assert [write.last for write in CommitLog(spark, str(tmp_path)).current()] == list(
        range(1, 25)
    )


def test_expired_write_does_not_block_later_writes_and_cannot_be_published(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(files, "GIVEN_UP_AFTER", 1)
    table().append(rows((1, "a")))
    commit_log = CommitLog(spark, table().path)
    stalled_write = commit_log.draft_next()
    for row_id in (2, 3):
        table().append(rows((row_id, "a")))
    assert commit_log.settled() == commit_log.current()
    with pytest.raises(TimeoutError):
        commit_log.publish(stalled_write, {})


def test_table_without_commit_log_falls_back_to_marker_files(table, rows):
    table("old").append(rows((1, "replaced")))
    table("old").replace(rows((2, "b")))
    copytree(table("old").path, table().path, ignore=ignore_patterns("_log"))
    table().append(rows((3, "c")))
    assert to_multiset(table().read()) == to_multiset([(2, "b"), (3, "c")])


@pytest.mark.parametrize("arrivals", [0, 1, 2])
def test_concurrent_incremental_loads_write_each_row_exactly_once(
    table, rows, arrivals
):
    source = table("source")
    source.append(rows((0, "a")))

    def run_competing_loads(new_rows_df):
        table("copy").follow(source, "source", lambda df: df)
        for row_id in range(1, arrivals + 1):
            source.append(rows((row_id, "a")))
            table("copy").follow(source, "source", lambda df: df)
        return new_rows_df

    table("copy").follow(source, "source", run_competing_loads)
    assert table("copy").follow(source, "source", lambda df: df) == 0
    assert to_multiset(table("copy").read()) == to_multiset(
        (row_id, "a") for row_id in range(arrivals + 1)
    )


def test_incremental_load_loses_no_rows_when_source_is_purged_concurrently(
    table, rows, monkeypatch
):
    source = table("source")
    source.append(rows((1, "a")))

    def read_after_concurrent_purge(position: int):
        monkeypatch.undo()
        table("copy").follow(source, "source", lambda df: df)
        source.retire(table("copy").position("source"))
        source.append(rows((2, "b")))
        return source.read_since(position)

    monkeypatch.setattr(source, "read_since", read_after_concurrent_purge)
    table("copy").follow(source, "source", lambda df: df)
    assert to_multiset(table("copy").read()) == to_multiset([(1, "a"), (2, "b")])


def test_retire_deletes_only_folders_written_by_same_instance(table, rows):
    writer = table()
    table().append(rows((1, "another run's")), SourceOffset("stream", 0))
    writer.append(rows((2, "mine")), SourceOffset("stream", 1))
    other_folder, own_folder = map(Path, writer.folders())
    writer.retire(2)
    assert other_folder.exists() and not own_folder.exists()
    assert writer.append(rows((2, "replayed")), SourceOffset("stream", 1)) == 0
    writer.append(rows((3, "later")), SourceOffset("stream", 2))
    writer.retire(2)
    assert to_multiset(writer.read()) == to_multiset([(3, "later")])


def test_folder_does_not_remove_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    Folder(spark, str(tmp_path)).remove_if_own("precious")
    assert (tmp_path / "precious").exists()


def test_release_publishes_all_tables_atomically(spark, tmp_path, rows):
    release = Release(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        release.read()
    release.publish({"left": rows((1, "a")), "right": rows()}, check=lambda _: None)
    with pytest.raises(ArithmeticError):
        release.publish({"left": rows((2, "b")), "right": rows((2, "b"))}, refuse)
    assert {name: to_multiset(df) for name, df in release.read().items()} == {
        "left": to_multiset([(1, "a")]),
        "right": to_multiset([]),
    }
