from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.comparison import csv_records, rows
from tests.stops import INJECTED_FAILURE_MESSAGE, inject_commit_failures
from tillbook.schemas import LONG, TEXT, build_struct
from tillbook.storage.export import export_csv
from tillbook.storage.folder import Folder
from tillbook.storage.table import StoredTable

SCHEMA = build_struct(id=LONG, note=TEXT)


@pytest.fixture
def table(spark, target):
    return StoredTable(spark, target, SCHEMA)


@pytest.fixture
def notes(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def read_raw_parquet(table):
    return rows(table.spark.read.parquet(table.path), "id", "note")


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table):
    assert (table.exists, table.version, rows(table.read())) == (False, 0, [])
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table.path).read()


def test_append_preserves_existing_files_and_reads_as_plain_parquet(
    spark, table, notes
):
    table.append(notes((1, "a")))
    initial_files = set(table.read().inputFiles())
    table.append(notes((1, "a"), (2, "b")))

    assert initial_files < set(table.read().inputFiles())
    assert rows(table.read()) == [(1, "a"), (1, "a"), (2, "b")]
    assert rows(spark.read.parquet(table.path), "id", "note") == rows(table.read())
    assert rows(table.appended_since(1)) == [(1, "a"), (2, "b")]


def test_replace_accepts_rows_read_from_same_table(table, notes):
    table.append(notes((1, "a"), (2, "b")))

    table.replace(table.read().filter("id = 2"))

    assert rows(table.read()) == read_raw_parquet(table) == [(2, "b")]
    (obsolete_path,) = table.obsolete_paths()
    assert rows(table.spark.read.parquet(obsolete_path), "id", "note") == [
        (1, "a"),
        (2, "b"),
    ]
    assert table.appended_since(1) is None


def test_upsert_rewrites_only_affected_files(table, notes):
    table.append(notes((1, "kept"), (2, None)))
    unaffected_files = set(table.read().inputFiles())
    table.append(notes((3, "old"), (3, "old"), (4, None)))
    table.append(notes((5, "stale"), (6, "kept")))

    table.upsert(
        notes((3, "new")), notes((3, ""), (9, "")).select("id"), col("note") == "stale"
    )

    assert rows(table.read()) == [
        (1, "kept"),
        (2, None),
        (3, "new"),
        (4, None),
        (6, "kept"),
    ]
    assert unaffected_files < set(table.read().inputFiles())
    (obsolete_path,) = table.obsolete_paths()
    obsolete_versions = sorted(
        path.parent.name for path in Path(obsolete_path).rglob("*.parquet")
    )
    assert obsolete_versions == ["version=00000002", "version=00000003"]


def test_upsert_failing_after_commit_is_readable_and_cleaned_up_on_next_write(
    table, notes
):
    table.append(notes((1, "old"), (2, "kept")))
    original_move = Folder.move

    def fail_on_cleanup_move(folder, name, path):
        if "replaced-by" in path:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_move(folder, name, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "move", fail_on_cleanup_move)
        table.upsert(notes((1, "new")), notes((1, "")).select("id"))

    assert rows(table.read()) == [(1, "new"), (2, "kept")]
    table.append(notes())
    assert read_raw_parquet(table) == [(1, "new"), (2, "kept")]


def test_recovers_from_crash_during_directory_swap(table, notes):
    table.append(notes((1, "a")))
    Path(f"{table.path}.aside/_staging-lost/version=00000002").mkdir(parents=True)
    Path(table.path).rename(f"{table.path}.aside/replaced-by-00000002")

    assert rows(table.read()) == read_raw_parquet(table) == [(1, "a")]


def test_empty_write_is_noop_once_table_exists(table, notes):
    table.append(notes())
    assert (table.version, read_raw_parquet(table)) == (1, [])

    table.append(notes())
    table.upsert(notes(), notes((7, "")).select("id"))

    assert (table.version, table.obsolete_paths()) == (1, [])


def test_skips_write_with_already_committed_progress(table, notes):
    table.append(notes((1, "first")), progress=0)
    table.append(notes((1, "replayed")), progress=0)
    table.append(notes((2, "unnumbered")))
    table.replace(notes((3, "replayed")), progress=0)
    table.append(notes((4, "next")), progress=1)

    assert rows(table.read()) == [(1, "first"), (2, "unnumbered"), (4, "next")]


def test_failed_writes_are_not_visible_to_readers(spark, table, notes):
    table.append(notes((1, "a")))
    failing_df = spark.range(4, numPartitions=4).withColumn(
        "note",
        when(col("id") == 3, raise_error(INJECTED_FAILURE_MESSAGE)).otherwise("b"),
    )

    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(failing_df)
    with inject_commit_failures(lambda path, version: True), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        table.append(notes((2, "b")))
    with inject_commit_failures(lambda path, version: True), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        table.replace(notes((2, "b")))

    assert (
        rows(table.read())
        == rows(spark.read.parquet(table.path), "id", "note")
        == [(1, "a")]
    )
    assert table.obsolete_paths() == []


def test_write_fails_on_concurrent_commit(table, notes):
    concurrent_writes = [notes((1, "rival"))]

    def commit_concurrent_write(path, version):
        if concurrent_writes:
            table.append(concurrent_writes.pop())
        return False

    with inject_commit_failures(commit_concurrent_write), pytest.raises(
        FileExistsError
    ):
        table.append(notes((2, "late")))

    assert rows(table.read()) == [(1, "rival")]


def test_export_is_incremental_after_append_and_full_after_rewrite(
    table, notes, tmp_path
):
    path = tmp_path / "export"
    for note in [(1, "a"), (2, "b")]:
        table.append(notes(note))
        export_csv(table, str(path), SCHEMA)
    export_csv(table, str(path), SCHEMA)
    assert csv_records(path) == ["id|note", "1|a", "2|b"]

    table.upsert(notes((1, "c")), notes((1, "")).select("id"))
    assert rows(export_csv(table, str(path), SCHEMA).read()) == [(1, "c"), (2, "b")]
    assert csv_records(path) == ["id|note", "1|c", "2|b"]
