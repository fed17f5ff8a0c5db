from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from priceflow import runtime
from priceflow.sinks.append import MAX_FOLDERS, AppendTable
from priceflow.sinks.keyed import KeyedTable, partition_by_hash, partition_by_month
from priceflow.sinks.publish import (
    TableExpectations,
    Publication,
    PublishValidationError,
    read_published,
)
from priceflow.sinks.table_set import ConcurrentWriteError, MissingTableError, TableSet
from tests.comparing import (
    assert_same_rows,
    collect_column,
    get_input_files,
    unreadable,
)

SCHEMA = "key int, value string, seen int"


def inject_write_failure(df):
    """Return a DataFrame that raises an error on key 2 when written."""
    return df.repartition(2).withColumn(
        "value",
        F.when(F.col("key") != 2, F.col("value")).otherwise(F.raise_error("lost")),
    )


def test_append_new_versions_keeps_revisions_and_skips_duplicates(
    spark, frame, tmp_path
):
    initial_df = frame(SCHEMA, [(1, "a", 0)])
    table = AppendTable(
        spark,
        tmp_path,
        ["key", "value"],
        prune_by=["key"],
        partition_by=["key"],
        opening=initial_df,
    )
    batch_df = frame(SCHEMA, [(1, "a", 1), (1, "b", 1), (2, None, 1)])
    assert table.append_new_versions(batch_df).count() == 2
    assert table.append_new_versions(batch_df).count() == 0
    assert table.append_new_versions(batch_df.limit(0)).count() == 0
    assert_same_rows(
        table.read(), frame(SCHEMA, [(1, "a", 0), (1, "b", 1), (2, None, 1)])
    )


def test_append_changes_records_revert_to_earlier_value(spark, frame, tmp_path):
    schema = "key int, value string, seen date"
    rows = [(1, value, date(2026, 1, day)) for day, value in enumerate("aabaa", 1)]
    table = AppendTable(
        spark, tmp_path, ["key", "value"], opening=frame(schema, rows[:1])
    )
    for _ in range(2):
        table.append_changes(frame(schema, rows[1:]), ["value"], ["seen"])
    assert collect_column(table.read().orderBy("seen"), "value") == ["a", "b", "a"]


@pytest.mark.parametrize("loads", [[(1, 3), (2,)], [(3,), (2, 1)]])
def test_reverted_value_is_current_regardless_of_load_order(
    spark, frame, tmp_path, loads
):
    table = AppendTable(spark, tmp_path, ["key", "value"])
    for days in loads:
        rows = [(1, "aba"[day - 1], date(2026, 1, day)) for day in days]
        table.append_changes(
            frame("key int, value string, seen date", rows), ["value"], ["seen"]
        )
    assert collect_column(table.read().orderBy("seen"), "value") == ["a", "b", "a"]


def test_duplicate_batch_does_not_create_load(spark, frame, tmp_path):
    table = AppendTable(spark, tmp_path, ["key"])
    for _ in range(2):
        table.append_new_versions(frame(SCHEMA, [(1, "a", 1)]))
    assert table.last_load() == 1


def test_failed_append_commits_nothing(spark, frame, tmp_path):
    table = AppendTable(spark, tmp_path, ["key"])
    batch_df = frame(SCHEMA, [(1, "a", 1), (2, "b", 1)])
    with pytest.raises(PySparkException):
        table.append_new_versions(inject_write_failure(batch_df))
    with pytest.raises(MissingTableError):
        table.read()
    table.append_new_versions(batch_df)
    assert_same_rows(table.read(), batch_df)


def test_auto_compaction_limits_folder_count_and_preserves_load_ids(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ["id"], prune_by=["id"])
    large_load_files = get_input_files(table.append(spark.range(-5000, 2)))
    for row_id in range(2, 202):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert len({file.parent for file in get_input_files(table.read())}) <= MAX_FOLDERS
    assert large_load_files <= get_input_files(table.read())
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.rglob("*.parquet")
        if file not in large_load_files
    )
    assert rows_written < 5 * 200

    assert (
        table.append_new_versions(spark.range(202)).isEmpty()
        and table.last_load() == 201
    )
    assert sorted(collect_column(table.appended(after=20, through=199), "id")) == list(
        range(21, 200)
    )
    assert sorted(collect_column(table.read(), "id")) == list(range(-5000, 202))


def test_concurrent_appends_lose_no_rows_during_auto_compaction(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ["id"], max_folders=2)
    runtime.run_concurrently(
        spark,
        {n: partial(table.append, spark.range(n, n + 1, 1, 1)) for n in range(12)},
    )
    assert (
        sorted(collect_column(table.read(), "id")) == list(range(12))
        and table.last_load() == 12
    )


def test_compaction_preserves_rows_in_sorted_files_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(
        spark, tmp_path, ["source", "id"], prune_by=["id"], partition_by=["source"]
    )
    df = spark.range(300).selectExpr("if(id % 6 = 0, null, 1) as source", "id")
    for batch_id in range(5):
        table.append(df.filter(f"id % 5 = {batch_id}"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableSet, "commit", lambda *_: 1 / 0)
        table.compact(rows_per_file=100)
    assert_same_rows(table.read(), df)

    table.compact(rows_per_file=100)
    files = get_input_files(table.read())
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in files
        if file.parent.name == "source=1"
    )
    assert (len(files), len(ids_per_file)) == (4, 3) and sum(ids_per_file, []) == [
        n for n in range(300) if n % 6
    ]
    table.compact(rows_per_file=100)
    assert get_input_files(table.read()) == files and len(table.unused_folders()) == 6
    assert_same_rows(table.appended(after=4), df.filter("id % 5 = 4"))
    assert table.append_new_versions(df.union(spark.sql("select 1, 300L"))).count() == 1


def test_upsert_reads_and_rewrites_only_affected_month_partitions(
    spark, frame, tmp_path
):
    schema = "day date, value string, seen int"
    table = KeyedTable(spark, tmp_path, partition_by_month("day"))
    old_rows = [
        (date(2026, month, day), "old", 1) for month in range(1, 13) for day in (1, 28)
    ] + [(None, "old", 1)]
    table.upsert(frame(schema, old_rows), ["day"], ["seen"])
    unaffected_files = {
        file
        for file in get_input_files(table.read())
        if file.parent.name != "part=2026-12-01"
    }
    new_rows = [(date(2026, 12, 28), "new", 2), (date(2027, 1, 1), "new", 2)]
    with unreadable(unaffected_files):
        KeyedTable(spark, tmp_path, partition_by_hash("day", 3)).upsert(
            frame(schema, new_rows), ["day"], ["seen"]
        )
    assert (
        len(unaffected_files) == 12
        and len(get_input_files(table.read()) - unaffected_files) == 2
    )
    assert_same_rows(
        table.read(), frame(schema, old_rows[:-2] + old_rows[-1:] + new_rows)
    )
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=2026-12-01"
    ]


def test_merge_raises_on_concurrent_write(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, partition_by_hash("key", 2))
    batch_df = frame(SCHEMA, [(1, "a", 1)])
    with pytest.raises(ConcurrentWriteError):
        table.merge(
            batch_df,
            lambda df: table.upsert(frame(SCHEMA, [(1, "b", 2)]), ["key"], ["seen"])
            or df,
        )
    assert collect_column(table.read(), "value") == ["b"]


def test_rule_violations_are_counted_during_write(spark, frame, tmp_path):
    publication = Publication(
        spark,
        tmp_path,
        {"rows": TableExpectations(rows=True, rules={"negative": "seen < 0"})},
    )
    df = frame(SCHEMA, [(1, None, -1), (2, None, -2), (3, "c", None)]).repartition(3)
    staged = publication.stage(
        {"rows": df}, {"rows": {"gaps": F.col("value").isNull()}}
    )
    assert staged.counts == {"rows": {"row_count": 3, "gaps": 2, "negative": 2}}
    with unreadable(get_input_files(staged.tables["rows"])), pytest.raises(
        PublishValidationError, match="negative in 2 rows"
    ):
        publication.release(staged)
    with pytest.raises(PublishValidationError, match="is empty"):
        publication.publish({"rows": df.filter("key > 9").distinct()})
    with pytest.raises(PublishValidationError, match="blocked by audit"):
        publication.release(
            publication.stage({"rows": df.filter("key = 3")}), ["audit"]
        )


def test_upsert_rewrites_only_affected_buckets(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, partition_by_hash("key", 8))
    table.upsert(
        frame(SCHEMA, [(key, "old", 5) for key in range(40)]), ["key"], ["seen"]
    )
    files_before = set(table.read().inputFiles())
    table.upsert(frame(SCHEMA, [(7, None, 6), (7, "late", 4)]), ["key"], ["seen"])
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert_same_rows(
        table.read(),
        frame(
            SCHEMA, [(7, None, 6)] + [(key, "old", 5) for key in range(40) if key != 7]
        ),
    )


def test_replace_groups_deletes_rows_missing_from_replacement(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, partition_by_hash("key", 2))
    initial_df = frame(SCHEMA, [(1, "a", 1), (1, "b", 1), (2, "c", 1), (3, "d", 1)])
    table.replace_groups(initial_df, initial_df.select("key"))
    table.replace_groups(
        frame(SCHEMA, [(1, "z", 2)]), frame("key int", [(1,), (2,)]), progress=9
    )
    assert (collect_column(table.read().orderBy("key"), "value"), table.progress()) == (
        ["z", "d"],
        9,
    )
    table.replace_groups(initial_df.limit(0), initial_df.select("key"))
    assert table.read().isEmpty()


def test_readers_see_previous_snapshot_until_all_tables_pass_validation(
    spark, frame, tmp_path
):
    publication = Publication(
        spark,
        tmp_path,
        {"left": TableExpectations(["key"]), "right": TableExpectations(rows=True)},
    )
    old_df = frame(SCHEMA, [(1, "old", 1)])
    new_df = frame(SCHEMA, [(1, "new", 2), (2, "new", 2)])
    publication.publish({"left": old_df, "right": old_df})
    invalid_cases = {
        "missing or unlisted tables: right": {"left": new_df},
        "unlisted tables: extra": {"left": new_df, "right": new_df, "extra": new_df},
        "columns of right changed": {
            "left": new_df,
            "right": new_df.withColumn("seen", F.lit("2")),
        },
        "left repeats a key": {"left": new_df.union(new_df), "right": new_df},
        "right is empty": {"left": new_df, "right": new_df.limit(0)},
    }
    for reason, tables in invalid_cases.items():
        with pytest.raises(PublishValidationError, match=reason):
            publication.publish(tables)
    with pytest.raises(PySparkException):
        publication.publish({"left": new_df, "right": inject_write_failure(new_df)})
    assert [
        collect_column(table, "value") for table in publication.read().values()
    ] == [["old"], ["old"]]

    publication.publish({"left": new_df, "right": new_df})
    published_df = read_published(spark, tmp_path, "left")
    assert_same_rows(published_df, new_df)
    active_folders = {str(folder) for folder in (tmp_path / "left").iterdir()} - set(
        TableSet(spark, tmp_path).unused_folders()
    )
    assert {
        str(Path(file.removeprefix("file://")).parent)
        for file in published_df.inputFiles()
    } == active_folders


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark):
    scratch_dir = runtime.create_scratch_dir(spark, "trial")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir.removeprefix("file:")).is_dir()


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    existing_dir = runtime.create_scratch_dir(spark, "earlier")
    with runtime.short_lived_scratch():
        scoped_dir = runtime.create_scratch_dir(spark, "own")
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in (existing_dir, scoped_dir)
    ] == [True, False]


def test_create_scratch_dir_raises_on_cluster_without_shared_storage(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "CHECKPOINT_DIR", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        runtime.create_scratch_dir(spark, "trial")
