"""Test scratch table cleanup and the commit log."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from billweave.functions.numbers import strict_sum
from billweave.plans.quality import invoice_amount_outliers
from billweave.sources import commits
from billweave.sources.commits import CommitLog, TableSpec
from billweave.sources.scratch import (
    discard,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from billweave.sources.tables import write_table
from tests.support import assert_rows, create_df

SCHEMA = "name string, hours double"


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists() and inner_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_scope_preserves_tables_from_other_threads(spark):
    with scratch_scope(), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(materialize, spark.range(3)).result()
    assert other_thread_df.count() == 3
    discard(other_thread_df)


def test_job_retains_only_scratch_tables_referenced_by_result(spark, small_dir):
    scratch_dir = get_first_input_file(materialize(spark.range(1))).parents[1]
    existing_paths = set(scratch_dir.iterdir())
    result = invoice_amount_outliers(spark, small_dir)
    assert set(scratch_dir.iterdir()) - existing_paths <= {
        Path(urlparse(file).path).parent for file in result.inputFiles()
    }
    assert result.count()


def test_discard_ignores_non_scratch_tables(spark, tmp_path):
    table = write_table(spark.range(3), str(tmp_path), "table")
    discard(table)
    assert table.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_unpublished_commit_is_not_visible_to_readers(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for name, should_publish in [
        ("first", True),
        ("stopped", False),
        ("second", True),
        ("stopped again", False),
    ]:
        commit = log.begin()
        commit.write("table", create_df(spark, SCHEMA, [(name, 1.0)]))
        if should_publish:
            commit.publish()
    assert [commit.number for commit in log.published()] == [0, 1]
    assert_rows(log.read(TableSpec("table", SCHEMA)), [("first", 1.0), ("second", 1.0)])
    assert_rows(log.last_version("table", SCHEMA), [("second", 1.0)])


def test_commit_metadata_is_visible_from_publish_until_reset(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    metadata_commit = log.begin()
    metadata_commit.note("RANGE", -3, 2**63)
    assert log.last_note("RANGE") is None
    metadata_commit.publish()
    log.begin().publish()
    assert log.last_note("RANGE") == [-3, 2**63]
    reset_commit = log.begin()
    reset_commit.start_over()
    reset_commit.publish()
    assert log.last_note("RANGE") is None


def test_conflicting_commit_raises_and_is_not_published(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    stale_commit = log.begin()
    winning_commit = log.begin()
    winning_commit.publish()
    with pytest.raises(commits.CommitConflictError):
        stale_commit.publish()
    assert log.published() == [winning_commit]


def test_appended_table_is_compacted_at_snapshot_interval(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "COMMITS_PER_SNAPSHOT", 2)
    log, current_df, part_counts = (
        CommitLog(spark, str(tmp_path)),
        create_df(spark, SCHEMA, [("initial", 1.0)]),
        [],
    )
    for name in "abcd":
        commit = log.begin()
        extended_df = log.extend(
            commit, "table", current_df, create_df(spark, "name string", [(name,)])
        )
        commit.publish()
        current_df = log.last_version("table", SCHEMA)
        assert_rows(current_df, extended_df)
        part_counts.append(len({Path(file).parent for file in current_df.inputFiles()}))
    assert part_counts == [1, 2, 1, 2]
    assert_rows(current_df, [("initial", 1.0), *[(name, None) for name in "abcd"]])


def test_upserts_are_consistent_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "COMMITS_PER_SNAPSHOT", 2)
    log = CommitLog(spark, str(tmp_path))
    replace_spec = TableSpec("replaced", SCHEMA, key=("name",))
    sum_spec = TableSpec("added", SCHEMA, key=("name",), totals={"hours": strict_sum})
    batches = [
        [("a", 1.0), ("b", None)],
        [("a", 2.0), ("c", 5.0)],
        [("b", 3.0)],
        [],
        [("a", 4.0)],
        [("c", 1.0)],
    ]
    for rows in batches:
        commit = log.begin()
        commit.write_all(
            {
                t.name: log.upsert(commit, t, create_df(spark, SCHEMA, rows))
                for t in (replace_spec, sum_spec)
            }
        )
        commit.publish()
    assert_rows(log.read(replace_spec), [("a", 4.0), ("b", 3.0), ("c", 1.0)])
    assert_rows(log.read(sum_spec), [("a", 7.0), ("b", None), ("c", 6.0)])
    assert len({Path(file).parent for file in log.read(sum_spec).inputFiles()}) == 2
