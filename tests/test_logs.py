"""Tests for batch logs and state tables: atomic commits, replays, compaction and filter pushdown."""

from functools import partial

import pytest

from epitally.operators.latest import last_row
from epitally.sources import files
from epitally.sources.logs import COMPACT_FROM_RUNS, BatchLog, StateTable
from tests.build import create_df
from tests.compare import get_physical_plan, collect_sorted_rows, get_parquet_mtimes

VERSIONS_SCHEMA = "key long, version long"


@pytest.fixture
def log(spark, tmp_path):
    deduplicate = partial(last_row, keys=["key"], order=["version"])
    return BatchLog(spark, str(tmp_path), VERSIONS_SCHEMA, deduplicate, "key")


def upsert(log, *rows):
    log.append(create_df(log.spark, VERSIONS_SCHEMA, rows))


def test_interrupted_commit_leaves_log_unchanged(log, monkeypatch):
    upsert(log, (1, 1), (2, 1), (3, 1))
    upsert(log, (2, 2))

    def fail_mid_write(session, location, text, original_write=files.write_note):
        original_write(session, location, text[: len(text) // 2])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_note", fail_mid_write)
        upsert(log, (1, 9), (3, 9))
    snapshot = log.read()
    upsert(log, (3, 2), (4, 1))
    upsert(log)
    assert collect_sorted_rows(snapshot) == [(1, 1), (2, 2), (3, 1)]
    assert collect_sorted_rows(log.read()) == [(1, 1), (2, 2), (3, 2), (4, 1)]


def test_compaction_merges_small_runs_without_rewriting_large_run(spark, log, tmp_path):
    log.append(spark.range(50_000).selectExpr("id AS key", "0L AS version"))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for version in range(1, 3 * COMPACT_FROM_RUNS):
        upsert(log, (version % 2, version))
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    active_runs = {path.rpartition("/")[0] for path in log.read().inputFiles()}
    assert len(active_runs) <= COMPACT_FROM_RUNS + 1
    assert len(list(tmp_path.glob("run-*"))) <= COMPACT_FROM_RUNS + 3
    for _ in range(2):
        assert collect_sorted_rows(log.read().filter("key < 3")) == [
            (0, 22),
            (1, 23),
            (2, 0),
        ]
        log.compact()
    assert log.read().count() == 50_000 and "Exchange" not in get_physical_plan(
        log.read()
    )


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), VERSIONS_SCHEMA)
    for batch_id in [*range(COMPACT_FROM_RUNS + 1), COMPACT_FROM_RUNS]:
        batch_log.write(batch_id, create_df(spark, VERSIONS_SCHEMA, [(batch_id, 0)]))
    assert collect_sorted_rows(batch_log.read(), "key") == list(
        zip(range(COMPACT_FROM_RUNS + 1))
    )
    assert batch_log.before(COMPACT_FROM_RUNS).count() == COMPACT_FROM_RUNS


def test_small_lookup_pushes_down_key_filter(spark, log):
    upsert(log, (1, 1), (2, 1), (3, 1), (None, 1))
    result = log.matching(1, create_df(spark, "key long", [(1,), (3,)]))
    assert collect_sorted_rows(result) == [
        (1, 1),
        (3, 1),
    ] and "PushedFilters: [In(key" in get_physical_plan(result)
    assert collect_sorted_rows(
        log.matching(1, create_df(spark, "key long", [(None,)]))
    ) == [(None, 1)]


def test_readers_keep_consistent_snapshot_when_state_is_overwritten(spark, tmp_path):
    state = StateTable(spark, str(tmp_path), VERSIONS_SCHEMA)
    assert state.read().isEmpty()
    for version, batch_id in enumerate([0, 1, 2, 2]):
        snapshot = state.read()
        state.write(batch_id, create_df(spark, VERSIONS_SCHEMA, [(batch_id, version)]))
    assert [
        collect_sorted_rows(df) for df in (state.before(2), snapshot, state.read())
    ] == [
        [(1, 1)],
        [(2, 2)],
        [(2, 3)],
    ]


def test_orphaned_runs_from_other_applications_are_listed_but_not_deleted(
    log, tmp_path
):
    orphan_file = tmp_path / "run-earlier-0" / "part-0.parquet"
    orphan_file.parent.mkdir()
    orphan_file.touch()
    upsert(log, (1, 1))
    assert log.obsolete_folders() == [str(orphan_file.parent)] and orphan_file.exists()
    assert collect_sorted_rows(log.read()) == [(1, 1)]
