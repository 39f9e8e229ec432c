"""Incremental tables that write one Parquet folder per batch, so cost scales with batch size.

Each folder is a *run*. A small manifest lists the table's runs and is written only after their
data, so commits are atomic for readers. A table supports one writer at a time. Batch ids are
increasing, and rewriting the last batch replaces it, which makes retries idempotent.
Read these tables through their classes, not as plain folders.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.operators.joins import lookup_join
from epitally.operators.ranking import sort_balanced
from epitally.sources import files
from epitally.sources.parquet import create_empty_df, replace_dataset

COMPACT_FROM_RUNS = 8

_MAX_LISTED_VALUES = 500


class _Run(NamedTuple):
    size: int
    folder: str
    last_batch: int


@dataclass(frozen=True)
class _Runs:
    spark: SparkSession
    location: str
    schema: str

    def batches(self) -> int:
        """Return the next batch id: the last committed id plus one, or 0 if there is none."""
        return max((run.last_batch + 1 for run in self._notes()[-1][1]), default=0)

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted runs, safe to delete between batches."""
        names = sorted(
            set(files.list_names(self.spark, self.location)) - self._in_use()
        )
        return [
            files.join_path(self.location, name)
            for name in names
            if name.startswith("run-")
        ]

    def _in_use(self) -> set[str]:
        return {run.folder for _, runs in self._notes() for run in runs}

    def _notes(self) -> list[tuple[int, list[_Run]]]:
        """Return the latest manifests, oldest first.

        Writes alternate between two files. One with no trailing newline is incomplete and ignored.
        """
        contents = (
            files.read_text_file(self.spark, self._note(slot)) for slot in (0, 1)
        )
        manifests = [
            json.loads(text) for text in contents if text and text.endswith("\n")
        ] or [(0, [])]
        return sorted(
            (version, [_Run(*run) for run in runs]) for version, runs in manifests
        )

    def _note(self, version: int) -> str:
        return files.join_path(self.location, f"_runs_{version % 2}.json")

    def _before(self, batch_id: int) -> list[_Run]:
        return [run for run in self._notes()[-1][1] if run.last_batch < batch_id]

    def _read(self, runs: Sequence[_Run]) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, self.schema)
        folders = (files.join_path(self.location, run.folder) for run in runs)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _declared(self, df: DataFrame) -> DataFrame:
        dtypes = create_empty_df(self.spark, self.schema).dtypes
        return df.selectExpr(*(f"CAST({name} AS {dtype})" for name, dtype in dtypes))

    def _commit(
        self, retained_runs: Sequence[_Run], df: DataFrame, batch_id: int
    ) -> _Run:
        """Write ``df`` as a new run and commit a manifest listing it with ``retained_runs``.

        The run goes in a folder that no recent manifest references, so readers are unaffected.
        A Spark application reuses only its own folders, so it never deletes another's files.
        """
        in_use = self._in_use()
        app_id = self.spark.sparkContext.applicationId
        candidate_folders = (f"run-{app_id}-{index}" for index in count())
        folder = next(name for name in candidate_folders if name not in in_use)
        replace_dataset(df, location := files.join_path(self.location, folder))
        run = _Run(files.size(self.spark, location), folder, batch_id)
        version = self._notes()[-1][0] + 1
        files.write_note(
            self.spark,
            self._note(version),
            json.dumps([version, [*retained_runs, run]]) + "\n",
        )
        return run


class StateTable(_Runs):
    """A small table that is fully overwritten by every batch."""

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the state after a batch and read it back."""
        previous_runs = self._before(batch_id)[-1:]
        return self._read([self._commit(previous_runs, self._declared(df), batch_id)])

    def before(self, batch_id: int) -> DataFrame:
        """Return the state written by the previous batch."""
        return self._read(self._before(batch_id)[-1:])

    def read(self) -> DataFrame:
        """Return the state as of the last committed batch."""
        return self._read(self._notes()[-1][1][-1:])


@dataclass(frozen=True)
class BatchLog(_Runs):
    """An append-only table whose small runs are periodically compacted.

    With ``resolve``, appends act as upserts: the function merges rows into their current versions
    on read and on compaction. Its result must be the same if part of its input is already merged,
    and each batch must be resolved before it is written. Files are sorted by ``cluster_by``, so
    filters on that column benefit from Parquet data skipping.
    """

    resolve: Callable[[DataFrame], DataFrame] | None = None
    cluster_by: str | None = None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's rows and read them back."""
        # Size-tiered compaction: a run is merged only with others totalling at least its size, so
        # each merge at least doubles a row's run and small batches don't rewrite a large run.
        runs = sorted(self._before(batch_id))
        ranked_runs = zip(
            count(1), runs, accumulate((run.size for run in runs), initial=0)
        )
        num_mergeable = max(
            (
                rank
                for rank, run, preceding_size in ranked_runs
                if run.size <= preceding_size
            ),
            default=0,
        )
        if num_mergeable >= COMPACT_FROM_RUNS:
            self._compact(runs[:num_mergeable])
        df = self._declared(df)
        df = df.sortWithinPartitions(self.cluster_by) if self.cluster_by else df
        return self._read([self._commit(self._before(batch_id), df, batch_id)])

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch, for callers that don't track batch ids."""
        self.write(self.batches(), self.resolve(df) if self.resolve else df)

    def compact(self) -> None:
        """Merge all runs so reads need no shuffle. Must not run while a batch is in progress."""
        if len(runs := self._notes()[-1][1]) > 1:
            self._compact(runs)

    def read(self) -> DataFrame:
        """Return the resolved rows as of the last committed batch."""
        return self._resolved(self._notes()[-1][1])

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all earlier batches, left unresolved to allow predicate pushdown."""
        return self._read(self._before(batch_id))

    def matching(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return earlier batches' unresolved rows matching ``keys_df``, which must be distinct."""
        df = self.before(batch_id)
        if not self._before(batch_id):
            return df
        values = keys_df.select(self.cluster_by).distinct().take(_MAX_LISTED_VALUES + 1)
        if len(values) <= _MAX_LISTED_VALUES:
            column = col(self.cluster_by)
            in_filter = column.isin([value for (value,) in values if value is not None])
            df = df.filter(
                in_filter | column.isNull() if (None,) in values else in_filter
            )
            if keys_df.columns == [self.cluster_by]:
                return df
        return lookup_join(df, keys_df, keys_df.columns, null_safe=True)

    def _resolved(self, runs: Sequence[_Run]) -> DataFrame:
        df = self._read(runs)
        return (
            self._declared(self.resolve(df)) if self.resolve and len(runs) > 1 else df
        )

    def _compact(self, runs: Sequence[_Run]) -> None:
        df = self._resolved(runs)
        df = (
            sort_balanced(df, [self.cluster_by])
            if self.cluster_by
            else df.hint("rebalance")
        )
        retained_runs = [run for run in self._notes()[-1][1] if run not in runs]
        self._commit(retained_runs, df, max(run.last_batch for run in runs))
