"""Compare results with expected rows or with DuckDB, and inspect query plans."""

from __future__ import annotations

import contextlib
import io
import threading
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from epitally.sources.schemas import TABLES

# stdout is process-wide, so only one thread at a time may capture it.
_STDOUT_LOCK = threading.Lock()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffled_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return shuffled_rows


def spy_on(monkeypatch, target: object, name: str) -> list[tuple[tuple, object]]:
    """Patch a function and return a list that records each call's positional args and result."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((args, result))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}


def count_written_rows(folder: Path, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows in the files it creates or rewrites under a folder."""
    mtimes_before = get_parquet_mtimes(folder)
    action()
    written_files = get_parquet_mtimes(folder).items() - mtimes_before.items()
    return sum(pq.read_metadata(path).num_rows for path, _ in written_files)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM '{source}'"
                )
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats must match to 9 digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            idx = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(idx, 1).to_pylist()} != {expected.slice(idx, 1).to_pylist()}"
            )
