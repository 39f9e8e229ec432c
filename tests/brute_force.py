"""Brute-force reference implementations for checking the library's optimized algorithms."""

from __future__ import annotations

from os.path import commonprefix

import pandas as pd

from tests.compare import query_duckdb


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prefix_length = len(commonprefix([source, target]))
    source = source[prefix_length:]
    target = target[prefix_length:]
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1, prev[j + 1] + 1, prev[j] + (source_char != target_char)
                )
            )
    return row[-1]


def current_values(
    data_dir: str, table: str, key_col: str, value_col: str
) -> pd.DataFrame:
    """Return non-null values from the latest report per key and day, ordered by key and date."""
    query = f"""
        SELECT {key_col}, report_date, last({value_col} ORDER BY received_at, report_id) AS value
        FROM {table} WHERE {key_col} IS NOT NULL
        GROUP BY ALL HAVING value IS NOT NULL ORDER BY ALL
    """
    return query_duckdb(data_dir, query).to_pandas()


def weekly_new_cases(data_dir: str) -> pd.DataFrame:
    """Sum positive new cases into a country-by-week pivot table."""
    daily = current_values(data_dir, "country_daily", "country", "new_cases").query(
        "value > 0"
    )
    week = pd.to_datetime(daily.report_date).dt.to_period("W")
    return daily.groupby(["country", week]).value.sum().unstack(fill_value=0)
