"""Small synthetic surveillance tables covering the edge cases that real data may contain.

They include nulls in every optional column, negative counts, ties, heavy duplication, skew (a hot
country, county, state and file), names with special characters, and counties at the poles and on
the antimeridian.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.sources import schemas

FIRST_DAY = date(2024, 1, 22)
DAYS = [FIRST_DAY + timedelta(offset) for offset in range(78) if offset not in (30, 31)]
COUNTRIES = [
    "Alba",
    "Alba ",
    "ALBA",
    "",
    'Côte "Sud", Outer',
    "Côte",
    "Сенталь",
    "Two\nLines",
    "Back\\slash",
    "Ａ wide",
    "\U0001d538 astral",
    None,
]
STATES = ["Big", "Big", "Big", "big", "Big ", "Small", "", None]
COORDINATES = [
    *[(10.0, 20.0)] * 5,
    *((10.0 + 0.1 * step, 20.0) for step in range(1, 12)),
    *((-5.0, lon) for lon in (179.9, 179.99, 180.0, -179.95, -179.85)),
    *((89.95, lon) for lon in (0.0, 90.0, 180.0)),
    (0.0, 0.0),
    (0.0, 0.0),
    (0.0, 0.05),
    (float("nan"), 20.0),
    (None, 20.0),
    (10.0, 380.0),
]
FIRST_COUNTY = 5_000_000_000
EDGE_CASE_FIELDS = [
    "",
    "n/a",
    "inf",
    "NaN",
    '"1,234"',
    "12.0",
    " 12",
    "-3",
    "+7",
    "1e3",
    "9" * 20,
    '""',
]
CHANGE_KINDS = ["set", "SET", "withdraw", "Withdraw", "set ", "ſet", None]
CORRECTION_DELAY_HOURS = [-1, 0, 9, 336, 337]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(folder: Path, table: schemas.Table, rows: list[dict]) -> None:
    """Write rows to the table's Parquet file, filling missing columns with null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.data_type]) for field in table.fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table.name}.parquet")


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def _maybe_corrupt(rng: random.Random, value: int) -> int | None:
    return rng.choices([value, None, 0, -value, 10 * value], [85, 7, 4, 2, 2])[0]


def _generate_reports(rng: random.Random, restatements: int) -> Iterator[dict]:
    """Yield one location's reports. Whole-hour arrivals make ties and boundary cases common."""
    total = 0
    for day in DAYS[rng.randrange(12) : len(DAYS) - rng.choice([0, 0, 0, 9])]:
        new_cases = rng.choices([0, rng.randrange(60), 400], [15, 82, 3])[0]
        total += new_cases
        if rng.random() < 0.15:
            continue
        for _ in range(1 + restatements + (rng.random() < 0.1)):
            delay_hours = rng.choices(
                [24, 30, 48, 3, 191, 192, 1000], [60, 20, 8, 3, 3, 3, 3]
            )[0]
            yield {
                "report_date": day,
                "received_at": _midnight(day) + timedelta(hours=delay_hours),
                "confirmed": _maybe_corrupt(rng, total),
                "deaths": _maybe_corrupt(rng, total // 9),
                "recovered": _maybe_corrupt(rng, total // 40 * 30),
                "new_cases": _maybe_corrupt(rng, new_cases),
            }


def _add_ids_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Assign ids in random order, duplicate a sample of rows, and add many copies of one row."""
    rng.shuffle(rows)
    rows = [{**row, id_column: 2**33 + i} for i, row in enumerate(rows)]
    rows += rng.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _numbers(rng: random.Random, table: schemas.Table) -> dict:
    values_by_type = {
        "bigint": [None, 0, 1, 32, 32, 1000, 4000, 2003, -5, 2**33],
        "double": [None, 0.0, 2.5, 61.17, 0.125],
    }
    numeric_fields = (
        field for field in table.fields if field.data_type in values_by_type
    )
    return {
        field.name: rng.choice(values_by_type[field.data_type])
        for field in numeric_fields
    }


def _quote_csv_field(name: str | None) -> str:
    name = (name or "").replace("\n", " ")
    return '"' + name.replace('"', '""') + '"' if set(name) & set(',"') else name


def _build_line_archive(files: dict[str, list[str]]) -> list[dict]:
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [{**line, "line_id": -i} for i, line in enumerate(lines)]


def _generate_corrupt_file(
    rng: random.Random, header: str, records: list[list[str]]
) -> list[str]:
    """Return a header and randomly corrupted records, mixed with blank, repeated and junk lines."""
    lines = [header]
    for fields in records:
        fields = [
            rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.06 else f for f in fields
        ]
        fields = rng.choices([fields, fields[:2], [*fields, "extra"]], [90, 5, 5])[0]
        lines.append(",".join(fields))
        if rng.random() < 0.12:
            lines.append(
                rng.choice(["", "   ", header, lines[-1], "Note: " + "long " * 3000])
            )
    return lines


def _generate_snapshot_files(rng: random.Random) -> dict[str, list[str]]:
    header = ",".join(field.header for field in schemas.COUNTRY_LATEST.fields)

    def generate_record() -> list[str]:
        counts = [rng.randrange(50) for _ in range(3)]
        metrics = [
            sum(counts) + (rng.random() < 0.1),
            *counts,
            3,
            2,
            1,
            2.5,
            ".5",
            "7.",
            9,
            -4,
            1,
        ]
        return [
            _quote_csv_field(rng.choice(COUNTRIES)),
            *map(str, metrics),
            "Far Shoals",
        ]

    sizes = {"week 1.csv": 15, "week_2/a=b.csv": 120, "_week_3.csv": 8, "wéek_4.csv": 0}
    return {
        name: _generate_corrupt_file(
            rng, header, [generate_record() for _ in range(size)]
        )
        for name, size in sizes.items()
    }


def _generate_panel_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_value(header: str) -> str:
        if header.lower() == "date":
            dates = ["2024-04-10", "2024-04-11", "2024-02-30", "4/12/24"]
            return rng.choices(dates, [9, 9, 1, 1])[0]
        if header.lower() == "country/region":
            return rng.choice(
                [*map(_quote_csv_field, COUNTRIES), 'Half "quoted', '"Open']
            )
        return str(rng.randrange(500))

    layouts = {
        "a.csv": (["Date", "Country/Region", "Confirmed", "Deaths", "Recovered"], 90),
        "b.csv": (
            ["DEATHS", "COUNTRY/REGION", "DATE", "CONFIRMED", '"Remarks, if any"'],
            20,
        ),
        "c.csv": (["Date", "Confirmed", "Country/Region", "confirmed", "Deaths"], 4),
        "d.csv": (["Date", "Country/Region"], 0),
    }
    return {
        name: _generate_corrupt_file(
            rng,
            ",".join(headers),
            [list(map(generate_value, headers)) for _ in range(size)],
        )
        for name, (headers, size) in layouts.items()
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all nine tables to ``folder``."""
    rng = random.Random(seed)
    country_names = [name for name in COUNTRIES if name is not None]
    country_reports = [
        {**report, "country": name}
        for name in COUNTRIES
        for report in _generate_reports(rng, 5 if name == "Alba" else 0)
    ]
    state_by_county = {
        FIRST_COUNTY + i: rng.choice(STATES) for i in range(len(COORDINATES) + 1)
    }
    county_reports = [
        {
            **report,
            "county_id": county_id,
            "county": rng.choice(["Lake", "Hill", None]),
            "province_state": state if rng.random() < 0.9 else rng.choice(STATES),
        }
        for county_id, state in state_by_county.items()
        for report in _generate_reports(rng, 8 if county_id == FIRST_COUNTY else 0)
    ]
    revisions = [
        {
            "county_id": report["county_id"],
            "report_date": report["report_date"] + timedelta(rng.choice([0, 0, 0, 1])),
            "change_kind": rng.choice(CHANGE_KINDS),
            "confirmed": _maybe_corrupt(rng, 500),
            "deaths": rng.choice([None, 4]),
            "issued_at": report["received_at"]
            + timedelta(hours=rng.choice(CORRECTION_DELAY_HOURS)),
        }
        for report in rng.choices(county_reports[:900], k=250)
    ]
    coordinates = rng.sample(COORDINATES, len(COORDINATES))
    tables = {
        schemas.COUNTRY_DAILY: _add_ids_and_duplicates(
            rng, country_reports, "report_id"
        ),
        schemas.COUNTY_DAILY: _add_ids_and_duplicates(rng, county_reports, "report_id"),
        schemas.COUNTY_REVISIONS: _add_ids_and_duplicates(
            rng, revisions, "revision_id"
        ),
        schemas.COUNTRY_LATEST: [
            {**_numbers(rng, schemas.COUNTRY_LATEST), "country": name}
            for name in country_names[1:]
        ]
        + [
            {"country": "Endless", "deaths_per_100_recovered": float("inf")},
            {"country": "Blank"},
        ],
        schemas.COUNTRY_PROFILE: [
            {
                **_numbers(rng, schemas.COUNTRY_PROFILE),
                "country": name,
                "continent": rng.choice(["North", "North", "North", "", None]),
                "who_region": rng.choice(["Coast", "Basin", None]),
            }
            for name in [*country_names[:1], *country_names[3:], "Nowhere", "Ship"]
        ],
        schemas.GLOBAL_DAILY: [
            {
                **_numbers(rng, schemas.GLOBAL_DAILY),
                "report_date": FIRST_DAY + timedelta(offset),
            }
            for offset in (*range(0, 60, 2), 130, 400)
        ],
        schemas.COUNTY_PROFILE: [
            {
                "county_id": county_id,
                "province_state": state,
                "population": rng.choices(
                    [None, 0, 90_000, 170_000, 2**40], [1, 1, 9, 6, 1]
                )[0],
                "lat": lat,
                "lon": lon,
            }
            for (county_id, state), (lat, lon) in zip(
                state_by_county.items(), coordinates
            )
        ],
        schemas.SNAPSHOT_LINES: _build_line_archive(_generate_snapshot_files(rng)),
        schemas.PANEL_LINES: _build_line_archive(_generate_panel_files(rng)),
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
