"""Schemas of the surveillance tables, including the headers used in the source files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from epitally.sources import files


@dataclass(frozen=True)
class Field:
    """A column definition. ``needed`` marks columns required by the publishing jobs."""

    name: str
    data_type: str
    header: str | None = None
    needed: bool = False


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema. For feeds, ``arrival`` is the arrival order column."""

    name: str
    fields: tuple[Field, ...]
    arrival: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def needing(self, *names: str) -> Table:
        """Return a copy with the given columns also marked as required."""
        fields = (replace(f, needed=f.needed or f.name in names) for f in self.fields)
        return replace(self, fields=tuple(fields))

    def only(self, *names: str) -> Table:
        """Return a copy with only the given columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )

    def location(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or folder under ``data_dir``."""
        return files.join_path(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder."""
        return spark.read.schema(self.ddl).parquet(self.location(data_dir))


_COUNTRY = Field("country", "string", "Country/Region", needed=True)
_DATE = Field("report_date", "date", "Date", needed=True)
_CONFIRMED = Field("confirmed", "bigint", "Confirmed", needed=True)
_DEATHS = Field("deaths", "bigint", "Deaths", needed=True)
_WHO_REGION = Field("who_region", "string", "WHO Region")
_PUBLISHED_RATIOS = (
    Field("deaths_per_100_cases", "double", "Deaths / 100 Cases"),
    Field("recovered_per_100_cases", "double", "Recovered / 100 Cases"),
    Field("deaths_per_100_recovered", "double", "Deaths / 100 Recovered"),
)
_LINE_FIELDS = (
    Field("line_id", "bigint"),
    Field("file_name", "string", needed=True),
    Field("line_no", "bigint", needed=True),
    Field("line_text", "string", needed=True),
)

# One row per report received for a country and day. Counts are cumulative, except new_cases.
COUNTRY_DAILY = Table(
    "country_daily",
    (
        Field("report_id", "bigint"),
        _DATE,
        _COUNTRY,
        _CONFIRMED,
        _DEATHS,
        Field("recovered", "bigint", "Recovered", needed=True),
        Field("new_cases", "bigint", "New cases"),
        Field("received_at", "timestamp"),
    ),
    arrival="received_at",
)

# One row per report received for a county and day.
COUNTY_DAILY = Table(
    "county_daily",
    (
        Field("report_id", "bigint"),
        Field("report_date", "date", "Date"),
        Field("county_id", "bigint"),
        Field("county", "string"),
        Field("province_state", "string", "Province_State", needed=True),
        _CONFIRMED,
        _DEATHS,
        Field("received_at", "timestamp"),
    ),
    arrival="received_at",
)

# One row per country: a publisher's snapshot of the latest figures.
COUNTRY_LATEST = Table(
    "country_latest",
    (
        _COUNTRY,
        _CONFIRMED,
        _DEATHS,
        Field("recovered", "bigint", "Recovered"),
        Field("active", "bigint", "Active"),
        Field("new_cases", "bigint", "New cases"),
        Field("new_deaths", "bigint", "New deaths"),
        Field("new_recovered", "bigint", "New recovered"),
        *_PUBLISHED_RATIOS,
        Field("confirmed_last_week", "bigint", "Confirmed last week"),
        Field("week_change", "bigint", "1 week change"),
        Field("week_pct_increase", "double", "1 week % increase"),
        _WHO_REGION,
    ),
)

# One row per country: geography, population and another publisher's totals.
COUNTRY_PROFILE = Table(
    "country_profile",
    (
        _COUNTRY,
        Field("continent", "string", "Continent", needed=True),
        Field("population", "bigint", "Population", needed=True),
        Field("total_cases", "bigint", "TotalCases", needed=True),
        Field("latest_new_cases", "bigint", "NewCases"),
        Field("total_deaths", "bigint", "TotalDeaths", needed=True),
        Field("latest_new_deaths", "bigint", "NewDeaths"),
        Field("total_recovered", "bigint", "TotalRecovered"),
        Field("latest_new_recovered", "bigint", "NewRecovered"),
        Field("active_cases", "bigint", "ActiveCases", needed=True),
        Field("serious_critical", "bigint", "Serious,Critical"),
        Field("cases_per_million", "bigint", "Tot Cases/1M pop"),
        Field("deaths_per_million", "double", "Deaths/1M pop"),
        Field("total_tests", "bigint", "TotalTests"),
        Field("tests_per_million", "bigint", "Tests/1M pop"),
        Field("who_region", "string", "WHO Region", needed=True),
    ),
)

# One row per day: global totals.
GLOBAL_DAILY = Table(
    "global_daily",
    (
        _DATE,
        Field("confirmed", "bigint", "Confirmed"),
        _DEATHS,
        Field("recovered", "bigint", "Recovered"),
        Field("active", "bigint", "Active"),
        Field("new_cases", "bigint", "New cases", needed=True),
        Field("new_deaths", "bigint", "New deaths"),
        Field("new_recovered", "bigint", "New recovered"),
        *_PUBLISHED_RATIOS,
        Field("country_count", "bigint", "No. of countries"),
    ),
)

# One row per county: state, population and centroid coordinates in degrees.
COUNTY_PROFILE = Table(
    "county_profile",
    (
        Field("county_id", "bigint", needed=True),
        Field("county", "string"),
        Field("province_state", "string"),
        Field("population", "bigint"),
        Field("lat", "double"),
        Field("lon", "double"),
    ),
)

# One row per official correction received for a county and day.
COUNTY_REVISIONS = Table(
    "county_revisions",
    (
        Field("revision_id", "bigint", needed=True),
        Field("county_id", "bigint", needed=True),
        Field("report_date", "date", needed=True),
        Field("change_kind", "string", needed=True),
        Field("confirmed", "bigint"),
        Field("deaths", "bigint"),
        Field("issued_at", "timestamp", needed=True),
        Field("remark", "string"),
    ),
    arrival="issued_at",
)

# Archives of raw source files, one row per line: weekly snapshots and daily country reports.
SNAPSHOT_LINES = Table("snapshot_lines", _LINE_FIELDS, arrival="line_id")
PANEL_LINES = Table("panel_lines", _LINE_FIELDS, arrival="line_id")

TABLES = (
    COUNTRY_DAILY,
    COUNTY_DAILY,
    COUNTRY_LATEST,
    COUNTRY_PROFILE,
    GLOBAL_DAILY,
    COUNTY_PROFILE,
    COUNTY_REVISIONS,
    SNAPSHOT_LINES,
    PANEL_LINES,
)
