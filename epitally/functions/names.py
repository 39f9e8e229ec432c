"""Place name normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _normalize_name(name: str) -> str:
    normalized = unicodedata.normalize("NFKD", name).lower()
    return "".join(char for char in normalized if unicodedata.category(char)[0] in "LN")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names only.
    """

    def normalize_batch(names: pd.Series) -> pd.Series:
        return names.map(_normalize_name, na_action="ignore")

    return pandas_udf(normalize_batch, "string")(name)
