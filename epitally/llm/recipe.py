"""Default settings for the corpus queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col, lit, when

from epitally.llm.mixing import Level

SHARDS = 16
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXICITY_THRESHOLD = 0.7

ID_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
COUNT_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# The tables have no domain column, so it is derived from the source, defaulting to "web".
SOURCES_BY_DOMAIN = {
    "books": ["src10", "src11", "src12", "src13"],
    "news": ["src14", "src15", "src16"],
    "forums": ["src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.3, "news": 0.15, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02
SOURCE_EXPONENT = 0.5
MAX_EPOCHS = 2


def mixture_levels() -> list[Level]:
    """Return the levels: domain and language by target weight, then source by sqrt(size)."""
    source = col("source")
    domain_cases = (
        when(source.isin(sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    )
    return [
        Level(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, other=OTHER_LANGUAGE_WEIGHT),
        Level("source", exponent=SOURCE_EXPONENT),
    ]
