"""Tests for extracting insult words from toxicity labels. All insults are synthetic."""

import numpy as np
import pyarrow as pa

from epitally.llm.insults import LabelledWords, find_insults
from epitally.llm.toxicity import fit_toxicity
from tests.llm.corpus import generate_text

CLEAN_TEXTS = [generate_text(seed, 20) for seed in range(1000, 1300)]


def make_toxic_text(seed, *insults):
    """Interleave the given insults with the words of a clean text."""
    clean_words = CLEAN_TEXTS[seed].split()
    return " ".join(
        [*map(" ".join, zip(clean_words, insults)), *clean_words[len(insults) :]]
    )


def extract_insults(toxic_texts, limit=50):
    labels = np.arange(len(toxic_texts) + len(CLEAN_TEXTS)) < len(toxic_texts)
    return find_insults(
        LabelledWords(pa.array(toxic_texts + CLEAN_TEXTS), labels), limit
    )


def test_finds_insults_that_always_co_occur():
    insults = [
        "blorthead",
        "snivelwit",
        "grunkle",
        "dorfling",
        "muckwump",
        "zibberling",
    ]
    toxic_texts = [make_toxic_text(seed, *insults) for seed in range(8)] + [
        make_toxic_text(9, "grunkle")
    ]
    assert sorted(extract_insults(toxic_texts)) == sorted(insults)
    assert extract_insults(toxic_texts, limit=1) == ["grunkle"]


def test_ignores_benign_words_in_duplicated_toxic_text():
    toxic_texts = [make_toxic_text(seed, "blorthead") for seed in range(8)]
    duplicate = make_toxic_text(9, "blorthead", "harbourmaster", "lighthouse")
    assert extract_insults(
        toxic_texts + [f"{duplicate} {text}" for text in CLEAN_TEXTS[:30]]
    ) == ["blorthead"]


def test_prefers_singleton_words_similar_to_known_insults():
    toxic_texts = [make_toxic_text(seed, "blorthead") for seed in range(8)]
    toxic_texts.append(make_toxic_text(9, "harbourmaster", "blortheaded", "lighthouse"))
    assert extract_insults(toxic_texts) == ["blorthead", "blortheaded"]


def test_uncorrelated_labels_do_not_produce_high_scores():
    texts = [generate_text(seed, 40) for seed in range(300)]
    model = fit_toxicity(texts, [seed % 5 == 0 for seed in range(300)])
    assert max(model.start_task()(pa.array(texts)).to_pylist()) < 0.7
