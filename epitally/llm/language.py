"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed TF-IDF weights. The model is fitted by FTRL-Proximal with L1 and L2 penalties
(McMahan et al., KDD 2013), and its probabilities are calibrated by temperature scaling on
held-out texts (Guo et al., ICML 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from epitally.llm.arrays import (
    TextNormalizer,
    chunk_slices,
    ngram_hashes,
    map_text_chunks,
    row_numbers,
    run_offsets,
)
from epitally.llm.columns import with_fields
from epitally.llm.sampling import labelled_sample

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_PIECE_CHARS = (12, 1200)
_BATCH_PIECES = 64
_CALIBRATION_EVERY = 8
_TEMPERATURES = np.geomspace(0.02, 20, 140)


@dataclass(frozen=True)
class _SparseCounts:
    """A sparse count matrix in COO format, sorted by row, with no empty rows."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_grams(cls, codes: np.ndarray, offsets: np.ndarray) -> _SparseCounts:
        key_type = np.uint32 if len(offsets) <= 1 << 32 - _FEATURE_BITS else np.uint64
        row_keys = row_numbers(offsets, key_type) << _FEATURE_BITS
        keys = []
        for end_offset, hashes in enumerate(ngram_hashes(codes, _MAX_NGRAM_LENGTH)):
            start_keys = row_keys[: len(hashes)]
            keys.append(
                (start_keys | hashes >> 32 - _FEATURE_BITS)[
                    start_keys == row_keys[end_offset:]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        runs = run_offsets(keys)
        keys = keys[runs[:-1]].astype(np.int64)
        return cls(keys >> _FEATURE_BITS, keys & _FEATURES - 1, np.diff(runs))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, np.searchsorted(self.rows, np.arange(self.rows[-1] + 1))
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear TF-IDF values, L2-normalised per row."""
        values = (1 + np.log(self.counts.astype(np.float32))) * idf[self.features]
        return values / np.sqrt(self.row_sums(values * values))[self.rows]

    def logits(self, idf: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = self.tf_idf(idf)
        return np.column_stack(
            [self.row_sums(row[self.features] * values) for row in weights]
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(float) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one sparse row of ``weights`` for each of the ``languages``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each normalised text's most likely language and its calibrated probability."""
        labels = np.full(len(offsets) - 1, UNDETERMINED, object)
        scores = np.zeros(len(offsets) - 1)
        if self.languages:
            has_letters = np.diff(offsets) > 1
            logits = _SparseCounts.of_grams(codes, offsets).logits(
                self.idf, self.weights
            )[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = np.exp(
                _log_softmax(logits / self.temperature).max(axis=1)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters, with learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.2
    l2: float = 0.05
    epochs: int = 3

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        denominator = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def fit(
        self,
        batches: Iterator[tuple[_SparseCounts, np.ndarray]],
        idf: np.ndarray,
        num_classes: int,
    ):
        """Fit weights by class and feature. Each batch updates only the features it contains.

        As in the paper, ``z`` is the linear accumulator and ``n`` the sum of squared gradients.
        """
        z, n = np.zeros((2, num_classes, _FEATURES), np.float32)
        for batch, labels in batches:
            active, inverse = np.unique(batch.features, return_inverse=True)
            n_old, values = n[:, active], batch.tf_idf(idf)
            weights = self._weights(z[:, active], n_old)
            logits = np.column_stack(
                [batch.row_sums(row[inverse] * values) for row in weights]
            )
            errors = np.exp(_log_softmax(logits)) - np.eye(num_classes)[labels]
            grad = np.array(
                [np.bincount(inverse, row[batch.rows] * values) for row in errors.T]
            )
            n[:, active] = n_new = n_old + grad**2
            z[:, active] += (
                grad - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return self._weights(z, n)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all ``texts``.

    Tasks emit partial counts per feature. One extra, final index holds the number of texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(np.strings.isalpha)
        counts = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            for rows in chunk_slices(batch["text"], 1 << 19):
                ngrams = _SparseCounts.of_grams(
                    *normalizer(batch["text"][rows].to_pylist())
                )
                counts += np.bincount(ngrams.features, minlength=len(counts))
            counts[-1] += batch.num_rows
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "feature long, texts long")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _iter_training_batches(
    examples: list[tuple[str, int]], epochs: int, rng: np.random.Generator
) -> Iterator[tuple[_SparseCounts, np.ndarray]]:
    """Yield shuffled batches of text segments, from two words to a paragraph, resplit per epoch."""
    normalizer = TextNormalizer(np.strings.isalpha)
    for _ in range(epochs):
        segments = []
        for text, label in examples:
            start = 0
            while start < len(text):
                end = start + int(np.exp(rng.uniform(*np.log(_PIECE_CHARS))))
                if any(map(str.isalpha, text[start:end])):
                    segments.append((text[start:end], label))
                start = end
        rng.shuffle(segments)
        for batch_start in range(0, len(segments), _BATCH_PIECES):
            texts, labels = zip(*segments[batch_start : batch_start + _BATCH_PIECES])
            yield _SparseCounts.of_grams(*normalizer(list(texts))), np.array(labels)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Labels are smoothed by one pseudo-example to keep the optimum finite.
    """
    epsilon = 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        log_p = _log_softmax(logits / temperature)
        return (
            -(1 - epsilon) * log_p[np.arange(len(labels)), labels].mean()
            - epsilon * log_p.mean()
        )

    return float(min(_TEMPERATURES, key=loss))


def train_language_model(
    labelled: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 4 << 20,
    optimiser: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows with non-null ``text`` and ``lang``.

    Document frequencies come from all of them. The weights are fitted on a sample of at most
    ``max_texts`` and ``max_bytes`` that is balanced across languages, an eighth of which is held
    out for temperature calibration. Without such rows the model has no languages.
    """
    labelled = labelled.select(make_valid_utf8("text").alias("text"), "lang").dropna()
    idf = _inverse_document_frequencies(labelled.select("text"))
    texts, text_langs = labelled_sample(labelled, "lang", max_texts, max_bytes, seed)
    languages = sorted(set(text_langs))
    train_set, holdout_set = [], []
    for label, language in enumerate(languages):
        class_texts = (
            text for text, lang in zip(texts, text_langs) if lang == language
        )
        for i, text in enumerate(class_texts, start=1):
            (train_set if i % _CALIBRATION_EVERY else holdout_set).append((text, label))

    rng = np.random.default_rng(seed)
    train_batches = _iter_training_batches(train_set, optimiser.epochs, rng)
    weights = optimiser.fit(train_batches, idf, len(languages))
    holdout_batches = _iter_training_batches(holdout_set, 1, rng)
    scored = [(batch.logits(idf, weights), labels) for batch, labels in holdout_batches]
    temperature = fit_temperature(*map(np.concatenate, zip(*scored))) if scored else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first. Duplicate rows are preserved, and
    empty input gives empty output. Other columns pass through; the two new ones replace existing
    columns of the same names.
    """

    def make_predict_fn():
        normalizer = TextNormalizer(np.strings.isalpha)
        return lambda texts: model.predict(*normalizer(texts.to_pylist()))

    predictions = map_text_chunks(
        make_predict_fn, "lang_pred string, score double", chunk_bytes=1 << 19
    )
    return with_fields(docs, predictions)
