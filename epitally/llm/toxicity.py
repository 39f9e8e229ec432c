"""Toxicity scoring with a sentence-level support vector machine and a subsequence string kernel.

The kernel of two sentences is the sum of ``string_kernel`` over their word pairs. It is
approximated with Nyström landmarks, which are single words, so a sentence's margin is a sum of
per-word scores and each distinct word is compared with the landmarks only once. A text's score is
derived from its two highest sentence margins. Two adjacent words that together spell an insult
are scored as one word, so that subsequences can span the gap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from epitally.llm.arrays import (
    ArrayFunction,
    BoundedCache,
    lengths_to_offsets,
    map_text_chunks,
    release_memory,
)
from epitally.llm.insults import LabelledWords, find_insults, split_word_variants
from epitally.llm.sampling import labelled_sample
from epitally.llm.sentences import Sentences
from epitally.llm.string_kernel import LandmarkKernel
from epitally.llm.svm import fit_platt, fit_svm, sigmoid
from epitally.workspace import checkpoint

# Maximum number of SVM training sentences per class.
_TOXIC_SENTENCES = 10_000
_CLEAN_SENTENCES = 25_000

_NUM_OBFUSCATIONS = 4
_CALIBRATION_FOLDS = 3


def _top_sentence_margins(
    word_scores: np.ndarray, sentence_offsets: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return one row per text: an intercept term of 1 and its two highest sentence margins."""
    # Count consecutive duplicate words only once.
    keep_mask = np.append(
        True, ~np.isclose(word_scores[1:], word_scores[:-1], rtol=1e-12, atol=0)
    )
    keep_mask[sentence_offsets[:-1]] = True
    margins = np.add.reduceat(word_scores * keep_mask, sentence_offsets[:-1])
    starts = texts[:-1]
    maxima = np.maximum.reduceat(margins, starts)
    max_indices = np.flatnonzero(margins == maxima.repeat(np.diff(texts)))
    margins[max_indices[np.searchsorted(max_indices, starts)]] = 0
    return np.column_stack(
        [np.ones(len(maxima)), maxima, np.maximum.reduceat(margins, starts)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark weights and the logistic coefficients (``curve``) that map margins to a score."""

    kernel: LandmarkKernel
    weights: np.ndarray
    curve: np.ndarray
    gapped: list[str] = field(default_factory=list)

    def start_task(self) -> ArrayFunction:
        """Return a function that scores an array of non-null texts."""
        score_cache = BoundedCache(
            lambda words: pa.array(
                self.kernel.weighted(words.to_pylist(), self.weights)
            )
        )
        split_variants = pa.array(self.gapped, pa.large_string())

        def score(texts: pa.Array) -> pa.Array:
            tokenized = Sentences.of(texts)
            first, second, variant_indices = tokenized.pairs_spelling(split_variants)
            scores = score_cache(
                pa.concat_arrays(
                    [tokenized.words, split_variants.take(variant_indices)]
                )
            )
            word_scores, pair_scores = np.split(
                scores.to_numpy().copy(), [len(tokenized.words)]
            )
            use_pair = pair_scores > word_scores[first] + word_scores[second]
            word_scores[second[use_pair]] = 0
            word_scores[first[use_pair]] = pair_scores[use_pair]
            margins = _top_sentence_margins(
                word_scores, tokenized.sentences, tokenized.texts
            )
            return pa.array(sigmoid(margins @ self.curve))

        return score


def _fit_landmark_weights(
    kernel: LandmarkKernel,
    vocabulary: list[str],
    positives: list,
    negatives: list,
    cost: float,
) -> np.ndarray:
    """Fit the SVM on the Nyström features of sentences and return one weight per landmark."""
    eigvals, eigvecs = np.linalg.eigh(kernel(kernel.landmarks).astype(float))
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    sentences = positives + negatives
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), 1_000):
        batch = sentences[start : start + 1_000]
        word_ids, inverse = np.unique(np.concatenate(batch), return_inverse=True)
        values, offsets = kernel([vocabulary[i] for i in word_ids]), lengths_to_offsets(
            list(map(len, batch))
        )
        sums = np.array(
            [values[inverse[a:b]].sum(axis=0) for a, b in zip(offsets, offsets[1:])]
        )
        features[start : start + len(batch), :-1] = sums @ whitening
    labels = np.repeat(np.float32([1, -1]), [len(positives), len(negatives)])
    return whitening @ fit_svm(features, labels, cost)[:-1]


class _KernelSvm:
    """A kernel SVM fitted to one sample, which must contain both classes."""

    def __init__(self, sample: LabelledWords, landmarks: int, cost: float, seed: int):
        self._random = rng = np.random.default_rng(seed)
        insults = find_insults(sample, landmarks // 2)
        vocabulary = sample.vocabulary
        self.insults = set(insults)
        is_insult = sample.insulting(self.insults)
        similarity = LandmarkKernel(insults).weighted(vocabulary, np.ones(len(insults)))
        similarity[sample.words[is_insult]] = len(insults) + 1
        landmark_ids = np.argsort(-similarity, kind="stable")[:landmarks]
        self.kernel = LandmarkKernel([vocabulary[i] for i in landmark_ids])

        variants = [
            sample.words,
            *(sample.disguised(is_insult, rng) for _ in range(_NUM_OBFUSCATIONS)),
        ]
        toxic_indices = rng.permutation(np.flatnonzero(sample.sentence_sums(is_insult)))
        num_per_variant = min(len(toxic_indices), _TOXIC_SENTENCES // len(variants))
        assignments = np.resize(toxic_indices, (len(variants), num_per_variant))
        positives = [
            row for rows in map(sample.cut_out, variants, assignments) for row in rows
        ]
        # Mine hard negatives: sentences unlike any insult lie outside the margin and have no effect.
        clean_indices = np.flatnonzero(sample.sentence_sums(sample.in_toxic_text) == 0)
        hardest_first = np.argsort(
            -sample.sentence_sums(similarity[sample.words])[clean_indices],
            kind="stable",
        )
        negatives = sample.cut_out(
            sample.words, clean_indices[hardest_first[:_CLEAN_SENTENCES]]
        )
        release_memory()
        self.weights = _fit_landmark_weights(
            self.kernel, vocabulary, positives, negatives, cost
        )

    def margins(self, sample: LabelledWords) -> tuple[np.ndarray, np.ndarray]:
        """Return ``_top_sentence_margins`` and labels for all texts and obfuscated toxic copies."""
        variants = sample.words, sample.disguised(
            sample.insulting(self.insults), self._random
        )
        scores = self.kernel.weighted(sample.vocabulary, self.weights)
        is_toxic = sample.toxic
        original, obfuscated = (
            _top_sentence_margins(scores[words], sample.sentences, sample.texts)
            for words in variants
        )
        return np.vstack([original, obfuscated[is_toxic]]), np.append(
            is_toxic, is_toxic[is_toxic]
        )


def fit_toxicity(
    texts: list[str],
    labels: list[bool],
    landmarks: int = 384,
    cost: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model to a sample of labelled sentences or longer texts.

    Every sentence of a clean text is labelled clean. Sentences of a toxic text are labelled toxic
    if they contain a word from ``find_insults``, and are augmented by inserting characters into
    those words. The landmarks are the insults and the words most similar to them.

    Scores are calibrated by Platt scaling on out-of-fold margins, or on in-sample margins if a
    class has too few texts to cross-validate. With fewer than two classes, the model predicts the
    smoothed fraction of toxic texts for every input.
    """
    is_toxic, texts = np.array(labels, bool), pa.array(texts, pa.large_string())
    if is_toxic.all() or not is_toxic.any():
        odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
        return ToxicityModel(
            LandmarkKernel([]), np.zeros(0), np.array([np.log(odds), 0, 0])
        )

    def subset(mask: np.ndarray) -> LabelledWords:
        return LabelledWords(texts.filter(mask), is_toxic[mask])

    svm = _KernelSvm(LabelledWords(texts, is_toxic), landmarks, cost, seed)
    if min(is_toxic.sum(), (~is_toxic).sum()) < _CALIBRATION_FOLDS:
        calibration_data = [svm.margins(LabelledWords(texts, is_toxic))]
    else:
        folds = (
            np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum())
            % _CALIBRATION_FOLDS
        )
        calibration_data = [
            _KernelSvm(subset(folds != fold), landmarks, cost, seed).margins(
                subset(folds == fold)
            )
            for fold in range(_CALIBRATION_FOLDS)
        ]
    platt_coefficients = fit_platt(*map(np.concatenate, zip(*calibration_data)))
    split_variants = split_word_variants(svm.insults, texts.filter(~is_toxic))
    return ToxicityModel(svm.kernel, svm.weights, platt_coefficients, split_variants)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8_000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
    **options,
) -> ToxicityModel:
    """Run ``fit_toxicity`` on a class-balanced sample capped at ``max_texts`` and ``max_bytes``.

    ``labels`` is joined to the sentences or documents in ``docs`` on ``doc_id``, with ``toxic`` as
    0 or 1. Rows with a null id, label or text are ignored. An id with both labels counts as toxic.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampling_key = xxhash64("doc_id", lit(seed))
    toxic_labels, clean_labels = (
        labels.filter(col("toxic") == label).orderBy(sampling_key).limit(max_texts // 2)
        for label in (True, False)
    )
    sampled_labels = broadcast(toxic_labels.union(clean_labels))
    labelled = checkpoint(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))
    sample = labelled_sample(labelled, "toxic", max_texts, max_bytes, seed)
    return fit_toxicity(*sample, seed=seed, **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based on the most toxic sentences in ``text``, without a shuffle.

    Null and empty texts are scored as a sentence with no words. Duplicate rows are kept, and empty
    input produces empty output. Other columns pass through; an existing ``score`` column is
    overwritten.
    """
    return docs.withColumn(
        "score", map_text_chunks(model.start_task, "double", chunk_bytes=4 << 20)
    )
