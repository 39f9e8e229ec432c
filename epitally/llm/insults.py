"""Learn an insult lexicon from text-level toxicity labels, to derive sentence-level labels."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import (
    chunk_slices,
    ngram_hashes,
    lengths_to_offsets,
    row_numbers,
)
from epitally.llm.sentences import Sentences
from epitally.llm.string_kernel import make_similarity_fn

_PHRASE_WORDS = 4

# Minimum toxic fraction of a candidate's texts, and their weight multiplier once it is selected.
_PRECISION = 0.8
_EXPLAINED_WEIGHT = 0.2

# Maximum spelling similarity to a known insult adds as much evidence as this many texts.
_SIMILARITY_PRIOR_TEXTS = 1.5
_SHORTLIST_SIZE = 10_000


class LabelledWords:
    """Dictionary-encoded labelled texts, where ``words`` holds indices into ``vocabulary``."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        chunks = [Sentences.of(texts[rows]) for rows in chunk_slices(texts, 1 << 20)]
        encoded = pa.concat_arrays(
            [chunk.words for chunk in chunks]
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary.to_pylist()
        self.words = encoded.indices.to_numpy()
        self.sentences = lengths_to_offsets(
            np.concatenate([np.diff(chunk.sentences) for chunk in chunks])
        )
        self.texts = lengths_to_offsets(
            np.concatenate([np.diff(chunk.texts) for chunk in chunks])
        )
        self.toxic, self.in_toxic_text = toxic, toxic.repeat(
            np.diff(self.sentences[self.texts])
        )

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text ID, word ID) pairs, counting duplicate passages once per label.

        A word counts only if the n-grams ending and starting at it are both first occurrences.
        """
        padding = _PHRASE_WORDS - 1
        vocab_size = len(self.vocabulary)
        labelled_words = np.pad(2 * self.words + self.in_toxic_text, padding).astype(
            np.uint32
        )
        *_, phrase_hashes = ngram_hashes(labelled_words, _PHRASE_WORDS)
        is_first = np.zeros(len(phrase_hashes), bool)
        is_first[np.unique(phrase_hashes, return_index=True)[1]] = True
        pairs = row_numbers(self.sentences[self.texts]) * vocab_size + self.words
        pairs = np.sort(pairs[is_first[:-padding] & is_first[padding:]])
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)

    def insulting(self, insults: set[str]) -> np.ndarray:
        """Return a mask over ``words`` that marks insults in toxic texts."""
        is_insult = np.array([word in insults for word in self.vocabulary])
        return is_insult[self.words] & self.in_toxic_text

    def sentence_sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each sentence."""
        return np.add.reduceat(word_values, self.sentences[:-1], dtype=float)

    def cut_out(self, words: np.ndarray, sentence_ids: np.ndarray) -> list[np.ndarray]:
        """Copy the given sentences from ``words``, which must be aligned with ``self.words``."""
        return [
            words[self.sentences[i] : self.sentences[i + 1]].copy()
            for i in sentence_ids
        ]

    def disguised(self, mask: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return a copy of ``words`` with those selected by ``mask`` obfuscated.

        Each gets a doubled or random character inserted and is appended to ``vocabulary``.
        """
        words = self.words.copy()
        for position in np.flatnonzero(mask):
            word, words[position] = self.vocabulary[words[position]], len(
                self.vocabulary
            )
            i = rng.integers(1, max(len(word), 2))
            choices = string.ascii_lowercase + string.digits + word[i - 1 : i] * 12
            self.vocabulary.append(
                word[:i] + choices[rng.integers(len(choices))] + word[i:]
            )
        return words


class _Candidates:
    """Candidate ``words`` that occur mostly in toxic texts, with a residual weight per text."""

    def __init__(self, sample: LabelledWords):
        text_ids, word_ids = sample.uses()
        toxic = sample.toxic[text_ids]
        doc_freqs = np.bincount(word_ids)
        eligible = (
            toxic & (np.bincount(word_ids, toxic) >= _PRECISION * doc_freqs)[word_ids]
        )
        candidate_ids, self._word = np.unique(word_ids[eligible], return_inverse=True)
        self.words = [sample.vocabulary[word_id] for word_id in candidate_ids]
        self._text = text_ids[eligible]
        self._against = np.bincount(word_ids, ~toxic)[candidate_ids]
        self._chance = (toxic.sum() + 1) / (len(toxic) + 2)
        self._unexplained = np.ones(len(sample.toxic))
        # Multiple-testing threshold: the highest evidence expected by chance among all words
        # that are at least as frequent.
        num_tests = len(doc_freqs) - np.searchsorted(
            np.sort(doc_freqs), doc_freqs[candidate_ids]
        )
        self.luck = np.log(num_tests) / -np.log(self._chance)

    def evidence(self) -> np.ndarray:
        """Return each word's log-likelihood ratio vs. the base rate, in units of one toxic text."""
        support = np.bincount(self._word, self._unexplained[self._text])
        precision = (support + 1e-9) / (support + self._against + 2e-9)
        log_ratio = support * np.log(precision / self._chance)
        log_ratio += self._against * np.log((1 - precision) / (1 - self._chance))
        return np.round(log_ratio / -np.log(self._chance), 6)

    def pick(self, index: int) -> str:
        """Select a candidate as an insult, down-weight its texts and return the word."""
        self._unexplained[self._text[self._word == index]] *= _EXPLAINED_WEIGHT
        return self.words[index]


def find_insults(sample: LabelledWords, limit: int) -> list[str]:
    """Return up to ``limit`` words that predict the toxic label, highest confidence first.

    The sample must contain both labels. Words above the multiple-testing threshold come first.
    Further words are selected greedily from the texts that remain unexplained, which skips words
    that merely co-occur with an insult. Among these, words spelled like a known insult are
    preferred.
    """
    candidates = _Candidates(sample)
    evidence = candidates.evidence()
    order = np.argsort(-evidence, kind="stable")
    significant = order[(evidence > candidates.luck)[order]][:limit]
    insults = [candidates.pick(index) for index in significant]

    order = np.argsort(-candidates.evidence(), kind="stable")
    shortlist = order[~np.isin(order, significant)][:_SHORTLIST_SIZE]
    similarity_fn = make_similarity_fn([candidates.words[index] for index in shortlist])
    similarity = np.max(
        [np.zeros(len(shortlist)), *map(similarity_fn, insults)], axis=0
    )
    remaining = np.ones(len(shortlist), bool)
    while len(insults) < limit:
        scores = (
            candidates.evidence()[shortlist] + _SIMILARITY_PRIOR_TEXTS * similarity**2
        ) * remaining
        if scores.max(initial=0) < 1:
            break
        remaining[scores.argmax()] = False
        insults.append(candidates.pick(shortlist[scores.argmax()]))
        similarity = np.maximum(similarity, similarity_fn(insults[-1]))
    return insults


def split_word_variants(insults: set[str], clean_texts: pa.Array) -> list[str]:
    """Return the insult spellings to match against concatenated pairs of adjacent words.

    These are each insult and its single-character insertions. If any of an insult's variants has a
    false positive in ``clean_texts``, only the exact spelling is kept, unless it has one too.
    """
    alphabet = string.ascii_lowercase + string.digits
    variants = {
        word: {
            word,
            *(word[:i] + c + word[i:] for i in range(1, len(word)) for c in alphabet),
        }
        for word in insults
    }
    all_variants = pa.array(list(set().union(*variants.values())), pa.large_string())
    false_positives = set()
    for rows in chunk_slices(clean_texts, 1 << 20):
        *_, matched_indices = Sentences.of(clean_texts[rows]).pairs_spelling(
            all_variants
        )
        false_positives.update(all_variants.take(matched_indices).to_pylist())
    retained = (
        forms if false_positives.isdisjoint(forms) else {word}
        for word, forms in variants.items()
    )
    return sorted(set().union(*retained) - false_positives)
