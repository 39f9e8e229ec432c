"""An n-gram language model as a weighted automaton with failure arcs.

Each state is a context seen in training. It has an arc for each word seen after it, and a
failure arc to the context that is one word shorter (Allauzen, Mohri and Roark, ACL 2003).
Probabilities use Jelinek-Mercer interpolation, with a weight that grows with the context count::

    P(w | h) = trust(h) * count(h w) / count(h) + (1 - trust(h)) * P(w | h without its first word)

Word ID 0 is the end-of-text token, and is also the context for the next text's first word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import lengths_to_offsets

END = 0
_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolation and additive unigram smoothing.

    The interpolation weight is ``trust = max_trust * count / (count + half_count)``, and ``added``
    is the pseudocount for each unigram.
    """

    max_trust: float = 0.4
    half_count: float = 1.0
    added: float = 0.1

    def __post_init__(self):
        if not (0 <= self.max_trust < 1 and self.half_count > 0 and self.added > 0):
            raise ValueError(
                "max_trust must be below 1, and half_count and added above 0"
            )

    def trust(self, counts: np.ndarray) -> np.ndarray:
        """Return the interpolation weight for each context count."""
        return self.max_trust * counts / (counts + self.half_count)

    def unigram(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return smoothed probabilities over ``vocab_size`` training words and one unknown word."""
        return (counts + self.added) / (num_tokens + self.added * (vocab_size + 1))


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order, sorted by ``context`` and ``word``.

    ``context`` and ``suffix`` index the (n-1)-grams formed by dropping the last and the first
    word, respectively.
    """

    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """An n-gram backoff automaton whose weights are log10 probabilities.

    ``ngrams`` and their training ``counts`` have one entry per order, starting with all unigrams.
    """

    def __init__(
        self,
        ngrams: list[NGrams],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._order = len(ngrams)
        self._words = len(unigram_probs)
        state_offsets = lengths_to_offsets([1, *map(len, counts[:-1])]).tolist()
        probs = unigram_probs
        targets = np.array([_ROOT], np.int32)
        failure_arcs, arcs = [(targets, np.zeros(1))], []
        # An n-gram's arc targets its longest suffix that is also a context, so each order builds
        # on the probabilities and target states of the previous one.
        for depth, (level, level_counts) in enumerate(zip(ngrams, counts)):
            if depth:
                context_counts = counts[depth - 1][level.context]
                interp_weights = smoothing.trust(context_counts)
                probs = (1 - interp_weights) * probs[level.suffix]
                probs += interp_weights * level_counts / np.maximum(context_counts, 1)
            targets = targets[level.suffix]
            if depth < self._order - 1:
                is_context = (level_counts > 0) & ((level.word != END) | (depth == 0))
                targets[is_context] = state_offsets[depth + 1] + np.flatnonzero(
                    is_context
                )
                backoff = np.log10(1 - smoothing.trust(level_counts))
                failure_arcs.append((state_offsets[depth] + level.suffix, backoff))
            has_arc = (level_counts > 0) | (depth == 0)
            sources = state_offsets[depth] + level.context[has_arc].astype(np.int64)
            labels = sources * self._words + level.word[has_arc]
            arcs.append((labels, np.log10(probs[has_arc]), targets[has_arc]))
        self._labels, self._weights, self._targets = map(np.concatenate, zip(*arcs))
        self._fails_to, self._failure_weights = map(np.concatenate, zip(*failure_arcs))

    def _read(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word each, backing off as needed; return weights."""
        weights = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            state, word = states[pending], words[pending]
            # The root has an arc for every word, and its arcs are stored first.
            labels = state * self._words + word
            arcs = word.astype(np.int64)
            arcs[state != _ROOT] = np.searchsorted(self._labels, labels[state != _ROOT])
            matched = self._labels.take(arcs, mode="clip") == labels
            weights[pending[matched]] += self._weights[arcs[matched]]
            states[pending[matched]] = self._targets[arcs[matched]]
            pending = pending[~matched]
            state = state[~matched]
            weights[pending] += self._failure_weights[state]
            states[pending] = self._fails_to[state]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane warms up on those to match a sequential pass exactly.
        """
        warmup = self._order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(tokens, (warmup, _LANE_TOKENS), constant_values=END)
        states = np.full(num_lanes, _ROOT)
        steps = range(warmup + _LANE_TOKENS)
        weights = [
            self._read(states, padded[step::_LANE_TOKENS][:num_lanes]) for step in steps
        ]
        return np.column_stack(weights[warmup:]).ravel()[: len(tokens)]
