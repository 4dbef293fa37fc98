"""Build and traverse the part of a backoff n-gram automaton reachable from one block of texts.

Each n-gram seen in training is an arc from its context's state. Each state has a failure arc to the
state for its context without the oldest word, weighted by the probability mass reserved by smoothing
(Allauzen, Mohri and Roark, 2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hitsieve.llm.words import extend_hashes

END = 0
ROOT = 0
TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """``P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a)``, with ``a = strength * c(h) ** growth``.

    This is Witten-Bell smoothing with the number of distinct successors per context estimated by Heaps' law,
    so only raw counts are needed. Unigrams, including the unknown word, use additive smoothing with ``pseudo_count``.
    """

    strength: float = 8.0
    growth: float = 0.85
    pseudo_count: float = 0.1

    def prior_weights(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the prior weight ``a`` for each context count."""
        return self.strength * np.maximum(context_counts, 1) ** self.growth

    def word_probabilities(
        self, counts: np.ndarray, total_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return the smoothed unigram probabilities."""
        return (counts + self.pseudo_count) / (
            total_tokens + self.pseudo_count * (vocab_size + 1)
        )


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams of one order. ``contexts`` and ``suffixes`` are indices into the (n-1)-grams."""

    contexts: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def list_ngrams(
    tokens: np.ndarray, is_counted: np.ndarray, word_hashes: np.ndarray, order: int
) -> list[Ngrams]:
    """Extract n-grams of each length up to ``order``. ``END`` terminates each text and also starts the next."""
    vocab_size = len(word_hashes)
    root_ids = np.zeros(vocab_size, np.int32)
    counts = np.bincount(tokens[is_counted], minlength=vocab_size)
    levels = [
        Ngrams(
            root_ids,
            root_ids,
            np.arange(vocab_size, dtype=np.int32),
            word_hashes,
            counts,
        )
    ]
    ngram_ids = tokens
    is_text_start = np.append(END, tokens[:-1]) == END
    for length in range(2, order + 1):
        context_ids = np.append(END, ngram_ids[:-1])
        positions = np.flatnonzero((context_ids >= 0) & ~(is_text_start & (length > 2)))
        pairs, inverse = np.unique(
            context_ids[positions] * vocab_size + tokens[positions], return_inverse=True
        )
        contexts, words = (
            part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
        )
        suffixes = np.empty(len(pairs), np.int32)
        suffixes[inverse] = ngram_ids[positions]
        hashes = extend_hashes(levels[-1].hashes[contexts], word_hashes[words])
        counts = np.bincount(inverse[is_counted[positions]], minlength=len(pairs))
        levels.append(Ngrams(contexts, suffixes, words, hashes, counts))
        ngram_ids = np.full(len(tokens), -1, np.int32)
        ngram_ids[positions] = inverse
    return levels


class NgramAutomaton:
    """Backoff automaton built from a block's n-grams, their training corpus counts and unigram probabilities."""

    def __init__(
        self,
        levels: list[Ngrams],
        corpus_counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        self.order = len(levels)
        self.word_count = len(unigram_probs)
        state_offsets = np.cumsum([ROOT, 1, *(len(level.words) for level in levels)])
        start_state = state_offsets[1] + END if self.order > 1 else ROOT
        arcs = []
        failure_arcs = [(np.array([ROOT]), np.zeros(1))]
        probs = unigram_probs
        for depth, (level, counts) in enumerate(zip(levels, corpus_counts)):
            if depth:
                context_counts = corpus_counts[depth - 1][level.contexts]
                prior = smoothing.prior_weights(corpus_counts[depth - 1])[
                    level.contexts
                ]
                probs = (counts + prior * probs[level.suffixes]) / (
                    context_counts + prior
                )
            # The root has an arc for every word, including unknown words, so backoff always terminates.
            seen = np.flatnonzero((counts > 0) | (depth == 0))
            if is_state := depth + 1 < self.order:
                prior = smoothing.prior_weights(counts)
                failure_arcs.append(
                    (
                        state_offsets[depth] + level.suffixes,
                        np.log10(prior / (counts + prior)),
                    )
                )
            targets = (
                state_offsets[depth + 1] + seen
                if is_state
                else state_offsets[depth] + level.suffixes[seen]
            )
            targets = np.where(level.words[seen] == END, start_state, targets).astype(
                np.int32
            )
            labels = (
                state_offsets[depth] + level.contexts[seen]
            ) * self.word_count + level.words[seen]
            arcs.append((labels, targets, np.log10(probs[seen])))
        self.arc_labels, self.arc_targets, self.arc_weights = map(
            np.concatenate, zip(*arcs)
        )
        self.failure_targets, self.failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Compute each token's log10 probability in a single left-to-right pass.

        The stream is split into lanes for vectorized processing. A state depends only on the last ``order - 1``
        tokens, so each lane starts with that many warm-up tokens to reach the correct initial state.
        """
        warmup = self.order - 1
        padded = np.pad(
            tokens, (warmup, -len(tokens) % TOKENS_PER_LANE), constant_values=END
        )
        lanes = sliding_window_view(padded, warmup + TOKENS_PER_LANE)[::TOKENS_PER_LANE]
        states = np.full(len(lanes), ROOT)
        weights = [self._read(states, words) for words in lanes.T]
        return np.column_stack(weights[warmup:]).ravel()[: len(tokens)]

    def _read(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            labels = current_states * self.word_count + words[pending]
            arcs = np.minimum(
                np.searchsorted(self.arc_labels, labels), len(self.arc_labels) - 1
            )
            has_arc = self.arc_labels[arcs] == labels
            weights[pending] += np.where(
                has_arc, self.arc_weights[arcs], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                has_arc, self.arc_targets[arcs], self.failure_targets[current_states]
            )
            pending = pending[~has_arc]
        return weights
