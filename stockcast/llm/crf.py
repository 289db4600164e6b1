"""A linear-chain conditional random field over words (Lafferty et al., 2001)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm import words
from stockcast.llm.words import Words

_FEATURE_BITS = 17
_NGRAM_CHARS = 3
_AFFIX_CHARS = 3
_BOUNDARY_CHAR = " "
# Approximate cost of one Python loop iteration, measured in block scan multiplications.
_STEP_COST = 10_000


@dataclass(frozen=True)
class WordFeatures:
    """Features for each word in a vocabulary.

    Columns ``bounds[i]:bounds[i + 1]`` of ``hashed`` hold the feature ids of word ``i``'s character
    n-grams and affixes, padded with 0. ``listed`` flags the lexicons that contain the word.
    """

    hashed: np.ndarray
    bounds: np.ndarray
    listed: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with per-label weights for hashed features, lexicon entries and transitions.

    ``lexicon_labels`` has one row per word in ``lexicon`` and a final zero row for unknown words.
    """

    labels: list[str]
    lexicon: pa.Array
    lexicon_labels: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, labels: list[str], lexicon: pa.Array, lexicon_labels: np.ndarray
    ) -> "Crf":
        """Create a model with all weights set to zero."""
        num_labels = len(labels)
        lexicon_labels = np.vstack([lexicon_labels, np.zeros((1, num_labels), bool)])
        weights = np.zeros((1 + (1 << _FEATURE_BITS), num_labels), np.float32)
        return cls(
            labels,
            lexicon,
            lexicon_labels,
            weights,
            *np.zeros((2, num_labels, num_labels)),
        )

    def marginals(self, text: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full text."""
        potentials = self._potentials(self._features(text.vocabulary))[text.codes]
        forward, backward = forward_backward(
            potentials, text.bounds, np.exp(self.transitions)
        )
        return _normalise(forward * backward, 1)

    def gradients(
        self, text: Words, labels: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each weight matrix's sparse log-likelihood gradient as (row indices, values)."""
        features = self._features(text.vocabulary)
        transitions = np.exp(self.transitions)
        potentials = self._potentials(features)[text.codes]
        forward, backward = forward_backward(potentials, text.bounds, transitions)
        observed = np.eye(len(self.labels))[labels]

        residuals = np.zeros(features.listed.shape)
        np.add.at(residuals, text.codes, observed - _normalise(forward * backward, 1))
        rows, columns = np.nonzero(features.hashed)
        word_indices = np.searchsorted(features.bounds, columns, "right") - 1
        feature_ids, inverse = np.unique(
            features.hashed[rows, columns], return_inverse=True
        )
        feature_grad = np.stack(
            [np.bincount(inverse, residual[word_indices]) for residual in residuals.T],
            1,
        )

        positions = np.setdiff1d(np.arange(len(labels)), text.bounds)
        before = forward[positions - 1]
        after = (potentials * backward)[positions]
        after /= ((before @ transitions) * after).sum(1, keepdims=True)
        transition_grad = observed[positions - 1].T @ observed[
            positions
        ] - transitions * (before.T @ after)
        all_rows = np.arange(len(self.labels))
        return [
            (feature_ids, feature_grad),
            (all_rows, features.listed.T @ residuals),
            (all_rows, transition_grad),
        ]

    def _features(self, vocabulary: pa.Array) -> WordFeatures:
        """Extract features, padding words with boundary markers that identify affix n-grams."""
        tokens = vocabulary.to_numpy(zero_copy_only=False)
        padded = (
            _BOUNDARY_CHAR
            + (2 * _BOUNDARY_CHAR).join(tokens)
            + _BOUNDARY_CHAR * (1 + _AFFIX_CHARS)
        )
        chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        bounds = words.lengths_to_offsets(lengths)
        num_chars = bounds[-1]
        remaining_chars = np.repeat(bounds[1:], lengths) - np.arange(num_chars)
        remaining_chars[np.repeat(lengths == 2, lengths)] = 0
        is_boundary = chars == ord(_BOUNDARY_CHAR)

        hashed = np.zeros((_AFFIX_CHARS + 1, num_chars), np.int32)
        ngram_hashes = np.zeros(num_chars, np.uint64)
        for offset in range(len(hashed)):
            ngram_hashes = (
                ngram_hashes + chars[offset : offset + num_chars]
            ) * words.GOLDEN_GAMMA
            is_valid = remaining_chars > offset
            if offset >= _NGRAM_CHARS:
                is_valid &= (
                    is_boundary[:num_chars] | is_boundary[offset : offset + num_chars]
                )
            hashed[offset] = (
                (ngram_hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32) + 1
            ) * is_valid
        lexicon_indices = pc.index_in(
            vocabulary, self.lexicon.cast(vocabulary.type)
        ).fill_null(-1)
        return WordFeatures(
            hashed, bounds, self.lexicon_labels[lexicon_indices.to_numpy()]
        )

    def _potentials(self, features: WordFeatures) -> np.ndarray:
        position_scores = sum(
            self.feature_weights.take(row, axis=0) for row in features.hashed
        )
        scores = np.add.reduceat(position_scores, features.bounds[:-1])
        scores = scores + features.listed @ self.lexicon_weights
        return np.exp(scores - scores.max(1, keepdims=True))


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute forward and backward messages for concatenated chains, each up to a scale factor.

    Both implementations are exact. The block scan is cubic in the number of labels and is used only
    when it is cheaper than looping over the longest chain, so the cost per word stays quadratic.
    """
    num_words, num_labels = potentials.shape
    is_scan_cheaper = num_words * num_labels**3 < _STEP_COST * np.diff(bounds).max(
        initial=0
    )
    return (
        _forward_backward_by_block if is_scan_cheaper else _forward_backward_by_chain
    )(potentials, bounds, transitions)


def _forward_backward_by_chain(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward one position at a time, vectorized over the unfinished chains."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    starts = bounds[:-1][longest_first]
    ends = bounds[1:][longest_first]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))
    forward = _normalise(potentials, 1)
    backward = np.ones_like(potentials)
    for step in range(1, len(num_active) - 1):
        fwd_pos = starts[: num_active[step]] + step
        bwd_pos = ends[: num_active[step]] - step
        forward[fwd_pos] = _normalise(
            forward[fwd_pos - 1] @ transitions * potentials[fwd_pos], 1
        )
        backward[bwd_pos - 1] = _normalise(
            backward[bwd_pos] * potentials[bwd_pos] @ transitions.T, 1
        )
    return forward, backward


def _forward_backward_by_block(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward as a scan, vectorized over about sqrt(n) blocks of sqrt(n) words.

    The first pass computes each block's transfer matrix. The second computes the per-word messages
    from the messages at the block boundaries.
    """
    num_words, num_labels = potentials.shape
    block_size = math.isqrt(num_words) + 1
    num_blocks = num_words // block_size + 1
    padded = np.ones((num_blocks * block_size, num_labels))
    padded[:num_words] = potentials
    emissions = np.ascontiguousarray(
        padded.reshape(num_blocks, block_size, num_labels).transpose(1, 2, 0)
    )
    is_chain_start = np.arange(num_blocks * block_size) >= num_words
    is_chain_start[bounds] = True
    is_chain_start = is_chain_start.reshape(num_blocks, block_size).T

    def propagate(message: np.ndarray, step: int, matrix: np.ndarray) -> np.ndarray:
        return np.where(
            is_chain_start[step], message.sum(-2, keepdims=True), matrix @ message
        )

    transfer = np.repeat(np.eye(num_labels)[:, :, None], num_blocks, 2)
    for step in range(block_size):
        transfer = _normalise(
            propagate(transfer, step, transitions.T) * emissions[step], (0, 1)
        )
    fwd_message, bwd_message = np.ones((2, num_labels, num_blocks))
    for block in range(1, num_blocks):
        fwd_message[:, block] = _normalise(
            fwd_message[:, block - 1] @ transfer[:, :, block - 1], 0
        )
        bwd_message[:, -block - 1] = _normalise(
            transfer[:, :, -block] @ bwd_message[:, -block], 0
        )

    forward = np.empty_like(emissions)
    backward = np.empty_like(emissions)
    for step in range(block_size):
        fwd_message = _normalise(
            propagate(fwd_message, step, transitions.T) * emissions[step], 0
        )
        forward[step] = fwd_message
    for step in reversed(range(block_size)):
        backward[step] = bwd_message
        bwd_message = _normalise(
            propagate(bwd_message * emissions[step], step, transitions), 0
        )
    return tuple(
        messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_words]
        for messages in (forward, backward)
    )


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis, keepdims=True)
