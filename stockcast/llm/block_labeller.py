"""A recurrent network that separates main content from boilerplate (Leonhardt et al., 2020).

It processes a page's leaf nodes in both directions. Each leaf is encoded as its tag path flags,
the mean of the learned embeddings of its hashed words, and its length.

Training labels come from semantic markup. That markup is often masked during training, so the
model also learns to classify leaves from their order, links, lengths and words alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stockcast.llm import words
from stockcast.llm.bilstm import BiLstm, sigmoid
from stockcast.llm.html_leaves import (
    BOILERPLATE_MASK,
    LANDMARK_MASK,
    MARK_BITS,
    Leaves,
    parse_leaves,
)
from stockcast.llm.page_layouts import generate_pages

UNKNOWN = -1

_WORD_BUCKETS = 4096
_WORD_FEATURES = 8
_HIDDEN_UNITS = 20
_AUGMENTED_LAYOUTS = 1200
_STEPS = 400
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.03
_WORD_DECAY = 1.0
# One feature per tag path flag, followed by "any landmark" and "any boilerplate" indicators.
_PATH_FEATURES = [*MARK_BITS.values(), LANDMARK_MASK, BOILERPLATE_MASK]
# Initial logit weights for those two indicators, so the model starts out relying on the markup.
_MARKUP_WEIGHTS = (5.0, -16.0)


@dataclass(frozen=True)
class _Encoded:
    """Leaf features. Leaf ``i`` has word buckets ``buckets[starts[i]:starts[i] + counts[i]]``."""

    paths: np.ndarray
    shapes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, leaves: Leaves) -> "_Encoded":
        tokens = words.split_words(pa.array(leaves.texts, pa.large_string()))
        scaled_lengths = np.tanh(np.log(leaves.lengths() / 40) / 2)
        shapes = np.stack(
            [2 * scaled_lengths, leaves.opens, np.ones_like(scaled_lengths)], 1
        )
        buckets = (tokens.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int32)
        return cls(
            leaves.paths, shapes, tokens.bounds[:-1], np.diff(tokens.bounds), buckets
        )

    def take(self, rows: np.ndarray, drop_mask: np.ndarray) -> "_Encoded":
        """Select the leaves at ``rows`` and clear the path flags set in ``drop_mask``."""
        counts = self.counts[rows]
        buckets = self.buckets[words.concat_ranges(self.starts[rows], counts)]
        starts = words.lengths_to_offsets(counts)[:-1]
        return _Encoded(
            self.paths[rows] & ~drop_mask, self.shapes[rows], starts, counts, buckets
        )

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        """Build one feature row per leaf: mean word embedding first, path features last."""
        sums = [
            np.add.reduceat(row.take(self.buckets), self.starts) for row in embeddings
        ]
        path_flags = (self.paths[:, None] & _PATH_FEATURES) > 0
        return np.hstack(
            [(sums / self.counts).T, self.shapes, path_flags], dtype=np.float32
        )


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its word embeddings, one column per hash bucket (0.2 MB in total)."""

    network: BiLstm
    word_vectors: np.ndarray

    def scores(self, leaves: Leaves) -> np.ndarray:
        """Return the probability that each leaf's block is main content."""
        if not leaves.texts:
            return np.zeros(0)
        logits = self.network.logits(
            _Encoded.of(leaves).inputs(self.word_vectors), leaves.bounds
        )
        return leaves.block_means(sigmoid(logits))


def markup_labels(leaves: Leaves) -> np.ndarray:
    """Label each leaf from its block's markup: 1 for main content, 0 for boilerplate, or UNKNOWN.

    Main content is the non-boilerplate text inside a story landmark, falling back to the main
    region. A landmark is used only if it contains most of the page's non-boilerplate text.
    """

    def has_flags(mask: int) -> np.ndarray:
        return leaves.block_means((leaves.paths & mask) > 0) > 0.5

    is_candidate = ~has_flags(BOILERPLATE_MASK)
    page_ids = np.arange(len(leaves.bounds) - 1).repeat(np.diff(leaves.bounds))
    lengths = leaves.lengths() * is_candidate
    labels = np.where(is_candidate, UNKNOWN, 0)
    for in_landmark in (has_flags(MARK_BITS["main"]), has_flags(MARK_BITS["story"])):
        is_reliable = 2 * np.bincount(page_ids, lengths * in_landmark) > np.bincount(
            page_ids, lengths
        )
        labels = np.where(is_reliable[page_ids], is_candidate & in_landmark, labels)
    return labels


def train(sample: Leaves, labels: np.ndarray, seed: int = 0) -> BlockLabeller:
    """Train a labeller with Adam on labelled pages plus synthetic pages built from their words."""
    synthetic = parse_leaves(
        generate_pages(" ".join(sample.texts).split(), _AUGMENTED_LAYOUTS, seed)
    )
    leaves = Leaves(
        sample.texts + synthetic.texts,
        np.concatenate([sample.paths, synthetic.paths]),
        np.concatenate([sample.opens, synthetic.opens]),
        np.concatenate([sample.bounds[:-1], synthetic.bounds + len(sample.texts)]),
    )
    labels = np.concatenate([labels, markup_labels(synthetic)])
    encoded = _Encoded.of(leaves)

    rng = np.random.default_rng(seed)
    input_size = _WORD_FEATURES + encoded.shapes.shape[1] + len(_PATH_FEATURES)
    network = BiLstm.untrained(input_size, _HIDDEN_UNITS, rng)
    network.direct[-len(_MARKUP_WEIGHTS) :] = _MARKUP_WEIGHTS
    model = BlockLabeller(
        network, np.zeros((_WORD_FEATURES, _WORD_BUCKETS), np.float32)
    )
    params = [*vars(model.network).values(), model.word_vectors]
    moments = [np.zeros((2, *param.shape), np.float32) for param in params]
    for step in range(1, _STEPS + 1):
        page_ids = rng.integers(len(leaves.bounds) - 1, size=_PAGES_PER_STEP)
        page_sizes = np.diff(leaves.bounds)[page_ids]
        rows = words.concat_ranges(leaves.bounds[page_ids], page_sizes)
        batch = encoded.take(rows, _mark_dropout(encoded.paths[rows], page_sizes, rng))
        gradients = _gradients(
            model, batch, words.lengths_to_offsets(page_sizes), labels[rows]
        )
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / _STEPS))
        for param, (mean, mean_square), gradient in zip(
            params, moments, gradients, strict=True
        ):
            mean += (gradient - mean) / min(step, 10)
            mean_square += (gradient**2 - mean_square) / min(step, 100)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-6)
        params[-1] *= 1 - learning_rate * _WORD_DECAY
    return model


def _mark_dropout(
    paths: np.ndarray, page_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of path flags to drop from each leaf.

    A random third of pages lose their landmark flags. Independently, a third lose the boilerplate
    flags outside any remaining landmark.
    """
    drop_landmarks, drop_boilerplate = (
        rng.random((2, len(page_sizes))) < 1 / 3
    ).repeat(page_sizes, 1)
    is_outside = drop_landmarks | (paths & LANDMARK_MASK == 0)
    return (
        drop_landmarks * LANDMARK_MASK
        | (drop_boilerplate & is_outside) * BOILERPLATE_MASK
    )


def _gradients(
    model: BlockLabeller, batch: _Encoded, offsets: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    inputs = batch.inputs(model.word_vectors)
    sample_weights = (labels != UNKNOWN) / len(labels)
    d_weights, d_inputs = model.network.gradients(
        inputs, offsets, labels, sample_weights
    )
    d_words = (d_inputs[:, :_WORD_FEATURES].T / batch.counts).repeat(batch.counts, 1)
    d_embeddings = [
        np.bincount(batch.buckets, d_feature, _WORD_BUCKETS) for d_feature in d_words
    ]
    return [*vars(d_weights).values(), np.stack(d_embeddings)]
