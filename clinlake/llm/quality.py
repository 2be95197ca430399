"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. Its emission score is a weighted sum of its own features and those of
the previous and next lines, and a transition weight rewards adjacent lines with the same label. The forward-backward
algorithm gives each line's marginal probability of being good; a document's score is their mean, weighted by line
length. See Lafferty, McCallum and Pereira, "Conditional random fields" (2001).

Training needs only document-level labels. Lines inherit their document's label, and each chain concatenates several
documents so that the model also sees label transitions within a sequence.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinlake.llm.batches import (
    iter_chunks,
    flatten_to_bytes,
    map_text_chunks,
    find_word_bounds,
)
from clinlake.llm.training import collect_labelled_sample, minimise, sigmoid

# The fraction of a line in each character class is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t",
)
_SENTENCE_ENDS = list(b".!?\"'")
_SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_L2_PENALTY = 0.05
_TEXTS_PER_CHAIN = 8


@dataclass(frozen=True)
class LineFeatures:
    """The text index, line number, byte length and features of each non-blank line in a batch of texts."""

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    agreement: float

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's marginal probability of being good, conditioned on its whole text."""
        chains = ChainBatch(lines.text)
        emissions = chains.with_neighbours(lines.features) @ self.weights
        forward, backward = chains.sweeps(emissions, self.agreement)
        return sigmoid(forward + backward - emissions)

    def judge(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        good_probs = self.marginals(lines)
        good_bytes, total_bytes = (
            np.bincount(lines.text, lines.length * weight, len(texts))
            for weight in (good_probs, 1)
        )
        offsets = np.searchsorted(
            lines.text[good_probs < 0.5], np.arange(len(texts) + 1)
        )
        bad_lines = pa.ListArray.from_arrays(
            offsets, pa.array(lines.number[good_probs < 0.5], pa.int32())
        )
        return pa.StructArray.from_arrays(
            [good_bytes / np.maximum(total_bytes, 1), bad_lines], ["score", "bad_lines"]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit a model on at most ``max_documents`` and ``max_bytes`` of the documents in ``labels`` (``doc_id, label``).

    Label 1 means good, and null labels are ignored. With no training examples, every line gets probability 0.5.
    """
    return train_crf(*collect_labelled_sample(docs, labels, max_documents, max_bytes))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``bad_lines`` (zero-based), without a shuffle.

    Scores depend only on the text, so null ids and duplicate rows are scored normally. Null or blank text scores 0.
    """
    result = map_text_chunks(
        col("text"), model.judge, "struct<score: double, bad_lines: array<int>>"
    )
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "bad_lines": result["bad_lines"],
        }
    )


def train_crf(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood of the line labels."""
    index_chunks, features, chunk_offset = [], [], 0
    for chunk in iter_chunks(texts):
        lines = extract_line_features(chunk)
        index_chunks.append(chunk_offset + lines.text)
        features.append(lines.features)
        chunk_offset += len(chunk)
    text_index = np.concatenate(index_chunks)
    chains = ChainBatch(text_index // _TEXTS_PER_CHAIN)
    line_labels = labels[text_index]
    design_matrix = chains.with_neighbours(np.vstack(features))
    pair_starts = np.flatnonzero(~chains.is_last)
    same_label_pairs = np.sum(line_labels[pair_starts] == line_labels[pair_starts + 1])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = design_matrix @ parameters[:-1]
        transition_weight = parameters[-1]
        forward, backward = chains.sweeps(emissions, transition_weight)
        log_partition = np.logaddexp(transition_weight * ~chains.is_last, forward).sum()
        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        expected_pairs = sigmoid(
            transition_weight
            + np.logaddexp(0, left + right)
            - np.logaddexp(left, right)
        ).sum()
        gradient = np.append(
            (sigmoid(forward + backward - emissions) - line_labels) @ design_matrix,
            expected_pairs - same_label_pairs,
        )
        loss = (
            log_partition
            - line_labels @ emissions
            - transition_weight * same_label_pairs
        )
        return (
            loss + _L2_PENALTY / 2 * parameters @ parameters,
            gradient + _L2_PENALTY * parameters,
        )

    parameters = minimise(objective, design_matrix.shape[1] + 1)
    return QualityModel(parameters[:-1], float(parameters[-1]))


class ChainBatch:
    """A batch of concatenated line chains. Inference is vectorised across chains, one position per step."""

    def __init__(self, chain_ids: np.ndarray):
        index = np.arange(len(chain_ids))
        from_start = index - np.searchsorted(chain_ids, chain_ids)
        from_end = np.searchsorted(chain_ids, chain_ids, "right") - 1 - index
        self.is_first = from_start == 0
        self.is_last = from_end == 0
        self._steps = {
            -1: self._by_position(from_start),
            1: self._by_position(from_end),
        }

    @staticmethod
    def _by_position(position: np.ndarray) -> list[np.ndarray]:
        return np.split(
            np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))
        )[1:-1]

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: current, previous and next line features, chain boundary flags and an intercept."""
        prev_features = np.roll(features, 1, axis=0) * ~self.is_first[:, None]
        next_features = np.roll(features, -1, axis=0) * ~self.is_last[:, None]
        return np.column_stack(
            [
                features,
                prev_features,
                next_features,
                self.is_first,
                self.is_last,
                np.ones(len(features)),
            ]
        )

    def sweeps(
        self, emissions: np.ndarray, transition_weight: float
    ) -> list[np.ndarray]:
        """Return each line's forward and backward log odds of being good. Both include its own emission score."""
        results = []
        for neighbour_offset, steps in self._steps.items():
            log_odds = emissions.copy()
            for lines in steps:
                incoming = log_odds[lines + neighbour_offset]
                log_odds[lines] += np.logaddexp(
                    0, incoming + transition_weight
                ) - np.logaddexp(transition_weight, incoming)
            results.append(log_odds)
        return results


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split the texts into lines and compute language-independent features for each non-blank line."""
    data, offsets = flatten_to_bytes(texts)
    starts, ends = find_word_bounds(data)
    newlines = np.flatnonzero(data == ord("\n"))
    cumulative_words = np.searchsorted(starts, newlines)
    line_index = np.flatnonzero(np.diff(cumulative_words, prepend=0))
    word_counts = np.diff(cumulative_words[line_index], prepend=0)
    first_word = cumulative_words[line_index] - word_counts
    last_word = cumulative_words[line_index] - 1
    length = ends[last_word] - starts[first_word]
    text_index = np.searchsorted(offsets, newlines[line_index], "right") - 1

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    num_classes = len(_CHARACTER_CLASSES) + 1
    raw_lengths = np.diff(newlines, prepend=-1)
    bins = (
        np.repeat(np.arange(len(newlines)) * num_classes, raw_lengths)
        + byte_to_class[data]
    )
    class_fractions = (
        np.bincount(bins, minlength=len(newlines) * num_classes).reshape(
            -1, num_classes
        )[line_index, 1:]
        / raw_lengths[line_index, None]
    )

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.cumsum(mask)[last_word], prepend=0) / word_counts

    word_hashes = _hash_words(data, starts, ends) + np.repeat(
        text_index, word_counts
    ).astype(np.uint64)
    features = [
        np.sqrt(class_fractions),
        np.log(length) / 5,
        np.log(length / word_counts) / 2,
        compute_word_fraction(ends - starts <= _SHORT_WORD_BYTES),
        compute_word_fraction(np.diff(word_hashes, prepend=~word_hashes[:1]) == 0),
        compute_word_fraction(
            _ends_repeated_trigram(word_hashes, np.repeat(text_index, word_counts))
        ),
        byte_to_class[data[starts[first_word]]] == 1,
        np.isin(data[ends[last_word] - 1], _SENTENCE_ENDS),
    ]
    return LineFeatures(
        text_index,
        line_index - np.searchsorted(newlines, offsets[text_index]),
        length,
        np.column_stack(features),
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its length and first eight bytes."""
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = (ends - starts).astype(np.uint64)
    unused_bits = 8 * (8 - np.minimum(lengths, 8))
    return (
        (byte_windows[starts] << unused_bits >> unused_bits) * _HASH_MULTIPLIER
        + lengths
    ) * _HASH_MULTIPLIER


def _ends_repeated_trigram(
    word_hashes: np.ndarray, text_index: np.ndarray
) -> np.ndarray:
    """Flag each word that ends a trigram occurring more than once in the same text."""
    ends = 2 + np.flatnonzero(text_index[2:] == text_index[:-2])
    trigrams = (
        word_hashes[ends - 2] * _HASH_MULTIPLIER + word_hashes[ends - 1]
    ) * _HASH_MULTIPLIER + word_hashes[ends]
    _, trigram_index, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[ends] = counts[trigram_index] > 1
    return is_repeated
