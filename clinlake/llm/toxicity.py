"""Toxicity classification by compression distance, using a dictionary of toxic language.

One Zstandard dictionary is trained on toxic text and another on ordinary text. Most of a toxic document is
ordinary language, so the toxic dictionary is trained only on words associated with the toxic label, and its
compressor falls back on the ordinary dictionary for the rest. Every window of a document is compressed both ways.
A non-toxic window compresses to the same size; a toxic one is a few bytes smaller with the toxic dictionary. A
logistic regression, calibrated on all labelled documents, converts the number of windows that reach each savings
threshold into a probability.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    log1p,
    log2,
    sqrt,
    struct,
    transform,
    when,
)

from clinlake.llm.batches import map_text_chunks
from clinlake.llm.training import binary_labels, fit_logistic, collect_labelled_sample
from clinlake.operators.skew import lookup_join
from clinlake.sinks.scratch import materialize

WINDOW_WORDS = 8
SAVED_BYTES_THRESHOLDS = (2, 3, 4, 5)
DICTIONARY_BYTES = 2**16
SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 8 * 2**20

# A toxic stem must be at least this many times as frequent in toxic documents as in ordinary ones.
_MIN_LIFT = 10
_STEM_BYTES = (4, 5, 6, 7, 8)
_L2_PENALTY = 0.1
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Boundary markers make a whole short word a longer match than an accidental substring of a long word.
_WORD_START, _WORD_END = b"<(", b")>"
# Without padding, Zstandard would store barely compressible blocks raw, hiding small savings.
_PADDING = bytes(40)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def saving(self) -> Callable[[bytes], int]:
        """Return a function that computes how many bytes the toxic dictionary saves on a window."""
        compress_toxic = _make_compressor(self.toxic + self.ordinary)
        compress_ordinary = _make_compressor(self.ordinary)
        return lambda window: len(compress_ordinary(window)) - len(
            compress_toxic(window)
        )

    def window_counts(self, text: Column) -> Column:
        """Return an array of the total window count, then the count reaching each of ``SAVED_BYTES_THRESHOLDS``."""

        def count_windows(texts: pa.Array) -> pa.Array:
            compute_savings, counts = self.saving(), []
            for words in _tokenize(texts):
                windows = (
                    _encode_window(words[i : i + WINDOW_WORDS])
                    for i in range(0, len(words), WINDOW_WORDS)
                )
                saved_bytes = np.fromiter(map(compute_savings, windows), np.int64)
                counts.append(
                    [
                        len(saved_bytes),
                        *(saved_bytes[:, None] >= SAVED_BYTES_THRESHOLDS).sum(axis=0),
                    ]
                )
            return pa.array(counts, pa.list_(pa.int64()))

        return map_text_chunks(text, count_windows, "array<long>")


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it has no words."""
        return self.score_counts(self.dictionaries.window_counts(text))

    def score_counts(self, counts: Column) -> Column:
        """Return the toxicity probability from precomputed ``window_counts``."""
        log_odds = sum(
            weight * feature
            for weight, feature in zip(self.weights, _extract_features(counts))
        )
        return when(counts[0] > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents that have a row in ``labels`` (``doc_id, label``; 1 is toxic).

    The dictionaries are trained on a sample of at most ``max_documents`` and ``max_bytes`` per label. The
    thresholds are calibrated on every labelled document. Null labels are ignored, and without toxic examples the
    model classifies everything as non-toxic.
    """
    dictionaries = train_dictionaries(
        *collect_labelled_sample(docs, labels, max_documents, max_bytes, per_label=True)
    )
    labelled = _with_labels(docs.select("doc_id", "text"), labels)
    return ToxicityModel(
        dictionaries, _calibrate(labelled, dictionaries.window_counts(col("text")))
    )


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    *,
    carry: Sequence[str] = ("*",),
    threshold: float = 0.5,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Train on a partly labelled corpus and return ``row, score, predicted`` for each of its rows.

    The scores match ``fit_toxicity`` followed by ``score_toxicity``, but each text is compressed only once. The
    window counts are materialized alongside ``row``, a struct of the ``carry`` columns. Only the counts are joined
    to the labels, which avoids shuffling the text.
    """
    dictionaries = train_dictionaries(
        *collect_labelled_sample(docs, labels, max_documents, max_bytes, per_label=True)
    )
    counts = dictionaries.window_counts(col("text")).alias("counts")
    doc_counts = materialize(
        docs.select("doc_id", counts, struct(*carry).alias("row")), "window-counts"
    )
    labelled = _with_labels(doc_counts.drop("row"), labels)
    score = ToxicityModel(
        dictionaries, _calibrate(labelled, col("counts"))
    ).score_counts(col("counts"))
    return _with_prediction(doc_counts, score, threshold).select(
        "row", "score", "predicted"
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) to every row, without a shuffle.

    Scores depend only on the text, so null ids and duplicate rows are scored as usual. A text without words scores 0.
    """
    return _with_prediction(docs, model.score(col("text")), threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score(col("text")) < threshold)


def train_dictionaries(texts: pa.Array, labels: np.ndarray) -> CompressionDictionaries:
    """Train both dictionaries, then extend each with the words of its class that are still misclassified."""
    vocabularies: tuple[list[set[bytes]], ...] = ([], [])
    for index, words in _deduplicate_texts(texts).items():
        vocabularies[labels[index]].append(words)
    ordinary_freqs, toxic_freqs = (
        Counter(word for words in word_sets for word in words)
        for word_sets in vocabularies
    )
    toxic_words = _find_toxic_words(toxic_freqs, ordinary_freqs)

    toxic = _train_dictionary(
        [_encode_word_list(words & toxic_words) for words in vocabularies[1]]
    )
    toxic += _encode_word_list(
        word for word in toxic_words if _WORD_START + word + _WORD_END not in toxic
    )
    ordinary = _train_dictionary(
        [_encode_word_list(words - toxic_words) for words in vocabularies[0]]
    )
    compute_savings = CompressionDictionaries(toxic, ordinary).saving()
    false_positives = _encode_word_list(
        word
        for word in ordinary_freqs.keys() - toxic_words
        if compute_savings(_encode_window([word])) > 0
    )
    return CompressionDictionaries(toxic, false_positives + ordinary)


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(docs, binary_labels(labels), ["doc_id"], "inner")


def _with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _calibrate(labelled: DataFrame, counts: Column) -> tuple[float, ...]:
    """Fit logistic regression weights that predict each row's ``label`` from its window ``counts``."""
    # Round counts to powers of sqrt(2) so the histogram stays small regardless of corpus size.
    rounded = transform(
        counts, lambda count: F.round(F.pow(2, F.round(2 * log2(count + 1)) / 2)) - 1
    )
    histogram = (
        labelled.select(rounded.alias("counts"), "label")
        .groupBy("counts")
        .agg(F.sum("label"), F.count("*"))
    )
    bins = histogram.select(
        *histogram.columns[1:], *_extract_features(col("counts"))
    ).collect()

    # Add one ordinary pseudo-observation with zero counts so that the model defaults to non-toxic.
    table = np.array(
        [[0, 1, 1, *[0] * (1 + 2 * len(SAVED_BYTES_THRESHOLDS))], *sorted(bins)], float
    )
    return tuple(
        fit_logistic(table[:, 2:], table[:, 0], table[:, 1], _L2_PENALTY).tolist()
    )


def _extract_features(counts: Column) -> list[Column]:
    windows = counts[0]
    hits = [counts[1 + i] for i in range(len(SAVED_BYTES_THRESHOLDS))]
    return [
        lit(1.0),
        log1p(windows),
        *map(log1p, hits),
        *[sqrt(count / (windows + 1)) for count in hits],
    ]


def _tokenize(texts: pa.Array) -> Iterable[list[bytes]]:
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return (text.translate(_PUNCTUATION_TO_SPACE).split() for text in lowercased)


def _encode_window(words: Sequence[bytes]) -> bytes:
    return _WORD_START + (_WORD_END + _WORD_START).join(words) + _WORD_END + _PADDING


def _encode_word_list(words: Iterable[bytes]) -> bytes:
    """Encode words with boundary markers, one per line. Windows contain no newlines, so no match spans two words."""
    return b"".join(_WORD_START + word + _WORD_END + b"\n" for word in sorted(words))


def _deduplicate_texts(texts: pa.Array) -> dict[int, set[bytes]]:
    """Return word sets by text index, skipping texts whose three smallest shingle hashes overlap an earlier text's.

    Without deduplication, many copies of one toxic document would make all of its words look toxic.
    """
    seen_hashes = set()
    interned_words = {}
    words_by_index = {}
    for index, words in enumerate(_tokenize(texts)):
        shingle_hashes = {
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]))
            for start in range(len(words))
        }
        min_hashes = sorted(shingle_hashes)[:3]
        if seen_hashes.isdisjoint(min_hashes):
            words_by_index[index] = {
                interned_words.setdefault(word, word) for word in words
            }
        seen_hashes.update(min_hashes)
    return words_by_index


def _find_toxic_words(toxic_freqs: Counter, ordinary_freqs: Counter) -> set[bytes]:
    """Return the words with a stem that is significantly overrepresented in toxic documents."""
    if not toxic_freqs or not ordinary_freqs:
        return set()
    toxic_prior = toxic_freqs.total() / (toxic_freqs.total() + ordinary_freqs.total())

    def get_stems(word: bytes) -> set[bytes]:
        return {(word + b" ")[:length] for length in (*_STEM_BYTES, None)}

    def has_min_lift(toxic: int, ordinary: int, min_lift: float) -> bool:
        return toxic / toxic_prior >= min_lift * ordinary / (1 - toxic_prior)

    def log_likelihood_ratio(toxic: int, ordinary: int) -> float:
        classes = ((toxic, toxic_prior), (ordinary, 1 - toxic_prior))
        return sum(
            freq * math.log(freq / (toxic + ordinary) / prior)
            for freq, prior in classes
            if freq
        )

    toxic_stem_freqs = Counter()
    ordinary_stem_freqs = Counter()
    for word_freqs, stem_freqs in (
        (toxic_freqs, toxic_stem_freqs),
        (ordinary_freqs, ordinary_stem_freqs),
    ):
        for word, doc_freq in word_freqs.items():
            for stem in get_stems(word):
                stem_freqs[stem] += doc_freq
    significant_stems = {
        stem
        for stem, freq in toxic_stem_freqs.items()
        if has_min_lift(freq, ordinary_stem_freqs[stem], _MIN_LIFT)
        and log_likelihood_ratio(freq, ordinary_stem_freqs[stem])
        > math.log(len(toxic_stem_freqs))
    }
    return {
        word
        for word, freq in toxic_freqs.items()
        if has_min_lift(freq, ordinary_freqs[word], _MIN_LIFT / 2)
        and not significant_stems.isdisjoint(get_stems(word))
    }


def _train_dictionary(samples: list[bytes]) -> bytes:
    samples = [sample for sample in samples if sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=48, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on: fall back to using the raw samples as the dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # Search deeply to find a word anywhere in the dictionary, and skip short matches, which only add noise.
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=6,
        hash_log=18,
        chain_log=17,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=settings
    ).compress
