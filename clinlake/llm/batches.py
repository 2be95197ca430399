"""Vectorized text metrics over Arrow batches, computed with NumPy in chunks of about 1 MB."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
CHUNK_BYTES = 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one.

    Several copies of a batch are held off-heap at once, and text columns easily reach Spark's default of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, so that working memory scales with chunk size rather than batch size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts.slice(start, end - start)


def map_text_chunks(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. It must return one value per text. Nulls become empty strings."""

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return process_batch(coalesce(text, lit("")))


def flatten_to_bytes(
    texts: pa.Array, prefix: str = "", suffix: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated UTF-8 bytes and their n + 1 offsets."""
    joined = pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(joined) + 1).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace. ``data`` must end in whitespace."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        return pa.array(np.diff(np.searchsorted(find_word_bounds(data)[0], offsets)))

    return map_text_chunks(text, count_words, "long")
