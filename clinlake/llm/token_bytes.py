"""Binary encoding of token ids as ``struct<width, data>``: two bytes per id where they fit, otherwise four.

Arrays of ids compress poorly in shuffles. This encoding halves their size and lets the JVM handle each document as
a single value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length

from clinlake.llm.batches import limit_arrow_batch_size

_TYPE_BY_WIDTH = {2: "<u2", 4: "<i4"}


def encode_token_ids(ids: Column) -> Column:
    """Encode an array of 32-bit token ids as bytes. Null is treated as empty."""

    @arrow_udf("struct<width: int, data: binary>")
    def ids_to_bytes(documents: pa.Array) -> pa.Array:
        values = documents.flatten().to_numpy()
        width = 4 if (values >> 16).any() else 2
        end_offsets = np.cumsum(documents.value_lengths().fill_null(0).to_numpy())
        data = [
            part.tobytes()
            for part in np.split(values.astype(_TYPE_BY_WIDTH[width]), end_offsets)[:-1]
        ]
        fields = [
            pa.array([width] * len(data), pa.int32()),
            pa.array(data, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["width", "data"])

    limit_arrow_batch_size(SparkSession.active())
    return ids_to_bytes(ids.cast("array<int>"))


def count(tokens: Column) -> Column:
    return (octet_length(tokens["data"]) / tokens["width"]).cast("long")


def slice_tokens(tokens: Column, start: Column, length: Column) -> Column:
    """Return ``length`` tokens beginning at the zero-based index ``start``."""
    byte_offset, byte_length = (
        (num_tokens * tokens["width"]).cast("int") for num_tokens in (start, length)
    )
    return tokens.withField("data", tokens["data"].substr(byte_offset + 1, byte_length))


def concat_and_pad_ids(chunks: Column, capacity: Column, padding_id: int) -> Column:
    """Decode and concatenate an array of token chunks, padding to ``capacity``. Null chunks are treated as empty."""

    @arrow_udf("array<int>")
    def bytes_to_ids(sequences: pa.Array, capacities: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(capacities.to_numpy()))
        ids = np.full(offsets[-1], padding_id, np.int32)
        for buffer, sequence in zip(np.split(ids, offsets[1:]), sequences.to_pylist()):
            for chunk in filter(None, sequence):
                chunk_ids = np.frombuffer(chunk["data"], _TYPE_BY_WIDTH[chunk["width"]])
                buffer[: len(chunk_ids)] = chunk_ids
                buffer = buffer[len(chunk_ids) :]
        return pa.ListArray.from_arrays(offsets, ids)

    limit_arrow_batch_size(SparkSession.active())
    return bytes_to_ids(chunks, capacity)
