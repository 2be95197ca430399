"""Token counts and ids from a byte-level BPE vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from clinlake.llm.batches import map_text_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's own tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No token runs from a word into the white space after it, so a long text can be encoded in parts that end there.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?=[ \n]))|.{1,16384}", re.DOTALL)


class Tokenizer:
    """Reads the ranks at ``path``, by default ``DEFAULT_VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names.

    A document is its tokens followed by ``end_of_text``; a null or empty one has no tokens at all. A word of over
    16,384 characters is encoded in parts of that length, because merging takes more than linear time.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        entries = map(bytes.split, path.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = None
        self.end_of_text = len(self._ranks)

    def count(self, text: Column) -> Column:
        def count(texts: pa.Array) -> pa.Array:
            return pa.array(
                [sum(map(len, self._encode(text))) for text in texts.to_pylist()],
                pa.int64(),
            )

        return map_text_chunks(text, count, "long")

    def ids(self, text: Column) -> Column:
        def ids(texts: pa.Array) -> pa.Array:
            documents = [
                list(chain.from_iterable(self._encode(text)))
                for text in texts.to_pylist()
            ]
            return pa.array(documents, pa.list_(pa.int32()))

        return map_text_chunks(text, ids, "array<int>")

    def _encode(self, text: str) -> Iterator[list[int]]:
        """Runs in tasks only, each of which builds its own encoder."""
        if self._encoding is None:
            settings = {
                "pat_str": SPLIT_PATTERN,
                "mergeable_ranks": self._ranks,
                "special_tokens": {},
            }
            self._encoding = tiktoken.Encoding("bpe", **settings)
        return chain(
            map(self._encoding.encode_ordinary, _CHUNK_PATTERN.findall(text)),
            [[self.end_of_text]] if text else [],
        )
