"""Bloom filtering to identify, without shuffling them, rows that can skip a join or window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from clinlake.sinks.scratch import materialize

# The false positive rate is about 2% with 3 million inserted keys, and 20% with 10 million.
SLOTS = 2**19

Keys = Sequence[str | Column]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of at most ``SLOTS`` rows, so it can be broadcast regardless of key count.

    There are no false negatives. Callers must ensure false positives affect only performance, never the result.
    """

    slots: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Keys) -> BloomFilter:
        return cls._of_hashes(df.select(xxhash64(*keys).alias("hash")))

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Keys) -> BloomFilter:
        """Build a filter from the keys that occur in more than one row. Null is treated as a regular key."""
        return cls._of_hashes(
            df.groupBy(xxhash64(*keys).alias("hash")).count().filter("count > 1")
        )

    @classmethod
    def _of_hashes(cls, hashes: DataFrame) -> BloomFilter:
        slot, bitmask = _slot_and_bits(col("hash"))
        return cls(
            materialize(
                hashes.groupBy(slot.alias("_slot")).agg(bit_or(bitmask).alias("_bits")),
                "sieve",
            )
        )

    def flag(self, df: DataFrame, keys: Keys, flag_col: str) -> DataFrame:
        """Flag rows whose key might be in the filter. Key types must match those used to build it."""
        slot, bitmask = _slot_and_bits(xxhash64(*keys))
        joined = df.join(broadcast(self.slots), slot == col("_slot"), "left")
        return joined.withColumn(
            flag_col, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        ).drop("_slot", "_bits")

    def split(self, df: DataFrame, keys: Keys) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose key might be in the filter and rows whose key is definitely not."""
        flagged = self.flag(df, keys, "_passes")
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")


def _slot_and_bits(key_hash: Column) -> tuple[Column, Column]:
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return key_hash.bitwiseAND(SLOTS - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
