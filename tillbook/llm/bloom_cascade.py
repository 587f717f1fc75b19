"""Exact set membership as a column expression, for keys from a known universe.

The first Bloom filter stores the included keys, the second stores the first's false positives among
the excluded keys, the third stores the second's false positives among the included keys, and so on
until none remain (Larisch et al., "CRLite", 2017). A key is a member if it matches an odd number of
consecutive filters, starting from the first. The size grows with the number of included keys, but
only logarithmically with the universe.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from tillbook.sources.scratch import materialize_with_count

# Enough for several million included keys.
MAX_BYTES = 2**24


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with `hashes` hash functions and a bit array stored as 64-bit `words`."""

    seed: int
    hashes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, seed: int, hashes: int, size: int) -> "BloomFilter":
        """Build a filter of `size` words from the `key` column, setting bits on the executors."""
        empty_filter = cls(seed, hashes, [0] * size)
        bits = keys.select(explode(empty_filter._bits(col("key"))).alias("bit"))
        merged = bits.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(1L << int(bit & 63))")
        )
        words = dict(merged.collect())
        return cls(seed, hashes, [words.get(i, 0) for i in range(size)])

    def may_contain(self, key: Column) -> Column:
        # A JSON string constant-folded to an array is much cheaper to plan than a literal per word.
        words = from_json(lit(json.dumps(self.words)), "array<long>")

        def is_set(bit: Column) -> Column:
            word = words[shiftright(bit, 6).cast("int")]
            return getbit(word, bit.bitwiseAND(63).cast("int")) == 1

        return forall(self._bits(key), is_set)

    def _bits(self, key: Column) -> Column:
        seed = lit(self.seed)
        num_bits = lit(64 * len(self.words))
        hash_indices = sequence(lit(1), lit(self.hashes))
        return transform(hash_indices, lambda i: pmod(xxhash64(seed, i, key), num_bits))


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def separating(
        cls,
        included: DataFrame,
        excluded: DataFrame,
        max_bytes: int = MAX_BYTES,
        error_rate: float = 1 / 32,
    ) -> "BloomCascade":
        """Build a cascade separating two disjoint DataFrames of distinct, non-null `key` values.

        Each level is sized for a false positive rate of at most about `error_rate`, and for no more
        false positives than the number of keys it stores. The cascade is sent to every task, so
        exceeding `max_bytes` raises ValueError.
        """
        levels: list[BloomFilter] = []
        (positives, num_positives), (negatives, num_negatives) = (
            (keys, keys.count()) for keys in (included, excluded)
        )
        while num_positives:
            num_hashes = max(
                1,
                math.ceil(
                    math.log2(max(1 / error_rate, num_negatives / num_positives))
                ),
            )
            num_words = math.ceil(num_positives * num_hashes / math.log(2) / 64)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise ValueError(
                    f"the list needs a cascade of over {max_bytes} bytes; split it"
                )
            levels.append(BloomFilter.of(positives, len(levels), num_hashes, num_words))
            false_positives = materialize_with_count(
                negatives.filter(levels[-1].may_contain(col("key")))
            )
            (positives, num_positives), (negatives, num_negatives) = false_positives, (
                positives,
                num_positives,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether `key` is included. The result is undefined for keys outside the universe."""
        miss_results = [
            when(~level.may_contain(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        ]
        return coalesce(*miss_results, lit(len(self.levels) % 2 == 1))
