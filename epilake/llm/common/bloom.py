"""Bloom filters built from native DataFrame functions, used to avoid shuffling most rows.

Each value hashes to one block and four of its 21 slots. In the counting filter, a block is a long
with three bits per slot, so per-task filters can be merged with ``sum``. For broadcasting, each
slot is reduced to one bit and the blocks are folded into a bounded number of words.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    pmod,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from epilake.functions.columns import alias_columns
from epilake.sources.scratch import materialize

_BITS_PER_SLOT = 3
_SLOTS_PER_WORD = 21
_SLOTS_PER_VALUE = 4
_SLOT_LOW_BITS_MASK = sum(1 << _BITS_PER_SLOT * slot for slot in range(_SLOTS_PER_WORD))

# Bytes budgeted per word against each limit. Actual memory use is about a tenth of this.
_BYTES_PER_WORD = {
    "spark.driver.memory": 512,
    "spark.executor.memory": 512,
    "spark.driver.maxResultSize": 48,
}
# Spark limits broadcasts to 8 GB.
_MAX_WORDS = 1 << 26


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter sizing. An undersized filter shuffles more rows but does not affect results.

    ``words`` caps the number of broadcast rows, each of two longs. At six values per word, the
    false positive rate is about 1 in 40. ``blocks`` should exceed the number of rows counted.
    Empty words and blocks take no space.
    """

    words: int
    blocks: int = 1 << 38

    @classmethod
    def fitting(cls, spark: SparkSession) -> "BloomFilter":
        """Return the largest filter that fits the session's memory settings with ample headroom."""
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        word_limits = (
            parse_bytes(spark.conf.get(key, "1g")) // n
            for key, n in _BYTES_PER_WORD.items()
        )
        return cls(min([_MAX_WORDS, *filter(None, word_limits)]))

    def of_values(self, df: DataFrame, value: Column) -> DataFrame:
        """Build the words of a filter containing every value."""
        return self._folded(self._located(df, value), col("ones"))

    def of_repeats(self, df: DataFrame, value: Column) -> DataFrame:
        """Build the words of a filter for duplicates, from the slots counted more than once."""
        agg_exprs = alias_columns(
            counters=try_sum("ones"), used=bit_or("ones"), added=count("*")
        )
        blocks_df = (
            self._located(df, value)
            .groupBy("block")
            .agg(*agg_exprs)
            .filter("added > 1")
        )
        high_bits = shiftright("counters", 1).bitwiseOR(shiftright("counters", 2))
        may_overflow = col("added") >= 1 << _BITS_PER_SLOT
        duplicate_mask = when(may_overflow, col("used")).otherwise(
            high_bits.bitwiseAND(_SLOT_LOW_BITS_MASK)
        )
        return self._folded(blocks_df, duplicate_mask)

    def split(
        self, df: DataFrame, value: Column, words_df: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Split rows into those whose value is definitely not in the filter and possible matches."""
        hashed_df = self._located(df, value).withColumn("word", self._word())
        probed_df = hashed_df.join(broadcast(words_df), "word", "left")
        probe_mask = self._in_word("ones")
        might_contain = col("bits").bitwiseAND(probe_mask).eqNullSafe(probe_mask)
        return tuple(
            probed_df.filter(condition).select(df.columns)
            for condition in (~might_contain, might_contain)
        )

    def _located(self, df: DataFrame, value: Column) -> DataFrame:
        """Add each value's ``block`` index and ``ones``, a bitmask with its slots set to one."""
        slot_hashes = (xxhash64("hash", lit(n)) for n in range(_SLOTS_PER_VALUE))
        slots = (pmod(slot_hash, lit(_SLOTS_PER_WORD)) for slot_hash in slot_hashes)
        slot_masks = (
            _shift_left(lit(1).cast("long"), slot * _BITS_PER_SLOT) for slot in slots
        )
        location_cols = {
            "block": pmod("hash", lit(self.blocks)),
            "ones": reduce(lambda acc, mask: acc.bitwiseOR(mask), slot_masks),
        }
        return df.withColumn("hash", xxhash64(value)).withColumns(location_cols)

    def _folded(self, blocks_df: DataFrame, mask: Column) -> DataFrame:
        bits = bit_or(self._in_word(mask)).alias("bits")
        return materialize(
            blocks_df.groupBy(self._word().alias("word")).agg(bits), "bloom"
        )

    def _word(self) -> Column:
        return col("block") % self.words

    def _in_word(self, mask: Column | str) -> Column:
        """Shift a block's mask to its offset in the word. At one bit per slot, three blocks fit."""
        return _shift_left(mask, floor(col("block") / self.words) % _BITS_PER_SLOT)


def _shift_left(value: Column | str, bits: Column) -> Column:
    return call_function("shiftleft", value, bits.cast("int"))
