"""Filter a large table by a set of keys without shuffling or sorting the whole table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import join_on

BROADCAST_KEYS = 200_000
# Each key sets `BITS_PER_KEY` bits in one 64-bit word of a Bloom filter.
BITS_PER_KEY = 4
KEYS_PER_WORD = 6
MAX_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class KeySet:
    """The set of `key` values in `rows`, including null, with approximate cardinality `size`.

    Small sets are broadcast. For large sets, a bounded-size Bloom filter is broadcast instead, and
    only the rows that pass it are shuffled for an exact join. `size` and `is_distinct` affect only
    performance; `is_distinct` skips the deduplication shuffle when the keys are already unique.
    """

    rows: DataFrame
    key: str
    size: int
    is_distinct: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeySet":
        """Build a key set, counting keys eagerly since file size is a poor cardinality estimate."""
        return cls(df, key, df.agg(F.approx_count_distinct(key)).first()[0])

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in the set."""
        if self.size > BROADCAST_KEYS:
            df = self._likely(df, "left_semi")
        return self._exactly(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the set. `df` may be read twice."""
        if self.size <= BROADCAST_KEYS:
            return self._exactly(df, "left_anti")
        false_positives = self._exactly(self._likely(df, "left_semi"), "left_anti")
        return self._likely(df, "left_anti").union(false_positives)

    def _exactly(self, df: DataFrame, how: str) -> DataFrame:
        """Join on the exact keys. Only they are held in memory, so `df` may be arbitrarily skewed."""
        strategy = "broadcast" if self.size <= BROADCAST_KEYS else "shuffle_hash"
        keys_df = self.rows.select(self.key)
        keys_df = keys_df if self.is_distinct else keys_df.distinct()
        return join_on(df, keys_df.hint(strategy), how=how, null_safe=[self.key])

    def _likely(self, df: DataFrame, how: str) -> DataFrame:
        num_words = min(self.size // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        word_index = F.pmod(F.hash(self.key), F.lit(num_words))
        shifts = (
            f"shiftright(xxhash64(`{self.key}`), {6 * n}) & 63"
            for n in range(BITS_PER_KEY)
        )
        bitmask = F.expr(" | ".join(f"shiftleft(1L, int({shift}))" for shift in shifts))
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        return df.join(F.broadcast(bloom_filter), might_contain, how)
