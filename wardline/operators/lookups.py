"""Join helpers that preserve parallelism when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import shuffle_partitions
from wardline.sources.sizes import is_broadcastable

SALT = "_lookup_salt"
SALTS_PER_PARTITION = 4
# Number of 64-bit words in the Bloom filter (4 MB total).
FILTER_WORDS = 1 << 19


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    The lookup table is broadcast if it is known to be small. Otherwise ``df`` is salted by hashing
    its ``spread`` columns, and lookup rows are replicated only to the salts seen for their key: a rare
    key needs one copy, while a hot key is distributed across all tasks. No session config is required.

    ``how`` is inner, left, semi or anti. The join keys and ``spread`` columns of ``df`` are evaluated
    twice, so they must be deterministic.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted = df.withColumn(SALT, F.pmod(F.xxhash64(*spread), F.lit(num_salts)))
    salted_lookup = (
        salted.select(*join_keys, SALT).distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, SALT], how).drop(SALT)


def split_by_key_membership(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible key matches in ``other`` and definite non-matches.

    Key types must match on both sides. The keys of ``other`` are broadcast as a Bloom filter of bounded
    size, so more keys mean more false positives in the first output. Rows with the same key always
    go to the same output.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
        )
        for offset in (0, 6)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = other.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(bitmask).alias("_filter_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("_filter_word"), "left"
    ).drop("_filter_word")
    might_contain = F.col("_filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_contain).drop("_filter_bits"), probed.filter(
        ~might_contain
    ).drop("_filter_bits")
