"""Filter a large table by a set of keys without shuffling the whole table.

A key set too large to broadcast is replaced by a Bloom filter of bounded size: a small table of
64-bit words, where each key sets three bits in one word. There are no false negatives. False
positives increase as the filter fills up, which adds work but does not affect results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.tuning import get_conf_bytes, estimated_bytes
from orderlake.settings import BROADCAST_BYTES

_AUTO_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", 10 * 1024 * 1024)

# Each broadcast hash table row has four words of overhead, so store a block of words per row.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * (_BLOCK_WORDS + 4)

# Compressed input bytes covered by one block, which works out to about five keys per word.
_FILE_BYTES_PER_BLOCK = 96 * _BLOCK_WORDS


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may occur in ``keys_df`` (null-safe) and the rest."""
    if _is_broadcastable(keys_df):
        filter_df = keys_df.select(F.col(key).alias("_key"))
        condition = F.col(key).eqNullSafe(F.col("_key"))
    else:
        filter_df, condition = _build_bloom_filter(keys_df, key)
    return df.join(filter_df, condition, "left_semi"), df.join(
        filter_df, condition, "left_anti"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` occurs in ``keys_df``, shuffling few unmatched rows."""
    if not _is_broadcastable(keys_df):
        df = df.join(*_build_bloom_filter(keys_df, key), "left_semi")
    return df.join(keys_df.select(key), key, "left_semi")


def _is_broadcastable(keys_df: DataFrame) -> bool:
    """Return whether the keys fit within Spark's auto-broadcast threshold."""
    return estimated_bytes(keys_df) <= get_conf_bytes(
        keys_df.sparkSession, *_AUTO_BROADCAST
    )


def _build_bloom_filter(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's blocks and the join condition that tests membership."""
    desired_blocks = estimated_bytes(keys_df) // _FILE_BYTES_PER_BLOCK
    num_blocks = max(
        min(desired_blocks, BROADCAST_BYTES.get(keys_df.sparkSession) // _BLOCK_BYTES),
        1,
    )
    key_hash = F.xxhash64(F.col(key).cast("string"))
    # Keep every column non-nullable so that the semi and anti joins can reuse one broadcast.
    block_index = F.coalesce(F.pmod(key_hash, F.lit(num_blocks)), F.lit(0))
    word_index = F.shiftright(key_hash, 40).bitwiseAND(_BLOCK_WORDS - 1).cast("int")
    # shiftleft uses only the lowest six bits of the shift distance.
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.shiftright(key_hash, n).cast("int")
        )
        for n in (46, 52, 58)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bitmasks_df = keys_df.select(
        block_index.alias("_block"), word_index.alias("place"), bitmask.alias("bits")
    )
    words = {
        f"_word{n}": F.coalesce(
            F.bit_or(F.when(F.col("place") == n, F.col("bits"))), F.lit(0)
        )
        for n in range(_BLOCK_WORDS)
    }
    filter_df = bitmasks_df.groupBy("_block").agg(
        *(word.alias(name) for name, word in words.items())
    )
    all_bits_set = F.get(F.array(*words), word_index).bitwiseAND(bitmask) == bitmask
    return F.broadcast(filter_df), (block_index == F.col("_block")) & all_bits_set
