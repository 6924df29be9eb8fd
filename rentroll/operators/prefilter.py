"""Prefilter wide rows during the scan to avoid shuffling them in a join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BITMAP_WORDS = 1 << 22  # 64-bit words, 32 MB in total.


def build_bitmap_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose ``keys`` occur in ``keys_df``, plus some false positives.

    Like a single-hash Bloom filter, it looks up the key hash in a bitmap of bounded size. The false positive rate is
    about 1 in 64, and rises once ``keys_df`` has millions of keys.
    """
    key_hash = F.xxhash64(*keys)
    hashes_by_word = keys_df.select(key_hash.alias("hashed")).groupBy(
        F.pmod(F.shiftright("hashed", 6), _MAX_BITMAP_WORDS)
    )
    word_table = hashes_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(hashed & 63)))")
    ).toArrow()
    word_indices, words = (column.to_numpy() for column in word_table.columns)
    bitmap = np.zeros(
        min(1 << len(word_indices).bit_length(), _MAX_BITMAP_WORDS), "<i8"
    )
    np.bitwise_or.at(bitmap, word_indices % len(bitmap), words)
    # Use a scalar subquery rather than a literal so the bitmap is not printed in every query plan string.
    bitmap_df = keys_df.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap.tobytes()]})
    )
    byte = F.substring(
        bitmap_df.scalar(),
        F.pmod(F.shiftright(key_hash, 3), bitmap.nbytes).cast("int") + 1,
        1,
    )
    return (
        F.bit_get(
            F.conv(F.hex(byte), 16, 10).cast("int"), key_hash.bitwiseAND(7).cast("int")
        )
        == 1
    )
