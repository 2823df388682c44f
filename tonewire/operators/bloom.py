"""Bloom filtering of rows against a large key set, without shuffling the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the filter table, at 12 bytes each.
MAX_WORDS = 1 << 22
BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``lookup`` on ``keys``.

    Builds and broadcasts a blocked Bloom filter of the lookup keys, as a table of 64-bit words.
    The false positive rate is 1% at 20 million keys and increases beyond that.
    """
    word_idx = pmod(F.hash(*keys), lit(MAX_WORDS))
    offsets = (
        shiftright(xxhash64(*keys), 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bit_masks = (
        call_function("shiftleft", one, offset.cast("int")) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)

    bloom = lookup.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    may_match = (word_idx == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return tuple(
        rows.join(broadcast(bloom), may_match, how) for how in ("semi", "anti")
    )
