"""Join strategies for skewed keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tonewire.functions.text import text_key
from tonewire.operators.sizing import DataFrameSize, measure_size
from tonewire.operators.sketches import profile_column

# A hot key must reach both this fraction and this row count, so there are fewer than 1000 of them.
HOT_KEY_FRACTION = 0.002
MIN_HOT_ROWS = 10_000
SALT_BUCKETS = 4096


class KeyProfile(NamedTuple):
    """Join key statistics: row count, partition count, key range and hot key hashes."""

    rows: int = 0
    partitions: int = 0
    lowest: object = None
    highest: object = None
    hot_hashes: tuple[int, ...] = ()


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on any key, to ``lookup`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A lookup just grouped or deduplicated by the join key would keep that
    partitioning and disable skew handling. Null-safe equality hashes differently, forcing a
    dedicated shuffle on both sides, so AQE can split hot keys or broadcast a lookup that turns out
    to be small. If ``df`` may contain duplicate rows, use :func:`join_salted`.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def profile_key(df: DataFrame, key: str) -> KeyProfile:
    """Profile a key column of any type in a single pass, without shuffling the input rows."""
    hashed = df.select(key, xxhash64(key).alias("key_hash"))
    stats = profile_column(hashed, "key_hash", HOT_KEY_FRACTION, range_of=key).first()
    if stats is None:
        return KeyProfile()
    hot_hashes = tuple(
        key_hash for key_hash, count in stats.frequent if count >= MIN_HOT_ROWS
    )
    return KeyProfile(
        stats.total, stats.partitions, stats.lowest, stats.highest, hot_hashes
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join like :func:`join_skewed`, salting hot keys to handle heavily duplicated rows.

    AQE detects skew by compressed partition size, which understates duplicates, so hot keys are
    taken from the key's ``profile`` instead. Their rows are spread across salt buckets, and the
    matching lookup rows are replicated to each bucket. The salt is derived from the source
    partition id, which, unlike a random salt, is deterministic across task retries.
    """
    hot_hashes = list((profile or profile_key(df, key)).hot_hashes)
    if not hot_hashes:
        return join_skewed(df, lookup, [key], how)

    n_salts = when(xxhash64(key).isin(hot_hashes), SALT_BUCKETS).otherwise(1)
    salted = df.withColumn("salt", spark_partition_id() % n_salts)
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return join_skewed(salted, replicated, [key, "salt"], how).drop("salt")


def join_broadcast_if_small(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: DataFrameSize | None = None,
) -> DataFrame:
    """Join to a ``lookup`` that has no null keys and is likely small, such as a dictionary.

    Broadcasts the lookup if its measured size allows, so ``df`` is not shuffled; otherwise falls
    back to :func:`join_skewed`. Spark's own estimate is unreliable, as it uses compressed file
    sizes and ignores rows added by generators. In a loop, measure once and pass ``size``.
    """
    if (size or measure_size(lookup)).fits_broadcast:
        return df.join(broadcast(lookup), key, how)
    return join_skewed(df, lookup.hint("merge"), [key], how)


def annotate_distinct_texts(
    df: DataFrame, text_col: str, annotate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add text-derived columns that require joins or aggregations, without needing row ids.

    ``annotate`` receives deduplicated (text_key, text) rows and returns at most one row per
    ``text_key``. Results are joined back by content, never by position. Texts without a result
    get nulls.
    """
    keyed = df.withColumn("text_key", text_key(text_col))
    texts = keyed.select("text_key", col(text_col).alias("text")).dropDuplicates(
        ["text_key"]
    )
    return join_salted(keyed, annotate(texts), "text_key", "left").drop("text_key")
