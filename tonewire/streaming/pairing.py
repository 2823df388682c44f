"""Stream-stream join on ``article_id`` with compact state."""

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tonewire.operators.barrier import with_optimizer_barrier
from tonewire.operators.copies import deduplicate_within_batches
from tonewire.operators.shipping import register_pickle_by_value

# Each state row covers 2 ** 8 consecutive IDs, which bounds its size.
BLOCK_BITS = 8

_PAIR_COLUMNS = pd.Index(["pair"])


def join_streams_once(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two streams on ``article_id``, emitting one row per matched article.

    Either side may arrive first, and duplicates may arrive at any time. Without a watermark, the
    built-in stream-stream join would keep both rows in state indefinitely. Here a row is buffered
    only until it is matched, after which the article is tracked by a single bit. Columns must
    round-trip through JSON, so pass timestamps as numbers.
    """
    schemas = [df.drop("article_id").schema for df in (left, right)]
    # Spark converts every column to and from pandas for each block, which costs far more than the
    # join. Serialize each input row as one "id side JSON" string and each output row as one too.
    left_serialized, right_serialized = (
        deduplicate_within_batches(df).select(
            shiftright("article_id", BLOCK_BITS).alias("block"),
            concat(
                "article_id", lit(f" {side_index} "), to_json(struct(*schema.names))
            ),
        )
        for side_index, (df, schema) in enumerate(zip((left, right), schemas))
    )
    combined = left_serialized.union(right_serialized).toDF("block", "line")
    joined = combined.groupBy("block").applyInPandasWithState(
        _join_block,
        "pair string",
        "done binary, waiting string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    pair_schema = (
        StructType()
        .add("article_id", "long")
        .add("left", schemas[0])
        .add("right", schemas[1])
    )
    parsed = with_optimizer_barrier(
        joined.select(from_json("pair", pair_schema).alias("pair")), "pair"
    )
    return parsed.select("pair.article_id", "pair.left.*", "pair.right.*")


def _join_block(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap_bytes, pending_json = state.get if state.exists else (b"", "{}")
    matched_bitmap = int.from_bytes(bitmap_bytes)
    pending = json.loads(pending_json)
    pairs = []
    for batch in batches:
        for line in batch["line"].tolist():
            article_id, side_index, row_json = line.split(" ", 2)
            mask = 1 << int(article_id) % (1 << BLOCK_BITS)
            if not matched_bitmap & mask:
                buffered_rows = pending.setdefault(article_id, [None, None])
                buffered_rows[int(side_index)] = row_json
                if all(buffered_rows):
                    left, right = pending.pop(article_id)
                    pairs.append(
                        f'{{"article_id":{article_id},"left":{left},"right":{right}}}'
                    )
                    matched_bitmap |= mask
    state.update((matched_bitmap.to_bytes((1 << BLOCK_BITS) // 8), json.dumps(pending)))
    if pairs:
        yield pd.DataFrame(pairs, columns=_PAIR_COLUMNS, dtype=object)


register_pickle_by_value(__name__)
