"""Exchange counts between document blocks using packed messages.

Several operators need a corpus-wide count for nearly every word of a text. One row per word would
shuffle many times the size of the corpus. Instead, each block pre-aggregates its keys and sends
one *message*, a row of packed arrays, to each hash bucket. The bucket sums the partial counts and
returns the totals to the blocks. A hot key reaches its bucket only once per block, and a larger
corpus increases the number of blocks and buckets rather than their size.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tonewire.llm.buffers import (
    Texts,
    changes,
    offsets_to_row_indices,
    run_offsets,
    sum_by_row,
)
from tonewire.operators.shipping import register_pickle_by_value

MAX_DIRECT_RECEIVERS = 16_384

_LOW_32_BITS_MASK = 0xFFFFFFFF


def message_schema(*fields: str) -> str:
    """Return the schema for messages with the given packed arrays, each of ``size`` entries."""
    return ", ".join(
        ["receiver int, sender int, size int", *(f"{name} binary" for name in fields)]
    )


def pack_messages(receivers: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Pack each run of consecutive entries with the same receiver into one message."""
    bounds = run_offsets(changes(receivers))
    payload = {
        name: Texts(values.view(np.uint8), bounds * values.itemsize).to_arrow()
        for name, values in fields.items()
    }
    headers = {
        "receiver": receivers[bounds[:-1]].astype(np.int32),
        "sender": np.full(len(bounds) - 1, sender, np.int32),
        "size": np.diff(bounds).astype(np.int32),
    }
    return pa.table(headers | payload)


def unpack_field(parcels: pa.Table, field: str, dtype: type | str) -> np.ndarray:
    """Unpack a field from all messages into one concatenated array."""
    return Texts.of(parcels[field]).data.view(dtype)


def unpack_senders(parcels: pa.Table) -> np.ndarray:
    """Return the original sender of each entry, even if it was relayed."""
    if "origin" in parcels.column_names:
        return unpack_field(parcels, "origin", np.int32)
    return np.repeat(parcels["sender"].to_numpy(), parcels["size"].to_numpy())


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into buckets, preserving sort order."""
    return (hashes >> 32) * np.uint64(buckets) >> 32


class Route(NamedTuple):
    """Routing for messages with the given ``fields``. Preserves each sender's entry order.

    With very many receivers, direct messages would be nearly empty. They are then routed through
    relays, each of which repacks the entries from ``fan`` senders to ``fan`` receivers. This costs
    a second shuffle, but messages per sender grow only with the square root of the corpus size.
    """

    fields: tuple[str, ...]
    fan: int

    @classmethod
    def among(cls, n_receivers: int, *fields: str) -> "Route":
        """Choose direct or relayed routing based on the number of receivers."""
        return cls(
            fields, math.isqrt(n_receivers) if n_receivers > MAX_DIRECT_RECEIVERS else 1
        )

    @property
    def schema(self) -> str:
        """The schema of outgoing messages."""
        return message_schema(*self.fields, *["address"] * (self.fan > 1))

    def send(
        self, receivers: np.ndarray, sender: int, **fields: np.ndarray
    ) -> pa.Table:
        """Pack entries into outgoing messages. Entries should be sorted by receiver."""
        if self.fan == 1:
            return pack_messages(receivers, sender, **fields)
        return pack_messages(
            receivers // self.fan, sender, **fields, address=receivers.astype(np.int32)
        )

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Return messages keyed by their final ``receiver``, relaying them if needed."""

        def repack(messages: pa.Table) -> pa.Table:
            addresses = unpack_field(messages, "address", np.int32)
            order = np.argsort(addresses, kind="stable")
            raw_fields = {
                name: unpack_field(messages, name, np.uint8) for name in self.fields
            }
            fields = {
                name: data.view(f"V{len(data) // len(order)}")
                for name, data in raw_fields.items()
            }
            fields["origin"] = unpack_senders(messages)
            return pack_messages(
                addresses[order],
                0,
                **{name: data[order] for name, data in fields.items()},
            )

        if self.fan == 1:
            return messages_df
        relays_df = messages_df.withColumn("relay", floor(col("sender") / self.fan))
        output_schema = message_schema(*self.fields, "origin")
        return relays_df.groupBy("receiver", "relay").applyInArrow(
            repack, output_schema
        )


class DistributedHashCounter:
    """Counts 64-bit hashes across all blocks, optionally tracking each one's minimum 32-bit mark.

    Only the low 32 bits of a hash are shuffled; its bucket stands in for the rest. As a result,
    fewer than one hash in a thousand collides with another. Counts are never underestimated.
    """

    def __init__(self, buckets: int, marked: bool = False):
        self._buckets, self._marked = buckets, marked
        self._route = Route.among(buckets, "key", "count", *["mark"] * marked)
        self.schema = self._route.schema

    def send(
        self, block_id: int, hashes: np.ndarray, marks: np.ndarray | None = None
    ) -> pa.Table:
        """Pre-aggregate a block's hashes into messages with one entry per distinct key."""
        keys = self._keys(hashes)
        order = np.argsort(keys) if self._marked else None
        keys = keys[order] if self._marked else np.sort(keys)
        bounds = run_offsets(changes(keys))
        keys = keys[bounds[:-1]]
        fields = {
            "key": keys.astype(np.uint32),
            "count": np.diff(bounds).astype(np.uint32),
        }
        if self._marked:
            fields["mark"] = np.minimum.reduceat(marks[order], bounds[:-1])
        return self._route.send(keys >> 32, block_id, **fields)

    def answer(self, parcels: DataFrame) -> DataFrame:
        """Send each block the global counts of its hashes, omitting those that occur only once."""

        def aggregate_bucket(bucket_key: tuple, messages: pa.Table) -> pa.Table:
            keys = unpack_field(messages, "key", np.uint32)
            sorted_entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
            order = sorted_entries & _LOW_32_BITS_MASK
            bounds = run_offsets(changes(sorted_entries >> 32))
            totals = sum_by_row(
                unpack_field(messages, "count", np.uint32)[order], bounds, np.int64
            )
            group_ids = np.empty(len(keys), np.int64)
            group_ids[order] = offsets_to_row_indices(bounds)

            duplicate_indices = np.flatnonzero((totals > 1)[group_ids])
            counts = np.minimum(
                totals[group_ids[duplicate_indices]], _LOW_32_BITS_MASK
            ).astype(np.uint32)
            fields = {"key": keys[duplicate_indices], "count": counts}
            if self._marked:
                min_marks = np.minimum.reduceat(
                    unpack_field(messages, "mark", np.uint32)[order], bounds[:-1]
                )
                fields["mark"] = min_marks[group_ids[duplicate_indices]]
            return self._route.send(
                unpack_senders(messages)[duplicate_indices],
                bucket_key[0].as_py(),
                **fields,
            )

        buckets = self._route.deliver(parcels).groupBy("receiver")
        return self._route.deliver(buckets.applyInArrow(aggregate_bucket, self.schema))

    def read(
        self, responses: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Look up each hash's global count and minimum mark in a block's responses."""
        duplicate_keys = unpack_senders(responses).astype(
            np.uint64
        ) << 32 | unpack_field(responses, "key", np.uint32)
        # Hashes with no response get index -1, which selects the appended defaults for unique hashes.
        indices = pd.Index(duplicate_keys).get_indexer(self._keys(hashes))
        counts = np.append(unpack_field(responses, "count", np.uint32), 1)[indices]
        marks = (
            np.append(unpack_field(responses, "mark", np.uint32), 0)[indices]
            if self._marked
            else None
        )
        return counts, marks

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return assign_buckets(hashes, self._buckets) << 32 | hashes & _LOW_32_BITS_MASK


register_pickle_by_value(__name__)
