"""Partition a corpus's distinct texts into size-bounded blocks that exchange messages (parcels)."""

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, sha2, unhex, xxhash64

from tonewire.llm.buffers import Texts
from tonewire.llm.documents import document_key, text_or_empty
from tonewire.llm.memory import release_freed_memory
from tonewire.operators.joins import join_skewed
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64


class Block(NamedTuple):
    """One block's documents, sorted by key, and its incoming messages (``parcels``)."""

    number: int
    documents: pa.Array
    texts: Texts
    parcels: pa.Table


class Corpus:
    """Documents hash-partitioned into blocks by key and deduplicated by text, keeping the earliest.

    ``documents`` is a materialized table of (document, rows, original): each document's input row
    count and the earliest document with the same text. ``n_texts`` counts the distinct texts.
    """

    def __init__(self, docs: DataFrame):
        texts = docs.select(
            document_key().alias("document"), text_or_empty().alias("text")
        )
        digest = unhex(sha2("text", 256)).alias("digest")
        digests = materialize(texts.select("document", digest, row_bytes()), "digests")
        row_counts = digests.groupBy(*digests.columns).agg(count("*").alias("rows"))
        originals = digests.groupBy("digest").agg(F.min("document").alias("original"))
        joined = join_skewed(row_counts, originals, ["digest"]).drop("digest")
        self.documents = materialize(joined, "documents")

        self.n_texts, self.bytes, max_duplicate_bytes = self.documents.selectExpr(
            "count_if(document = original)",
            "coalesce(sum(rows * size), 0)",
            "coalesce(max((rows - 1) * size), 0)",
        ).first()
        self.blocks = compute_partition_count(
            docs.sparkSession, self.bytes, BLOCK_BYTES
        )
        # A document's rows all go to one block, so deduplicate first if they would cause skew.
        self._texts = texts.distinct() if max_duplicate_bytes > BLOCK_BYTES else texts

    def block_of(self, document: str) -> Column:
        """Return the block number for the document key in the given column."""
        return pmod(xxhash64(document), lit(self.blocks)).cast("int")

    def map(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        parcels: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block. Passes in one query reuse a single shuffle of the texts."""
        block_id = self.block_of("document").alias("receiver")
        side_input = self.documents.filter("document != original").select(
            block_id, "document"
        )
        if parcels is not None:
            side_input = side_input.unionByName(parcels, allowMissingColumns=True)

        def process_block(key: tuple, rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            doc_keys = pc.unique(rows["document"]).sort()
            originals = doc_keys.filter(
                pc.invert(pc.is_in(doc_keys, side_rows["document"]))
            )
            texts = Texts.of(
                rows["text"].take(pc.index_in(originals, rows["document"]))
            )
            messages = side_rows.filter(pc.is_null(side_rows["document"]))
            result = func(Block(key[0].as_py(), originals, texts, messages))
            release_freed_memory()
            return result

        blocks = self._texts.select(block_id, "document", "text").groupBy("receiver")
        return blocks.cogroup(side_input.groupBy("receiver")).applyInArrow(
            process_block, schema
        )


def row_bytes() -> Column:
    """Return a ``size`` column: the byte length of ``text`` plus the per-row overhead in a block."""
    return (octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, total_bytes: int, piece_bytes: int
) -> int:
    """Return the partition count for a target size, no lower than the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(total_bytes / piece_bytes))


register_pickle_by_value(__name__)
