"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Count the document frequency of every shingle across all distinct texts.
2. Compute each text's MinHash signature and hash it into LSH bands. Skip texts with too much
   weight in unique shingles, since they cannot be similar to any other text.
3. Pick a leader for each LSH bucket. A leader's *candidate group* is the union of its buckets, so
   any two texts that share a bucket also share a group. Prune members whose shared shingle weight
   is too low to match even the bucket's lowest-weight text. This filters out pages that have only
   a template in common.
4. Verify candidates by exact weighted Jaccard similarity, first against their leader. No edge
   within a candidate group is lost; see :mod:`tonewire.llm.verification`.
5. Take the connected components of the verified edges as the duplicate clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, struct, when

from tonewire.llm.blocks import Block, Corpus
from tonewire.llm.buffers import (
    Texts,
    sizes_to_offsets,
    offsets_to_row_indices,
    sum_by_row,
)
from tonewire.llm.documents import (
    KEY_TYPE,
    doc_id_from_key,
    join_results,
    expand_to_input_rows,
    temp_column_name,
)
from tonewire.llm.parcels import DistributedHashCounter
from tonewire.llm.resources import broadcast_model
from tonewire.llm.verification import verified_links
from tonewire.llm.weighted_minhash import (
    ROUNDING_TOLERANCE,
    ConsistentSampler,
    Shingles,
)
from tonewire.operators.graph import connected_components
from tonewire.operators.joins import join_skewed
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.scratch import materialize

_VECTORS_SCHEMA = (
    f"document {KEY_TYPE}, hashes binary, weights binary, total double, reach double,"
    " rarity double, size bigint, bands array<bigint>"
)

# Fixed per-text overhead, measured in shingles, which caps the number of texts in a tile.
_SHINGLES_PER_ROW = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A shingle's weight is ``1 + ln(count in the text)`` times its inverse document frequency (IDF).
    IDF is scaled from 1, for a shingle in a single text, down to ``idf_floor``, for one in every
    text. Without a floor, the largest clusters would down-weight their shared shingles and go
    undetected.

    With the default bands, the false negative rate for a pair at the threshold is below 0.0001.
    ``tile_shingles`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 5
    idf_floor: float = 0.5
    tile_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.idf_floor <= 1):
            raise ValueError("threshold and idf_floor must be above 0 and at most 1.")
        if min(self.shingle_words, self.bands, self.rows, self.tile_shingles) < 1:
            raise ValueError("Sizes and counts must be positive.")

    def idf(self, frequencies: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the scaled IDF for shingles with the given document frequencies."""
        scaled_log_freq = np.log(np.minimum(frequencies, n_texts)) / np.log(
            max(n_texts, 2)
        )
        return 1 - (1 - self.idf_floor) * scaled_log_freq


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id, kept) per row, where class_id is the cluster's earliest doc_id.

    Texts belong to the same cluster if they are transitively linked by equal or similar texts.
    Exactly one row per cluster is kept: the earliest document's, or one copy if that row is
    duplicated. Null ids sort last, and ties on id are broken by text hash.

    A text shorter than a shingle counts as one shingle. Texts without words are grouped only by
    exact match, with null treated as empty. Other columns are ignored, and empty input produces
    empty output.
    """
    clustered_df = expand_to_input_rows(_cluster_documents(docs, similarity))
    is_canonical = (col("document") == col("class")) & (col("repeat") == 0)
    return clustered_df.select(
        "doc_id",
        doc_id_from_key(col("class")).alias("class_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    dedup_key_col = temp_column_name("repeated")
    canonical_df = _cluster_documents(docs, similarity).filter("document = class")
    flagged_df = canonical_df.select(
        "document", when(col("rows") > 1, col("class")).alias(dedup_key_col)
    )
    canonical_keys_df = materialize(flagged_df, "kept")

    result_df = join_results(docs, canonical_keys_df, "inner")
    is_unique = col(dedup_key_col).isNull()
    if not canonical_keys_df.filter(~is_unique).isEmpty():
        result_df = result_df.filter(is_unique).union(
            result_df.filter(~is_unique).dropDuplicates([dedup_key_col])
        )
    return result_df.drop(dedup_key_col)


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``Corpus.documents`` with ``class``, the key of the cluster's earliest document."""
    corpus = Corpus(docs)
    vectors_df = materialize(_build_shingle_vectors(corpus, similarity), "vectors")
    candidates_df = materialize(_build_candidate_groups(vectors_df), "neighbourhoods")
    edges_df = verified_links(
        candidates_df, vectors_df, similarity.threshold, similarity.tile_shingles
    )
    components_df = connected_components(edges_df).toDF("original", "class")
    clustered_df = join_skewed(corpus.documents, components_df, ["original"], "left")
    return clustered_df.withColumn("class", coalesce("class", "original"))


def _build_shingle_vectors(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return shared shingles, weights and LSH band keys for texts that may have a near duplicate.

    ``reach`` is an upper bound on a near duplicate's ``total`` weight, even if it contains all the
    shared shingles.
    """
    counter = DistributedHashCounter(corpus.blocks)
    n_texts = corpus.n_texts
    min_similarity = similarity.threshold * (1 - ROUNDING_TOLERANCE)
    sampler = ConsistentSampler(similarity.bands, similarity.rows)
    get_sampler = broadcast_model(corpus.documents.sparkSession, sampler)

    def count_shingles(block: Block) -> pa.Table:
        return counter.send(
            block.number, Shingles.of(block.texts, similarity.shingle_words).hashes
        )

    def vectorize_block(block: Block) -> pa.Table:
        hashes, counts, bounds = Shingles.of(block.texts, similarity.shingle_words)
        frequencies, _ = counter.read(block.parcels, hashes)
        idf = similarity.idf(frequencies, n_texts)
        is_shared = frequencies > 1
        weights = ((1 + np.log(counts)) * idf).astype(np.float32)
        totals, shared_totals = (
            sum_by_row(values, bounds, np.float64)
            for values in (weights, weights * is_shared)
        )
        is_candidate = (totals > 0) & (shared_totals >= min_similarity * totals)
        max_match_weight = shared_totals / min_similarity - (totals - shared_totals)

        spans = zip(bounds[:-1][is_candidate], bounds[1:][is_candidate])
        bands = [
            get_sampler().band_keys(hashes[start:end], weights[start:end])
            for start, end in spans
        ]
        sizes = sum_by_row(is_shared, bounds)[is_candidate]
        output_mask = is_shared & is_candidate[offsets_to_row_indices(bounds)]
        return pa.table(
            {
                "document": block.documents.filter(is_candidate),
                "hashes": Texts(
                    hashes[output_mask].view(np.uint8), 8 * sizes_to_offsets(sizes)
                ).to_arrow(),
                "weights": Texts(
                    weights[output_mask].view(np.uint8), 4 * sizes_to_offsets(sizes)
                ).to_arrow(),
                "total": totals[is_candidate],
                "reach": max_match_weight[is_candidate],
                "rarity": sum_by_row(idf, bounds)[is_candidate]
                / np.diff(bounds)[is_candidate],
                "size": sizes + _SHINGLES_PER_ROW,
                "bands": pa.array(bands, pa.list_(pa.int64())),
            }
        )

    frequencies = counter.answer(corpus.map(count_shingles, counter.schema))
    return corpus.map(vectorize_block, _VECTORS_SCHEMA, frequencies)


def _build_candidate_groups(vectors_df: DataFrame) -> DataFrame:
    """Return (leader, document, size), including leaders: each bucket's lowest mean-IDF text."""
    buckets_df = vectors_df.withColumn("band", explode("bands"))
    leaders_df = buckets_df.groupBy("band").agg(
        F.min(struct("rarity", "document"))["document"].alias("leader"),
        F.min("total").alias("lightest"),
        count("*").alias("members"),
    )
    joined_df = join_skewed(buckets_df, leaders_df.filter("members > 1"), ["band"])
    candidates_df = joined_df.filter("lightest <= reach OR document = leader")
    return candidates_df.select("leader", "document", "size").distinct()


register_pickle_by_value(__name__)
