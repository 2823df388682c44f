"""Fuzzy matching of names to dictionary phrases, ignoring case and allowing one edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tonewire.operators.joins import join_broadcast_if_small

MATCH_KINDS = ("exact", "case", "near", "none")
MIN_NEAR_LENGTH = 5


def _deletion_keys(text_col: str) -> Column:
    """Return the hash of a text, followed by the hashes of its single-character deletions.

    Two texts that are at most one edit apart always share such a key.
    """

    def hash_deletion(pos: Column) -> Column:
        return xxhash64(concat(left(text_col, pos), substr(text_col, pos + 2)))

    return array_distinct(transform(sequence(length(text_col), lit(0)), hash_deletion))


def link_names(names: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``match_kind`` and the best-matching ``phrase`` row to each distinct ``name``.

    Match kinds, best first: 'exact'; 'case' for a case-insensitive match; 'near' if the name has
    at least five characters and the case-insensitive edit distance is 1; otherwise 'none', with
    null columns. Ties go to the phrase that sorts first. Candidates come from an equi-join on
    deletion keys, which has no false negatives and only compares strings at most two edits apart.
    """
    lowercased = phrases.withColumn("lower_phrase", lower("phrase"))
    max_len = lowercased.agg(F.max(length("lower_phrase"))).first()[0] or 0
    phrase_index = lowercased.withColumn("key", explode(_deletion_keys("lower_phrase")))

    allow_fuzzy = (length("name") >= MIN_NEAR_LENGTH) & (
        length("lower_name") <= max_len + 1
    )
    full_name_key = array(xxhash64("lower_name"))
    join_keys = when(allow_fuzzy, _deletion_keys("lower_name")).otherwise(full_name_key)
    probes = names.withColumn("lower_name", lower("name")).select(
        "*", posexplode(join_keys).alias("probe", "key")
    )

    is_one_edit = levenshtein("lower_name", "lower_phrase") == 1
    kind = (
        when(col("name") == col("phrase"), MATCH_KINDS.index("exact"))
        .when(col("lower_name") == col("lower_phrase"), MATCH_KINDS.index("case"))
        .when(
            (length("name") >= MIN_NEAR_LENGTH) & is_one_edit, MATCH_KINDS.index("near")
        )
    )
    # Keep the first probe even without a candidate, so that unmatched names are not dropped.
    candidates = join_broadcast_if_small(probes, phrase_index, "key", "left").filter(
        (col("probe") == 0) | col("phrase").isNotNull()
    )
    match = struct("kind", "phrase", struct(*phrases.columns).alias("row"))
    best_match = F.min(when(col("kind").isNotNull(), match)).alias("best")
    linked = candidates.withColumn("kind", kind).groupBy(*names.columns).agg(best_match)
    kind_idx = coalesce("best.kind", lit(MATCH_KINDS.index("none")))
    match_kind = get(lit(list(MATCH_KINDS)), kind_idx).alias("match_kind")
    return linked.select(*names.columns, match_kind, "best.row.*")
