"""Entity recognition from a dictionary of known names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    left,
    lit,
    make_valid_utf8,
    posexplode,
    right,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tonewire.functions.text import (
    TOKEN_PATTERN,
    python_token_pattern,
    extract_span_text,
    tokens,
    tokens_with_separators,
)
from tonewire.models.phrase_search import build_automaton, choose_batch, search_batch
from tonewire.operators.joins import annotate_distinct_texts, join_skewed
from tonewire.operators.sizing import collect_if_small
from tonewire.sources.tables import read_table

MAX_BROADCAST_PHRASES = 250_000


class Gazetteer:
    """Finds dictionary phrases in text.

    A phrase must exactly match a span of text that starts and ends on token boundaries.
    Matching is leftmost-longest, and matches never overlap.

    A dictionary of up to ``max_broadcast_phrases`` is broadcast as an Aho-Corasick automaton,
    which scans each text once with no shuffle. A larger dictionary is joined to candidate token
    spans instead, with the same result.

    Args:
        dictionary_df: one row per unique ``phrase``. Other columns are returned with each match;
            :meth:`add_entities` requires ``entity_type``.
    """

    def __init__(
        self,
        dictionary_df: DataFrame,
        max_broadcast_phrases: int = MAX_BROADCAST_PHRASES,
    ):
        phrase = col("phrase")
        is_matchable = left(phrase, lit(1)).rlike(TOKEN_PATTERN) & right(
            phrase, lit(1)
        ).rlike(TOKEN_PATTERN)
        self.dictionary = dictionary_df.filter(is_matchable)
        self._broadcast = None
        rows = collect_if_small(self.dictionary, max_broadcast_phrases)
        if rows is not None:
            automaton = build_automaton(rows.field("phrase").to_pylist())
            spark = dictionary_df.sparkSession
            search_args = (automaton, rows, python_token_pattern(spark))
            self._broadcast = spark.sparkContext.broadcast(search_args)

    @classmethod
    def load(
        cls, spark: SparkSession, store: str, attribute: str = "entity_type"
    ) -> "Gazetteer":
        """Load the ``phrase`` and ``attribute`` columns of the ``gazetteer`` table in ``store``."""
        return cls(read_table(spark, store, "gazetteer").select("phrase", attribute))

    def add_entities(self, articles_df: DataFrame) -> DataFrame:
        """Add ``entities``, with one [phrase, entity_type] pair per match in ``text``."""
        matched_df = self.with_matches(articles_df, "text", "entities")
        return matched_df.withColumn("entities", matches_as_entities("entities"))

    def with_matches(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str = "matches",
        spans: bool = False,
    ) -> DataFrame:
        """Add a non-null array of the dictionary rows matched in ``text_col``, in text order.

        If ``spans`` is true, each match includes zero-based ``first_token`` and ``last_token``.
        """
        fields = [
            StructField(field.name, field.dataType) for field in self.dictionary.schema
        ]
        if spans:
            fields += [
                StructField(name, IntegerType())
                for name in ("first_token", "last_token")
            ]
        matches_type = ArrayType(StructType(fields))

        if self._broadcast is not None:
            return df.withColumn(
                output_col, self._search(text_col, matches_type, spans)
            )
        joined_df = annotate_distinct_texts(df, text_col, self._join_token_runs)
        matches = transform(
            "found",
            lambda hit: struct(
                *(hit[field.name].alias(field.name) for field in fields)
            ),
        )
        empty_matches = array().cast(matches_type)
        return joined_df.withColumn(output_col, coalesce(matches, empty_matches)).drop(
            "found"
        )

    def _search(self, text_col: str, matches_type: ArrayType, spans: bool) -> Column:
        broadcast = self._broadcast

        @arrow_udf(matches_type)
        def find_phrases(texts):
            return search_batch(texts, *broadcast.value, spans)

        return find_phrases(make_valid_utf8(text_col))

    def _join_token_runs(self, texts_df: DataFrame) -> DataFrame:
        """Join token spans to the dictionary, prefiltering by first token and token count."""
        phrase_tokens = tokens("phrase")
        prefixes_df = self.dictionary.select(
            phrase_tokens[0].alias("word"), size(phrase_tokens).alias("length")
        )
        tokens_df = texts_df.select(
            "text_key", posexplode(tokens("text")).alias("first_token", "word")
        )
        last_token = (col("first_token") + col("length") - 1).alias("last_token")
        candidates_df = (
            join_skewed(tokens_df, prefixes_df.distinct(), ["word"])
            .groupBy("text_key")
            .agg(collect_list(struct("first_token", last_token)).alias("runs"))
        )

        def add_span_phrase(span: Column) -> Column:
            phrase = extract_span_text(
                "words", "spaced", span["first_token"], span["last_token"]
            )
            return when(
                span["last_token"] < size("words"), span.withField("phrase", phrase)
            )

        tokenized_df = texts_df.join(candidates_df, "text_key").withColumns(
            {"words": tokens("text"), "spaced": tokens_with_separators("text")}
        )
        spans_df = tokenized_df.select(
            "text_key", inline(array_compact(transform("runs", add_span_phrase)))
        )
        hit = struct("first_token", "last_token", *self.dictionary.columns)
        hits_df = (
            join_skewed(spans_df, self.dictionary, ["phrase"])
            .groupBy("text_key")
            .agg(sort_array(collect_list(hit)).alias("hits"))
        )
        resolve_overlaps = arrow_udf(
            lambda starts, ends: choose_batch(starts, ends), "array<int>"
        )
        resolved_df = hits_df.withColumn(
            "chosen", resolve_overlaps("hits.first_token", "hits.last_token")
        )
        matches = transform("chosen", lambda index: get("hits", index))
        return resolved_df.select("text_key", matches.alias("found"))


def matches_as_entities(matches_col: str) -> Column:
    """Convert each match to a [phrase, entity_type] pair."""
    return transform(
        matches_col, lambda match: array(match["phrase"], match["entity_type"])
    )


def matched_brand_ids(matches_col: str = "matches") -> Column:
    """Return the distinct, non-null brand IDs of the matches."""
    return array_distinct(array_compact(col(matches_col)["brand_id"]))
