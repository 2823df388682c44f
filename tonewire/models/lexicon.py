"""Lexicon-based sentiment analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    signum,
    zeroifnull,
)

from tonewire.functions.text import lower_tokens
from tonewire.functions.tone import majority_label, sentiment_columns
from tonewire.operators.joins import annotate_distinct_texts, join_skewed
from tonewire.operators.sizing import collect_if_small
from tonewire.sources.tables import read_table

MAX_INLINE_TERMS = 20_000

# Matches one lowercased token. Includes the combining dot that lowercasing U+0130 produces.
_LOWERCASE_TOKEN_PATTERN = r"\A[\p{L}\p{N}\x{307}]+\z"


def filter_sentiment_terms(lexicon: DataFrame) -> DataFrame:
    """Return (term, weight) rows for single-token terms with a non-zero weight."""
    is_valid_term = (col("weight") != 0) & col("term").rlike(_LOWERCASE_TOKEN_PATTERN)
    return lexicon.filter(is_valid_term).select("term", "weight")


def join_terms(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return (text_key, term, weight) for each lowercased token of ``text`` that matches a term."""
    tokens_df = texts_df.select("text_key", explode(lower_tokens("text")).alias("term"))
    return join_skewed(tokens_df, terms_df, ["term"])


class Lexicon:
    """Counts the positive and negative words of a text and derives its sentiment.

    With p positive and n negative tokens, the probabilities of positive, neutral and negative
    are in the ratio (p + 1) : 1 : (n + 1). The label is decided by majority vote.

    Up to ``max_inline_terms`` terms are inlined in the query plan as hash sets, so counting runs
    in the JVM with no shuffle. A larger lexicon is joined to the tokens, with the same result.
    """

    def __init__(self, lexicon: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self.terms = filter_sentiment_terms(lexicon)
        rows = collect_if_small(self.terms, max_inline_terms)
        self._sign_of_word = (
            None if rows is None else _sign_expression(rows.to_pylist())
        )

    @classmethod
    def load(cls, spark: SparkSession, store: str) -> "Lexicon":
        """Load the ``lexicon`` table from ``store``."""
        return cls(read_table(spark, store, "lexicon"))

    def with_word_counts(
        self,
        df: DataFrame,
        text_col: str,
        positive_col: str = "p",
        negative_col: str = "n",
    ) -> DataFrame:
        """Add the counts of positive and negative tokens in ``text_col``."""
        if self._sign_of_word is None:
            signs_df = annotate_distinct_texts(df, text_col, self._join_signs)
        else:
            signs = expr(f"transform(signs, word -> {self._sign_of_word})")
            signs_df = df.withColumn("signs", lower_tokens(text_col)).withColumn(
                "signs", signs
            )
        counts = {
            name: zeroifnull(
                array_size("signs") - array_size(array_remove("signs", sign))
            )
            for name, sign in ((positive_col, 1), (negative_col, -1))
        }
        return signs_df.withColumns(counts).drop("signs")

    def add_sentiment(self, articles_df: DataFrame) -> DataFrame:
        """Add non-null sentiment label, probability and score columns for ``text``."""
        counts_df = self.with_word_counts(
            articles_df, "text", "positive_words", "negative_words"
        )
        p = col("positive_words")
        n = col("negative_words")
        probabilities = (
            smoothed_count / (p + n + 3) for smoothed_count in (p + 1, 1, n + 1)
        )
        columns = sentiment_columns(majority_label(p, n), *probabilities)
        return counts_df.withColumns(columns).drop("positive_words", "negative_words")

    def _join_signs(self, texts_df: DataFrame) -> DataFrame:
        signs = collect_list(signum("weight").cast("int")).alias("signs")
        return join_terms(texts_df, self.terms).groupBy("text_key").agg(signs)


def _sign_expression(terms: list[dict]) -> str:
    """Build SQL for the sign of ``word``. Parsing it is much faster than an equivalent ``isin``.

    Terms need no escaping because :func:`filter_sentiment_terms` allows only letters and numbers.
    """
    positive_terms = (
        ", ".join(f"'{row['term']}'" for row in terms if row["weight"] > 0) or "NULL"
    )
    negative_terms = (
        ", ".join(f"'{row['term']}'" for row in terms if row["weight"] < 0) or "NULL"
    )
    return f"CASE WHEN word IN ({positive_terms}) THEN 1 WHEN word IN ({negative_terms}) THEN -1 ELSE 0 END"
