"""A sentiment classifier trained on human-labelled headlines."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, get, lit, transform, when

from tonewire.functions.arrays import bind
from tonewire.functions.text import lower_tokens
from tonewire.functions.tone import CLASSES, argmax_label, sentiment_columns
from tonewire.models.fitting import encode_label, pad_missing_classes
from tonewire.sources.storage import join_path

N_FEATURES = 1 << 17

# Words that negate the next two tokens, as in "never wins" or "no longer wins".
NEGATIONS = ("no", "not", "never", "hardly", "barely", "scarcely", "without")


def _tokenize_with_negation(text_col: str) -> Column:
    """Return lowercase tokens, prefixing the two tokens after a negation with "not "."""

    def mark_negations(tokens: Column) -> Column:
        def prefix_if_negated(token: Column, i: Column) -> Column:
            is_negated = get(tokens, i - 1).isin(*NEGATIONS) | get(tokens, i - 2).isin(
                *NEGATIONS
            )
            return when(is_negated, concat(lit("not "), token)).otherwise(token)

        return transform(tokens, prefix_if_negated)

    return bind(lower_tokens(text_col), mark_negations)


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(df)


class SentimentClassifier:
    """Naive Bayes over hashed bag-of-words features.

    Training takes one pass, model size is independent of the vocabulary, and scoring runs
    in the JVM without a shuffle.
    """

    NAME = "trained_sentiment"

    def __init__(self, model: NaiveBayesModel):
        self.model = model

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, smoothing: float = 1.0
    ) -> "SentimentClassifier":
        """Fit on ``text`` and ``label``, skipping rows whose label is not in ``CLASSES``."""
        valid_df = labelled_df.filter(col("label").isin(*CLASSES))
        label = encode_label(col("label"), CLASSES)
        train_df = valid_df.select(
            label, _tokenize_with_negation("text").alias("terms")
        )
        empty_terms = array().cast("array<string>").alias("terms")
        estimator = NaiveBayes(smoothing=smoothing)
        return cls(
            estimator.fit(
                _hash_features(pad_missing_classes(train_df, len(CLASSES), empty_terms))
            )
        )

    def save(self, store_path: str) -> None:
        """Save the classifier to a model store, which must not already contain one."""
        self.model.save(join_path(store_path, self.NAME))

    @classmethod
    def load(cls, spark: SparkSession, store_path: str) -> "SentimentClassifier":
        """Load the classifier from a model store."""
        return cls(
            NaiveBayesModel.read().session(spark).load(join_path(store_path, cls.NAME))
        )

    def add_sentiment(self, articles: DataFrame) -> DataFrame:
        """Add the sentiment label, class probabilities and score for ``text``."""
        predictions_df = self.model.transform(
            _hash_features(
                articles.withColumn("terms", _tokenize_with_negation("text"))
            )
        )
        probabilities_df = predictions_df.select(
            *articles.columns, vector_to_array("probability").alias("shares")
        )
        probabilities = [col("shares")[i] for i in range(len(CLASSES))]
        columns = sentiment_columns(argmax_label(*probabilities), *probabilities)
        return probabilities_df.withColumns(columns).drop("shares")
