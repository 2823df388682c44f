"""A token tagger that uses word embeddings as its only features."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from tonewire.functions.tags import TAGS
from tonewire.models.fitting import encode_label, pad_missing_classes
from tonewire.models.word_tagger import WordTagger
from tonewire.operators.joins import annotate_distinct_texts, join_broadcast_if_small
from tonewire.operators.pooling import vector_size
from tonewire.operators.sizing import MIN_SPLIT_BYTES
from tonewire.sources.storage import join_path
from tonewire.sources.tables import read_table, get_table_path

# Context window offsets, relative to the word being tagged.
CONTEXT_OFFSETS = range(-2, 3)

# Target size of the feature data that each task caches and rereads on every training iteration.
TASK_FEATURE_BYTES = 64 << 20
_DOUBLE_BYTES = 8


def _zeros(length: int) -> Column:
    return array_repeat(lit(0.0), length)


def _with_vectors(words: DataFrame, token_vectors: DataFrame) -> DataFrame:
    """Add the embedding ``vector`` for each ``word``, or null if it is out of vocabulary."""
    return join_broadcast_if_small(
        words, token_vectors.withColumnRenamed("token", "word"), "word", "left"
    )


def _with_context_features(embedded_df: DataFrame, key: str, size: int) -> DataFrame:
    """Add ``features``, the concatenated context window vectors, to (key, position, vector) rows.

    Two flags appended to each vector distinguish known words, unknown words and boundary padding.
    """
    known_vector = concat("vector", lit([1.0, 0.0]))
    unknown_vector = concat(_zeros(size), lit([0.0, 1.0]))
    window = Window.partitionBy(key).orderBy("position")
    padding = _zeros(size + 2)
    context = (
        coalesce(lead("vector", offset).over(window), padding)
        for offset in CONTEXT_OFFSETS
    )
    flagged_df = embedded_df.withColumn(
        "vector", coalesce(known_vector, unknown_vector)
    )
    return flagged_df.withColumn("features", array_to_vector(concat(*context)))


def _estimate_training_partitions(tagged_df: DataFrame, n_features: int) -> int:
    """Estimate the training partition count from the total feature size of all ``tokens``.

    Adaptive query execution would size partitions by the shuffled words, which are far smaller.
    """
    n_words = tagged_df.agg(F.sum(array_size("tokens"))).first()[0] or 0
    size = n_words * n_features * _DOUBLE_BYTES
    parallelism = min(
        tagged_df.sparkSession.sparkContext.defaultParallelism, size // MIN_SPLIT_BYTES
    )
    return max(1, parallelism, math.ceil(size / TASK_FEATURE_BYTES))


def explode_tokens(tagged_df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Explode ``tokens`` into (article_id, position, word, tag) rows.

    Headlines are repartitioned before the explode so that later window functions do not
    shuffle the much larger rows that include vectors. If ``partitions`` is omitted, Spark
    chooses the partition count.
    """
    if partitions is None:
        headlines_df = tagged_df.repartition("article_id")
    else:
        headlines_df = tagged_df.repartition(partitions, "article_id")
    tokens_df = headlines_df.select(
        "article_id", posexplode("tokens").alias("position", "token")
    )
    return tokens_df.select("article_id", "position", "token.word", "token.tag")


class EmbeddingTagger(WordTagger):
    """Logistic regression over the embeddings of a word and two neighbours on each side.

    Embeddings are looked up with a join, so the (token, vector) table can be any size.
    """

    NAME = "embedding_tagger"

    def __init__(self, model: LogisticRegressionModel, token_vectors: DataFrame):
        self.model = model
        self.token_vectors = token_vectors

    @classmethod
    def fit(
        cls, tagged_df: DataFrame, token_vectors: DataFrame, iterations: int = 15
    ) -> "EmbeddingTagger":
        """Train on ``article_id`` and ``tokens``. Malformed tags are treated as outside (O)."""
        size = vector_size(token_vectors)
        n_features = len(CONTEXT_OFFSETS) * (size + 2)
        n_partitions = _estimate_training_partitions(tagged_df, n_features)
        embedded_df = _with_vectors(
            explode_tokens(tagged_df, n_partitions), token_vectors
        )
        # This shuffles only if the vectors were too large to broadcast and forced a shuffle join.
        features_df = _with_context_features(
            embedded_df.repartition(n_partitions, "article_id"), "article_id", size
        )
        train_df = features_df.select(encode_label(col("tag"), TAGS), "features")
        zero_features = array_to_vector(_zeros(n_features)).alias("features")
        estimator = LogisticRegression(maxIter=iterations, regParam=1e-4)
        return cls(
            estimator.fit(pad_missing_classes(train_df, len(TAGS), zero_features)),
            token_vectors,
        )

    def save(self, store: str) -> None:
        """Save the weights and the embeddings they were trained on to a model store."""
        model_dir = join_path(store, self.NAME)
        self.model.save(join_path(model_dir, "weights"))
        self.token_vectors.write.parquet(get_table_path(model_dir, "token_vectors"))

    @classmethod
    def load(cls, spark: SparkSession, store: str) -> "EmbeddingTagger":
        """Load a saved tagger from a model store."""
        model_dir = join_path(store, cls.NAME)
        model = (
            LogisticRegressionModel.read()
            .session(spark)
            .load(join_path(model_dir, "weights"))
        )
        return cls(model, read_table(spark, model_dir, "token_vectors"))

    def tag_words(self, words: DataFrame, key: str) -> DataFrame:
        """Add the ``predicted`` tag to rows of (key, position, word)."""
        size = self.model.numFeatures // len(CONTEXT_OFFSETS) - 2
        embedded_df = _with_vectors(words, self.token_vectors)
        scored_df = self.model.transform(_with_context_features(embedded_df, key, size))
        predicted_tag = get(lit(list(TAGS)), col("prediction").cast("int"))
        return scored_df.select(*words.columns, predicted_tag.alias("predicted"))

    def with_tags(self, rows: DataFrame) -> DataFrame:
        """Add ``tags`` for ``words``, tagging each distinct list of words once."""

        def tag_word_lists(word_lists_df: DataFrame) -> DataFrame:
            exploded_words = posexplode(from_json("text", "array<string>")).alias(
                "position", "word"
            )
            tagged_df = self.tag_words(
                word_lists_df.select("text_key", exploded_words), "text_key"
            )
            sorted_tags = sort_array(collect_list(struct("position", "predicted")))
            return tagged_df.groupBy("text_key").agg(
                sorted_tags["predicted"].alias("tags")
            )

        serialized_df = rows.withColumn("word_list", to_json("words"))
        tagged_df = annotate_distinct_texts(
            serialized_df, "word_list", tag_word_lists
        ).drop("word_list")
        return tagged_df.withColumn("tags", coalesce("tags", array()))
