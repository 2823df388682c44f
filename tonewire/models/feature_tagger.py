"""A case-sensitive token tagger trained on manually annotated headlines."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import StructType

from tonewire.functions.tags import TAGS
from tonewire.models.fitting import encode_label
from tonewire.models.tag_decoding import tag_batch
from tonewire.models.word_features import training_examples
from tonewire.models.word_tagger import WordTagger
from tonewire.sources.storage import join_path

_EXAMPLE_SCHEMA = StructType().add("tag", "string").add("features", VectorUDT())


class FeatureTagger(WordTagger):
    """Logistic regression over hashed word, word shape and context features.

    Spark ML fits a fixed number of weights. Inference needs no shuffle: each task scores its
    own words and decodes the highest-scoring valid tag sequences.
    """

    NAME = "trained_tagger"

    def __init__(self, model: LogisticRegressionModel):
        self.model = model

    @classmethod
    def fit(
        cls, tagged_df: DataFrame, buckets: int = 4096, iterations: int = 20
    ) -> "FeatureTagger":
        """Train on a ``tokens`` column of (word, tag). Malformed tags are treated as outside (O).

        Each feature type is hashed into ``buckets``; more buckets reduce collisions of rare names.
        """
        headlines_df = tagged_df.select("tokens.word", "tokens.tag").toDF(
            "words", "tags"
        )
        # Spark ML infers the classes from the data, so add a placeholder headline with every tag.
        single_row_df = tagged_df.sparkSession.range(1, numPartitions=1)
        placeholder_df = single_row_df.select(lit([""] * len(TAGS)), lit(list(TAGS)))
        features_df = headlines_df.union(placeholder_df).mapInArrow(
            partial(training_examples, buckets=buckets), _EXAMPLE_SCHEMA
        )
        # Use large blocks because Spark allocates a full gradient for each block of examples.
        estimator = LogisticRegression(
            maxIter=iterations,
            regParam=1e-4,
            standardization=False,
            maxBlockSizeInMB=16,
        )
        return cls(
            estimator.fit(
                features_df.select(encode_label(col("tag"), TAGS), "features")
            )
        )

    def save(self, store: str) -> None:
        """Save the model to a model store. Fails if it already exists there."""
        self.model.save(join_path(store, self.NAME))

    @classmethod
    def load(cls, spark: SparkSession, store: str) -> "FeatureTagger":
        """Load a saved tagger from a model store."""
        return cls(
            LogisticRegressionModel.read()
            .session(spark)
            .load(join_path(store, cls.NAME))
        )

    def with_tags(self, rows: DataFrame) -> DataFrame:
        """Add ``tags`` for ``words``."""
        weights = self.model.coefficientMatrix.toArray().T.copy()
        intercepts = self.model.interceptVector.toArray()
        broadcast_params = rows.sparkSession.sparkContext.broadcast(
            (weights, intercepts)
        )

        @arrow_udf("array<string>")
        def predict_tags(word_lists):
            return tag_batch(word_lists, *broadcast_params.value)

        return rows.withColumn("tags", predict_tags("words"))
