"""An optimizer barrier that ensures an expensive column is evaluated only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def with_optimizer_barrier(df: DataFrame, column: str) -> DataFrame:
    """Prevent Spark from inlining a column's expression into downstream filters and projections.

    Uses a single-element explode, as expressions on a generator's output cannot be pushed below it.
    """
    return df.withColumn(column, explode(array(column)))
