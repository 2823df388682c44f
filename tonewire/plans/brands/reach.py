"""Brand reach estimates from mergeable monthly sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tonewire.functions.dates import utc_month
from tonewire.operators.sketches import distinct_estimate, distinct_sketch
from tonewire.sources.archive import read_archive_rows, explode_brands
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import create_table


def build_monthly_sketches(results_df: DataFrame) -> DataFrame:
    """Build bounded-size sketches of distinct outlets and headlines per brand and month."""
    mentions_df = explode_brands(
        results_df, utc_month("date_publish").alias("month"), "source_domain", "text"
    )
    return mentions_df.groupBy("brand", "month").agg(
        distinct_sketch("source_domain").alias("outlets"),
        distinct_sketch("text").alias("headlines"),
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate each brand's distinct outlets and headlines from any set of monthly sketches."""
    return sketches_df.groupBy("brand").agg(
        count("*").alias("n_months"),
        distinct_estimate("outlets").alias("n_outlets"),
        distinct_estimate("headlines").alias("n_headlines"),
    )


def approx_brand_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate each brand's distinct outlets and headlines.

    The estimates are exact up to about 8,000 distinct values and within a few percent above that.
    """
    sketches_df = build_monthly_sketches(read_archive_rows(spark, data_dir))
    return estimate_reach(create_table(sketches_df, output_path(spark, output)))
