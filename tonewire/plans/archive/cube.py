"""OLAP cube of mentions and sentiment for the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    grouping_id,
    inline,
    lit,
    size,
    struct,
    transform,
)

from tonewire.functions.dates import utc_month
from tonewire.functions.entries import ARCHIVE_ENTRIES, entry_name, entry_type
from tonewire.sources.archive import read_scored_articles


def _mentions_by_type(types_col: str) -> Column:
    """Count an article's mentions per entity type and across all types."""

    def build_cell(all_types: bool, entity_type: Column, count: Column) -> Column:
        return struct(
            lit(all_types).alias("all_types"),
            entity_type.alias("entity_type"),
            count.alias("n"),
        )

    def build_type_cell(entity_type: Column) -> Column:
        return build_cell(
            False,
            entity_type,
            size(F.filter(types_col, lambda x: x.eqNullSafe(entity_type))),
        )

    total_cell = build_cell(True, lit(None).cast("string"), size(types_col))
    return concat(
        transform(array_distinct(types_col), build_type_cell), array(total_cell)
    )


def tone_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions, articles and sentiment by entity type, outlet and month.

    All subtotals are included. ``level`` is a bitmask of the rolled-up dimensions: 4 for entity
    type, 2 for outlet and 1 for month.

    An article has one outlet and one month, so article counts are additive across both. They are
    not additive across entity types, so that subtotal is computed within each row. The cube
    therefore expands pre-aggregated cells rather than mentions, and needs no distinct count.
    """
    named_entries = F.filter(
        ARCHIVE_ENTRIES, lambda entry: entry_name(entry).isNotNull()
    )
    articles_df = read_scored_articles(spark, data_dir).select(
        "source_domain",
        utc_month("date_publish").alias("month"),
        "score",
        transform(named_entries, lambda entry: entry_type(entry)).alias("types"),
    )
    counts_df = articles_df.select("*", inline(_mentions_by_type("types"))).filter(
        col("n") > 0
    )
    type_dims = ["all_types", "entity_type"]
    additive_dims = ["source_domain", "month"]
    cells_df = counts_df.groupBy(*type_dims, *additive_dims).agg(
        F.sum("n").alias("mentions"),
        F.count("*").alias("articles"),
        F.sum(col("n") * col("score")).alias("total"),
    )

    grouping_sets = [
        type_dims + dims for dims in (additive_dims, ["source_domain"], ["month"], [])
    ]
    cube_df = cells_df.groupingSets(grouping_sets, *type_dims, *additive_dims).agg(
        grouping_id().alias("left_out"),
        F.sum("mentions").alias("n_mentions"),
        F.sum("articles").alias("n_articles"),
        (F.sum("total") / F.sum("mentions")).alias("mean_score"),
    )
    level = (
        (4 * col("all_types").cast("int") + col("left_out")).cast("int").alias("level")
    )
    return cube_df.select(
        level, "entity_type", *additive_dims, "n_mentions", "n_articles", "mean_score"
    )
