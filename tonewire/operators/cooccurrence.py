"""Article-level co-occurrence counts for pairs of names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from tonewire.functions.arrays import blocks
from tonewire.operators.joins import join_skewed
from tonewire.sources.scratch import materialize

TILE_NAMES = 256


class Cooccurrence:
    """Name and pair counts over articles that each have an array of distinct ``names``.

    Pairs are generated per article and partially aggregated before the shuffle, so even a name in
    a third of all articles causes no skew. Each row explodes into at most one tile of
    ``tile_names`` by ``tile_names`` pairs. Longer arrays are pruned of names too rare to qualify,
    then split into tiles that are distributed across the cluster. Results are never truncated.
    """

    def __init__(self, articles: DataFrame, tile_names: int = TILE_NAMES):
        self.tile_names = tile_names
        self._measures = [column for column in articles.columns if column != "names"]
        with_ids = articles.withColumn("article", monotonically_increasing_id())
        self._articles = materialize(with_ids, "name_lists")
        stats = self._articles.agg(count("*"), F.max(size("names"))).first()
        self.n_articles = stats[0]
        self._longest_list = stats[1] or 0

    def name_counts(self) -> DataFrame:
        """Return (name, n_articles) for every name."""
        names = self._articles.select(explode("names").alias("name"))
        return names.groupBy("name").agg(count("*").alias("n_articles"))

    def shared_mentions(self) -> DataFrame:
        """Return (article, name) for each name in articles with more than one name."""
        multi_name_articles = self._articles.filter(size("names") > 1)
        return multi_name_articles.select("article", explode("names").alias("name"))

    def pair_counts(self, min_shared: int, *aggregates: Column) -> DataFrame:
        """Return (a, b, n_shared) with a < b for names sharing at least ``min_shared`` articles.

        ``aggregates`` over the other columns are computed on each pair's shared articles.
        """
        fits_one_tile = size("names").between(2, self.tile_names)
        tiles = self._articles.filter(fits_one_tile).select(
            col("names").alias("rows"), col("names").alias("columns"), *self._measures
        )
        if self._longest_list > self.tile_names:
            tiles = tiles.unionByName(self._tiles_of_long_lists(min_shared))

        pairs = tiles.withColumn("a", explode("rows")).withColumn(
            "b", explode("columns")
        )
        ordered = pairs.filter(col("a") < col("b"))
        counts = ordered.groupBy("a", "b").agg(
            count("*").alias("n_shared"), *aggregates
        )
        return counts.filter(col("n_shared") >= min_shared)

    def with_name_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_a`` and ``n_b``, the article counts for each name in a pair."""
        counts = self.name_counts()
        for side in ("a", "b"):
            pairs = join_skewed(pairs, counts.toDF(side, f"n_{side}"), [side])
        return pairs

    def _tiles_of_long_lists(self, min_shared: int) -> DataFrame:
        lists = self._articles.filter(size("names") > self.tile_names)
        if min_shared > 1:
            frequent_names = self.name_counts().filter(col("n_articles") >= min_shared)
            mentions = lists.select(
                "article", *self._measures, explode("names").alias("name")
            )
            frequent_mentions = join_skewed(
                mentions, frequent_names, ["name"], "left_semi"
            )
            names = collect_list("name").alias("names")
            lists = frequent_mentions.groupBy("article", *self._measures).agg(names)

        sorted_lists = lists.withColumn("names", sort_array("names"))
        chunked = sorted_lists.withColumn(
            "blocks", blocks(col("names"), self.tile_names)
        )
        tile_rows = chunked.select(
            posexplode("blocks").alias("at", "rows"), "blocks", *self._measures
        )
        upper_blocks = F.slice("blocks", col("at") + 1, size("blocks"))
        tiles = tile_rows.select(
            "rows", explode(upper_blocks).alias("columns"), *self._measures
        )
        # An explicit partition count stops AQE from coalescing tiles that are small but expensive.
        return tiles.repartition(2 * tiles.sparkSession.sparkContext.defaultParallelism)
