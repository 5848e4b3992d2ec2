"""Raw news API responses flattened to one row per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_table

ARTICLE = T.StructType([T.StructField("title", T.StringType(), True),
                        T.StructField("description", T.StringType(), True),
                        T.StructField("publishedAt", T.StringType(), True)])
PAYLOAD = T.StructType([T.StructField("status", T.StringType(), True),
                        T.StructField("totalResults", T.LongType(), True),
                        T.StructField("articles", T.ArrayType(ARTICLE), True)])

ARTICLE_COLUMNS = ["news_id", "article_no", "symbol", "fetched_at", "title", "description", "published_at"]


def _checked(news: DataFrame) -> DataFrame:
    return news.withColumn("_valid", F.try_parse_json("payload").isNotNull())


def flatten_news(news: DataFrame) -> DataFrame:
    """One row per article of every response whose payload is valid JSON; text kept exactly."""
    parsed = (_checked(news).filter("_valid")
                            .withColumn("_p", F.from_json("payload", PAYLOAD)))
    exploded = parsed.select("news_id", "symbol", "fetched_at",
                             F.posexplode(F.col("_p.articles")).alias("article_no", "a"))
    return exploded.select("news_id", F.col("article_no").cast("int"), "symbol", "fetched_at",
                           F.col("a.title").alias("title"), F.col("a.description").alias("description"),
                           F.try_to_timestamp(F.col("a.publishedAt")).alias("published_at"))


def quarantined_news(news: DataFrame) -> DataFrame:
    """Responses whose payload does not parse as JSON."""
    return _checked(news).filter(~F.col("_valid")).select("news_id", "symbol", "fetched_at", "payload")


def load_articles(spark: SparkSession, root: str) -> DataFrame:
    return flatten_news(read_table(spark, root, "news"))


def write_articles(articles: DataFrame, path: str) -> None:
    articles.write.mode("overwrite").parquet(path)
