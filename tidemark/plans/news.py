"""News jobs: article table, lexicon polarity, pooled model sentiment and shared topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import running, safe_div, series_window, utc_date
from tidemark.operators.indicators import with_returns
from tidemark.sources.daily_bars import load_daily_bars
from tidemark.sources.news import load_articles
from tidemark.sources.tables import read_table

# Built lexicon of headline polarity words: +1 words, then -1 words.
POSITIVE_WORDS = ["beats", "raises", "wins", "expands", "strong", "stronger", "steady"]
NEGATIVE_WORDS = ["misses", "cuts", "delays", "loses", "weak", "lower", "cautious"]

LETTER_RUNS = r"\p{L}+"


def tokens(text: Column) -> Column:
    """Maximal runs of letters (any script) after lower-casing."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(LETTER_RUNS), 0)


def polarity(text: Column, positive: list[str] = POSITIVE_WORDS, negative: list[str] = NEGATIVE_WORDS) -> Column:
    """(positive - negative) / (positive + negative) lexicon tokens; 0 when there are none."""
    toks = tokens(text)
    pos_set = F.array(*[F.lit(w) for w in positive])
    neg_set = F.array(*[F.lit(w) for w in negative])
    pos = F.size(F.filter(toks, lambda t: F.array_contains(pos_set, t)))
    neg = F.size(F.filter(toks, lambda t: F.array_contains(neg_set, t)))
    return F.when(pos + neg > 0, (pos - neg) / (pos + neg)).otherwise(F.lit(0.0))


def news_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per article of every valid news response, written with the quarantined responses."""
    from tidemark.sources.news import quarantined_news
    from tidemark.sources.sinks import publish
    bad = quarantined_news(read_table(spark, root, "news"))
    return publish(spark, load_articles(spark, root), "articles", extra={"quarantine": bad})


def news_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon polarity of titles, and of title plus description, per equity (0 without news)."""
    articles = load_articles(spark, root)
    scored = articles.select(
        "symbol", polarity(F.col("title")).alias("t"),
        polarity(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))).alias("f"))
    per_symbol = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("articles"), F.avg("t").alias("title_polarity"),
                                              F.avg("f").alias("full_polarity"))
    symbols = read_table(spark, root, "daily_bars").select(F.col("stock_symbol").alias("symbol")).dropna().distinct()
    return (symbols.join(per_symbol, "symbol", "left")
                   .select("symbol", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
                           F.coalesce("title_polarity", F.lit(0.0)).alias("title_polarity"),
                           F.coalesce("full_polarity", F.lit(0.0)).alias("full_polarity")))


def scored_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Articles with complete model logits (positive, negative, neutral)."""
    logits = read_table(spark, root, "headline_logits").dropDuplicates(["news_id", "article_no"])
    arts = load_articles(spark, root).select("news_id", "article_no", "symbol", "published_at")
    joined = arts.join(logits, ["news_id", "article_no"])
    return joined.filter(F.col("positive").isNotNull() & F.col("negative").isNotNull()
                         & F.col("neutral").isNotNull() & F.col("published_at").isNotNull())


def pooled_sentiment_rows(headlines: DataFrame, days: DataFrame, lookback: int = 3) -> DataFrame:
    """Per (symbol, day): logits summed over headlines published in [day - lookback, day), softmax, argmax.

    Window bounds fall on UTC midnights, so a headline belongs to the days
    1..lookback after its publication date: each headline is expanded to
    those days and matched by an equi-join, never a range join.
    """
    expanded = (headlines.withColumn("_pub", utc_date("published_at"))
                         .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(lookback))))
                         .withColumn("ts", F.date_add("_pub", F.col("_k"))))
    sums = expanded.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("headlines"),
                                                F.sum("positive").alias("p"), F.sum("negative").alias("n"),
                                                F.sum("neutral").alias("u"))
    out = days.join(sums, ["symbol", "ts"], "left")
    top = F.greatest("p", "n", "u")
    ep, en, eu = F.exp(F.col("p") - top), F.exp(F.col("n") - top), F.exp(F.col("u") - top)
    total = ep + en + eu
    pick = F.when((F.col("p") >= F.col("n")) & (F.col("p") >= F.col("u")), "positive") \
            .when(F.col("n") >= F.col("u"), "negative").otherwise("neutral")
    prob = F.when(pick == "positive", ep / total).when(pick == "negative", en / total).otherwise(eu / total)
    has = F.col("headlines").isNotNull()
    return out.select("symbol", "ts", F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"),
                      F.when(has, prob).otherwise(F.lit(0.0)).alias("probability"),
                      F.when(has, pick).otherwise(F.lit("neutral")).alias("sentiment"))


def pooled_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per equity and trading day, the pooled sentiment of the previous three days' headlines."""
    days = load_daily_bars(spark, root).select("symbol", "ts")
    return pooled_sentiment_rows(scored_headlines(spark, root), days)


def event_study(bars: DataFrame, reach: int = 5) -> DataFrame:
    """Mean abnormal return around events, per kind of event and distance in bars, with its t statistic and sum.

    ``bars`` has ``symbol``, ``ts``, ``ret`` and ``event`` (the kind of event on that bar, or null).  A return is
    abnormal by its distance from the mean return of all symbols on the date.  Bars near
    several events count for each of them.
    """
    market = bars.groupBy("ts").agg(F.avg("ret").alias("market"))
    w = series_window(["symbol"])
    around = F.array(*[F.struct(F.lit(k).alias("bar_offset"), F.lag("event", k).over(w).alias("sentiment"))
                       for k in range(-reach, reach + 1)])
    near = (bars.withColumn("around", around).filter("ret is not null").withColumn("near", F.explode("around"))
                .filter("near.sentiment is not null").join(market, "ts")
                .select("near.*", (F.col("ret") - F.col("market")).alias("abnormal")))
    stats = near.groupBy("sentiment", "bar_offset").agg(
        F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal"), F.stddev_samp("abnormal").alias("deviation"))
    t = safe_div(F.col("mean_abnormal") * F.sqrt("events"), F.col("deviation"))
    return stats.select("sentiment", "bar_offset", "events", "mean_abnormal", t.alias("t_stat"),
                        F.sum("mean_abnormal").over(running(series_window(["sentiment"], "bar_offset"))).alias("cumulative"))


def news_event_study(spark: SparkSession, root: str, threshold: float = 0.999) -> DataFrame:
    """How equities move, relative to the market, in the days around strongly positive or negative news.

    An event is a day whose pooled sentiment passes the news bot's threshold, unless the
    bar before it did so with the same sentiment.
    """
    bars = with_returns(load_daily_bars(spark, root)).select("symbol", "ts", "ret")
    pooled = pooled_sentiment_rows(scored_headlines(spark, root), bars)
    strong = F.when((F.col("probability") > threshold) & (F.col("sentiment") != "neutral"), F.col("sentiment"))
    w = series_window(["symbol"])
    days = bars.join(pooled.select("symbol", "ts", strong.alias("strong")), ["symbol", "ts"])
    first = ~F.col("strong").eqNullSafe(F.lag("strong").over(w))
    return event_study(days.withColumn("event", F.when(first, F.col("strong"))))


def news_topics(spark: SparkSession, root: str, k: int = 5, seed: int = 3) -> DataFrame:
    """Five latent topics over all article text, fitted once; each article's topic mixture.

    Terms are lower-cased letter runs without English stop words, kept when in
    at least 2 articles and at most 95% of them, weighted by TF-IDF.  Each
    distinct text is scored once, so repeated articles share one mixture.
    The fitted vocabulary and topic model are saved under the checkpoint folder.
    """
    from tidemark.operators.text_models import fit_topics
    articles = load_articles(spark, root)
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    docs = articles.select("news_id", "article_no", text.alias("text"))
    return fit_topics(docs, k=k, seed=seed)
