"""Phrases whose words stand together more often than their parts suggest, mined from sorted occurrence relations."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Signs that end a piece; no phrase reaches across them.
PIECE_END = ".,;:!?\n\x0b\x0c\r"
#: Tables of up to this many bytes are broadcast to the tasks that look phrases up; larger ones are joined by shuffles.
BROADCAST_BYTES = 64 << 20


def collocations(docs: DataFrame, group_col: str = "lang", text_col: str = "text", min_count: int = 100,
                 longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line
    ends, and into words at spaces and tabs.  ``n`` counts the words of a group and
    ``a`` the places of a phrase of 2 to ``longest`` words; phrases with fewer than ``min_count`` are left out.  Cut in
    two, a phrase scores floor(1000 * a * n / (l * r)), where ``l`` and ``r`` count the
    two parts; its lowest score holds, at the shortest first part.  Phrases that
    stand inside a longer one as often as anywhere are dropped.  Rows are
    ranked by falling score and count, then by phrase.

    A null group is called ``und``.  Null and empty texts have no words; repeated rows
    count again; an empty table gives no rows.  Scores are exact up to
    10^17 words a group.
    """
    counts = stored(_words(docs, group_col, text_col).groupBy("lang", "word").agg(F.count("*").alias("a")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    phrases = frequent_phrases(docs, counts, group_col, text_col, min_count, longest)
    scored = _scores(phrases, totals).join(_enclosed(phrases), ["lang", "phrase"], "left_anti")
    return _ranked(stored(scored, "scored-phrases"), top)


def frequent_phrases(docs: DataFrame, counts: DataFrame, group_col: str, text_col: str, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``words`` and ``a`` of every phrase of 1 to ``longest`` words with at least ``min_count`` places.

    An occurrence relation holds one row per place of a frequent phrase: its piece,
    the position after it and its number.  Relations are stored in sorted buckets of whole pieces, so that each merge-join
    of a phrase with the word after it reads both sides where they lie, in order.
    """
    spark = docs.sparkSession
    found = [stored(counts.filter(F.col("a") >= min_count).select(
        F.monotonically_increasing_id().alias("phrase"), "lang", "word", F.array("word").alias("words"), "a"), "phrases-1")]
    with _Relations(spark) as relations:
        numbers = found[0].select("lang", "word", "phrase")
        small, pieces = _is_small(numbers), _pieces(docs, group_col, text_col)
        # Whole pieces are dealt out as text, much smaller than a row for each word, unless looking words up deals the rows out anew.
        places = _look_up(_places(pieces.repartition(relations.buckets, "piece") if small else pieces), numbers, ["lang", "word"])
        places = places.select("piece", "pos", "phrase")
        if not small:
            places = places.repartition(relations.buckets, "piece")
        words = relations.save(places, "words", "pos")
        longer = words.select("piece", (F.col("pos") + 1).alias("after"), "phrase")
        for size in range(2, longest + 1):
            pairs = (longer.withColumnRenamed("phrase", "start").join(words.withColumnsRenamed({"pos": "after", "phrase": "next"}), ["piece", "after"])
                           .select("piece", (F.col("after") + 1).alias("after"), "start", "next"))
            if size < longest:
                pairs = relations.save(pairs, f"pairs_{size}", "after")
            often = stored(pairs.groupBy("start", "next").agg(F.count("*").alias("a")).filter(F.col("a") >= min_count)
                                .withColumn("phrase", F.monotonically_increasing_id()), f"frequent-{size}")
            first = found[-1].select(F.col("phrase").alias("start"), "lang", "words")
            last = found[0].select(F.col("phrase").alias("next"), "word")
            found.append(stored(often.join(first, "start").join(last, "next").select(
                "phrase", "lang", F.array_append("words", F.col("word")).alias("words"), "a"), f"phrases-{size}"))
            longer = _look_up(pairs, often.select("start", "next", "phrase"), ["start", "next"]).select("piece", "after", "phrase")
            if 2 < size < longest:
                relations.drop(f"pairs_{size - 1}")
    return reduce(DataFrame.union, [f.select("lang", "words", "a") for f in found])


def _lower_text(docs: DataFrame, group_col: str, text_col: str, end: str) -> DataFrame:
    """Lower-cased texts with a space for each tab and ``end`` for each end of a piece."""
    return docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"),
                       F.translate(F.col(text_col).cast("string"), UPPER + "\t" + PIECE_END, LOWER + " " + end * len(PIECE_END)).alias("text"))


def _words(docs: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """``lang`` and ``word``, a row per word."""
    return _lower_text(docs, group_col, text_col, " ").select("lang", F.explode(F.split("text", " ")).alias("word")).filter("word <> ''")


def _pieces(docs: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """``lang``, ``piece`` and ``text`` of every piece of several words, numbered across all texts."""
    pieces = _lower_text(docs, group_col, text_col, "\n").select("lang", F.explode(F.split("text", "\n")).alias("text"))
    return (pieces.select("lang", F.monotonically_increasing_id().alias("piece"), F.trim("text").alias("text"))
                  .filter(F.contains("text", F.lit(" "))))


def _places(pieces: DataFrame) -> DataFrame:
    """``lang``, ``piece``, ``pos`` and ``word``, a row per word."""
    return pieces.select("lang", "piece", F.posexplode(F.array_remove(F.split("text", " "), "")).alias("pos", "word"))


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join a stored table, by broadcast only where its measured size allows it."""
    return rows.join(F.broadcast(table) if _is_small(table) else table, keys)


def _is_small(table: DataFrame) -> bool:
    """Whether a stored table may be broadcast."""
    text = [F.octet_length(c) for c, kind in table.dtypes if kind == "string"]
    return (table.agg(F.sum(sum(text, F.lit(64)))).first()[0] or 0) <= BROADCAST_BYTES


class _Relations:
    """Saves relations as tables of a database of their own, bucketed by piece and sorted; drops them at the end."""

    #: Pieces alone decide the bucket, so joins by piece and position find both sides together; buckets of one file are in order.
    options = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.database = spark, f"occurrences_{uuid.uuid4().hex}"

    def __enter__(self) -> _Relations:
        self.before = {k: self.spark.conf.get(k) for k in self.options}
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{scratch_path(self.spark, 'occurrences')}'")
        for key, value in self.options.items():
            self.spark.conf.set(key, value)
        return self

    def save(self, relation: DataFrame, table: str, position: str) -> DataFrame:
        relation.write.option("compression", "zstd").bucketBy(self.buckets, "piece").sortBy("piece", position).saveAsTable(f"{self.database}.{table}")
        return self.spark.table(f"{self.database}.{table}")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE {self.database}.{table}")

    def __exit__(self, *_) -> None:
        for key, value in self.before.items():
            self.spark.conf.set(key, value)
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")


def _scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two or more words at its lowest-scoring cut."""
    named = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "words", "a")
    part = lambda name, count: named.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = (named.filter(F.size("words") > 1).withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
                 .withColumn("first", F.expr("array_join(slice(words, 1, cut), ' ')"))
                 .withColumn("rest", F.expr("array_join(slice(words, cut + 1, size(words)), ' ')")))
    exact = lambda c: F.col(c).cast("decimal(17,0)")
    parted = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
                  .withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n")).withColumn("below", exact("l") * exact("r")))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("m")
    return parted.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "m.l", "m.r", "n", "m.score")


def _enclosed(phrases: DataFrame) -> DataFrame:
    """Phrases that a longer frequent phrase holds at every one of their places."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> "
                   "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = (phrases.filter(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
                     .groupBy("lang", "phrase").agg(F.max("a").alias("most")))
    own = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "a")
    return longer.join(own, ["lang", "phrase"]).filter("most >= a").select("lang", "phrase")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each group, chosen within slices of the group before the last sort."""
    order = "ORDER BY score DESC, a DESC, phrase"
    sliced = scored.withColumn("slice", F.expr("pmod(xxhash64(phrase), 64)"))
    best = sliced.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, slice {order})")).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})").cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
