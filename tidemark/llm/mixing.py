"""Mix sources to target weights by capped water-filling; DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.session import stored

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each source's documents are dealt to so many slices by the hash that orders them.
SLICES = 4096


def fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Share ``budget`` among sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    A source that its share would take above its limit is clamped there, and
    the excess goes to the others by weight until none is above.  Sources
    reach their limits in the order of limit by weight, so running sums in
    that order give the level at which the filling stops.  The rows are the
    sources, not their documents.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy("_reach", "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_reach", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = safe_div(budget - F.coalesce(F.sum("_limit").over(order), F.lit(0.0)), F.sum("weight").over(rest))
    filled = (sources.withColumn("_limit", limit).withColumn("_reach", safe_div(F.col("_limit"), F.col("weight")))
                     .withColumn("_level", level))
    # The first source that stays below its limit sets the level of all; counting more sources as clamped only lowers it.
    final = F.max(F.when(F.col("_level") <= F.col("_reach"), F.col("_level"))).over(Window.partitionBy())
    return (filled.withColumn("target", F.least("_limit", F.coalesce(final * F.col("weight"), "_limit")))
                  .drop("_limit", "_reach", "_level"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document so that every source comes to its target number of words.

    Sources in code point order, null last, have the given weights, repeated
    as needed, and share as many words as all documents hold; a source is
    taken at most ``max_epochs`` times.  Every document is taken the whole
    number of times that fits its source's target.  For the fraction left,
    one more copy is taken of the documents that come first in a seeded
    order, up to the one nearest the target, so a source misses its target
    by half a document at most.

    Returns ``id``, ``source``, ``size`` (words; 0 for null), ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies x size) for every row.  The
    seeded order depends on ids alone, so reruns agree; rows that repeat an
    id are taken alike.
    """
    sized, plan = _plan(docs, id_col, text_col, source_col, weights, max_epochs, seed)
    return _with_copies(sized, plan).select("id", "source", "size", "source_size", "target", "copies",
                                            (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """The documents as :func:`mix_sources` takes them: every row as often as it says, with the columns of ``docs``.

    Rows meet the plan of their source, which is small, so texts are not shuffled.
    """
    _, plan = _plan(docs, id_col, text_col, source_col, weights, max_epochs, seed)
    rows = docs.select(F.struct("*").alias("row"), *_placed(id_col, source_col, seed))
    return (_with_copies(rows, plan).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def _placed(id_col: str, source_col: str, seed: int) -> list[Column]:
    """A document's source, its place in the seeded order, and the slice of that order it falls in."""
    place = F.xxhash64(F.lit(seed), F.col(id_col).cast("long"))
    return [F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), place.alias("place"),
            F.floor((place / 2.0**64 + 0.5) * SLICES).cast("int").alias("slice")]


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row with its source's plan and say how many copies are taken."""
    first = (F.col("slice") < F.col("last_slice")) | F.coalesce(F.struct("place", "id") <= F.col("last"), F.lit(False))
    joined = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", F.col("whole") + F.when((F.col("extra") > 0) & first, 1).otherwise(0))


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...],
          max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    words = F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD))
    sized = stored(docs.select(*_placed(id_col, source_col, seed), F.coalesce(words, F.lit(0)).cast("long").alias("size")), "sizes")
    plan = stored(source_plan(sized, weights, max_epochs), "source-plan")
    # Only the slice in which a source's fraction runs out is put in order row by row.
    ends = plan.select(F.col("source").alias("_source"), "last_slice", "before", "extra")
    cut = sized.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("last_slice")))
    order = Window.partitionBy("source").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    last = (cut.withColumn("fits", middle <= F.col("extra")).filter("fits")
               .groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("place", "id")).alias("last")))
    return sized, stored(plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "source-plan")


def source_plan(sized: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Per source: its ``target``, ``whole`` repetitions, ``extra`` words beyond them, and the slice where these run out."""
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slices")
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    filled = fill(sources.withColumn("weight", weight), F.sum("source_size").over(Window.partitionBy()), max_epochs)
    epochs = F.coalesce(safe_div(F.col("target"), F.col("source_size")), F.lit(0.0))
    # A target within rounding of a whole number of repetitions has no fraction.
    whole = F.when(F.abs(epochs - F.round(epochs)) < 1e-12, F.round(epochs)).otherwise(F.floor(epochs)).cast("long")
    filled = (filled.withColumn("whole", whole)
                    .withColumn("extra", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = slices.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    last = (reached.withColumnRenamed("source", "_source")
                   .join(filled, F.col("source").eqNullSafe(F.col("_source")))
                   .filter(F.col("before") <= F.col("extra"))
                   .groupBy("_source").agg(F.max(F.struct("slice", "before")).alias("at")))
    return (filled.join(last, F.col("source").eqNullSafe(F.col("_source")))
                  .select("source", "source_size", "target", "whole", "extra", F.col("at.slice").alias("last_slice"), F.col("at.before").alias("before")))
