"""Stream sources, runs to completion, and the recompute-on-arrival sink.

Streams read landed files with a declared schema.  A run uses the
``availableNow`` trigger: it processes everything present, closes the
watermark with a final no-data batch and stops, and a later run resumes
from the same checkpoint, so a stop and restart neither loses nor repeats
output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import is_folder, path_exists
from tidemark.sources.tables import SCHEMAS


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Watch pattern for a landed table: its folder, or a one-file glob for a single file."""
    folder = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, folder):
        return folder
    single = f"{root.rstrip('/')}/{name}.parquet"
    if is_folder(spark, single):
        return single
    # The file source watches folders or globs; a bracket keeps the pattern to this one file.
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of one table, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Write a stream to a Parquet sink until the available input is consumed."""
    query = (stream.writeStream.outputMode(mode).format("parquet").option("path", sink)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Drive ``handler(batch, batch_id)`` over the available input (at-least-once; handlers are idempotent)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def recompute_partitions(store: str, out: str, part_col: str,
                         recompute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler keeping ``out`` equal to ``recompute(all stored rows)``.

    Each batch is appended to ``store`` (partitioned by ``part_col``); the
    partitions it touched are read back whole, recomputed, and written over
    the same partitions of ``out``.  A replayed batch only appends copies
    that the recompute deduplicates, so reruns and restarts leave the output
    unchanged, and the final output does not depend on arrival order.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch.write.mode("append").partitionBy(part_col).parquet(store)
        touched = [r[0] for r in batch.select(part_col).distinct().collect()]
        stored = spark.read.parquet(store).filter(F.col(part_col).isin(touched))
        result = recompute(stored)
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(part_col).parquet(out))
    return handle
