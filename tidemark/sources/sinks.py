"""Publishing job outputs as tables: a new folder for each run, or one fixed place whose parts are replaced or added to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import checkpoint_dir, path_exists, scratch_path, stored

#: A table's manifest: which folder holds each of its parts; the highest version counts.
MANIFEST = "part string, version long, path string"


def publish(spark: SparkSession, table: DataFrame, name: str, partition_by: list[str] | None = None,
            extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write ``table`` (and any side tables such as a quarantine) under a fresh run folder; return it as stored.

    Each table is written in overwrite mode, so rerunning a step replaces its
    output instead of adding to it.  The returned DataFrame reads the stored
    files back with the original column order.
    """
    base = scratch_path(spark, name)
    writer = table.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/{name}")
    for side_name, side in (extra or {}).items():
        side.write.mode("overwrite").parquet(f"{base}/{side_name}")
    # The declared schema also reads back an empty table (no data files) correctly.
    return spark.read.schema(table.schema).parquet(f"{base}/{name}").select(*table.columns)


def table_place(spark: SparkSession, root: str, name: str) -> str:
    """The fixed folder of a published table: one for each name and landing folder, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{hashlib.sha256(str(root).encode()).hexdigest()[:16]}/{name}"


def replace_part(table: DataFrame, place: str, part: str) -> None:
    """Make ``table`` the current content of one part of the table at ``place``.

    The rows go to a new folder.  One more row in the manifest then points at it, so readers see either the old or
    the new content, and a run that stops before has no effect.  Earlier content stays until an administrator clears it.
    """
    spark = table.sparkSession
    path = f"{place}/data-{uuid.uuid4().hex}"
    table.write.parquet(path)
    entry = spark.createDataFrame([(part, len(_manifest(spark, place)) + 1, path)], MANIFEST)
    entry.coalesce(1).write.mode("append").parquet(f"{place}/manifest")


def current_parts(spark: SparkSession, place: str, schema: StructType) -> DataFrame:
    """The table at ``place``: the latest content of each of its parts; empty before the first."""
    latest = {part: path for part, _, path in sorted(_manifest(spark, place), key=lambda entry: entry[1])}
    return spark.read.schema(schema).parquet(*latest.values()) if latest else spark.createDataFrame([], schema)


def append_new_rows(table: DataFrame, place: str) -> DataFrame:
    """Add the rows that the table at ``place`` doesn't hold yet, and return the whole; a row that stands n times is kept n times."""
    spark = table.sparkSession
    new = stored(table.exceptAll(current_parts(spark, place, table.schema)), "new-rows")
    if not new.isEmpty():
        replace_part(new, place, f"added-{uuid.uuid4().hex}")
    return current_parts(spark, place, table.schema)


def _manifest(spark: SparkSession, place: str) -> list[tuple[str, int, str]]:
    """A row per part and version, few and small."""
    path = f"{place}/manifest"
    return [tuple(r) for r in spark.read.schema(MANIFEST).parquet(path).collect()] if path_exists(spark, path) else []
