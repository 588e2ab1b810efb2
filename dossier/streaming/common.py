"""Shared pieces of the incremental jobs: reading a stored table as a file
stream, and running a stream to completion with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dossier.tables import table_schema


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one table of ``base_dir``, stored as Parquet files or as a folder of them (new files become new batches)."""
    reader = spark.readStream.schema(table_schema(spark, base_dir, name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # File streams take folders or patterns; this one matches no other table.
    return reader.parquet(f"{base_dir}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_to_table(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table until the available input is done.

    The file sink commits each batch through its metadata log and the
    checkpoint records progress, so a restart neither loses nor repeats rows.
    """
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", sink_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_batches(stream: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle(batch_df, batch_id)`` on each micro-batch until the available input is done.

    ``handle`` must be idempotent per ``batch_id`` (a replayed batch overwrites
    its own output), which gives exactly-once results across restarts.
    """
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
