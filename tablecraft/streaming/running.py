"""Running aggregates over files arriving in a folder.

The aggregation state lives in Spark's state store under the query's checkpoint
folder, so a stopped query resumes where it left off without losing or
recounting input.  Each micro-batch emits the keys it changed with their new
running values (update mode); the sink appends them to a change log,
``changes/batch_id=<n>/attempt=<random>``, and never overwrites anything.  The
current table is the value of each key from its latest batch: a batch replayed
after a failure writes a second attempt with the same values, which the fold
absorbs.  Only changed keys are written per batch, so the output per batch does
not grow with the total number of keys.  Every ``FOLD_EVERY`` batches the current table is stored as a snapshot,
so a reader needs one snapshot and the batches after it, however long the log is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecraft.sources.storage import completed_runs


def folder_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` as a stream; new files are picked up as they arrive.

    ``file_glob`` names files of the folder, or tables in it that are folders of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces even a plain name is a pattern; as a plain path Spark would insist on a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


#: Batches after which the change log is folded into a snapshot.
FOLD_EVERY = 20


def _log_schema(agg_schema: StructType) -> StructType:
    return StructType(list(agg_schema.fields) + [StructField("batch_id", LongType()),
                                                  StructField("attempt", StringType())])


def start_running_aggregate(stream: DataFrame, keys: list[str], aggs: list[Column], out_dir: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the running aggregate; its change log and checkpoint live in ``out_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it triggers every ``processing_time``.  Restarting with the same
    ``out_dir`` resumes from the checkpoint.
    """
    spark = stream.sparkSession
    agg = stream.groupBy(*keys).agg(*aggs)
    changes = f"{out_dir}/changes"
    empty = spark.createDataFrame([], agg.schema)
    empty.write.mode("errorifexists").parquet(f"{changes}/batch_id=-1/attempt=start-{uuid.uuid4().hex}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{changes}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")
        if (batch_id + 1) % FOLD_EVERY == 0:
            folder = f"snapshot-{uuid.uuid4().hex}"
            current_table(batch.sparkSession, out_dir, keys, agg.schema).write.mode("errorifexists").parquet(f"{out_dir}/{folder}")
            done = batch.sparkSession.createDataFrame([(folder, batch_id)], "folder string, last bigint")
            done.coalesce(1).write.mode("append").parquet(f"{out_dir}/completed")

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, out_dir: str, keys: list[str], agg_schema: StructType) -> DataFrame:
    """The running aggregate as a table: each key's values from its latest batch."""
    log = spark.read.schema(_log_schema(agg_schema)).parquet(f"{out_dir}/changes").drop("attempt")
    if snapshots := completed_runs(spark, out_dir):
        latest = snapshots.agg(F.max_by(F.struct("folder", "last"), "last").alias("s")).first()["s"]
        stored = spark.read.schema(agg_schema).parquet(f"{out_dir}/{latest['folder']}").withColumn("batch_id", F.lit(latest["last"]))
        log = log.where(F.col("batch_id") > latest["last"]).unionByName(stored)
    values = [f.name for f in agg_schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_running_aggregate(stream: DataFrame, keys: list[str], aggs: list[Column], out_dir: str) -> DataFrame:
    """Process all available input (resuming from ``out_dir``) and return the current table."""
    agg_schema = stream.groupBy(*keys).agg(*aggs).schema
    query = start_running_aggregate(stream, keys, aggs, out_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(stream.sparkSession, out_dir, keys, agg_schema)
