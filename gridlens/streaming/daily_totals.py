"""Running per-customer consumption totals over daily readings as they arrive.

New export files of daily customer readings land in a folder over time, possibly out of
order and late.  This job reads them as a Structured Streaming file source and keeps,
per customer, the number of accepted rows, the number of non-NULL ``pap_r`` readings,
their sum and the first and last reading day.

* Rows are validated exactly as the batch load does; rejected rows are appended to a
  Parquet rejects table by a file sink, whose commit log makes each file written once.
* Accepted rows feed a streaming aggregation keyed by ``yc_id``.  Spark partially
  aggregates every micro-batch before the shuffle, so a customer with a large share of
  all rows costs one partial row per task, and keeps the running totals in its state
  store (one row per customer, never per reading).
* Each micro-batch's updated totals are written to ``<out>/updates/batch_id=N`` with
  dynamic partition overwrite, so replaying a batch after a restart rewrites the same
  partition rather than adding rows.  Every few batches the complete totals are written
  to ``<out>/snapshots/upto=N``.  The current totals are the newest snapshot overlaid
  with the newest row per customer of the batches after it.

Progress (the files read per batch, the state and the committed batches) lives in the
checkpoint folder.  A restarted run resumes from it, so no file is lost or counted
twice.  Late rows need no watermark: totals are over all time, not event-time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.operators.customers import validate_daily
from gridlens.schema import USER_DAILY_RAW
from gridlens.session import read_parquet_or_none

TOTALS_COLUMNS = ["yc_id", "rows", "readings", "total", "first_date", "last_date"]
TOTALS_SCHEMA = ("yc_id string, rows bigint, readings bigint, total double, first_date date, "
                 "last_date date")
# Micro-batches between two snapshots of the complete totals.
SNAPSHOT_EVERY = 50


def table_glob(path: str) -> str:
    """A glob matching exactly ``path``, whether it is one Parquet file or a folder of parts.

    The file stream source accepts a folder or a glob but not a single file path; a
    one-character class on the last character keeps the match to this one entry.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def running_totals(facts: DataFrame) -> DataFrame:
    """Per-customer totals of accepted facts (streaming or batch)."""
    return facts.groupBy("yc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("pap_r").alias("readings"),
        F.sum("pap_r").alias("total"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"))


def _newest(rows: DataFrame) -> DataFrame:
    """The row with the largest ``batch_id`` per customer."""
    latest = rows.groupBy("yc_id").agg(
        F.max_by(F.struct(*TOTALS_COLUMNS[1:]), F.col("batch_id")).alias("t"))
    return latest.select("yc_id", *[F.col(f"t.{c}").alias(c) for c in TOTALS_COLUMNS[1:]])


def _totals_upto(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Totals after batch ``upto`` (all batches when None): the newest snapshot at or
    before it plus the updates written since, newest row per customer."""
    updates = read_parquet_or_none(spark, f"{out}/updates")
    if updates is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    snapshots = read_parquet_or_none(spark, f"{out}/snapshots")
    if upto is not None:
        updates = updates.filter(F.col("batch_id") <= upto)
    base = None
    if snapshots is not None:
        marks = snapshots.select("upto").distinct()
        if upto is not None:
            marks = marks.filter(F.col("upto") <= upto)
        newest = marks.agg(F.max("upto")).first()[0]
        if newest is not None:
            base = (snapshots.filter(F.col("upto") == newest)
                    .select("yc_id", *TOTALS_COLUMNS[1:], F.col("upto").cast("bigint").alias("batch_id")))
            updates = updates.filter(F.col("batch_id") > newest)
    rows = updates.select("yc_id", *TOTALS_COLUMNS[1:], F.col("batch_id").cast("bigint"))
    return _newest(rows if base is None else base.unionByName(rows))


def _write_updates(out: str, snapshot_every: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out}/updates"))
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            snapshot = _totals_upto(batch.sparkSession, out, batch_id)
            snapshot.write.mode("overwrite").parquet(f"{out}/snapshots/upto={batch_id}")
    return write


def start_daily_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       snapshot_every: int | None = SNAPSHOT_EVERY):
    """Start the streaming job reading daily export files under ``source``.

    ``out`` receives the totals updates and the rejects; ``checkpoint`` holds the
    progress of both streams and must be on storage every executor and the next run
    can reach.  ``files_per_batch`` caps the files read per micro-batch.  With
    ``available_now`` the job processes everything present and stops; otherwise it
    keeps running.  Every ``snapshot_every`` batches the complete totals are written as
    a snapshot, so reading the current totals never has to go back further than that
    many batches.  Returns the two streaming queries (totals, rejects).
    """
    reader = spark.readStream.schema(USER_DAILY_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)
    facts, rejects = validate_daily(raw)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")

    totals_q = trigger(
        running_totals(facts).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(_write_updates(out, snapshot_every))).start()
    rejects_q = trigger(
        rejects.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .option("path", f"{out}/rejects")).start()
    return totals_q, rejects_q


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals per customer: newest snapshot plus the updates written since."""
    return _totals_upto(spark, out)


def rejected_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rejected rows appended by the stream so far, with the reason."""
    return spark.read.schema("yc_id string, data_date string, reason string").parquet(f"{out}/rejects")


def run_daily_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                     files_per_batch: int | None = None,
                     snapshot_every: int | None = SNAPSHOT_EVERY) -> DataFrame:
    """Process every file present under ``source`` and return the current totals."""
    for q in start_daily_totals(spark, source, out, checkpoint, files_per_batch,
                                snapshot_every=snapshot_every):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return current_totals(spark, out)
