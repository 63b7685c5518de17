"""Stored records of the stream: distinct events, finished files, freshness.

Both jobs handle arriving files batch by batch. What a batch adds is written to a
folder of its own, so a batch replayed after a failure writes the same again and
earlier results never change. Progress lives in the query's checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.session import adaptive_batch, state_partitions
from ledgerflow.sources.files import list_names, path_exists, read_small_file, write_small_file
from ledgerflow.streaming.events import decode_lines, dedup_key, parsed_events
from ledgerflow.streaming.serving import first_of_new, mark_new, read_line_stream

EVENTS, FILES = "events", "files"
OPEN, CLOSED, LATE = "open_windows", "closed_windows", "late_events"
EVENT_COLUMNS = ("line_id long, file_name string, transaction_id string, account_id string, transaction_type string, "
                 "amount decimal(18,2), channel string, province string, event_ts timestamp")
FILE_COLUMNS = ("file_name string, arrived_at timestamp, lines long, parsed long, corrupt long, new_events long, "
                "redelivered long, null_ids long")
WINDOW_COLUMNS = "window_start timestamp, within_sla long, breaches long, max_lag_seconds long"
LATE_COLUMNS = "line_id string, window_start timestamp, event_ts timestamp, arrived_at timestamp, lag_seconds long"


def read_batches(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """All that was written below ``folder`` so far; empty if nothing was."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(folder)


def _start(lines: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str) -> StreamingQuery:
    def adaptively(batch: DataFrame, batch_id: int) -> None:
        with adaptive_batch(batch.sparkSession):
            handle(batch, batch_id)

    with state_partitions(lines.sparkSession):
        return (lines.writeStream.foreachBatch(adaptively).option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


# ------------------------------------------------------ events and files

def record_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write the batch's new events, each from its first delivery, and one row for
    each of its files."""
    rows = batch.persist()
    try:
        events = parsed_events(first_of_new(rows))
        names = [column.split()[0] for column in EVENT_COLUMNS.split(", ")]
        events.select(*names).write.mode("overwrite").parquet(f"{output_dir}/{EVENTS}/batch={batch_id}")

        lines, parsed = rows.where("not __new"), rows.where("not corrupt and transaction_id is not null")
        first = first_of_new(parsed.select("__key", "__new", "arrived_at", "line_id", "file_name", "line_no"),
                             ["arrived_at", "file_name", "line_no"])
        new = first.groupBy("file_name").agg(F.count("*").alias("new_events"))
        has_id = F.col("transaction_id").isNotNull()
        counts = lines.groupBy("file_name", "arrived_at").agg(
            F.count("*").alias("lines"), F.count_if(~F.col("corrupt")).alias("parsed"), F.count_if("corrupt").alias("corrupt"),
            F.count_if(~F.col("corrupt") & has_id).alias("with_id"), F.count_if(~F.col("corrupt") & ~has_id).alias("null_ids"))
        files = counts.join(new, "file_name", "left").withColumn("new_events", F.coalesce("new_events", F.lit(0)))
        (files.select("file_name", "arrived_at", "lines", "parsed", "corrupt", "new_events",
                      (F.col("with_id") - F.col("new_events")).alias("redelivered"), "null_ids")
         .write.mode("overwrite").parquet(f"{output_dir}/{FILES}/batch={batch_id}"))
    finally:
        rows.unpersist()


def start_event_log(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None,
                    read: Callable[[SparkSession, str, int | None], DataFrame] = read_line_stream) -> StreamingQuery:
    """Append the distinct events of every unseen file to ``events`` and a row about
    the file to ``files``, then stop. Redeliveries are told by the transaction id,
    which the query's state store remembers."""
    lines = decode_lines(read(spark, landing_dir, max_files_per_trigger)).drop("line").withColumn("__key", dedup_key())
    return _start(mark_new(lines), lambda batch, batch_id: record_batch(batch, batch_id, output_dir), checkpoint_dir)


# ------------------------------------------------------ freshness

class FreshnessBatch:
    """``foreachBatch`` handler that counts events per window of event time.

    A window is written once, when files arrive that are more than ``grace``
    seconds newer than its end. Events that arrive later than that go to a table of
    their own. Only windows still open are carried from batch to batch."""

    def __init__(self, output_dir: str, length: int = 300, target: int = 300, grace: int = 3600):
        self.output_dir, self.length, self.target, self.grace = output_dir.rstrip("/"), length, target, grace

    def clock(self, spark: SparkSession, batch_id: int) -> int:
        """Latest arrival up to a batch, in microseconds; very early before the first."""
        if batch_id < 0:
            return -(1 << 62)
        return json.loads(read_small_file(spark, f"{self.output_dir}/_clock/{batch_id}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seconds = F.unix_seconds("event_ts")
        start = seconds - F.pmod(seconds, F.lit(self.length))
        closes = (F.unix_seconds("window_start") + self.length + self.grace) * 1_000_000
        batch = batch.persist()
        events = (batch.where("event_ts is not null").withColumn("window_start", F.timestamp_seconds(start))
                  .withColumn("lag_seconds", F.unix_seconds("arrived_at") - seconds))
        try:
            before = self.clock(spark, batch_id - 1)
            now = max(before, batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or before)
            late = (F.unix_micros("arrived_at") > closes) | (closes < before)
            (events.where(late).select(F.col("line_id").cast("string"), "window_start", "event_ts", "arrived_at", "lag_seconds")
             .write.mode("overwrite").parquet(f"{self.output_dir}/{LATE}/batch={batch_id}"))
            own = events.where(~late).groupBy("window_start").agg(
                F.count_if(F.col("lag_seconds") <= self.target).alias("within_sla"),
                F.count_if(F.col("lag_seconds") > self.target).alias("breaches"), F.max("lag_seconds").alias("max_lag_seconds"))
            carried = read_batches(spark, f"{self.output_dir}/{OPEN}/batch={batch_id - 1}", WINDOW_COLUMNS)
            windows = carried.unionByName(own).groupBy("window_start").agg(
                F.sum("within_sla").alias("within_sla"), F.sum("breaches").alias("breaches"),
                F.max("max_lag_seconds").alias("max_lag_seconds"))
            for table, rows in ((CLOSED, windows.where(closes < now)), (OPEN, windows.where(closes >= now))):
                rows.write.mode("overwrite").parquet(f"{self.output_dir}/{table}/batch={batch_id}")
            write_small_file(spark, f"{self.output_dir}/_clock/{batch_id}", json.dumps(now))
        finally:
            batch.unpersist()


def start_freshness(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None,
                    read: Callable[[SparkSession, str, int | None], DataFrame] = read_line_stream, **limits: int) -> StreamingQuery:
    """Keep the freshness windows up to date with every unseen file, then stop.
    ``limits`` are those of ``FreshnessBatch``."""
    events = parsed_events(decode_lines(read(spark, landing_dir, max_files_per_trigger)))
    return _start(events.select("line_id", "event_ts", "arrived_at"), FreshnessBatch(output_dir, **limits), checkpoint_dir)


def freshness_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every window so far, closed or still open, with its count of late events."""
    batches = [int(name) for name in list_names(spark, f"{output_dir}/_clock") if name.isdecimal()]
    still_open = read_batches(spark, f"{output_dir}/{OPEN}/batch={max(batches, default=0)}", WINDOW_COLUMNS)
    counted = read_batches(spark, f"{output_dir}/{CLOSED}", WINDOW_COLUMNS).unionByName(still_open)
    late = read_batches(spark, f"{output_dir}/{LATE}", LATE_COLUMNS).groupBy("window_start").agg(F.count("*").alias("late"))
    none = F.lit(0).cast("bigint")
    return counted.join(late, "window_start", "full").select(
        "window_start", F.coalesce("within_sla", none).alias("within_sla"), F.coalesce("breaches", none).alias("breaches"),
        "max_lag_seconds", F.coalesce("late", none).alias("late"))
