"""The late-data window job, run incrementally over micro-batches.

Spark's own watermark is one threshold per micro-batch and drops late rows
silently, so this job applies the per-arrival rules of
``kelvin.operators.lateness`` itself, inside ``foreachBatch``:

1. the watermark at each arrival continues from the largest event time of
   earlier batches (kept in a one-row state table);
2. rows are classified as on time, correction or late;
3. late rows go unchanged to the late output, corrections emit a corrected
   result at once, and a window's on-time result fires at the arrival whose
   watermark reaches its end;
4. the aggregates of windows that can still fire or take corrections are
   kept in an open-windows state table.

Every attempt at a micro-batch writes its outputs and state to new folders; one
line in a log, written last, makes the attempt count.  Readers see only attempts
in the log, so a half-written batch is ignored and simply runs again, and nothing is
ever deleted.  Batch ``n`` continues from the state of batch ``n - 1`` and stops if it is missing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.operators.lateness import CORRECTION, LATE, ON_TIME, firing_positions
from kelvin.operators.scan import bucket_width
from kelvin.operators.watermark import with_watermark_column
from kelvin.operators.windows import window_end
from kelvin.streaming.jobs import dedupe_stream

STATE_SCHEMA = ("id string, window_end long, n long, min_temp double, n_on long, min_on double, last_seq long, "
                "last_ts long, fired boolean")
RESULT_COLUMNS = ["id", "window_end", "at_seq", "kind", "n", "min_temp", "last_ts"]


RESULT_SCHEMA = "id string, window_end long, at_seq long, kind string, n long, min_temp double, last_ts long"
LATE_SCHEMA = "seq long, id string, ts long, temperature double"


class LateDataWindows:
    """``foreachBatch`` handler for tumbling windows with delay, lateness and a late output.

    ``state``, ``results`` and ``late`` are folders that belong to one checkpoint; a query
    that starts afresh needs new ones.  Copies of a reading must be gone from
    the stream, as ``run_late_data_windows`` sees to.
    """

    def __init__(self, state: str, results: str, late: str, size: int = 10, delay: int = 3, lateness: int = 15):
        self.state, self.results, self.late = state.rstrip("/"), results.rstrip("/"), late.rstrip("/")
        self.size, self.delay, self.lateness = size, delay, lateness

    def _logged(self, spark: SparkSession, batch_id: int):
        """The attempt of a batch that counts, with the largest event time up to its end, or None."""
        try:
            log = spark.read.schema("attempt string, max_ts long").parquet(f"{self.state}/log/batch={batch_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.first()

    def _counted(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """What the attempts in the log wrote to ``folder``."""
        log = spark.read.schema("attempt string").parquet(f"{self.state}/log")
        return spark.read.schema(f"{schema}, attempt string").parquet(folder).join(log, "attempt", "semi").drop("attempt")

    def read_results(self, spark: SparkSession) -> DataFrame:
        """On-time results and corrections of all finished batches."""
        return self._counted(spark, self.results, RESULT_SCHEMA)

    def read_late(self, spark: SparkSession) -> DataFrame:
        """Readings of all finished batches that came too late for their window."""
        return self._counted(spark, self.late, LATE_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._logged(spark, batch_id) is not None:
            return
        windows, seed = spark.createDataFrame([], STATE_SCHEMA), None
        if batch_id > 0:
            before = self._logged(spark, batch_id - 1)
            if before is None:
                raise RuntimeError(f"{self.state} lacks the state of batch {batch_id - 1}")
            windows = spark.read.schema(STATE_SCHEMA).parquet(f"{self.state}/windows/attempt={before['attempt']}")
            seed = before["max_ts"]
        seed_wm = F.lit(None).cast("long") if seed is None else F.lit(seed - self.delay).cast("long")

        rows = (batch.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
                .select("seq", "id", "ts", "temperature").distinct())
        marked = with_watermark_column(rows, delay=self.delay, width=bucket_width(rows, "seq"),
                                       inclusive_out="wm_after")
        marked = (marked.withColumn("wm", F.greatest(F.col("wm"), seed_wm))
                  .withColumn("wm_after", F.greatest(F.col("wm_after"), seed_wm))
                  .withColumn("window_end", window_end("ts", self.size)))
        wm, e = F.col("wm"), F.col("window_end")
        kind = (F.when(wm.isNull() | (wm < e), F.lit(ON_TIME))
                .when(wm < e + F.lit(self.lateness), F.lit(CORRECTION)).otherwise(F.lit(LATE)))
        classified = marked.withColumn("kind", kind).persist()
        try:
            self._write_batch(spark, classified, windows, seed, batch_id)
        finally:
            classified.unpersist()

    def _write_batch(self, spark, classified, windows, seed, batch_id):
        attempt = uuid.uuid4().hex
        late = classified.where(F.col("kind") == LATE).select("seq", "id", "ts", "temperature")
        late.write.parquet(f"{self.late}/attempt={attempt}")

        accepted = classified.where(F.col("kind") != LATE)
        before = windows.select("id", "window_end", F.col("n").alias("_n0"), F.col("min_temp").alias("_m0"),
                                F.col("fired").alias("_fired0"))
        w = (Window.partitionBy("id", "window_end").orderBy("seq")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        running = (accepted.join(before, ["id", "window_end"], "left")
                   .withColumn("n", F.coalesce("_n0", F.lit(0)) + F.count(F.lit(1)).over(w))
                   .withColumn("min_temp", F.least("_m0", F.min("temperature").over(w))))
        corrections = running.where(F.col("kind") == CORRECTION).select(
            "id", "window_end", F.col("seq").alias("at_seq"), F.lit(CORRECTION).alias("kind"), "n", "min_temp",
            F.col("ts").alias("last_ts"))

        on = F.col("kind") == ON_TIME
        batch_aggs = accepted.groupBy("id", "window_end").agg(
            F.count(F.lit(1)).alias("_bn"), F.min("temperature").alias("_bm"),
            F.count(F.when(on, 1)).alias("_bon"), F.min(F.when(on, F.col("temperature"))).alias("_bmon"),
            F.max_by(F.when(on, F.struct("seq", "ts")), F.when(on, F.col("seq"))).alias("_blast"))
        # A window first met through a correction has no on-time result to fire.
        merged = (windows.join(batch_aggs, ["id", "window_end"], "full_outer").select(
            "id", "window_end",
            (F.coalesce("n", F.lit(0)) + F.coalesce("_bn", F.lit(0))).alias("n"),
            F.least("min_temp", "_bm").alias("min_temp"),
            (F.coalesce("n_on", F.lit(0)) + F.coalesce("_bon", F.lit(0))).alias("n_on"),
            F.least("min_on", "_bmon").alias("min_on"),
            F.coalesce(F.col("_blast.seq"), F.col("last_seq")).alias("last_seq"),
            F.coalesce(F.col("_blast.ts"), F.col("last_ts")).alias("last_ts"),
            F.coalesce("fired", F.col("_bon") == F.lit(0)).alias("fired")))

        unfired = merged.where(~F.col("fired"))
        fired_at = firing_positions(classified, unfired, self.size).where(F.col("at_seq").isNotNull())
        on_time = (unfired.join(fired_at, "window_end")
                   .select("id", "window_end", "at_seq", F.lit(ON_TIME).alias("kind"), F.col("n_on").alias("n"),
                           F.col("min_on").alias("min_temp"), "last_ts"))
        results = on_time.select(*RESULT_COLUMNS).unionByName(corrections.select(*RESULT_COLUMNS))
        results.write.parquet(f"{self.results}/attempt={attempt}")

        batch_max = classified.agg(F.max("ts").alias("m")).first()["m"]
        new_seed = max((x for x in (seed, batch_max) if x is not None), default=None)
        final_wm = None if new_seed is None else new_seed - self.delay
        state = merged.join(fired_at.withColumn("_now", F.lit(True)), "window_end", "left").select(
            "id", "window_end", "n", "min_temp", "n_on", "min_on", "last_seq", "last_ts",
            (F.col("fired") | F.coalesce("_now", F.lit(False))).alias("fired"))
        if final_wm is not None:
            state = state.where(~(F.col("fired") & (F.col("window_end") + F.lit(self.lateness) <= F.lit(final_wm))))
        state.write.parquet(f"{self.state}/windows/attempt={attempt}")
        self._log(spark, batch_id, attempt, new_seed)

    def _log(self, spark: SparkSession, batch_id: int, attempt: str, max_ts: int | None) -> None:
        """Make an attempt count, by a single small file."""
        entry = spark.createDataFrame([(attempt, max_ts)], "attempt string, max_ts long").coalesce(1)
        entry.write.mode("append").parquet(f"{self.state}/log/batch={batch_id}")

    def flush(self, spark: SparkSession) -> DataFrame:
        """At the end of a bounded input: on-time results of windows that never fired (``at_seq`` null)."""
        log = spark.read.schema("attempt string, batch long").parquet(f"{self.state}/log")
        last = log.agg(F.max_by("attempt", "batch").alias("attempt")).first()["attempt"]
        windows = spark.read.schema(STATE_SCHEMA).parquet(f"{self.state}/windows/attempt={last}")
        return windows.where(~F.col("fired")).select(
            "id", "window_end", F.lit(None).cast("long").alias("at_seq"), F.lit(ON_TIME).alias("kind"),
            F.col("n_on").alias("n"), F.col("min_on").alias("min_temp"), "last_ts")


def run_late_data_windows(stream: DataFrame, handler: LateDataWindows, checkpoint: str):
    """Start the incremental late-data job over a stream of readings; repeated deliveries count once."""
    return (dedupe_stream(stream).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
