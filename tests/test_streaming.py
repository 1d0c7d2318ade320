"""Streaming forms equal the batch operators, across micro-batches and a restart."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kelvin.operators import alerts, profile
from kelvin.plans import readings as reading_jobs
from kelvin.plans import words as word_jobs
from kelvin.plans.common import complete_arrivals
from kelvin.sources import tables
from kelvin.streaming import jobs
from tests.compare import data_dir

READING_SCHEMA = "seq long, id string, ts long, temperature double, arrival_ts timestamp"


def _write_parts(df, folder, order, parts):
    """Write ``df`` as ``parts`` parquet files split by ranges of ``order`` (arrival order)."""
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    names = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        names.append(path)
    return names


def _stage(spark, df, order, parts, scratch):
    """Files of ``df`` split by arrival, staged so tests can release them into a source folder."""
    staged = os.path.join(scratch, "staged")
    paths = _write_parts(df, staged, order, parts)
    files = []
    for p in paths:
        files += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    return files


def _release(files, source):
    """Copy staged files into ``source`` with rising modification times, as landed files have."""
    os.makedirs(source, exist_ok=True)
    base = 1_600_000_000
    for i, f in enumerate(files):
        target = os.path.join(source, f"{os.path.basename(os.path.dirname(f))}-{i}.parquet")
        if not os.path.exists(target):
            with open(f, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            os.utime(target, (base + 10 * i, base + 10 * i))


def _drain(query, timeout=300):
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    assert query.exception() is None


@pytest.fixture(scope="module")
def staged_readings(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("readings"))
    raw = tables.readings(spark, data_dir("sf0.001"))
    return _stage(spark, raw, "seq", 4, scratch)


def test_resumable_jump_alerts_survive_restart(spark, staged_readings, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "out", "ckpt"))
    _release(staged_readings[:2], source)
    _drain(jobs.run_resumable_jump_alerts(spark, source, out, ckpt, max_files_per_trigger=1))
    first = spark.read.parquet(out).count()
    _release(staged_readings, source)
    _drain(jobs.run_resumable_jump_alerts(spark, source, out, ckpt, max_files_per_trigger=1))
    _drain(jobs.run_resumable_jump_alerts(spark, source, out, ckpt, max_files_per_trigger=1))
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("id", "seq", "previous", "current").collect())
    want = Counter(tuple(r) for r in reading_jobs.jump_alert_job(spark, data_dir("sf0.001")).collect())
    assert 0 < first < sum(want.values())
    assert got == want


def _memory_run(df, name, mode="append"):
    q = df.writeStream.format("memory").queryName(name).outputMode(mode).trigger(availableNow=True).start()
    _drain(q)


def test_stream_operators_match_batch(spark, staged_readings, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    _release(staged_readings, source)
    stream = jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1)
    deduped = jobs.dedupe_stream(stream)

    _memory_run(deduped, "dedupe_out")
    batch = reading_jobs.dedupe_replayed_readings(spark, data_dir("sf0.001"))
    assert spark.table("dedupe_out").count() == batch.count()

    _memory_run(jobs.group_count_stream(deduped.drop("arrival_ts")), "count_out", "update")
    final = spark.table("count_out").groupBy("id").agg(F.max("count").alias("count"))
    want = reading_jobs.group_count(spark, data_dir("sf0.001"))
    assert Counter(tuple(r) for r in final.collect()) == Counter(tuple(r) for r in want.collect())

    _memory_run(jobs.rising_alert_stream(deduped), "rising_out")
    d = complete_arrivals(spark, data_dir("sf0.001"), "seq", "id", "temperature", "arrival_ts")
    want = Counter(tuple(r) for r in alerts.rising_alerts(d).collect())
    got = Counter(tuple(r) for r in spark.table("rising_out").collect())
    # Timers still pending when the input ends fire only once the clock passes them.
    assert got <= want and sum(want.values()) - sum(got.values()) <= d.select("id").distinct().count()

    _memory_run(jobs.keyed_profile_stream(deduped), "profile_out")
    latest = (spark.table("profile_out").groupBy("id")
              .agg(F.max_by(F.struct("last_temp", "last_three", "min_temp", "n"), "last_seq").alias("p"))
              .select("id", "p.*"))
    want = profile.keyed_profile(d.select("seq", "id", "temperature"))
    def norm(rows):
        return Counter((r[0], r[1], tuple(r[2]), r[3], r[4]) for r in rows)

    assert norm(latest.collect()) == norm(want.collect())



def test_running_word_count_stream(spark, scratch_dir):
    lines = tables.word_lines(spark, data_dir("sf0.001"), "line_id", "value")
    files = _stage(spark, lines, "line_id", 3, scratch_dir)
    source = os.path.join(scratch_dir, "lines")
    _release(files, source)
    stream = jobs.parquet_stream(spark, source, "line_id long, value string", max_files_per_trigger=1)
    _memory_run(jobs.running_word_count_stream(stream), "words_out")
    got = Counter(tuple(r) for r in spark.table("words_out").collect())
    want = Counter(tuple(r) for r in word_jobs.stream_word_count_running(spark, data_dir("sf0.001")).collect())
    assert got == want


def _land_files(spark, folder, landing):
    """Write the landed lines back out as the text files they came from."""
    rows = tables.file_lines(spark, folder).orderBy("file", "line_no").collect()
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r.file, []).append(r.value)
    paths = []
    for name, lines in texts.items():
        path = os.path.join(landing, name.replace("/", "_"))
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        paths.append(path)
    return paths


def test_incremental_ingest_and_text_sink(spark, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    files = sorted(_land_files(spark, data_dir("sf0.001"), staged))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ckpt = (os.path.join(scratch_dir, n) for n in ("ingested", "ckpt"))
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        os.link(f, os.path.join(landing, os.path.basename(f)))
    _drain(jobs.run_incremental_ingest(spark, landing, out, ckpt, max_files_per_trigger=2))
    for f in files[half:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    _drain(jobs.run_incremental_ingest(spark, landing, out, ckpt, max_files_per_trigger=2))
    _drain(jobs.run_incremental_ingest(spark, landing, out, ckpt, max_files_per_trigger=2))
    got = jobs.ingested_readings(spark, out).select(
        F.element_at(F.split("file", "/"), -1).alias("f"), "line_no", "id", "ts", "temperature")
    want = (reading_jobs.tables.file_lines(spark, data_dir("sf0.001")).select("file").distinct().count())
    assert got.select("f").distinct().count() == want
    from kelvin.plans import landed
    batch = landed.incremental_file_ingest(spark, data_dir("sf0.001")).select(
        F.regexp_replace("file", "/", "_").alias("f"), "line_no", "id", "ts", "temperature")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in batch.collect())
    total = tables.file_lines(spark, data_dir("sf0.001")).count()
    assert jobs.ingested_readings(spark, out).count() + jobs.ingested_rejections(spark, out).count() == total

    text_out = os.path.join(scratch_dir, "text")
    _drain(jobs.run_text_sink(spark, landing, text_out, os.path.join(scratch_dir, "ckpt_text")))
    lines = Counter(r.value for r in spark.read.text(text_out).collect())
    want = Counter(r.value for r in landed.file_readings_to_text_sink(spark, data_dir("sf0.001")).collect())
    assert lines == want


def test_late_data_windows_incremental(spark, staged_readings, scratch_dir):
    from kelvin.operators import lateness
    from kelvin.streaming.lateness import LateDataWindows, run_late_data_windows

    source = os.path.join(scratch_dir, "source")
    _release(staged_readings, source)
    root = os.path.join(scratch_dir, "late")
    handler = LateDataWindows(f"{root}/state", f"{root}/results", f"{root}/late")
    stream = jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1)
    q = run_late_data_windows(stream, handler, f"{root}/ckpt")
    _drain(q)
    assert q.lastProgress["batchId"] >= 3
    got = handler.read_results(spark).unionByName(handler.flush(spark))
    d = complete_arrivals(spark, data_dir("sf0.001"), "seq", "id", "ts", "temperature")
    want, want_late = lateness.window_job(d, width=0)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert Counter(tuple(r) for r in handler.read_late(spark).collect()) == Counter(tuple(r) for r in want_late.collect())


def test_silence_and_followup_streams_equal_the_tables(spark, scratch_dir):
    from tests.fixtures import readings_frame

    # Made-up readings in order of event time, with gaps; the last one moves the watermark past all else.
    rng = random.Random(4)
    times = [(t, k) for k in "abc" for t in itertools.accumulate(rng.choice([5, 30, 60, 61, 200]) for _ in range(40))]
    df = readings_frame(spark, [*((k, t, 1.0) for t, k in sorted(times)), ("z", 100_000, 1.0)])
    source = os.path.join(scratch_dir, "source")
    _release(_stage(spark, df, "seq", 5, scratch_dir), source)
    stream = jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1)
    _memory_run(jobs.silence_stream(stream), "silence_out")
    got = Counter(tuple(r) for r in spark.table("silence_out").collect())
    want = alerts.silence_alerts(df.where("id <> 'z'")).select("id", "silent_from")
    assert got == Counter(tuple(r) for r in want.collect())

    _memory_run(jobs.followup_stream(stream), "followup_out")
    got = Counter(tuple(r) for r in spark.table("followup_out").collect())
    assert got == Counter({(r.id, r.ts + 60): 1 for r in df.where("id <> 'z'").collect()})


def test_topic_ingest_stream(spark, scratch_dir):
    topic = tables.topic_records(spark, data_dir("sf0.001"))
    files = _stage(spark, topic, "offset", 2, scratch_dir)
    source = os.path.join(scratch_dir, "topic")
    _release(files, source)
    schema = topic.schema
    stream = jobs.parquet_stream(spark, source, schema, max_files_per_trigger=1)
    _memory_run(jobs.topic_ingest_stream(stream, retry_horizon="7 days"), "topic_out")
    got = spark.table("topic_out")
    from kelvin.plans import landed
    want = landed.topic_ingest_dedupe(spark, data_dir("sf0.001"))
    columns = [c for c in want.columns if c in got.columns]
    assert {"id", "ts", "temperature"} <= set(columns)
    assert (Counter(tuple(r) for r in got.where("valid").select(columns).collect())
            == Counter(tuple(r) for r in want.select(columns).collect()))


def test_rolling_streams_match_batch(spark, staged_readings, scratch_dir):
    from kelvin.operators import rolling

    source = os.path.join(scratch_dir, "source")
    _release(staged_readings, source)
    stream = jobs.dedupe_stream(jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1))
    d = complete_arrivals(spark, data_dir("sf0.001"), "seq", "id", "ts", "temperature")
    batch_ops = {"sum": rolling.rolling_sum, "min": rolling.rolling_min, "max": rolling.rolling_max,
                 "min_by": rolling.rolling_min_by, "max_by": rolling.rolling_max_by,
                 "reduce": rolling.rolling_reduce}
    for kind, op in batch_ops.items():
        _memory_run(jobs.rolling_stream(stream, kind), f"rolling_{kind}")
        got = Counter(tuple(r) for r in spark.table(f"rolling_{kind}").collect())
        assert got == Counter(tuple(r) for r in op(d).collect()), kind
    _memory_run(jobs.rolling_stream(stream, "changelog"), "rolling_changelog")
    got = Counter(tuple(r) for r in spark.table("rolling_changelog").collect())
    want = rolling.retract_changelog(reading_jobs.arrivals(spark, data_dir("sf0.001"), "seq", "id"))
    assert got == Counter(tuple(r) for r in want.collect())


def test_append_and_upsert_streams(spark, staged_readings, scratch_dir):
    import json

    source = os.path.join(scratch_dir, "source")
    _release(staged_readings, source)
    stream = jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1)
    out = os.path.join(scratch_dir, "appended")
    _drain(jobs.run_append_stream(stream, out, os.path.join(scratch_dir, "ck1")))
    want = reading_jobs.append_stream(spark, data_dir("sf0.001"))
    assert Counter(tuple(r) for r in spark.read.parquet(out).collect()) == Counter(tuple(r) for r in want.collect())

    docs = os.path.join(scratch_dir, "docs")

    class Client:
        def __init__(self):
            os.makedirs(docs, exist_ok=True)
            self.fh = open(os.path.join(docs, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

        def bulk_index(self, index, batch):
            for doc_id, body in batch:
                self.fh.write(json.dumps([doc_id, body]) + "\n")

        def close(self):
            self.fh.close()

    counts = jobs.dedupe_stream(stream).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    _drain(jobs.run_count_upserts(counts.where(F.col("id").isNotNull()), Client, os.path.join(scratch_dir, "ck2")))
    final = {}
    for path in sorted(os.listdir(docs), key=lambda p: os.path.getmtime(os.path.join(docs, p))):
        with open(os.path.join(docs, path), encoding="utf-8") as fh:
            for line in fh:
                doc_id, body = json.loads(line)
                final[doc_id] = max(final.get(doc_id, 0), json.loads(body)["cnt"])
    want = {r.id: r["count"] for r in reading_jobs.group_count(spark, data_dir("sf0.001")).collect() if r.id}
    assert final == want


def test_late_data_windows_count_copies_once_and_recover(spark, scratch_dir):
    from kelvin.operators import lateness
    from kelvin.streaming.lateness import LateDataWindows, run_late_data_windows
    from tests.fixtures import LATE, readings_frame

    # Made-up readings; the second file repeats some of the first one's.
    df = readings_frame(spark, LATE)
    copies = df.where("seq % 4 = 1").withColumn("file", F.lit(1000))
    files = _stage(spark, df.withColumn("file", F.col("seq").cast("int")).unionByName(copies), "file", 2, scratch_dir)
    source, root = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "late")
    _release(files, source)
    stream = jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1)

    class Stopped(LateDataWindows):
        """Fails when all of the second batch is written but its line in the log."""

        def _log(self, spark, batch_id, attempt, max_ts):
            if batch_id == 1:
                raise OSError("made-up failure for the test")
            super()._log(spark, batch_id, attempt, max_ts)

    names = f"{root}/state", f"{root}/results", f"{root}/late"
    with pytest.raises(StreamingQueryException):
        run_late_data_windows(stream, Stopped(*names), f"{root}/ckpt").awaitTermination(120)
    handler = LateDataWindows(*names)
    half = handler.read_results(spark).count()
    _drain(run_late_data_windows(stream, handler, f"{root}/ckpt"))
    want, want_late = lateness.window_job(df.drop("arrival_ts"), width=0)
    got = handler.read_results(spark).unionByName(handler.flush(spark))
    assert half < handler.read_results(spark).count()
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert Counter(tuple(r) for r in handler.read_late(spark).collect()) == Counter(tuple(r) for r in want_late.collect())

    with pytest.raises(RuntimeError, match="lacks the state"):
        LateDataWindows(f"{root}/other", *names[1:])(df, 3)


def test_event_windows_stream_emits_final_windows(spark, scratch_dir):
    from kelvin.operators import windows

    # Made-up in-order readings, so no row is behind the watermark.
    rows = [("a", t, float(t % 7)) for t in range(200, 260, 3)] + [("b", t, float(t % 5)) for t in range(201, 260, 4)]
    rows.sort(key=lambda r: r[1])
    from tests.fixtures import readings_frame
    df = readings_frame(spark, [*rows, ("z", 900, 0.0)])  # moves the watermark past all other windows
    src = os.path.join(scratch_dir, "ordered")
    files = _stage(spark, df, "seq", 3, scratch_dir)
    _release(files, src)
    stream = jobs.parquet_stream(spark, src, READING_SCHEMA, max_files_per_trigger=1)
    _memory_run(jobs.event_windows_stream(stream, 10, delay="0 seconds"), "tumbling_out")
    got = Counter(tuple(r) for r in spark.table("tumbling_out").where("id <> 'z'").collect())
    want = Counter(tuple(r) for r in windows.tumbling(df.where("id <> 'z'"), size=10).select(
        "id", "window_end", "n", "min_temp", "last_ts").collect())
    assert got == want
    _memory_run(jobs.event_windows_stream(stream, 10, 5, delay="0 seconds"), "sliding_out")
    got = Counter(tuple(r) for r in spark.table("sliding_out").where("id <> 'z'").collect())
    want = Counter(tuple(r) for r in windows.sliding(df.where("id <> 'z'"), size=10, slide=5).select(
        "id", "window_end", "n", "min_temp", "last_ts").collect())
    assert got == want


def test_session_stream_matches_batch_sessions(spark, scratch_dir):
    from kelvin.operators import windows
    from tests.fixtures import readings_frame

    # Made-up readings: two sensors with gaps well over 10 s, then a far-later
    # reading that moves the watermark past every earlier session.
    rows = [("a", 200, 5.0), ("b", 201, 7.0), ("a", 203, 4.0), ("a", 206, 6.0), ("b", 209, 2.0),
            ("a", 230, 3.0), ("a", 233, 8.0), ("b", 240, 1.0), ("z", 400, 0.0)]
    df = readings_frame(spark, rows)
    src = os.path.join(scratch_dir, "sessions")
    _release(_stage(spark, df, "seq", 3, scratch_dir), src)
    stream = jobs.parquet_stream(spark, src, READING_SCHEMA, max_files_per_trigger=1)
    _memory_run(jobs.session_stream(stream, 10, delay="0 seconds"), "session_out")
    got = {tuple(r) for r in spark.table("session_out").where("id <> 'z'").collect()}
    want = {tuple(r) for r in windows.sessions(df, gap=10, width=0).where("id <> 'z'").collect()}
    assert got == want and len(want) == 4


def test_topic_streams_match_batch(spark, scratch_dir):
    from kelvin.plans import landed

    topic = tables.topic_records(spark, data_dir("odd"))
    src = os.path.join(scratch_dir, "topic")
    _release(_stage(spark, topic, "offset", 3, scratch_dir), src)
    stream = jobs.parquet_stream(spark, src, topic.schema, max_files_per_trigger=1)
    _memory_run(jobs.record_text_stream(stream), "record_out")
    out = spark.table("record_out")
    got = Counter(tuple(r) for r in out.where("valid").select("partition", "offset", "value").collect())
    want = Counter(tuple(r) for r in landed.topic_readings_to_record_topic(spark, data_dir("odd")).collect())
    assert got == want
    assert out.where("NOT valid").count() + sum(got.values()) == topic.count()
    _memory_run(jobs.sensor_csv_stream(stream), "csv_out")
    got = Counter(tuple(r) for r in spark.table("csv_out").collect())
    want = Counter(tuple(r) for r in landed.topic_csv_filter_to_csv_topic(spark, data_dir("odd")).collect())
    assert got == want
