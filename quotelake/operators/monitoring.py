"""Run, log and invocation reports over caller-supplied monitoring tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.keys import is_data_file, key_of, bucket_of
from quotelake.functions.text import message_pattern, strip_space
from quotelake.functions.timecols import (
    epoch_millis_to_instant, hour_start, instant_literal, run_duration, to_epoch_micros, utc_day, utc_text,
)
from quotelake.operators.approx import approx_quantiles
from quotelake.session import stored

FAILED_STATES = ("FAILED", "TIMEOUT")
#: A refinement run is stopped after this time.
RUN_LIMIT = dt.timedelta(minutes=30)


def run_durations(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    return runs.select("run_id", "job", "state", run_duration(as_of=as_of).alias("duration_s"))


def latest_job_runs(runs: DataFrame, as_of: dt.datetime, n: int = 3) -> DataFrame:
    """The latest n runs of every job (ties by run id), with their durations.

    The ``row_number() <= n`` filter is planned with a per-task group limit,
    so a job with millions of runs ships only n rows per task to the shuffle.
    """
    w = Window.partitionBy("job").orderBy(F.col("started_on").desc(), F.col("run_id").asc())
    ranked = runs.select("*", F.row_number().over(w).alias("position")).where(F.col("position") <= n)
    return ranked.select(
        "job", F.col("position").cast("int").alias("position"), "run_id", "state", "started_on",
        "completed_on", run_duration(as_of=as_of).alias("duration_s"), "error", "arguments")


def failed_runs(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    return runs.where(F.col("state").isin(*FAILED_STATES)).select(
        "run_id", "job", "state", "started_on", "error",
        F.try_element_at("arguments", F.lit("--date")).alias("date_argument"),
        run_duration(as_of=as_of).alias("duration_s"))


def failed_run_logs(runs: DataFrame, events: DataFrame, lines: int = 10) -> DataFrame:
    """Every failed run with the size, last time and last ``lines`` messages of its log.

    A run's log is the stream named like it, in any group. Counts are combined in each task and
    the last lines are picked with a group limit, so a run that logs most of all events is never
    brought into one task.
    """
    failed = runs.where(F.col("state").isin(*FAILED_STATES)).select("run_id", "job", "state", "started_on", "error")
    logs = events.withColumnRenamed("stream", "run_id").join(failed.select("run_id"), "run_id", "left_semi")
    totals = logs.groupBy("run_id").agg(F.count(F.lit(1)).alias("events"), F.max("timestamp_ms").alias("_last"))
    latest_first = Window.partitionBy("run_id").orderBy(*[F.col(c).desc() for c in ("timestamp_ms", "log_group", "message")])
    last = logs.select("*", F.row_number().over(latest_first).alias("_back")).where(F.col("_back") <= lines)
    tails = last.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("_back"), strip_space("message").alias("message"))))["message"].alias("tail"))
    return failed.join(totals, "run_id", "left").join(tails, "run_id", "left").select(
        *failed.columns, F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        epoch_millis_to_instant("_last").alias("last_event"),
        F.coalesce("tail", F.array().cast("array<string>")).alias("tail"))


def run_duration_quantiles(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    durations = run_durations(runs, as_of)
    return approx_quantiles(durations, ["job", "state"], "duration_s", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"], "runs")


def stream_activity(events: DataFrame, log_group: str, prefix: str = "") -> DataFrame:
    """Per stream of a group (with a name prefix): last event time and event count."""
    rows = events.where((F.col("log_group") == F.lit(log_group)) & F.col("stream").startswith(prefix))
    return rows.groupBy("stream").agg(F.max("timestamp_ms").alias("last_event_ms"),
                                      F.count(F.lit(1)).alias("events"))


def latest_log_streams(events: DataFrame, log_group: str, prefix: str = "", k: int = 5) -> DataFrame:
    """The k streams with the most recent events, newest first (ties by stream name)."""
    top = stream_activity(events, log_group, prefix).orderBy(
        F.col("last_event_ms").desc(), F.col("stream").asc()).limit(k)
    w = Window.orderBy(F.col("last_event_ms").desc(), F.col("stream").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "stream",
                      "last_event_ms", "events")


def formatted_events(events: DataFrame) -> DataFrame:
    instant = epoch_millis_to_instant("timestamp_ms")
    return events.select("log_group", "stream", "timestamp_ms", instant.alias("event_time"),
                         utc_text(instant).alias("time_text"), strip_space("message").alias("message"))


def latest_log_tail(events: DataFrame, log_group: str, prefix: str = "", lines: int = 10) -> DataFrame:
    """The last ``lines`` events of the newest stream of a group, oldest kept line first.

    Only the newest stream's events are ranked: the stream is found from a
    per-stream aggregate and the events are kept with a semi join, so the
    final ordering sees at most ``lines`` rows per task.
    """
    newest = latest_log_streams(events, log_group, prefix, 1).select("stream")
    mine = events.where(F.col("log_group") == F.lit(log_group)).join(newest, "stream", "left_semi")
    tail = mine.orderBy(F.col("timestamp_ms").desc(), F.col("message").desc()).limit(lines)
    w = Window.orderBy(F.col("timestamp_ms").asc(), F.col("message").asc())
    return tail.select(
        "stream", F.row_number().over(w).cast("int").alias("position"), "timestamp_ms",
        epoch_millis_to_instant("timestamp_ms").alias("event_time"),
        strip_space("message").alias("message"))


def hourly_invocations(spark: SparkSession, metrics: DataFrame, function_name: str,
                       as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Invocations of one function in each of the ``hours`` UTC hours before ``as_of``, zero-filled."""
    start = as_of - dt.timedelta(hours=hours)
    window = metrics.where(
        (F.col("function_name") == F.lit(function_name))
        & (F.col("ts") >= instant_literal(start)) & (F.col("ts") < instant_literal(as_of)))
    sums = window.groupBy(hour_start("ts").alias("hour_start")).agg(F.sum("n").alias("invocations"))
    grid = spark.range(hours).select(
        F.timestamp_seconds(F.lit(to_epoch_micros(start) // 1_000_000) + F.col("id") * 3600).alias("hour_start"))
    return grid.join(sums, "hour_start", "left").select(
        "hour_start", F.coalesce("invocations", F.lit(0.0)).alias("invocations"))


def invocation_total(hourly: DataFrame) -> DataFrame:
    """One row: the total over an hourly invocation report and whether it is zero.

    A function with no invocations in the window usually means its trigger is
    not wired; the flag makes that a column a monitor can alert on.
    """
    return hourly.agg(F.coalesce(F.sum("invocations"), F.lit(0.0)).alias("total")).select(
        "total", (F.col("total") == 0).alias("no_invocations"))


def hourly_totals(metrics: DataFrame) -> DataFrame:
    """Invocations per function and UTC hour, over every datapoint."""
    return metrics.groupBy("function_name", hour_start("ts").alias("hour_start")).agg(
        F.sum("n").alias("invocations"))


def trigger_health(listing: DataFrame, metrics: DataFrame, runs: DataFrame, bucket: str, function_name: str, job: str) -> DataFrame:
    """Per UTC day: raw files that should have fired the trigger, its invocations, and the job's runs.

    ``not_invoked`` marks a day without invocations, ``problem`` one on which files arrived all the same.
    """
    zero = F.lit(0).cast("long")
    facts = {"raw_files": zero, "invocations": F.lit(0.0), "runs": zero, "succeeded_runs": zero}
    part = lambda rows, time, **counts: rows.select(utc_day(time).alias("day"), *[counts.get(c, none).alias(c) for c, none in facts.items()])
    files = listing.where((bucket_of("path") == F.lit(bucket)) & F.col("path").startswith("s3://") & is_data_file(key_of("path")))
    days = (part(files, "modificationTime", raw_files=F.lit(1).cast("long"))
            .unionByName(part(metrics.where(F.col("function_name") == F.lit(function_name)), "ts", invocations=F.col("n")))
            .unionByName(part(runs.where(F.col("job") == F.lit(job)), "started_on", runs=F.lit(1).cast("long"),
                              succeeded_runs=F.when(F.col("state") == "SUCCEEDED", 1).otherwise(0).cast("long"))))
    return days.groupBy("day").agg(*[F.sum(c).alias(c) for c in facts]).select(
        "day", "raw_files", "invocations", (F.col("invocations") == 0).alias("not_invoked"), "runs", "succeeded_runs",
        ((F.col("invocations") == 0) & (F.col("raw_files") > 0)).alias("problem"))


def overlapping_runs(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Runs with the number of other runs of their job and bucket that they overlap, and whether an older reading replaced theirs.

    A run overlaps those that start before its end, less those that end by its start, so running counts over the
    starts and ends give the number without comparing runs in pairs. ``overwritten``: a successful run that started
    earlier ended later. The running counts of one job on one bucket are made in one task.
    """
    limit = F.least(instant_literal(as_of), F.col("started_on") + F.make_dt_interval(secs=F.lit(int(RUN_LIMIT.total_seconds()))))
    ended = F.coalesce("completed_on", F.when(F.col("state") == "RUNNING", limit))
    known = runs.select("run_id", "job", F.try_element_at("arguments", F.lit("--bucket")).alias("bucket"), "started_on", ended.alias("ended_on"),
                        (F.col("state") == "SUCCEEDED").alias("_ok")).where("bucket is not null and ended_on >= started_on")
    of_job = Window.partitionBy("job", "bucket")
    start, end = F.unix_micros("started_on"), F.unix_micros("ended_on")
    started_earlier = of_job.orderBy(start).rangeBetween(Window.unboundedPreceding, -1)
    instant = F.when(start == end, 1).otherwise(0)
    known = known.select("*", F.coalesce(F.col("_ok") & (F.max(F.when(F.col("_ok"), end)).over(started_earlier) > end), F.lit(False)).alias("overwritten"),
                         instant.alias("_instant"), F.sum(instant).over(Window.partitionBy("job", "bucket", "started_on")).alias("_instants"))
    # At one time, ends come before starts.
    moments = known.select("*", F.inline(F.array(*[F.struct(at.alias("_at"), F.lit(kind).alias("_kind")) for at, kind in ((end, 0), (start, 1))])))
    before = of_job.orderBy("_at", "_kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.select("*", F.count_if(F.col("_kind") == 1).over(before).alias("_starts"), F.count_if(F.col("_kind") == 0).over(before).alias("_ends"))
    columns = ["run_id", "job", "bucket", "started_on", "ended_on"]
    started_by_end, ended_by_start = F.max(F.when(F.col("_kind") == 0, F.col("_starts"))), F.max(F.when(F.col("_kind") == 1, F.col("_ends")))
    # A run counts itself among the starts before its end, or, if it took no time, among the ends by its start.
    own = F.when(F.col("_instant") == 1, F.col("_instants")).otherwise(-1)
    return counted.groupBy(*columns, "overwritten", "_instant", "_instants").agg((started_by_end - ended_by_start).alias("_count")).select(
        *columns, (F.col("_count") + own).cast("long").alias("overlapping"), "overwritten")


def log_patterns(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Log lines grouped by message pattern, with the runs and failed runs that logged it, and those whose last line it is.

    Lines are first counted per pattern and stream in each task, so neither a common pattern nor a long log is
    brought into one task. A run's log is the stream named like it.
    """
    line = F.struct("timestamp_ms", "log_group", "message")
    parts = stored(events.groupBy(message_pattern("message").alias("pattern"), F.col("stream").alias("run_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("timestamp_ms").alias("first"), F.max("timestamp_ms").alias("last"), F.max(line).alias("last_line")),
        "log-patterns")
    failed = runs.select("run_id", F.col("state").isin(*FAILED_STATES).alias("failed"))
    endings = (parts.groupBy("run_id").agg(F.max(F.struct("last_line", "pattern"))["pattern"].alias("pattern"))
               .join(failed.where("failed"), "run_id").groupBy("pattern").agg(F.count(F.lit(1)).alias("last_line_runs")))
    totals = parts.join(failed, "run_id", "left").groupBy("pattern").agg(
        F.sum("lines").alias("lines"), F.count("failed").alias("runs"), F.count_if("failed").alias("failed_runs"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return totals.join(endings, "pattern", "left").select(
        "pattern", "lines", "runs", "failed_runs", F.coalesce("last_line_runs", F.lit(0).cast("long")).alias("last_line_runs"),
        epoch_millis_to_instant("first").alias("first_seen"), epoch_millis_to_instant("last").alias("last_seen"))
