"""Named queries over job runs, logs, invocation metrics and backfill results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import ingest_report, monitoring, trigger_chain
from quotelake.operators.arrivals import handle_notices
from quotelake.plans import defaults
from quotelake.sources.tables import Tables


def run_durations(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return monitoring.run_durations(Tables(spark, root).job_runs, as_of)


def latest_job_runs(spark: SparkSession, root: str, n: int = defaults.LATEST_RUNS,
                    as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return monitoring.latest_job_runs(Tables(spark, root).job_runs, as_of, n)


def failed_runs_report(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return monitoring.failed_runs(Tables(spark, root).job_runs, as_of)


def approx_run_duration_quantiles(spark: SparkSession, root: str,
                                  as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return monitoring.run_duration_quantiles(Tables(spark, root).job_runs, as_of)


def latest_log_streams(spark: SparkSession, root: str, log_group: str = defaults.LOG_GROUP,
                       prefix: str = "", k: int = defaults.LOG_STREAMS) -> DataFrame:
    return monitoring.latest_log_streams(Tables(spark, root).log_events, log_group, prefix, k)


def latest_log_tail(spark: SparkSession, root: str, log_group: str = defaults.LOG_GROUP,
                    prefix: str = "", lines: int = defaults.LOG_LINES) -> DataFrame:
    return monitoring.latest_log_tail(Tables(spark, root).log_events, log_group, prefix, lines)


def format_log_events(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.formatted_events(Tables(spark, root).log_events)


def hourly_invocations(spark: SparkSession, root: str, function_name: str = defaults.FUNCTION_NAME,
                       as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return monitoring.hourly_invocations(spark, Tables(spark, root).invocation_metrics,
                                         function_name, as_of)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest_report.ingest_summary(Tables(spark, root).ingest_results)


def failed_run_logs(spark: SparkSession, root: str, lines: int = defaults.LOG_LINES) -> DataFrame:
    """Every failed or timed-out run with its error and the last lines it logged."""
    t = Tables(spark, root)
    return monitoring.failed_run_logs(t.job_runs, t.log_events, lines)


def trigger_chain_audit(spark: SparkSession, root: str, job: str = defaults.REFINE_JOB) -> DataFrame:
    """Per bucket and partition date: objects stored, objects notified, and the run that refreshed them."""
    t = Tables(spark, root)
    receipts = handle_notices(t.arrival_notices, defaults.AS_OF, keep=("received_at",))
    return trigger_chain.audit(t.object_listing, receipts, t.job_runs, job)


def trigger_health_by_day(spark: SparkSession, root: str, bucket: str = defaults.BUCKET, function_name: str = defaults.FUNCTION_NAME,
                          job: str = defaults.REFINE_JOB) -> DataFrame:
    """Day by day: raw files that arrived, invocations of the trigger, refinement runs, and a flag when it never fired."""
    t = Tables(spark, root)
    return monitoring.trigger_health(t.object_listing, t.invocation_metrics, t.job_runs, bucket, function_name, job)


def overlapping_runs(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Runs of a job that overlapped on one bucket, and results that an older run replaced."""
    return monitoring.overlapping_runs(Tables(spark, root).job_runs, as_of)


def log_patterns(spark: SparkSession, root: str) -> DataFrame:
    """All log lines by message pattern, and the patterns that failed runs contain and end with."""
    t = Tables(spark, root)
    return monitoring.log_patterns(t.log_events, t.job_runs)
