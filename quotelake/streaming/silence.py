"""Alert when a function has had no invocation for some hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.schemas import INVOCATION_METRICS, TS, B, S, struct
from quotelake.streaming.batches import BATCH_COLUMN, batch_path, latest_batch, read_batches, run_to_completion, stream_batches, write_batch

#: Each function's last invocation and whether its silence was reported; ``clock`` is the latest time seen from any function.
STATE = struct(("function_name", S), ("ts", TS), ("alerted", B), ("clock", TS))
STEPS = struct(*[(f.name, f.dataType) for f in STATE], ("alerted_at", TS), ("is_last", B), ("due", B))
ALERTS = struct(("function_name", S), ("silent_since", TS), ("alerted_at", TS))


def invocations_at_edges(batch: DataFrame, hours: int) -> DataFrame:
    """The first and last invocation of every function in each stretch of ``hours``.

    Two invocations that far apart are never in one stretch, so these show every silence, and a busy
    function costs two rows per stretch.
    """
    stretch = F.floor(F.unix_seconds("ts") / (hours * 3600))
    edges = batch.where((F.col("n") > 0) & ~F.isnan("n")).groupBy("function_name", stretch).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    return edges.select("function_name", F.explode(F.array_distinct(F.array("first", "last"))).alias("ts"), F.lit(False).alias("alerted"))


def silences(invocations: DataFrame, hours: int) -> DataFrame:
    """``invocations`` with ``alerted_at``, and ``due``: whether that time has come, by the next invocation or the clock."""
    next_one = F.lead("ts").over(Window.partitionBy("function_name").orderBy("ts", F.desc("alerted")))
    alerted_at = F.col("ts") + F.make_dt_interval(hours=F.lit(hours))
    return invocations.select("*", alerted_at.alias("alerted_at"), next_one.isNull().alias("is_last"),
                              (F.coalesce(next_one, "clock") >= alerted_at).alias("due"))


def start_silence_alerts(spark: SparkSession, source: str, alerts: str, checkpoint: str, hours: int = 24,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that writes an alert to ``alerts`` once a function has been silent for ``hours``.

    Datapoints arrive in time order. Any function's datapoint shows that time has passed, so an alert doesn't wait for the
    silent function. What is known of each function is kept beside ``alerts`` after every micro-batch; a
    replayed one starts from the same state and replaces its own alerts.
    """
    state = f"{alerts.rstrip('/')}-state"

    def update(batch: DataFrame, batch_id: int) -> None:
        before = latest_batch(spark, state, batch_id)
        known = spark.createDataFrame([], STATE) if before is None else spark.read.schema(STATE).parquet(batch_path(state, before))
        clock = max(filter(None, [batch.agg(F.max("ts")).first()[0], known.agg(F.max("clock")).first()[0]]), default=None)
        seen = invocations_at_edges(batch, hours).unionByName(known.drop("clock")).withColumn("clock", F.lit(clock).cast("timestamp"))
        # A repeated datapoint may equal the last invocation before this micro-batch.
        once = seen.groupBy("function_name", "ts", "clock").agg(F.bool_or("alerted").alias("alerted"))
        write_batch(silences(once, hours), f"{state}-steps", batch_id)
        steps = spark.read.schema(STEPS).parquet(batch_path(f"{state}-steps", batch_id))
        write_batch(steps.where("due and not alerted").select("function_name", F.col("ts").alias("silent_since"), "alerted_at"), alerts, batch_id)
        write_batch(steps.where("is_last").select("function_name", "ts", (F.col("alerted") | F.col("due")).alias("alerted"), "clock"), state, batch_id)

    return stream_batches(spark, INVOCATION_METRICS, source, update, checkpoint, files_per_trigger, available_now)


def run_silence_alerts(spark: SparkSession, source: str, alerts: str, checkpoint: str, **options) -> DataFrame:
    run_to_completion(start_silence_alerts(spark, source, alerts, checkpoint, **options))
    return read_batches(spark, alerts, ALERTS).drop(BATCH_COLUMN)
