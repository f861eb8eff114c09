"""Explicit schemas for every table the lake reads or writes.

Every scan passes one of these, so partition values such as ticker ``007`` stay
text and zoned and naive timestamps are never guessed.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
DAY = T.DateType()
I = T.IntegerType()
B = T.BooleanType()


def struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw layer of the backfill writer (naive wall-clock bar time), one row per
# stored row, with the object key and the instant the object was written.
LANDED_QUOTES = struct(
    ("ticker", S), ("data", NTZ), ("abertura", D), ("maxima", D), ("minima", D),
    ("fechamento", D), ("volume", L), ("file_key", S), ("landed_at", TS),
)

# Raw layer of the extractor writer (zoned bar instant and vendor symbol).
EXTRACT_QUOTES = struct(
    ("data", TS), ("abertura", D), ("maxima", D), ("minima", D), ("fechamento", D),
    ("volume", L), ("ticker", S), ("simbolo", S), ("file_key", S),
)

# Index of the backfill raw layer: the current landing of every object key, and how often it landed.
LANDING_INDEX = struct(("file_key", S), ("landed_at", TS), ("records", L), ("tickers", T.ArrayType(S)), ("first_bar", NTZ), ("last_bar", NTZ), ("landings", L))

# Bars as the quote vendor returns them.
VENDOR_HISTORY = struct(
    ("simbolo", S), ("bar_time", S), ("open_price", D), ("high_price", D),
    ("low_price", D), ("close_price", D), ("volume", L), ("dividends", D),
    ("stock_splits", D),
)

INSTRUMENTS = struct(("ticker", S), ("simbolo", S), ("description", S))

FILE_MANIFEST = struct(
    ("path", S), ("ticker", S), ("extraction_date", TS), ("records", L), ("period", S),
)

OBJECT_LISTING = struct(("path", S), ("length", L), ("modificationTime", TS))

ARRIVAL_NOTICES = struct(("notice_id", L), ("received_at", TS), ("payload", S))

JOB_RUNS = T.StructType([
    T.StructField("run_id", S), T.StructField("job", S), T.StructField("state", S),
    T.StructField("started_on", TS), T.StructField("completed_on", TS),
    T.StructField("error", S), T.StructField("arguments", T.MapType(S, S)),
])

LOG_EVENTS = struct(("log_group", S), ("stream", S), ("timestamp_ms", L), ("message", S))

INVOCATION_METRICS = struct(("function_name", S), ("ts", TS), ("n", D))

INGEST_RESULTS = struct(
    ("batch_id", S), ("ticker", S), ("status", S), ("records", L), ("files", L),
    ("date_range", S), ("download_time", D), ("upload_time", D), ("error", S),
)

# Object-created notification payload.
ARRIVAL_EVENT = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", S)])),
            T.StructField("object", T.StructType([T.StructField("key", S)])),
        ])),
    ]))),
])

# Raw quotes after both writers are stacked on the exchange wall clock.
UNIFIED_RAW = struct(
    ("ticker", S), ("data", NTZ), ("abertura", D), ("maxima", D), ("minima", D),
    ("fechamento", D), ("volume", L), ("simbolo", S), ("writer", S), ("file_key", S),
    ("trading_day", T.DateType()),
)

# Refined layer: one row per ticker and trading day.
REFINED = T.StructType([
    T.StructField("ticker", S), T.StructField("data_negociacao", T.DateType()),
    T.StructField("volume_financeiro_negociado", L), T.StructField("qtd_operacoes", L),
    T.StructField("preco_medio_ajustado", D), T.StructField("maxima_diaria", D),
    T.StructField("minima_diaria", D), T.StructField("preco_abertura", D),
    T.StructField("preco_fechamento", D), T.StructField("media_movel_7d", D),
    T.StructField("media_movel_21d", D), T.StructField("preco_dia_anterior", D),
    T.StructField("variacao_diaria_pct", D), T.StructField("dias_desde_inicio", T.IntegerType()),
    T.StructField("ano", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("data_processamento", TS),
])

REFINED_COLUMNS = [f.name for f in REFINED.fields]

TABLES = {
    "landed_quotes": LANDED_QUOTES,
    "landing_index": LANDING_INDEX,
    "extract_quotes": EXTRACT_QUOTES,
    "vendor_history": VENDOR_HISTORY,
    "instruments": INSTRUMENTS,
    "file_manifest": FILE_MANIFEST,
    "object_listing": OBJECT_LISTING,
    "arrival_notices": ARRIVAL_NOTICES,
    "job_runs": JOB_RUNS,
    "log_events": LOG_EVENTS,
    "invocation_metrics": INVOCATION_METRICS,
    "ingest_results": INGEST_RESULTS,
}
