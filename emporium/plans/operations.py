"""Operational jobs: watermarks, extract windows, archiving, change feeds,
dead-letter handling and monitoring of the extract runs."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import deadletters, incremental, lineage, maintenance, monitoring
from emporium.functions.times import parse_api_timestamp
from emporium.operators.bronze import bronze_orders, split_valid_orders
from emporium.operators.dedupe import keep_first
from emporium.plans.checks import warehouse_stats
from emporium.plans.common import DEFAULT_AS_OF, SILVER_LAYER_SQL, api_time_sql
from emporium.sources.files import new_warehouse, read_source, shared_work_dir

DEAD_LETTER_SCHEMA = (
    "letter_id bigint, failed_at timestamp_ntz, run_id bigint, source string, entity_type string, "
    "error_type string, error_message string, severity string, record string, traceback string, attempts int"
)


def update_watermark(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replay the run log into the watermark table (upsert by entity) and return it."""
    wh = new_warehouse(spark, "watermarks")
    marks = incremental.watermarks_from_runs(read_source(spark, source_dir, "run_log"))
    wh.replace("load_watermarks", incremental.merge_watermarks(wh.read("load_watermarks"), marks))
    return wh.read("load_watermarks")


def incremental_window(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    marks = incremental.watermarks_from_runs(read_source(spark, source_dir, "run_log"))
    return incremental.incremental_windows(spark, marks, as_of)


def rows_after_watermark(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                         last_timestamp: _dt.datetime = _dt.datetime(2026, 6, 1)) -> DataFrame:
    return maintenance.rows_updated_after(read_source(spark, source_dir, "shop_orders"), last_timestamp)


def archive_expired(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    order_days: int = 90, letter_days: int = 30) -> DataFrame:
    """Archive old fetched orders, expire old dead letters, and count each outcome."""
    wh = new_warehouse(spark, "archive")
    orders = read_source(spark, source_dir, "shop_orders")
    letters = read_source(spark, source_dir, "dead_letters")
    order_cutoff = as_of - _dt.timedelta(days=order_days)
    letter_cutoff = as_of - _dt.timedelta(days=letter_days)
    old_orders, live_orders = maintenance.archive_split(orders, "fetched_at", order_cutoff)
    _, kept_letters = maintenance.archive_split(letters, "failed_at", letter_cutoff)
    wh.append("shop_orders_archive", old_orders)
    wh.replace("shop_orders_live", live_orders)
    wh.replace("dead_letters_live", kept_letters)
    return maintenance.outcome_counts(orders, "fetched_at", order_cutoff, "shop_orders", "archived", "live") \
        .unionByName(maintenance.outcome_counts(letters, "failed_at", letter_cutoff, "dead_letters", "expired", "kept"))


def change_feed(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                t1: _dt.datetime = _dt.datetime(2026, 3, 1), t2: _dt.datetime = _dt.datetime(2026, 4, 1)) -> DataFrame:
    return maintenance.change_feed(read_source(spark, source_dir, "shop_orders"), t1, t2)


def record_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every fetched order record, and the sales day it feeds, to explain a figure or a missing order."""
    return lineage.record_outcomes(read_source(spark, source_dir, "shop_orders"))


def cap_batch(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
              n: int = 1000, offset: int = 0) -> DataFrame:
    return maintenance.cap_batch(read_source(spark, source_dir, "shop_orders"), n, offset)


def categorize_errors(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return deadletters.categorize(read_source(spark, source_dir, "dead_letters"))


def error_summary(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return deadletters.summary(spark, read_source(spark, source_dir, "dead_letters"))


def list_dead_letters(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                      source: str | None = "storefront", entity_type: str | None = "orders") -> DataFrame:
    letters = deadletters.matching(read_source(spark, source_dir, "dead_letters"), source, entity_type)
    return letters.select("letter_id", "failed_at", "error_type", "error_message", "severity", "attempts")


def recent_errors(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return deadletters.recent(read_source(spark, source_dir, "dead_letters"))


def replay_dead_letters(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                        source: str = "storefront", entity_type: str = "orders",
                        max_attempts: int = 3) -> DataFrame:
    """Retry matching letters: replayed orders load into bronze, the queue keeps the failures."""
    wh = new_warehouse(spark, "replay")
    letters = read_source(spark, source_dir, "dead_letters")
    outcomes = wh.stage(deadletters.replay(letters, source, entity_type, max_attempts))[0]
    replayed = deadletters.replayed_orders(outcomes)
    rows = replayed.select(
        "*", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(0).alias("page"), F.lit(0).alias("pos"),
    )
    new_bronze, _ = bronze_orders(rows, as_of, wh.read("bronze_orders"), arrival=("fetched_at", "letter_id"))
    wh.append("bronze_orders", new_bronze)
    wh.replace("dead_letters", deadletters.queue_after_replay(letters, outcomes))
    return outcomes.drop("record")


def export_dead_letters_json(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the dead letters as JSON lines (nulls kept) and read them back with the table schema."""
    folder = f"{shared_work_dir(spark)}/dead-letters-json-{uuid.uuid4().hex}"
    letters = read_source(spark, source_dir, "dead_letters")
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    letters.write.options(ignoreNullFields="false", **exact).json(folder)
    return spark.read.schema(DEAD_LETTER_SCHEMA).options(**exact).json(folder)


def request_stats(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return monitoring.request_stats(read_source(spark, source_dir, "request_log"))


def run_alerts(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return monitoring.run_alerts(read_source(spark, source_dir, "run_log"), read_source(spark, source_dir, "request_log"))


def load_health(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Component statuses of the load tracking and the data layers, and an overall status."""
    latest = None
    try:
        marks = incremental.watermarks_from_runs(read_source(spark, source_dir, "run_log"))
        row = marks.agg(F.count(F.lit(1)).alias("n"), F.max("last_load_timestamp").alias("t")).first()
        latest = row["t"]
        pipeline = "healthy" if row["n"] > 0 else "no_data"
    except Exception:
        pipeline = "unhealthy"
    try:
        stats = warehouse_stats(spark, source_dir, as_of).first().asDict()
        counts = [v for k, v in stats.items() if k not in ("total_sales", "avg_order_value")]
        layers = "healthy" if all(v and v > 0 for v in counts) else "no_data"
    except Exception:
        layers = "unhealthy"
    statuses = [pipeline, layers]
    if "unhealthy" in statuses:
        overall = "unhealthy"
    elif any(s in ("no_data", "not_configured") for s in statuses):
        overall = "warning"
    else:
        overall = "healthy"
    rows = [("etl_pipeline", pipeline, latest), ("data_layers", layers, None), ("overall", overall, latest)]
    return spark.createDataFrame(rows, "component string, status string, latest_load timestamp_ntz")


# --- reference SQL (DuckDB) -----------------------------------------------------

REQUEST_STATS_SQL = """
SELECT endpoint, count(*) AS pages, sum(record_count) AS records, sum(duration_seconds) AS total_duration,
       avg(duration_seconds) AS mean_duration, min(duration_seconds) AS min_duration,
       max(duration_seconds) AS max_duration,
       avg(CASE WHEN record_count IS NOT NULL AND duration_seconds > 0 THEN record_count / duration_seconds END)
         AS mean_throughput,
       min(CASE WHEN record_count IS NOT NULL AND duration_seconds > 0 THEN record_count / duration_seconds END)
         AS min_throughput,
       max(CASE WHEN record_count IS NOT NULL AND duration_seconds > 0 THEN record_count / duration_seconds END)
         AS max_throughput,
       avg(memory_mb) AS mean_memory_mb, sum(memory_mb) AS total_memory_mb
FROM request_log WHERE success GROUP BY endpoint
"""

RUN_ALERTS_SQL = """
WITH req AS (
    SELECT run_id, count(*) AS n, count_if(NOT success) AS failed, count_if(coalesce(http_status = 401, false)) AS auth
    FROM request_log GROUP BY run_id
), pipeline_mean AS (
    SELECT pipeline_name, avg(records_processed) AS m FROM run_log GROUP BY pipeline_name
), runs AS (
    SELECT r.*, coalesce(q.n, 0) AS n, q.failed, q.auth, p.m
    FROM run_log r LEFT JOIN req q ON q.run_id = r.run_id LEFT JOIN pipeline_mean p ON p.pipeline_name = r.pipeline_name
)
SELECT run_id, 'long_run' AS alert, 'warning' AS level FROM runs
WHERE end_time IS NOT NULL AND date_diff('microsecond', start_time, end_time) > 3600000000
UNION ALL SELECT run_id, 'high_error_rate', 'warning' FROM runs WHERE n > 0 AND failed > 0.05 * n
UNION ALL SELECT run_id, 'low_volume', 'warning' FROM runs WHERE records_processed < 0.5 * m
UNION ALL SELECT run_id, 'high_memory', 'warning' FROM runs WHERE memory_mb > 1024
UNION ALL SELECT run_id, 'many_failed_requests', 'critical' FROM runs WHERE n > 0 AND failed > 10
UNION ALL SELECT run_id, 'auth_failure', 'critical' FROM runs WHERE n > 0 AND auth > 0
"""

_QUALIFYING_RUNS = """
    SELECT * FROM run_log WHERE status = 'success' AND end_time IS NOT NULL AND records_processed > 0
"""

UPDATE_WATERMARK_SQL = f"""
WITH q AS ({_QUALIFYING_RUNS}),
latest AS (
    SELECT *, date_diff('microsecond', start_time, end_time) / 1000000.0 AS secs
    FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY end_time DESC, run_id DESC) AS rn FROM q)
    WHERE rn = 1
), firsts AS (SELECT entity, min(end_time) AS created_at FROM q GROUP BY entity)
SELECT l.entity AS entity_name, l.end_time AS last_load_timestamp, l.records_processed AS records_loaded,
       CAST(l.secs AS DOUBLE) AS load_duration_seconds,
       CASE WHEN l.secs > 0 THEN CAST(round(CAST(l.records_processed AS DECIMAL(38,6)) / CAST(l.secs AS DECIMAL(38,6)), 2) AS DOUBLE)
            ELSE 0.0 END AS load_rate_records_per_sec,
       f.created_at, l.end_time AS updated_at
FROM latest l JOIN firsts f ON f.entity = l.entity
"""

INCREMENTAL_WINDOW_SQL = f"""
WITH q AS ({_QUALIFYING_RUNS}),
marks AS (SELECT entity, max(end_time) AS last_load FROM q GROUP BY entity),
wanted AS (SELECT * FROM (VALUES ('orders'), ('customers'), ('products'), ('erp_orders')) v(entity_name))
SELECT w.entity_name,
       CASE WHEN m.last_load IS NULL THEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
            ELSE m.last_load - INTERVAL 1 HOUR END AS window_start,
       TIMESTAMP '2026-07-01 00:00:00' AS window_end, m.last_load IS NULL AS first_run
FROM wanted w LEFT JOIN marks m ON m.entity = w.entity_name
"""

ROWS_AFTER_WATERMARK_SQL = f"""
SELECT id, status, {api_time_sql('updated_at')} AS updated_at, fetched_at, page, pos
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE {api_time_sql('updated_at')} > TIMESTAMP '2026-06-01 00:00:00'
"""

RECORD_LINEAGE_SQL = SILVER_LAYER_SQL + f"""
, records AS (
    SELECT fetched_at, page, pos, count(*) AS copies, any_value(id) AS order_id,
           any_value(id) IS NOT NULL AND any_value(customer_id) IS NOT NULL AND any_value(total_amount) IS NOT NULL AS valid
    FROM shop_orders GROUP BY ALL
), ranked AS (
    SELECT *, first_value({{'f': fetched_at, 'g': page, 'h': pos}}) OVER (PARTITION BY order_id, valid ORDER BY fetched_at, page, pos) AS kept
    FROM records
)
SELECT fetched_at, page, pos, copies, r.order_id,
       CASE WHEN NOT valid THEN 'rejected' WHEN kept = {{'f': fetched_at, 'g': page, 'h': pos}} THEN 'loaded' ELSE 'passed_over' END AS outcome,
       CASE WHEN valid THEN kept.f END AS stored_fetched_at, CASE WHEN valid THEN kept.g END AS stored_page,
       CASE WHEN valid THEN kept.h END AS stored_pos,
       CASE WHEN valid AND kept = {{'f': fetched_at, 'g': page, 'h': pos}} THEN CAST(s.order_date AS DATE) END AS summary_date
FROM ranked r LEFT JOIN silver_orders s ON s.order_id = r.order_id
"""

ARCHIVE_EXPIRED_SQL = """
SELECT 'shop_orders' AS table_name, 'archived' AS outcome,
       count_if(coalesce(fetched_at < TIMESTAMP '2026-07-01' - INTERVAL 90 DAY, false)) AS rows FROM shop_orders
UNION ALL SELECT 'shop_orders', 'live',
       count_if(NOT coalesce(fetched_at < TIMESTAMP '2026-07-01' - INTERVAL 90 DAY, false)) FROM shop_orders
UNION ALL SELECT 'dead_letters', 'expired',
       count_if(coalesce(failed_at < TIMESTAMP '2026-07-01' - INTERVAL 30 DAY, false)) FROM dead_letters
UNION ALL SELECT 'dead_letters', 'kept',
       count_if(NOT coalesce(failed_at < TIMESTAMP '2026-07-01' - INTERVAL 30 DAY, false)) FROM dead_letters
"""

_SNAPSHOT = """
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
                   FROM shop_orders WHERE fetched_at < TIMESTAMP '{t}' AND id IS NOT NULL) WHERE rn = 1
"""
_COMPARED = (
    "reference_id", "status", "customer_id", "customer_name", "customer_email", "customer_mobile", "amount",
    "discount_amount", "tax_amount", "shipping_cost", "total_amount", "currency", "payment_method",
    "shipping_method", "shipping_address", "items", "coupon_code", "notes", "created_at", "updated_at",
)

CHANGE_FEED_SQL = f"""
WITH old AS ({_SNAPSHOT.format(t='2026-03-01 00:00:00')}), new AS ({_SNAPSHOT.format(t='2026-04-01 00:00:00')})
SELECT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change_type, n.status, n.total_amount,
       n.updated_at, n.fetched_at
FROM new n LEFT JOIN old o ON o.id = n.id
WHERE o.id IS NULL OR NOT ({' AND '.join(f'n.{c} IS NOT DISTINCT FROM o.{c}' for c in _COMPARED)})
"""

CAP_BATCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fetched_at, page, pos) AS INTEGER) AS seq, id, fetched_at, page, pos
FROM shop_orders QUALIFY seq <= 1000
"""

_CATEGORY = """
CASE WHEN regexp_matches(lower(error_message), 'connection|timeout|network') THEN 'network_error'
     WHEN regexp_matches(lower(error_message), 'auth|token|unauthorized') THEN 'authentication_error'
     WHEN regexp_matches(lower(error_message), 'validation|schema|invalid') THEN 'validation_error'
     WHEN regexp_matches(lower(error_message), 'database|sql') THEN 'database_error'
     WHEN regexp_matches(lower(error_message), 'transform|parse|convert') THEN 'transformation_error'
     ELSE 'unknown_error' END
"""

CATEGORIZE_ERRORS_SQL = f"SELECT letter_id, {_CATEGORY} AS category FROM dead_letters"

ERROR_SUMMARY_SQL = f"""
WITH c AS (SELECT severity, {_CATEGORY} AS category FROM dead_letters),
sev AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high'), ('critical')) v(value)),
cat AS (SELECT * FROM (VALUES ('network_error'), ('authentication_error'), ('validation_error'),
                              ('database_error'), ('transformation_error'), ('api_error'), ('unknown_error')) v(value))
SELECT 'total' AS dimension, 'all' AS value, count(*) AS count FROM c
UNION ALL SELECT 'severity', s.value, (SELECT count(*) FROM c WHERE c.severity = s.value) FROM sev s
UNION ALL SELECT 'category', k.value, (SELECT count(*) FROM c WHERE c.category = k.value) FROM cat k
"""

LIST_DEAD_LETTERS_SQL = """
SELECT letter_id, failed_at, error_type, error_message, severity, attempts
FROM dead_letters WHERE source = 'storefront' AND entity_type = 'orders'
"""

RECENT_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY failed_at DESC, letter_id DESC) AS INTEGER) AS rank, letter_id, failed_at,
       error_type, error_message
FROM dead_letters QUALIFY rank <= 10
"""

EXPORT_DEAD_LETTERS_JSON_SQL = "SELECT * FROM dead_letters"

REPLAY_DEAD_LETTERS_SQL = """
WITH retried AS (
    SELECT letter_id, attempts,
           CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT'
                THEN json_type(record, '$.id') IN ('UBIGINT', 'BIGINT')
                     AND json_type(record, '$.customer_id') IN ('UBIGINT', 'BIGINT')
                     AND json_type(record, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND json_type(record, '$.status') IS NOT NULL
                     AND json_type(record, '$.created_at') IS NOT NULL
                ELSE false END AS ok
    FROM dead_letters WHERE source = 'storefront' AND entity_type = 'orders' AND attempts < 3
)
SELECT letter_id, CASE WHEN coalesce(ok, false) THEN 'replayed' ELSE 'failed' END AS outcome,
       CAST(attempts + 1 AS INTEGER) AS attempts, NOT coalesce(ok, false) AS remains
FROM retried
"""

LOAD_HEALTH_SQL = """
WITH q AS (
    SELECT * FROM run_log WHERE status = 'success' AND end_time IS NOT NULL AND records_processed > 0
), p AS (SELECT CASE WHEN count(*) > 0 THEN 'healthy' ELSE 'no_data' END AS s, max(end_time) AS t FROM q),
   l AS (SELECT CASE WHEN (SELECT count(*) FROM shop_orders WHERE id IS NOT NULL AND customer_id IS NOT NULL
                                                         AND total_amount IS NOT NULL) > 0
                      AND (SELECT count(*) FROM shop_customers WHERE id IS NOT NULL) > 0
                      AND (SELECT count(*) FROM shop_products WHERE id IS NOT NULL) > 0
                     THEN 'healthy' ELSE 'no_data' END AS s)
SELECT 'etl_pipeline' AS component, p.s AS status, p.t AS latest_load FROM p
UNION ALL SELECT 'data_layers', l.s, CAST(NULL AS TIMESTAMP) FROM l
UNION ALL SELECT 'overall', CASE WHEN p.s = 'healthy' AND l.s = 'healthy' THEN 'healthy' ELSE 'warning' END, p.t
FROM p, l
"""


def late_arrivals(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders fetched more than a week after their order time, per fetch month (first fetch of each order)."""
    fetched = read_source(spark, source_dir, "shop_orders")
    good, _ = split_valid_orders(fetched)
    first = keep_first(good.select("id", "fetched_at", "page", "pos", "created_at"), ["id"],
                       ["fetched_at", "page", "pos"], order_is_unique=True)
    return incremental.late_arrivals(first.withColumn("created_at", parse_api_timestamp("created_at")))


def dead_letter_age(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dead letters per source, entity type and age band, with how many can still be replayed."""
    return deadletters.age_profile(read_source(spark, source_dir, "dead_letters"), as_of)


LATE_ARRIVALS_SQL = f"""
WITH first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page, pos) AS rn
                   FROM shop_orders WHERE id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL)
    WHERE rn = 1
), timed AS (
    SELECT fetched_at, date_diff('microsecond', {api_time_sql('created_at')}, fetched_at) / 1000000.0 AS delay
    FROM first
)
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS fetch_month, count(*) AS orders,
       count_if(coalesce(delay > 604800, false)) AS late_orders,
       count_if(coalesce(delay > 604800, false)) / count(*) AS late_share,
       CAST(max(floor(delay / 86400)) AS INTEGER) AS max_delay_days
FROM timed GROUP BY 1
"""

DEAD_LETTER_AGE_SQL = """
WITH aged AS (
    SELECT source, entity_type, attempts,
           date_diff('microsecond', failed_at, TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0 AS age_days
    FROM dead_letters
)
SELECT source, entity_type,
       CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days < 1 THEN 'under 1 day'
            WHEN age_days < 7 THEN '1 to 7 days' WHEN age_days < 30 THEN '7 to 30 days'
            ELSE 'over 30 days' END AS age_band,
       count(*) AS letters, count_if(attempts < 3) AS replayable
FROM aged GROUP BY ALL
"""
