"""Monitoring over request and run logs: endpoint statistics and run alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import seconds_between

# Alert thresholds of the extract runs.
LONG_RUN_MINUTES = 60
ERROR_RATE_LIMIT = 0.05
LOW_VOLUME_SHARE = 0.5
MEMORY_LIMIT_MB = 1024
FAILED_REQUEST_LIMIT = 10
AUTH_FAILURE_STATUS = 401


def request_stats(requests: DataFrame) -> DataFrame:
    """Per endpoint over successful requests: pages, records, duration, throughput and memory."""
    ok = requests.filter(F.col("success"))
    d = F.col("duration_seconds")
    throughput = F.when(
        F.col("record_count").isNotNull() & d.isNotNull() & (d > 0), F.col("record_count") / d
    )
    return ok.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("record_count").cast("long").alias("records"),
        F.sum(d).alias("total_duration"),
        F.avg(d).alias("mean_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
        F.avg(throughput).alias("mean_throughput"),
        F.min(throughput).alias("min_throughput"),
        F.max(throughput).alias("max_throughput"),
        F.avg("memory_mb").alias("mean_memory_mb"),
        F.sum("memory_mb").alias("total_memory_mb"),
    )


def run_alerts(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (run, alert) raised, with its level."""
    per_run_requests = requests.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_requests"),
        F.count_if(~F.col("success")).alias("_failed"),
        F.count_if(F.col("http_status") == AUTH_FAILURE_STATUS).alias("_auth"),
    )
    pipeline_mean = runs.groupBy("pipeline_name").agg(F.avg("records_processed").alias("_mean_records"))
    joined = runs.join(per_run_requests, "run_id", "left").join(pipeline_mean, "pipeline_name", "left")
    minutes = seconds_between(F.col("start_time"), F.col("end_time")) / 60.0
    has_requests = F.coalesce(F.col("_requests"), F.lit(0)) > 0
    rules = [
        ("long_run", "warning", F.col("end_time").isNotNull() & (minutes > LONG_RUN_MINUTES)),
        ("high_error_rate", "warning", has_requests & (F.col("_failed") > ERROR_RATE_LIMIT * F.col("_requests"))),
        ("low_volume", "warning", F.col("records_processed") < LOW_VOLUME_SHARE * F.col("_mean_records")),
        ("high_memory", "warning", F.col("memory_mb") > MEMORY_LIMIT_MB),
        ("many_failed_requests", "critical", has_requests & (F.col("_failed") > FAILED_REQUEST_LIMIT)),
        ("auth_failure", "critical", has_requests & (F.col("_auth") > 0)),
    ]
    raised = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("alert"), F.lit(level).alias("level")))
        for name, level, cond in rules
    ])
    return joined.select("run_id", F.explode(F.filter(raised, lambda a: a.isNotNull())).alias("a")).select(
        "run_id", "a.alert", "a.level"
    )
