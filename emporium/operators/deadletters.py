"""Dead letters: records that failed a step, their categories, summaries and replay.

The dead-letter queue is an append-only table (``letter_id``, ``failed_at``,
``source``, ``entity_type``, ``error_type``, ``error_message``, ``severity``,
``record`` JSON, ``traceback``, ``attempts``). Replays reprocess matching
letters: successes leave the queue, failures stay with one more attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.commerce import ERROR_CATEGORIES, SEVERITIES, error_category
from emporium.functions.times import seconds_between, ts_literal
from emporium.operators.bronze import null_fields_message

# Keys a replayed order record must carry to be loadable again.
REPLAY_ORDER_KEYS = ("id", "customer_id", "status", "total_amount", "created_at")


# Source system, entity and non-nullable fields (the record's id first) of the records in each landed table.
RECORD_CONTRACTS = {
    "shop_customers": ("storefront", "customers", ("id", "email")),
    "shop_products": ("storefront", "products", ("id", "name", "price")),
    "erp_orders": ("erp", "erp_orders", ("order_id", "order_name", "order_amount_total")),
    "erp_order_lines": ("erp", "erp_order_lines", ("order_line_id", "order_id", "qty")),
}


def rejected_records(records: DataFrame, source: str, entity_type: str, required: Sequence[str]) -> DataFrame:
    """A dead letter for each distinct record that is null in a ``required`` field; the first one is its id.

    Only failing records are shuffled to remove repeats.
    """
    message = null_fields_message(required)
    failing = records.filter(" OR ".join(f"`{field}` IS NULL" for field in required)).distinct()
    return failing.select(
        "fetched_at", F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("pos"),
        F.lit(source).alias("source"), F.lit(entity_type).alias("entity_type"),
        F.col(required[0]).cast("bigint").alias("record_id"),
        F.lit("validation_error").alias("error_type"), message.alias("error_message"),
        F.lit("medium").alias("severity"), J.row_json(failing).alias("record"),
    )


def categorize(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.select("letter_id", error_category("error_message").alias("category"))


def summary(spark: SparkSession, dead_letters: DataFrame) -> DataFrame:
    """Total plus counts for every severity and category, zeros included."""
    counted = dead_letters.select(
        F.col("severity"), error_category("error_message").alias("category")
    )
    by_severity = counted.groupBy(F.col("severity").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    by_category = counted.groupBy(F.col("category").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counted.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("dimension"), F.lit("all").alias("value"), "count"
    )
    sev = spark.createDataFrame([(s,) for s in SEVERITIES], "value string")
    cat = spark.createDataFrame([(c,) for c in ERROR_CATEGORIES], "value string")
    sev_rows = sev.join(by_severity, "value", "left").select(
        F.lit("severity").alias("dimension"), "value", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
    cat_rows = cat.join(by_category, "value", "left").select(
        F.lit("category").alias("dimension"), "value", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
    return total.unionByName(sev_rows).unionByName(cat_rows)


def matching(dead_letters: DataFrame, source: str | None = None, entity_type: str | None = None) -> DataFrame:
    """Letters of one source and entity type, matched by exact equality (None matches all)."""
    df = dead_letters
    if source is not None:
        df = df.filter(F.col("source") == source)
    if entity_type is not None:
        df = df.filter(F.col("entity_type") == entity_type)
    return df


def recent(dead_letters: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest letters, ranked from 1 (a top-k report)."""
    order = [F.col("failed_at").desc(), F.col("letter_id").desc()]
    top = dead_letters.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "letter_id", "failed_at", "error_type", "error_message",
    )


def order_record_is_loadable(record) -> F.Column:
    """A replayed order record is a JSON object with the order keys, and ids and a total that bronze can store.

    Values are judged as typed for the load, so that no letter leaves the queue while its order is rejected.
    """
    v = J.parse(record)
    has_keys = F.lit(True)
    for k in REPLAY_ORDER_KEYS:
        has_keys = has_keys & ~J.is_absent(v, f"$.{k}")
    ids_ok = J.integer_at(v, "$.id", record).isNotNull() & J.integer_at(v, "$.customer_id", record).isNotNull()
    total = J.field(v, "$.total_amount")
    total_ok = (J.json_type(total) == "number") & J.money_at(v, "$.total_amount").isNotNull()
    is_object = J.json_type(v) == "object"
    return F.coalesce(is_object & has_keys & ids_ok & total_ok, F.lit(False))


def replay(dead_letters: DataFrame, source: str, entity_type: str, max_attempts: int = 3) -> DataFrame:
    """Outcome of retrying matching letters below the attempt limit, one row per retried letter."""
    retried = matching(dead_letters, source, entity_type).filter(F.col("attempts") < max_attempts)
    ok = order_record_is_loadable(F.col("record"))
    return retried.select(
        "letter_id",
        F.when(ok, "replayed").otherwise("failed").alias("outcome"),
        (F.col("attempts") + 1).cast("int").alias("attempts"),
        (~ok).alias("remains"),
        "record",
    )


# Fields of an order record besides those that a replay checks.
ORDER_RECORD_FIELDS = """
    reference_id string, customer_name string, customer_email string, customer_mobile string,
    amount decimal(18,2), discount_amount decimal(18,2), tax_amount decimal(18,2), shipping_cost decimal(18,2),
    currency string, payment_method string, shipping_method string,
    shipping_address struct<address:string,city:string,country:string,postal_code:string>,
    items array<struct<product_id:bigint,quantity:int,price:decimal(18,2),total:decimal(18,2)>>,
    coupon_code string, notes string, updated_at string
"""


def replayed_orders(outcomes: DataFrame) -> DataFrame:
    """Order rows rebuilt from every field of replayed letters, typed like the fetched order records."""
    v = J.parse(F.col("record"))
    return outcomes.filter(F.col("outcome") == "replayed").select(
        J.integer_at(v, "$.id", "record").alias("id"),
        J.integer_at(v, "$.customer_id", "record").alias("customer_id"),
        J.string_at(v, "$.status").alias("status"),
        J.money_at(v, "$.total_amount").alias("total_amount"),
        J.scalar_text_at(v, "$.created_at").alias("created_at"),
        "letter_id", F.from_json("record", ORDER_RECORD_FIELDS).alias("rest"),
    ).select("*", "rest.*").drop("rest")


def queue_after_replay(dead_letters: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The queue once replayed letters leave it and failed ones carry their new attempt count."""
    replayed = outcomes.filter(F.col("outcome") == "replayed").select("letter_id")
    failed = outcomes.filter(F.col("outcome") == "failed").select("letter_id", F.col("attempts").alias("_a"))
    remaining = dead_letters.join(replayed, "letter_id", "left_anti")
    return remaining.join(failed, "letter_id", "left").withColumn(
        "attempts", F.coalesce(F.col("_a"), F.col("attempts")).cast("int")
    ).drop("_a")


# Age bands of queued letters: (upper bound in days, label), checked in order.
AGE_BANDS = ((1, "under 1 day"), (7, "1 to 7 days"), (30, "7 to 30 days"))


def age_profile(dead_letters: DataFrame, as_of, max_attempts: int = 3) -> DataFrame:
    """Letters per source, entity type and age band, and how many can still be replayed."""
    age_days = seconds_between(F.col("failed_at"), ts_literal(as_of)) / 86400.0
    band = F.when(age_days.isNull(), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age_days < upper, label)
    band = band.otherwise("over 30 days")
    return dead_letters.groupBy("source", "entity_type", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("letters"),
        F.count_if(F.col("attempts") < max_attempts).alias("replayable"),
    )
