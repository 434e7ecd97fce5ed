"""Data-quality checks that return findings as DataFrames.

Every check is a distributed aggregation: null and failure counts are fused
into one ``agg`` per table, whole-row duplicates use a grouping on every
column (combined map-side, so a group of a million identical copies costs
one row per partition), and per-column profiles unpivot values into
``(column, value)`` pairs so one distinct aggregate serves every column.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.times import date_literal, parse_api_timestamp, ts_literal
from emporium.operators.dedupe import keep_last
from emporium.operators.marts import one_row

# Spark type families a contract's declared type accepts.
TYPE_FAMILIES = {
    "int": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType, T.DecimalType),
    "string": (T.StringType, T.VarcharType, T.CharType),
    "bool": (T.BooleanType,),
    "datetime": (T.DateType, T.TimestampType, T.TimestampNTZType),
}
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType, T.BooleanType)
FINDING_SCHEMA = "level string, check_name string, column_name string, bad_rows bigint"


def _is_complex(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.StructType, T.MapType))


def validate_contract(spark: SparkSession, df: DataFrame, required: Sequence[str],
                      non_nullable: Sequence[str], types: Mapping[str, str]) -> DataFrame:
    """Findings of a table against a data contract (errors make it fail; warnings do not)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if df.isEmpty():
        return spark.createDataFrame([("warning", "empty", None, None)], FINDING_SCHEMA)
    static = [("error", "missing_column", c, None) for c in required if c not in fields]
    for c, family in types.items():
        if c in fields and not isinstance(fields[c], TYPE_FAMILIES[family]):
            static.append(("warning", "type_mismatch", c, None))
    present = [c for c in non_nullable if c in fields]
    findings = spark.createDataFrame(static, FINDING_SCHEMA)
    if present:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        nulls = counts.unpivot([], present, "column_name", "bad_rows").filter(F.col("bad_rows") > 0).select(
            F.lit("error").alias("level"), F.lit("null_values").alias("check_name"), "column_name",
            F.col("bad_rows").cast("long"),
        )
        findings = findings.unionByName(nulls)
    return findings


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: rows and whole-row repeats beyond the first (NULLs equal, nested by value)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def null_cell_count(df: DataFrame) -> DataFrame:
    """One row: NULL (or floating NaN) top-level cells."""
    terms = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cond = cond | F.isnan(c)
        terms.append(F.count_if(cond).cast("long"))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.agg(total.alias("null_cells"))


def per_table(spark: SparkSession, tables: Mapping[str, DataFrame], check) -> DataFrame:
    """Run a one-row check on several tables and stack the rows with a table_name column."""
    out = None
    for name, df in tables.items():
        one = check(df).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


# Checks known to the suite, each giving a one-row value column.
def _check_value(df: DataFrame, name: str) -> DataFrame:
    if name == "no_duplicate_rows":
        return duplicate_row_count(df).select(F.col("duplicate_rows").alias("value"))
    if name == "no_null_values":
        return null_cell_count(df).select(F.col("null_cells").alias("value"))
    raise ValueError(f"unknown quality check: {name!r}")


DEFAULT_CHECKS = ("no_duplicate_rows", "no_null_values")


def quality_suite(df: DataFrame, checks: Sequence[str] = DEFAULT_CHECKS) -> DataFrame:
    """Each check's value and pass flag, plus an 'overall' row counting failed checks."""
    rows = None
    for name in checks:
        one = _check_value(df, name).select(F.lit(name).alias("check_name"), F.col("value").cast("long"))
        rows = one if rows is None else rows.unionByName(one)
    rows = rows.withColumn("passed", F.col("value") == 0)
    overall = rows.agg(F.count_if(~F.col("passed")).cast("long").alias("value")).select(
        F.lit("overall").alias("check_name"), "value", (F.col("value") == 0).alias("passed")
    )
    return rows.unionByName(overall)


def configured_rules(orders: DataFrame, as_of: _dt.datetime, earliest: _dt.date = _dt.date(2020, 1, 1),
                     enabled: Sequence[str] = ("duplicates", "critical_nulls", "valid_types", "date_range")
                     ) -> DataFrame:
    """Failing row counts of the configured order rules, each with its severity."""
    created = parse_api_timestamp("created_at")
    updated = parse_api_timestamp("updated_at")
    bad_type = (F.col("created_at").isNotNull() & created.isNull()) | (
        F.col("updated_at").isNotNull() & updated.isNull())
    out_of_range = (created < ts_literal(_dt.datetime.combine(earliest, _dt.time()))) | (created > ts_literal(as_of))
    counts = orders.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("id").alias("_ids"),
        F.count_if(F.col("id").isNull()).alias("_null_ids"),
        F.count_if(F.col("id").isNull() | F.col("customer_id").isNull() | F.col("total_amount").isNull())
        .alias("critical_nulls"),
        F.count_if(bad_type).alias("valid_types"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("date_range"),
    ).withColumn("duplicates", F.col("_rows") - F.col("_ids") - F.col("_null_ids"))
    severity = {"duplicates": "error", "critical_nulls": "error", "valid_types": "warning", "date_range": "warning"}
    rules = [r for r in ("duplicates", "critical_nulls", "valid_types", "date_range") if r in enabled]
    long = counts.select(*[F.col(r).cast("long").alias(r) for r in rules]).unpivot(
        [], rules, "rule_name", "failing_rows"
    )
    sev = F.create_map(*[x for r in rules for x in (F.lit(r), F.lit(severity[r]))])
    return long.select(
        "rule_name", sev[F.col("rule_name")].alias("severity"), "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"),
    )


def _value_text(f: T.StructField) -> F.Column:
    c = F.col(f.name)
    return F.to_json(c) if _is_complex(f.dataType) else c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, distinct non-null values and numeric statistics."""
    fields = list(df.schema.fields)
    numeric = [f for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
    for i, f in enumerate(numeric):
        x = F.col(f.name).cast("int").cast("double") if isinstance(f.dataType, T.BooleanType) \
            else F.col(f.name).cast("double")
        aggs += [F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    stat_type = "struct<null_count:bigint,mean:double,std:double,min:double,max:double>"
    numeric_index = {f.name: i for i, f in enumerate(numeric)}
    entries = []
    for i, f in enumerate(fields):
        j = numeric_index.get(f.name)
        none = F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.struct(
                F.col(f"n{i}").cast("long").alias("null_count"),
                (F.col(f"a{j}") if j is not None else none).alias("mean"),
                (F.col(f"s{j}") if j is not None else none).alias("std"),
                (F.col(f"lo{j}") if j is not None else none).alias("min"),
                (F.col(f"hi{j}") if j is not None else none).alias("max"),
            ).cast(stat_type).alias("st"),
        ))
    stats = wide.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        "_rows", "e.column_name", "e.data_type", "e.st.*"
    )
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _value_text(f).alias("v")) for f in fields
    ])).alias("p")).select("p.column_name", "p.v")
    distinct = pairs.filter(F.col("v").isNotNull()).groupBy("column_name").agg(
        F.count_distinct("v").alias("distinct_count")
    )
    out = stats.join(distinct, "column_name", "left")
    return out.select(
        "column_name", "data_type",
        F.col("_rows").cast("long").alias("row_count"),
        "null_count",
        F.when(F.col("_rows") > 0, F.col("null_count") / F.col("_rows") * 100.0).alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "mean", "std", "min", "max",
    )


def _hashable(field) -> F.Column:
    """The column itself, or the JSON text of a nested one: a hash of the values alone would skip NULLs inside it."""
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(field.name), {"ignoreNullFields": "false"})
    return F.col(field.name)


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact NULL count and a HyperLogLog distinct estimate (no sampling).

    Values are unpivoted into (column, 64-bit hash of the value) pairs and one
    sketch is kept per column group, so the shuffle carries a few kilobytes of
    sketch per partition instead of the distinct values. Hashing works on any
    type, nested lists and structs by value; NULLs are left out.
    """
    fields = list(df.schema.fields)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(F.col(f.name).isNotNull(), F.xxhash64(_hashable(f))).alias("h"))
        for i, f in enumerate(fields)
    ])).alias("p")).select("p.i", "p.h")
    estimates = pairs.groupBy("i").agg(F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct"))
    nulls = df.agg(*[F.count_if(F.col(f.name).isNull()).cast("long").alias(f"n{i}") for i, f in enumerate(fields)])
    described = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])).alias("e")).select("e.*")
    return described.join(estimates, "i", "left").select(
        "column_name", "data_type", "null_count",
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
    )


def reconcile_frames(bronze: DataFrame, silver: DataFrame, gold: DataFrame, ratio_floor: float = 0.9) -> DataFrame:
    """Retention checks computed from three tables without collecting (one row per check)."""
    return reconcile_counts(*[table.agg(F.count(F.lit(1))) for table in (bronze, silver, gold)], ratio_floor)


def reconcile_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame, ratio_floor: float = 0.9) -> DataFrame:
    """Retention checks from each layer's number of orders, given as tables of one row and column."""
    counts = one_row(bronze.toDF("b"), silver.toDF("s"), gold.toDF("g"))
    b, s, g = F.col("b"), F.col("s"), F.col("g")
    def check(name: str, left: F.Column, right: F.Column, passed: F.Column) -> F.Column:
        return F.struct(
            F.lit(name).alias("check_name"), left.cast("long").alias("left_count"),
            right.cast("long").alias("right_count"),
            F.when(left > 0, right.cast("double") / left.cast("double")).alias("ratio"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    checks = F.array(
        check("bronze_not_empty", b, b, b > 0),
        check("silver_retention", b, s, (b > 0) & (s >= ratio_floor * b)),
        check("gold_retention", s, g, (s > 0) & (g >= ratio_floor * s)),
    )
    return counts.select(F.explode(checks).alias("c")).select(
        F.col("c.check_name").alias("check_name"),
        F.col("c.left_count").cast("long").alias("left_count"),
        F.col("c.right_count").cast("long").alias("right_count"),
        F.col("c.ratio").cast("double").alias("ratio"),
        F.col("c.passed").alias("passed"),
    )


def null_rate_metric(orders: DataFrame, as_of: _dt.datetime, threshold: float = 5.0,
                     window: _dt.timedelta = _dt.timedelta(days=1)) -> DataFrame:
    """Share of fetched order rows without a customer over the last day, as a metric row."""
    recent = orders.filter(F.col("fetched_at") >= ts_literal(as_of - window))
    agg = recent.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("customer_id").isNull()).alias("_null"))
    value = F.when(
        F.col("_n") > 0,
        F.round(F.col("_null").cast("decimal(38,6)") * 100 / F.col("_n"), 2),
    ).cast("decimal(18,2)")
    limit = F.lit(threshold).cast("decimal(18,2)")
    return agg.select(
        date_literal(as_of.date()).alias("metric_date"),
        F.lit("shop_orders").alias("table_name"),
        F.lit("null_customer_pct").alias("metric_name"),
        value.alias("metric_value"),
        limit.alias("threshold_value"),
        F.when(value.isNull(), "WARN").when(value > limit, "FAIL").otherwise("PASS").alias("status"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def foreign_key_violations(child: DataFrame, fk: F.Column, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """Non-null child keys absent from the parent, with their referencing row counts."""
    keys = child.select(fk.alias("key_value")).filter(F.col("key_value").isNotNull())
    # Counted before the join, so a key in very many rows is one row there.
    counted = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
    missing = counted.join(parent.select(F.col(pk).alias("key_value")), "key_value", "left_anti")
    return missing.select(F.lit(name).alias("constraint_name"), "key_value", "rows")


def primary_key_violations(df: DataFrame, key: str, name: str) -> DataFrame:
    return duplicate_keys(df, key).select(
        F.lit(name).alias("constraint_name"), F.col(key).alias("key_value"), F.col("row_count").alias("rows")
    )


VALID_ORDER_FIELDS = ("order_id", "customer_id", "total_amount", "order_date")


def valid_orders(orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Order rows passing validation: required fields, last row per id, no refunds, no future dates.

    Steps run in the documented order: drop rows null in a required field,
    keep each order's last arrival, then drop negative totals and order dates
    after ``as_of``. A missing required column fails the job.
    """
    missing = [c for c in ("id", "customer_id", "total_amount", "created_at") if c not in orders.columns]
    if missing:
        raise ValueError(f"order validation needs columns {missing}")
    typed = orders.withColumns({"order_id": F.col("id"), "order_date": parse_api_timestamp("created_at")})
    present = typed.dropna(subset=list(VALID_ORDER_FIELDS))
    latest = keep_last(present, ["order_id"], ["fetched_at", "page", "pos"], order_is_unique=True)
    kept = latest.filter((F.col("total_amount") >= 0) & (F.col("order_date") <= ts_literal(as_of)))
    return kept.select("order_id", "customer_id", "total_amount", "order_date", "status", "fetched_at")
