"""ERP sale orders: landing header and line reads, cleaning, nesting and splitting.

ERP reads arrive as flat header rows (``erp_orders``) and line rows
(``erp_order_lines``). A failed header read carries ``fetch_error`` and no
business values; it is skipped. Orders are read again after state changes,
so silver keeps each order's (and line's) latest read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.json import row_json
from emporium.functions.times import parse_plain_timestamp
from emporium.operators.dedupe import keep_last

ERP = "erp"

HEADER_COLUMNS = (
    "order_id", "order_name", "date_order", "company", "order_state", "customer_id", "customer_name",
    "order_amount_untaxed", "order_amount_tax", "order_amount_total", "store_order", "store_order_id",
    "store_ref_id", "is_cod", "payment_name", "store_status_name", "ship_to", "ship_to_city",
    "shipment_id", "tracking_number", "store_update_date",
)


def bronze_headers(erp_orders: DataFrame) -> DataFrame:
    """Distinct successful header reads with typed order dates and the whole read as raw JSON."""
    reads = erp_orders.filter(F.col("fetch_error").isNull()).dropDuplicates()
    raw = row_json(reads)
    return reads.select(
        *[parse_plain_timestamp("date_order").alias("date_order") if c == "date_order" else F.col(c)
          for c in HEADER_COLUMNS],
        raw.alias("raw_data"),
        F.lit(ERP).alias("source_system"),
        F.col("fetched_at").alias("extracted_at"),
    )


def bronze_lines(erp_order_lines: DataFrame) -> DataFrame:
    """Distinct line reads with the whole read as raw JSON; kept without a header too."""
    reads = erp_order_lines.dropDuplicates()
    return reads.select(
        *erp_order_lines.columns,
        row_json(reads).alias("raw_data"),
        F.lit(ERP).alias("source_system"),
        F.col("fetched_at").alias("extracted_at"),
    )


def silver_orders(headers: DataFrame) -> DataFrame:
    """One row per ERP order from its latest read, with short names and typed values."""
    latest = keep_last(headers.drop("raw_data"), ["order_id"], ["extracted_at"])
    store_id = F.when(F.col("store_order_id").rlike(r"^[+-]?\d+\z"), F.col("store_order_id").try_cast("bigint"))
    return latest.select(
        "order_id", "order_name",
        F.to_date("date_order").alias("order_date"),
        "company", "order_state", "customer_id", "customer_name",
        F.col("order_amount_untaxed").alias("amount_untaxed"),
        F.col("order_amount_tax").alias("amount_tax"),
        F.col("order_amount_total").alias("amount_total"),
        F.col("store_order").alias("is_store_order"),
        store_id.alias("store_order_id"),
        "store_ref_id", "is_cod", "payment_name",
        F.col("store_status_name").alias("store_status"),
        "ship_to", "ship_to_city", "shipment_id", "tracking_number",
        parse_plain_timestamp("store_update_date").alias("store_updated_at"),
    )


def latest_line_reads(lines: DataFrame) -> DataFrame:
    """Each line's latest read; equal-time reads are ordered by their columns in table order."""
    return keep_last(lines.dropDuplicates(), ["order_line_id"], ["fetched_at"])


def silver_order_lines(lines: DataFrame, silver_headers: DataFrame) -> DataFrame:
    """Lines of orders present in silver, one per line id from its latest read."""
    latest = latest_line_reads(lines)
    with_parent = latest.join(silver_headers.select("order_id"), "order_id", "left_semi")
    return with_parent.select(
        "order_line_id", "order_id",
        F.col("name").alias("product_description"),
        "product_name", "product_barcode", "price_without_tax", "price_with_tax", "price_unit",
        F.col("qty").alias("quantity"),
        F.col("store_line").alias("is_store_line"),
        "store_line_id",
    )


def nest_lines(silver_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One record per header with its lines (sorted by line id); [] when it has none."""
    latest = latest_line_reads(lines)
    nested = latest.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("order_line_id", "product_name", "price_unit", "qty"))).alias("_lines")
    )
    joined = silver_headers.join(nested, "order_id", "left")
    empty = F.array().cast("array<struct<order_line_id:bigint,product_name:string,price_unit:decimal(18,2),qty:decimal(15,4)>>")
    return joined.select(
        "order_id", "order_name", "order_state", "amount_total",
        F.coalesce(F.col("_lines"), empty).alias("order_lines"),
    )


def split_documents(erp_orders: DataFrame, erp_order_lines: DataFrame,
                    order_names: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(headers, lines) of selected ERP documents; failed reads skipped, orphan lines kept."""
    headers = erp_orders.filter(F.col("fetch_error").isNull()).dropDuplicates()
    if order_names is not None:
        headers = headers.join(order_names.select("order_name").distinct(), "order_name", "left_semi")
    lines = erp_order_lines.dropDuplicates()
    if order_names is not None:
        wanted = erp_orders.join(order_names.select("order_name").distinct(), "order_name", "left_semi")
        lines = lines.join(wanted.select("order_id").distinct(), "order_id", "left_semi")
    return headers.drop("fetch_error"), lines


def apply_mappings(df: DataFrame, rules) -> DataFrame:
    """Project rows through (target, SQL expression, active) rules; inactive rules give no column."""
    return df.select(*[F.expr(expr).alias(target) for target, expr, active in rules if active])
