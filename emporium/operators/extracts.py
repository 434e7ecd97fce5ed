"""Order extracts of differing schema versions, brought to one set of columns.

The storefront added columns over time, so an older extract may lack optional
ones. They become null; an extract without a required column is refused whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FIELDS = """
    id bigint, reference_id string, status string, customer_id bigint, customer_name string,
    customer_email string, customer_mobile string, amount decimal(18,2), discount_amount decimal(18,2),
    tax_amount decimal(18,2), shipping_cost decimal(18,2), total_amount decimal(18,2), currency string,
    payment_method string, shipping_method string,
    shipping_address struct<address:string,city:string,country:string,postal_code:string>,
    items array<struct<product_id:bigint,quantity:int,price:decimal(18,2),total:decimal(18,2)>>,
    coupon_code string, notes string, created_at string, updated_at string,
    fetched_at timestamp_ntz, page int, pos int
"""
# Without these an order cannot be stored, or its arrival cannot be placed.
ORDER_REQUIRED = ("id", "customer_id", "status", "total_amount", "created_at", "fetched_at", "page", "pos")


def conform_extract(extract: DataFrame, fields: str = ORDER_FIELDS, required: Sequence[str] = ORDER_REQUIRED) -> DataFrame:
    """The extract with exactly the columns of ``fields``: absent optional ones null, unknown ones dropped.

    Raises ``ValueError`` naming every ``required`` column that the extract lacks.
    """
    missing = [name for name in required if name not in extract.columns]
    if missing:
        raise ValueError(f"order extract lacks required columns: {', '.join(missing)}")
    return extract.select(*[
        (F.col(field.name) if field.name in extract.columns else F.lit(None)).cast(field.dataType).alias(field.name)
        for field in T.StructType.fromDDL(fields)
    ])


def stack_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """All extracts as one table; every extract is checked before any is read."""
    return reduce(DataFrame.unionByName, [conform_extract(extract) for extract in extracts])
