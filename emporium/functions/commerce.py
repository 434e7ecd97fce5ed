"""Business rules of the storefront warehouse as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import lower_stripped, upper_stripped

# Product statuses that make a product active (compared upper-cased, stripped).
ACTIVE_PRODUCT_STATUSES = ("ACTIVE", "AVAILABLE", "IN_STOCK")

# Age bands of the customer dimension: (lower bound in years, label).
AGE_BANDS = (
    (65, "65+"),
    (55, "55-64"),
    (45, "45-54"),
    (35, "35-44"),
    (25, "25-34"),
    (18, "18-24"),
)

# Error categories, in rule order: the first rule with a keyword found in the
# lower-cased message wins; no match (or no message) gives unknown_error.
ERROR_CATEGORY_RULES = (
    ("network_error", ("connection", "timeout", "network")),
    ("authentication_error", ("auth", "token", "unauthorized")),
    ("validation_error", ("validation", "schema", "invalid")),
    ("database_error", ("database", "sql")),
    ("transformation_error", ("transform", "parse", "convert")),
)
# Every category a summary reports, api_error included although no rule assigns it.
ERROR_CATEGORIES = (
    "network_error",
    "authentication_error",
    "validation_error",
    "database_error",
    "transformation_error",
    "api_error",
    "unknown_error",
)
SEVERITIES = ("low", "medium", "high", "critical")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(birthday, as_of: _dt.date) -> Column:
    """Age band from whole years of 365 days before ``as_of``; NULL -> 'Unknown'."""
    b = _col(birthday)
    age = F.floor(F.datediff(F.lit(as_of.isoformat()).cast("date"), b) / F.lit(365))
    expr = F.when(b.isNull(), "Unknown")
    for lower, label in AGE_BANDS:
        expr = expr.when(age >= lower, label)
    return expr.otherwise("Under 18")


def _ratio_to_price(price, other) -> Column:
    price, other = _col(price), _col(other)
    pct = (price.cast("double") - other.cast("double")) / price.cast("double") * 100.0
    return F.when(price.isNull() | (price <= 0), F.lit(0.0)).otherwise(pct)


def profit_margin(price, cost) -> Column:
    """(price - cost) / price * 100; 0 when price is NULL or <= 0, else NULL with no cost."""
    return _ratio_to_price(price, cost)


def discount_percentage(price, sale_price) -> Column:
    """(price - sale) / price * 100, unrounded; 0 without a usable price."""
    return _ratio_to_price(price, sale_price)


def is_active_status(status) -> Column:
    """Stripped, upper-cased status in the active set; NULL -> false."""
    return F.coalesce(upper_stripped(status).isin(*ACTIVE_PRODUCT_STATUSES), F.lit(False))


def stock_status(quantity) -> Column:
    q = _col(quantity)
    return F.when(q == 0, "Out of Stock").when(q < 10, "Low Stock").otherwise("In Stock")


def view_discount_percentage(price, sale_price) -> Column:
    """Discount rounded half up to 2 places; 0 without a sale price; NULL for a zero price."""
    price, sale = _col(price), _col(sale_price)
    exact = F.try_divide((price - sale).cast("decimal(38,10)") * 100, price)
    return F.when(sale.isNull(), F.lit(0.0)).otherwise(F.round(exact, 2).cast("double"))


def effective_price(price, sale_price) -> Column:
    return F.coalesce(_col(sale_price), _col(price))


def customer_segment(order_count) -> Column:
    n = _col(order_count)
    return (
        F.when(n <= 0, "Inactive")
        .when(n == 1, "One-Time Buyer")
        .when(n <= 4, "Occasional Buyer")
        .otherwise("Regular Customer")
    )


def error_category(message) -> Column:
    """Ordered keyword rules over the lower-cased message."""
    m = F.lower(_col(message))
    expr = None
    for category, keywords in ERROR_CATEGORY_RULES:
        cond = None
        for k in keywords:
            hit = F.contains(m, F.lit(k))
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise("unknown_error")


def status_is(status, value: str) -> Column:
    """Stripped, case-insensitive status test; NULL counts as false."""
    return F.coalesce(lower_stripped(status) == F.lit(value.lower()), F.lit(False))
