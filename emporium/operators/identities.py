"""Customer accounts that belong to one person, linked by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import lower_stripped, strip_ws
from emporium.sources.files import scratch_table


def contact_links(customers: DataFrame) -> DataFrame:
    """Links (id, other) from each account to the smallest id with the same email, or the same mobile number and code.

    An address shared by very many accounts gives one link for each of them, never a link for each pair.
    """
    email = F.struct(F.lit("email").alias("kind"), F.lit("").alias("code"), lower_stripped("email").alias("value"))
    mobile = F.struct(F.lit("mobile").alias("kind"), strip_ws("mobile_code").alias("code"), strip_ws("mobile").alias("value"))
    contacts = customers.where("id IS NOT NULL").select("id", F.inline(F.array(email, mobile))).where(
        "value <> '' AND (kind = 'email' OR code <> '')").distinct()
    first = contacts.groupBy("kind", "code", "value").agg(F.min("id").alias("other"))
    return contacts.join(first, ["kind", "code", "value"]).where("id > other").select("id", "other").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every id has one link, to an id that has none."""
    repeated = links.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chained = links.select(F.col("other").alias("id")).join(links, "id", "left_semi")
    return repeated.select("id").unionByName(chained).isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked id the smallest id that a chain of links of any length reaches, as ``other``.

    ``links`` lead from larger to smaller ids. Each round hangs the larger neighbours of every id, then its
    smaller ones, on the smallest of them. That shortens chains by a growing factor, so the number of
    rounds grows with the logarithm of their length. An id is never collected with its neighbours.
    """
    links = scratch_table(links, "links")
    while not _are_stars(links):
        either_way = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
        around = either_way.groupBy("id").agg(F.least(F.min("other"), "id").alias("least"))
        outer = either_way.where("other > id").join(around, "id").select(F.col("other").alias("id"), F.col("least").alias("other")).distinct()
        below = outer.groupBy("id").agg(F.min("other").alias("least"))
        inner = outer.join(below, "id").where("other > least").select(F.col("other").alias("id"), F.col("least").alias("other"))
        links = scratch_table(inner.unionByName(below.withColumnRenamed("least", "other")).distinct(), "links")
    return links


def persons(customers: DataFrame) -> DataFrame:
    """Every account with its person (the smallest id of that person's accounts) and how many accounts the person has."""
    person = smallest_reachable(contact_links(customers)).select("id", F.col("other").alias("person_id"))
    accounts = customers.where("id IS NOT NULL").select("id").distinct().join(person, "id", "left").select(
        F.col("id").alias("customer_id"), F.coalesce("person_id", "id").alias("person_id"))
    return accounts.join(accounts.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select(
        "customer_id", "person_id", "accounts")
