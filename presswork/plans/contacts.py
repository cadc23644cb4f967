"""Finding loaded customers by the e-mail address they write from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.convert import WHITESPACE
from presswork.plans.migrate import Migration
from presswork.sources.tables import read_table


def plain_email(c: Column) -> Column:
    """An e-mail without white space, in lower case; an empty one gives NULL."""
    text = F.lower(F.regexp_replace(c, WHITESPACE + "+", ""))
    return F.when(text != "", text)


def customers_with_email(m: Migration, requests: DataFrame) -> DataFrame:
    """One row per request (``id``, ``email``) and loaded customer with that e-mail.

    Customers are matched by the e-mail of their raw row, so one whose loaded
    e-mail got an ending to make it unique is found too. ``clientes`` counts
    the customers that share the e-mail. A request that finds nobody keeps one
    row with NULL customer and 0.
    """
    asked = requests.select(F.col("id").cast("bigint").alias("request_id"), plain_email(F.col("email")).alias("email"))
    customers = m.customers_split.accepted.select(
        plain_email(F.col("email")).alias("email"), F.col("_key").alias("cliente_id"), F.col("id").cast("bigint").alias("erp_id")
    )
    found = customers.join(asked.select("email").distinct(), "email", "left_semi")
    shared = found.groupBy("email").agg(F.count(F.lit(1)).alias("clientes"))
    out = asked.join(shared, "email", "left").join(found, "email", "left")
    return out.select("request_id", "email", "cliente_id", "erp_id", F.coalesce("clientes", F.lit(0)).cast("bigint").alias("clientes"))


def customer_by_email(spark: SparkSession, root: str) -> DataFrame:
    """The customers behind each e-mail the service desk asks for (table ``contact_requests``)."""
    return customers_with_email(Migration.of(spark, root), read_table(spark, root, "contact_requests"))
