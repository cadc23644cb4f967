"""How long orders and order lines stay in each production status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.plans.migrate import Migration
from presswork.plans.tables import load_folder

# One timeline: an order's own rows (no item) or those of one line.
TIMELINE = ["pedido_id", "item_id"]


def status_changes(history: DataFrame) -> DataFrame:
    """The rows of each timeline that may start a stay: a day's first row and
    every row whose status differs from the row before it on that day.

    ``next`` is when the next of them starts on the same day. A day's first row
    (``opens``) also has the status and the start of the day's last one. Rows
    are ordered within a day only, so an order with a large share of all
    history is spread over as many tasks as it has days.
    """
    rows = history.where(F.col("pedido_id").isNotNull() & F.col("status_id").isNotNull()).select(
        *TIMELINE, F.to_date("created_at").alias("dia"), "status_id", "created_at", "_raw_id"
    )
    order = Window.partitionBy(*TIMELINE, "dia").orderBy("created_at", "_raw_id")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("before", F.lag("status_id").over(order))
    rows = rows.where(F.col("before").isNull() | (F.col("before") != F.col("status_id")))
    opens = F.col("before").isNull()
    return rows.select(
        *TIMELINE, "status_id", "created_at", opens.alias("opens"), F.lead("created_at").over(order).alias("next"),
        F.when(opens, F.last("status_id").over(whole)).alias("last_status"),
        F.when(opens, F.last("created_at").over(whole)).alias("last_start"),
    )


def finished_stays(changes: DataFrame) -> DataFrame:
    """Every finished stay (pedido_id, status_id, hours) from :func:`status_changes`.

    Stays between a day's first and last change are known already. Days are
    linked through one row each: a day that opens with the status the day before
    ended in continues that stay, and a day's last stay ends with the next start
    on a later day. The last stay of a timeline is still running and left out.
    """
    within = changes.where(~F.col("opens") & F.col("next").isNotNull()).select(
        "pedido_id", "status_id", F.col("created_at").alias("start"), F.col("next").alias("end")
    )
    latest_first = Window.partitionBy(*TIMELINE).orderBy(F.col("created_at").desc())
    later_days = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    days = changes.where("opens").withColumn("previous", F.lead("last_status").over(latest_first))
    new = F.col("previous").isNull() | (F.col("previous") != F.col("status_id"))
    days = days.withColumn("first_start", F.when(new, F.col("created_at")).otherwise(F.col("next")))
    days = days.withColumn("later", F.last("first_start", ignorenulls=True).over(later_days))
    first = F.struct("status_id", F.when(new, F.col("created_at")).alias("start"), F.coalesce("next", "later").alias("end"))
    last = F.struct(
        F.col("last_status").alias("status_id"), F.when(F.col("next").isNotNull(), F.col("last_start")).alias("start"), F.col("later").alias("end")
    )
    linked = days.select("pedido_id", F.explode(F.array(first, last)).alias("stay")).select("pedido_id", "stay.*")
    micros = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))
    stays = within.unionByName(linked.where(F.col("start").isNotNull() & F.col("end").isNotNull()))
    return stays.select("pedido_id", "status_id", (micros / 3.6e9).alias("hours"))


def time_in_status(spark: SparkSession, root: str) -> DataFrame:
    """Per status: finished stays, orders and their total, mean, median and longest hours."""
    m = Migration.of(spark, root)
    # Legacy ids tell orders and lines apart as well as their keys do, at a fraction of the bytes.
    history = m.history_resolved.withColumnsRenamed({"id": "_raw_id", "pedido": "pedido_id", "item": "item_id"})
    changes = load_folder(spark, root).stage("status_changes", status_changes(history))
    per = finished_stays(changes).groupBy("status_id").agg(
        F.count(F.lit(1)).alias("passagens"), F.count_distinct("pedido_id").alias("pedidos"),
        F.sum("hours").alias("horas_total"), F.avg("hours").alias("horas_media"),
        F.median("hours").alias("horas_mediana"), F.max("hours").alias("horas_max"),
    )
    names = m.snap.lookup("status").select(F.col("id").cast("int").alias("status_id"), F.col("titulo").alias("status_nome"))
    return per.join(names, "status_id", "left").select(
        "status_id", "status_nome", "passagens", "pedidos", "horas_total", "horas_media", "horas_mediana", "horas_max"
    )
