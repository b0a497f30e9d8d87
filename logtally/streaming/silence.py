"""Raise an alarm when a sender of files falls silent, while the silence lasts.

What is kept for each sender are its stretches of regular landings, not every
landing: a stretch ends where more than ``limit_s`` seconds pass until the
next one.  Joining stretches gives the same result in any order, so neither
the size of micro-batches nor a landing that is reported late changes which
silences there are.  The newest landing of any sender is the clock, so the
others' landings bring an alarm about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.sinks import tables

STRETCH_SCHEMA = "collector string, first_landed timestamp, last_landed timestamp"


def _joined(stretches: DataFrame, limit_s: int) -> DataFrame:
    """Stretches of a collector joined where no more than ``limit_s`` seconds lie between them."""
    order = Window.partitionBy("collector").orderBy("first_landed", "last_landed")
    until_now = F.max("last_landed").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first_landed") - F.unix_micros(until_now)
    numbered = stretches.withColumn("begins", F.coalesce(pause > limit_s * 1_000_000, F.lit(False)).cast("int")).withColumn("stretch", F.sum("begins").over(order))
    return numbered.groupBy("collector", "stretch").agg(F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed")).drop("stretch")


def silences(stretches: DataFrame, limit_s: int) -> DataFrame:
    """``(collector, last_landed, alarm_at, resumed_at)`` for each silence; ``resumed_at`` is null while it lasts."""
    resumed = F.lead("first_landed").over(Window.partitionBy("collector").orderBy("first_landed"))
    now = stretches.select(F.max("last_landed")).scalar()
    alarm = F.timestamp_micros(F.unix_micros("last_landed") + limit_s * 1_000_000)
    ends = stretches.select("collector", "last_landed", alarm.alias("alarm_at"), resumed.alias("resumed_at"))
    return ends.where(F.col("resumed_at").isNotNull() | (F.col("alarm_at") < now))


def watch_silence(deliveries: DataFrame, table_path: str, checkpoint: str, limit_s: int = 6 * 3600, once: bool = True) -> StreamingQuery:
    """Follow a stream of deliveries (``collector, landed_at``) and keep the silences of each collector.

    Each micro-batch writes the alarms that it brings about to
    ``<table_path>/alarms/v=<batch>``, for whoever has to act on them, and the
    stretches known by then to ``<table_path>/stretches/v=<batch>``.  A batch
    that is repeated after a stop starts from the version before its own, so
    it raises the same alarms again under the same number and loses none.
    Deliveries without a landing time or collector are left out.
    """
    spark = deliveries.sparkSession
    known = f"{table_path}/stretches"

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in tables.committed_versions(spark, known) if v < batch_id]
        before = tables.read_version(spark, known, earlier[-1]) if earlier else spark.createDataFrame([], STRETCH_SCHEMA)
        landed = batch.where("landed_at is not null and collector is not null").select(
            "collector", F.col("landed_at").alias("first_landed"), F.col("landed_at").alias("last_landed")
        )
        tables.write_version(_joined(before.unionByName(landed), limit_s), known, batch_id)
        now = silences(tables.read_version(spark, known, batch_id), limit_s)
        raised = silences(before, limit_s).select("collector", "last_landed")
        tables.write_version(now.join(raised, ["collector", "last_landed"], "left_anti"), f"{table_path}/alarms", batch_id)

    stream = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return (stream.trigger(availableNow=True) if once else stream).start()


def read_silences(spark: SparkSession, table_path: str, limit_s: int = 6 * 3600) -> DataFrame:
    """All silences up to the newest landing seen: ``collector, last_landed, alarm_at, resumed_at``."""
    return silences(tables.read_latest(spark, f"{table_path}/stretches", STRETCH_SCHEMA), limit_s)
