"""Streaming jobs over arriving trip records and score rows.

Each job reads its table folder as a file stream, keeps its progress and
aggregation state in a checkpoint under the session's shared checkpoint
folder, and writes to a sink that tolerates a replayed micro-batch: either
Spark's exactly-once file sink, or ``foreachBatch`` writes addressed by the
batch id.  A stopped job restarted on the same folders picks up where it
left off.  The functions run the stream until the input available now is
consumed (``availableNow``) and return the sink's content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.trips import epoch_ms, with_trip_times
from convoy.operators import dimensions as dims
from convoy.operators.scores import MAX_SPEED
from convoy.operators.trips import per_vehicle_counts
from convoy.plans.quality import TRIP_COLUMNS
from convoy.session import new_work_dir
from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ
from convoy.sources.tables import SCORES, TRIPS, FleetTables, read_table

_DAY_ROWS = 1_000_000


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one table of ``data_dir``, with the table's schema."""
    schema = read_table(spark, data_dir, name).schema
    reader, table = spark.readStream.schema(schema), f"{data_dir.rstrip('/')}/{name}.parquet"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(writer, checkpoint: str) -> None:
    """Run the stream on what is available now, from where its checkpoint left off."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _earlier(batch: DataFrame, path: str, batch_id: int, partitions: str = "") -> DataFrame:
    """What batches before this one wrote under ``path``, in folders named by batch id.

    The first batch's folder is written before it is read, so the path exists.
    """
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
    return batch.sparkSession.read.schema(f"{names}, batch_id long{partitions}").parquet(path).where(
        F.col("batch_id") < batch_id)


def streaming_trip_landing(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Land arriving trip records into a clean table, each trip once.

    A trip (vehicle and start text) keeps the row that landed first.  Each
    micro-batch writes only trips not already in the table, into a folder
    named by its batch id, so a replayed batch overwrites its own output.
    Below that the table is split by start day, and a batch looks for known
    trips only in the days it brings.
    Rows without a start go to the quarantine.
    """
    work = work_dir or new_work_dir(spark, "trip-landing")
    table, quarantine = f"{work}/trips", f"{work}/quarantine"
    day = F.coalesce(F.floor(epoch_ms(F.col("startMs")) / F.lit(86_400_000)), F.lit(-1)).cast("long")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("startMs").isNull()).write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}")
        new = batch.where(F.col("startMs").isNotNull()).select(*TRIP_COLUMNS, day.alias("day"))
        rows, sizes = new.withColumn("known", F.lit(False)), {r.day: r["count"] for r in new.groupBy("day").count().collect()}
        if batch_id:
            seen = _earlier(new.drop("day"), table, batch_id, ", day long").where(F.col("day").isin(list(sizes)))
            rows = rows.unionByName(seen.select("vehicleId", "startMs", "day", F.lit(True).alias("known")), allowMissingColumns=True)
        # One shuffle both finds a trip's rows and lays out the table; days of many trips are cut into shares.
        share = F.pmod(F.xxhash64("vehicleId", "startMs"), F.lit(1 + max(sizes.values(), default=0) // _DAY_ROWS))
        copies = Window.partitionBy("day", "share", "vehicleId", "startMs").orderBy(F.desc("known"), "landedAt", *[
            F.asc_nulls_last(c) for c in ("endMs", "driverId", "distanceMeters", "startAddress", "endAddress")])
        first = rows.withColumn("share", share).repartition("day", "share").withColumn("copy", F.row_number().over(copies)).where("copy = 1 AND NOT known")
        first.select(*TRIP_COLUMNS, "day").write.mode("overwrite").partitionBy("day").parquet(f"{table}/batch_id={batch_id}")

    stream = table_stream(spark, data_dir, TRIPS, files_per_batch)
    run_available(stream.writeStream.foreachBatch(land), f"{work}/_checkpoint")
    return spark.read.schema(stream.schema).parquet(table).select(*TRIP_COLUMNS)


def streaming_assignment_ratio(spark: SparkSession, data_dir: str,
                               groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ,
                               work_dir: str | None = None) -> DataFrame:
    """Each group's weekly assigned share, kept current as trips stream in.

    The stream counts trips per vehicle and week in the checkpointed state
    store, so a busy vehicle is summed before any shuffle and a late row updates
    its week however late it arrives.  Each batch joins those counts to the
    vehicles' groups and rewrites the result: one row per group and week.
    """
    work = work_dir or new_work_dir(spark, "assignment-ratio")
    t = FleetTables(spark, data_dir)
    attributed = dims.attributed_vehicles(t.tags(), t.vehicles(), groups).select("vehicleId",
                                                                                  "parentTagName")
    trips = with_trip_times(table_stream(spark, data_dir, TRIPS), tz).where(
        F.col("start_ms").isNotNull())
    out = f"{work}/ratio"

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.join(attributed, "vehicleId").groupBy("parentTagName", "week_start").agg(
            F.sum("trips").alias("trips"), F.sum("assigned").alias("assigned"))
        totals.withColumn("ratio", F.col("assigned") / F.col("trips")).write.mode("overwrite").parquet(out)

    run_available(per_vehicle_counts(trips, "week_start").writeStream.outputMode("complete").foreachBatch(publish),
         f"{work}/_checkpoint")
    return spark.read.parquet(out)


def streaming_score_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score rows flattened to events as they arrive, appended exactly once."""
    work = work_dir or new_work_dir(spark, "score-events")
    scores = table_stream(spark, data_dir, SCORES)
    behaviors = F.transform(F.filter(F.coalesce("behaviors", F.array()),
                                     lambda b: b["behaviorType"].isNotNull()),
                            lambda b: F.struct(b["behaviorType"].alias("evento"),
                                               b["count"].cast("bigint").alias("count")))
    speeding = F.transform(F.filter(F.coalesce("speeding", F.array()),
                                    lambda s: s["speedingType"] == F.lit(MAX_SPEED)),
                           lambda s: F.struct(F.lit(MAX_SPEED).alias("evento"),
                                              F.lit(None).cast("bigint").alias("count")))
    events = scores.select("tagId", "startTime", F.inline(F.concat(behaviors, speeding)))
    out = f"{work}/events"
    run_available(events.writeStream.format("parquet").outputMode("append").option("path", out),
         f"{work}/_checkpoint")
    return spark.read.parquet(out)


def streaming_late_trip_alerts(spark: SparkSession, data_dir: str, grace_hours: int = 24,
                               tz: str = LOCAL_TZ, work_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Weeks that received trips after their report was due, kept current as trips arrive.

    Each micro-batch also appends the weeks that got their first late trip
    to an alert log, addressed by batch id.  Weeks count as known if an earlier
    batch alerted them, so a replay neither repeats an alert nor loses one.
    """
    work = work_dir or new_work_dir(spark, "late-alerts")
    trips = with_trip_times(table_stream(spark, data_dir, TRIPS, files_per_batch), tz).where(
        F.col("start_ms").isNotNull())
    week_end = T.day_last_second(F.date_add("week_start", 6), tz)
    late = trips.where(F.col("landedAt") > F.timestamp_add("HOUR", F.lit(grace_hours), week_end))
    agg = late.groupBy("week_start").agg(F.count(F.lit(1)).alias("late_trips"),
                                         F.min("landedAt").alias("first_late_landed_at"))
    state, alerts = f"{work}/late_weeks", f"{work}/alerts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch
        if batch_id:
            new = batch.join(_earlier(batch, alerts, batch_id).select("week_start"), "week_start", "left_anti")
        new.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(state)

    run_available(agg.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/_checkpoint")
    return spark.read.parquet(state)
