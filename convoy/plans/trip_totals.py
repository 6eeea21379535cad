"""Trip totals per vehicle and day, kept up to date as trips land.

Each refresh reads only the trips landed since the one before, condenses them
to one row per vehicle and trip start, and stores these partitioned by day.
Totals are then worked out anew for just the days that were touched, from the
stored rows alone: a trip that lands again with other values replaces its old
ones.  A refresh counts once its number enters the list of complete refreshes,
so one that stopped half way leaves no trace in the results.

Landing times are all that tells new rows from old ones.  As more rows may
carry the very last landing time, rows of that instant are stored apart and
read again by the next refresh, which then drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.trips import assigned_flag, drive_ms, epoch_ms
from convoy.session import new_work_dir
from convoy.settings import LOCAL_TZ
from convoy.sources.tables import FleetTables
from convoy.sources.versioned_table import VersionedTable

COLUMNS = ["vehicleId", "day", "landed_rows", "assigned_rows", "trips", "assigned_trips", "km", "hours", "last_landed_at"]
_REFRESHES = "no int, refresh string, until_us long, open_rows long, days array<date>"


def _latest() -> Column:
    """Of a trip's landings, the least of these is the latest; among equal times, the one with the least values, nulls last."""
    return F.struct((-F.unix_micros("landedAt")).alias("age"), *[
        x for c in ("endMs", "driverId", "distanceMeters") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])


def _condensed(starts: DataFrame, *keys: str) -> DataFrame:
    """One row for each vehicle and start, whatever number of rows landed for it."""
    return starts.groupBy("vehicleId", "start_ms", "day", *keys).agg(
        F.sum("landed_rows").alias("landed_rows"), F.sum("assigned_rows").alias("assigned_rows"), F.min("latest").alias("latest"))


_TAIL = {"tail_rows": "landed_rows", "tail_assigned": "assigned_rows"}


class TripTotals:
    """Totals stored under ``path``.  One job at a time may refresh them; readers see the last complete refresh."""

    def __init__(self, spark: SparkSession, path: str, tz: str = LOCAL_TZ):
        self.spark, self.path, self.tz = spark, path.rstrip("/"), tz
        self._complete = VersionedTable(spark, f"{self.path}/refreshes")

    def _refreshes(self) -> list:
        return self._complete.read().orderBy("no").collect() if self._complete.exists() else []

    def _parts(self, kind: str, refreshes: list[str]) -> DataFrame:
        folder = f"{self.path}/{kind}"
        return self.spark.read.option("basePath", folder).parquet(*[f"{folder}/refresh={r}" for r in refreshes])

    def refresh(self, trips: DataFrame) -> bool:
        """Take in the trips that landed since the last refresh; False if there are none.

        ``trips`` is the table of landed trips, which may have lost rows older than the last refresh but no later ones.
        """
        done = self._refreshes()
        last = done[-1] if done else None
        new = trips.where(F.col("landedAt") >= F.timestamp_micros(F.lit(last.until_us))) if last else trips
        until = new.agg(F.max("landedAt").alias("at")).select(F.unix_micros("at")).first()[0]
        if until is None:
            return False
        is_open = F.unix_micros("landedAt") == until
        open_rows = new.where(is_open).count()
        if last and (until, open_rows) == (last.until_us, last.open_rows):
            return False

        name = uuid.uuid4().hex
        parsed = new.withColumn("start_ms", epoch_ms(F.col("startMs"))).where("start_ms IS NOT NULL").select(
            "vehicleId", "start_ms", T.local_date_from_millis(F.col("start_ms"), self.tz).alias("day"), is_open.cast("int").alias("is_open"),
            F.lit(1).cast("long").alias("landed_rows"), assigned_flag(F.col("driverId")).cast("long").alias("assigned_rows"), _latest().alias("latest"))
        _condensed(parsed, "is_open").repartition("day").write.partitionBy("is_open", "day").parquet(f"{self.path}/starts/refresh=r{name}")
        mine = self._parts("starts", [f"r{name}"]) if not parsed.isEmpty() else None
        days = sorted(r.day for r in mine.select("day").distinct().collect()) if mine else []
        if days:
            # Rows of the last instant are read anew each time, so only this refresh's count.
            starts = mine.unionByName(self._parts("starts", [r.refresh for r in done if r.days]).where("is_open = 0")) if any(r.days for r in done) else mine
            self._totals(starts.where(F.col("day").isin(days))).repartition("day").write.partitionBy("day").parquet(f"{self.path}/totals/refresh=r{name}")
        rows = [tuple(r) for r in done] + [(len(done), f"r{name}", until, open_rows, days)]
        self._complete.replace(self.spark.createDataFrame(rows, _REFRESHES).coalesce(1))
        return True

    def _totals(self, starts: DataFrame) -> DataFrame:
        latest, tail = F.col("latest"), T.after_last_second(F.col("start_ms"), self.tz)
        return _condensed(starts).groupBy("vehicleId", "day").agg(
            *[F.coalesce(F.sum(F.when(tail, F.col(of))), F.lit(0).cast("long")).alias(c) for c, of in _TAIL.items()],
            F.sum("landed_rows").alias("landed_rows"), F.sum("assigned_rows").alias("assigned_rows"), F.count(F.lit(1)).alias("trips"),
            F.sum(assigned_flag(latest["driverId"])).cast("long").alias("assigned_trips"),
            (F.coalesce(F.sum(latest["distanceMeters"]), F.lit(0)) / 1000).alias("km"),
            (F.coalesce(F.sum(drive_ms(F.col("start_ms"), epoch_ms(latest["endMs"]))), F.lit(0)) / 3_600_000).alias("hours"),
            F.timestamp_micros(-F.min(latest["age"])).alias("last_landed_at"))

    def _stored(self) -> DataFrame:
        newest = {day: r.refresh for r in self._refreshes() for day in r.days}
        if not newest:
            return self.spark.createDataFrame([], "vehicleId string, day date, tail_rows long, tail_assigned long, landed_rows long, assigned_rows long, "
                                                  "trips long, assigned_trips long, km double, hours double, last_landed_at timestamp")
        chosen = self.spark.createDataFrame(list(newest.items()), "day date, refresh string")
        return self._parts("totals", sorted(set(newest.values()))).join(chosen, ["day", "refresh"], "left_semi")

    def read(self) -> DataFrame:
        """One row for each vehicle and local day with trips."""
        return self._stored().select(*COLUMNS)

    def day_counts(self) -> DataFrame:
        """Landed rows (``trips``) and those with a driver (``assigned``) per vehicle and ``local_date``, as ``build_period_reports`` takes them.

        ``tail`` marks starts after a day's last second.
        """
        within = F.struct(F.lit(False).alias("tail"), (F.col("landed_rows") - F.col("tail_rows")).alias("trips"),
                          (F.col("assigned_rows") - F.col("tail_assigned")).alias("assigned"))
        after = F.struct(F.lit(True).alias("tail"), F.col("tail_rows").alias("trips"), F.col("tail_assigned").alias("assigned"))
        return self._stored().select("vehicleId", F.col("day").alias("local_date"), F.inline(F.array(within, after))).where("trips > 0")

    def last_landings(self) -> DataFrame:
        """Per local week (``monday``), when its last trip landed."""
        return self._stored().groupBy(T.week_monday(F.col("day")).alias("monday")).agg(F.max("last_landed_at").alias("last_landed"))


def daily_totals_refresh(spark: SparkSession, data_dir: str, path: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """The stored totals under ``path`` (by default a fresh shared folder) after taking in all trips that landed since the last run."""
    totals = TripTotals(spark, path or new_work_dir(spark, "trip-totals"), tz)
    totals.refresh(FleetTables(spark, data_dir).trips())
    return totals.read()
