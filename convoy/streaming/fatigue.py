"""Alerts for drivers too long at the wheel, raised while trips still arrive.

The state store keeps every driver's shifts and trips.  A late trip can
lengthen a shift or join two, so each batch reads just the trips near its own.
When a shift passed the limit follows from its trips' landing times alone;
batch sizes and the order of files therefore change nothing.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from convoy.functions.trips import epoch_ms, is_real_driver
from convoy.session import new_work_dir
from convoy.sources.tables import TRIPS
from convoy.streaming.jobs import run_available, table_stream

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGES = "driverId string, shift_start long, shift_end long, drive_ms long, alerted_us long"
_PERIOD_MS = 28 * 86_400_000


def first_alert(trips: Iterable[tuple[int, int, int]], break_ms: int, limit_ms: int) -> int | None:
    """When trips of ``(landed, start, end)`` first formed a shift above the limit; None if they never did."""
    shifts: list[tuple[int, int, int]] = []  # start, end, time at the wheel; more than a break apart
    for landed, start, end in sorted(trips):
        first = last = bisect_left(shifts, start - break_ms, key=lambda s: s[1])
        busy = end - start
        while last < len(shifts) and shifts[last][0] <= end + break_ms:
            start, end, busy = min(start, shifts[last][0]), max(end, shifts[last][1]), busy + shifts[last][2]
            last += 1
        shifts[first:last] = [(start, end, busy)]
        if busy > limit_ms:
            return landed
    return None


def _packed(*columns: Iterable[int]) -> tuple[bytes, ...]:
    """Each column of numbers as one binary value: the state store's client looks at every item of an array."""
    return tuple(array("q", column).tobytes() for column in columns)


def _unpacked(*columns: bytes) -> list[array]:
    return [array("q", bytes(column)) for column in columns]


class ShiftAlerts(StatefulProcessor):
    """Emits every shift above the limit that a batch made or changed.

    A row without ``shift_end`` takes back a shift that has since become part of
    one with another start.

    A call to the state store costs as much as handling dozens of trips, so the
    trips that start in one period are kept together.  A batch reads the periods
    of its own trips, and others only for shifts above the limit.
    """

    def __init__(self, break_ms: int, limit_ms: int):
        self.break_ms, self.limit_ms = break_ms, limit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.shifts = handle.getValueState("shifts", "start binary, end binary, busy binary, periods binary")
        self.trips = handle.getMapState("trips", "period bigint", "vehicle array<string>, start binary, end binary, landed binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        *known, periods = _unpacked(*self.shifts.get()) if self.shifts.exists() else ([], [], [], [])
        stored = set(periods)
        read: dict[int, dict[tuple, int]] = {}  # by period: each trip's first landing

        def trips_of(period: int) -> dict[tuple, int]:
            if period not in read:
                vehicles, *times = self.trips.getValue((period,)) if period in stored else ([], b"", b"", b"")
                read[period] = {(vehicle, start, end): landed for vehicle, start, end, landed in zip(vehicles, *_unpacked(*times))}
            return read[period]

        new: list[tuple[int, int, int]] = []  # start, end, time at the wheel: none if only an earlier landing is new
        for frame in rows:
            for vehicle, start, end, landed in zip(frame["vehicleId"], *(frame[c].tolist() for c in ("start", "end", "landed"))):
                trips, trip = trips_of(start // _PERIOD_MS), (vehicle, start, end)
                before = trips.get(trip)
                if before is None or landed < before:
                    trips[trip] = landed
                    new.append((start, end, end - start if before is None else 0))
        if not new:
            return
        changed = list(read)
        stored.update(changed)
        for period in changed:
            vehicles, *times = zip(*read[period])
            self.trips.updateValue((period,), (list(vehicles), *_packed(*times, read[period].values())))

        # Known shifts and new trips in order of their start; what lies within a break of each other becomes one shift.
        pieces = sorted([(*shift, True) for shift in zip(*known)] + [(*trip, False) for trip in new])
        shifts: list[list[int]] = []  # start, end, time at the wheel
        touched, above = set(), []  # starts of shifts with new trips; known shifts above the limit with the start they have now
        for start, end, busy, is_known in pieces:
            if not shifts or start > shifts[-1][1] + self.break_ms:
                shifts.append([start, end, 0])
            shift = shifts[-1]
            shift[1], shift[2] = max(shift[1], end), shift[2] + busy
            if not is_known:
                touched.add(shift[0])
            elif busy > self.limit_ms:
                above.append((start, shift[0]))
        self.shifts.update(_packed(*zip(*shifts), stored))

        changes = [(key[0], before, None, None, None) for before, start in above if before != start]
        for start, end, busy in shifts:
            if busy > self.limit_ms and start in touched:
                within = [p for p in stored if start // _PERIOD_MS <= p <= end // _PERIOD_MS]
                landings = [(landed, s, e) for p in within for (_, s, e), landed in trips_of(p).items() if start <= s <= end]
                changes.append((key[0], start, end, busy, first_alert(landings, self.break_ms, self.limit_ms)))
        if changes:
            yield pd.DataFrame(changes, columns=["driverId", "shift_start", "shift_end", "drive_ms", "alerted_us"], dtype=object)


def streaming_fatigue_alerts(spark: SparkSession, data_dir: str, break_hours: float = 4, limit_hours: float = 8,
                             work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Shifts with more than ``limit_hours`` at the wheel, and when the trips landed until then first showed it.

    Each batch writes its alerts and changes to a folder named by its id, so a
    replayed batch replaces its own.  The result is the latest state of every
    alerted shift.
    """
    work = work_dir or new_work_dir(spark, "fatigue-alerts")
    trips = table_stream(spark, data_dir, TRIPS, files_per_batch).where(is_real_driver(F.col("driverId"))).select(
        "driverId", "vehicleId", epoch_ms(F.col("startMs")).alias("start"), epoch_ms(F.col("endMs")).alias("end"),
        F.unix_micros("landedAt").alias("landed")).where("end >= start")
    changes = trips.groupBy("driverId").transformWithStateInPandas(
        ShiftAlerts(int(break_hours * 3_600_000), int(limit_hours * 3_600_000)), _CHANGES, "Update", "None")
    out = f"{work}/changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    store = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)  # state of several variables needs this store
    try:
        run_available(changes.writeStream.outputMode("update").foreachBatch(publish), f"{work}/_checkpoint")
    finally:
        spark.conf.set(_STORE, store)
    latest = spark.read.schema(f"{_CHANGES}, batch_id long").parquet(out).groupBy("driverId", "shift_start").agg(
        F.max_by(F.struct("shift_end", "drive_ms", "alerted_us"), "batch_id").alias("now")).where("now.shift_end IS NOT NULL")
    return latest.select("driverId", F.timestamp_millis("shift_start").alias("shift_start"), F.timestamp_millis("now.shift_end").alias("shift_end"),
                         (F.col("now.drive_ms") / F.lit(3_600_000)).alias("drive_hours"), F.timestamp_micros("now.alerted_us").alias("alerted_at"))
