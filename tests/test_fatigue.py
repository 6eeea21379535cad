"""Fatigue alerts against a replay of every landing, for any split of the arrivals."""

import random

import pandas as pd
from pyspark.sql import functions as F

from convoy.plans.trip_timelines import driver_shifts
from convoy.streaming.fatigue import ShiftAlerts, first_alert, streaming_fatigue_alerts


def replayed(trips, gap, limit):
    """The first landing after which some shift is above the limit, by forming all shifts anew each time."""
    for at in sorted({t[0] for t in trips}):
        until, busy = None, 0
        for _, start, end in sorted((t for t in trips if t[0] <= at), key=lambda t: t[1:]):
            if until is None or start > until + gap:
                until, busy = end, 0
            until, busy = max(until, end), busy + end - start
            if busy > limit:
                return at
    return None


def test_first_alert_equals_replay():
    rng = random.Random(5)
    for _ in range(300):
        trips = [(rng.randint(0, 9), s, s + rng.randint(0, 6)) for s in (rng.randint(0, 40) for _ in range(rng.randint(0, 9)))]
        assert first_alert(trips, 2, 9) == replayed(trips, 2, 9)


class Kept:
    """One driver's state in memory, counting the calls that a state store would get."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def exists(self):
        return bool(self.values)

    def getValue(self, key):
        self.calls += 1
        return self.values[key]

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value

    def get(self):
        return self.getValue(None)

    def update(self, value):
        self.updateValue(None, value)


HOUR = 3_600_000


def _alerts(batches):
    """What is left of the changes after all batches of (vehicle, start, end, landed), and the calls to the state."""
    job = ShiftAlerts(4 * HOUR, 8 * HOUR)
    job.shifts, job.trips = Kept(), Kept()
    now = {}
    for batch in batches:
        for changes in job.handleInputRows(("d",), iter([pd.DataFrame(batch, columns=["vehicleId", "start", "end", "landed"])]), None):
            now.update({start: (end, busy, at) for _, start, end, busy, at in changes.itertuples(index=False)})
    return {start: shift for start, shift in now.items() if shift[0] is not None}, job.shifts.calls + job.trips.calls


def test_calls_to_the_state_do_not_grow_with_shifts():
    day = 24 * HOUR
    trips = [("v", d * day, d * day + 9 * HOUR, d) for d in range(56)]
    found, calls = _alerts([trips])
    assert len(found) == 56 and calls <= 6


def test_state_over_any_batches():
    rng = random.Random(7)
    for _ in range(40):
        starts = [rng.randint(0, 1500) * HOUR for _ in range(150)]
        trips = [(rng.choice("ab"), s, s + rng.randint(0, 6) * HOUR, rng.randint(0, 99)) for s in starts]
        trips += [(v, s, e, rng.randint(0, 99)) for v, s, e, _ in rng.sample(trips, 30)]
        landed = {}
        for v, s, e, at in trips:
            landed[v, s, e] = min(at, landed.get((v, s, e), at))
        shifts = []
        for (_, s, e), at in sorted(landed.items(), key=lambda t: t[0][1:]):
            if not shifts or s > max(t[2] for t in shifts[-1]) + 4 * HOUR:
                shifts.append([])
            shifts[-1].append((at, s, e))
        busy = {shift[0][1]: (max(t[2] for t in shift), sum(e - s for _, s, e in shift), replayed(shift, 4 * HOUR, 8 * HOUR)) for shift in shifts}
        expected = {start: shift for start, shift in busy.items() if shift[1] > 8 * HOUR}
        rng.shuffle(trips)
        size = rng.choice([1, 7, 60, 200])
        assert _alerts([trips[i:i + size] for i in range(0, len(trips), size)])[0] == expected and expected


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_any_batches_and_restarts(spark, odd_dir, tmp_path):
    table = spark.read.parquet(f"{odd_dir}/vehicle_trips.parquet")
    whole = streaming_fatigue_alerts(spark, odd_dir)
    rows = _rows(whole)
    shifts = driver_shifts(spark, odd_dir).where("drive_hours > 8").select("driverId", "shift_start", "shift_end", "drive_hours")
    assert _rows(whole.drop("alerted_at")) == _rows(shifts) and rows
    trips = table.select("driverId", F.expr("timestamp_millis(try_cast(split(startMs, '[.]')[0] AS long))").alias("s"), "landedAt")
    own = whole.join(trips, "driverId").where("landedAt = alerted_at AND s BETWEEN shift_start AND shift_end")
    assert own.select("driverId", "shift_start").distinct().count() == len(rows)

    late, early = table.where("crc32(startMs) % 3 = 0"), table.where("startMs IS NULL OR crc32(startMs) % 3 > 0")
    folder = str(tmp_path / "vehicle_trips.parquet")
    early.repartition(2).write.parquet(folder)
    first = streaming_fatigue_alerts(spark, str(tmp_path), work_dir=str(tmp_path / "work"), files_per_batch=1)
    assert _rows(first) != rows
    late.coalesce(1).write.mode("append").parquet(folder)
    assert _rows(streaming_fatigue_alerts(spark, str(tmp_path), work_dir=str(tmp_path / "work"), files_per_batch=1)) == rows
