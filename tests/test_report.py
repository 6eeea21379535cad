"""The weekly report and its loads on a small fleet whose report was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from convoy.plans import loads, org_graph, report, snapshots
from convoy.sources.report_table import MissingColumnError, ReportTable
from convoy.sources.versioned_table import VersionedTable

AS_OF = "2024-01-17T12:00:00Z"
GROUPS = ["G-A", "G-B", "G-C", "G-D"]
START, END = "2024-01-08T06:00:00.000Z", "2024-01-15T05:59:59.000Z"
START_MS = 1704693600000
CUTOFF = dt.datetime(2024, 1, 14, 23, 59, 59)

# A made-up fleet: four groups and one root that is not on the allow-list.
PARENTS = {"11": "1", "21": "2", "31": "3", "91": "9"}
TAGS = [("1", "G-A"), ("2", "G-B"), ("3", "G-C"), ("4", "G-D"), ("9", "G-X"),
        ("11", "A-north"), ("21", "B-south"), ("31", "C-east"), ("91", "X-west")]
SCORES = [
    ("1", 90.0, 5400000, 123456, [("braking", 2), ("braking", 1), ("harshTurn", 4)], [("maxSpeed", 1800000), ("light", 60000)]),
    ("2", 75.0, 1000000, 999, [("braking", 5)], []),
    ("3", 100.0, 3600000, 50000, [], [("light", 1000)]),
    ("9", 60.0, 7200000, 80000, [("crash", 1)], None),
]
VEHICLES = {"101": ["11", "21"], "102": ["11"], "103": ["21"], "104": ["31"], "105": ["1", "11"],
            "106": None, "107": ["91"], "108": []}
DRIVERS = {"101": ["7", "0", "7"], "102": [None], "104": ["0", "0"], "105": ["7"], "106": ["7"], "107": ["7"], "108": ["7"]}

NO_EVENTS = {"braking": None, "crash": None, "harshTurn": None, "maxSpeed": None}
NO_SCORE = {"parentTagScore": None, "DriveDistanceHours": None, "DriveDistanceKilometers": None, **NO_EVENTS}
NO_TRIPS = {"viajesAsignados": None, "totalViajes": None, "proporcionAsignados": None}
EXPECTED = {
    "1": {"parentTagName": "G-A", "parentTagScore": 90.0, "DriveDistanceHours": 1.5, "DriveDistanceKilometers": 123.456,
          "braking": 3, "crash": None, "harshTurn": 4, "maxSpeed": 0,
          "viajesAsignados": 3, "totalViajes": 4, "proporcionAsignados": 0.75},
    "2": {"parentTagName": "G-B", "parentTagScore": 75.0, "DriveDistanceHours": 0.278, "DriveDistanceKilometers": 0.999,
          **NO_EVENTS, "braking": 5, **NO_TRIPS},
    "3": {"parentTagName": "G-C", **NO_SCORE, "viajesAsignados": 0, "totalViajes": 2, "proporcionAsignados": 0.0},
    "4": {"parentTagName": "G-D", **NO_SCORE, **NO_TRIPS},
}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("fleet")
    names = dict(TAGS)
    trips = [(v, str(START_MS + i), str(START_MS + i + 60000), d) for v, ds in DRIVERS.items() for i, d in enumerate(ds)]
    tables = {
        "org_tags": ([(i, n, PARENTS.get(i), None) for i, n in TAGS],
                     "id string, name string, parentTagId string, description string"),
        "fleet_vehicles": ([(v, f"V{v}", None, None if ts is None else [(t, names[t], PARENTS.get(t)) for t in ts], None)
                            for v, ts in VEHICLES.items()],
                           "id string, name string, vin string, tags array<struct<id string, name string, parentTagId string>>, "
                           "updatedAtTime timestamp"),
        "vehicle_trips": (trips, "vehicleId string, startMs string, endMs string, driverId string"),
        "safety_scores": ([(t, START, END, *rest) for t, *rest in SCORES],
                          "tagId string, startTime string, endTime string, tagScore double, driveTimeMilliseconds long, "
                          "driveDistanceMeters long, behaviors array<struct<behaviorType string, count long>>, "
                          "speeding array<struct<speedingType string, durationMilliseconds long>>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def by_group(df) -> dict:
    rows = [r.asDict() for r in df.collect()]
    assert len({r["parentTagId"] for r in rows}) == len(rows)
    return {r.pop("parentTagId"): r for r in rows}


def test_report_worked_out_by_hand(spark, fleet):
    want = {k: {**v, "fecha_corte": CUTOFF} for k, v in EXPECTED.items()}
    assert by_group(report.weekly_report(spark, fleet, AS_OF, GROUPS)) == want


def test_a_week_is_loaded_once(spark, fleet, tmp_path):
    target = ReportTable(spark, str(tmp_path / "report"))
    first = by_group(loads.weekly_load_once(spark, fleet, target, AS_OF, GROUPS))
    assert first.keys() == EXPECTED.keys()
    assert by_group(loads.weekly_load_once(spark, fleet, target, AS_OF, GROUPS)) == first
    assert [p.name for p in (tmp_path / "report").iterdir()] == ["v00000001"]


def test_new_event_type_is_named_and_nothing_written(spark, fleet, tmp_path):
    target = ReportTable(spark, str(tmp_path / "report"))
    old = report.weekly_report(spark, fleet, AS_OF, GROUPS).drop("crash").selectExpr(
        "* EXCEPT (fecha_corte)", "fecha_corte - INTERVAL 7 DAYS AS fecha_corte")
    target.replace(old)
    with pytest.raises(MissingColumnError, match="crash"):
        loads.weekly_load_once(spark, fleet, target, AS_OF, GROUPS)
    assert target.read().count() == len(EXPECTED) and "crash" not in target.read().columns


def test_repair_keeps_other_rows(spark, tmp_path):
    target = ReportTable(spark, str(tmp_path / "report"))
    target.replace(spark.sql("""SELECT id AS parentTagId, CAST(t AS TIMESTAMP_NTZ) AS fecha_corte FROM VALUES
        ('both, local', '2024-01-14 23:59:59'), ('both, fixed', '2024-01-14 22:59:59'), ('fixed', '2024-01-21 22:59:59'),
        ('fixed', '2024-01-21 22:59:59'), ('noon', '2024-01-14 12:00:00'), ('none', NULL) AS v(id, t)"""))
    want = [("both, local", "2024-01-14 23:59:59"), ("fixed", "2024-01-21 23:59:59"), ("fixed", "2024-01-21 23:59:59"),
            ("none", "None"), ("noon", "2024-01-14 12:00:00")]
    for _ in range(2):
        assert sorted((r[0], str(r[1])) for r in loads.history_cutoff_repair(spark, target).collect()) == want


def test_stopped_write_leaves_the_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    earlier = table.replace(spark.range(3))
    (tmp_path / "t/v00000002").mkdir()
    (tmp_path / "t/v00000002/part-0.parquet").write_bytes(b"half a file")  # as a stopped write leaves it
    assert table.read().count() == 3
    assert table.replace(table.read().union(spark.range(2))).count() == 5
    assert earlier.count() == 3
    (tmp_path / "t/other").mkdir()
    with pytest.raises(ValueError, match="something other"):
        table.read()


def test_vehicle_snapshot_merges_and_reruns(spark, fleet, tmp_path):
    # Made-up landed pages: vehicle 101 renamed twice, the later page wins; 109 is new.
    pages = [(1, "vehicles", 200, dt.datetime(2024, 1, 20), '{"data": [{"id": 101, "name": "old"}]}'),
             (2, "vehicles", 200, dt.datetime(2024, 1, 21), '{"data": [{"id": "101", "name": "new", "tags": []}, {"id": 109}]}')]
    for name in ("org_tags", "fleet_vehicles"):
        spark.read.parquet(f"{fleet}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame(pages, "page_id long, resource string, status int, fetched_at timestamp, body string").write.parquet(
        str(tmp_path / "api_pages.parquet"))
    target = VersionedTable(spark, str(tmp_path / "vehicles"))
    for _ in range(2):
        got = {r.id: (r.name, r.tags) for r in snapshots.vehicle_snapshot_upsert(spark, str(tmp_path), target).collect()}
        assert got.keys() == {*VEHICLES, "109"}
        assert got["101"] == ("new", []) and got["109"] == (None, None) and got["106"] == ("V106", None)
        assert got["103"][1][0].parentTagId == "2"


def test_tag_integrity_reasons(spark, tmp_path):
    # Made-up tags, one for each problem.
    rows = [("1", "G-A", None), ("2", "g-a ", None), ("3", "lost", "77"), ("4", "ring", "5"), ("5", "ring", "4"), ("6", "fine", "1")]
    spark.createDataFrame(rows, "id string, name string, parentTagId string").write.parquet(str(tmp_path / "org_tags.parquet"))
    got = sorted((r.tagId, r.reason) for r in org_graph.tag_integrity(spark, str(tmp_path), groups=GROUPS).collect())
    assert got == [("2", "near_group_name"), ("2", "outer_space"), ("3", "missing_parent"),
                   ("4", "cycle"), ("4", "shared_name"), ("5", "cycle"), ("5", "shared_name")]
