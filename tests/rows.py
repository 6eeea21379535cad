"""Order-free comparison of result sets from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

FLEET_TABLES = ("org_tags", "fleet_vehicles", "vehicle_trips", "safety_scores", "api_pages",
                "run_requests", "report_history")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FLEET_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n duck  {dcols}"
    if columns is not None:
        assert scols == columns
    if srows != drows:
        only_s = list((srows - drows).elements())[:5]
        only_d = list((drows - srows).elements())[:5]
        raise AssertionError(f"{sum(srows.values())} vs {sum(drows.values())} rows;\n"
                             f" only spark: {only_s}\n only duck: {only_d}")


def made_up_trips(spark, n: int):
    """Trips of one vehicle, made up for tests: one every 25 minutes, each landed an hour after its start."""
    return spark.range(n).selectExpr("1659330000000 + id * 1500000 AS s").selectExpr(
        "'v' AS vehicleId", "string(s) AS startMs", "string(s + 600000) AS endMs", "'0' AS driverId", "1L AS distanceMeters",
        "'a' AS startAddress", "'b' AS endAddress", "timestamp_millis(s + 3600000) AS landedAt")


def shuffled_rows(df) -> int:
    """Runs ``df`` and adds up the rows that its shuffles wrote."""
    df.collect()

    def written(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return written(node.plan())
        own, parts = node.metrics().get("shuffleRecordsWritten"), node.children()
        return (own.get().value() if own.isDefined() else 0) + sum(written(parts.apply(i)) for i in range(parts.size()))

    return written(df._jdf.queryExecution().executedPlan())
