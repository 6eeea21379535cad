"""Reading the landed fleet tables.

Each table is one Parquet dataset named after it under a data folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORG_TAGS = "org_tags"
VEHICLES = "fleet_vehicles"
TRIPS = "vehicle_trips"
SCORES = "safety_scores"
PAGES = "api_pages"
REPLIES = "api_replies"
RUNS = "run_requests"
REPORT = "report_history"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class FleetTables:
    """The fleet tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def tags(self) -> DataFrame:
        return self._read(ORG_TAGS)

    def vehicles(self) -> DataFrame:
        return self._read(VEHICLES)

    def trips(self) -> DataFrame:
        return self._read(TRIPS)

    def scores(self) -> DataFrame:
        return self._read(SCORES)

    def pages(self) -> DataFrame:
        return self._read(PAGES)

    def replies(self) -> DataFrame:
        return self._read(REPLIES)

    def runs(self) -> DataFrame:
        return self._read(RUNS)

    def report_history(self) -> DataFrame:
        return self._read(REPORT)
