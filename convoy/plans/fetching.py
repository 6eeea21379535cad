"""Fetch jobs: API answers landed as raw pages, which the page scanners then read."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.plans import parts
from convoy.session import new_work_dir
from convoy.settings import DEFAULT_GROUPS
from convoy.sources import client as cl
from convoy.sources import replies as rp
from convoy.sources.tables import FleetTables


def _written(pages: DataFrame, path: str | None, purpose: str) -> DataFrame:
    path = path or new_work_dir(pages.sparkSession, purpose)
    pages.write.parquet(path)
    return pages.sparkSession.read.schema(pages.schema).parquet(path)


def fetch_paginated_pages(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          max_tries: int = rp.MAX_TRIES) -> DataFrame:
    """Every page of the tags, vehicles and scores chains, each landed once.

    Pages go to the new folder ``out_path``, by default a fresh shared one.
    """
    replies = FleetTables(spark, data_dir).replies().where(F.col("resource") != "trips")
    return _written(rp.fetch_chains(replies, max_tries), out_path, "fetched-pages")


def fetch_trips_per_vehicle(spark: SparkSession, data_dir: str, groups: Sequence[str] = DEFAULT_GROUPS,
                            out_path: str | None = None, max_tries: int = rp.MAX_TRIES) -> DataFrame:
    """Each attributed vehicle's trips page, or error row, for every period with trips on record.

    Pages go to the new folder ``out_path``, by default a fresh shared one.
    """
    replies = FleetTables(spark, data_dir).replies()
    periods = replies.where((F.col("resource") == "trips") & F.col("period_start").isNotNull() & F.col("period_end").isNotNull())
    vehicles = parts.vehicle_group_attribution(spark, data_dir, groups)
    return _written(rp.fetch_trips(replies, vehicles, periods, max_tries), out_path, "fetched-trips")


def _no_pause(seconds: float) -> None:
    """Recorded answers need no rest."""


def paced_api_fetch(spark: SparkSession, data_dir: str, chains: DataFrame | None = None, client: cl.Client = rp.recorded_answer,
                    pace: cl.Pace = dataclasses.replace(cl.Pace(), sleep=_no_pause), pages_path: str | None = None) -> DataFrame:
    """Fetch everything from the API, land each request's answer or error as a raw page, and return the log of all tries.

    By default the recorded answers stand for the API and pauses are only
    logged.  Give ``chains``, a ``client`` that sends requests, and
    ``Pace()`` to fetch from a live one.  Pages go to the new folder
    ``pages_path``, by default a fresh shared one.
    """
    chains = rp.recorded_chains(FleetTables(spark, data_dir).replies()) if chains is None else chains
    sent = cl.fetch(chains, client, pace)
    _written(cl.raw_pages(sent), pages_path, "fetched-pages")
    return cl.request_log(sent)
