"""convoy: fleet-safety and trip reporting on Apache Spark.

The package turns the raw feeds of a fleet-telematics account (organisation
tags, vehicles, trips, weekly safety scores and the raw API pages they arrive
in) into one weekly report row per organisational group, and loads each
reporting period once into a report table.  Every job is a Spark DataFrame
plan; nothing is gathered on the driver.

Layout:

* ``convoy.functions``  column expressions (periods, trip parsing, units)
* ``convoy.sources``    table readers, raw page scanners and the
                        report-table sink
* ``convoy.operators``  DataFrame -> DataFrame building blocks
* ``convoy.plans``      the jobs: reports, loads, analytics, data quality
* ``convoy.streaming``  Structured Streaming versions of the landing jobs
"""

from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ, NO_GROUP_LABEL

__all__ = ["DEFAULT_GROUPS", "LOCAL_TZ", "NO_GROUP_LABEL"]
