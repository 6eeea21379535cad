"""The report table: where each period's report rows are loaded once.

It holds one row per group and period, so every load, restatement or repair
publishes a complete new version (see ``versioned_table``).  A new behaviour
type adds a column, which is NULL in earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from convoy.operators.scores import order_event_types
from convoy.sources.versioned_table import VersionedTable

HEAD = ["parentTagId", "parentTagName", "parentTagScore", "DriveDistanceHours",
        "DriveDistanceKilometers"]
TAIL = ["viajesAsignados", "totalViajes", "proporcionAsignados", "fecha_corte"]


def canonical_order(columns: list[str]) -> list[str]:
    """Report column order: head, event types in report order, trip columns, cutoff."""
    events = [c for c in columns if c not in HEAD and c not in TAIL]
    return ([c for c in HEAD if c in columns] + order_event_types(events)
            + [c for c in TAIL if c in columns])


class MissingColumnError(ValueError):
    """A report column that the target table does not have."""


class ReportTable(VersionedTable):
    """A report table at ``path``."""

    def replace(self, rows: DataFrame) -> DataFrame:
        return super().replace(rows.select(*canonical_order(rows.columns)).repartition("fecha_corte"))

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows to those stored, or create the table with them."""
        return self.replace(self.read().unionByName(rows, allowMissingColumns=True) if self.exists() else rows)
