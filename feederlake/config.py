"""Thresholds and session settings.

The five operating thresholds can be overridden from a key/value settings
table; numeric text becomes a number, unknown keys are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Compliance and signal thresholds used by the reports."""

    dar_compliance_pct: float = 95.0
    compliance_met_pct: float = 95.0
    voltage_tolerance_pct: float = 10.0
    current_flow_threshold: float = 0.5
    voltage_present_threshold: float = 50.0

    @classmethod
    def from_settings(cls, settings: DataFrame) -> "Thresholds":
        """Overlay stored (key, value) rows on the defaults; other keys are not read."""
        base = cls()
        updates = {}
        known = settings.where(settings["key"].isin(*cls.__dataclass_fields__)).select("key", "value").distinct()
        for row in known.collect():
            try:
                updates[row["key"]] = float(str(row["value"]).strip())
            except ValueError:
                continue
        return replace(base, **updates)


DEFAULT = Thresholds()

SESSION_DEFAULTS = {
    # Every day boundary and bucket is UTC.
    "spark.sql.session.timeZone": "UTC",
    # Devices repeat keys; the last occurrence wins, as in a JavaScript parser.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark
