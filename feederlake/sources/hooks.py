"""Broker webhook calls turned into meter connect / disconnect events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLATFORM_PREFIX = "svc-"


def connection_events(hooks: DataFrame, platform_prefix: str = PLATFORM_PREFIX) -> DataFrame:
    """One event per connect or disconnect call of a device client.

    Other events, empty client ids and the platform's own clients (ids starting
    with ``platform_prefix``, case-sensitive) are dropped; repeated calls stay
    repeated, since the event log has no key.
    """
    event = F.when(F.col("event") == "client.connected", "connected") \
        .when(F.col("event") == "client.disconnected", "disconnected")

    def blank_to_null(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(None).cast("string")).otherwise(F.col(c))

    keep = (event.isNotNull() & F.col("clientid").isNotNull() & (F.col("clientid") != "")
            & ~F.col("clientid").startswith(platform_prefix))
    return hooks.where(keep).select(
        F.col("clientid").alias("meter_id"), F.col("received_ts").alias("event_ts"), event.alias("event"),
        F.struct(blank_to_null("reason").alias("reason"), blank_to_null("node").alias("node")).alias("detail"))


# Reference SQL over the raw webhook table registered as a view ``broker_hooks``.
CONNECTION_EVENTS_SQL = """
SELECT clientid AS meter_id, received_ts AS event_ts,
       CASE event WHEN 'client.connected' THEN 'connected' ELSE 'disconnected' END AS event,
       NULLIF(reason, '') AS reason, NULLIF(node, '') AS node
FROM broker_hooks
WHERE event IN ('client.connected', 'client.disconnected')
  AND clientid IS NOT NULL AND clientid <> '' AND NOT starts_with(clientid, 'svc-')
"""
