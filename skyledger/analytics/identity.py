"""Identity resolution for client accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import unique_value
from skyledger.operators.frames import pin
from skyledger.operators.graphs import components_by_shared_value
from skyledger.operators.joins import lookup


def resolve_identities(client_log: DataFrame) -> DataFrame:
    """Group client ids into connected components linked by any current or past email.

    Each id gets its component's lowest id as ``group_id``, plus the ``group_size``. Empty emails do not link clients.
    """
    client_emails = pin(
        client_log.select(
            F.col("id").alias("node"), unique_value("email").alias("value")
        ).distinct()
    )
    components = pin(components_by_shared_value(client_emails.where("value <> ''")))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup(components, groups, ["component"], "inner", ["node"])
    all_clients = (
        client_emails.select("node").distinct().join(assignments, "node", "left")
    )
    return all_clients.selectExpr(
        "node AS id",
        "coalesce(group_id, node) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
