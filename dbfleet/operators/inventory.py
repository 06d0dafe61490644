"""Reports on the company's server inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def server_list(services: DataFrame, items: DataFrame, links: DataFrame, attributes: DataFrame,
                environment: str | None = None) -> DataFrame:
    """Name, address and environment of every server that is not deleted.

    An item has one row for each combination of its service entries, addresses and recorded
    environments; items without one of these are left out, and so are those whose deletion
    mark is unknown.  ``environment`` keeps one environment, whatever its case and padding.
    Items are known to services and links by ``item_no`` and to attributes by ``item_id``.
    """
    present = items.filter(~F.col("is_deleted")).select("item_no", "item_id")
    addresses = links.filter(F.col("link_type") == "IP").select("item_no", F.col("target_name").alias("ip"))
    recorded = attributes.select("item_id", F.col("value").alias("environment"))
    if environment is not None:
        recorded = recorded.filter(F.upper(F.trim("environment")) == environment.upper())
    return (services.select("item_no", "item_name").join(present, "item_no").join(addresses, "item_no")
            .join(recorded, "item_id").select("item_name", "ip", "environment"))


# Reference SQL (DuckDB dialect) for the servers of all environments.
SERVER_LIST_SQL = """
SELECT s.item_name, l.target_name AS ip, a.value AS environment
FROM inventory_services s
JOIN inventory_items i ON i.item_no = s.item_no AND NOT i.is_deleted
JOIN inventory_links l ON l.item_no = i.item_no AND l.link_type = 'IP'
JOIN inventory_attributes a ON a.item_id = i.item_id
"""
