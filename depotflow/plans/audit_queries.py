"""Audits of the source tables; each function takes a Spark session and their folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.audit import link_audit, stacked
from depotflow.sources.tables import Sources

# Columns that refer to another table's rows, as table.column pairs.
SOURCE_LINKS = (
    ("stock_register.product_id", "products.product_id"), ("stock_register.storehouse_id", "storehouses.storehouse_id"),
    ("stock_register.item_key", "intake_lines.item_key"), ("intake_lines.doc_id", "intake_docs.doc_id"),
    ("defect_lines.doc_id", "defect_docs.doc_id"), ("branches.territory_id", "territories.id4"),
    ("branches.city_id", "cities.id"), ("cities.region_id", "branch_regions.id"),
)


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose link to another source table is null, dangling or ambiguous, one row per link."""
    sources = Sources(spark, data_dir)

    def audit(child: str, parent: str) -> DataFrame:
        (table, key), (other, other_key) = child.split("."), parent.split(".")
        return link_audit(getattr(sources, table), key, getattr(sources, other), other_key).select(
            F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")

    return stacked([audit(*link) for link in SOURCE_LINKS])


# The same counts, link by link, from joins of single rows.
SOURCE_LINK_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows, count(*) FILTER (c.k IS NULL) AS null_rows,
    count(*) FILTER (c.k IS NOT NULL AND p.n IS NULL) AS dangling_rows, count(DISTINCT CASE WHEN p.n IS NULL THEN c.k END) AS dangling_keys,
    count(*) FILTER (p.n > 1) AS ambiguous_rows
    FROM (SELECT {child.split('.')[1]} AS k FROM {child.split('.')[0]}) c
    LEFT JOIN (SELECT {parent.split('.')[1]} AS k, count(*) AS n FROM {parent.split('.')[0]} GROUP BY ALL) p ON c.k = p.k"""
    for child, parent in SOURCE_LINKS)
