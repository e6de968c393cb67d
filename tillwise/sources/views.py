"""Running caller-supplied SQL over the shop tables.

The tables are registered as temporary views under their names for the time
it takes to analyse the query, then dropped again.  Spark resolves the views
during analysis, so the returned DataFrame stays valid after the views are
gone.  Only views this call created are dropped; a view of the same name
that existed before is left as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Weekly paid revenue and distinct buyers per product category: the default
# query of ``shop_sql_views``.
CATEGORY_WEEKLY_SQL = """
WITH current_lines AS (
    SELECT *
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC) AS version_rank
          FROM order_lines)
    WHERE version_rank = 1
)
SELECT p.category,
       CAST(date_trunc('week', o.timestamp) AS DATE) AS week_date,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.customer_id) AS customers,
       CAST(sum(coalesce(o.line_value_including_tax, o.line_value_excluding_tax, 0) * coalesce(o.qty, 1))
            AS DECIMAL(38,2)) AS revenue
FROM current_lines o
LEFT SEMI JOIN users u ON o.customer_id = u.user_id
LEFT JOIN products p ON o.product_ex_id = p.product_id
WHERE upper(o.status) IN ('PAID', 'PARTIALLY_PAID', 'PARTIALLY_REFUNDED')
GROUP BY p.category, CAST(date_trunc('week', o.timestamp) AS DATE)
"""


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as views, run ``sql`` over them, and drop the views."""
    existing = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    clashes = sorted(set(tables) & existing)
    if clashes:
        raise ValueError(f"temporary views already exist: {clashes}")
    created: list[str] = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            created.append(name)
        result = spark.sql(sql)
        # force analysis while the views exist
        result.schema
        return result
    finally:
        for name in created:
            spark.catalog.dropTempView(name)

