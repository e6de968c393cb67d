"""The shop report: KPI section, customer section and the JSON snapshot.

The report is assembled as one Spark plan.  The sales fact is staged once
(``operators.assembly.stage``) because about twenty sections read it; every
section is then a small DataFrame -- one row, or a short ordered list folded
into one row with ``sort_array(collect_list(struct(...)))`` -- and the
sections are attached side by side as single-row aggregates.  ``to_json``
turns the row into the snapshot document, which is appended to a snapshot
table with its as-of instant and creation time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import lit_ts
from ..functions.time import as_instant
from ..operators.assembly import combine_rows, stage
from . import customers as cust
from . import forecast as fc
from . import kpis
from . import products as prod
from . import segments as seg
from . import text

KPI_COLUMNS = (
    "total_sales",
    "yesterday_sales",
    "yesterday_aov",
    "last_7_days_aov",
    "last_7_days_average_sales",
    "last_week_orders",
    "last_week_customers",
    "last_week_aov",
    "last_week_sales",
    "last_week_new_customers",
    "last_year_aov",
)


def sales_kpi_section(sales: DataFrame, as_of=None, weeks: DataFrame | None = None) -> DataFrame:
    """One row of headline KPIs for ``T``."""
    weeks = weeks if weeks is not None else kpis.dense_weeks(sales, as_of)
    trailing = kpis.trailing_sales(sales, as_of).select(
        F.col("last_year").alias("total_sales"), F.col("last_1_day").alias("yesterday_sales")
    )
    order_value = kpis.trailing_order_value(sales, as_of).select(
        F.col("aov_1_day").alias("yesterday_aov"), F.col("aov_7_days").alias("last_7_days_aov")
    )
    daily = kpis.average_daily_sales(sales, as_of).select(F.col("avg_daily_sales").alias("last_7_days_average_sales"))
    last_week = kpis.last_week_summary(weeks, as_of).select(
        F.col("orders").alias("last_week_orders"),
        F.col("customers").alias("last_week_customers"),
        F.col("aov").alias("last_week_aov"),
        F.col("revenue").alias("last_week_sales"),
    )
    new = kpis.new_vs_returning(sales, as_of).select(F.col("new_customers").alias("last_week_new_customers"))
    yearly = kpis.yearly_order_value(weeks).select(F.col("aov").alias("last_year_aov"))
    return combine_rows(trailing, order_value, daily, last_week, new, yearly).select(*KPI_COLUMNS)


class CustomerSection:
    """Customer tables of one report.

    The per-customer facts with their value segment are staged once; the
    profile, shares, cadence and health are small aggregates over them.
    """

    def __init__(self, sales: DataFrame, products: DataFrame, as_of=None):
        self.sales = sales
        facts = stage(cust.customer_facts(sales, as_of), "customer_facts")
        self.facts = stage(seg.with_segments(facts), "customer_segments")
        self.health = cust.customer_health(self.facts)
        self.profile = seg.segment_profile(self.facts)
        self.shares = seg.segment_shares(self.profile, self.health)
        self.cadence = seg.purchase_cadence(self.facts, as_of)
        reach = seg.segment_product_reach(sales, products, self.facts)
        self.top = seg.segment_top_products(reach, self.profile)
        self.leading = seg.segment_leading_purchase(sales, products, self.facts, self.profile)

    def report(self) -> DataFrame:
        tops = self.top.groupBy("segment").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("position", "name"))), lambda x: x["name"]).alias("_top")
        )
        out = (
            self.profile.join(self.shares, "segment")
            .join(self.cadence.select("segment", F.col("label").alias("cadence_label")), "segment")
            .join(self.leading.select("segment", F.col("name").alias("leading_product")), "segment", "left")
            .join(tops, "segment", "left")
        )
        return out.select(
            "segment",
            "members",
            "one_order_members",
            "orders",
            "average_spend",
            "average_order_value",
            "year_spend",
            "active_percent",
            "one_order_percent",
            "multi_order_percent",
            "year_spend_percent",
            "cadence_label",
            "leading_product",
            F.coalesce(F.col("_top"), F.array().cast("array<string>")).alias("top_products"),
        )


def segment_report(sales: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """One row per value segment with its profile, shares, cadence and products."""
    return CustomerSection(stage(sales, "sales", compression="zstd"), products, as_of).report()


def _row(df: DataFrame, name: str) -> DataFrame:
    """A section that is one row (or none): a single struct column, null when empty."""
    return df.agg(F.first(F.struct(*df.columns), ignorenulls=True).alias(name))


def _rows(df: DataFrame, name: str, key: Column | str) -> DataFrame:
    """A section that is a list: the rows as structs, ordered by ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    items = F.collect_list(F.struct(k.alias("_k"), F.struct(*df.columns).alias("_v")))
    return df.agg(F.transform(F.sort_array(items), lambda x: x["_v"]).alias(name))


def report_document(
    sales: DataFrame, products: DataFrame, lexicon: DataFrame, stop_words: DataFrame, as_of=None
) -> DataFrame:
    """One row, one column per report member."""
    weeks = stage(kpis.dense_weeks(sales, as_of), "dense_weeks")
    fit = fc.Fit(weeks)
    forecast = fc.weekly_forecast(weeks, as_of, fit=fit)
    bands = fc.prediction_intervals(weeks, as_of, fit=fit)
    weekday = fc.weekday_forecast(sales, forecast, as_of)
    recent = kpis.recent_week_ranking(weeks)
    customers = CustomerSection(sales, products, as_of)

    windows = prod.default_windows(as_of)
    this_week = prod.product_ranking(sales, products, *windows["this_week"])
    week_before = prod.product_ranking(sales, products, *windows["week_before"])
    movers = prod.top_movers(this_week, week_before)
    table = prod.movers_table(movers, this_week)
    pair = prod.climber_and_faller(movers)
    words = text.word_cloud(text.lemmatize_terms(text.product_terms(this_week), lexicon), stop_words)
    kind_order = F.when(F.col("kind") == "TOP", 0).when(F.col("kind") == "OTHER", 1).otherwise(2)

    sections = [
        _row(sales_kpi_section(sales, as_of, weeks), "kpis"),
        _row(kpis.new_vs_returning(sales, as_of), "new_vs_returning"),
        _rows(recent, "recent_weeks", "week_date"),
        _rows(fc.year_chart(weeks, bands), "year_chart", "point"),
        _rows(fc.quarter_outlook(weeks, forecast, as_of), "quarters", "quarter"),
        _rows(fc.week_progress(weekday, sales, as_of), "week", "weekday"),
        _row(fc.year_over_year(weeks, fit.seasonal, weekday, as_of), "year_over_year"),
        fc.forecast_rank(recent, weekday).agg(F.first("position").alias("forecast_position")),
        _row(customers.health, "health"),
        _rows(customers.report(), "segments", "segment"),
        _rows(table, "movers", F.struct(kind_order, F.col("position"))),
        _row(pair.where(F.col("role") == "CLIMBER"), "climber"),
        _row(pair.where(F.col("role") == "FALLER"), "faller"),
        _rows(prod.subscription_opportunities(sales, products, as_of), "subscriptions", "position"),
        _rows(words, "words", "lemma"),
    ]
    return combine_rows(*sections)


def shop_report(
    sales: DataFrame, products: DataFrame, lexicon: DataFrame, stop_words: DataFrame, as_of=None
) -> DataFrame:
    """The snapshot row: ``as_of``, ``created_date`` and the JSON document."""
    t = as_instant(as_of)
    staged = stage(sales, "sales", compression="zstd")
    doc = report_document(staged, products, lexicon, stop_words, t)
    return doc.select(
        lit_ts(t).alias("as_of"),
        F.current_timestamp().alias("created_date"),
        F.to_json(F.struct(*doc.columns), {"ignoreNullFields": "false"}).alias("aggregated_data"),
    )


def append_snapshot(snapshot: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Append a snapshot row with a fresh id to ``target`` and return the stored row.

    ``fmt`` is a file format Spark writes (``parquet`` or ``json``).
    """
    snapshot_id = uuid.uuid4().hex
    snapshot.select(F.lit(snapshot_id).alias("id"), "*").write.mode("append").format(fmt).save(target)
    stored = snapshot.sparkSession.read.schema(
        snapshot.select(F.lit(snapshot_id).alias("id"), "*").schema
    ).format(fmt).load(target)
    return stored.where(F.col("id") == snapshot_id).select("as_of", "created_date", "aggregated_data")


def append_snapshot_jdbc(snapshot: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append a snapshot row with a fresh id to a database table over JDBC."""
    row = snapshot.select(F.lit(uuid.uuid4().hex).alias("id"), "*")
    writer = row.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
