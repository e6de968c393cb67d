"""Ready-to-run jobs: each reads the shop tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``.  The folder
holds one Parquet dataset per table (``order_lines.parquet``, ``users.parquet``,
``products.parquet``, ...).  Jobs pin the session to UTC (see
``tillwise.session``) and default the as-of instant ``T`` to
2024-12-30 00:00 UTC.

Jobs that leave a table behind write it to ``target``, a path where nothing may
exist yet, or else to a new folder under the checkpoint directory, and return
the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.assembly import lasting_path, scratch_path, stage
from .plans import (
    approx, backfill, backtest, baskets, calendar, channels, churn, customers, forecast, kpis, reconciliation, repeats, report, restatement,
    segments, stock, text,
)
from .plans import products as products_plan
from .plans.sales import known_customer_lines as _known, paid_lines as _paid, sales_fact
from .session import prepare
from .sources.landing import land_order_lines as _land_lines, land_users as _land_users
from .sources import feed, rules, views
from .sources.tables import read_table, table_path as table_source
from .streaming import refresh
from .streaming.history import LineHistory
from .streaming.landing import source_digest


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def sales(spark: SparkSession, data_dir: str, as_of=None, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The sales fact for ``T`` read from ``data_dir``."""
    return sales_fact(
        table(spark, data_dir, "order_lines"), table(spark, data_dir, "users"), as_of, extra_columns
    )


def staged_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The sales fact, materialised once for jobs that read it several times."""
    return stage(sales(spark, data_dir, as_of), "sales", compression="zstd")


# --- landing and the sales fact -------------------------------------------------


def land_order_lines(spark, data_dir, target: str | None = None):
    """Writes one row per line id: the version with the greatest ``updated``, all 31 columns unchanged."""
    return stage(_land_lines(table(spark, data_dir, "order_lines")), "order_lines", target)


def land_users(spark, data_dir, target: str | None = None):
    """Writes one row per user id; repeated copies collapse."""
    return stage(_land_users(table(spark, data_dir, "users")), "users", target)


def known_customer_lines(spark, data_dir):
    """Current lines whose customer is a known user (exact id match)."""
    return _known(table(spark, data_dir, "order_lines"), table(spark, data_dir, "users"))


def paid_lines(spark, data_dir, as_of=None):
    """Known-customer lines with a paid status, ordered strictly before ``T``."""
    return _paid(known_customer_lines(spark, data_dir), as_of)


def line_revenue(spark, data_dir, as_of=None):
    """The sales fact: paid lines before ``T`` with ``total_value`` and ``week_date``."""
    return sales(spark, data_dir, as_of)


# --- sales KPIs -------------------------------------------------------------------


def trailing_sales(spark, data_dir, as_of=None):
    """Revenue for all time, the trailing year, 7 days and 24 hours before ``T``."""
    return kpis.trailing_sales(sales(spark, data_dir, as_of), as_of)


def trailing_order_value(spark, data_dir, as_of=None):
    """Distinct orders and average order value in the trailing year, 7 days and day."""
    return kpis.trailing_order_value(sales(spark, data_dir, as_of), as_of)


def average_daily_sales(spark, data_dir, as_of=None):
    """Mean daily revenue over the last 7 days, over the dates that had sales."""
    return kpis.average_daily_sales(sales(spark, data_dir, as_of), as_of)


def weekly_sales(spark, data_dir, as_of=None):
    """Orders, customers, items, revenue and products for every week with sales."""
    return kpis.weekly_sales(sales(spark, data_dir, as_of))


def dense_weeks(spark, data_dir, as_of=None):
    """The latest 52 complete weeks before ``T``, gap-free and zero-filled."""
    return kpis.dense_weeks(sales(spark, data_dir, as_of), as_of)


def last_week_summary(spark, data_dir, as_of=None):
    """Orders, customers, revenue and AOV of the latest complete week."""
    return kpis.last_week_summary(dense_weeks(spark, data_dir, as_of), as_of)


def new_vs_returning(spark, data_dir, as_of=None):
    """Last complete week's customers split into first-time and returning."""
    return kpis.new_vs_returning(sales(spark, data_dir, as_of), as_of)


def yearly_order_value(spark, data_dir, as_of=None):
    """Average order value over the dense weeks, as a ratio of sums."""
    return kpis.yearly_order_value(dense_weeks(spark, data_dir, as_of))


def recent_week_ranking(spark, data_dir, as_of=None):
    """Revenue rank of the latest 20 complete weeks, marking the latest."""
    return kpis.recent_week_ranking(kpis.dense_weeks(sales(spark, data_dir, as_of), as_of, figures=("revenue",)))


# --- forecast ------------------------------------------------------------------------


def _fit(spark, data_dir, as_of=None, by=(), sales_df=None):
    s = sales_df if sales_df is not None else sales(spark, data_dir, as_of)
    weeks = stage(kpis.dense_weeks(s, as_of, by=by, figures=("revenue",)), "dense_weeks")
    return s, weeks, forecast.Fit(weeks, by)


def centred_moving_average(spark, data_dir, as_of=None):
    """Four-week rolling mean of weekly revenue and its two-point centring."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return fit.smoothed


def linear_trend(spark, data_dir, as_of=None):
    """Least-squares line through the centred moving average."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return fit.trend


def detrend(spark, data_dir, as_of=None):
    """Trend, residual and ratio per week, and the residuals' standard deviation."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return fit.detrended


def seasonal_fit(spark, data_dir, as_of=None):
    """Mean residual per ISO week number and the fitted weekly revenue."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return fit.seasonal


def weekly_forecast(spark, data_dir, as_of=None, horizon: int = 52):
    """Trend-plus-season revenue forecast for the next ``horizon`` weeks."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return forecast.weekly_forecast(weeks, as_of, horizon, fit=fit).drop("n")


def prediction_intervals(spark, data_dir, as_of=None, horizon: int = 52, z: float = forecast.Z_80):
    """The weekly forecast with its ``z`` prediction band."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return forecast.prediction_intervals(weeks, as_of, horizon, z, fit=fit)


def year_chart(spark, data_dir, as_of=None):
    """52 chart points: the latest 26 actual weeks, then forecasts with bands."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return forecast.year_chart(weeks, forecast.prediction_intervals(weeks, as_of, fit=fit))


def quarter_outlook(spark, data_dir, as_of=None, year_start=(1, 1)):
    """Actual plus forecast revenue of the four quarters of the fiscal year holding ``T``."""
    _, weeks, fit = _fit(spark, data_dir, as_of)
    return forecast.quarter_outlook(weeks, forecast.weekly_forecast(weeks, as_of, fit=fit), as_of, year_start)


def _weekday(spark, data_dir, as_of=None):
    s, weeks, fit = _fit(spark, data_dir, as_of, sales_df=staged_sales(spark, data_dir, as_of))
    wd = forecast.weekday_forecast(s, forecast.weekly_forecast(weeks, as_of, fit=fit), as_of)
    return s, weeks, fit, wd


def weekday_forecast(spark, data_dir, as_of=None):
    """The running week's forecast split over its days by recent weekday shares."""
    return _weekday(spark, data_dir, as_of)[3]


def week_progress(spark, data_dir, as_of=None):
    """The running week's daily forecasts against the sales booked so far."""
    s, _, _, wd = _weekday(spark, data_dir, as_of)
    return forecast.week_progress(wd, s, as_of)


def year_over_year(spark, data_dir, as_of=None):
    """This week's forecast against the same week a year earlier."""
    _, weeks, fit, wd = _weekday(spark, data_dir, as_of)
    return forecast.year_over_year(weeks, fit.seasonal, wd, as_of)


def forecast_rank(spark, data_dir, as_of=None):
    """Where this week's forecast ranks among the latest 20 weekly revenues."""
    _, weeks, _, wd = _weekday(spark, data_dir, as_of)
    return forecast.forecast_rank(kpis.recent_week_ranking(weeks), wd)


def weekly_sales_by_category(spark, data_dir, as_of=None):
    """Weekly sales figures per product category (unknown products as null)."""
    return kpis.weekly_sales(categorised_sales(spark, data_dir, as_of), by=["category"])


def categorised_sales(spark, data_dir, as_of=None):
    """Sales with the product's category (null for unknown products)."""
    cats = table(spark, data_dir, "products").select(F.col("product_id").alias("product_ex_id"), "category")
    return sales(spark, data_dir, as_of).join(cats, "product_ex_id", "left")


def category_weekly_forecast(spark, data_dir, as_of=None):
    """The forecast with bands for every product category in one job."""
    s = categorised_sales(spark, data_dir, as_of)
    _, weeks, fit = _fit(spark, data_dir, as_of, by=["category"], sales_df=s)
    return forecast.prediction_intervals(weeks, as_of, by=["category"], fit=fit)


def product_weekly_forecast(spark, data_dir, as_of=None):
    """The forecast with bands for every product sold, in one job."""
    s = sales(spark, data_dir, as_of).where(F.col("product_ex_id").isNotNull())
    _, weeks, fit = _fit(spark, data_dir, as_of, by=["product_ex_id"], sales_df=s)
    return forecast.prediction_intervals(weeks, as_of, by=["product_ex_id"], fit=fit)


# --- customers and segments ------------------------------------------------------------


def _facts(spark, data_dir, as_of=None):
    """Staged sales fact and per-customer facts with value segments."""
    s = staged_sales(spark, data_dir, as_of)
    facts = stage(customers.customer_facts(s, as_of), "customer_facts")
    facts = stage(segments.with_segments(facts), "customer_segments")
    return s, facts


def customer_tenure(spark, data_dir, as_of=None):
    """First purchase, tenure start capped at five years, and three quarter cut points."""
    return customers.customer_tenure(sales(spark, data_dir, as_of), as_of)


def first_order(spark, data_dir, as_of=None):
    """Each customer's earliest order (ties to the smaller line id)."""
    return customers.first_order(sales(spark, data_dir, as_of))


def customer_spend(spark, data_dir, as_of=None):
    """Orders, lifetime spend and spend in the trailing year, 90, 60 and 30 days."""
    return customers.customer_spend(sales(spark, data_dir, as_of), as_of)


def customer_loyalty(spark, data_dir, as_of=None):
    """Orders in each quarter of the tenure and whether buying recurs across it."""
    s = staged_sales(spark, data_dir, as_of)
    return customers.customer_loyalty(s, customers.customer_tenure(s, as_of), as_of)


def customer_status(spark, data_dir, as_of=None):
    """Active and at-risk flags per customer."""
    return customers.customer_status(customer_spend(spark, data_dir, as_of))


def customer_health(spark, data_dir, as_of=None):
    """Shop-wide active and at-risk counts and spend, and the loyal share at risk."""
    return customers.customer_health(customers.customer_facts(staged_sales(spark, data_dir, as_of), as_of))


def value_segments(spark, data_dir, as_of=None):
    """High, average or low value segment by exact percent rank of lifetime spend."""
    return segments.value_segments(customer_spend(spark, data_dir, as_of))


def segment_profile(spark, data_dir, as_of=None):
    """Size, orders and spend of each segment's active members."""
    return segments.segment_profile(_facts(spark, data_dir, as_of)[1])


def segment_shares(spark, data_dir, as_of=None):
    """Each segment's share of active customers, one-order buyers and year spend."""
    _, facts = _facts(spark, data_dir, as_of)
    return segments.segment_shares(segments.segment_profile(facts), customers.customer_health(facts))


def purchase_cadence(spark, data_dir, as_of=None):
    """Mean time between purchases of each segment's members, with a label."""
    return segments.purchase_cadence(_facts(spark, data_dir, as_of)[1], as_of)


def segment_product_reach(spark, data_dir, as_of=None):
    """Lines, revenue and buyers per segment and known product."""
    s, facts = _facts(spark, data_dir, as_of)
    return segments.segment_product_reach(s, table(spark, data_dir, "products"), facts)


def segment_top_products(spark, data_dir, as_of=None):
    """The five most widely bought products of each segment."""
    s, facts = _facts(spark, data_dir, as_of)
    reach = segments.segment_product_reach(s, table(spark, data_dir, "products"), facts)
    return segments.segment_top_products(reach, segments.segment_profile(facts))


def segment_leading_purchase(spark, data_dir, as_of=None):
    """The product most bought in the first orders of each segment's members."""
    s, facts = _facts(spark, data_dir, as_of)
    return segments.segment_leading_purchase(
        s, table(spark, data_dir, "products"), facts, segments.segment_profile(facts)
    )


def segment_history(spark, data_dir, as_of=None):
    """Active members per segment at ``T`` and at nine weekly cut-offs before it."""
    s, facts = _facts(spark, data_dir, as_of)
    return segments.segment_history(s, facts, segments.segment_profile(facts), as_of)


# --- products and words ------------------------------------------------------------------


def _window(as_of, start, end, which="this_week"):
    if start is None or end is None:
        return products_plan.default_windows(as_of)[which]
    from .functions.time import as_instant

    return as_instant(start), as_instant(end)


def product_ranking(spark, data_dir, as_of=None, start=None, end=None):
    """Products sold in a window ranked by quantity, then revenue."""
    s0, e0 = _window(as_of, start, end)
    return products_plan.product_ranking(sales(spark, data_dir, as_of), table(spark, data_dir, "products"), s0, e0)


def _movers(spark, data_dir, as_of=None):
    s = staged_sales(spark, data_dir, as_of)
    p = table(spark, data_dir, "products")
    w = products_plan.default_windows(as_of)
    this_week = products_plan.product_ranking(s, p, *w["this_week"])
    week_before = products_plan.product_ranking(s, p, *w["week_before"])
    return this_week, products_plan.top_movers(this_week, week_before)


def top_movers(spark, data_dir, as_of=None):
    """This week's top ten products with their change against the week before."""
    return _movers(spark, data_dir, as_of)[1]


def movers_table(spark, data_dir, as_of=None):
    """The top-ten movers, then Other and Total rows."""
    this_week, movers = _movers(spark, data_dir, as_of)
    return products_plan.movers_table(movers, this_week)


def climber_and_faller(spark, data_dir, as_of=None):
    """The top-ten product that rose most and the one that fell most."""
    return products_plan.climber_and_faller(_movers(spark, data_dir, as_of)[1])


def first_purchase_value(spark, data_dir, as_of=None, start=None, end=None):
    """Per product, the summed value of each customer's first purchase in a window."""
    s0, e0 = _window(as_of, start, end)
    return products_plan.first_purchase_value(sales(spark, data_dir, as_of), s0, e0)


def repeat_purchases(spark, data_dir, as_of=None, start=None, end=None):
    """Per product, repeat orders in a window, their share and value, ranked."""
    s0, e0 = _window(as_of, start, end)
    return products_plan.repeat_purchases(sales(spark, data_dir, as_of), table(spark, data_dir, "products"), s0, e0)


def subscription_opportunities(spark, data_dir, as_of=None):
    """The ten known products with the highest repeat share over three months."""
    return products_plan.subscription_opportunities(
        staged_sales(spark, data_dir, as_of), table(spark, data_dir, "products"), as_of
    )


def product_terms(spark, data_dir, as_of=None):
    """Cleaned words of this week's product names, each with the product's revenue."""
    w = products_plan.default_windows(as_of)["this_week"]
    ranking = products_plan.product_ranking(sales(spark, data_dir, as_of), table(spark, data_dir, "products"), *w)
    return text.product_terms(ranking)


def lemmatize_terms(spark, data_dir, as_of=None):
    """Each product-name word replaced by its lexicon lemma."""
    return text.lemmatize_terms(product_terms(spark, data_dir, as_of), table(spark, data_dir, "lexicon"))


def word_cloud(spark, data_dir, as_of=None):
    """Revenue-weighted lemmas of this week's product names, stop words removed."""
    return text.word_cloud(lemmatize_terms(spark, data_dir, as_of), table(spark, data_dir, "stop_words"))


# --- ingest, views and calendars -----------------------------------------------------


def conform_order_feed(spark, data_dir, target: str | None = None):
    """Writes typed order lines from the export rows that parse and pass range checks, and counts per field.

    The lines lie in the folder ``lines`` of the target, the counts in ``profile``.
    """
    target = target or scratch_path(prepare(spark), "order_feed")
    rows = table(spark, data_dir, "order_feed")
    stage(feed.order_feed_profile(rows), "profile", f"{target}/profile")
    return stage(feed.conform_order_feed(rows), "lines", f"{target}/lines")


def order_feed_rejects(spark, data_dir, target: str | None = None):
    """Writes the export rows that fail, with the reasons and raw texts."""
    return stage(feed.order_feed_rejects(table(spark, data_dir, "order_feed")), "order_feed_rejects", target)


def order_feed_profile(spark, data_dir):
    """Per export field: rows, present values, values that parse, failures."""
    return feed.order_feed_profile(table(spark, data_dir, "order_feed"))


def shop_sql_views(spark, data_dir, sql: str = views.CATEGORY_WEEKLY_SQL):
    """Run ``sql`` over the shop tables registered as temporary views."""
    tables = {name: table(spark, data_dir, name) for name in ("order_lines", "users", "products")}
    return views.query_tables(spark, tables, sql)


def localize_orders(spark, data_dir, as_of=None):
    """Each sale's shop-local time from its billing country's zone, and its age in hours."""
    s = sales(spark, data_dir, as_of, extra_columns=("billing_address_country",))
    return calendar.localize_orders(s, table(spark, data_dir, "country_zones"), as_of)


def hourly_sales_calendar(spark, data_dir, as_of=None, periods: int = 24, year_start=(1, 1)):
    """Sales on a dense calendar of the hours before ``T``."""
    return calendar.hourly_sales_calendar(sales(spark, data_dir, as_of), as_of, periods, year_start)


def daily_sales_calendar(spark, data_dir, as_of=None, periods: int = 30, year_start=(1, 1)):
    """Sales on a dense calendar of the days before ``T``."""
    return calendar.daily_sales_calendar(sales(spark, data_dir, as_of), as_of, periods, year_start)


# --- report ---------------------------------------------------------------------------


def sales_kpi_section(spark, data_dir, as_of=None):
    """The one-row KPI section of the report."""
    return report.sales_kpi_section(staged_sales(spark, data_dir, as_of), as_of)


def segment_report(spark, data_dir, as_of=None):
    """The customer section of the report: one row per value segment."""
    return report.segment_report(sales(spark, data_dir, as_of), table(spark, data_dir, "products"), as_of)


def shop_report_snapshot(spark, data_dir, as_of=None, target: str | None = None):
    """Compute the report for ``T``, append it to ``target`` and return the stored row.

    Without ``target`` the snapshot table lives under the session's checkpoint
    directory.
    """
    snapshot = report.shop_report(
        sales(spark, data_dir, as_of),
        table(spark, data_dir, "products"),
        table(spark, data_dir, "lexicon"),
        table(spark, data_dir, "stop_words"),
        as_of,
    )
    target = target or lasting_path(spark, "snapshots")
    return report.append_snapshot(snapshot, target)


# --- approximate aggregates and backfill -------------------------------------------------


def weekly_sales_approx(spark, data_dir, as_of=None):
    """Weekly sales with sketch-based distinct counts."""
    return approx.weekly_sales_approx(sales(spark, data_dir, as_of))


def customer_spend_quantiles_approx(spark, data_dir, as_of=None):
    """Approximate percentiles of customers' lifetime spend."""
    return approx.spend_quantiles(customers.customer_spend(sales(spark, data_dir, as_of), as_of))


def weekly_kpi_backfill(spark, data_dir, first=backfill.DEFAULT_FIRST, last=backfill.DEFAULT_LAST, target: str | None = None):
    """Writes the KPI section for every Monday from ``first`` to ``last``."""
    history = backfill.weekly_kpi_backfill(staged_sales(spark, data_dir, backfill.backfill_as_of(last)), first, last)
    return stage(history, "weekly_kpis", target)


# --- streams ----------------------------------------------------------------------------


def _stream_folder(spark, name, data_dir, *parameters):
    """Where a stream over ``data_dir`` goes on when it is started again with the same parameters."""
    source = table_source(data_dir, "order_lines")
    return lasting_path(prepare(spark), f"{name}-{source_digest(spark, source, *parameters)}")


def _line_history(spark, data_dir, root, files_per_batch):
    history = LineHistory(prepare(spark), root or _stream_folder(spark, "line_history", data_dir))
    history.run(table_source(data_dir, "order_lines"), files_per_batch)
    return history


def land_order_lines_stream(spark, data_dir, root: str | None = None, files_per_batch: int | None = None):
    """Stream ``order_lines`` into a table keyed by line id and return the newest version of each line."""
    return _line_history(spark, data_dir, root, files_per_batch).current()


def order_line_history(spark, data_dir, root: str | None = None, files_per_batch: int | None = None):
    """Every version of each line with the time it held, kept by a stream of small batches."""
    return _line_history(spark, data_dir, root, files_per_batch).versions()


def weekly_sales_stream(spark, data_dir, as_of=None, root: str | None = None, files_per_batch: int | None = None):
    """Weekly sales kept current from order-line files read as a stream."""
    root = root or _stream_folder(spark, "weekly_sales_stream", data_dir, as_of)
    landing = refresh.weekly_sales_stream(
        spark, table_source(data_dir, "order_lines"), table(spark, data_dir, "users"), root, as_of, files_per_batch
    )
    return landing.result()


def customer_spend_stream(spark, data_dir, as_of=None, root: str | None = None, files_per_batch: int | None = None):
    """Per-customer spend kept current from order-line files read as a stream."""
    root = root or _stream_folder(spark, "customer_spend_stream", data_dir, as_of)
    landing = refresh.customer_spend_stream(
        spark, table_source(data_dir, "order_lines"), table(spark, data_dir, "users"), root, as_of, files_per_batch
    )
    return landing.result()


def report_refresh_stream(
    spark, data_dir, root: str | None = None, files_per_batch: int | None = None, every: str = "1 hour", available_now: bool = True
):
    """The newest report, renewed as order-line files arrive.

    By default the files there are taken in and the job ends; with
    ``available_now=False`` it goes on, looking for new files ``every`` so
    often, and the running stream is returned.
    """
    root = root or _stream_folder(spark, "report_refresh_stream", data_dir)
    job = refresh.ReportRefresh(
        spark,
        root,
        table(spark, data_dir, "users"),
        table(spark, data_dir, "products"),
        table(spark, data_dir, "lexicon"),
        table(spark, data_dir, "stop_words"),
    )
    stream = job.run(table_source(data_dir, "order_lines"), files_per_batch, every, available_now)
    return job.latest() if available_now else stream


# --- further shop views ------------------------------------------------------------------


def category_movers(spark, data_dir, as_of=None, k: int = 5):
    """This week's top products per category with their change against the week before."""
    return products_plan.category_movers(
        staged_sales(spark, data_dir, as_of), table(spark, data_dir, "products"), as_of, k
    )


def customer_cohorts(spark, data_dir, as_of=None):
    """Monthly retention of customers grouped by the month of their first purchase."""
    return customers.customer_cohorts(sales(spark, data_dir, as_of))


# --- looking back and ahead ----------------------------------------------------------------


def leaving_customers(spark, data_dir, as_of=churn.DEFAULT_AS_OF):
    """Every customer's risk of not buying again in the next 90 days, learned from earlier instants."""
    return churn.leaving_customers(sales(spark, data_dir, as_of), as_of)


def forecast_backtest(spark, data_dir, as_of=None, first=backtest.DEFAULT_FIRST):
    """The error and band coverage of forecasts made on past Mondays, by weeks ahead."""
    return backtest.forecast_backtest(sales(spark, data_dir, as_of), as_of, first)


def bought_together(spark, data_dir, as_of=None):
    """Every pair of products that share an order, with how much more often than by chance."""
    return baskets.bought_together(sales(spark, data_dir, as_of), table(spark, data_dir, "products"))


def week_restatement(spark, data_dir, as_of=None):
    """How each week's revenue has changed since it closed, through late lines and corrections."""
    return restatement.week_restatement(table(spark, data_dir, "order_lines"), table(spark, data_dir, "users"), as_of)


def repeat_interval(spark, data_dir, as_of=None):
    """Per product, the median days between a customer's consecutive orders of it."""
    return repeats.repeat_interval(sales(spark, data_dir, as_of), table(spark, data_dir, "products"))


# --- accounting for lines, stock and channels ------------------------------------------------


def sales_reconciliation(spark, data_dir, as_of=None):
    """How many lines and how much value the sales figures count, and why they leave out the rest."""
    return reconciliation.sales_reconciliation(table(spark, data_dir, "order_lines"), table(spark, data_dir, "users"), as_of)


def product_returns(spark, data_dir, as_of=None):
    """Per product, how much of what was sold came back."""
    return reconciliation.product_returns(known_customer_lines(spark, data_dir), table(spark, data_dir, "products"), as_of)


def stockout_forecast(spark, data_dir, as_of=None):
    """Each product's expected unit sales and the week in which its stock runs out."""
    return stock.stockout_forecast(staged_sales(spark, data_dir, as_of), table(spark, data_dir, "products"), as_of)


def channel_sales(spark, data_dir, as_of=None, target: str | None = None):
    """Weekly sales of the shop, of the second channel's export, and of both together.

    Writes both channels' lines to the folder ``lines`` of the target, and the
    export's rejected rows with their reasons to ``rejects``.
    """
    target = target or scratch_path(prepare(spark), "channels")
    rows = table(spark, data_dir, "order_feed")
    stage(feed.order_feed_rejects(rows), "rejects", f"{target}/rejects")
    lines = channels.channel_lines(table(spark, data_dir, "order_lines"), feed.conform_order_feed(rows))
    return channels.channel_sales(stage(lines, "lines", f"{target}/lines"), table(spark, data_dir, "users"), as_of)


def conform_by_rules(spark, data_dir, source: str = "order_feed", by=rules.ORDER_FEED_RULES, key: str = "feed_row", target: str | None = None):
    """A table of texts conformed by the rules ``by``, with the fields of each row that break them.

    Writes rows without failures to the folder ``accepted`` of the target and the others to ``rejected``.
    """
    target = target or scratch_path(prepare(spark), "conformed")
    rows = stage(rules.conform_rows(table(spark, data_dir, source), by, key), "conformed_rows")
    accepted = stage(rows.where(F.size("failures") == 0), "accepted", f"{target}/accepted")
    return accepted.unionByName(stage(rows.where(F.size("failures") > 0), "rejected", f"{target}/rejected"))
