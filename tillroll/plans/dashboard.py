"""Dashboard jobs over the invoice lines: preparation, KPIs, products,
countries, customers, RFM segments, lifetime value and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, baskets
from tillroll.operators import customers as cust
from tillroll.operators import movements
from tillroll.operators import prepare as prep
from tillroll.operators import quality
from tillroll.operators import retention
from tillroll.operators import returns
from tillroll.operators import sales
from tillroll.operators import trends
from tillroll.session import checkpointed, lasting_name, work_dir
from tillroll.sources.sinks import replace_path, replace_table
from tillroll.sources.tables import read_invoice_lines, table_path


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice lines as exported, typed."""
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared invoice lines (not stored)."""
    return prep.prepare_lines(invoice_lines(spark, tables_dir))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-customer measure in one checkpointed table."""
    return cust.customer_table(prepared(spark, tables_dir))


def lifetime_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile and projected value of every customer, without the ranks that segments take."""
    return cust.with_clv(cust.customer_profile(prepared(spark, tables_dir)))


# Preparation steps -----------------------------------------------------------

def drop_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that have a customer."""
    return prep.drop_anonymous(invoice_lines(spark, tables_dir))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with exact repeats removed."""
    return prep.dedup_lines(invoice_lines(spark, tables_dir))


def parse_invoice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with InvoiceDate read as a timestamp."""
    return prep.parse_invoice_date(invoice_lines(spark, tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with their TotalPrice."""
    return prep.line_total(invoice_lines(spark, tables_dir))


def prepared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare all invoice lines and store them as the table the reports read."""
    return replace_path(prepared(spark, tables_dir), work_dir(spark, "prepared_lines"))


def sink_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store prepared lines in the shop's table of them, replacing its content, and read it back."""
    return replace_table(prepared(spark, tables_dir), lasting_name("prepared_lines", tables_dir))


# Headline figures, products and countries -----------------------------------------

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: revenue, distinct customers, distinct orders and revenue per order."""
    return sales.kpis(prepared(spark, tables_dir))


def product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units sold per product description as written."""
    return sales.product_units(prepared(spark, tables_dir))


def top_products_by_units(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the most net units sold, ranked."""
    return sales.top_products_by_units(prepared(spark, tables_dir), n)


def country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per country as written."""
    return sales.country_revenue(prepared(spark, tables_dir))


def country_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country ranked by revenue, largest first."""
    return sales.country_ranking(prepared(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: lines, units, value, time and customers."""
    return sales.invoice_totals(prepared(spark, tables_dir))


def country_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, customers, orders and revenue per order for each country."""
    return sales.country_kpis(prepared(spark, tables_dir))


def product_country_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units and revenue per product description and country."""
    return sales.product_country_units(prepared(spark, tables_dir))


def returns_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines, units and value per country."""
    return sales.returns_by_country(prepared(spark, tables_dir))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold, units returned and the share returned per description."""
    return sales.product_return_rates(prepared(spark, tables_dir))


def return_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned unit with the sale it came from."""
    return returns.return_matching(prepared(spark, tables_dir))


def customer_country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers seen under more than one country spelling."""
    return sales.customer_country_spellings(prepared(spark, tables_dir))


def stock_code_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per stock code, named by its most frequent description."""
    return sales.stock_code_revenue(prepared(spark, tables_dir))


def invoice_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per value range in 50 equal bins."""
    return sales.invoice_value_histogram(prepared(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions, checked before ranking products by description."""
    return sales.description_variants(invoice_lines(spark, tables_dir))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report of what cleaning removes from the invoice lines and what stays doubtful."""
    return quality.line_quality_report(invoice_lines(spark, tables_dir))


# Customers ---------------------------------------------------------------------

def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The instant recency is measured from: the latest purchase plus 24 hours."""
    return cust.snapshot_date(prepared(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: recency in days, number of orders and money spent."""
    return cust.rfm_metrics(prepared(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, units, revenue, first and last purchase."""
    return cust.customer_profile(prepared(spark, tables_dir))


def ordinal_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer ranked 1..n by money spent, ties by customer id, computed range by range."""
    return cust.money_rank(cust.rfm_metrics(prepared(spark, tables_dir)))


def quartile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R, F and M scores 1..4 from quartiles of each customer's rank."""
    return cust.quartile_scores(customers(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and name every customer's segment and store the segment table."""
    table = cust.rfm_segments(customers(spark, tables_dir))
    return replace_path(table, work_dir(spark, "rfm_segments"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's projected one-year value from order value and purchase rate."""
    return cust.lifetime_value(lifetime_values(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest projected lifetime value."""
    return cust.top_customers(lifetime_values(spark, tables_dir), n)


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per RFM segment and their share."""
    return cust.segment_distribution(customers(spark, tables_dir))


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per RFM segment with each segment's share of revenue."""
    return cust.segment_revenue(customers(spark, tables_dir))


def clv_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value summarised per RFM segment."""
    return cust.clv_by_segment(customers(spark, tables_dir))


def clv_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per lifetime-value range in 50 equal bins."""
    return cust.clv_histogram(checkpointed(lifetime_values(spark, tables_dir)))


def country_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per country and RFM segment."""
    return cust.country_segment_mix(cust.customer_table(prepared(spark, tables_dir), countries=True))


def customer_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's share of revenue and the cumulative share down the ranking."""
    return cust.customer_revenue_share(cust.customer_profile(prepared(spark, tables_dir)))


# Trends and activity --------------------------------------------------------------

def trend_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per clock hour, zero for hours without sales."""
    return trends.revenue_trend(prepared(spark, tables_dir), "hour")


def trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar day, zero for days without sales."""
    return trends.revenue_trend(prepared(spark, tables_dir), "day")


def trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per Monday-to-Sunday week, labelled by the Sunday."""
    return trends.revenue_trend(prepared(spark, tables_dir), "week")


def trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month, labelled by its last day."""
    return trends.revenue_trend(prepared(spark, tables_dir), "month")


def trend_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per quarter, labelled by its last day."""
    return trends.revenue_trend(prepared(spark, tables_dir), "quarter")


def trend_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year, labelled by 31 December."""
    return trends.revenue_trend(prepared(spark, tables_dir), "year")


def trend_month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month, labelled by its first day."""
    return trends.revenue_trend(prepared(spark, tables_dir), "month_start")


def trend_quarter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per quarter, labelled by its first day."""
    return trends.revenue_trend(prepared(spark, tables_dir), "quarter_start")


def trend_year_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year, labelled by 1 January."""
    return trends.revenue_trend(prepared(spark, tables_dir), "year_start")


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers, orders and revenue per month, empty months as zero."""
    return trends.monthly_active_customers(prepared(spark, tables_dir))


def new_and_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, first-time customers and returning customers."""
    return trends.new_and_returning_monthly(prepared(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of each first-purchase month's customers in every later month."""
    return trends.customer_cohorts(prepared(spark, tables_dir))


# Drilling down and moving between segments ----------------------------------------------

def revenue_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, customers and orders by period, country and segment, at every level."""
    lines = checkpointed(prepared(spark, tables_dir))
    return movements.revenue_drilldown(lines, cust.customer_table(lines))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers moved from which segment to which, quarter by quarter."""
    return movements.segment_migration(prepared(spark, tables_dir))


# Keeping customers ----------------------------------------------------------------------

def revenue_bridge(spark: SparkSession, tables_dir: str, freq: str = "month") -> DataFrame:
    """Each period's change in revenue by customers won, won back, grown, shrunk and lost."""
    return retention.revenue_bridge(prepared(spark, tables_dir), freq)


def reorder_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers buy regularly and are now late in reordering."""
    return retention.reorder_reminders(checkpointed(prepared(spark, tables_dir)))


def customer_score_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's segments and lifetime values next to what the customers then bought."""
    return retention.customer_score_backtest(checkpointed(prepared(spark, tables_dir)))


# Products bought together ---------------------------------------------------------------

def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an invoice, and how much more often than by chance."""
    return baskets.basket_rules(prepared(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer, ten products that go with what they already buy."""
    lines = checkpointed(prepared(spark, tables_dir))
    return baskets.product_recommendations(lines, baskets.basket_rules(lines))


# Approximate answers ---------------------------------------------------------------

def approx_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per country, cheaper than exact counts."""
    return approx.approx_customers_per_country(prepared(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value."""
    return approx.approx_order_value_quantiles(prepared(spark, tables_dir))


def approx_rfm_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartile cut values of recency, frequency and money spent."""
    return approx.approx_rfm_edges(cust.rfm_metrics(prepared(spark, tables_dir)))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter descriptions by units sold, from bounded summaries."""
    return approx.approx_top_products(prepared(spark, tables_dir))


# Customer models ------------------------------------------------------------------

def rfm_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered on recency, frequency and money spent (k-means)."""
    from tillroll.operators import models

    return models.rfm_kmeans_segments(checkpointed(cust.rfm_metrics(prepared(spark, tables_dir))))


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's probability of not buying in the next 90 days."""
    from tillroll.operators import models

    return models.churn_propensity(checkpointed(prepared(spark, tables_dir)))


def clv_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected orders and revenue of each customer over the next 90 days."""
    from tillroll.operators import models

    return models.clv_forecast(checkpointed(prepared(spark, tables_dir)))
