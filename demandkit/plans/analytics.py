"""Sales, profit and waste reports over a folder of tables (``pos_lines`` and ``item_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.text import money_text, money_text_sql
from demandkit.operators import kpis, pnl, rankings, sales
from demandkit.operators import demand as dm
from demandkit.operators.trends import week_over_week
from demandkit.operators.trends import weekend_uplift as _weekend_uplift
from demandkit.plans import common
from demandkit.sources.tables import stored


# Sales mix and timing -------------------------------------------------------------------------

def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.channel_mix(common.clean_lines(spark, folder))


def order_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_type_mix(common.clean_lines(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_mix(common.clean_lines(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.source_mix(common.clean_lines(spark, folder))


def mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    return sales.mix_shares(common.clean_lines(spark, folder))


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_demand(common.clean_lines(spark, folder))


def weekday_demand(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_demand(common.clean_lines(spark, folder))


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_demand(common.clean_lines(spark, folder))


def revenue_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_stats(common.clean_lines(spark, folder))


def order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_stats(common.clean_lines(spark, folder))


def headline_facts_from(lines: DataFrame, names: DataFrame) -> DataFrame:
    """One row of quick facts; each part is a scalar subquery over a one-row (or empty) result,
    so a missing part gives nulls rather than no row. The lines are read once: all parts start from
    their totals by item, hour and channel."""
    spark = lines.sparkSession
    hour = F.date_trunc("hour", "order_date").cast("timestamp_ntz").alias("order_date")
    totals = lines.groupBy(hour, "item_id", "channel").agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("line_count"))
    totals = stored(totals, "hourly-totals")
    demand = dm.daily_demand(totals)
    best = (
        rankings.best_sellers(demand, names, 1)
        .select(F.struct("item_id", "item_name", "total_quantity"))
        .scalar()
    )
    volume = demand.agg(
        F.struct(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_units"),
            F.countDistinct("item_id").cast("bigint").alias("distinct_items"),
        )
    ).scalar()
    days = demand.agg(F.countDistinct("date").cast("bigint")).scalar()
    peak_hour = sales.hourly_demand(totals).filter("is_peak").select("hour").scalar()
    peak_day = sales.weekday_demand(totals).filter("is_peak").select("day_name").scalar()
    by_channel = totals.filter("channel is not null").groupBy("channel").agg(F.sum("line_count").alias("line_count"))
    channel = by_channel.orderBy(F.desc("line_count"), "channel").limit(1).select("channel").scalar()
    return spark.range(1).select(
        best["item_id"].alias("best_seller_id"),
        best["item_name"].alias("best_seller_name"),
        best["total_quantity"].alias("best_seller_units"),
        volume["total_units"].alias("total_units"),
        volume["distinct_items"].alias("distinct_items"),
        days.alias("sale_days"),
        peak_hour.alias("peak_hour"),
        peak_day.alias("peak_day"),
        channel.alias("dominant_channel"),
    )


HEADLINE_FACTS_SQL = f"""
WITH d AS ({dm.DAILY_DEMAND_SQL}), best AS ({rankings.best_sellers_sql(1)}),
h AS ({sales.HOURLY_DEMAND_SQL}), w AS ({sales.WEEKDAY_DEMAND_SQL}), ch AS ({sales.CHANNEL_MIX_SQL})
SELECT (SELECT item_id FROM best) AS best_seller_id, (SELECT item_name FROM best) AS best_seller_name,
  (SELECT total_quantity FROM best) AS best_seller_units,
  (SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM d) AS total_units,
  (SELECT CAST(COUNT(DISTINCT item_id) AS BIGINT) FROM d) AS distinct_items,
  (SELECT CAST(COUNT(DISTINCT date) AS BIGINT) FROM d) AS sale_days,
  (SELECT hour FROM h WHERE is_peak) AS peak_hour, (SELECT day_name FROM w WHERE is_peak) AS peak_day,
  (SELECT channel FROM ch WHERE is_dominant) AS dominant_channel
"""


def headline_facts(spark: SparkSession, folder: str) -> DataFrame:
    return headline_facts_from(common.clean_lines(spark, folder), common.names(spark, folder))


# Profit and loss ------------------------------------------------------------------------------

def _line_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.line_pnl(common.clean_lines(spark, folder))


def _item_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.item_pnl(_line_pnl(spark, folder))


def line_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return _line_pnl(spark, folder)


def pnl_overall(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pnl_overall(_line_pnl(spark, folder))


def item_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return _item_pnl(spark, folder)


def top_profit_items(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.top_profit_items(_item_pnl(spark, folder))


def low_margin_items(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.low_margin_items(_item_pnl(spark, folder))


def high_margin_items(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.high_margin_items(_item_pnl(spark, folder))


def loss_making_items(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.loss_making_items(_item_pnl(spark, folder))


def margin_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.margin_distribution(_item_pnl(spark, folder))


def pricing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pricing_alerts(margin_distribution(spark, folder))


def performance_bands(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.performance_bands(_item_pnl(spark, folder), 35, 42, 48)


FORMAT_MONEY_COLUMNS_SQL = f"""
SELECT item_id, title, {money_text_sql('revenue')} AS revenue_text, {money_text_sql('cost')} AS cost_text,
  {money_text_sql('profit')} AS profit_text
FROM ({pnl.ITEM_PNL_SQL}) i
"""


def format_money_columns(spark: SparkSession, folder: str, currency: str = "DKK") -> DataFrame:
    ip = _item_pnl(spark, folder)
    return ip.select(
        "item_id",
        "title",
        money_text("revenue", currency).alias("revenue_text"),
        money_text("cost", currency).alias("cost_text"),
        money_text("profit", currency).alias("profit_text"),
    )


# Waste and stock-out KPIs ---------------------------------------------------------------------

def waste_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.waste_risk_tiers(common.demand(spark, folder))


def _demand_and_prices(spark: SparkSession, folder: str):
    """Daily demand and per-item price facts from one aggregation of the clean lines, read once."""
    item_day = stored(dm.daily_demand(common.clean_lines(spark, folder), *kpis.line_price_facts()), "item-days")
    demand = item_day.select("date", "item_id", "quantity")
    prices = item_day.groupBy("item_id").agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue_base").alias("revenue_base"),
    )
    return demand, prices


def _risk(spark: SparkSession, folder: str) -> DataFrame:
    demand, prices = _demand_and_prices(spark, folder)
    return kpis.waste_risk(kpis.waste_risk_tiers(demand), item_prices=prices)


def waste_risk(spark: SparkSession, folder: str) -> DataFrame:
    return _risk(spark, folder)


def waste_avoided(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.waste_avoided(_risk(spark, folder))


def stockout_risk(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.stockout_risk(common.demand(spark, folder), 1.0)


def inventory_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.inventory_efficiency(waste_risk_tiers(spark, folder))


def revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    demand, prices = _demand_and_prices(spark, folder)
    avoided = kpis.waste_avoided(kpis.waste_risk(kpis.waste_risk_tiers(demand), item_prices=prices))
    return kpis.revenue_impact(None, avoided, item_prices=prices)


def inventory_alerts(spark: SparkSession, folder: str) -> DataFrame:
    demand = stored(common.demand(spark, folder), "daily-demand")
    return kpis.inventory_alerts(kpis.inventory_efficiency(kpis.waste_risk_tiers(demand)), kpis.stockout_risk(demand, 1.0))


def percent_change(spark: SparkSession, folder: str) -> DataFrame:
    weekly = dm.resample_demand_by_group(common.clean_lines(spark, folder), "W")
    return week_over_week(weekly)


def weekly_percent_change_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each item's weekly units in each store; lines without a valid store are left out."""
    keys = ("item_id", "place_id")
    lines = common.clean_lines(spark, folder).filter(F.col("place_id").isNotNull())
    return week_over_week(dm.resample_demand_by_group(lines, "W", keys), keys)


def weekend_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return _weekend_uplift(common.demand(spark, folder))
