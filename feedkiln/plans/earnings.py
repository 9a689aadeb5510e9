"""What the affiliate sales earned, alone and next to the video feed."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkiln.functions.casts import leading_date, strict_int
from feedkiln.functions.days import report_day
from feedkiln.operators.casting import ColumnSpec, cast_and_rename, column_sql
from feedkiln.plans import sales_files as sf
from feedkiln.plans.video_staging import stg_daily_video
from feedkiln.session import stored
from feedkiln.sources.warehouse import COMMITS, Warehouse
from feedkiln.tables import read_table

COMMISSION_SPEC = [
    ColumnSpec("folder", "folder"),
    ColumnSpec("shipped_date", "date_shipped", "date"),
    *[ColumnSpec(c, c) for c in ("category_name", "product_name", "product_asin", "seller",
                                 "associate_tracking_id", "device_type")],
    ColumnSpec("unit_price", "unit_price", "money"),
    ColumnSpec("qty_shipped", "qty_shipped", "int"),
    ColumnSpec("is_return", "is_return", "flag"),
    ColumnSpec("revenue_usd", "revenue", "money"),
    ColumnSpec("commission_usd", "commission", "money"),
    ColumnSpec("source_csv", "source_csv"),
    ColumnSpec("refresh_date", "refresh_date", "keep"),
]
#: Days after publication, the first one included, in which launches are compared.
LAUNCH_DAYS = 28


def publish_commissions(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Publish the view ``stg_commissions`` over a warehouse of sales reports.

    It holds the newest loaded refresh of each account and data year, cast strictly, with
    empty text as NULL. Every query of the view sees what is loaded by then.
    """
    Warehouse(spark, warehouse_root, sf.FILE_LEDGER).declare("commissions", sf.raw_schema("commissions"))
    raw = [f"nullif(`{c.source}`, '') AS `{c.source}`" for c in COMMISSION_SPEC
           if c.source not in ("date_shipped", "refresh_date")]
    table, ledger = (os.path.join(warehouse_root, t).replace("`", "``") for t in ("commissions", COMMITS))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW stg_commissions AS
        WITH ranked AS (
            SELECT folder AS account, file_name, load_id AS load, row_number() OVER (
                PARTITION BY folder, data_year ORDER BY refresh_date DESC, file_name) AS place
            FROM parquet.`{ledger}` WHERE target_table = 'commissions'),
        current AS (
            SELECT {", ".join(raw)}, refresh_date,
                   nullif(left(date_shipped, 10), '') AS date_shipped
            FROM parquet.`{table}` LEFT SEMI JOIN ranked
            ON place = 1 AND folder = account AND source_csv = file_name AND load_id = load)
        SELECT {", ".join(map(column_sql, COMMISSION_SPEC))} FROM current""")
    return spark.table("stg_commissions")


def stg_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging model of the affiliate commissions, after loading the report files."""
    return publish_commissions(spark, sf.first_load(spark, tables_dir, ["commissions"])[0])


def _total(value: Column, kind: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def _sales() -> list[Column]:
    shipped, returned = (F.when(F.col("is_return") == r, F.col("qty_shipped")) for r in (False, True))
    return [_total(shipped, "bigint").alias("items_shipped"),
            _total(returned, "bigint").alias("items_returned"),
            *[_total(F.col(c), "decimal(20,2)").alias(c) for c in ("revenue_usd", "commission_usd")]]


def product_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by the commission they earned over all accounts.

    Products are dealt over tasks by ranges of commission, so that no task ranks them all:
    a rank is the place within its range plus the number of products in higher ranges.
    """
    products = (stg_commissions(spark, tables_dir).where("product_asin is not null")
                .groupBy("product_asin").agg(F.max("product_name").alias("product_name"), *_sales()))
    dealt = stored(products.repartitionByRange(F.desc("commission_usd"))
                   .withColumn("range", F.spark_partition_id()), "product-earnings")
    higher = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    above = dealt.groupBy("range").count().select(
        "range", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"))
    place = F.rank().over(Window.partitionBy("range").orderBy(F.desc("commission_usd")))
    return (dealt.withColumn("place", place).join(above, "range")
            .select(*products.columns, (F.col("place") + F.col("above")).alias("earnings_rank")))


def sales_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day: clicks, ordered, shipped and returned items, and earnings."""
    root = sf.first_load(spark, tables_dir)[0]
    parts = [publish_commissions(spark, root).withColumnRenamed("shipped_date", "day")]
    for table, date, count, name in (("orders", "order_date", "qty_ordered", "items_ordered"),
                                     ("daily_clicks", "snapshot_date", "daily_clicks", "clicks")):
        rows = sf.newest_rows(spark, root, table).withColumn(count, F.nullif(count, F.lit("")))
        parts.append(rows.select("folder", leading_date(date).alias("day"), strict_int(count).alias(name)))
    both = parts[1].unionByName(parts[2], allowMissingColumns=True)
    return (parts[0].unionByName(both, allowMissingColumns=True).where("day is not null")
            .groupBy("folder", "day").agg(*[_total(F.col(c), "bigint").alias(c)
                                            for c in ("clicks", "items_ordered")], *_sales()))


def channel_income_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income of the channel from video advertising and affiliate commissions."""
    money = "decimal(20,2)"
    videos = (stg_daily_video(spark, tables_dir).where("video_id is not null and activity_date is not null")
              .groupBy(F.trunc("activity_date", "month").alias("month"))
              .agg(_total(F.col("views"), "bigint").alias("views"),
                   _total(F.col("ad_revenue_usd"), money).alias("ad_revenue_usd")))
    sales = (stg_commissions(spark, tables_dir).where("shipped_date is not null")
             .groupBy(F.trunc("shipped_date", "month").alias("month"))
             .agg(_total(F.col("commission_usd"), money).alias("commission_usd")))
    total = F.coalesce("ad_revenue_usd", F.lit(0)) + F.coalesce("commission_usd", F.lit(0))
    return videos.join(sales, "month", "full").withColumn("total_usd", total.cast(money))


def earnings_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's earnings of the running year next to the same part of earlier years.

    An account's running year ends the day before its newest refresh that holds sales of the
    refresh's own year.
    """
    sales = stg_commissions(spark, tables_dir).where("shipped_date is not null")
    running = sales.where(F.year("shipped_date") == F.year("refresh_date")).groupBy("folder").agg(
        F.max("refresh_date").alias("until"))
    in_part = (F.col("shipped_date") < F.col("until")) & (
        F.date_format("shipped_date", "MM-dd") < F.date_format("until", "MM-dd"))
    years = (sales.join(running, "folder").where(in_part)
             .groupBy("folder", F.year("shipped_date").alias("year")).agg(*_sales()))
    before = Window.partitionBy("folder").orderBy("year")
    is_next = F.lag("year").over(before) == F.col("year") - 1
    return years.withColumn("previous_commission_usd", F.when(is_next, F.lag("commission_usd").over(before)))


def commission_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each refresh of an account's year changed in the earnings that were booked before.

    A refresh's sums count once as its own and once, as those before, for the refresh that
    follows it, so one aggregation compares them all.
    """
    root = sf.first_load(spark, tables_dir, ["commissions"])[0]
    year = ["folder", "data_year"]
    files = Warehouse(spark, root, sf.FILE_LEDGER).ledger().groupBy(*year, "refresh_date").agg(
        F.min("file_name").alias("source_csv"))
    order = Window.partitionBy(*year).orderBy("refresh_date")
    files = stored(files.withColumns({"previous": F.lag("refresh_date").over(order),
                                      "next": F.lead("refresh_date").over(order)}), "refreshes")
    rows = sf.read_raw_sales(spark, root, "commissions").drop("refresh_date").join(files, ["folder", "source_csv"])
    used = {c.source: c for c in COMMISSION_SPEC if c.name in ("shipped_date", "product_asin", "revenue_usd", "commission_usd")}
    texts = {c: F.nullif(F.left(c, F.lit(10)) if c == "date_shipped" else F.col(c), F.lit("")) for c in used}
    keep = [*year, "refresh_date", "previous", "next"]
    typed = cast_and_rename(rows.withColumns(texts), [*[ColumnSpec(c, c, "keep") for c in keep], *used.values()])
    item = ["shipped_date", "product_asin"]
    money = ("revenue_usd", "commission_usd")
    sums = typed.groupBy(*keep, *item).agg(*[_total(F.col(c), "decimal(20,2)").alias(c) for c in money])
    none = F.lit(0).cast("decimal(20,2)")
    names = [f"{c[:-4]}_{side}_usd" for c in money for side in ("before", "after")]
    sides = [sums.where(f"{other} is not null").select(
        *year, F.col(at).alias("refresh_date"), F.col(previous).alias("previous_refresh_date"), *item,
        *[(F.col(c) if side == own else none).alias(f"{c[:-4]}_{side}_usd") for c in money for side in ("before", "after")])
        for own, at, previous, other in (("after", "refresh_date", "previous", "previous"),
                                         ("before", "next", "refresh_date", "next"))]
    both = sides[0].unionByName(sides[1]).groupBy(*year, "refresh_date", "previous_refresh_date", *item).agg(
        *[F.sum(c).cast("decimal(20,2)").alias(c) for c in names])
    return both.where("revenue_before_usd <> revenue_after_usd or commission_before_usd <> commission_after_usd")


def published_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(youtube_id, published_day) of the videos in the seed list with a time of publication."""
    return (read_table(spark, tables_dir, "channel_videos").groupBy("youtube_id")
            .agg(F.min("published_at").alias("published")).where("published is not null")
            .select("youtube_id", report_day("published").alias("published_day")))


def video_sales_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affiliate clicks and commission in the week from each video's publication and before it."""
    daily = sales_funnel_by_day(spark, tables_dir).groupBy("day").agg(
        F.sum("clicks").alias("clicks"), F.sum("commission_usd").alias("commission"))
    videos = published_days(spark, tables_dir)
    # Each video asks for the totals of 14 days.
    days = videos.select("*", F.explode(F.sequence(F.lit(-7), F.lit(6))).alias("offset")).withColumn(
        "day", F.date_add("published_day", F.col("offset")))
    found = days.join(daily, "day", "left")
    sides = {"before": F.col("offset") < 0, "after": F.col("offset") >= 0}
    return found.groupBy("youtube_id", "published_day").agg(
        *[F.count_if(s & F.col("clicks").isNotNull()).alias(f"days_{n}") for n, s in sides.items()],
        *[_total(F.when(s, F.col("clicks")), "bigint").alias(f"clicks_{n}") for n, s in sides.items()],
        *[_total(F.when(s, F.col("commission")), "decimal(20,2)").alias(f"commission_{n}_usd") for n, s in sides.items()])


def video_launch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each video reached in its first 28 days; videos without reports are kept."""
    seeds = published_days(spark, tables_dir)
    days = stg_daily_video(spark, tables_dir)
    age = F.datediff("activity_date", "published_day")
    launched = seeds.join(days, (F.col("video_id") == F.col("youtube_id"))
                          & age.between(0, LAUNCH_DAYS - 1), "left")
    gained, lost = (_total(F.col(f"subscribers_{c}"), "bigint") for c in ("gained", "lost"))
    return launched.groupBy("youtube_id", "published_day").agg(
        F.count_distinct("activity_date").alias("days_reported"),
        *[_total(F.col(c), "bigint").alias(c) for c in ("views", "minutes_watched")],
        _total(F.col("ad_revenue_usd"), "decimal(20,2)").alias("ad_revenue_usd"),
        (gained - lost).alias("net_subscribers"))
