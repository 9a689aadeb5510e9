"""Earnings jobs, held against plain Python over the rows that they are built from."""

from collections import defaultdict
from decimal import Decimal

from sqlcheck import tables_dir

from feedkiln.plans import earnings as ea
from feedkiln.plans import sales_files as sf
from feedkiln.plans import video_staging as vs


def test_commissions_and_what_is_built_on_them(spark):
    folder = tables_dir("sf0.001")
    rows = ea.stg_commissions(spark, folder).collect()
    raw = sf.resolve_appended_commissions(spark, folder).collect()
    assert len(rows) == len(raw) > 0
    assert sum(r.qty_shipped or 0 for r in rows) == sum(int(r.qty_shipped or 0) for r in raw)
    assert {r.is_return for r in rows} <= {True, False, None}

    earned, months, days = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    for r in rows:
        if r.product_asin is not None:
            earned[r.product_asin] += r.commission_usd or 0
        if r.shipped_date is not None:
            months[r.shipped_date.replace(day=1)] += r.commission_usd or 0
            days[r.folder, r.shipped_date] += r.commission_usd or 0
    products = ea.product_earnings(spark, folder).collect()
    assert {p.product_asin: (p.commission_usd, p.earnings_rank) for p in products} == {
        k: (v, 1 + sum(o > v for o in earned.values())) for k, v in earned.items()}
    income = ea.channel_income_by_month(spark, folder).collect()
    assert {r.month: r.commission_usd for r in income if r.commission_usd is not None} == months
    assert all(r.total_usd == (r.ad_revenue_usd or 0) + (r.commission_usd or 0) for r in income)

    funnel = ea.sales_funnel_by_day(spark, folder).collect()
    assert len({(r.folder, r.day) for r in funnel}) == len(funnel)
    assert {(r.folder, r.day): r.commission_usd for r in funnel if (r.folder, r.day) in days} == days
    assert sum(r.clicks for r in funnel) > 0 < sum(r.items_ordered for r in funnel)


def test_launches_count_the_first_28_days(spark):
    folder = tables_dir("sf0.001")
    staged = vs.stg_daily_video(spark, folder).collect()
    for video in ea.video_launch_performance(spark, folder).collect():
        own = [r for r in staged if r.video_id == video.youtube_id and r.activity_date
               and 0 <= (r.activity_date - video.published_day).days < 28]
        assert (video.days_reported, video.views) == (
            len({r.activity_date for r in own}), sum(r.views or 0 for r in own))
