"""The report registry: which reports exist, where they load, and their allowed columns.

Values here must match the producers' report formats exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

# Video analytics source: name of the source folder in the landing area.
VIDEO_SOURCE = "youtubeanalytics_v2"

# Business columns of the time-based report, as the analytics API names them.
DAILY_VIDEO_COLUMNS = [
    "comments", "day", "dislikes", "engagedViews", "estimatedMinutesWatched",
    "estimatedRevenue", "likes", "shares", "subscribersGained", "subscribersLost",
    "video_id", "views",
]
# Business columns of the device-type report.
DEVICE_VIDEO_COLUMNS = [
    "day", "deviceType", "engagedViews", "estimatedMinutesWatched", "video_id", "views",
]
# Accepted device categories of the device-type report.
ACCEPTED_DEVICES = ["DESKTOP", "GAME_CONSOLE", "MOBILE", "TABLET", "TV", "UNKNOWN_PLATFORM"]

# Report name -> raw table that receives it.
VIDEO_REPORTS = {
    "report-timebased": "video_daily_raw",
    "report-devicetype": "video_device_raw",
}
VIDEO_REPORT_COLUMNS = {
    "report-timebased": DAILY_VIDEO_COLUMNS,
    "report-devicetype": DEVICE_VIDEO_COLUMNS,
}

# Count columns of the raw video tables (text that must hold 32-bit integers).
DAILY_COUNT_COLUMNS = [
    "views", "engagedViews", "estimatedMinutesWatched", "likes", "dislikes", "shares",
    "comments", "subscribersGained", "subscribersLost",
]
DEVICE_COUNT_COLUMNS = ["views", "engagedViews", "estimatedMinutesWatched"]


@dataclass(frozen=True)
class FileReport:
    """One affiliate report: its file-name token, target table and column layout."""

    report_name: str
    target_table: str
    headers: tuple[str, ...]
    columns: tuple[str, ...]
    date_column: str
    date_allows_time: bool

    @property
    def date_position(self) -> int:
        return self.columns.index(self.date_column)


# Affiliate reports: header names in file order and the snake_case names bound by position.
FILE_REPORTS = {
    "Fee-Earnings": FileReport(
        "Fee-Earnings", "commissions",
        ("Category", "Name", "ASIN", "Seller", "Tracking ID", "Date Shipped", "Price($)",
         "Items Shipped", "Returns", "Revenue($)", "Ad Fees($)", "Device Type Group"),
        ("category_name", "product_name", "product_asin", "seller", "associate_tracking_id",
         "date_shipped", "unit_price", "qty_shipped", "is_return", "revenue", "commission",
         "device_type"),
        "date_shipped", True),
    "Fee-Orders": FileReport(
        "Fee-Orders", "orders",
        ("Category", "Name", "ASIN", "Date", "Qty", "Price($)", "Link Type", "Tag",
         "Indirect Sales", "Device Type Group"),
        ("category_name", "product_name", "product_asin", "order_date", "qty_ordered",
         "unit_price", "link_type", "associate_tracking_id", "indirect_sale", "device_type"),
        "order_date", True),
    "Fee-DailyTrends": FileReport(
        "Fee-DailyTrends", "daily_clicks",
        ("Date", "Clicks", "Items Ordered (Amazon)", "Items Ordered (3rd Party)",
         "Total Items Ordered", "Conversion"),
        ("snapshot_date", "daily_clicks", "qty_ordered_amz", "qty_ordered_other",
         "qty_ordered_all", "conversion_rate_pct"),
        "snapshot_date", False),
}

REPORT_BY_TABLE = {r.target_table: r for r in FILE_REPORTS.values()}
