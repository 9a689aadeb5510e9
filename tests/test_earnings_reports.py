"""Reports on the affiliate earnings against SQL over the tables that they build on."""

import duckdb
import pytest
from sqlcheck import rows_of, spark_rows, tables_dir

from feedkiln.plans import earnings as er
from feedkiln.plans import sales_files as sf

YEAR_TO_DATE = """
    WITH sales AS (SELECT * FROM stg WHERE shipped_date IS NOT NULL),
    running AS (SELECT folder, max(refresh_date) AS r FROM sales WHERE year(shipped_date) = year(refresh_date) GROUP BY 1),
    years AS (
        SELECT folder, year(shipped_date) AS year, coalesce(sum(qty_shipped) FILTER (NOT is_return), 0) AS shipped,
               coalesce(sum(qty_shipped) FILTER (is_return), 0) AS returned, coalesce(sum(revenue_usd), 0) AS revenue,
               coalesce(sum(commission_usd), 0) AS commission
        FROM sales JOIN running USING (folder)
        WHERE shipped_date < r AND (month(shipped_date), day(shipped_date)) < (month(r), day(r)) GROUP BY 1, 2)
    SELECT y.*, b.commission FROM years y LEFT JOIN years b ON b.folder = y.folder AND b.year = y.year - 1"""

RESTATEMENTS = """
    WITH files AS (
        SELECT folder, data_year, refresh_date, min(file_name) AS source_csv FROM ledger GROUP BY 1, 2, 3),
    steps AS (
        SELECT *, lag(refresh_date) OVER w AS previous, lag(source_csv) OVER w AS older FROM files
        WINDOW w AS (PARTITION BY folder, data_year ORDER BY refresh_date)),
    sums AS (
        SELECT folder, source_csv, CAST(nullif(left(date_shipped, 10), '') AS DATE) AS day, nullif(product_asin, '') AS asin,
               coalesce(sum(CAST(nullif(revenue, '') AS DECIMAL(10, 2))), 0) AS revenue,
               coalesce(sum(CAST(nullif(commission, '') AS DECIMAL(10, 2))), 0) AS commission
        FROM raw GROUP BY 1, 2, 3, 4),
    sides AS (
        SELECT s.folder, data_year, s.refresh_date, previous, day, asin, 0 AS rb, revenue AS ra, 0 AS cb, commission AS ca
        FROM steps s JOIN sums USING (folder, source_csv) WHERE previous IS NOT NULL
        UNION ALL
        SELECT s.folder, data_year, s.refresh_date, previous, day, asin, revenue, 0, commission, 0
        FROM steps s JOIN sums x ON x.folder = s.folder AND x.source_csv = older)
    SELECT folder, data_year, refresh_date, previous, day, asin, sum(rb), sum(ra), sum(cb), sum(ca)
    FROM sides GROUP BY ALL HAVING sum(rb) <> sum(ra) OR sum(cb) <> sum(ca)"""

LIFT = """
    WITH daily AS (SELECT day, sum(clicks) AS clicks, sum(commission_usd) AS commission FROM funnel GROUP BY 1)
    SELECT youtube_id, published_day,
           count(day) FILTER (day < published_day), count(day) FILTER (day >= published_day),
           coalesce(sum(clicks) FILTER (day < published_day), 0), coalesce(sum(clicks) FILTER (day >= published_day), 0),
           coalesce(sum(commission) FILTER (day < published_day), 0), coalesce(sum(commission) FILTER (day >= published_day), 0)
    FROM videos LEFT JOIN daily ON day BETWEEN published_day - 7 AND published_day + 6 GROUP BY 1, 2"""


@pytest.fixture(scope="module")
def tables(spark):
    folder = tables_dir("sf0.01")
    root = sf.first_load(spark, folder, ["commissions"])[0]
    con = duckdb.connect()
    for name, table in {
            "stg": er.publish_commissions(spark, root), "raw": sf.read_raw_sales(spark, root, "commissions"),
            "ledger": sf.Warehouse(spark, root, sf.FILE_LEDGER).ledger(), "videos": er.published_days(spark, folder),
            "funnel": er.sales_funnel_by_day(spark, folder)}.items():
        con.register(name, table.toArrow())
    return con


@pytest.mark.parametrize("job, sql", [(er.earnings_year_to_date, YEAR_TO_DATE), (er.commission_restatements, RESTATEMENTS),
                                      (er.video_sales_lift, LIFT)])
def test_equals_sql(spark, tables, job, sql):
    found = spark_rows(job(spark, tables_dir("sf0.01")))[1]
    assert found and found == rows_of(tables.execute(sql).fetchdf())
