import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedkiln.plans import sales_files as sf
from feedkiln.sources.report_dirs import list_report_folders, read_report_lines

HEADER = ("Category,Name,ASIN,Seller,Tracking ID,Date Shipped,Price($),Items Shipped,Returns,"
          "Revenue($),Ad Fees($),Device Type Group")


def make_folder():
    """Two made-up account folders of report files, including malformed ones."""
    root = tempfile.mkdtemp(prefix="landing-")
    a, b = os.path.join(root, "acct-a"), os.path.join(root, "acct-b")
    os.makedirs(a)
    os.makedirs(b)
    rows = [f"Toys,Kite {i},B{i:09d},Shop,tag-20,2024-01-{1 + i % 28:02d} 10:00:00,5.00,1,0,"
            f"5.00,0.25,DESKTOP" for i in range(500)]
    with open(os.path.join(a, "2024-Fee-Earnings-2025-09-02.csv"), "w", encoding="utf-8") as f:
        f.write("﻿" + HEADER + "\n" + "\n".join(rows) + "\n")
    with open(os.path.join(a, "notes.txt"), "w") as f:
        f.write("not a report\n")
    with open(os.path.join(b, "2024-Fee-Earnings-2025-09-03.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + rows[0] + "\n\n" + rows[1] + "\n")
    return root, len(rows)


def test_listing_and_line_numbers_survive_block_splits(spark):
    root, n = make_folder()
    listing = list_report_folders(spark, root)
    names = {r["file_name"]: r["folder"] for r in listing.collect()}
    assert set(names) == {"2024-Fee-Earnings-2025-09-02.csv", "notes.txt",
                          "2024-Fee-Earnings-2025-09-03.csv"}
    assert names["notes.txt"].endswith("/acct-a")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_report_lines(spark, [r["file_path"] for r in listing.collect()
                                          if r["file_name"].endswith(".csv")])
        got = {(r["file_path"].rsplit("/", 1)[1], r["line_no"]): r["line"]
               for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = "2024-Fee-Earnings-2025-09-02.csv"
    assert len([k for k in got if k[0] == big]) == n + 1
    assert got[(big, 1)].endswith(HEADER)
    for i in range(n):
        assert got[(big, i + 2)].startswith(f"Toys,Kite {i},")
    small = "2024-Fee-Earnings-2025-09-03.csv"
    assert got[(small, 3)] == ""


def test_loader_runs_on_real_folders(spark):
    root, n = make_folder()
    listing = list_report_folders(spark, root)
    lines = read_report_lines(spark, os.path.join(root, "*", "*.csv"))
    wh = tempfile.mkdtemp(prefix="wh-")
    report = {r["file_path"].rsplit("/", 1)[1]: (r["status"], r["reason"]) for r in
              sf.ingest_report_files(spark, listing, lines, wh, dt.datetime(2025, 9, 5)).collect()}
    assert report == {"2024-Fee-Earnings-2025-09-02.csv": ("loaded", None),
                      "notes.txt": ("rejected", "suffix"),
                      "2024-Fee-Earnings-2025-09-03.csv": ("rejected", "bad_lines")}
    rows = sf.read_raw_sales(spark, wh, "commissions")
    assert rows.count() == n
    assert rows.where(F.col("category_name") == "Toys").count() == n
