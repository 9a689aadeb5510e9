import datetime as dt

from sqlcheck import duck, reference_sql

from feedkiln.plans import file_repairs as fr
from feedkiln.plans import sales_files as sf
from feedkiln.registry import FILE_REPORTS

HEADERS = {name: list(report.headers) for name, report in FILE_REPORTS.items()}


def by_hand(folder):
    """The repaired lines, file by file in plain Python."""
    con = duck(folder)
    status = con.execute(reference_sql("ingest_report_files_status")).fetchall()
    found = set()
    for path, table, _, reason, _ in status:
        if reason != "bad_lines":
            continue
        lines = con.execute("select line_no, line from report_lines where file_path = ? order by 1", [path]).fetchall()
        header, rows = lines[0][1].removeprefix("﻿").split(","), [(n, x.split(",")) for n, x in lines[1:] if x]
        wide = [x for _, x in rows if len(x) > len(header)]
        if len(set(header)) < len(header) or any(len(x) < len(header) for _, x in rows) or wide and "Name" not in header:
            continue
        at = header.index("Name") if "Name" in header else 0
        report = next(r for r in FILE_REPORTS.values() if r.target_table == table)
        for n, x in rows:
            more = len(x) - len(header)
            x = x[:at] + [",".join(x[at:at + more + 1])] + x[at + more + 1:] if more else x
            found.add((table, path, n, tuple(x[header.index(h)] if h in header else None for h in report.headers)))
    return found


def test_made_up_files_are_repaired_once_and_wholly(spark, tmp_path):
    clicks, orders = ",".join(HEADERS["Fee-DailyTrends"]), "Name,ASIN,Date"
    texts = {
        "2024-Fee-Orders-2024-02-01.csv": [orders, "Mug, blue, big,B1,2024-01-02", "", "Pen,,2024-01-03", "Pen,,2024-01-03"],
        "2024-Fee-Orders-2024-02-02.csv": [orders, "Mug, blue,B1,2024-01-02", "Pen,B2"],
        "2024-Fee-Orders-2024-02-03.csv": ["Name,Name,Date", "Mug,B1,2024-01-02", ""],
        "2024-Fee-DailyTrends-2024-02-01.csv": [clicks, "2024-01-02,1,2,3,4,5,6"],
        "2024-Fee-Orders-2024-02-04.csv": [orders, "", ""],
        "2024-Fee-Orders-2024-02-05.csv": [orders, "Pen,B1,2024-01-02"],
    }
    day = dt.datetime(2024, 2, 9)
    listing = spark.createDataFrame([(f"f/{n}", "f", n, 9, day) for n in texts],
                                    "file_path string, folder string, file_name string, size_bytes long, modified_at timestamp")
    lines = spark.createDataFrame([(f"f/{n}", i, x) for n, rows in texts.items() for i, x in enumerate(rows, 1)],
                                  "file_path string, line_no int, line string")
    files, _ = fr.repair_files(spark, listing, lines, str(tmp_path), day)
    assert {r.file_name[5:-4]: (r.reason, r.n_rows) for r in files.collect()} == {
        "Fee-Orders-2024-02-01": (None, 3), "Fee-Orders-2024-02-02": ("short_line", 2),
        "Fee-Orders-2024-02-03": ("repeated_header", 1), "Fee-DailyTrends-2024-02-01": ("long_line", 1),
        "Fee-Orders-2024-02-04": (None, 0)}
    rows = [(r.product_name, r.product_asin, r.category_name) for r in sf.read_raw_sales(spark, str(tmp_path), "orders").collect()]
    assert sorted(rows) == [("Mug, blue, big", "B1", None), ("Pen", "", None), ("Pen", "", None)]
    _, again = fr.repair_files(spark, listing, lines, str(tmp_path), day)
    assert again.isEmpty() and sf.read_raw_sales(spark, str(tmp_path), "orders").count() == 3
