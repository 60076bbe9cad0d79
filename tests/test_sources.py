import json
import os
import tempfile

from pyspark.sql import functions as F

from churnkit.plans import files
from churnkit.schema import ACCOUNT_COLUMNS
from churnkit.sources import csv_lines

HEADER = ",".join(ACCOUNT_COLUMNS)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _made_up_files(spark):
    # Made-up export lines: BOM, carriage returns, quoting, short and long lines.
    rows = [
        ("a.csv", 1, "\ufeff" + HEADER + "\r"),
        ("a.csv", 2, '101,"O\'Neil, Jr",600,Valmora,Male,40,3,0,1,1,0,5000,0,3\r'),
        ("a.csv", 3, '102,"Say ""hi""",,"", ,41,4,1.5,2,0,1,6000,1,\r'),
        ("a.csv", 4, "103,Short,700\r"),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, HEADER + "\r"),
        ("a.csv", 7, "104,Long,1,2,3,4,5,6,7,8,9,10,11,12,13,14\r"),
        ("a.csv", 8, "x105,Bad,1,2,3,4,5,6,7,8,9,10,11,12"),
        ("b.csv", 1, "CustomerId,Name"),
        ("b.csv", 2, "201,Elsewhere"),
    ]
    return _lines(spark, rows)


def test_scan_text(spark):
    got = {(r.file_name, r.line_no): r for r in csv_lines.scan_text(_made_up_files(spark)).collect()}
    assert ("a.csv", 5) not in got and ("a.csv", 6) not in got and ("a.csv", 1) not in got
    r2 = got[("a.csv", 2)]
    assert r2.Surname == "O'Neil, Jr" and r2.RecentSatisfactionScore == "3"
    r3 = got[("a.csv", 3)]
    assert r3.Surname == 'Say "hi"' and r3.CreditScore is None and r3.Geography == ""
    assert r3.Gender == " " and r3.RecentSatisfactionScore is None
    r4 = got[("a.csv", 4)]
    assert r4.CreditScore == "700" and r4.Geography is None and r4.RecentSatisfactionScore is None
    assert got[("a.csv", 7)].RecentSatisfactionScore == "12"


def test_ingest_quarantines(spark):
    landing, quarantine = csv_lines.ingest(_made_up_files(spark))
    keys = sorted((r.file_name, r.line_no) for r in landing.collect())
    assert keys == [("a.csv", 2), ("a.csv", 3)]
    assert dict(((r.file_name, r.line_no), r.reason) for r in quarantine.collect()) == {
        ("a.csv", 4): "field_count", ("a.csv", 7): "field_count", ("a.csv", 8): "bad_key",
        ("b.csv", 1): "bad_header", ("b.csv", 2): "bad_header"}
    assert landing.schema["CustomerId"].dataType.simpleString() == "bigint"


def test_typed_and_inferred(spark):
    rows = [("c.csv", 1, HEADER),
            ("c.csv", 2, "1,A, 7 ,X,M,_,3,1e3,2,1,0,12.5,0,4"),
            ("c.csv", 3, "2,B,8,Y,F,40,4,+2.5,NaN,0,1,7,1,5")]
    typed = {r.CustomerId: r for r in csv_lines.scan_typed(_lines(spark, rows)).collect()}
    assert typed[1].CreditScore == 7 and typed[1].Age is None and typed[1].Balance is None
    assert typed[2].Balance == 2.5 and typed[2].NumOfProducts is None
    inferred = csv_lines.scan_inferred(_lines(spark, rows))
    types = dict((f.name, f.dataType.simpleString()) for f in inferred.schema.fields)
    assert types["CustomerId"] == "bigint" and types["Balance"] == "double"
    assert types["CreditScore"] == "string" and types["Age"] == "string"
    assert types["EstimatedSalary"] == "double" and types["Exited"] == "bigint"


def test_json_records(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "json")
    rec = files.json_records(spark, small_dir, out_dir=out)
    from churnkit.plans.accounts import accounts
    src = {r.CustomerId: r.asDict() for r in accounts(spark, small_dir).collect()}
    for r in rec.collect():
        obj = json.loads(r.record)
        assert list(obj) == ACCOUNT_COLUMNS
        assert obj == src[r.CustomerId]
    assert spark.read.json(out).count() == len(src)
