import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.dates import month_label, parse_date, parse_timestamp
from eventlens.functions.numbers import clean_number, format_measure, line_discount, safe_ratio, tenths_to_fahrenheit
from eventlens.functions.text import extract_matches, fold_accents, url_host


def one(spark, col, data="x string", rows=(("",),)):
    return [r[0] for r in spark.createDataFrame(list(rows), data).select(col).collect()]


def test_fold_accents_keeps_other_letters(spark):
    rows = [("Đà Nẵng ç",), ("Hưng Đông",), ("Thượng Vĩnh ü",), (None,)]
    assert one(spark, fold_accents("x"), rows=rows) == ["Da Nang ç", "Hung Dong", "Thuong Vinh ü", None]


def test_fold_accents_removes_lone_combining_marks(spark):
    decomposed = "Thành phờ"
    assert one(spark, fold_accents("x"), rows=[(decomposed,)]) == ["Thanh pho"]


def test_numbers(spark):
    assert one(spark, clean_number("x"), rows=[(" - ",), (" 12.5 ",), ("abc",), (None,)]) == [0.0, 12.5, None, None]
    assert one(spark, format_measure(F.col("v"), "F"), "v double", [(12.345,), (-3.1,), (0.125,)]) == ["12.35F", "-3.10F", "0.13F"]
    assert one(spark, tenths_to_fahrenheit("v"), "v double", [(100.0,)]) == [50.0]
    assert one(spark, safe_ratio("a", "b"), "a int, b int", [(1, 0), (1, 4), (None, 2)]) == [None, 0.25, None]
    got = one(spark, line_discount("p", "q", "n"), "p double, q double, n double", [(60.0, 2.0, 100.0), (None, 1.0, 1.0)])
    assert [None if v is None else float(v) for v in got] == [20.0, None]


def test_dates(spark):
    assert one(spark, parse_timestamp("x"), rows=[("2021-10-31 13:49:01",), ("2021-02-30 10:00:00",), ("bad",)]) == [
        dt.datetime(2021, 10, 31, 13, 49, 1), None, None]
    assert one(spark, parse_date("x"), rows=[("2011-03-05T23:59:59Z",), ("NA",)]) == [dt.date(2011, 3, 5), None]
    assert one(spark, month_label(F.col("t")), "t timestamp_ntz", [(dt.datetime(2021, 1, 31, 23, 0),)]) == ["2021-01"]


def test_matches_and_hosts(spark):
    pattern = r"https?://(?:[\p{L}\p{Nd}_.\-]|%[0-9A-Fa-f]{2})+"
    rows = [("see http://a.example/x and https://b%2Dc.Example,https://d...",), (None,)]
    got = one(spark, extract_matches("x", pattern), rows=rows)
    assert got[0] == ["http://a.example", "https://b%2Dc.Example", "https://d..."] and got[1] is None
    assert one(spark, url_host("x"), rows=[("https://b.example",)]) == ["b.example"]
