import io
import os
import zipfile

import pandas as pd
import pytest

from eventlens.plans import community, trips
from eventlens.sources import workbooks
from eventlens.sources.catalog import list_tables, save_managed_table
from eventlens.sources.files import csv_to_parquet, read_by_extension, read_delimited, write_csv
from eventlens.sources.workbooks import sheet_rows
from tests.oracle import assert_same

SCHEMA = "name string, n bigint, x double"


def _xlsx(rows):
    """A tiny workbook with inline strings, built here for the test."""
    def cell(r, c, v):
        ref = f"{chr(65 + c)}{r}"
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v!r}</v></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    body = "".join(f'<row r="{i}">' + "".join(cell(i, c, v) for c, v in enumerate(row)) + "</row>"
                   for i, row in enumerate(rows, start=1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                      '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_mixed_files_by_extension(spark, tmp_path):
    rows = [("Hà Nội  ", 1, 1.5), (None, 2, None), ("", 3, 2.25)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, str(tmp_path / "a"))
    folder = tmp_path / "in"
    folder.mkdir()
    for i, name in enumerate(sorted(os.listdir(tmp_path / "a"))):
        if name.endswith(".csv"):
            os.rename(tmp_path / "a" / name, folder / f"part{i}.CSV")
    (folder / "book.XLSX").write_bytes(_xlsx([["name", "n", "x"], ["Huế ", 4, 0.1], [None, 5, None]]))
    got = sorted(map(tuple, read_by_extension(spark, str(folder), SCHEMA).collect()), key=lambda r: r[1])
    assert got == [("Hà Nội  ", 1, 1.5), (None, 2, None), ("", 3, 2.25), ("Huế ", 4, 0.1), (None, 5, None)]
    (folder / "notes.txt").write_text("x")
    with pytest.raises(ValueError):
        read_by_extension(spark, str(folder), SCHEMA)


def test_sheet_rows_keeps_positions():
    rows = sheet_rows(_xlsx([["a", None, "c"], [1, 2]]))
    assert rows == [["a", None, "c"], ["1", "2"]]


def test_sheets_are_decoded_in_parts(monkeypatch):
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 10)
    book = _xlsx([["n", "name"], *[[i, f"row {i}"] for i in range(25)]])
    parts = list(workbooks._decoder(["name", "n"])(iter([pd.DataFrame({"content": [book, book]})])))
    assert [len(part) for part in parts] == [10, 10, 5] * 2
    assert pd.concat(parts[:3]).values.tolist() == [[f"row {i}", str(i)] for i in range(25)]


def test_csv_round_trip_and_refusal(spark, tmp_path, sf001):
    src = str(tmp_path / "trips.csv")
    write_csv(trips.read_trips(spark, sf001), src)
    dst = csv_to_parquet(spark, src, str(tmp_path / "pq"), trips.TRIPS_SCHEMA)
    assert_same(spark.read.parquet(dst), sf001, trips.TRIPS_AS_STORED_SQL)
    with pytest.raises(ValueError):
        csv_to_parquet(spark, str(tmp_path / "trips.parquet"), str(tmp_path / "never"), trips.TRIPS_SCHEMA)
    assert not os.path.exists(tmp_path / "never")


def test_headerless_lines(spark, tmp_path):
    p = tmp_path / "people.txt"
    p.write_text("0,Will,33,385\n1,Jean,26,2\n2,Hugh,bad,221\n")
    df = read_delimited(spark, str(p), [(2, "age", "int"), (3, "friends", "int")], width=4)
    assert [tuple(r) for r in df.collect()] == [(33, 385), (26, 2), (None, 221)]


@pytest.mark.parametrize("job", ["publish_trip_table_job", "managed_trip_table_job"])
def test_trip_tables_rerun(spark, sf001, job):
    first = getattr(trips, job)(spark, sf001)
    assert_same(first, sf001, trips.TRIPS_AS_STORED_SQL)
    second = getattr(trips, job)(spark, sf001)
    assert_same(second, sf001, trips.TRIPS_AS_STORED_SQL)


def test_managed_table_listing(spark, sf001, tmp_path):
    save_managed_table(spark.range(3), "listing_db", "t", str(tmp_path / "wh"))
    assert "t" in list_tables(spark, "listing_db")


def test_monthly_load_replaces_only_its_month(spark, sf001, tmp_path):
    target = str(tmp_path / "by_month")
    src = trips.read_trips(spark, sf001)
    jan = trips.monthly_load(src, target, "2021-01").count()
    feb = trips.monthly_load(src, target, "2021-02").count()
    again = trips.monthly_load(src, target, "2021-01")
    assert again.count() == jan
    assert spark.read.parquet(target).groupBy("month").count().count() == 2
    assert spark.read.parquet(target).where("month = '2021-02'").count() == feb
    assert_same(again, sf001, trips.MONTHLY_TRIP_LOAD_SQL)


def test_bucketed_count_has_no_exchange_on_answers(spark, sf001):
    out = community.busy_threads_job(spark, sf001)
    plan = out._jdf.queryExecution().executedPlan().toString()
    counted = [line for line in plan.splitlines() if "parent_id" in line and "Exchange" in line]
    assert not counted, plan


def test_collection_export_round_trip(spark, sf001, tmp_path):
    from eventlens.sources.files import read_collection, write_json

    questions = community.read_questions(spark, sf001)
    path = write_json(questions, str(tmp_path / "questions_export"))
    back = read_collection(spark, community.QUESTIONS_SCHEMA, path=path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, questions.collect()))
    normalized = community.normalize_questions(back)
    assert normalized.where("owner_user_id IS NULL").count() == questions.where("owner_user_id = 'NA'").count()
