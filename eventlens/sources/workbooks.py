"""Spreadsheet workbooks (XLSX) as a table: the first sheet, first row as header.

Files are read with the ``binaryFile`` source and decoded inside
``mapInPandas`` tasks, one workbook per row, with ``zipfile`` and
``ElementTree`` from the standard library.  A sheet is read row by row, so a
task holds a workbook's file and its shared strings, but never all its cells.
Cells come out as text and are cast to the declared schema by Spark afterwards.
"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
#: Rows that are handed to Spark at a time.
BATCH_ROWS = 10_000


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C12``."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(book: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements named ``tag`` of a part of the workbook, each dropped after use."""
    above: list[ET.Element] = []
    with book.open(path) as part:
        for event, element in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == tag:
                yield element
                if above:
                    above[-1].remove(element)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in _elements(book, "xl/sharedStrings.xml", f"{MAIN}si")]


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = next(workbook.iter(f"{MAIN}sheet"))
    rel_id = first.get(f"{REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def iterate_rows(data: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (None for empty cells), one at a time."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        strings = _shared_strings(book)
        for row in _elements(book, _first_sheet_path(book), f"{MAIN}row"):
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(row.iter(f"{MAIN}c")):
                ref = c.get("r")
                idx = column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{MAIN}v")
                if kind == "s":
                    value = strings[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{MAIN}t"))
                else:
                    value = v.text if v is not None else None
                cells[idx] = value
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def sheet_rows(data: bytes) -> list[list[str | None]]:
    """All rows of the first sheet."""
    return list(iterate_rows(data))


def _decoder(columns: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = iterate_rows(bytes(content))
                header = next(rows, [])
                where = [header.index(name) if name in header else None for name in columns]
                while part := list(itertools.islice(rows, BATCH_ROWS)):
                    cells = [[r[i] if i is not None and i < len(r) else None for i in where] for r in part]
                    yield pd.DataFrame(cells, columns=list(columns), dtype=object)

    return run


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], schema: str) -> DataFrame:
    """The first sheet of every workbook, cast to ``schema`` (column names from the header row)."""
    fields = [f.strip().split() for f in schema.split(",")]
    names = [f[0] for f in fields]
    files = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    text = files.select("content").mapInPandas(_decoder(names), ", ".join(f"`{n}` string" for n in names))
    return text.select(*[F.col(n).try_cast(t).alias(n) for n, t in fields])
