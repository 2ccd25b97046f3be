"""File sources and sinks: CSV, headerless delimited text, Parquet, JSON, workbooks.

Readers take a declared schema wherever one is known; schema inference is only
used when the caller passes none (it costs an extra pass over the files).
Writers are parallel: every task writes its own part file.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.sources.workbooks import read_workbooks

# Text forms that survive a CSV round trip without losing microseconds.
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampNTZFormat": NTZ_FORMAT,
    "timestampFormat": LTZ_FORMAT,
}


# Reading: a bare empty field is NULL, a quoted empty field ("") is the empty
# string; the NUL character stands for "no text means NULL" so that the
# default rule (empty text is NULL) does not swallow quoted empty strings.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """CSV with a header row; types from ``schema``, or inferred without one.

    ``multi_line`` is for quoted texts that hold line breaks; each file is then
    read by one task, while files without them are split over many.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_delimited(spark: SparkSession, path: str, fields: Sequence[tuple[int, str, str]], width: int) -> DataFrame:
    """Headerless comma-separated lines; picks typed fields by position.

    ``fields`` lists ``(position, name, type)``; ``width`` is the number of fields per line.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    raw = spark.read.schema(schema).option("quote", "").csv(path)
    return raw.select(*[F.col(f"_c{pos}").try_cast(typ).alias(name) for pos, name, typ in fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header and no index column; returns the folder written."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON Lines, one record per row."""
    df.write.mode(mode).option("timestampNTZFormat", NTZ_FORMAT).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """JSON Lines (or JSON array files with ``multi_line``) with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("multiLine", str(multi_line).lower())
        .option("timestampNTZFormat", NTZ_FORMAT)
        .json(path)
    )


def read_collection(spark: SparkSession, schema: StructType | str, path: str | None = None, **options: str) -> DataFrame:
    """A document collection as a table with a declared schema.

    With ``path`` the collection is an exported JSON Lines folder; otherwise the
    options go to a document-store connector (``format`` names it).
    """
    if path is not None:
        return read_json(spark, path, schema)
    fmt = options.pop("format", "mongodb")
    return spark.read.format(fmt).schema(schema).options(**options).load()


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType | str) -> str:
    """Convert a CSV source into Parquet; a source not ending in ``.csv`` is refused."""
    if not src.endswith(".csv"):
        raise ValueError(f"not a CSV source: {src}")
    read_csv(spark, src, schema).write.mode("overwrite").parquet(dst)
    return dst


def publish_dataset(df: DataFrame, root: str, name: str) -> str:
    """Land ``df`` as Parquet under ``<root>/raw/<name>``; returns that folder."""
    target = f"{root.rstrip('/')}/raw/{name}"
    df.write.mode("overwrite").parquet(target)
    return target


def extension_of(path: str) -> str:
    """Last extension of a path, lower case, without the dot."""
    return os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")


CSV_EXTENSIONS = {"csv"}
WORKBOOK_EXTENSIONS = {"xlsx"}


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files under ``folder`` (hidden and marker files excluded); only paths reach the driver."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return sorted(r.path for r in listing.select("path").collect())


def read_by_extension(spark: SparkSession, paths: str | Sequence[str], schema: str) -> DataFrame:
    """Read every file with the reader its last extension names (case ignored).

    ``paths`` is a folder or a list of files.  CSV files are read with a header
    row, workbooks from their first sheet; any other extension is an error
    raised before anything is read.
    """
    files = list_files(spark, paths) if isinstance(paths, str) else list(paths)
    groups: dict[str, list[str]] = {}
    for f in files:
        ext = extension_of(f)
        if ext in CSV_EXTENSIONS:
            groups.setdefault("csv", []).append(f)
        elif ext in WORKBOOK_EXTENSIONS:
            groups.setdefault("xlsx", []).append(f)
        else:
            raise ValueError(f"unsupported file type: {f}")
    parts = []
    if "csv" in groups:
        parts.append(read_csv(spark, groups["csv"], schema, multi_line=True))
    if "xlsx" in groups:
        parts.append(read_workbooks(spark, groups["xlsx"], schema))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
