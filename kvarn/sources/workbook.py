"""Spreadsheet workbooks (.xlsx): one named sheet from every workbook of a folder.

There is no built-in Excel source, so files are read with the ``binaryFile``
source and parsed inside tasks with the standard library (a workbook is a zip of
XML parts).  Each task handles whole files; rows keep their order as
``row_no`` below the header.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Cell texts of one sheet, row by row (numbers as their stored text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        rid = None
        for s in book.findall("m:sheets/m:sheet", _NS):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return []
        target = targets[rid].lstrip("/")
        part = target if target.startswith("xl/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rows = []
        for row in ET.fromstring(zf.read(part)).findall("m:sheetData/m:row", _NS):
            values: dict[int, str | None] = {}
            for i, c in enumerate(row.findall("m:c", _NS)):
                ref = c.get("r")
                idx = _col_index(_REF.match(ref).group(1)) if ref else i
                kind = c.get("t")
                if kind == "inlineStr":
                    values[idx] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    text = None if v is None else v.text
                    values[idx] = shared[int(text)] if kind == "s" and text is not None else text
            width = max(values) + 1 if values else 0
            rows.append([values.get(i) for i in range(width)])
        return rows


def read_sheets(spark: SparkSession, path: str, sheet: str, schema: T.StructType) -> DataFrame:
    """One row per data row of ``sheet`` in every workbook below ``path``: file, row_no, then ``schema``.

    The first row of the sheet is the header; values are cast to the schema's types.
    """
    names = schema.fieldNames()
    raw_schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("row_no", T.IntegerType())]
                              + [T.StructField(n, T.StringType()) for n in names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                for i, row in enumerate(rows[1:], start=1):
                    cells = (row + [None] * len(names))[: len(names)]
                    out.append([posixpath.basename(file_path), i, *cells])
            yield pd.DataFrame(out, columns=raw_schema.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    raw = files.mapInPandas(parse, raw_schema)
    typed = [F.col("file"), F.col("row_no")]
    for f in schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            col = col.try_cast("double").cast(f.dataType)
        else:
            col = col.cast(f.dataType)
        typed.append(col.alias(f.name))
    return raw.select(*typed)
