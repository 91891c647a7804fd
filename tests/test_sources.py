"""Readers on small hand-built files with odd lines."""

import os
import tempfile
import zipfile

from pyspark.sql import types as T

from kvarn.sources import csv as csv_source
from kvarn.sources import points, workbook


def _folder():
    return tempfile.mkdtemp(prefix="kvarn-source-test-")


def test_point_lines_keep_two_or_three_numeric_fields(spark):
    lines = spark.createDataFrame(
        [("1.5,2",), ("-3,4.25,1",), ("n/a,1",), ("1,2,3,4",), ("",), ("7,8,x",), (".5,-.5",), ("1e3,2",)], "value string")
    scan = points.parse_point_lines(lines)
    got = sorted(tuple(r) for r in scan.points.collect())
    assert got == sorted([(1.5, 2.0, None), (-3.0, 4.25, 1), (0.5, -0.5, None), (1000.0, 2.0, None)])
    assert sorted(r["line"] for r in scan.rejects.collect()) == sorted(["n/a,1", "1,2,3,4", "", "7,8,x"])


def test_first_pair_of_free_text(spark):
    lines = spark.createDataFrame(
        [("probe 1: (1.5, -2) then (0, 0)",), ("probe 2: none",), ("(3,4)",), ("(-.5,  6.)",), ("(a, 1)",)], "value string")
    got = sorted(tuple(r) for r in points.extract_pairs(lines).collect())
    assert got == sorted([(1.5, -2.0), (3.0, 4.0), (-0.5, 6.0)])


def test_csv_quarantine_keeps_null_and_empty_apart(spark):
    folder = _folder()
    # made-up film rows: a quoted comma, a quoted line break, an empty text, a null and one malformed line
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write('movie_id,title,genres\n1,"Alpha, The (1999)",Drama\n2,"Two\nLines",""\n3,Gamma,\nx,,,\n')
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("genres", T.StringType())])
    out = csv_source.ingest_csv(spark, folder, schema, f"{folder}-table", f"{folder}-quarantine", f"{folder}-stage")
    rows = sorted(tuple(r) for r in out.loaded.collect())
    assert rows == [(1, "Alpha, The (1999)", "Drama"), (2, "Two\nLines", ""), (3, "Gamma", None)]
    assert [r["value"] for r in out.rejected.collect()] == ["x,,,"]


def _workbook(path, sheets):
    ct = ('<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
          '<Default Extension="xml" ContentType="application/xml"/></Types>')
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
            + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="w"/>'
                      for i in range(1, len(sheets) + 1)) + "</Relationships>")
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>Bokhörnan</t></si><si><t>Storgatan 1</t></si></sst>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", ct)
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", shared)
        for i, rows in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                        + "".join(f'<row r="{r}">{cells}</row>' for r, cells in enumerate(rows, 1))
                        + "</sheetData></worksheet>")


def test_named_sheet_in_row_order(spark):
    folder = _folder()
    header = '<c r="A1" t="inlineStr"><is><t>id</t></is></c><c r="B1" t="inlineStr"><is><t>name</t></is></c>'
    _workbook(os.path.join(folder, "1.xlsx"), {
        "Info": ['<c r="A1" t="inlineStr"><is><t>not data</t></is></c>'],
        "Totalt": [header, '<c r="A2"><v>7</v></c><c r="B2" t="s"><v>0</v></c>',
                   '<c r="A3"><v>3</v></c><c r="C3" t="s"><v>1</v></c>'],
    })
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in workbook.read_sheets(spark, folder, "Totalt", schema).collect())
    assert got == [("1.xlsx", 1, 7, "Bokhörnan"), ("1.xlsx", 2, 3, None)]
