"""Types found in CSV files without a schema, and the tables written with them."""

import datetime as dt
import math

import pytest

from kvarn.sources.csv import load_untyped_csv, read_texts


def write(folder, **files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def found(spark, path, table):
    return {r.column_name: (r.position, r.type, r.filled) for r in load_untyped_csv(spark, path, str(table)).collect()}


def test_types_names_and_values(spark, tmp_path):
    (source := tmp_path / "in").mkdir()
    head = ",n,x.y,when,text,none,n\n"
    path = write(source, a=head + '1,-5,1.5,2024-02-29 23:59:59,"a,b",,1\n2,,-Infinity,,"",,2\n',
                 b=head + "3,9223372036854775807,7,1700-01-01 00:00:00,12,,x\n,0,NaN,,,,\n")
    assert found(spark, path, tmp_path / "out") == {
        "Unnamed: 0": (0, "bigint", 3), "n": (1, "bigint", 3), "x.y": (2, "double", 4), "when": (3, "timestamp", 2),
        "text": (4, "string", 3), "none": (5, "string", 0), "n.1": (6, "string", 3)}
    rows = {tuple(r)[0]: tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert rows[1] == (-5, 1.5, dt.datetime(2024, 2, 29, 23, 59, 59), "a,b", None, "1")
    assert rows[2] == (None, -math.inf, None, "", None, "2")
    assert rows[3][0] == 2 ** 63 - 1 and math.isnan(rows[None][1])


@pytest.mark.parametrize("values, kind", [
    (["1", "9223372036854775808"], "double"), (["1", "1e3"], "double"), (["1", "2024-01-01 00:00:00"], "string"), (["2024-02-30 00:00:00"], "string"),
    ([" 1"], "string"), (["1", '""'], "string"), (["1d"], "string"), ([".5", "5."], "double")])
def test_edges_of_types(spark, tmp_path, values, kind):
    (source := tmp_path / "in").mkdir()
    assert found(spark, write(source, a="v,w\n" + "".join(f"{v},0\n" for v in values)), tmp_path / "out")["v"] == (0, kind, len(values))


def test_line_breaks_in_fields(spark, tmp_path):
    (source := tmp_path / "in").mkdir()
    texts = read_texts(spark, write(source, a='k,v\n1,"two\nlines ""quoted"""\n2,"x"\n'))
    assert sorted(map(tuple, texts.collect())) == [("1", 'two\nlines "quoted"'), ("2", "x")]
