"""Reading delivered text files and typed Parquet tables."""

from __future__ import annotations

from decimal import Decimal
from pricebook.schemas import RAW_SCHEMAS
from pricebook.sources.tables import load_delimited, read_table


def test_delimited_text_edge_cases(spark, tmp_path):
    # Made-up rate rows: NULL marker, a bad number, a short row, an extra field, a bare quote.
    lines = [
        "18\t0.00100000\t\\N\t0.1\t0.1\t0.1\t0.1",
        "19\tabc\t0.00200000\t0.1\t0.1\t0.1\t0.1",
        "20\t0.00300000",
        "21\t0.00400000\t0.00500000\t0.1\t0.1\t0.1\t0.1\textra",
    ]
    path = tmp_path / "mort.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = {r.age: r for r in load_delimited(spark, "mort_10_13", str(path)).collect()}
    assert rows[18].cl1 == Decimal("0.00100000") and rows[18].cl2 is None
    assert rows[19].cl1 is None and rows[19].cl2 == Decimal("0.00200000")
    assert rows[20].cl1 == Decimal("0.00300000") and rows[20].cl6 is None
    assert rows[21].cl2 == Decimal("0.00500000")
    quoted = tmp_path / "area.txt"
    quoted.write_text('1\t"Shanmo\tNorth City\tEast\n', encoding="utf-8")
    assert load_delimited(spark, "area", str(quoted)).collect()[0].province == '"Shanmo'


def test_read_table_applies_declared_types(spark, small):
    for name, schema in RAW_SCHEMAS.items():
        df = read_table(spark, small, name)
        assert [f.name for f in df.schema.fields] == [f.name for f in schema.fields]
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schema.fields]


def test_delivered_lines_are_split_once(spark, tmp_path):
    (tmp_path / "area.txt").write_text("1\tP\tC\tD\n", encoding="utf-8")
    loaded = load_delimited(spark, "area", str(tmp_path / "area.txt"))
    assert loaded._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1
