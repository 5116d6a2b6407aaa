"""Readers and writers."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tablecheck.sources.identity import read_with_identity
from tablecheck.sources.tables import (header_mapping, normalise_headers, normalised_name,
                                       read_report, write_report)


def test_normalised_names():
    assert normalised_name("bank (bankName)") == "bank_bankname"
    assert normalised_name("Date of Birith") == "date_of_birith"
    assert normalised_name("Player_Contract_Duration (in years)") == \
        "player_contract_duration_in_years"
    assert normalised_name("Name 1") == "name_1" and normalised_name("PayT") == "payt"
    assert normalised_name("  Gross Salary ") == "gross_salary"


def test_colliding_headers_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`Gross Salary` int, `gross_salary` int")
    with pytest.raises(ValueError):
        normalise_headers(df)
    with pytest.raises(ValueError):
        header_mapping(df, "t")


def test_row_identity_is_stable(spark, scratch):
    rows = [(i % 7, "x") for i in range(50)] + [(1, "x")] * 3  # repeated lines
    spark.createDataFrame(rows, "a bigint, b string").repartition(3).write.parquet(scratch + "/t")
    first = read_with_identity(spark, scratch + "/t")
    again = read_with_identity(spark, scratch + "/t")
    key = ["source_file", "source_row"]
    assert first.count() == len(rows) == first.select(*key).distinct().count()
    assert sorted(first.collect()) == sorted(again.collect())


def test_report_overwrite_leaves_one_copy(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "e")], "row_id bigint, error string")
    write_report(df, scratch + "/r")
    write_report(df, scratch + "/r")
    assert sorted(read_report(spark, scratch + "/r").collect()) == sorted(df.collect())


def _workbook(rows_xml: str, shared: list[str]) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
            s if s.startswith("<si>") else f"<si><t xml:space=\"preserve\">{s}</t></si>"
            for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


SCHEMA = StructType([StructField("row_id", LongType()), StructField("name", StringType()),
                     StructField("when", TimestampNTZType())])


def test_read_csv_export_with_raw_headers(spark, scratch):
    from tablecheck.sources.tables import read_table
    with open(f"{scratch}/export.csv", "w") as f:
        f.write("EMPL_ID,Gross Salary,bank (bankName),Date of Birith\n"
                "1,100.5,BANK,1990-01-02\n2,,,\n")
    df = read_table(spark, f"{scratch}/export.csv", "csv",
                    schema="a bigint, b double, c string, d string", normalise=False)
    assert df.columns == ["a", "b", "c", "d"]
    raw = read_table(spark, f"{scratch}/export.csv", "csv", normalise=True)
    assert raw.columns == ["empl_id", "gross_salary", "bank_bankname", "date_of_birith"]
    assert sorted(tuple(r) for r in raw.collect()) == [("1", "100.5", "BANK", "1990-01-02"),
                                                      ("2", None, None, None)]
