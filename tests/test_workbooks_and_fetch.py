"""Workbook landing and source fetching, on inputs the tests build themselves."""

import io
import zipfile

import pandas as pd
import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullion.plans.landing import fetch_and_land
from bullion.schemas import SOURCE_MANIFEST
from bullion.sources.fetch import fetch_sources, fetch_status, fetch_with_retry, fetched_rows
from bullion.sources.snapshots import LandingStore
from bullion.sources.workbooks import load_report, parse_workbooks, read_sheet_rows, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheet_xml: str, shared: list[str] | None = None, name: str = "Data") -> bytes:
    """A minimal single-sheet workbook made up for the tests."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}><sheets><sheet name="{name}" sheetId="1" r:id="rId1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
    return buf.getvalue()


GOOD = workbook(
    '<row r="1"><c r="A1" t="inlineStr"><is><t xml:space="preserve">  Title é </t></is></c></row>'
    '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3"><v>1.50</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>n/a</t></is></c><c r="B4" t="inlineStr"><is><t>-</t></is></c></row>'
    '<row r="5"><c r="A5"/></row>',
    shared=["Area"],
)


def test_cells_are_kept_as_written():
    sheet, rows = read_sheet_rows(GOOD)
    assert sheet == "Data"
    assert rows == [(1, ["  Title é "]), (3, ["Area", None, "1.50"]), (4, ["n/a", "-"]), (5, [None])]


def test_broken_files_are_reported_and_others_load(spark):
    files = spark.createDataFrame(
        [("a.xlsx", GOOD), ("b.xlsx", GOOD[: len(GOOD) // 2]), ("c.xlsx", b"<html>error page</html>")],
        "path string, content binary",
    )
    parsed = parse_workbooks(files).cache()
    assert sheet_rows(parsed).count() == 4
    report = {r.path: r for r in load_report(parsed).collect()}
    assert report["a.xlsx"].loaded and report["a.xlsx"].rows == 4 and report["a.xlsx"].error is None
    for bad in ("b.xlsx", "c.xlsx"):
        assert not report[bad].loaded and report[bad].rows == 0 and report[bad].error and report[bad].sheet is None


def test_retry_waits_then_succeeds():
    calls, waits = [], []

    def flaky(source_id, kind):
        calls.append(source_id)
        if len(calls) < 3:
            raise ConnectionError("made-up outage for the test")
        return pd.DataFrame({"period": ["2020-01"], "value": [1.0]})

    rows, attempts, error = fetch_with_retry(flaky, "S", "series", sleep=waits.append)
    assert attempts == 3 and error is None and len(rows) == 1 and waits == [2.0, 4.0]


def test_empty_answer_fails_without_retry():
    calls = []

    def empty(source_id, kind):
        calls.append(source_id)
        return pd.DataFrame()

    rows, attempts, error = fetch_with_retry(empty, "S", "series", sleep=lambda s: None)
    assert rows is None and attempts == 1 and calls == ["S"] and error == "No data for S"


def answer(source_id, kind):
    """A made-up service: one series answers, one always fails, one returns nothing."""
    if source_id == "OK":
        return pd.DataFrame({"period": ["2020-01", "2020-02"], "value": [1.0, 2.0], "frequency": "monthly"})
    if source_id == "DOWN":
        raise TimeoutError("made-up timeout")
    return pd.DataFrame()


def test_fetch_job_logs_one_outcome_per_source(spark, scratch):
    manifest = spark.createDataFrame(
        [("OK", "t_ok", "series"), ("DOWN", "t_down", "series"), ("NONE", "t_none", "series")],
        "source_id string, target_table string, kind string",
    )
    fetched = fetch_sources(manifest, answer, f"{scratch}/fetch", sleep=lambda s: None)
    status = {r.source_id: r for r in fetch_status(fetched).collect()}
    assert status["OK"].status == "SUCCESS" and status["OK"].row_count == 2
    assert status["DOWN"].status == "FAILED" and status["DOWN"].attempts == 3 and "TimeoutError" in status["DOWN"].error_message
    assert status["NONE"].status == "FAILED" and status["NONE"].attempts == 1
    assert fetched_rows(fetched, "series").count() == 2


def test_malformed_reply_fails_its_own_source_only(spark, scratch):
    # The replies are made up: one has a fractional volume, one a price that is no number.
    def reply(source_id, kind):
        bar = {"Date": "2026-01-02", "Close": 1.5, "Volume": 10}
        return pd.DataFrame([bar | {"b": {"Volume": 1.5}, "c": {"Close": "n/a?"}}.get(source_id, {})])

    manifest = spark.createDataFrame([(s, f"t_{s}", "bars") for s in "abc"], "source_id string, target_table string, kind string")
    fetched = fetch_sources(manifest, reply, f"{scratch}/out")
    assert {r.source_id: r.status for r in fetch_status(fetched).collect()} == {"a": "SUCCESS", "b": "FAILED", "c": "FAILED"}
    assert [r.source_id for r in fetched_rows(fetched, "bars").collect()] == ["a"]


@pytest.mark.parametrize("reply", [{"Close": [1.0]}, {"Date": ["2026-01-02", "soon"], "Close": [1.0, 2.0]}, {"Date": [None]}])
def test_reply_that_names_no_day_is_malformed(spark, scratch, reply):
    # The replies are made up for the test.
    manifest = spark.createDataFrame([("a", "t_a", "bars")], "source_id string, target_table string, kind string")
    fetched = fetch_sources(manifest, lambda source_id, kind: pd.DataFrame(reply), f"{scratch}/out")
    status = fetch_status(fetched).first()
    assert (status.status, status.row_count, status.attempts) == ("FAILED", 0, 1) and "Date" in status.error_message


# What a made-up service knows, by day of the run: windows of daily bars, and a whole series.
REPLIES = {
    1: {"GOLD": [("2026-01-02", 10.0), ("2026-01-03", 11.0)], "OIL": [("2026-01-02", 5.0)], "RATE": [("2026-01", 0.1)]},
    2: {"GOLD": [("2026-01-03", 11.5), ("2026-01-04", 12.0)], "RATE": [("2026-01", 0.2), ("2026-02", 0.3)]},
}


def service(day):
    def fetch(source_id, kind):
        if source_id == "DOWN" or (source_id == "OIL" and day == 2):
            raise ConnectionError(f"{source_id} hung up")
        rows = REPLIES[day].get(source_id, [])
        columns = ["Date", "Close"] if kind == "bars" else ["period", "value"]
        reply = pd.DataFrame(rows, columns=columns)
        reply["ingested_at"] = pd.Timestamp(2026, 1, 10 + day)
        return reply
    return fetch


def test_landing_run_lands_what_came_and_logs_every_outcome(spark, scratch):
    manifest = spark.createDataFrame(
        [("GOLD", "gold prices 50%", "bars", "", ""), ("OIL", "oil", "bars", "", ""), ("DOWN", "down", "bars", "", ""),
         ("RATE", "rate", "series", "", ""), ("NEW", "new", "series", "", "")], SOURCE_MANIFEST)
    store, log = LandingStore(spark, f"{scratch}/store"), f"{scratch}/log"
    for number, day in enumerate((1, 2, 2)):
        waits = {"sleep": lambda s: None}
        outcomes = fetch_and_land(manifest, service(day), store, log, f"{scratch}/run{number}", **waits)
        seen = {r.source_id: (r.status, r.row_count, r.error_message) for r in outcomes.collect()}
        assert seen["GOLD"] == ("SUCCESS", 2, None) and seen["NEW"] == ("FAILED", 0, "No data for NEW")
        assert seen["DOWN"] == ("FAILED", 0, "ConnectionError: DOWN hung up")
        assert seen["OIL"][0] == ("SUCCESS" if day == 1 else "FAILED")
        versions = {r.target_table: r.version for r in store.current().collect()}
        if number == 1:
            before = versions
    # The third run repeats the second: it logs again and rewrites nothing.
    assert versions == before and set(versions) == {"gold prices 50%", "oil", "rate"}
    closes = {(r.day.day, r.Close) for r in store.table("gold prices 50%").collect()}
    assert closes == {(2, 10.0), (3, 11.5), (4, 12.0)}
    assert [r.Close for r in store.table("oil").collect()] == [5.0]
    assert sorted(r.value for r in store.table("rate").collect()) == [0.2, 0.3]
    logged = spark.read.parquet(log)
    assert logged.count() == 15 and logged.where("last_updated is null").count() == 0


@pytest.mark.parametrize("name", ["a b", "50%", "x-y", "v1.2", "é", "a+b", "plain_1", "it's", "tick`s", "a%20b"])
def test_any_table_name_can_be_landed_read_and_registered(spark, scratch, name):
    store = LandingStore(spark, f"{scratch}/store")
    rows = spark.createDataFrame([("S", 1.5, name), ("T", 2.5, "other")], "source_id string, value double, target_table string")
    store.write(rows.withColumn("ingested_at", F.localtimestamp()))
    assert store.table(name).first()["value"] == 1.5
    assert store.register(name, "landing_names").first()["value"] == 1.5
    assert store.stacked(rows.where("value = 1.5"), T.StructType([T.StructField("value", T.DoubleType())])).collect() == [(1.5, name)]
