"""The distributed export repair against a single-process CSV parser."""

import os

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_root
from tests.export_reference import reference
from tiffin.sources import export
from tiffin.sources.tables import EXPORT_LINES_SCHEMA, read_table

HEADER = ("url,address,name,online_order,book_table,rate,votes,phone,location,rest_type,dish_liked,cuisines,"
          "approx_cost(for two people),reviews_list,menu_item,listed_in(type),listed_in(city)")


def record(url, name="Cafe One", phone="080 1", reviews="[]", tail=",[],Delivery,Harbour"):
    return f"{url},\"1, Road\",{name},Yes,No,4.1/5,12,{phone},Mill Road,Cafe,,Thai,300,{reviews}{tail}"


def hand_made_lines():
    """Invented export files covering the awkward shapes a real export has."""
    site = "https://www.example.com/harbourton/"
    a = [HEADER,
         record(site + "a", name='"Café\nOne"'),                        # line break inside a quoted name
         record(site + "b", phone='"080 1\r', tail=""),                      # CR LF inside a quoted phone ...
         '+00 2",Mill Road,Cafe,,Thai,300,[],[],Delivery,Harbour',          # ... continued here
         "",                                                                 # blank line between records
         record(site + "c", reviews='"[(\'Rated 4.0\', \'RATED\\n  a, b\'), (\'Rated 3.5\', \'ok\')]"'),
         record(site + "d", name='"Quote ""Inn"""'),
         record(site + "e", name='"Line\n' + site + 'x looks like a link"'),  # continuation starting like a link
         record(site + "f", reviews='"[(\'Rated 4.0\', \'cut off\'"'),         # payload missing )]
         site + "g,only,three",                                              # too few fields
         record(site + "h", name='"[( odd name"'),
         record(site + "k", name='Joe"s Diner'),                          # stray quote inside an unquoted field
         record(site + "m", name='O"Brien', phone='"080 3\n+00 4"'),    # stray quote, then a quoted line break
         ""]                                                                 # trailing empty line
    b = [HEADER,
         record(site + "i"),
         record(site + "i"),                                                 # repeated record
         record(site + "j", name='"never closed\nand the file ends')]         # cut off inside a quoted field
    rows = []
    line_id = 0
    for file_name, lines in (("export_000_01.csv", a), ("export_000_02.csv", b)):
        physical = "\n".join(lines).split("\n")
        for no, value in enumerate(physical, start=1):
            line_id += 1
            rows.append((line_id, file_name, no, value))
    return pd.DataFrame(rows, columns=["line_id", "file_name", "line_no", "value"])


def check(spark, lines_df, expected, chunk_lines):
    records = export.export_records(lines_df, chunk_lines=chunk_lines)
    got = sorted((r.file_name, r.line_no, r.line_count, r.record) for r in records.collect())
    assert got == sorted(expected["records"])
    parsed = export.parse_records(export.record_parts(lines_df, chunk_lines=chunk_lines))
    assert sorted(tuple(r) for r in export.quarantine_rows(parsed).collect()) == sorted(expected["quarantine"])
    assert sorted(tuple(r) for r in export.listing_rows(parsed).collect()) == sorted(expected["listings"])
    assert sorted(tuple(r) for r in export.review_rows(parsed).collect()) == sorted(expected["reviews"])


@pytest.mark.parametrize("chunk_lines", [2, 5, 1 << 16])
def test_hand_made_export(spark, chunk_lines):
    pdf = hand_made_lines()
    expected = reference(pdf)
    reasons = {(f, n): r for f, n, r in expected["quarantine"]}
    assert sorted(reasons.values()) == ["field_count", "review_payload", "unclosed_quote"]
    names = {row[4] for row in expected["listings"]}
    assert {'Joe"s Diner', 'O"Brien'} <= names
    check(spark, spark.createDataFrame(pdf, EXPORT_LINES_SCHEMA), expected, chunk_lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("chunk_lines", [3, 1 << 16])
def test_given_exports(spark, folder, chunk_lines):
    data_dir = os.path.join(data_root(), folder)
    expected = reference(os.path.join(data_dir, "export_lines.parquet"))
    check(spark, read_table(spark, data_dir, "export_lines"), expected, chunk_lines)


def test_staged_ingest_counts(spark, tmp_path):
    from tiffin.plans.ingest import ingest_counts_of, run_restaurant_ingest

    pdf = hand_made_lines()
    expected = reference(pdf)
    paths = run_restaurant_ingest(spark, spark.createDataFrame(pdf, EXPORT_LINES_SCHEMA), str(tmp_path / "out"))
    row = ingest_counts_of(spark, paths).first()
    assert (row.listing_count, row.review_count, row.quarantined_count) == (
        len(expected["listings"]), len(expected["reviews"]), len(expected["quarantine"]))
    parts = {}
    for r in spark.read.parquet(paths["quarantine_lines"]).collect():
        parts.setdefault((r.file_name, r.line_no), []).append((r.part_line, r.record))
    raw = {key: "\n".join(text for _, text in sorted(pieces)) for key, pieces in parts.items()}
    texts = {(f, n): t for f, n, _, t in expected["records"]}
    assert raw == {k: texts[k] for k in raw} and len(raw) == len(expected["quarantine"])
    unclosed = [k for k, r in {(f, n): r for f, n, r in expected["quarantine"]}.items() if r == "unclosed_quote"]
    assert [len(parts[k]) for k in unclosed] == [texts[unclosed[0]].count("\n") + 1]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    from tiffin.sources.csv_files import read_headed_csv, write_headed_csv

    pdf = hand_made_lines()
    parsed = export.parse_records(export.record_parts(spark.createDataFrame(pdf, EXPORT_LINES_SCHEMA)))
    listings = export.listing_rows(parsed)
    write_headed_csv(listings, str(tmp_path / "listings"))
    back = read_headed_csv(spark, str(tmp_path / "listings"), schema=listings.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, listings.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_records_match_reference_sql(spark, folder):
    from tests.helpers import assert_same_rows, duck
    from tiffin.plans import ingest as ingest_jobs

    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(ingest_jobs.export_records(spark, data_dir), duck(data_dir), ingest_jobs.EXPORT_RECORDS_SQL)


def test_hand_made_records_match_reference_sql(spark):
    import duckdb

    from tiffin.plans import ingest as ingest_jobs

    pdf = hand_made_lines()
    con = duckdb.connect()
    con.register("export_lines", pdf)
    want = sorted(con.sql(ingest_jobs.EXPORT_RECORDS_SQL).fetchall())
    got = sorted(map(tuple, export.export_records(spark.createDataFrame(pdf, EXPORT_LINES_SCHEMA), chunk_lines=4)
                 .select("file_name", "line_no", "line_count", "record").collect()))
    assert got == want


def test_lines_from_raw_files_straddling_splits(spark, tmp_path):
    from tiffin.sources.csv_files import text_file_lines

    pdf = hand_made_lines()
    folder = tmp_path / "raw"
    folder.mkdir()
    for file_name, group in pdf.groupby("file_name"):
        text = "\n".join(group.sort_values("line_no").value)
        (folder / file_name).write_bytes(text.encode("utf-8"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = text_file_lines(spark, str(folder))
        got = sorted(map(tuple, lines.collect()))
        # A file that ends with a line feed has no empty line after it.
        last = pdf.groupby("file_name").line_no.transform("max")
        on_disk = pdf[~((pdf.line_no == last) & (pdf.value == ""))]
        assert got == sorted(zip(on_disk.file_name, on_disk.line_no, on_disk.value))
        check(spark, lines, reference(on_disk), chunk_lines=3)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_counts_from_parse_equal_staged_counts(spark, tmp_path):
    from tiffin.plans.ingest import ingest_counts_of, run_restaurant_ingest

    lines = spark.createDataFrame(hand_made_lines(), EXPORT_LINES_SCHEMA)
    staged = ingest_counts_of(spark, run_restaurant_ingest(spark, lines, str(tmp_path / "out"))).first()
    direct = export.export_counts(export.parse_records(export.record_parts(lines))).first()
    assert tuple(direct) == tuple(staged)


def made_up_export(records, cut):
    """A made-up export file from random field texts: header, CSV-written records, optional truncation."""
    import csv
    import io

    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    for fields in records:
        writer.writerow(fields)
    body = buffer.getvalue().rstrip("\n")
    if cut:
        body = body[: max(1, len(body) - cut)]
    physical = [HEADER] + body.split("\n")
    return pd.DataFrame([(i + 1, "export_009_01.csv", i + 1, v) for i, v in enumerate(physical)],
                        columns=["line_id", "file_name", "line_no", "value"])


FIELD_TEXT = st.lists(st.sampled_from(list('ab "') + [",", "\n", "\r\n", "[(", ")]", "é"]), max_size=6).map("".join)


@settings(max_examples=15, deadline=None)
@given(records=st.lists(st.lists(FIELD_TEXT, min_size=15, max_size=18), min_size=1, max_size=6),
       stray=st.booleans(), cut=st.integers(min_value=0, max_value=5), chunk_lines=st.integers(2, 5))
def test_random_exports_match_csv_module(spark, records, stray, cut, chunk_lines):
    if stray:
        # A quote in the middle of an unquoted field is a literal character.
        records = [["x" + f.replace('"', "") + '"y' if i == 2 else f for i, f in enumerate(r)] for r in records]
    pdf = made_up_export(records, cut)
    check(spark, spark.createDataFrame(pdf, EXPORT_LINES_SCHEMA), reference(pdf), chunk_lines)


def test_staging_twice_replaces_earlier_output(spark, tmp_path):
    from tiffin.plans.ingest import ingest_counts_of, run_restaurant_ingest

    lines = spark.createDataFrame(hand_made_lines(), EXPORT_LINES_SCHEMA)
    out = str(tmp_path / "out")
    first = tuple(ingest_counts_of(spark, run_restaurant_ingest(spark, lines, out)).first())
    second = tuple(ingest_counts_of(spark, run_restaurant_ingest(spark, lines, out)).first())
    assert first == second and first[0] > 0


def test_very_wide_record_is_quarantined(spark):
    """An invented record far wider than the header must not stop the records around it."""
    good = record("https://www.example.com/harbourton/a")
    values = [HEADER, good, good + ",x" * 25_000, good + ",", good]
    lines = spark.createDataFrame([(i, "wide.csv", i + 1, v) for i, v in enumerate(values)], EXPORT_LINES_SCHEMA)
    parsed = export.parse_records(export.record_parts(lines))
    assert {(r.line_no, r.reason) for r in parsed.collect()} == {
        (2, None), (3, export.FIELD_COUNT), (4, export.FIELD_COUNT), (5, None)}
