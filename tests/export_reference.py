"""Single-process reference for the CSV export repair, used only by the tests.

Reads every file whole in line order and lets Python's ``csv`` module find
the records, so the distributed repair can be checked against an independent
parser.
"""

import csv

import pyarrow.parquet as pq

HEADER_FIELDS = 17
RENAMES = {"approx_cost(for two people)": "approx_cost_for_two_people",
           "listed_in(type)": "listed_in_type", "listed_in(city)": "listed_in_city"}


def _ends_inside_quotes(text):
    """Whether CSV text ends inside a quoted field (a plain character scanner)."""
    state = "field_start"
    for ch in text:
        if state == "field_start":
            state = "quoted" if ch == '"' else "field_start" if ch in ",\n" else "unquoted"
        elif state == "unquoted":
            state = "field_start" if ch in ",\n" else "unquoted"
        elif state == "quoted":
            state = "quote_in_quoted" if ch == '"' else "quoted"
        else:
            state = "quoted" if ch == '"' else "field_start" if ch in ",\n" else "unquoted"
    return state == "quoted"


def _records_of_file(lines):
    """Yield (first line_no, line_count, raw text, fields or None if the quote never closes)."""
    body = [(no, value) for no, value in sorted(lines) if no > 1]
    reader = csv.reader((value + "\n" for _, value in body), strict=False)
    consumed = 0
    while consumed < len(body):
        try:
            fields = next(reader)
        except StopIteration:
            return
        first, consumed = consumed, reader.line_num
        if not fields or body[first][1] == "\r":
            continue
        text = "\n".join(v for _, v in body[first:consumed])
        if consumed == len(body) and _ends_inside_quotes(text):
            # The file ended inside a quoted field: csv hands back the open field.
            yield body[first][0], consumed - first, text, None
            return
        fields = [f.replace("\r\n", " ").replace("\n", " ").replace("\\n", "|") for f in fields]
        yield body[first][0], consumed - first, text, fields


def reference(export_lines):
    """Records, listings, reviews and quarantine of a Parquet path or a pandas frame of lines."""
    table = pq.read_table(export_lines).to_pandas() if isinstance(export_lines, str) else export_lines
    header = None
    out = {"records": [], "listings": [], "reviews": [], "quarantine": []}
    for file_name, group in table.groupby("file_name"):
        lines = list(zip(group.line_no.tolist(), group.value.tolist()))
        header = dict(lines)[1].split(",")
        names = [RENAMES.get(h, h) for h in header]
        for no, count, text, fields in _records_of_file(lines):
            out["records"].append((file_name, no, count, text))
            if fields is None:
                out["quarantine"].append((file_name, no, "unclosed_quote"))
                continue
            if len(fields) != HEADER_FIELDS:
                out["quarantine"].append((file_name, no, "field_count"))
                continue
            row = {n: (v if v != "" else None) for n, v in zip(names, fields)}
            payload = row.pop("reviews_list")
            framed = payload is not None and payload.startswith("[(") and payload.endswith(")]")
            if payload not in (None, "[]") and not framed:
                out["quarantine"].append((file_name, no, "review_payload"))
            review = payload[2:-2].replace(",", "#") if framed else None
            out["listings"].append((file_name, no, *row.values()))
            out["reviews"].append((file_name, no, row["url"], review))
    return out
