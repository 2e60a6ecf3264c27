"""Export-line readers against plain Python readers of the same lines."""

import collections
import csv
from collections import Counter

import pytest

from conftest import data_dir
from jobsight.plans.report import export_batch_run
from jobsight.schema import POSTING_FIELDS
from jobsight.sources.tables import read_lines

BOM = "\ufeff"


def lenient_fields(text):
    """Reference lenient splitter: one character at a time."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            while i < n and text[i] != ",":
                buf.append(text[i])
                i += 1
            field = "".join(buf)
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            field = text[i:j]
            i = j
        fields.append(field if field != "" else None)
        if i < n and text[i] == ",":
            i += 1
            continue
        return fields


def _lines_by_file(spark, tables):
    files = collections.defaultdict(list)
    for r in read_lines(spark, tables).collect():
        files[r["file_name"]].append((r["line_no"], r["line"]))
    return {f: sorted(v) for f, v in files.items()}


def _header(line):
    return line.removeprefix(BOM).removesuffix("\r").split(",")


def brute_scan(files):
    out = []
    for name, lines in files.items():
        cols = [c.lower() for c in _header(lines[0][1])]
        at = {f: cols.index(f.lower()) for f in POSTING_FIELDS}
        header = ",".join(_header(lines[0][1]))
        for no, line in lines[1:]:
            text = line.removesuffix("\r")
            if text == "" or text == header:
                continue
            fields = lenient_fields(text)
            out.append((name, no) + tuple(fields[at[f]] if at[f] < len(fields) else None for f in POSTING_FIELDS))
    return sorted(out, key=repr)


def brute_ingest(files):
    good, bad = [], []
    for name, lines in files.items():
        header = _header(lines[0][1])
        cols = [c.lower() for c in header]
        if any(f.lower() not in cols for f in POSTING_FIELDS):
            continue
        at = {f: cols.index(f.lower()) for f in POSTING_FIELDS}
        record, start = [], None
        for no, line in lines[1:]:
            text = line.removesuffix("\r")
            if not record:
                start = no
            record.append(text)
            if sum(t.count('"') for t in record) % 2 == 0:
                joined = "\n".join(record)
                record = []
                if joined == "" or joined == ",".join(header):
                    continue
                try:
                    parsed = list(csv.reader([joined], strict=True))
                    ok = len(parsed) == 1 and len(parsed[0]) == len(header)
                except csv.Error:
                    ok = False
                if ok:
                    values = [v if v != "" else None for v in parsed[0]]
                    good.append((name, start) + tuple(values[at[f]] for f in POSTING_FIELDS))
                else:
                    bad.append((name, start))
        if record:  # an unclosed quote: every line that it swallows
            bad += [(name, n) for n in range(start, lines[-1][0] + 1)]
    return sorted(good, key=repr), sorted(bad)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_run_from_exports_counts_like_plain_python(spark, tmp_path, scale):
    tables = data_dir(scale)
    clean = {r[2:] for r in brute_scan(_lines_by_file(spark, tables)) if all(r[2:])}
    want = {name: Counter(r[POSTING_FIELDS.index(name)] for r in clean) for name in ("Company", "Title", "Location")}
    want["skills"] = Counter(t for r in clean for t in r[7].lower().split(",") if t)
    got = export_batch_run(spark, tables, str(tmp_path)).collect()
    for name, counts in want.items():
        ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))
        rows = sorted((r.position, r.label, r.value) for r in got if r.report == name.lower())
        assert rows == [(i, *c) for i, c in enumerate(ranked, 1)]
    years = [r for r in sorted(got, key=lambda r: r.position) if r.report == "experience"]
    assert sum(r.value for r in years) == len(clean)
    assert [r.label for r in years] == sorted((r.label for r in years), key=lambda x: -1 if x is None else int(x))
    stored = {"rejected_files", "profile_raw", "profile_clean", "bar_series", "pie_shares", "regression_formula", "regress_title", "cluster_title", "kmeans_centers"}
    assert stored <= {p.name for p in tmp_path.iterdir()}
