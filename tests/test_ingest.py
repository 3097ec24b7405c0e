"""CSV delivery parsing checked against Python's csv module, and the ingest jobs."""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlens import catalog, schema
from fleetlens.plans import jobs
from fleetlens.sources import csv_delivery

INT_TEXT = re.compile(r"^-?[0-9]+$")


def brute_force_parse(lines):
    """Brute-force parse of (file_name, line_no, line) rows with the csv module."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    good, bad = [], []
    for f, rows in by_file.items():
        if 1 not in rows:
            continue
        header = next(csv.reader([rows[1].removesuffix("\r").lstrip("﻿")]))
        for n, line in sorted(rows.items()):
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                bad.append((f, n, len(header), len(fields), line))
                continue
            rec = dict(zip(header, fields))
            out = [f, n]
            for name, head, dtype in schema.SOURCE_COLUMNS:
                v = rec.get(head)
                v = None if v in (None, "") else v
                if v is not None and name in schema.INTEGER_COLUMNS:
                    t = v.strip(" ")
                    v = int(t) if INT_TEXT.match(t) else None
                    if v is not None and name not in ("dol_vehicle_id", "census_tract") and not -2**31 <= v < 2**31:
                        v = None
                out.append(v)
            good.append(tuple(out))
    return sorted(good, key=lambda r: (r[0], r[1])), sorted(bad)


def _lines(spark, folder):
    return spark.read.parquet(os.path.join(folder, "registration_files.parquet"))


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_csv_ingest_matches_csv_module(spark, sub):
    from tests.helpers import data_root

    folder = os.path.join(data_root(), sub)
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/registration_files.parquet'").fetchall()
    good, bad = brute_force_parse(rows)
    got = sorted((tuple(r) for r in catalog.csv_ingest(spark, folder).collect()), key=lambda r: (r[0], r[1]))
    assert got == good
    q = sorted(tuple(r) for r in catalog.ingest_quarantine(spark, folder).collect())
    assert q == bad


def test_odd_lines(spark):
    # Made-up delivery lines covering quoting, a byte-order mark, carriage returns and blanks.
    header = ",".join(h for _, h, _ in reversed(schema.SOURCE_COLUMNS))
    vals = ["53033000100", '"A, B || C"', "POINT (-1 2)", "12", "5", " 7", "0", "Eligible",
            "Battery", '"Model ""X"""', "MAKE", "2021.0", "98012-1234", "WA", "City", "County", "VIN1234567"]
    lines = [
        ("f1", 1, "﻿" + header + "\r"),
        ("f1", 2, ",".join(vals) + "\r"),
        ("f1", 3, ""),
        ("f1", 4, "a,b,c"),
        ("f1", 5, "\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = csv_delivery.typed_records(df).collect()
    assert len(got) == 1
    r = got[0]
    assert r.electric_utility == "A, B || C" and r.model == 'Model "X"'
    assert r.model_year is None and r.postal_code is None and r.base_msrp == 7 and r.electric_range == 0
    assert r.census_tract == 53033000100 and r.vin == "VIN1234567"
    q = csv_delivery.quarantine(df).collect()
    assert [(x.line_no, x.expected_fields, x.found_fields) for x in q] == [(4, 17, 3)]
    assert brute_force_parse(lines)[0][0][2:] == tuple(r)[2:]


def test_incremental_ingest_exactly_once(spark, sf01):
    lines = _lines(spark, sf01)
    store = tempfile.mkdtemp(prefix="ingest-test-")
    ingest = jobs.FileIngest(spark, store, files_per_batch=1)
    with pytest.raises(jobs.IngestStopped):
        ingest.run(lines, stop_after=1)
    assert ingest.manifest().count() == 1
    # A batch cut off after its data was written but before it was committed is ignored.
    pending = ingest.pending(lines)
    ingest._ingest_batch(lines, pending, commit=False)
    assert ingest.manifest().count() == 1
    out = ingest.run(lines)
    expected = catalog.csv_ingest(spark, sf01)
    stored = ingest.store()
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    counts = {r.file_name: (r.records, r.rejected) for r in out.collect()}
    rej = catalog.ingest_quarantine(spark, sf01).groupBy("file_name").count().collect()
    assert {k: v[1] for k, v in counts.items()} == {r.file_name: r["count"] for r in rej}
    again = ingest.run(lines)
    assert sorted(again.collect()) == sorted(out.collect())
    quarantined = sorted(tuple(r) for r in ingest.rejected().collect())
    assert quarantined == sorted(tuple(r) for r in catalog.ingest_quarantine(spark, sf01).collect())


def test_analytics_run_status_and_failure(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "registrations.parquet"))
    out = tempfile.mkdtemp(prefix="analytics-test-")
    status = {r.output_name: (r.row_count, r.status) for r in jobs.run_analytics(raw, out).collect()}
    assert len(status) == 12 and all(s == "ok" for _, s in status.values())
    assert status["county_counts"][0] == catalog.county_counts(spark, sf001).count()
    assert status["make_totals_in_top_states"][0] == catalog.make_totals_in_top_states(spark, sf001).count()
    with pytest.raises(jobs.RunFailed):
        jobs.run_analytics(raw, out, raise_on_failure=True, fail_outputs=("county_counts",))
    status = {r.output_name: r.status for r in jobs.run_analytics(raw, out, fail_outputs=("county_counts",)).collect()}
    assert status["county_counts"] == "failed"
    assert all(s == "ok" for k, s in status.items() if k != "county_counts")


def test_report_run_skips_missing(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "registrations.parquet"))
    results = tempfile.mkdtemp(prefix="results-test-")
    jobs.run_analytics(raw.where(F.lit(False)), results)
    status = {r.report_name: r.status for r in jobs.run_reports(spark, results, results + "/reports").collect()}
    assert status["top_counties"] == "skipped"
    missing = {r.report_name: r.status for r in jobs.run_reports(spark, results + "/none", results + "/r2").collect()}
    assert set(missing.values()) == {"skipped"}


def test_partitioned_totals_round_trip(spark, sf01):
    got = catalog.partitioned_make_totals(spark, sf01)
    want = catalog.make_totals_in_top_states(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.select("state").distinct().count() == 3


def test_table_profile(spark, sf01):
    prof = catalog.table_profile(spark, sf01).orderBy("ordinal").collect()
    assert [r.column_name for r in prof] == schema.REGISTRY_COLUMNS
    assert [r.data_type for r in prof][:5] == ["string", "string", "string", "string", "int"]
    con = duckdb.connect()
    for r in prof:
        n = con.execute(f"SELECT count({r.column_name}) FROM '{sf01}/registrations.parquet'").fetchone()[0]
        assert r.non_null == n


def test_csv_files_read_as_delivery_lines(spark, sf01):
    from fleetlens.sources.csv_files import delivery_lines

    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{sf01}/registration_files.parquet'").fetchall()
    folder = tempfile.mkdtemp(prefix="delivery-")
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    for f, lines in by_file.items():
        with open(os.path.join(folder, f), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines[i] for i in sorted(lines)) + "\n")
    got = delivery_lines(spark, folder)
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)
    typed = csv_delivery.typed_records(got)
    assert typed.count() == catalog.csv_ingest(spark, sf01).count()


def test_analytics_preview_prints_rows(spark, sf001, capsys):
    raw = spark.read.parquet(os.path.join(sf001, "registrations.parquet"))
    jobs.run_analytics(raw, tempfile.mkdtemp(prefix="analytics-preview-"), preview_rows=3)
    assert "--- county_counts" in capsys.readouterr().out


@pytest.mark.parametrize("line", ['a,b', 'a,b,', ',', 'a,"b,c', '"A, B",x', '"Model ""X""",y', 'a,,b', 'a,"b,', '"",""'])
def test_field_split_matches_csv_module(spark, line):
    got = spark.range(1).select(csv_delivery.split_fields(F.lit(line)).alias("f")).first().f
    assert len(got) == len(next(csv.reader([line])))
    unq = spark.range(1).select(F.transform(csv_delivery.split_fields(F.lit(line)), csv_delivery.unquote).alias("f")).first().f
    if line.count('"') % 2 == 0:
        assert unq == next(csv.reader([line]))


def test_leading_zero_tract_and_na_model(spark):
    # Made-up delivery: shuffled header order, a tract with a leading zero, the text NA.
    names = [h for _, h, _ in schema.SOURCE_COLUMNS]
    order = names[8:] + names[:8]
    values = {h: "" for h in names}
    values.update({"VIN (1-10)": "ABCDE12345", "Model": "NA", "2020 Census Tract": "06037000100",
                   "Model Year": "2020", "DOL Vehicle ID": "7"})
    lines = [("f", 1, ",".join(order)), ("f", 2, ",".join(values[h] for h in order))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    r = csv_delivery.typed_records(df).first()
    assert r.model == "NA" and r.census_tract == 6037000100 and len(str(r.census_tract)) == 10
    assert r.vin == "ABCDE12345" and r.model_year == 2020 and r.county is None
    text = csv_delivery.text_records(df).first()
    assert text.census_tract == "06037000100"


def test_partitioned_rewrite_drops_old_folders(spark):
    from fleetlens.sources.sinks import read_partitioned, write_partitioned
    from pyspark.sql import types as T

    path = tempfile.mkdtemp(prefix="partitioned-") + "/t"
    first = spark.createDataFrame([("A", 1, "WA"), ("B", 2, None)], "make string, n_vehicles long, state string")
    write_partitioned(first, path, "state")
    assert sorted(d for d in os.listdir(path) if d.startswith("state=")) == ["state=WA", "state=__HIVE_DEFAULT_PARTITION__"]
    write_partitioned(spark.createDataFrame([("C", 3, "OR")], "make string, n_vehicles long, state string"), path, "state")
    assert sorted(d for d in os.listdir(path) if d.startswith("state=")) == ["state=OR"]
    schema_ = T.StructType([T.StructField("make", T.StringType()), T.StructField("n_vehicles", T.LongType()),
                            T.StructField("state", T.StringType())])
    assert [tuple(r) for r in read_partitioned(spark, path, schema_).collect()] == [("C", 3, "OR")]


def _brute_force_rules(lines, rules):
    """Evaluate the suite in plain Python over the delivery's records kept as text."""
    import re as _re

    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    headers = {f: next(csv.reader([rows[1].removesuffix("\r").lstrip("﻿")])) for f, rows in by_file.items() if 1 in rows}
    records = []
    for f, rows in by_file.items():
        if f not in headers:
            continue
        for n, line in rows.items():
            text = line[:-1] if line.endswith("\r") else line
            if n == 1 or text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) == len(headers[f]):
                rec = dict(zip(headers[f], fields))
                records.append({name: (rec.get(h) or None) for name, h, _ in schema.SOURCE_COLUMNS})
    limits = {"int": 2**31, "bigint": 2**63}

    def parsed(name, v):
        if v is None:
            return None
        t = v.strip(" ")
        if not INT_TEXT.match(t):
            return None
        x = int(t)
        kind = "bigint" if name in ("dol_vehicle_id", "census_tract") else "int"
        return x if -limits[kind] <= x < limits[kind] else None

    out = {}
    for r in rules:
        c = r.column_name
        vals = [rec[c] for rec in records] if c else []
        non_null = [v for v in vals if v is not None]
        is_int = c in schema.INTEGER_COLUMNS
        if r.kind == "row_count":
            n = len(records)
            ok = (r.min_value is None or n >= r.min_value) and (r.max_value is None or n <= r.max_value)
            out[r.rule_id] = (n, None, ok)
            continue
        if r.kind == "column_set":
            bad = sum(1 for h in headers.values() if sorted(h) != sorted(r.allowed) or len(set(h)) != len(h))
            out[r.rule_id] = (len(headers), bad, bad == 0)
            continue
        if r.kind == "not_null":
            checked, unexpected = len(vals), len(vals) - len(non_null)
        elif r.kind == "length":
            checked = len(non_null)
            unexpected = sum(1 for v in non_null if not ((r.min_value is None or len(v) >= r.min_value) and (r.max_value is None or len(v) <= r.max_value)))
        elif r.kind == "regex":
            checked = len(non_null)
            unexpected = sum(1 for v in non_null if not _re.search(r.pattern, v, _re.ASCII))
        elif r.kind == "in_set":
            checked = len(non_null)
            unexpected = sum(1 for v in non_null if v not in r.allowed)
        elif r.kind == "between":
            checked = len(non_null)
            unexpected = 0
            for v in non_null:
                x = parsed(c, v) if is_int else None
                if x is None or not ((r.min_value is None or x >= r.min_value) and (r.max_value is None or x <= r.max_value)):
                    unexpected += 1
        elif r.kind == "type":
            checked = len(non_null)
            want = r.allowed[0]
            if want == "str" and not is_int:
                unexpected = 0
            elif want == "int64" and c in ("dol_vehicle_id", "census_tract"):
                unexpected = sum(1 for v in non_null if parsed(c, v) is None)
            else:
                unexpected = checked
        elif r.kind == "unique_share":
            xs = [parsed(c, v) for v in non_null] if is_int else non_null
            xs = [x for x in xs if x is not None]
            checked, distinct = len(xs), len(set(xs))
            obs = distinct / checked if checked else None
            ok = checked == 0 or ((r.min_value is None or obs >= r.min_value) and (r.max_value is None or obs <= r.max_value))
            out[r.rule_id] = (checked, checked - distinct, ok)
            continue
        ok = checked == 0 or (checked - unexpected) / checked >= r.mostly
        out[r.rule_id] = (checked, unexpected, ok)
    return out


def test_validation_run_matches_brute_force(spark, sf01):
    from fleetlens.plans import quality as Q

    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{sf01}/registration_files.parquet'").fetchall()
    rules = Q.load_rules(spark.read.parquet(os.path.join(sf01, "quality_rules.parquet")))
    want = _brute_force_rules(rows, rules)
    got = {r.rule_id: (r.checked, r.unexpected, r.success) for r in catalog.validation_run(spark, sf01).collect()}
    assert got == want


def test_large_csv_file_is_read_by_several_tasks(spark):
    from fleetlens.sources.csv_files import delivery_lines

    folder = tempfile.mkdtemp(prefix="delivery-large-")
    # Made-up lines of different lengths, some empty.
    written = {name: [name * (i * 7 % 90) for i in range(count)] for name, count in (("a", 4000), ("b", 9), ("c", 2500))}
    for name, lines in written.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = delivery_lines(spark, folder)
        tasks = got.where("file_name = 'a'").select(F.spark_partition_id()).distinct().count()
        rows = sorted(tuple(r) for r in got.collect())
        only_b = sorted(r.line_no for r in got.where("file_name = 'b'").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 3 and only_b == list(range(1, 10))
    assert rows == sorted((name, i, line) for name, lines in written.items() for i, line in enumerate(lines, 1))


def test_delivery_files_with_crlf_and_no_final_break(spark):
    from fleetlens.sources.csv_files import delivery_lines

    folder = tempfile.mkdtemp(prefix="delivery-crlf-")
    header = ",".join(h for _, h, _ in schema.SOURCE_COLUMNS)
    record = ",".join(["VIN0000001", "County", "City", "WA", "98001", "2020", "MAKE", "M", "T", "E",
                       "10", "0", "1", "42", "POINT (1 2)", "U", "53000000000"])
    # Made-up delivery file: Windows line ends, no line break after the last record.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as out:
        out.write(header + "\r\n" + record + "\r\n" + record)
    lines = delivery_lines(spark, folder)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3]
    typed = csv_delivery.typed_records(lines).collect()
    assert len(typed) == 2 and {r.dol_vehicle_id for r in typed} == {42}
    assert all(r.census_tract == 53000000000 for r in typed)
