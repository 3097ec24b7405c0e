"""Parsing of the raw CSV delivery, stored as one row per line (``file_name, line_no, line``).

Line 1 of each file is its header: the source column names in any order, possibly after a
byte-order mark. The other lines are records. Fields are split on commas outside double quotes;
enclosing quotes are removed and doubled quotes undone; an empty field is null. Each record is
bound to columns by the names in its own file's header, and a record whose field count differs
from its header's goes to the quarantine instead.

All parsing is built-in Spark expressions (a linear regex tokenizer plus array lookups), so it
runs inside generated code on the executors. Binding a record to its header is a join on ``file_name``:
when the number of files is small enough (checked) the headers are broadcast, otherwise both
sides are shuffled on the file name and adaptive execution splits an oversized file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema
from fleetlens.functions.parsing import parse_integer

# One field after its leading comma: runs of plain characters and quoted segments, where a
# quote left open runs to the end of the line. Matched left to right on the line with a comma
# put in front, every match consumes its comma, so the scan is linear and never matches empty
# text; possessive quantifiers rule out backtracking.
FIELD = r',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'

# Header tables up to this many files are broadcast to the records.
MAX_BROADCAST_FILES = 200_000


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still in place; empty fields kept. Commas inside
    double quotes do not split."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A field without its enclosing quotes and with doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


@dataclass
class Delivery:
    """The parsed parts of a delivery: per-file headers and per-line records."""

    headers: DataFrame  # file_name, headers array<string>, expected_fields int
    records: DataFrame  # file_name, line_no, line, fields array<string>, found_fields int


def split_delivery(lines: DataFrame) -> Delivery:
    text = strip_line_end(F.col("line"))
    header_text = F.regexp_replace(text, "^\ufeff", "")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(split_fields(header_text), unquote).alias("headers"),
    ).withColumn("expected_fields", F.size("headers"))
    records = (
        lines.where(F.col("line_no") != 1)
        .withColumn("_text", text)
        .where(F.col("_text") != "")
        .select(
            "file_name",
            "line_no",
            "line",
            split_fields(F.col("_text")).alias("fields"),
        )
        .withColumn("found_fields", F.size("fields"))
    )
    return Delivery(headers, records)


def _with_headers(records: DataFrame, headers: DataFrame) -> DataFrame:
    n_files = headers.limit(MAX_BROADCAST_FILES + 1).count()
    if n_files <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    return records.join(headers, "file_name", "inner")


def _same_count():
    """Field count equals the header's. Null-safe on purpose: a plain equality would let Spark
    infer a not-null filter on the field count and push it below the join, evaluating the
    field tokenizer twice per line."""
    return F.col("found_fields").eqNullSafe(F.col("expected_fields"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Record lines whose field count differs from their file header's."""
    d = split_delivery(lines)
    joined = _with_headers(d.records, d.headers.drop("headers"))
    return joined.where(~_same_count()).select(
        "file_name",
        "line_no",
        F.col("expected_fields").cast("int").alias("expected_fields"),
        F.col("found_fields").cast("int").alias("found_fields"),
        "line",
    )


def _positions():
    """Where each registry column stands in a file's header; null if it is missing there."""
    places = [F.array_position("headers", schema.HEADER_OF[n]).cast("int") for n in schema.REGISTRY_COLUMNS]
    return F.array(*(F.when(place > 0, place) for place in places))


def _bound_fields(lines: DataFrame) -> DataFrame:
    """Records with one text column per registry column, bound by header name.

    The position of every registry column in a file's header is computed once per file, on
    the small header side. Each record then looks its fields up by those positions with plain
    array indexing, which stays inside generated code; the field array itself is computed once
    per record."""
    d = split_delivery(lines)
    headers = d.headers.select("file_name", "expected_fields", _positions().alias("positions"))
    joined = _with_headers(d.records.drop("line"), headers).where(_same_count())
    cols = [
        empty_to_null(unquote(F.try_element_at(F.col("fields"), F.col("positions")[i]))).alias(n)
        for i, n in enumerate(schema.REGISTRY_COLUMNS)
    ]
    return joined.select("file_name", "line_no", *cols)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every record line once, typed when well formed: ``file_name, line_no``, the typed
    registry columns (null for malformed lines), ``expected_fields, found_fields``, ``line``
    (kept for malformed lines only) and ``ok``. One parse serves both the typed rows and the
    quarantine."""
    d = split_delivery(lines)
    headers = d.headers.select("file_name", "expected_fields", _positions().alias("positions"))
    joined = _with_headers(d.records, headers).withColumn("ok", _same_count())
    cols = []
    for i, n in enumerate(schema.REGISTRY_COLUMNS):
        text = empty_to_null(unquote(F.try_element_at(F.col("fields"), F.col("positions")[i])))
        dtype = schema.TYPE_OF[n]
        value = parse_integer(text, dtype) if isinstance(dtype, (T.IntegerType, T.LongType)) else text
        cols.append(F.when(F.col("ok"), value).alias(n))
    return joined.select(
        "file_name",
        "line_no",
        *cols,
        F.col("expected_fields").cast("int").alias("expected_fields"),
        F.col("found_fields").cast("int").alias("found_fields"),
        F.when(~F.col("ok"), F.col("line")).alias("line"),
        "ok",
    )


def text_records(lines: DataFrame) -> DataFrame:
    """Well-formed records bound by header name, every field kept as delivered text
    (empty = null)."""
    return _bound_fields(lines)


def typed_records(lines: DataFrame) -> DataFrame:
    """Well-formed records bound by header name with the declared column types: text columns
    keep the field exactly ('NA' stays text); integer columns accept an optional minus and
    digits after trimming, anything else is null."""
    text = _bound_fields(lines)
    cols = []
    for name in schema.REGISTRY_COLUMNS:
        dtype = schema.TYPE_OF[name]
        c = F.col(name)
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            c = parse_integer(c, dtype)
        cols.append(c.alias(name))
    return text.select("file_name", "line_no", *cols)


def header_sets(lines: DataFrame) -> DataFrame:
    """One row per file with the header names it delivered."""
    return split_delivery(lines).headers.select("file_name", "headers")


DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Per registry column the narrowest type that all its delivered fields read as, and how many
    fields a load with the declared types turns into null. Empty fields don't count."""
    facts = []
    for name in schema.REGISTRY_COLUMNS:
        text, declared = F.col(name), schema.TYPE_OF[name]
        is_number = isinstance(declared, (T.IntegerType, T.LongType))
        facts.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(declared.simpleString()).alias("declared_type"),
                F.count(text).alias("n_values"),
                F.count(parse_integer(text, T.IntegerType())).alias("ints"),
                F.count(parse_integer(text, T.LongType())).alias("bigints"),
                F.count_if(F.trim(text).rlike(DECIMAL_TEXT)).alias("doubles"),
                F.count(parse_integer(text, declared) if is_number else text).alias("readable"),
            )
        )
    inferred = F.when(F.col("n_values") == 0, "string")
    for count, dtype in (("ints", "int"), ("bigints", "bigint"), ("doubles", "double")):
        inferred = inferred.when(F.col(count) == F.col("n_values"), dtype)
    return text_records(lines).agg(F.array(*facts).alias("facts")).select(F.inline("facts")).select(
        "column_name", "declared_type", inferred.otherwise("string").alias("inferred_type"), "n_values", (F.col("n_values") - F.col("readable")).alias("n_unreadable")
    )
