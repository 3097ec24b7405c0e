"""Data-quality rules: an expectation suite evaluated in one pass over the data.

A suite is a table of rules (``rule_id, kind, column_name, min_value, max_value, pattern,
allowed, mostly``). The rules compile into aggregate expressions of a single ``agg`` over the
checked table, so all of them share one scan whatever their number, and the one-row result is
turned into one row per rule. A rule on a missing column, or of an unknown kind, gives a failed
row and never stops the others.

Row rules pass when ``observed = (checked - unexpected) / checked >= mostly``, compared
directly, and always pass with nothing to check. ``checked`` counts non-null values, except
for ``not_null``, where it counts all rows. Bounds are inclusive and a null bound is open.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema
from fleetlens.functions.parsing import parse_integer

log = logging.getLogger(__name__)

KINDS = ("row_count", "column_set", "not_null", "length", "regex", "type", "in_set", "between", "unique_share")
VALUE_KINDS = ("not_null", "length", "regex", "in_set", "between")

# Type names a type rule can require, and the Spark type each one means.
TYPE_NAMES = {"str": T.StringType(), "int64": T.LongType()}


@dataclass(frozen=True)
class Rule:
    rule_id: str
    kind: str
    column_name: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None
    allowed: tuple[str, ...] | None = None
    mostly: float = 1.0

    @staticmethod
    def from_row(row) -> "Rule":
        d = row.asDict()
        allowed = d.get("allowed")
        return Rule(
            rule_id=d["rule_id"],
            kind=d["kind"],
            column_name=d.get("column_name"),
            min_value=_bound(d.get("min_value")),
            max_value=_bound(d.get("max_value")),
            pattern=d.get("pattern"),
            allowed=tuple(allowed) if allowed is not None else None,
            mostly=1.0 if d.get("mostly") is None else float(d["mostly"]),
        )


def _bound(v):
    """A rule bound; null and NaN both mean an open bound."""
    return None if v is None or v != v else float(v)


def load_rules(rules_df: DataFrame, kinds: tuple[str, ...] | None = None) -> list[Rule]:
    """The rules of a suite table, in rule_id order, optionally only those of ``kinds``."""
    if kinds is not None:
        rules_df = rules_df.where(F.col("kind").isin(list(kinds)))
    return sorted((Rule.from_row(r) for r in rules_df.collect()), key=lambda r: r.rule_id)


@dataclass
class Table:
    """The checked table and how its columns are to be read.

    ``typed``: columns carry their declared types. Otherwise columns hold the delivered text;
    integer columns are then parsed for type, range and set rules, while length and pattern
    rules see the text as delivered. ``header_sets`` gives, for text input, one row per
    delivered file with its header names (``file_name``, ``headers``)."""

    df: DataFrame
    typed: bool = True
    declared: dict[str, T.DataType] = field(default_factory=lambda: dict(schema.TYPE_OF))
    header_sets: DataFrame | None = None

    def has(self, column: str | None) -> bool:
        return column is not None and column in self.df.columns

    def dtype(self, column: str) -> T.DataType:
        if self.typed:
            return self.df.schema[column].dataType
        return self.declared.get(column, T.StringType())

    def raw(self, column: str) -> Column:
        return F.col(f"`{column}`")

    def value(self, column: str) -> Column:
        """The value as rules other than length and regex see it."""
        c = self.raw(column)
        if self.typed:
            return c
        dtype = self.declared.get(column, T.StringType())
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            return parse_integer(c, dtype)
        return c

    def unreadable(self, column: str) -> Column:
        """True for delivered text that does not parse as the column's declared type."""
        if self.typed:
            return F.lit(False)
        return self.raw(column).isNotNull() & self.value(column).isNull()


def _bounds(v: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (v <= F.lit(float(hi)))
    return cond


def _mapped_names(columns: list[str]) -> list[str]:
    return [schema.HEADER_OF.get(c, c) for c in columns]


def _usable(table: Table, rule: Rule) -> bool:
    """Whether a column rule can be evaluated: its column exists and its pattern is valid."""
    if not table.has(rule.column_name):
        return False
    if rule.kind == "regex":
        try:
            table.df.sparkSession.sql("SELECT '' RLIKE :pattern", args={"pattern": rule.pattern or ""}).collect()
        except PySparkException as error:
            log.warning("rule %s has an invalid pattern: %s", rule.rule_id, error.getCondition())
            return False
    return True


def _violation(table: Table, rule: Rule) -> Column | None:
    """Per-row test: true when a row breaks a value rule; None for non-row rules."""
    c = rule.column_name
    if rule.kind == "not_null":
        return table.raw(c).isNull()
    raw = table.raw(c)
    if rule.kind == "length":
        return raw.isNotNull() & ~_bounds(F.length(raw.cast("string")), rule.min_value, rule.max_value)
    if rule.kind == "regex":
        return raw.isNotNull() & ~raw.cast("string").rlike(rule.pattern or "")
    if rule.kind == "in_set":
        v = table.value(c).cast("string")
        return v.isNotNull() & ~v.isin(list(rule.allowed or ()))
    if rule.kind == "between":
        v = table.value(c).try_cast("double")
        outside = v.isNull() | ~_bounds(v, rule.min_value, rule.max_value)
        return table.unreadable(c) | (table.value(c).isNotNull() & outside)
    return None


def _row(rule: Rule, checked: Column, unexpected: Column, observed: Column, success: Column) -> Column:
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.column_name).cast("string").alias("column_name"),
        checked.cast("long").alias("checked"),
        unexpected.cast("long").alias("unexpected"),
        observed.cast("double").alias("observed"),
        F.lit(rule.mostly).cast("double").alias("mostly"),
        success.cast("boolean").alias("success"),
    )


def _sql_text(value: str | None) -> str:
    """A SQL string literal (or NULL)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST({float(value)!r} AS DOUBLE)"


def _sql_bounds(v: str, lo: float | None, hi: float | None) -> str:
    terms = ["TRUE"]
    if lo is not None:
        terms.append(f"{v} >= {_sql_double(lo)}")
    if hi is not None:
        terms.append(f"{v} <= {_sql_double(hi)}")
    return "(" + " AND ".join(terms) + ")"


def _sql_row(rule: Rule, checked: str, unexpected: str, observed: str, success: str) -> str:
    return (
        f"named_struct('rule_id', {_sql_text(rule.rule_id)}, 'kind', {_sql_text(rule.kind)}, "
        f"'column_name', {_sql_text(rule.column_name)}, 'checked', CAST({checked} AS BIGINT), "
        f"'unexpected', CAST({unexpected} AS BIGINT), 'observed', CAST({observed} AS DOUBLE), "
        f"'mostly', {_sql_double(rule.mostly)}, 'success', CAST({success} AS BOOLEAN))"
    )


def _sql_share_row(rule: Rule, c: str, u: str) -> str:
    observed = f"CASE WHEN {c} > 0 THEN CAST({c} - {u} AS DOUBLE) / CAST({c} AS DOUBLE) END"
    success = f"(({c} = 0) OR ({observed} >= {_sql_double(rule.mostly)}))"
    return _sql_row(rule, c, u, observed, success)


def _rule_parts(table: Table, rule: Rule, i: int) -> tuple[list[Column], str] | None:
    """The aggregates a rule needs (named ``_c<i>``, ``_u<i>``, ``_d<i>``) and the SQL of its
    result row over them; None for rules decided without scanning (column sets)."""
    kind, col = rule.kind, rule.column_name
    c, u, d = f"_c{i}", f"_u{i}", f"_d{i}"
    if kind == "row_count":
        bounds = _sql_bounds(f"CAST({c} AS DOUBLE)", rule.min_value, rule.max_value)
        return [F.count(F.lit(1)).alias(c)], _sql_row(rule, c, "NULL", f"CAST({c} AS DOUBLE)", bounds)
    if kind == "column_set":
        return None
    if kind not in KINDS or not _usable(table, rule):
        return [], _sql_row(rule, "0", "NULL", "NULL", "FALSE")
    if kind == "not_null":
        aggs = [F.count(F.lit(1)).alias(c), F.count_if(table.raw(col).isNull()).alias(u)]
        return aggs, _sql_share_row(rule, c, u)
    if kind == "type":
        wanted = TYPE_NAMES.get((rule.allowed or ("",))[0])
        checked = F.count(table.raw(col)).alias(c)
        if wanted is None or type(table.dtype(col)) is not type(wanted):
            return [checked], _sql_share_row(rule, c, c)
        return [checked, F.count_if(table.unreadable(col)).alias(u)], _sql_share_row(rule, c, u)
    if kind == "unique_share":
        v = table.value(col)
        observed = f"CASE WHEN {c} > 0 THEN CAST({d} AS DOUBLE) / CAST({c} AS DOUBLE) END"
        success = f"(({c} = 0) OR coalesce({_sql_bounds(observed, rule.min_value, rule.max_value)}, FALSE))"
        aggs = [F.count(v).alias(c), F.count_distinct(v).alias(d)]
        return aggs, _sql_row(rule, c, f"{c} - {d}", observed, success)
    aggs = [F.count(table.raw(col)).alias(c), F.count_if(_violation(table, rule)).alias(u)]
    return aggs, _sql_share_row(rule, c, u)


def _column_set_row(spark: SparkSession, table: Table, rule: Rule) -> DataFrame:
    allowed = set(rule.allowed or ())
    if table.header_sets is None:
        names = set(_mapped_names(table.df.columns))
        unexpected = len(names ^ allowed)
        return spark.createDataFrame(
            [(rule.rule_id, rule.kind, rule.column_name, len(allowed), unexpected, None, rule.mostly, unexpected == 0)],
            schema.RULE_RESULT_SCHEMA,
        )
    # Text input: every delivered file's header must hold exactly the allowed names.
    want = F.array_sort(F.array(*[F.lit(a) for a in sorted(allowed)]))
    distinct = F.array_distinct(F.col("headers"))
    bad_header = (F.array_sort(distinct) != want) | (F.size("headers") != F.size(distinct))
    per_file = table.header_sets.select(bad_header.alias("bad"))
    n = F.count(F.lit(1))
    bad = F.count_if("bad")
    return per_file.agg(
        _row(rule, n, bad, F.lit(None), bad == 0).alias("r")
    ).select("r.*")


def evaluate(table: Table, rules: list[Rule]) -> DataFrame:
    """One result row per rule (``schema.RULE_RESULT_SCHEMA``), in one scan but for uniqueness
    rules: each of those shuffles its column's distinct values, and nothing else with them. A rule
    that can't be evaluated fails; it never stops the others.

    The rules' counters are the aggregates of a single ``agg``; the result rows are then built
    from that one-row result by a single SQL expression, which keeps the plan small to build
    however many rules the suite holds."""
    spark = table.df.sparkSession
    aggs: list[Column] = []
    rows: list[str] = []
    parts: list[DataFrame] = []
    for i, rule in enumerate(rules):
        built = _rule_parts(table, rule, i)
        if built is None:
            parts.append(_column_set_row(spark, table, rule))
            continue
        if rule.kind == "unique_share" and built[0]:
            parts.append(table.df.agg(*built[0]).select(F.expr(f"inline(array({built[1]}))")))
            continue
        aggs.extend(built[0])
        rows.append(built[1])
    if rows:
        base = table.df.agg(*aggs) if aggs else spark.range(1)
        parts.insert(0, base.select(F.expr(f"inline(array({', '.join(rows)}))")))
    if not parts:
        return spark.createDataFrame([], schema.RULE_RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summarize(results: DataFrame) -> DataFrame:
    """One row: rules evaluated, passed and failed, the verdict and the failed rule ids."""
    ok = F.coalesce(F.col("success"), F.lit(False))
    return results.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(ok).alias("passed"),
        F.count_if(~ok).alias("failed"),
        (F.count_if(~ok) == 0).alias("success"),
        F.array_sort(F.coalesce(F.collect_list(F.when(~ok, F.col("rule_id"))), F.array())).alias("failed_rules"),
    )


def failing_rows(table: Table, rules: list[Rule]) -> DataFrame:
    """Every row that breaks at least one value rule, with the ids of the rules it breaks in
    ascending order; ``mostly`` is ignored here. Rules on missing columns are skipped."""
    checks = []
    for r in sorted(rules, key=lambda r: r.rule_id):
        if r.kind in VALUE_KINDS and _usable(table, r):
            checks.append(F.when(_violation(table, r), F.lit(r.rule_id)))
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    return table.df.withColumn("failed_rules", failed)


def split_failing(table: Table, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """(breaking rows with their failed rules, the other rows unchanged)."""
    marked = failing_rows(table, rules)
    bad = marked.where(F.size("failed_rules") > 0)
    good = marked.where(F.size("failed_rules") == 0).drop("failed_rules")
    return bad, good


def write_quarantine(table: Table, rules: list[Rule], out_dir: str) -> tuple[str, str]:
    """Store the breaking rows (with their failed rules) and the clean rows in one scan and
    one write: the marked rows are written partitioned by whether they break a rule, so the
    two folders ``breaking=true`` and ``breaking=false`` are the quarantine and clean tables.
    Returns their paths."""
    marked = failing_rows(table, rules).withColumn("breaking", F.size("failed_rules") > 0)
    marked.write.mode("overwrite").partitionBy("breaking").parquet(out_dir)
    return f"{out_dir}/breaking=true", f"{out_dir}/breaking=false"


def read_quarantine(spark: SparkSession, paths: tuple[str, str], schema_: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean) tables written by ``write_quarantine``; ``schema_`` is the checked
    table's schema, so that an empty side still reads."""
    from fleetlens.sources.tables import read_optional

    bad_schema = T.StructType(list(schema_.fields) + [T.StructField("failed_rules", T.ArrayType(T.StringType()))])
    bad = read_optional(spark, paths[0], bad_schema)
    good = read_optional(spark, paths[1], bad_schema)
    bad = bad if bad is not None else spark.createDataFrame([], bad_schema)
    good = good.drop("failed_rules") if good is not None else spark.createDataFrame([], schema_)
    return bad, good


# DuckDB statement of the per-rule results over the typed registry table.


def _cells_sql() -> str:
    parts = []
    for name, _, dtype in schema.SOURCE_COLUMNS:
        num = f"CAST({name} AS DOUBLE)" if isinstance(dtype, (T.IntegerType, T.LongType)) else "NULL::DOUBLE"
        parts.append(f"SELECT '{name}' AS column_name, CAST({name} AS VARCHAR) AS t, {num} AS n FROM registrations")
    return "\nUNION ALL\n".join(parts)


def _header_case() -> str:
    whens = " ".join(f"WHEN '{name}' THEN '{header}'" for name, header, _ in schema.SOURCE_COLUMNS)
    return f"CASE column_name {whens} ELSE column_name END"


RULE_RESULTS_SQL = f"""
WITH cells AS ({_cells_sql()}),
cols AS (SELECT column_name, {_header_case()} AS header,
                CASE data_type WHEN 'VARCHAR' THEN 'str' WHEN 'BIGINT' THEN 'int64' ELSE data_type END AS tname
         FROM information_schema.columns WHERE table_name = 'registrations'),
rules AS (SELECT * FROM quality_rules),
value_rules AS (
  SELECT r.rule_id, r.kind, r.column_name, r.mostly, r.min_value, r.max_value,
    CASE WHEN r.kind = 'not_null' THEN count(c.column_name) ELSE count(c.t) END AS checked,
    CASE r.kind
      WHEN 'not_null' THEN count(*) FILTER (WHERE c.column_name IS NOT NULL AND c.t IS NULL)
      WHEN 'length' THEN count(*) FILTER (WHERE c.t IS NOT NULL AND NOT (
             (r.min_value IS NULL OR length(c.t) >= r.min_value) AND (r.max_value IS NULL OR length(c.t) <= r.max_value)))
      WHEN 'regex' THEN count(*) FILTER (WHERE c.t IS NOT NULL AND NOT regexp_matches(c.t, r.pattern))
      WHEN 'in_set' THEN count(*) FILTER (WHERE c.t IS NOT NULL AND NOT list_contains(r.allowed, c.t))
      WHEN 'between' THEN count(*) FILTER (WHERE c.t IS NOT NULL AND NOT (
             (r.min_value IS NULL OR c.n >= r.min_value) AND (r.max_value IS NULL OR c.n <= r.max_value)))
      WHEN 'type' THEN CASE WHEN max(k.tname) = r.allowed[1] THEN 0 ELSE count(c.t) END
      WHEN 'unique_share' THEN count(c.t) - count(DISTINCT c.t)
    END AS unexpected,
    CASE WHEN r.kind = 'unique_share' THEN count(DISTINCT c.t) END AS n_distinct,
    max(k.column_name) IS NOT NULL AS present
  FROM rules r
  LEFT JOIN cells c ON c.column_name = r.column_name
  LEFT JOIN cols k ON k.column_name = r.column_name
  WHERE r.kind IN ('not_null', 'length', 'regex', 'in_set', 'between', 'type', 'unique_share')
  GROUP BY r.rule_id, r.kind, r.column_name, r.mostly, r.min_value, r.max_value, r.allowed, r.pattern
)
SELECT rule_id, kind, column_name,
       CAST(CASE WHEN present THEN checked ELSE 0 END AS BIGINT) AS checked,
       CAST(CASE WHEN present THEN unexpected END AS BIGINT) AS unexpected,
       CASE WHEN NOT present OR checked = 0 THEN NULL
            WHEN kind = 'unique_share' THEN CAST(n_distinct AS DOUBLE) / CAST(checked AS DOUBLE)
            ELSE CAST(checked - unexpected AS DOUBLE) / CAST(checked AS DOUBLE) END AS observed,
       mostly,
       CASE WHEN NOT present THEN false
            WHEN checked = 0 THEN true
            WHEN kind = 'unique_share' THEN
              (min_value IS NULL OR CAST(n_distinct AS DOUBLE) / CAST(checked AS DOUBLE) >= min_value)
              AND (max_value IS NULL OR CAST(n_distinct AS DOUBLE) / CAST(checked AS DOUBLE) <= max_value)
            ELSE CAST(checked - unexpected AS DOUBLE) / CAST(checked AS DOUBLE) >= mostly END AS success
FROM value_rules
UNION ALL
SELECT rule_id, kind, column_name, CAST(n AS BIGINT), CAST(NULL AS BIGINT), CAST(n AS DOUBLE), mostly,
       (min_value IS NULL OR n >= min_value) AND (max_value IS NULL OR n <= max_value)
FROM rules, (SELECT count(*) AS n FROM registrations) WHERE kind = 'row_count'
UNION ALL
SELECT rule_id, kind, column_name, CAST(len(allowed) AS BIGINT),
       CAST(len(list_filter(allowed, lambda a: NOT list_contains(hs, a)))
            + len(list_filter(hs, lambda h: NOT list_contains(allowed, h))) AS BIGINT),
       CAST(NULL AS DOUBLE), mostly,
       len(list_filter(allowed, lambda a: NOT list_contains(hs, a)))
            + len(list_filter(hs, lambda h: NOT list_contains(allowed, h))) = 0
FROM rules, (SELECT list(header) AS hs FROM cols) WHERE kind = 'column_set'
"""


def rule_results_sql(kind: str | None = None) -> str:
    """DuckDB statement of the results of all rules, or of the rules of one kind."""
    if kind is None:
        return RULE_RESULTS_SQL
    return f"SELECT * FROM ({RULE_RESULTS_SQL}) WHERE kind = '{kind}'"


SUITE_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed,
       count(*) FILTER (WHERE NOT success) = 0 AS success,
       coalesce(list_sort(list(rule_id) FILTER (WHERE NOT success)), []) AS failed_rules
FROM ({RULE_RESULTS_SQL})
"""
