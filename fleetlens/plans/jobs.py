"""The batch jobs: analytics, validation, reporting and incremental ingestion.

Each job writes its outputs below an output folder given by the caller and returns a status
table. A failing output is recorded and the job goes on with the others; ``raise_on_failure``
then ends the run with an error once every output was attempted.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema
from fleetlens.plans import analyses as A
from fleetlens.plans import quality as Q
from fleetlens.plans import reports as R
from fleetlens.sources import csv_delivery
from fleetlens.sources.sinks import read_partitioned, write_partitioned, write_table
from fleetlens.sources.tables import read_optional

log = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

MAKE_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("make", T.StringType()),
        T.StructField("n_vehicles", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)


class RunFailed(RuntimeError):
    """Raised at the end of a run in which at least one output failed."""


@dataclass
class Outcome:
    name: str
    row_count: int | None
    status: str


def _status_table(spark: SparkSession, outcomes: list[Outcome], name_col: str = "output_name") -> DataFrame:
    rows = [(o.name, o.row_count, o.status) for o in outcomes]
    df = spark.createDataFrame(rows, STATUS_SCHEMA)
    return df.withColumnRenamed("output_name", name_col) if name_col != "output_name" else df


def _attempt(name: str, build: Callable[[], int | None], outcomes: list[Outcome]) -> None:
    try:
        outcomes.append(Outcome(name, build(), "ok"))
    except Exception:
        log.exception("output %s failed", name)
        outcomes.append(Outcome(name, None, "failed"))


def _attempt_all(tasks: list[tuple[str, Callable[[], int | None]]], parallel: int) -> list[Outcome]:
    """Run independent outputs, up to ``parallel`` Spark jobs at a time; each output's failure
    is recorded and does not stop the others. Outcomes keep the order of ``tasks``."""
    slots: list[list[Outcome]] = [[] for _ in tasks]
    if parallel <= 1:
        for (name, build), slot in zip(tasks, slots):
            _attempt(name, build, slot)
    else:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(lambda t: _attempt(t[0][0], t[0][1], t[1]), zip(tasks, slots)))
    return [slot[0] for slot in slots]


# Analyses written by the analytics job, in run order, each with the base table it reads.
ANALYSES = [
    ("make_counts_by_state_year", "supported", A.make_counts_by_state_year),
    ("type_counts_by_year", "supported", A.type_counts_by_year),
    ("avg_range_by_year_type", "supported", A.avg_range_by_year_type),
    ("county_counts", "vehicles", A.county_counts),
    ("avg_price_by_year_make", "supported", A.avg_price_by_year_make),
    ("avg_range_by_eligibility", "vehicles", A.avg_range_by_eligibility),
    ("model_counts_by_utility", "vehicles", A.model_counts_by_utility),
    ("district_counts", "vehicles", A.district_counts),
    ("recent_range_by_make", "supported_obj", A.recent_range_by_make),
    ("eligible_share_by_year", "supported", A.eligible_share_by_year),
]


def write_make_totals_by_state(supported: DataFrame, path: str, n: int = 3) -> DataFrame:
    """Per-make totals of the top ``n`` states as one table with a folder per state; the whole
    table is replaced. Returns the table as read back from storage."""
    write_partitioned(A.make_totals_in_top_states(supported, n), path, "state")
    return read_make_totals_by_state(supported.sparkSession, path)


def read_make_totals_by_state(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, MAKE_TOTALS_SCHEMA).select("state", "make", "n_vehicles")


def run_analytics(
    raw: DataFrame,
    out_dir: str,
    min_rows: int = A.MIN_ROWS,
    raise_on_failure: bool = False,
    fail_outputs: tuple[str, ...] = (),
    preview_rows: int = 0,
    parallel: int = 8,
) -> DataFrame:
    """Write the canonical vehicle table and every analysis result below ``out_dir``.

    The canonical table is written first and read back, so that the analyses start from
    columnar storage instead of re-deriving it; each result is then one action, sorted once
    as it is written. ``fail_outputs`` names outputs to fail on purpose (for drills of the
    failure path). ``preview_rows`` > 0 prints that many rows of each stored result, read back
    from storage so the preview costs no recomputation. The analyses are independent, so up to
    ``parallel`` of them run as concurrent Spark jobs. Returns one status row per output, also
    stored as ``run_status``; with ``raise_on_failure`` a run with failed outputs then raises."""
    spark = raw.sparkSession
    outcomes: list[Outcome] = []
    vehicles_path = f"{out_dir}/canonical_vehicles"
    printing = threading.Lock()

    def write(name: str, df: DataFrame) -> int:
        if name in fail_outputs:
            raise RuntimeError(f"output {name} failed on request")
        path = f"{out_dir}/{name}"
        write_table(A.sorted_result(name, df), path)
        stored = spark.read.parquet(path)
        if preview_rows > 0:
            with printing:
                print(f"--- {name}")
                stored.show(preview_rows, truncate=False)
        return stored.count()

    _attempt("canonical_vehicles", lambda: write("canonical_vehicles", A.canonical_vehicles(raw)), outcomes)
    if outcomes[-1].status != "ok":
        vehicles = A.canonical_vehicles(raw)
    else:
        vehicles = spark.read.parquet(vehicles_path)
    supported = A.Supported(vehicles, min_rows)
    bases = {"vehicles": vehicles, "supported": supported.rows, "supported_obj": supported}
    tasks = [(name, lambda name=name, base=base, fn=fn: write(name, fn(bases[base]))) for name, base, fn in ANALYSES]
    # The per-make totals of the top states are stored with one folder per state.
    tasks.append((
        "make_totals_in_top_states",
        lambda: write_make_totals_by_state(supported.rows, f"{out_dir}/make_totals_in_top_states").count(),
    ))
    outcomes += _attempt_all(tasks, parallel)
    status = _status_table(spark, outcomes)
    write_table(status.coalesce(1), f"{out_dir}/run_status")
    if raise_on_failure and any(o.status != "ok" for o in outcomes):
        raise RunFailed(", ".join(o.name for o in outcomes if o.status != "ok"))
    return status


# Reports of the reporting job, each with the stored result it reads.
REPORTS = [
    ("state_totals", "make_counts_by_state_year", R.state_totals),
    ("leading_makes", "make_counts_by_state_year", R.leading_makes),
    ("top_counties", "county_counts", R.top_counties),
    ("priciest_make_trends", "avg_price_by_year_make", R.priciest_make_trends),
    ("top_models_per_utility", "model_counts_by_utility", R.top_models_per_utility),
    ("top_models_per_type", "model_counts_by_utility", R.top_models_per_type),
    ("labelled_districts", "district_counts", R.labelled_districts),
    ("top_range_makes", "recent_range_by_make", R.top_range_makes),
    ("eligible_share_trend", "eligible_share_by_year", R.eligible_share_trend),
]


def run_reports(
    spark: SparkSession, results_dir: str, out_dir: str, parallel: int = 8, without: frozenset[str] = frozenset()
) -> DataFrame:
    """Build every report from the stored analysis results below ``results_dir``.

    A report whose input is missing, empty or named in ``without`` is skipped with a warning; a
    failing report does not stop the others. Up to ``parallel`` reports run as concurrent Spark jobs. Returns
    ``report_name, row_count, status`` in report order."""
    outcomes: dict[str, Outcome] = {}
    tasks = []
    for name, source, fn in REPORTS:
        df = None if source in without else read_optional(spark, f"{results_dir}/{source}")
        if df is None or df.isEmpty():
            log.warning("report %s skipped: input %s is missing or empty", name, source)
            outcomes[name] = Outcome(name, None, "skipped")
            continue

        def build(name=name, fn=fn, df=df) -> int:
            path = f"{out_dir}/{name}"
            write_table(fn(df), path)
            return spark.read.parquet(path).count()

        tasks.append((name, build))
    for o in _attempt_all(tasks, parallel):
        outcomes[o.name] = o
    return _status_table(spark, [outcomes[name] for name, _, _ in REPORTS], "report_name")


def run_validation(
    lines: DataFrame, rules: DataFrame, out_dir: str
) -> DataFrame:
    """Evaluate the suite on the raw delivery and store a report (per-rule results and a
    summary) below ``out_dir``. Records are bound by header name and kept as text, so that
    unreadable numbers are counted rather than silently nulled."""
    spark = lines.sparkSession
    table = Q.Table(
        csv_delivery.text_records(lines).drop("file_name", "line_no"),
        typed=False,
        header_sets=csv_delivery.header_sets(lines),
    )
    write_table(Q.evaluate(table, Q.load_rules(rules)), f"{out_dir}/rules")
    results = spark.read.parquet(f"{out_dir}/rules")
    write_table(Q.summarize(results), f"{out_dir}/summary")
    return results


def run_delivery(lines: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Validate a raw delivery, run the analyses on it and build the reports, all below ``out_dir``.

    Returns ``stage, output_name, row_count, status``, also stored as ``run_status``. Failed rules
    don't fail the run; a failed output does, once all others were tried and the statuses are
    stored. Reports never use results that an earlier run left in the folder."""
    spark = lines.sparkSession
    checks: list[Outcome] = []
    _attempt("rule_results", lambda: run_validation(lines, rules, f"{out_dir}/validation").count(), checks)
    if checks[0].status == "ok":
        _attempt("rule_summary", lambda: spark.read.parquet(f"{out_dir}/validation/summary").count(), checks)
    else:
        checks.append(Outcome("rule_summary", None, "failed"))
    analyses = run_analytics(csv_delivery.typed_records(lines), f"{out_dir}/analytics").collect()
    failed = frozenset(r["output_name"] for r in analyses if r["status"] != "ok")
    reports = run_reports(spark, f"{out_dir}/analytics", f"{out_dir}/reports", without=failed).collect()
    rows = [("validation", o.name, o.row_count, o.status) for o in checks]
    rows += [("analytics", *r) for r in analyses] + [("reports", *r) for r in reports]
    status = spark.createDataFrame(rows, "stage string, output_name string, row_count long, status string")
    write_table(status.coalesce(1), f"{out_dir}/run_status")
    if broken := [name for _, name, _, state in rows if state == "failed"]:
        raise RunFailed(", ".join(broken))
    return status


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type, row count and non-null count,
    all counts in one aggregation."""
    fields = df.schema.fields
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.col(f"`{f.name}`")).alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(F.array(*structs).alias("p")).select(F.inline("p"))


# Incremental ingestion of delivery files, exactly once per file.

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


class IngestStopped(RuntimeError):
    """Raised when an ingestion run is stopped on request (see ``stop_after``)."""


class FileIngest:
    """Exactly-once ingestion of the delivery, one file as the unit of work.

    Layout below ``store_dir``: ``data/batch_id=<id>`` holds one batch of files parsed once,
    split into its typed rows (``ok=true``) and its quarantined lines (``ok=false``), and
    ``manifest/batch_id=<id>`` the files that batch finished. A batch counts only once its manifest entry exists, and that
    entry is written after the batch's data, so a run stopped at any point leaves either a
    complete batch or one that readers ignore and the next run redoes under a new id.
    Finished files are never read again.
    """

    def __init__(self, spark: SparkSession, store_dir: str, files_per_batch: int = 10_000):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.files_per_batch = files_per_batch

    def manifest(self) -> DataFrame:
        df = read_optional(self.spark, f"{self.store_dir}/manifest", MANIFEST_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return df

    def _committed(self, kind: str, schema_: T.StructType) -> DataFrame:
        done = self.manifest().select("batch_id").distinct()
        df = read_optional(self.spark, f"{self.store_dir}/{kind}", schema_)
        if df is None:
            return self.spark.createDataFrame([], schema_)
        return df.join(F.broadcast(done), "batch_id", "left_semi")

    def store(self) -> DataFrame:
        """The committed typed rows (``csv_ingest`` columns)."""
        cols = ["file_name", "line_no"] + schema.REGISTRY_COLUMNS
        return self._committed("data", _DATA_SCHEMA).where(F.col("ok")).select(*cols)

    def rejected(self) -> DataFrame:
        """The committed quarantined lines (``ingest_quarantine`` columns)."""
        cols = ["file_name", "line_no", "expected_fields", "found_fields", "line"]
        return self._committed("data", _DATA_SCHEMA).where(~F.col("ok")).select(*cols)

    def pending(self, lines: DataFrame) -> DataFrame:
        """Delivered files without a committed batch."""
        files = lines.select("file_name").distinct()
        return files.join(self.manifest().select("file_name"), "file_name", "left_anti")

    def run(self, lines: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Ingest every file not yet finished; returns ``file_name, records, rejected`` for
        all finished files. ``stop_after`` stops the run after that many batches (a drill of
        an interrupted run).

        The pending files are written once as a table and cut into batches of about
        ``files_per_batch`` files by contiguous ranges of file names. Each batch reads the
        lines through a literal range predicate on ``file_name``, which Parquet row-group
        statistics can use to skip the other files, and no file list passes through the
        driver: only the range boundaries, taken from a bounded sample, do."""
        run_id = uuid.uuid4().hex
        pending_path = f"{self.store_dir}/pending/run_id={run_id}"
        write_table(self.pending(lines), pending_path)
        pending = self.spark.read.parquet(pending_path)
        n_files = pending.count()
        if n_files == 0:
            return self.manifest().select("file_name", "records", "rejected")
        bounds = self._range_bounds(pending, n_files)
        for b, (lo, hi) in enumerate(zip([None] + bounds, bounds + [None])):
            if stop_after is not None and b >= stop_after:
                raise IngestStopped(f"stopped after {stop_after} batches")
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("file_name") >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("file_name") < F.lit(hi))
            files = pending.where(cond).select("file_name")
            self._ingest_batch(lines.where(cond), files)
        return self.manifest().select("file_name", "records", "rejected")

    def _range_bounds(self, pending: DataFrame, n_files: int, max_sample: int = 100_000) -> list[str]:
        """Sorted, distinct file names that split the pending files into batches."""
        n_batches = -(-n_files // self.files_per_batch)
        if n_batches <= 1:
            return []
        fraction = min(1.0, max_sample / n_files)
        sample = sorted(r[0] for r in pending.sample(fraction=fraction, seed=17).limit(max_sample).collect())
        if not sample:
            return []
        step = len(sample) / n_batches
        picks = {sample[int(i * step)] for i in range(1, n_batches) if int(i * step) < len(sample)}
        return sorted(picks)

    def _ingest_batch(self, lines: DataFrame, files: DataFrame, commit: bool = True) -> str:
        """Parse a batch once and store it as one table split into valid records
        (``ok=true``) and quarantined lines (``ok=false``), then commit it."""
        batch_id = uuid.uuid4().hex
        batch = lines.join(files, "file_name", "left_semi")
        path = f"{self.store_dir}/data/batch_id={batch_id}"
        csv_delivery.classified_lines(batch).write.mode("overwrite").partitionBy("ok").parquet(path)
        if commit:
            stored = self.spark.read.schema(_BATCH_SCHEMA).parquet(path)
            per_file = stored.groupBy("file_name").agg(
                F.count_if(F.col("ok")).alias("records"), F.count_if(~F.col("ok")).alias("rejected")
            )
            counts = files.join(per_file, "file_name", "left").select(
                "file_name",
                F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            )
            write_table(counts.coalesce(1), f"{self.store_dir}/manifest/batch_id={batch_id}")
        return batch_id


_BATCH_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(schema.REGISTRY_SCHEMA.fields)
    + [
        T.StructField("expected_fields", T.IntegerType()),
        T.StructField("found_fields", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)

_DATA_SCHEMA = T.StructType(list(_BATCH_SCHEMA.fields) + [T.StructField("batch_id", T.StringType())])
