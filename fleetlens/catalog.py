"""Ready-to-run queries over a data folder.

Each function takes a session and the folder that holds the stored tables
(``<folder>/<table>.parquet``) and returns the result as a DataFrame. Queries whose job also
stores tables write them below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import analyses as A
from fleetlens.plans import reports as R
from fleetlens.sources import tables


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return A.canonical_vehicles(tables.registrations(spark, folder))


def _supported(spark: SparkSession, folder: str) -> A.Supported:
    return A.Supported(_vehicles(spark, folder))


def canonical_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical vehicle table, stored as Parquet (overwriting) and read back."""
    from fleetlens.session import new_work_dir
    from fleetlens.sources.sinks import write_table

    path = new_work_dir(spark, "canonical_vehicles")
    write_table(_vehicles(spark, folder), path)
    return spark.read.parquet(path)


def year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.year_counts(_vehicles(spark, folder))


def supported_years(spark: SparkSession, folder: str) -> DataFrame:
    return _supported(spark, folder).rows


def make_counts_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.make_counts_by_state_year(_supported(spark, folder).rows)


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_states(_supported(spark, folder).rows)


def make_totals_in_top_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.make_totals_in_top_states(_supported(spark, folder).rows)


def type_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.type_counts_by_year(_supported(spark, folder).rows)


def avg_range_by_year_type(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_range_by_year_type(_supported(spark, folder).rows)


def county_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.county_counts(_vehicles(spark, folder))


def avg_price_by_year_make(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_price_by_year_make(_supported(spark, folder).rows)


def avg_range_by_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_range_by_eligibility(_vehicles(spark, folder))


def model_counts_by_utility(spark: SparkSession, folder: str) -> DataFrame:
    return A.model_counts_by_utility(_vehicles(spark, folder))


def district_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.district_counts(_vehicles(spark, folder))


def recent_range_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return A.recent_range_by_make(_supported(spark, folder))


def eligible_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.eligible_share_by_year(_supported(spark, folder).rows)


def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_totals(make_counts_by_state_year(spark, folder))


def leading_makes(spark: SparkSession, folder: str) -> DataFrame:
    return R.leading_makes(make_counts_by_state_year(spark, folder))


def top_counties(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_counties(county_counts(spark, folder))


def priciest_make_trends(spark: SparkSession, folder: str) -> DataFrame:
    return R.priciest_make_trends(avg_price_by_year_make(spark, folder))


def top_models_per_utility(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_models_per_utility(model_counts_by_utility(spark, folder))


def top_models_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_models_per_type(model_counts_by_utility(spark, folder))


def labelled_districts(spark: SparkSession, folder: str) -> DataFrame:
    return R.labelled_districts(district_counts(spark, folder))


def top_range_makes(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_range_makes(recent_range_by_make(spark, folder))


def eligible_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.eligible_share_trend(eligible_share_by_year(spark, folder))


def _registry_table(spark: SparkSession, folder: str):
    from fleetlens.plans import quality as Q

    return Q.Table(tables.registrations(spark, folder))


def _rules(spark: SparkSession, folder: str, kinds=None):
    from fleetlens.plans import quality as Q

    return Q.load_rules(tables.quality_rules(spark, folder), kinds)


def _rule_kind(kind: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from fleetlens.plans import quality as Q

        return Q.evaluate(_registry_table(spark, folder), _rules(spark, folder, (kind,)))

    run.__name__ = f"dq_{kind}"
    run.__doc__ = f"Results of the suite's {kind} rules on the registry extract."
    return run


dq_row_count = _rule_kind("row_count")
dq_column_set = _rule_kind("column_set")
dq_not_null = _rule_kind("not_null")
dq_length = _rule_kind("length")
dq_regex = _rule_kind("regex")
dq_type = _rule_kind("type")
dq_in_set = _rule_kind("in_set")
dq_between = _rule_kind("between")
dq_unique_share = _rule_kind("unique_share")


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of the suite in one pass; the result table is stored and read back."""
    from fleetlens.plans import quality as Q
    from fleetlens.session import new_work_dir
    from fleetlens.sources.sinks import write_table

    path = new_work_dir(spark, "dq_suite")
    write_table(Q.evaluate(_registry_table(spark, folder), _rules(spark, folder)), path)
    return spark.read.parquet(path)


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and fail totals of the suite, stored next to the per-rule results."""
    from fleetlens.plans import quality as Q
    from fleetlens.session import new_work_dir
    from fleetlens.sources.sinks import write_table

    report = new_work_dir(spark, "dq_report")
    write_table(Q.evaluate(_registry_table(spark, folder), _rules(spark, folder)), f"{report}/rules")
    write_table(Q.summarize(spark.read.parquet(f"{report}/rules")), f"{report}/summary")
    return spark.read.parquet(f"{report}/summary")


def dq_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a value rule go to a quarantine table, the others to a clean table."""
    from fleetlens.plans import quality as Q
    from fleetlens.session import new_work_dir

    table = _registry_table(spark, folder)
    paths = Q.write_quarantine(table, _rules(spark, folder), new_work_dir(spark, "dq_quarantine"))
    bad, _ = Q.read_quarantine(spark, paths, table.df.schema)
    return bad


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed registration rows of the raw CSV delivery, bound by each file's header."""
    from fleetlens.sources import csv_delivery

    return csv_delivery.typed_records(tables.registration_files(spark, folder))


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines with a wrong field count, stored as a quarantine table and read back."""
    from fleetlens.session import new_work_dir
    from fleetlens.sources import csv_delivery
    from fleetlens.sources.sinks import write_table

    path = new_work_dir(spark, "ingest_quarantine")
    write_table(csv_delivery.quarantine(tables.registration_files(spark, folder)), path)
    return spark.read.parquet(path)


def analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics job over the raw CSV delivery: status per written output. Fails after
    all outputs were tried if one of them failed."""
    from fleetlens.plans import jobs
    from fleetlens.session import result_dir
    from fleetlens.sources import csv_delivery

    raw = csv_delivery.typed_records(tables.registration_files(spark, folder))
    return jobs.run_analytics(raw, result_dir(spark, "analytics"), raise_on_failure=True)


def validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """The validation job over the raw CSV delivery: per-rule results, report stored."""
    from fleetlens.plans import jobs
    from fleetlens.session import new_work_dir

    return jobs.run_validation(
        tables.registration_files(spark, folder),
        tables.quality_rules(spark, folder),
        new_work_dir(spark, "validation"),
    )


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting job over the analysis results stored for the registry extract."""
    from fleetlens.plans import jobs
    from fleetlens.session import new_work_dir

    results = new_work_dir(spark, "analytics")
    jobs.run_analytics(tables.registrations(spark, folder), results)
    return jobs.run_reports(spark, results, new_work_dir(spark, "reports"))


def partitioned_make_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-make totals of the top three states, stored with one folder per state, read back."""
    from fleetlens.plans import jobs
    from fleetlens.session import result_dir
    from fleetlens.sources.sinks import write_version

    rows = _supported(spark, folder).rows
    path = write_version(spark, result_dir(spark, "make_totals_by_state"), lambda p: jobs.write_make_totals_by_state(rows, p))
    return jobs.read_make_totals_by_state(spark, path)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import jobs

    return jobs.table_profile(tables.registrations(spark, folder))


def incremental_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every delivery file exactly once into a fresh store; per-file counts."""
    from fleetlens.plans import jobs
    from fleetlens.session import new_work_dir

    ingest = jobs.FileIngest(spark, new_work_dir(spark, "registry_store"))
    return ingest.run(tables.registration_files(spark, folder))


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    return tables.registration_activity(spark, folder)


def activity_dedup(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import activity as V

    return V.dedup(_activity(spark, folder))


def _activity_query(fn_name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from fleetlens.plans import activity as V

        return getattr(V, fn_name)(_activity(spark, folder))

    run.__name__ = fn_name
    run.__doc__ = f"``{fn_name}`` over the transaction stream of the folder."
    return run


rolling_7day_registrations = _activity_query("rolling_7day_registrations")
new_registrations_by_month = _activity_query("new_registrations_by_month")
cumulative_adoption_by_county = _activity_query("cumulative_adoption_by_county")
make_growth_yoy = _activity_query("make_growth_yoy")
ownership_transfers_per_vehicle = _activity_query("ownership_transfers_per_vehicle")
vehicle_activity_sessions = _activity_query("vehicle_activity_sessions")
registration_lapses = _activity_query("registration_lapses")
late_arrival_report = _activity_query("late_arrival_report")
vehicle_latest_activity = _activity_query("vehicle_latest_activity")
used_price_by_make_year = _activity_query("used_price_by_make_year")
approx_sale_price_quantiles = _activity_query("approx_sale_price_quantiles")
approx_distinct_vehicles_by_county = _activity_query("approx_distinct_vehicles_by_county")


def orphan_activity(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import activity as V

    return V.orphan_activity(_activity(spark, folder), tables.registrations(spark, folder))


def _upsert(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import registry as G

    return G.registration_upsert(tables.registrations(spark, folder), tables.registration_updates(spark, folder))


def registration_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current registry after the change feed, stored as a table and read back."""
    from fleetlens.session import new_work_dir
    from fleetlens.sources.sinks import write_table

    path = new_work_dir(spark, "registry_current")
    write_table(_upsert(spark, folder), path)
    return spark.read.parquet(path)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import registry as G

    return G.snapshot_diff(tables.registrations(spark, folder), _upsert(spark, folder))


def registration_changes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import registry as G

    return G.registration_changes_by_month(tables.registration_updates(spark, folder))


def current_county_counts(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import registry as G

    return G.current_county_counts(_upsert(spark, folder))


def duplicate_vehicle_ids(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlens.plans import registry as G

    return G.duplicate_vehicle_ids(tables.registrations(spark, folder))


def _vehicle_query(fn_name: str, supported: bool = False):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from fleetlens.plans import breakdowns as B

        base = _supported(spark, folder).rows if supported else _vehicles(spark, folder)
        return getattr(B, fn_name)(base)

    run.__name__ = fn_name
    run.__doc__ = f"``{fn_name}`` over the {'supported ' if supported else ''}vehicles of the folder."
    return run


county_state_counts = _vehicle_query("county_state_counts")
eligible_share_by_county = _vehicle_query("eligible_share_by_county")
rollup_counts_state_county_type = _vehicle_query("rollup_counts_state_county_type")
ev_type_pivot_by_year = _vehicle_query("ev_type_pivot_by_year", supported=True)
make_share_by_year = _vehicle_query("make_share_by_year", supported=True)
top_makes_per_county = _vehicle_query("top_makes_per_county")
range_percentiles_by_year_type = _vehicle_query("range_percentiles_by_year_type")
msrp_known_share_by_make = _vehicle_query("msrp_known_share_by_make")
utility_vehicle_counts = _vehicle_query("utility_vehicle_counts")
utility_type_mix = _vehicle_query("utility_type_mix")
range_trend_by_make = _vehicle_query("range_trend_by_make", supported=True)


def _registry_query(module: str, fn_name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        import importlib

        mod = importlib.import_module(f"fleetlens.plans.{module}")
        return getattr(mod, fn_name)(tables.registrations(spark, folder))

    run.__name__ = fn_name
    run.__doc__ = f"``{fn_name}`` over the registry extract of the folder."
    return run


make_name_variants = _registry_query("integrity", "make_name_variants")
vin_prefix_conflicts = _registry_query("integrity", "vin_prefix_conflicts")
eligibility_consistency = _registry_query("integrity", "eligibility_consistency")
vehicle_coordinates = _registry_query("geo", "vehicle_coordinates")
county_centroids = _registry_query("geo", "county_centroids")


def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ten geographic clusters of vehicle positions by iterated nearest-centre assignment."""
    from fleetlens.plans import geo

    return geo.location_clusters(tables.registrations(spark, folder))


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models holding at least 1% of the registered vehicles, found in one pass."""
    from fleetlens.operators.ranking import heavy_hitters

    out = heavy_hitters(tables.registrations(spark, folder), "model", support=0.01, tolerance=0.005)
    return out.withColumnRenamed("n_approx", "n_vehicles_approx")


def range_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated range of vehicles whose range was never researched."""
    from fleetlens.plans import models

    return models.range_imputation(tables.registrations(spark, folder))


def resale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated price of title transactions without a reported price."""
    from fleetlens.plans import models

    return models.resale_price_estimates(_activity(spark, folder))


def vin_prefix_models(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct models that each VIN prefix covers."""
    from fleetlens.plans import integrity

    return integrity.vin_prefix_models(tables.registrations(spark, folder))


def registration_lag_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Median days until a vehicle's transactions show up in a registry extract, per county."""
    from fleetlens.plans import activity

    listings = tables.read_table(spark, folder, "registry_listings")
    return activity.registration_lag_by_county(tables.registration_activity(spark, folder), listings)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every vehicle with its period of validity, stored as a table and read back."""
    from fleetlens.plans import history
    from fleetlens.session import result_dir
    from fleetlens.sources.sinks import write_table, write_version

    versions = history.registry_history(tables.registrations(spark, folder), tables.registration_updates(spark, folder))
    path = write_version(spark, result_dir(spark, "registry_history"), lambda p: write_table(versions, p))
    return spark.read.parquet(path)


def county_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that moved from one county to another, according to the change feed."""
    from fleetlens.plans import history

    return history.county_moves(tables.registrations(spark, folder), tables.registration_updates(spark, folder))


def inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types that the raw CSV delivery suggests, against the declared ones."""
    from fleetlens.sources import csv_delivery

    return csv_delivery.inferred_schema(tables.registration_files(spark, folder))


def adoption_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly new registrations per county, forecast for the latest and the coming year."""
    from fleetlens.plans import forecast

    return forecast.adoption_forecast(_activity(spark, folder))


def delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validation, analyses and reports of the raw CSV delivery in one job: status per output."""
    from fleetlens.plans import jobs
    from fleetlens.session import result_dir

    lines, rules = tables.registration_files(spark, folder), tables.quality_rules(spark, folder)
    return jobs.run_delivery(lines, rules, result_dir(spark, "delivery"))


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "registry_listings")


def sale_counties(spark: SparkSession, folder: str) -> DataFrame:
    """For each title sale, the county where the registry had last listed the vehicle."""
    from fleetlens.plans import timelines

    return timelines.sale_counties(_activity(spark, folder), _listings(spark, folder))


def registered_vehicles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles with a valid registration per county and day."""
    from fleetlens.plans import timelines

    return timelines.registered_vehicles_by_day(_activity(spark, folder))


def odometer_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose odometer readings fall, with the fewest readings that must be wrong."""
    from fleetlens.plans import timelines

    return timelines.odometer_rollbacks(_activity(spark, folder))


def vin_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """The complete VIN prefixes that each one with a missing character could have been."""
    from fleetlens.plans import integrity

    return integrity.vin_repairs(tables.registrations(spark, folder))


def shared_vehicles_by_county_pair(spark: SparkSession, folder: str) -> DataFrame:
    """About how many vehicles each two counties have shared, from stored monthly summaries."""
    from fleetlens.plans import sharing
    from fleetlens.session import new_work_dir

    summaries = new_work_dir(spark, "county_vehicles")
    sharing.add_listings(_listings(spark, folder), summaries)
    return sharing.shared_vehicles(spark, summaries)


def vehicles_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles within five kilometres of every registered location."""
    from fleetlens.plans import geo

    return geo.vehicles_nearby(tables.registrations(spark, folder))


def adoption_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The levels of each county's monthly new registrations, and the months in which they changed."""
    from fleetlens.plans import forecast

    return forecast.adoption_breaks(_activity(spark, folder))


def ownership_duration_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Share of new vehicles still with their first owner after one, two and more years, per make."""
    from fleetlens.plans import timelines

    return timelines.ownership_duration_by_make(_activity(spark, folder))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each delivery file's content departs from that of the other files."""
    from fleetlens.plans import delivery

    return delivery.delivery_drift(csv_ingest(spark, folder))
