"""Column names, source headers, types and label vocabularies of the registry data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 registry columns in source order, with the header each one carries in the raw CSV
# delivery and its Spark type.
SOURCE_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("vin", "VIN (1-10)", T.StringType()),
    ("county", "County", T.StringType()),
    ("city", "City", T.StringType()),
    ("state", "State", T.StringType()),
    ("postal_code", "Postal Code", T.IntegerType()),
    ("model_year", "Model Year", T.IntegerType()),
    ("make", "Make", T.StringType()),
    ("model", "Model", T.StringType()),
    ("ev_type", "Electric Vehicle Type", T.StringType()),
    ("cafv_eligibility", "Clean Alternative Fuel Vehicle (CAFV) Eligibility", T.StringType()),
    ("electric_range", "Electric Range", T.IntegerType()),
    ("base_msrp", "Base MSRP", T.IntegerType()),
    ("legislative_district", "Legislative District", T.IntegerType()),
    ("dol_vehicle_id", "DOL Vehicle ID", T.LongType()),
    ("vehicle_location", "Vehicle Location", T.StringType()),
    ("electric_utility", "Electric Utility", T.StringType()),
    ("census_tract", "2020 Census Tract", T.LongType()),
]

REGISTRY_COLUMNS: list[str] = [name for name, _, _ in SOURCE_COLUMNS]
HEADER_OF: dict[str, str] = {name: header for name, header, _ in SOURCE_COLUMNS}
COLUMN_OF_HEADER: dict[str, str] = {header: name for name, header, _ in SOURCE_COLUMNS}
TYPE_OF: dict[str, T.DataType] = {name: dtype for name, _, dtype in SOURCE_COLUMNS}
INTEGER_COLUMNS: list[str] = [
    name for name, _, dtype in SOURCE_COLUMNS if isinstance(dtype, (T.IntegerType, T.LongType))
]

REGISTRY_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, _, dtype in SOURCE_COLUMNS]
)

# The twelve analysis columns of the canonical vehicle table, in output order.
VEHICLE_COLUMNS: list[str] = [
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_eligibility",
    "electric_range",
    "base_msrp",
    "county",
    "city",
    "state",
    "legislative_district",
    "electric_utility",
]

# Electric vehicle type labels.
BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
EV_TYPES = [BEV, PHEV]

# Clean alternative fuel vehicle eligibility labels.
CAFV_ELIGIBLE = "Clean Alternative Fuel Vehicle Eligible"
CAFV_LOW_RANGE = "Not eligible due to low battery range"
CAFV_UNKNOWN = "Eligibility unknown as battery range has not been researched"
CAFV_LABELS = [CAFV_ELIGIBLE, CAFV_LOW_RANGE, CAFV_UNKNOWN]

# The text whose presence marks a label as eligible (a case-sensitive substring test).
ELIGIBLE_MARK = "Eligible"

# Canonical spellings of the registry's transaction types.
ORIGINAL_REGISTRATION = "Original Registration"
REGISTRATION_RENEWAL = "Registration Renewal"
TRANSFER_OF_TITLE = "Transfer of Title"
ORIGINAL_TITLE = "Original Title"
TRANSFER_REGISTRATION = "Transfer Registration"
TRANSACTION_TYPES = [
    ORIGINAL_REGISTRATION,
    REGISTRATION_RENEWAL,
    TRANSFER_OF_TITLE,
    ORIGINAL_TITLE,
    TRANSFER_REGISTRATION,
]

# Label given to vehicles outside the legislative district system (registered out of state).
OUTSIDE_DISTRICTS_LABEL = "Not Washington"

# Columns of the title and registration transaction stream.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("vin", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.IntegerType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ev_type", T.StringType()),
        T.StructField("sale_price", T.IntegerType()),
        T.StructField("odometer", T.IntegerType()),
        T.StructField("new_or_used", T.StringType()),
    ]
)
ACTIVITY_COLUMNS: list[str] = [f.name for f in ACTIVITY_SCHEMA.fields]

# Columns of the registry change feed: change metadata, then the after-image of the vehicle.
UPDATE_META_COLUMNS = ["change_id", "dol_vehicle_id", "op", "changed_at"]
AFTER_IMAGE_COLUMNS: list[str] = [c for c in REGISTRY_COLUMNS if c != "dol_vehicle_id"]
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + [T.StructField(c, TYPE_OF[c]) for c in AFTER_IMAGE_COLUMNS]
)

# Result schema shared by every data-quality rule evaluation.
RULE_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("checked", T.LongType()),
        T.StructField("unexpected", T.LongType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("mostly", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
    ]
)
