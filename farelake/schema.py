"""Column names and types of the bronze and silver (consumption) tables."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingestion_timestamp"

# Canonical trip schema that every source file is conformed to.
TRIP_COLUMNS = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Pickup and dropoff timestamp column names per fleet. Other columns are matched by name.
FLEET_TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}

# These fleets do not report vendor, passenger count, distance or fare data.
UNMETERED_FLEETS = ("fhv",)

# Bronze row lineage: the source file's period and path, and the ingestion timestamp.
LINEAGE_COLUMNS = {
    "year": "int",
    "month": "int",
    SOURCE_FILE: "string",
    INGESTED_AT: "timestamp_ntz",
}

BRONZE_COLUMNS = TRIP_COLUMNS | LINEAGE_COLUMNS
BRONZE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in BRONZE_COLUMNS.items())

# Columns retained in the silver table. Together they form the deduplication key.
SILVER_COLUMNS = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "total_amount": "double",
    "trip_distance": "double",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "int",
}

# Columns a source must have to be loaded into the silver table.
REQUIRED_COLUMNS = (
    "VendorID",
    "passenger_count",
    "total_amount",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
)

# The charges that add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

MEASURES = ("total_amount", "trip_distance", "passenger_count")
ROUTE_KEY = ("PULocationID", "DOLocationID")

# Join key that matches a correction or refund to its original trip. Not unique.
TRIP_KEY = ("VendorID", PICKUP, DROPOFF, *ROUTE_KEY)

# Identifies a single load of a file. A reloaded or reissued file gets a new ingestion timestamp.
FILE_LOAD_KEY = (SOURCE_FILE, INGESTED_AT)

# Bronze is partitioned by source file period, silver by pickup month.
FILE_PERIOD = ("year", "month")
PICKUP_MONTH = ("pickup_year", "pickup_month")
PICKUP_DAY = (*PICKUP_MONTH, "pickup_day")

# Parquet filter pushdown in Spark supports DATE but not TIMESTAMP_NTZ, so trip tables store both.
PICKUP_DATE = "pickup_date"
GENERATED_COLUMNS = {PICKUP_DATE: f"DATE({PICKUP})"}

CONSUMPTION_COLUMNS = (*SILVER_COLUMNS, *PICKUP_MONTH, "pickup_hour")
