"""Declared schemas of the input tables and of the report.

Types are fixed at the source so no reader infers them: ids are 64-bit,
timestamps are wall-clock (``TIMESTAMP_NTZ``) so the session time zone never
moves a calendar-day boundary, and odometer readings are doubles.
"""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("account_id", T.LongType()),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

HISTORY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("create_date", T.TimestampNTZType()),
    T.StructField("physical_odometer_km", T.DoubleType()),
    T.StructField("odometer_km", T.DoubleType()),
    T.StructField("upload_date", T.TimestampNTZType()),
])

# The five log columns the report job extracts and exports.
HISTORY_EXTRACT_COLUMNS = ["user_id", "event_type", "create_date",
                           "physical_odometer_km", "odometer_km"]

# Report columns in output order, with their types.
REPORT = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("logs", T.LongType()),
    T.StructField("exceptions", T.LongType()),
    T.StructField("exception_pct", T.StringType()),
    T.StructField("below_zero", T.LongType()),
    T.StructField("below_zero_pct", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("type_count", T.StringType()),
    T.StructField("type_pct", T.StringType()),
])

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Display headers of the exported report CSV, column by column; the first
# (row number) column has an empty header.
REPORT_HEADERS = {
    "row_no": "",
    "email": "Email",
    "account_name": "Account name",
    "first_name": "First name",
    "last_name": "Last name",
    "logs": "Logs",
    "exceptions": "Exceptions",
    "exception_pct": "Exceptions/Logs",
    "below_zero": "Exceptions under zero",
    "below_zero_pct": "Except UnZero/Logs",
    "event_type": "Exceptions type",
    "type_count": "Exceptions type num",
    "type_pct": "Exceptions Type/Logs",
}
