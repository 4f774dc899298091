"""Column names, defaults and constants shared by every job.

Sale files arrive with human headers (``Date of Purchase``); inside the library every
column is snake_case (``date_of_purchase``). The raw sale fields are all text: nothing is
parsed until cleaning.
"""

from __future__ import annotations

# Identifier columns that travel with each raw sale row but are not sale fields.
TRANSACTION_ID = "transaction_id"
UPLOAD_ID = "upload_id"
LINE_NO = "line_no"
ID_COLUMNS = (TRANSACTION_ID, UPLOAD_ID, LINE_NO)

# The 18 sale fields of a raw ticket sale, in file order.
SALE_FIELDS = (
    "date_of_purchase",
    "time_of_purchase",
    "purchase_type",
    "payment_method",
    "railcard",
    "ticket_class",
    "ticket_type",
    "price",
    "departure_station",
    "arrival_destination",
    "date_of_journey",
    "departure_time",
    "arrival_time",
    "actual_arrival_time",
    "journey_status",
    "reason_for_delay",
    "refund_request",
    "delayed_minutes",
)

RAW_SALE_COLUMNS = ID_COLUMNS + SALE_FIELDS

# Columns that cleaning derives, appended after the sale fields.
DERIVED_COLUMNS = ("departure_datetime", "departure_hour", "full_journey")
CLEAN_COLUMNS = SALE_FIELDS + DERIVED_COLUMNS

# Header names used by sale files, mapped to library column names.
HEADER_TO_COLUMN = {
    "Transaction ID": "transaction_id",
    "Date of Purchase": "date_of_purchase",
    "Time of Purchase": "time_of_purchase",
    "Purchase Type": "purchase_type",
    "Payment Method": "payment_method",
    "Railcard": "railcard",
    "Ticket Class": "ticket_class",
    "Ticket Type": "ticket_type",
    "Price": "price",
    "Departure Station": "departure_station",
    "Arrival Destination": "arrival_destination",
    "Date of Journey": "date_of_journey",
    "Departure Time": "departure_time",
    "Arrival Time": "arrival_time",
    "Actual Arrival Time": "actual_arrival_time",
    "Journey Status": "journey_status",
    "Reason for Delay": "reason_for_delay",
    "Refund Request": "refund_request",
    "Delayed Minutes": "delayed_minutes",
}
COLUMN_TO_HEADER = {v: k for k, v in HEADER_TO_COLUMN.items()}

# Field texts that a CSV reader with default settings treats as missing. The empty
# field is missing too. These are the default missing-value markers of the common
# Python CSV reader, so a file exported elsewhere reads back the same way here.
NULL_TOKENS = (
    "None",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Defined peak departure hours: 06-08 in the morning and 16-18 in the evening.
PEAK_HOURS = (6, 7, 8, 16, 17, 18)
# Off-peak is every other hour of the day; the unknown hour -1 is in neither set.
OFF_PEAK_HOURS = tuple(h for h in range(24) if h not in PEAK_HOURS)
UNKNOWN_HOUR = -1

# Period names used by period filters and period-labelled reports.
PERIOD_ALL = "all"
PERIOD_PEAK = "peak"
PERIOD_OFF_PEAK = "off-peak"
PERIOD_UNKNOWN = "unknown"

# Fill values used when a column is absent from the input entirely.
ABSENT_COLUMN_DEFAULTS = {
    "ticket_type": "Unknown",
    "price": 0.0,
    "railcard": "None",
    "refund_request": "No",
    "journey_status": "On Time",
    "payment_method": "Unknown",
    "reason_for_delay": "Unknown",
}

# Fallback fill values when a column is present but holds no value at all.
RAILCARD_FALLBACK = "None"
REASON_FALLBACK = "Unknown"

# Route label pieces: a missing station prints as 'nan'; a table without station
# columns gets one constant label.
ROUTE_SEPARATOR = " to "
MISSING_STATION_TEXT = "nan"
UNKNOWN_ROUTE = "Unknown route"

# Delay-minute band edges, left-closed: [0,1), [1,5), [5,15), [15,30), [30,60), [60,inf).
DEFAULT_DELAY_EDGES = (0.0, 1.0, 5.0, 15.0, 30.0, 60.0, float("inf"))

# Price is held as an exact decimal so totals do not depend on partitioning.
PRICE_TYPE = "decimal(18,4)"
