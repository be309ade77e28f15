"""The warehouse star schema: seven dimension tables and two fact tables.

`time_of_day` is a fixed-width string, `HH:mm:ss.SSSSSS`, which sorts correctly and is lossless.
"""

from starmart.schema.table import DATE, ID, MONEY, TEXT, Field, TableSpec

DIM_CALENDAR = TableSpec(
    "dim_calendar",
    primary_key=("calendar_id",),
    fields=(
        Field("calendar_id", ID),
        Field("full_date", DATE, unique=True),
        Field("weekday", TEXT, max_length=20),
        Field("day", "int"),
        Field("month", "int"),
        Field("quarter", "int"),
        Field("year", "int"),
    ),
)

DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    primary_key=("employee_id",),
    fields=(
        Field("employee_id", ID),
        Field("name", TEXT, max_length=100),
        Field("tax_id", TEXT, max_length=11),
    ),
)

DIM_VEHICLE = TableSpec(
    "dim_vehicle",
    primary_key=("vehicle_id",),
    fields=(
        Field("vehicle_id", ID),
        Field("vehicle_type", TEXT),
        Field("plate", TEXT, max_length=7),
        Field("description", TEXT, required=False),
    ),
)

DIM_PAYMENT_METHOD = TableSpec(
    "dim_payment_method",
    primary_key=("payment_method_id",),
    fields=(
        Field("payment_method_id", ID),
        Field("payment_method", TEXT, max_length=50, unique=True),
    ),
)

DIM_PASSENGER = TableSpec(
    "dim_passenger",
    primary_key=("passenger_id",),
    fields=(
        Field("passenger_id", ID),
        Field("name", TEXT, max_length=100),
        Field("tax_id", TEXT, max_length=11),
    ),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    primary_key=("location_id",),
    fields=(
        Field("location_id", ID),
        Field("postcode", TEXT, max_length=8),
        Field("city", TEXT),
        Field("state", TEXT, max_length=2),
        Field("street", TEXT),
    ),
)

# Events have no natural key, so `line_no` records each event's source line in the feed.
DIM_EVENT = TableSpec(
    "dim_event",
    primary_key=("event_id",),
    fields=(
        Field("event_id", ID),
        Field("event_date", DATE),
        Field("name", TEXT, max_length=200),
        Field("city", TEXT, max_length=100),
        Field("state", TEXT, max_length=2),
        Field("category", TEXT, max_length=100),
        Field("line_no", ID, required=False, unique=True),
    ),
)

FACT_REVENUE = TableSpec(
    "fact_revenue",
    primary_key=("calendar_id", "passenger_id", "time_of_day"),
    fields=(
        Field("calendar_id", ID, parent="dim_calendar"),
        Field("payment_method_id", ID, parent="dim_payment_method"),
        Field("passenger_id", ID, parent="dim_passenger"),
        Field("origin_id", ID, parent="dim_location"),
        Field("destination_id", ID, parent="dim_location"),
        Field("amount", MONEY),
        Field("time_of_day", TEXT),
        Field("event_id", ID, required=False, parent="dim_event"),
    ),
    by_month=True,
    day_key="calendar_id",
)

FACT_EXPENSE = TableSpec(
    "fact_expense",
    primary_key=("calendar_id", "employee_id", "vehicle_id", "time_of_day"),
    fields=(
        Field("calendar_id", ID, parent="dim_calendar"),
        Field("employee_id", ID, parent="dim_employee"),
        Field("vehicle_id", ID, parent="dim_vehicle"),
        Field("amount", MONEY),
        Field("expense_type", TEXT, max_length=20),
        Field("description", TEXT),
        Field("time_of_day", TEXT),
    ),
    by_month=True,
    day_key="calendar_id",
)

DIMENSIONS = (
    DIM_CALENDAR,
    DIM_EMPLOYEE,
    DIM_VEHICLE,
    DIM_PAYMENT_METHOD,
    DIM_PASSENGER,
    DIM_LOCATION,
    DIM_EVENT,
)
FACTS = (FACT_REVENUE, FACT_EXPENSE)
WAREHOUSE_TABLES = DIMENSIONS + FACTS
