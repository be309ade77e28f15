"""Source schemas for the operator's transactional data and the event listings.

The constraints describe valid data. Incoming rows may violate them; quality checks report such
rows and loads quarantine them. `recorded_on` is the date a row was ingested into the central
store, which can be months after the transaction or event it describes.
"""

from starmart.schema.table import DATE, ID, MONEY, TEXT, TIMESTAMP, Field, TableSpec

VEHICLE = TableSpec(
    "vehicle",
    primary_key=("vehicle_id",),
    fields=(
        Field("vehicle_id", ID),
        Field("vehicle_type", TEXT),
        Field("plate", TEXT, max_length=7, unique=True),
        Field("description", TEXT, required=False),
    ),
)

EMPLOYEE = TableSpec(
    "employee",
    primary_key=("employee_id",),
    fields=(
        Field("employee_id", ID),
        Field("name", TEXT, max_length=100),
        Field("tax_id", TEXT, max_length=11, unique=True),
        Field("salary", MONEY),
        Field("is_driver", "boolean"),
        Field("is_admin", "boolean"),
    ),
)

DRIVER = TableSpec(
    "driver",
    primary_key=("employee_id",),
    fields=(Field("employee_id", ID, parent="employee"),),
)

ADMIN_STAFF = TableSpec(
    "admin_staff",
    primary_key=("employee_id",),
    fields=(Field("employee_id", ID, parent="employee"),),
)

PASSENGER = TableSpec(
    "passenger",
    primary_key=("passenger_id",),
    fields=(
        Field("passenger_id", ID),
        Field("name", TEXT, max_length=100),
        Field("tax_id", TEXT, max_length=11, unique=True),
        Field("birth_date", DATE),
    ),
)

ADDRESS = TableSpec(
    "address",
    primary_key=("address_id",),
    fields=(
        Field("address_id", ID),
        Field("postcode", TEXT, max_length=8),
        Field("city", TEXT),
        Field("house_number", "int"),
        Field("state", TEXT, max_length=2),
        Field("street", TEXT),
        Field("landmark", TEXT),
    ),
)

MAINTENANCE = TableSpec(
    "maintenance",
    primary_key=("maintenance_id",),
    fields=(
        Field("maintenance_id", ID),
        Field("description", TEXT),
        Field("service_date", DATE),
        Field("cost", "double"),
        Field("vehicle_id", ID, parent="vehicle"),
        Field("recorded_on", DATE),
    ),
)

PAYROLL = TableSpec(
    "payroll",
    primary_key=("payroll_id",),
    fields=(
        Field("payroll_id", ID),
        Field("amount", "double"),
        Field("tax", "double"),
        Field("pay_date", DATE),
        Field("employee_id", ID, parent="employee"),
        Field("recorded_on", DATE),
    ),
)

TRIP = TableSpec(
    "trip",
    primary_key=("trip_id",),
    fields=(
        Field("trip_id", ID),
        Field("starts_at", TIMESTAMP),
        Field("ends_at", TIMESTAMP),
        Field("fare", MONEY),
        Field("driver_id", ID, parent="driver"),
        Field("vehicle_id", ID, parent="vehicle"),
        Field("destination_id", ID, parent="address"),
        Field("origin_id", ID, parent="address"),
    ),
)

TICKET = TableSpec(
    "ticket",
    primary_key=("passenger_id", "trip_id"),
    fields=(
        Field("paid_at", TIMESTAMP),
        Field("passenger_id", ID, parent="passenger"),
        Field("trip_id", ID, parent="trip"),
        Field("recorded_on", DATE),
    ),
)

PASSENGER_ADDRESS = TableSpec(
    "passenger_address",
    primary_key=("address_id", "passenger_id"),
    fields=(
        Field("address_id", ID, parent="address"),
        Field("passenger_id", ID, parent="passenger"),
    ),
)

TRIP_SUGGESTION = TableSpec(
    "trip_suggestion",
    primary_key=("passenger_id", "address_id"),
    fields=(
        Field("endpoint", TEXT),
        Field("suggested_at", TIMESTAMP),
        Field("passenger_id", ID, parent="passenger"),
        Field("address_id", ID, parent="address"),
    ),
)

PASSENGER_SIGNUP = TableSpec(
    "passenger_signup",
    primary_key=("signup_id",),
    fields=(
        Field("signup_id", ID),
        Field("batch_id", ID),
        Field("passenger_id", ID),
        Field("name", TEXT, max_length=100),
        Field("tax_id", TEXT, max_length=11, unique=True),
        Field("birth_date", TEXT),
    ),
)

EVENT_FEED = TableSpec(
    "event_feed",
    primary_key=("line_no",),
    fields=(
        Field("line_no", ID),
        Field("event_date", TEXT),
        Field("event_name", TEXT, max_length=200),
        Field("city", TEXT, max_length=100),
        Field("state", TEXT, max_length=2),
        Field("category", TEXT, required=False, max_length=100),
        Field("recorded_on", DATE),
    ),
)

EVENT_PAGE = TableSpec(
    "event_page",
    primary_key=("page_id",),
    fields=(
        Field("page_id", ID),
        Field("url", TEXT),
        Field("html", TEXT, required=False),
    ),
)

# Operational tables in dependency order: foreign keys only reference tables in earlier tiers.
OPERATIONAL_TIERS = (
    (VEHICLE, EMPLOYEE, PASSENGER, ADDRESS),
    (DRIVER, ADMIN_STAFF, MAINTENANCE, PAYROLL, PASSENGER_ADDRESS, TRIP_SUGGESTION),
    (TRIP,),
    (TICKET,),
)
OPERATIONAL_TABLES = tuple(spec for tier in OPERATIONAL_TIERS for spec in tier)
