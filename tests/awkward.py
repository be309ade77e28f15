"""A small, seeded edge-case dataset with frequent key conflicts, ties and missing values.

All data is synthetic, including the tax IDs and the deliberately malformed strings.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import card

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "NA",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    'nul\x00"byte',
    "Forró 🎉",
    "\uffff",
    "é" * 100,
    "n" * 100 + "   ",
    "🎉" * 101,
    "w" * 201,
]
CITIES = ["Palmas", "Palmas", "Olinda", "São Luís", "SAO LUIS", "São Luís ", ""]
TAX_IDS = [
    "",
    " ",
    "000.000.000-00",
    "00000000000",
    "1-2",
    "12",
    "12  ",
    "123456789012",
]
INVALID_DATES = [
    "",
    "date",
    "2024-02-30",
    "2024-3-10",
    "2024-03-10\n",
    " 2024-03-10",
    "0000-01-01",
]

# Dates around a leap day, a DST gap, a DST overlap, and year and half-year boundaries.
DAYS = [
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
    datetime(2024, 3, 17),
    datetime(2024, 4, 9),
    datetime(2024, 11, 3),
    datetime(2024, 12, 31, 22),
    datetime(2025, 1, 7, 22),
    datetime(2025, 6, 30, 22),
]
OFFSETS = [timedelta(minutes=m) for m in (0, 10, 30, 60, 90, 120, 150, 180, 240)]
JITTER = [timedelta(0)] * 4 + [timedelta(microseconds=1), timedelta(seconds=0.5)]

VEHICLE_IDS = [-4, 0, 7, 2**40]
EMPLOYEE_IDS = [-9, 2, 3, 5, 2**62]
PASSENGER_IDS = [-(2**62), 0, *range(10, 22)]
ADDRESS_IDS = [-1, 0, *range(30, 38)]
UNKNOWN_ID = 999


def tables(seed=7):
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        return pick(DAYS) + pick(OFFSETS) + pick(JITTER)

    def random_date():
        return random_timestamp().date()

    def random_foreign_key(parent_ids):
        """Return a skewed foreign key: a third of rows go to one hot key, and some are orphans."""
        return (
            parent_ids[1] if rng.random() < 1 / 3 else pick([*parent_ids, UNKNOWN_ID])
        )

    def maybe_replace(value, edge_cases):
        return pick(edge_cases) if rng.random() < 0.15 else value

    def random_tax_id():
        return maybe_replace(f"{rng.randrange(150):011d}", TAX_IDS)

    def random_amount():
        return pick(
            [1.005, 0.285, -0.125, 0.0, 1e-7, 1e15, round(rng.uniform(1, 900), 3)]
        )

    def random_trip(trip_id):
        start = random_timestamp()
        duration = maybe_replace(
            pick(OFFSETS), [timedelta(minutes=-30), timedelta(days=400)]
        )
        return {
            "trip_id": trip_id,
            "starts_at": start,
            "ends_at": start + duration,
            "fare": Decimal(
                maybe_replace(pick(["5.00", "7.25", "12.50"]), ["0", "-3.10", "1e17"])
            ),
            "driver_id": random_foreign_key(EMPLOYEE_IDS),
            "vehicle_id": random_foreign_key(VEHICLE_IDS),
            "destination_id": random_foreign_key(ADDRESS_IDS[:-1]),
            "origin_id": random_foreign_key(ADDRESS_IDS[:-1]),
        }

    def random_card():
        date_text = f"{pick([1, 15])} {pick(['fev', 'DEZ'])} {pick([25, 69])}"
        return card(
            maybe_replace(date_text, [None, "31 fev 25"]),
            maybe_replace(
                pick(["Feira", "Sol &amp; Mar", "A, <b>B</b>"]), [None, "", "w" * 201]
            ),
            maybe_replace(f"{pick(CITIES)} / TO", [None, "Palmas", "A/B/C"]),
            maybe_replace("Cultura", [None, "", "Zumba", "Não informado"]),
        )

    trip_ids = list(range(-5, 150))
    purchase_keys = sorted(
        {
            (random_foreign_key(PASSENGER_IDS[:-1]), random_foreign_key(trip_ids))
            for _ in range(900)
        }
    )
    tickets = [
        {
            "paid_at": random_timestamp(),
            "passenger_id": passenger_id,
            "trip_id": trip_id,
            "recorded_on": random_date(),
        }
        for passenger_id, trip_id in purchase_keys
    ]
    tickets += rng.choices(tickets, k=40) + tickets[:1] * 200
    rng.shuffle(tickets)
    suggestion_keys = sorted(
        {
            (random_foreign_key(PASSENGER_IDS), random_foreign_key(ADDRESS_IDS))
            for _ in range(200)
        }
    )

    return {
        "vehicle": [
            {
                "vehicle_id": vehicle_id,
                "vehicle_type": maybe_replace("Van", EDGE_CASE_TEXTS),
                "plate": maybe_replace(
                    f"AAA{n:04d}", ["AAA0000 ", "AAA-0000", "AAA0000/X", ""]
                ),
                "description": description,
            }
            for n, (vehicle_id, description) in enumerate(
                zip([*VEHICLE_IDS, *range(100, 200)], [None, *EDGE_CASE_TEXTS])
            )
        ],
        "employee": [
            {
                "employee_id": employee_id,
                "name": maybe_replace("Ana", EDGE_CASE_TEXTS),
                "tax_id": random_tax_id(),
                "is_driver": employee_id != 5,
                "is_admin": employee_id in (3, 5),
            }
            for employee_id in EMPLOYEE_IDS
        ],
        "passenger": [
            {
                "passenger_id": passenger_id,
                "name": maybe_replace("Rui", EDGE_CASE_TEXTS),
                "tax_id": random_tax_id(),
            }
            for passenger_id in PASSENGER_IDS
        ],
        "address": [
            {
                "address_id": address_id,
                "postcode": maybe_replace("01000000", ["01000-000"]),
                "city": pick(CITIES),
                "state": maybe_replace("TO", ["NA", "PR"]),
                "street": pick(EDGE_CASE_TEXTS),
            }
            for address_id in ADDRESS_IDS
        ],
        "maintenance": [
            {
                "maintenance_id": n,
                "description": pick(EDGE_CASE_TEXTS),
                "service_date": random_date(),
                "cost": random_amount(),
                "vehicle_id": random_foreign_key(VEHICLE_IDS),
                "recorded_on": random_date(),
            }
            for n in range(-10, 70)
        ],
        "payroll": [
            {
                "payroll_id": n,
                "amount": random_amount(),
                "tax": random_amount(),
                "pay_date": random_date(),
                "employee_id": random_foreign_key(EMPLOYEE_IDS),
                "recorded_on": random_date(),
            }
            for n in range(-60, 60)
        ],
        "trip": [random_trip(trip_id) for trip_id in trip_ids],
        "ticket": tickets,
        "trip_suggestion": [
            {
                "endpoint": pick(
                    ["Origem", "Destino", " DESTINO ", "origem", "origem\t", "Ambos"]
                ),
                "suggested_at": random_timestamp(),
                "passenger_id": passenger_id,
                "address_id": address_id,
            }
            for passenger_id, address_id in suggestion_keys
        ],
        "passenger_signup": [
            {
                "signup_id": n,
                "batch_id": rng.randrange(-5, 200),
                "passenger_id": maybe_replace(rng.randrange(150), [None, 500]),
                "name": maybe_replace("Eva", [None, *EDGE_CASE_TEXTS]),
                "tax_id": maybe_replace(random_tax_id(), [None, "1.2"]),
                "birth_date": maybe_replace(
                    "1990-05-17", [None, "1582-10-10", *INVALID_DATES]
                ),
            }
            for n in rng.sample(range(-100, 900), 300)
        ],
        "event_feed": [
            {
                "line_no": n,
                "event_date": maybe_replace(
                    random_date().isoformat(), [None, "9999-12-31", *INVALID_DATES]
                ),
                "event_name": maybe_replace(
                    pick(["Feira", "FEIRA", "Feiras", "Fera"]), [None, *EDGE_CASE_TEXTS]
                ),
                "city": maybe_replace(
                    pick(CITIES),
                    [None, "sa\u0303o lui\u0301s", " palmas", *EDGE_CASE_TEXTS],
                ),
                "state": maybe_replace("TO", [None, "", "to", "NA", "TO "]),
                "category": maybe_replace(
                    pick(["Cultura", "Sabores", None]), EDGE_CASE_TEXTS
                ),
                "recorded_on": random_date(),
            }
            for n in rng.sample(range(-50, 2000), 500)
        ],
        "event_page": [
            {
                "page_id": n,
                "html": maybe_replace(
                    "".join(random_card() for _ in range(12)), [None, "", "<p>503"]
                ),
            }
            for n in range(-3, 25)
        ],
    }
