"""Generate small synthetic source tables with as many edge cases as their key constraints allow.

Snapshot dates differ between tables, ids span the full 64-bit range, numbers fall on rounding ties and type limits,
dates fall on version and calendar boundaries, and strings are null, empty, padded, too long or outside the Unicode BMP.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

DAYS = [date(2023, 12, 31), date(2024, 3, 1), date(2024, 9, 15)]
MAX_BIGINT = 2**63 - 1

CUSTOMER_IDS = [
    "AAAAA",
    "aaaaa",
    "AAAAA ",
    "",
    "ÉÉÉÉÉ",
    "𝒜BCDE",
    "ＡBCDE",
    "TOOLONGANID",
    "BBBBB",
    "CCCCC",
]
IDS = [0, 1, 2, 3, 4, 5, 6, -7, MAX_BIGINT, -MAX_BIGINT]

NAMES = [
    "Ana",
    " ana",
    "Ángel ",
    "MERCER",
    "Belcher\t",
    "",
    " ",
    "🌿el%_r",
    "two\nliner",
    "Вера",
]
NAMES += ["x" * 45, "x" * 44 + "y", "🌿" * 31, "🌿" * 30 + "!", "z" * 130]
PLACES = [
    None,
    "",
    "SR",
    "Valdorín",
    "VALDORÍN  ",
    " Valdorín",
    "Valdorin",
    "Puerto Zélmar",
    "metropoli ",
    "Brenovik",
]
PLACES += [" quilMORA Quilmora ", "Quilmora", "Sixteen letters A", "Sixteen letters B"]

PRICES = ["10", "19.995", "0.005", "3.3333", "7.125", "250"] * 3 + [
    "0",
    "0.0049",
    "-2.005",
    "9999999999999.994",
]
PRICES += ["9999999999999.995", "999999999999999.9999"]
DISCOUNTS = [0.0, 0.05, 0.075, 0.125, 1 / 3, 0.00496] * 3 + [
    1.0,
    1.004,
    1.005,
    -0.004,
    -0.05,
    15.0,
    5e9,
    1e13,
    3e38,
]
DISCOUNTS += [float("nan"), float("inf")]
SALARIES = [
    None,
    "0",
    "-1.05",
    "4999.99",
    "5000",
    "9999",
    "9999.50",
    "10000",
    "11499.99",
    "12000",
    "99999999.99",
]

PRODUCT_LINES = [
    "1,AB-CD-1,Plain,10,R ,2020-01-01,2019-01-01",
    '2,AB-CD-1,"Comma, and ""quotes""",,,2021-01-01,',
    "3,AB-CD-1,Same start as 2,-5,R ,2021-01-01,",
    "3,AB-CD-1,Same start as 2,-5,R ,2021-01-01,",
    f"{MAX_BIGINT},ab-cd-1, Padded ,2147483647,,0001-01-01,9999-12-31",
    '4,EF-GH-1,"",007,back\\slash,2020-02-29,',
    '"5","X","Quoted numbers","1",,"1582-10-10",',
    ",ZZ-ZZ-1,No id,1,,2020-01-01,",
    ",,,,,,",
    "",
    "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
    " \t",
    "," * 30_000,
    "6,AB-CD-2,Too few,1,R ,2020-01-01",
    "7,AB-CD-2,Too many,1,R ,2020-01-01,,",
    "8,AB-CD-2,Big cost,2147483648,,2020-01-01,",
    "9,AB-CD-2,Fraction,1.0,,2020-01-01,",
    f"{MAX_BIGINT + 1},AB-CD-2,Big id,1,,2020-01-01,",
    "10,AB-CD-2,No such day,1,,2021-02-29,",
    "11,AB-CD-2,Short date,1,,2020-1-5,",
    "12,AB-CD-2,Timestamp,1,,2020-01-01,2020-01-05T00:00",
    "13,AB-CD-2,Year zero,1,,0000-01-01,",
    "14,AB-CD-2,Long year,1,,+12020-01-01,",
]
CATEGORY_LINES = [
    "AB_CD,Kitchen,Pots, yES ",
    "AB_CD,Kitchen,Pots, yES ",
    'EF_GH,"Garden, large",,No',
    "#1,Hash,Not a comment,n/a",
    "ID,CAT,SUBCAT,MAINTENANCE",
    "category_id,category,subcategory,maintenance",
    ",,,",
    "",
    "IJ_KL,Too,few",
    "MN_OP,Too,many,Yes,",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows of every source table, keyed by table name."""
    random = Random(seed)
    return (
        _generate_order_entry_tables(random)
        | _generate_back_office_tables(random)
        | _generate_second_source_tables(random)
    )


def _generate_snapshots(
    random: Random,
    keys: Sequence[dict],
    snapshot_dates: Sequence[date],
    **column_values: Sequence | Callable,
) -> list[dict]:
    """Generate table snapshots in which rows are randomly updated, deleted, reinserted and duplicated."""

    def sample_value(column: str) -> object:
        return (
            column_values[column]()
            if callable(column_values[column])
            else random.choice(column_values[column])
        )

    rows = []
    for key in keys:
        row = {column: sample_value(column) for column in column_values}
        for snapshot_date in snapshot_dates:
            row = {
                column: sample_value(column) if random.random() < 0.12 else value
                for column, value in row.items()
            }
            rows += [key | row | {"snapshot_date": snapshot_date}] * random.choice(
                [0, 1, 1, 1, 1, 1, 1, 2, 3]
            )
    random.shuffle(rows)
    return rows


def _to_decimals(values: Sequence[str | None]) -> list[Decimal | None]:
    return [value and Decimal(value) for value in values]


def _build_key_rows(key_column: str, ids: Sequence) -> list[dict]:
    return [{key_column: value} for value in ids]


def _generate_order_entry_tables(random: Random) -> dict[str, list[dict]]:
    def sample_timestamp() -> datetime | None:
        if random.random() < 0.08:
            return random.choice(
                [
                    None,
                    datetime(1899, 12, 31),
                    datetime(1900, 1, 1, 12),
                    datetime(1900, 1, 2),
                ]
            )
        day = random.choice(DAYS) + timedelta(
            random.choice([-200, -45, -30, -29, -1, 0, 0, 1])
        )
        return datetime.combine(day, random.choice([time.min, time(2, 30), time.max]))

    def sample_snapshot_dates() -> list[date]:
        return sorted(random.sample(DAYS, random.choice([2, 3, 3])))

    def build_foreign_keys(valid_keys: Sequence, orphan_key: object) -> list:
        return [*valid_keys, *valid_keys, None, orphan_key]

    nullable_strings = [None, *NAMES]
    address_columns = {
        "city": PLACES,
        "region": PLACES[:4],
        "country": PLACES[:4],
        "postal_code": PLACES,
        "address": nullable_strings,
    }
    company_columns = {
        "company_name": NAMES,
        "contact_name": nullable_strings,
        "contact_title": nullable_strings,
        "phone": nullable_strings,
        "fax": nullable_strings,
    } | address_columns
    order_ids = [*range(1, 70), MAX_BIGINT]
    order_line_keys = [
        {"order_id": o, "product_id": p}
        for o in [*order_ids[2:], 99]
        for p in random.sample([*IDS, 99], 4)
    ]
    orders = _generate_snapshots(
        random,
        _build_key_rows("order_id", order_ids),
        sample_snapshot_dates(),
        customer_id=build_foreign_keys(CUSTOMER_IDS, "NOONE"),
        employee_id=build_foreign_keys(IDS, 99),
        ship_via=build_foreign_keys(IDS[:2] * 5, 99),
        order_date=sample_timestamp,
        required_date=sample_timestamp,
        shipped_date=sample_timestamp,
        freight=_to_decimals(
            [None, "-2.25", "2.25", "0.04", "-0.0001", "999999999999999.9999"]
        ),
        ship_name=nullable_strings,
        ship_country=PLACES,
    )
    return {
        "src_customers": _generate_snapshots(
            random,
            _build_key_rows("customer_id", CUSTOMER_IDS),
            DAYS,
            **company_columns,
        ),
        "src_suppliers": _generate_snapshots(
            random, _build_key_rows("supplier_id", IDS), DAYS, **company_columns
        ),
        "src_categories": _generate_snapshots(
            random,
            _build_key_rows("category_id", IDS),
            sample_snapshot_dates(),
            category_name=PLACES[-5:],
        ),
        "src_shippers": _generate_snapshots(
            random,
            _build_key_rows("shipper_id", IDS),
            sample_snapshot_dates(),
            company_name=NAMES,
            phone=nullable_strings,
        ),
        "src_employees": _generate_snapshots(
            random,
            _build_key_rows("employee_id", [*IDS, *range(10, 40)]),
            sample_snapshot_dates(),
            first_name=NAMES,
            last_name=NAMES,
            title=nullable_strings,
            hire_date=[
                None,
                datetime(2019, 12, 31, 23, 59),
                datetime(2020, 1, 1, 9),
                datetime(2020, 1, 2),
            ],
            reports_to=[None, 99, *IDS, *range(10, 20)],
            photo=[None, b"", b"\x00\xff"],
            home_phone=nullable_strings,
            email=[None, "", "a@example.org"],
            secondary_email=[None, "b@example.org"],
            salary=_to_decimals(SALARIES),
            bonus=_to_decimals(SALARIES),
            dept_id=[None, *range(9)],
            **address_columns,
        ),
        "src_products": _generate_snapshots(
            random,
            _build_key_rows("product_id", IDS),
            sample_snapshot_dates(),
            product_name=NAMES,
            supplier_id=build_foreign_keys(IDS, 99),
            category_id=build_foreign_keys(IDS, 99),
            quantity_per_unit=nullable_strings,
            unit_price=_to_decimals([None, *PRICES[-8:]]),
            discontinued=[True, False],
        ),
        # An order can appear in a snapshot no earlier than one day before its order date.
        "src_orders": [
            row
            for row in orders
            if not row["order_date"]
            or (row["order_date"].date() - row["snapshot_date"]).days < 2
        ],
        "src_order_details": _generate_snapshots(
            random,
            order_line_keys,
            sample_snapshot_dates(),
            unit_price=_to_decimals(PRICES),
            quantity=[1, 1, 1, 2, 3, 7, 7, 12, 32767, 0, -32768],
            discount=DISCOUNTS,
        ),
    }


def _generate_back_office_tables(random: Random) -> dict[str, list[dict]]:
    def generate_customer_attributes() -> dict:
        return {
            "full_name": random.choice([None, *NAMES]),
            "age": random.choice([None, -1, 19, 20, 24, 25, 30, 31, 35, 36, 2**31 - 1]),
            "city": random.choice(PLACES),
        }

    def make_item(
        quantity: int | None, price: str | None, product: str | None = "Lamp"
    ) -> dict:
        return {
            "product": product,
            "quantity": quantity,
            "price": price and Decimal(price),
        }

    max_price, max_quantity = "99999999.99", 2**31 - 1
    details = [
        None,
        [],
        [None],
        [make_item(2, "1.25")] * 2,
        [make_item(-3, "0.10"), make_item(1, "5", "")],
        [make_item(1, max_price)],
    ]
    details += [
        [make_item(1, max_price), make_item(1, "0.01")],
        [make_item(max_quantity, max_price), make_item(-max_quantity, max_price)],
        [make_item(-2, max_price)],
    ]
    details += [
        [make_item(None, "1")],
        [make_item(1, None)],
        [make_item(1, "1"), make_item(1, "1", None)],
    ]
    calls = [
        {
            "call_id": call_id,
            "called_at": datetime(2024, 9, 28, 2, 30)
            + timedelta(hours=12 * random.randrange(6)),
            "procedure_name": random.choice(
                ["add_customer", "update_customer", "post_sale"] * 3 + ["Post_Sale"]
            ),
            "retail_id": random.choice([None, MAX_BIGINT, *range(55, 70)]),
            "details": random.choice(details),
        }
        | generate_customer_attributes()
        for call_id in [*range(150), MAX_BIGINT]
    ]
    files = {
        "crm/a.csv": ["", *PRODUCT_LINES],
        "crm/ñ/../b.csv": [
            "1,AB-CD-9,A header that looks like a record,1,,2020-01-01,",
            PRODUCT_LINES[0],
        ],
        "crm/only_header.csv": ["prd_id"],
        "erp/a.csv": ["ID,CAT,SUBCAT,MAINTENANCE", *CATEGORY_LINES],
        "CRM/other.csv": ["prd_id", PRODUCT_LINES[0]],
    }
    departments = [
        "Sales",
        "SALES  ",
        " Sales",
        "finance",
        "Fináncé",
        "IT",
        "Human Resources",
        None,
    ]
    return {
        "departments": [
            {"dept_id": dept_id, "dept_name": name}
            for dept_id, name in enumerate(departments)
        ],
        "retail_customers": [
            {"retail_id": retail_id} | generate_customer_attributes()
            for retail_id in [*range(60), -MAX_BIGINT]
        ],
        "procedure_calls": calls + random.choices(calls, k=30),
        "import_lines": [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for file_name, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ],
    }


def _generate_second_source_tables(random: Random) -> dict[str, list[dict]]:
    invalid_values = [None, float("nan"), float("inf"), -1.0, 1e300]
    prices = [
        1.005,
        2.675,
        10.0,
        0.005,
        999999999.994,
        0.004,
        999999999.995,
        *invalid_values,
    ]
    return {
        "customer": _build_key_rows("c_custkey", IDS),
        "part": [
            {
                "p_partkey": key,
                "p_type": random.choice([None, "", "Tin", "tin"]),
                "p_retailprice": price,
            }
            for key, price in enumerate(prices)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": random.choice([None, 99, *IDS]),
                "o_orderdate": random.choice(
                    [None, datetime(1899, 1, 1), *[datetime(2023, 12, 31, 23, 59)] * 4]
                ),
            }
            for key in range(20)
        ],
        "lineitem": [
            {
                "l_orderkey": random.randrange(22),
                "l_partkey": random.choice([None, *range(len(prices) + 1)]),
                "l_quantity": random.choice(
                    [0.5, 2.5, 7.0, 32767.4] * 5 + [0.49, 32767.5, *invalid_values]
                ),
                "l_discount": random.choice(
                    [0.0, 0.015, 0.285, 1.004, -0.004] * 5
                    + [1.005, -0.005, 0.07, *invalid_values]
                ),
            }
            for _ in range(400)
        ],
    }
