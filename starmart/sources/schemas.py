"""Explicit schemas and keys of the source tables. Schema inference is never used."""

_COMPANY_COLUMNS = """company_name STRING, contact_name STRING, contact_title STRING, address STRING, city STRING,
    region STRING, postal_code STRING, country STRING, phone STRING, fax STRING"""

SCHEMAS = {
    # Order-entry system. Each table holds full snapshots, identified by snapshot_date.
    "src_customers": f"customer_id STRING, {_COMPANY_COLUMNS}, snapshot_date DATE",
    "src_suppliers": f"supplier_id BIGINT, {_COMPANY_COLUMNS}, snapshot_date DATE",
    "src_employees": """
        employee_id BIGINT, last_name STRING, first_name STRING, title STRING, title_of_courtesy STRING,
        birth_date TIMESTAMP_NTZ, hire_date TIMESTAMP_NTZ, address STRING, city STRING, region STRING,
        postal_code STRING, country STRING, home_phone STRING, extension STRING, photo BINARY, notes STRING,
        reports_to BIGINT, photo_path STRING, email STRING, secondary_email STRING, salary DECIMAL(10,2),
        bonus DECIMAL(10,2), dept_id BIGINT, snapshot_date DATE""",
    "src_products": """
        product_id BIGINT, product_name STRING, supplier_id BIGINT, category_id BIGINT,
        quantity_per_unit STRING, unit_price DECIMAL(19,4), units_in_stock SMALLINT, units_on_order SMALLINT,
        reorder_level SMALLINT, discontinued BOOLEAN, snapshot_date DATE""",
    "src_categories": "category_id BIGINT, category_name STRING, snapshot_date DATE",
    "src_shippers": "shipper_id BIGINT, company_name STRING, phone STRING, snapshot_date DATE",
    "src_orders": """
        order_id BIGINT, customer_id STRING, employee_id BIGINT, order_date TIMESTAMP_NTZ,
        required_date TIMESTAMP_NTZ, shipped_date TIMESTAMP_NTZ, ship_via BIGINT, freight DECIMAL(19,4),
        ship_name STRING, ship_address STRING, ship_city STRING, ship_region STRING, ship_postal_code STRING,
        ship_country STRING, snapshot_date DATE""",
    "src_order_details": """
        order_id BIGINT, product_id BIGINT, unit_price DECIMAL(19,4), quantity SMALLINT, discount FLOAT,
        snapshot_date DATE""",
    # Back-office tables.
    "departments": "dept_id BIGINT, dept_name STRING",
    "retail_customers": "retail_id BIGINT, full_name STRING, age INT, city STRING",
    "procedure_calls": """
        call_id BIGINT, called_at TIMESTAMP_NTZ, procedure_name STRING, retail_id BIGINT, full_name STRING,
        age INT, city STRING, details ARRAY<STRUCT<product: STRING, quantity: INT, price: DECIMAL(10,2)>>""",
    "import_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    # Star schema exported from a legacy warehouse. Five dimensions share two files, distinguished by table_name.
    "star_versions": """
        member_key BIGINT, table_name STRING, member_id BIGINT, company_name STRING, contact_name STRING,
        contact_title STRING, address STRING, city STRING, region STRING, postal_code STRING, country STRING,
        start_date DATE, end_date DATE, is_current BOOLEAN""",
    "star_members": """
        member_key BIGINT, table_name STRING, member_id BIGINT, member_name STRING, city STRING, region STRING,
        country STRING, category_name STRING, supplier_id BIGINT, supplier_name STRING""",
    "star_dim_date": """
        date_key BIGINT, date DATE, day SMALLINT, month SMALLINT, month_name STRING, quarter SMALLINT, year SMALLINT,
        week_of_year SMALLINT, is_weekend BOOLEAN""",
    "star_fact_sales": """
        fact_sales_key BIGINT, order_date_key BIGINT, customer_key BIGINT, product_key BIGINT, employee_key BIGINT,
        shipper_key BIGINT, supplier_key BIGINT, order_number BIGINT, order_qty INT, unit_price DECIMAL(19,4),
        discount DECIMAL(5,4), extended_amount DECIMAL(19,4)""",
    # A second order source in the TPC-H layout, limited to the columns that its star schema needs.
    "customer": "c_custkey BIGINT, c_name STRING",
    "part": "p_partkey BIGINT, p_name STRING, p_type STRING, p_retailprice DOUBLE",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE, l_discount DOUBLE",
}

# Primary keys of the order-entry tables, within one snapshot.
PRIMARY_KEYS = {
    "src_customers": ("customer_id",),
    "src_employees": ("employee_id",),
    "src_products": ("product_id",),
    "src_categories": ("category_id",),
    "src_suppliers": ("supplier_id",),
    "src_shippers": ("shipper_id",),
    "src_orders": ("order_id",),
    "src_order_details": ("order_id", "product_id"),
}

# Foreign keys as (table, column, parent table).
FOREIGN_KEYS = (
    ("src_orders", "customer_id", "src_customers"),
    ("src_orders", "employee_id", "src_employees"),
    ("src_orders", "ship_via", "src_shippers"),
    ("src_order_details", "order_id", "src_orders"),
    ("src_order_details", "product_id", "src_products"),
    ("src_products", "category_id", "src_categories"),
    ("src_products", "supplier_id", "src_suppliers"),
)

ORDER_ENTRY_TABLES = tuple(PRIMARY_KEYS)
