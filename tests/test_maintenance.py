"""Tests for table mutations, retail desk procedures, derived tables and CSV imports."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from starmart.maintenance.addresses import CUSTOMER_ADDRESSES, apply_changes_atomically
from starmart.maintenance.retail_desk import (
    REJECTED_CALLS,
    SALE_DETAILS,
    SALES,
    insert_customers,
    post_sales,
)
from starmart.maintenance.tables import RETAIL_CUSTOMERS, create_warehouse_with_table
from starmart.operators.constraints import IntegrityError
from starmart.operators.mutations import (
    conform_to_schema,
    delete_joined,
    delete_where,
    update_by_key,
    update_joined,
    update_where,
)
from starmart.plans.imports import CRM_PRODUCTS, ERP_CATEGORIES, import_archive
from starmart.sources.csv_files import restore_csv_folder
from starmart.sources.snapshots import Sources
from starmart.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows, make_source_df

NOON = datetime(2024, 10, 1, 12)


@pytest.fixture
def pairs(spark: SparkSession) -> DataFrame:
    return make_df(
        spark, "id INT, a INT, b INT", [(1, 10, 20), (2, None, 30), (None, 40, 50)]
    )


def test_conform_to_schema_matches_by_name_and_defaults_only_missing_columns(
    pairs: DataFrame,
) -> None:
    schema = StructType.fromDDL("b STRING, a INT, c INT, d INT")
    assert collect_sorted_rows(
        conform_to_schema(pairs.filter("id = 2"), schema, {"a": "7", "c": "8"})
    ) == [("30", None, 8, None)]


def test_update_where_reads_pre_update_values_and_applies_updates_in_order(
    pairs: DataFrame,
) -> None:
    swap_columns = (col("a") < 20, {"a": col("b"), "b": col("a")})
    reset_id = (col("a") == 20, {"id": lit(0)})
    assert collect_sorted_rows(update_where(pairs, swap_columns, reset_id)) == [
        (None, 40, 50),
        (0, 20, 10),
        (2, None, 30),
    ]


def test_update_by_key_can_set_null_and_does_not_insert(pairs: DataFrame) -> None:
    changes_df = make_df(
        pairs.sparkSession, "id INT, b INT", [(1, None), (9, 0), (None, 0)]
    )
    assert collect_sorted_rows(update_by_key(pairs, changes_df, "id")) == [
        (None, 40, 50),
        (1, 10, None),
        (2, None, 30),
    ]


def test_joined_update_and_delete_affect_only_matched_rows(pairs: DataFrame) -> None:
    source_df = make_df(pairs.sparkSession, "id INT, note STRING", [(1, None)])
    updated_df = update_joined(pairs, source_df, "id", (isnull("note"), {"b": lit(0)}))
    assert collect_sorted_rows(updated_df, "id", "b") == [(None, 50), (1, 0), (2, 30)]
    assert collect_sorted_rows(
        delete_joined(pairs, source_df, "id", isnull("note")), "id"
    ) == [(None,), (2,)]


def test_update_by_key_fails_when_multiple_changes_match_one_row(
    pairs: DataFrame,
) -> None:
    def update_with_duplicate_key(key: int) -> DataFrame:
        return update_by_key(
            pairs,
            make_df(pairs.sparkSession, "id INT, b INT", [(key, 1), (key, 2)]),
            "id",
        )

    with pytest.raises(PySparkException, match="Several changes .* id 2"):
        update_with_duplicate_key(2).count()
    assert collect_sorted_rows(update_with_duplicate_key(9)) == collect_sorted_rows(
        pairs
    )


def test_ambiguous_address_update_leaves_table_unchanged(spark: SparkSession) -> None:
    def make_addresses_df(*rows: tuple[str, str]) -> DataFrame:
        return make_df(spark, "customer_id STRING, city STRING", rows)

    warehouse = create_warehouse_with_table(
        CUSTOMER_ADDRESSES, make_addresses_df(("A", "Oslo"), ("B", "Lima"))
    )
    with pytest.raises(IntegrityError):
        apply_changes_atomically(
            warehouse, make_addresses_df(("A", "Bari"), ("B", "Kobe"), ("B", "Cork"))
        )
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER_ADDRESSES), "customer_id", "city"
    ) == [("A", "Oslo"), ("B", "Lima")]


def test_delete_where_keeps_rows_with_null_condition(pairs: DataFrame) -> None:
    assert collect_sorted_rows(delete_where(pairs, col("a") > 0), "id") == [(2,)]


def calls(
    spark: SparkSession, procedure_name: str, args_by_call_id: dict[int, dict]
) -> DataFrame:
    rows = [
        {"call_id": call_id, "called_at": NOON, "procedure_name": procedure_name} | args
        for call_id, args in args_by_call_id.items()
    ]
    return make_source_df(spark, "procedure_calls", rows)


def test_insert_customers_records_reject_reasons_and_is_idempotent(
    spark: SparkSession,
) -> None:
    warehouse = create_warehouse_with_table(
        RETAIL_CUSTOMERS, make_df(spark, "retail_id BIGINT", [(7,)])
    )
    calls_df = calls(
        spark,
        "add_customer",
        {1: {"retail_id": 7}, 2: {}, 3: {"retail_id": 8}, 4: {"retail_id": 8}},
    )
    with warehouse.run("add") as run:
        insert_customers(run, calls_df)
    rejects = collect_sorted_rows(warehouse.read(REJECTED_CALLS), "call_id", "reason")
    assert rejects == [(1, "id_taken"), (2, "null_id"), (4, "id_taken")]

    with warehouse.run("add") as run:
        insert_customers(run, calls_df)
    assert collect_sorted_rows(
        warehouse.read(RETAIL_CUSTOMERS), "retail_id", "call_id"
    ) == [(7, None), (8, 3)]
    assert (
        collect_sorted_rows(warehouse.read(REJECTED_CALLS), "call_id", "reason")
        == rejects
    )


def make_sale(*items: tuple[int | None, int], buyer: str | None = "Kim") -> dict:
    details = [
        {"product": "Lamp", "quantity": quantity, "price": Decimal(price)}
        for quantity, price in items
    ]
    return {"full_name": buyer, "details": details}


def test_post_sales_is_idempotent_and_continues_id_sequences(
    warehouse: Warehouse,
) -> None:
    valid_sales = {1: make_sale((2, 15000), (3, 100))}
    invalid_sales = {
        2: make_sale((1, 5), (None, 5)),
        3: make_sale((1, 5), buyer=None),
        4: make_sale((10**6, 100)),
    }
    for batch in (
        valid_sales | invalid_sales,
        valid_sales | invalid_sales | {5: make_sale((1, 9))},
    ):
        with warehouse.run("post") as run:
            post_sales(run, calls(warehouse.spark, "post_sale", batch))

    assert collect_sorted_rows(
        warehouse.read(SALES), "sale_id", "call_id", "total"
    ) == [(1, 1, 30300), (2, 5, 9)]
    assert collect_sorted_rows(
        warehouse.read(SALE_DETAILS), "detail_id", "sale_id"
    ) == [(1, 1), (2, 1), (3, 2)]
    rejects = collect_sorted_rows(warehouse.read(REJECTED_CALLS), "call_id", "reason")
    assert rejects == [
        (2, "incomplete_detail"),
        (3, "no_customer"),
        (4, "total_too_large"),
    ]


def test_uncommitted_sale_headers_and_details_are_not_visible(
    warehouse: Warehouse,
) -> None:
    post_sales(
        warehouse.start("post"),
        calls(warehouse.spark, "post_sale", {1: make_sale((1, 5))}),
    )
    assert all(
        warehouse.reopened().read(table).isEmpty() for table in (SALES, SALE_DETAILS)
    )


def test_every_csv_record_is_loaded_or_rejected_with_raw_text(
    warehouse: Warehouse, awkward_dir: str
) -> None:
    lines_df = Sources(warehouse.spark, awkward_dir).table("import_lines")
    import_archive(warehouse, lines_df, CRM_PRODUCTS, ERP_CATEGORIES)

    for table, subdir in [(CRM_PRODUCTS, "crm"), (ERP_CATEGORIES, "erp")]:
        records_df = lines_df.filter(
            f"file_name LIKE '{subdir}/%' AND line_no > 1 AND line_text <> ''"
        )
        assert (
            warehouse.read(table).count() + warehouse.read_rejects(table).count()
            == records_df.count()
        )
    rejected_lines = collect_sorted_rows(
        warehouse.read_rejects(ERP_CATEGORIES), "line_text"
    )
    assert rejected_lines == [("IJ_KL,Too,few",), ("MN_OP,Too,many,Yes,",)]


def test_rejected_lines_of_any_width_preserve_raw_text_and_source_file(
    warehouse: Warehouse,
) -> None:
    # Synthetic, intentionally malformed lines.
    malformed_lines = [
        " \t",
        "," * 2_000_000,
        '"1",K,Year zero,007,,0000-01-01,',
        "2,K,Two\nlines,1,,,",
    ]
    escaped_quotes_line = '3,K,"' + 'a""' * 100_000 + '",1,,,'
    lines = [
        ("crm/ñ.csv", line_no, text)
        for line_no, text in enumerate(
            ["header", *malformed_lines, escaped_quotes_line], 1
        )
    ]
    import_archive(
        warehouse,
        make_source_df(warehouse.spark, "import_lines", lines),
        CRM_PRODUCTS,
        ERP_CATEGORIES,
    )
    assert collect_sorted_rows(
        warehouse.read(CRM_PRODUCTS), "prd_id", "length(prd_nm)"
    ) == [(3, 200_000)]
    rejects = collect_sorted_rows(
        warehouse.read_rejects(CRM_PRODUCTS), "line_text", "source_file"
    )
    assert rejects == [(text, "crm/ñ.csv") for text in sorted(malformed_lines)]


def test_restore_splits_large_csv_into_ordered_part_files_with_headers(
    spark: SparkSession, tmp_path: Path
) -> None:
    lines_df = spark.range(5, 1, -1).selectExpr(
        "'a.csv' AS file_name", "id AS line_no", "string(id) AS line_text"
    )
    restore_csv_folder(lines_df, "n", str(tmp_path / "csv"), lines_per_file=4)
    assert sorted(file.read_text() for file in tmp_path.glob("csv/*/*.txt")) == [
        "n\n2\n3\n",
        "n\n4\n5\n",
    ]
