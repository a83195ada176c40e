"""Tests for ingesting files into raw tables. All files built here, valid or corrupt, are synthetic."""

import io
from collections import defaultdict
from contextlib import suppress

import pyarrow.parquet as pq

from stallbook.mart.tables import MART_TABLES
from stallbook.plans import ingest
from stallbook.sources import layouts
from stallbook.sources.decoding import UnreadableFileError, read_sheets
from stallbook.sources.ingest import SKIPPED_FILES, find_files, ingest_files
from stallbook.storage.store import Store
from tests import brute_force
from tests.comparing import Expected, assert_rows_equal, collect_sorted_rows
from tests.files import (
    export_tables_to_files,
    write_files,
    write_export_files_table,
    build_csv,
    build_workbook,
)
from tests.tables import EXPORT_TIME, generate_edge_case_tables, write_input_tables


def test_files_are_routed_by_most_specific_filename_keyword(spark, tmp_path):
    roles = {
        "raw_data/a/b/c/d/e/_AMAZON 100%.CSV": ("amazon", ""),
        "raw_data/amazon_vs_temu.csv": ("temu_settlement", "Settled"),
        "raw_data/tiktok_结算.xlsx": ("tiktok", ""),
        "raw_data/Temu order info.xlsx": ("order_info", ""),
        "raw_data/temu_谷仓.xls": ("warehouse", ""),
        "raw_data/未结算.csv": ("temu_settlement", "Unsettled"),
        "raw_data/amazon/shift plan.csv": ("unknown", ""),
        "raw_data/~$temu.xlsx": ("ignored", ""),
        "raw_data/amazon.txt": ("ignored", ""),
        "config/amazon.csv": ("ignored", ""),
    }
    files = dict.fromkeys(roles, b"abc")
    expected = [
        (path, path.rpartition("/")[2], 3, *role) for path, role in roles.items()
    ]
    assert_rows_equal(
        ingest.file_routing(spark, write_export_files_table(tmp_path / "table", files)),
        expected,
    )
    assert_rows_equal(
        ingest.file_routing(spark, write_files(tmp_path / "a b", files)), expected
    )


def test_selects_first_candidate_by_path_for_each_dimension(spark, tmp_path):
    paths = [
        "platform_sku-mapping.csv",
        "sku master.xlsx",
        "sku_old.csv",
        "~$sku.xlsx",
        "1/组包.csv",
    ]
    data_dir = write_export_files_table(
        tmp_path, {f"config/{path}": b"" for path in paths}
    )
    assert collect_sorted_rows(ingest.dimension_file_pick(spark, data_dir)) == [
        ("bundle_mapping", None, 0),
        ("sku_mapping", "config/platform_sku-mapping.csv", 1),
        ("sku_master", "config/sku master.xlsx", 2),
        ("target_table", None, 0),
    ]


def test_ingests_raw_rows_from_csv_files_and_workbooks(spark, tmp_path):
    files = {
        "a.csv": b"x,y\n\n,z,",
        "empty.csv": b"",
        "~$lock.csv": b"x",
        "b.XLSX": build_workbook({"One": [], "Two": [[], [None, "v"]]}),
        "broken.xls": b"not a workbook",
    }
    data_dir = write_export_files_table(tmp_path, files)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(ingest.csv_ingest(spark, data_dir)) == [
        ("a.csv", 1, "utf-8", ["x", "y"]),
        ("a.csv", 3, "utf-8", ["", "z"]),
    ]
    workbook_df = ingest.workbook_ingest(spark, data_dir, output_dir)
    assert collect_sorted_rows(workbook_df) == [("b.XLSX", 2, "Two", 2, ["", "v"])]
    ((path, reason),) = collect_sorted_rows(
        Store(spark, output_dir).read(SKIPPED_FILES)
    )
    assert path == "broken.xls" and reason.startswith("unreadable")


def test_amazon_header_is_detected_after_preamble_and_applies_to_all_rows(
    spark, tmp_path
):
    header = [" SKU ", "Order ID", "order_id", "sku", "qty"]
    data_rows = [
        ["first", "worse", f"O{i}" if i else "", "second"] for i in range(4500)
    ]
    files = {
        "raw_data/amazon long.csv": build_csv([["Notes"], [], header, *data_rows]),
        "raw_data/amazon late.csv": build_csv([[], ["Date"], *[[]] * 18, ["sku"]]),
    }
    amazon_df = ingest.amazon_file_ingest(
        spark, write_export_files_table(tmp_path, files)
    )
    assert_rows_equal(
        amazon_df.select("row_no", "order_id", "date_time", "sku", "quantity"),
        [(21, None, "sku", None, None)]
        + [(4 + i, f"O{i}" if i else None, None, "first", None) for i in range(4500)],
    )


def test_temu_workbooks_have_two_header_rows(spark, tmp_path):
    sheet_rows = [
        [None, "PO单号", "商品信息 * 销售件数", " ", None, "销售回款"],
        ["No", None, "SKU ID", "SKU货号 ", "件数", None, "extra"],
        ["1", "PO1", "id", "A", "2", "9.5"],
    ]
    files = {
        "raw_data/temu.xlsx": build_workbook(
            {"明细": sheet_rows, "Other": [["x"], ["y"], ["z"]]}
        ),
        "raw_data/temu.csv": build_csv([["something else"], ["x"]]),
    }
    data_dir = write_export_files_table(tmp_path, files)
    group = "商品信息 * 销售件数"
    flattened_headers = [
        "No",
        "PO单号",
        f"{group} SKU ID",
        f"{group} SKU货号",
        f"{group} 件数",
        "销售回款",
    ]
    assert collect_sorted_rows(ingest.export_headers(spark, data_dir)) == [
        ("raw_data/temu.csv", "temu_settlement", None, 1, ["something else"]),
        (
            "raw_data/temu.xlsx",
            "temu_settlement",
            "明细",
            2,
            [*flattened_headers, "销售回款 extra"],
        ),
    ]
    assert collect_sorted_rows(ingest.temu_file_ingest(spark, data_dir)) == [
        ("raw_data/temu.csv", 2, *[None] * 7),
        ("raw_data/temu.xlsx", 3, "PO1", "A", "2", "9.5", None, None, None),
    ]


def test_warehouse_sheets_are_selected_by_name_and_skipped_independently(
    spark, tmp_path
):
    order_rows = [["订单参考号", "GC Order No"], ["B1", "W1"]]
    order_product_rows = [["订单参考号", "订单号", "SKU"], ["B2", "W2", "A"]]
    files = {
        "raw_data/warehouse 1.xlsx": build_workbook(
            {"订单": order_product_rows, "Sheet1": order_rows, "PRODUCTS": order_rows}
        ),
        "raw_data/warehouse 2.xlsx": build_workbook(
            {"Cover": order_rows, "订单商品": order_product_rows}
        ),
        "raw_data/warehouse 3.xlsx": build_workbook(
            {"Sheet1": [], "Outbound": order_rows}
        ),
        "raw_data/warehouse 4.csv": build_csv(order_rows),
    }
    warehouse_df = ingest.warehouse_file_ingest(
        spark, write_export_files_table(tmp_path, files)
    )
    assert collect_sorted_rows(warehouse_df) == [
        ("warehouse_orders", "raw_data/warehouse 1.xlsx", 2, "W1", "B1", None, None),
        ("warehouse_orders", "raw_data/warehouse 2.xlsx", 2, "W2", "B2", None, None),
        ("warehouse_products", "raw_data/warehouse 2.xlsx", 2, "W2", None, "A", None),
    ]


def test_order_info_missing_key_column_is_skipped_and_reported_as_layout_drift(
    spark, tmp_path
):
    files = {
        "raw_data/order_info a.csv": build_csv(
            [["订单号", "批次订单号"], ["PO1", "B1"]], "gb18030"
        ),
        "raw_data/order_info b.csv": build_csv([["订单号", "State"], ["PO2", "CA"]]),
        "raw_data/order_info c.csv": build_csv([["订单号", "State"]]),
    }
    data_dir = write_export_files_table(tmp_path, files)
    output_dir = str(tmp_path / "out")
    order_info_df = ingest.order_info_file_ingest(spark, data_dir, output_dir)
    assert collect_sorted_rows(order_info_df) == [
        ("raw_data/order_info a.csv", 2, "PO1", "B1", None, None)
    ]
    assert collect_sorted_rows(Store(spark, output_dir).read(SKIPPED_FILES)) == [
        (
            f"raw_data/order_info {name}.csv",
            "order_info lacks a column for batch_numbers",
        )
        for name in "bc"
    ]
    first_and_last_seen = (EXPORT_TIME, EXPORT_TIME)
    assert collect_sorted_rows(
        ingest.export_layout_drift(spark, data_dir).drop("feed")
    ) == [
        (
            "订单号|State",
            2,
            *first_and_last_seen,
            "raw_data/order_info b.csv",
            "batch_numbers, created_time",
        ),
        (
            "订单号|批次订单号",
            1,
            *first_and_last_seen,
            "raw_data/order_info a.csv",
            "created_time, recipient_state",
        ),
    ]


def test_dimension_sheets_use_sheet_specific_header_rules(spark, tmp_path):
    master_rows = [
        ["Products"],
        ["商品编码", " ERP_SKU", "外箱规格", "上架状态"],
        ["A", "B", "12", "on"],
    ]
    target_rows = [
        ["Month", "channel", "target_rmb", "target_usd"],
        ["a", "b", "c", "d"],
    ]
    files = {
        "config/sku master.xlsx": build_workbook({"Items": master_rows}),
        "config/sku_old.csv": build_csv([["erp_sku"], ["stale"]]),
        "config/sku mapping.csv": build_csv([["Platform", "erp_sku "], ["Temu", " A"]]),
        "config/target.csv": build_csv(target_rows),
    }
    data_dir = write_export_files_table(tmp_path, files)
    sku_master_df = ingest.sku_master_file_ingest(spark, data_dir)
    assert collect_sorted_rows(sku_master_df) == [(3, "A", *[None] * 6, "12", "on")]
    assert collect_sorted_rows(ingest.target_file_ingest(spark, data_dir)) == [
        (2, None, "b", "d")
    ]
    mappings_df = ingest.mapping_file_ingest(spark, data_dir)
    assert collect_sorted_rows(mappings_df) == [
        ("sku_mapping", 2, "", "", " A", "", "", "", *[None] * 4)
    ]


def test_mart_built_from_files_matches_mart_built_from_input_tables(spark, tmp_path):
    tables = generate_edge_case_tables()
    files_to_skip = {
        "raw_data/amazon old.xls": (b"\xd0\xcf", "unreadable"),
        "raw_data/tiktok none.csv": (b"", "empty"),
        "raw_data/warehouse.csv": (b"a,b", "no sheet to read"),
        "raw_data/shift plan.csv": (b"a,b", "name matches no kind of export"),
        "config/sku_stale.csv": (b"erp_sku", "another file was picked"),
        "notes.txt": (b"", "not an export or sheet"),
    }
    files = export_tables_to_files(tables) | {
        path: content for path, (content, _) in files_to_skip.items()
    }
    expected = Expected(write_input_tables(tmp_path / "rows", tables)).need(
        "fact_product"
    )

    mart_dir = str(tmp_path / "mart")
    summary_df = ingest.build_mart_from_files(
        spark, write_files(tmp_path / "files", files), mart_dir
    )

    assert_rows_equal(
        summary_df,
        expected.rows(
            "SELECT platform, month, master_sku, count(*), count(DISTINCT order_id), sum(quantity),"
            " sum(gmv_incl_shipping_tax) FROM fact_product GROUP BY ALL"
        ),
    )
    store = Store(spark, mart_dir)
    assert store.holds(*MART_TABLES)
    for table in MART_TABLES:
        if table.name in ("fact_order", "sku_master", "sku_mapping", "unmatched_sku"):
            assert_rows_equal(store.read(table), expected.table(table.name))
    skip_reasons = dict(collect_sorted_rows(store.read(SKIPPED_FILES)))
    assert all(
        skip_reasons[path].startswith(reason)
        for path, (_, reason) in files_to_skip.items()
    )


def test_every_sample_file_is_ingested_or_reported_as_skipped(spark, sample_dir):
    paths = pq.read_table(f"{sample_dir}/export_files.parquet")[
        "source_path"
    ].to_pylist()
    report_jobs = (
        ingest.export_headers,
        ingest.dimension_file_pick,
        ingest.skipped_files,
    )
    reported_paths = {
        row.source_path
        for job in report_jobs
        for row in job(spark, sample_dir).collect()
    }
    assert reported_paths == set(paths)


def test_sample_file_ingest_matches_python_reference(
    spark, sample_dir, sample_expected
):
    roles = {
        path: role for path, _, _, role, _ in sample_expected.table("file_routing")
    }
    feeds = {feed.name: feed for feed in layouts.FEEDS}
    expected_headers = []
    expected_rows = defaultdict(list)
    for file in pq.read_table(f"{sample_dir}/export_files.parquet").to_pylist():
        path, content, sheets = file["source_path"], io.BytesIO(file["file_bytes"]), {}
        if roles[path] not in ("ignored", "unknown"):
            with suppress(UnreadableFileError):
                sheets = brute_force.feed_sheets(
                    roles[path], read_sheets(path, content)
                )
        for feed_name, sheet in sheets.items():
            if rows := dict(sheet.rows):
                header_row_no, headers = brute_force.find_header(
                    feed_name, sheet.name is not None, rows
                )
                expected_headers.append(
                    (path, feed_name, sheet.name, header_row_no, headers)
                )
                data_rows = {
                    row_no: row
                    for row_no, row in rows.items()
                    if row_no > header_row_no
                }
                expected_rows[feed_name] += [
                    (path, *row)
                    for row in _extract_fields(feeds[feed_name], headers, data_rows)
                ]

    assert_rows_equal(ingest.export_headers(spark, sample_dir), expected_headers)
    tables = ingest_files(find_files(spark, sample_dir)).tables
    for feed in layouts.FEEDS:
        assert expected_rows[feed.name]
        assert_rows_equal(tables[feed.table], expected_rows[feed.name])


def _extract_fields(
    feed: layouts.Feed, headers: list[str], rows: dict[int, list[str]]
) -> list[tuple]:
    lowercase_headers = [header.lower() for header in headers]
    column_indexes = {
        field: next(
            (
                lowercase_headers.index(alias.lower())
                for alias in aliases
                if alias.lower() in lowercase_headers
            ),
            None,
        )
        for field, aliases in feed.headers.items()
    }
    if any(column_indexes[field] is None for field in feed.required):
        return []
    return [
        (
            row_no,
            *(
                dict(enumerate(cells)).get(index) or None
                for index in column_indexes.values()
            ),
        )
        for row_no, cells in rows.items()
    ]
