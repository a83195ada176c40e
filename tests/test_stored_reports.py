"""Tests for reports and margin updates on a stored mart, without access to its inputs."""

import re
from datetime import date
from decimal import Decimal

import pytest

from stallbook.mart.tables import FACT_TABLES, MART_TABLES, UNIT_ECONOMICS
from stallbook.plans import mart, reports, upkeep
from stallbook.reports.view import REPORTS
from stallbook.schemas import InputSchemaError
from stallbook.storage.store import Store
from tests.comparing import Expected, assert_rows_equal, collect_sorted_rows
from tests.files import write_files, build_csv, build_workbook
from tests.tables import create_df

REPORT_FILTER = {
    "platforms": ["Amazon", "Temu"],
    "first_day": date(2025, 11, 2),
    "last_day": date(2026, 3, 7),
}
RAW_FILES = {
    "raw_data/amazon.csv": build_csv(
        [
            ["date/time", "order id", "sku", "order state", "product sales"],
            ["2025-12-01", "1", "A", "NY", "30"],
            ["2026-01-01", "2", "B", "NY", "10"],
            ["2026-05-01", "3", "B", "NY", "7"],
        ]
    ),
    "config/sku.csv": build_csv([["erp_sku", "master_sku"], ["A", "MA"], ["B", "MB"]]),
}


@pytest.fixture(scope="module")
def mart_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("mart"))
    mart.build_mart(spark, awkward_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def filtered(awkward_dir) -> Expected:
    expected = Expected(awkward_dir).need(*(fact.name for fact in FACT_TABLES))
    expected.connection.execute("DELETE FROM unit_economics_sheet")
    for fact in FACT_TABLES:
        expected.connection.execute(
            f"DELETE FROM {fact.name} WHERE platform = 'TikTok'"
            " OR order_date::DATE NOT BETWEEN '2025-11-02' AND '2026-03-07'"
        )
    return expected


@pytest.mark.parametrize(
    "name",
    [*sorted(REPORTS.keys() - {"platform_pillars"}), "report_period", "sku_titles"],
)
def test_report_reads_stored_mart_with_partition_pruning(
    spark, mart_dir, filtered, capsys, name
):
    report_df = getattr(reports, name)(
        spark, "inputs are gone", mart_dir=mart_dir, **REPORT_FILTER
    )
    assert_rows_equal(report_df, filtered.table(name))
    assert all(mart_dir in file for file in report_df.inputFiles())
    report_df.explain("formatted")
    pruning_pattern = r"PartitionFilters: .*month#\d+ >= 2025-11.*month#\d+ <= 2026-03"
    assert re.search(pruning_pattern, capsys.readouterr().out)
    if name in REPORTS:
        stored_df = reports.stored_report(
            spark, "inputs are gone", mart_dir, name, **REPORT_FILTER
        )
        assert_rows_equal(stored_df, filtered.table(name))


def test_first_request_builds_mart_from_raw_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "files", RAW_FILES)
    mart_dir = str(tmp_path / "mart")
    reports_df = reports.report_on_demand(spark, input_dir, mart_dir)
    assert Store(spark, mart_dir).version == 1
    assert_rows_equal(
        reports_df.filter(
            "report IN ('business_overview', 'state_summary', 'sku_leaderboard')"
        ),
        [
            ("business_overview", "2026-01", None, 40, 2, None, None),
            ("sku_leaderboard", "Amazon|MA|Unmapped SKU||", 1, 30, None, 1, None),
            ("sku_leaderboard", "Amazon|MB|Unmapped SKU||", 2, 10, None, 1, None),
            ("state_summary", "All|NY", None, 40, 2, None, 20.0),
            ("state_summary", "Amazon|NY", None, 40, 2, None, 20.0),
        ],
    )
    unfiltered_df = reports.stored_report(spark, input_dir, mart_dir, "platform_mix")
    assert collect_sorted_rows(unfiltered_df) == [("Amazon", 47, 1)]
    with pytest.raises(ValueError, match="no report 'sales'"):
        reports.stored_report(spark, input_dir, mart_dir, "sales")


def test_margins_load_from_csv_excel_or_parquet_and_overwrite_existing(spark, tmp_path):
    input_dir = write_files(tmp_path / "files", RAW_FILES)
    mart_dir = str(tmp_path / "mart")
    assert (
        mart.open_mart(spark, input_dir, mart_dir, openings=1).first()["row_count"] == 3
    )
    paths_before = Store(spark, mart_dir).paths
    header = ["Profit_Margin", "master_sku"]
    sheets = {
        "margins.csv": build_csv(
            [header, ["0.1", "MA"], [".5", "MB"], ["9", "MA"], ["35%", "MC"]]
        ),
        "margins.xlsx": build_workbook(
            {"Margins": [["A title"], header, ["0.2", "MB"]]}
        ),
        "costs.csv": build_csv([["master_sku", "cost"]]),
    }
    write_files(tmp_path, sheets)
    margins_df = create_df(
        spark, "master_sku string, profit_margin double", [("MA", 0.25)]
    )
    margins_df.write.parquet(str(tmp_path / "margins.parquet"))

    def load_margins(sheet: str):
        return upkeep.store_margins(
            spark, "inputs are gone", mart_dir, str(tmp_path / sheet)
        )

    assert collect_sorted_rows(load_margins("margins.csv")) == [
        ("MA", True, True, 0.1, "high_low", "high_low"),
        ("MB", True, True, 0.5, "low_high", "low_high"),
        ("MC", True, False, None, None, None),
    ]
    for sheet, sku, margin in [
        ("margins.xlsx", "MB", "0.2"),
        ("margins.parquet", "MA", "0.25"),
    ]:
        load_margins(sheet)
        assert collect_sorted_rows(Store(spark, mart_dir).read(UNIT_ECONOMICS)) == [
            (sku, Decimal(margin))
        ]
    with pytest.raises(InputSchemaError, match="has no column profit_margin"):
        load_margins("costs.csv")
    paths_after = Store(spark, mart_dir).paths
    assert all(
        paths_after[table.name] == paths_before[table.name] for table in MART_TABLES
    )
