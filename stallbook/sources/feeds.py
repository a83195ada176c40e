"""Read export files in any supported layout into tables of raw fields."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.columns import reusable
from stallbook.functions.text import contains_any, join_sorted
from stallbook.sources import headers, layouts
from stallbook.sources.layouts import FEEDS, Feed
from stallbook.sources.pages import read_pages
from stallbook.sources.routing import export_role


def read_feed_pages(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Read the feeds' files into pages, adding the `feed`, header and field `positions`.

    Other files are not decoded. Sheets that match no feed and files without rows each retain one
    page with a null feed, so that `skipped_files` can account for every file.
    """
    feed_files = files.filter(
        export_role().isin(*sorted({feed.role for feed in feeds}))
    )
    matching_feeds = F.array(
        *(F.when(_is_feed_sheet(feed), feed.name) for feed in feeds)
    )
    pages = (
        read_pages(feed_files)
        .withColumn("role", export_role())
        .withColumn("feed", F.explode_outer(F.array_compact(matching_feeds)))
        .filter("feed IS NOT NULL OR first_page")
    )
    header_aliases = _lookup_by_feed(
        {feed.name: feed.headers for feed in feeds}, "map<string,array<string>>"
    )
    required_fields = _lookup_by_feed(
        {feed.name: feed.required for feed in feeds}, "array<string>"
    )
    positions = F.transform_values(
        header_aliases,
        lambda _, names: headers.position_by_name(
            "lower_headers", F.transform(names, F.lower)
        ),
    )
    return (
        headers.with_header(pages, _detect_header())
        .withColumn("lower_headers", F.transform("headers", F.lower))
        .withColumn("positions", positions)
        .withColumn("lacking", F.array_intersect(_missing_fields(), required_fields))
        .drop("lower_headers", "sheet_names")
    )


def _lookup_by_feed(values: Mapping[str, object], value_type: str) -> Column:
    """Look up each page's `feed` in `values`."""
    feed_map = F.from_json(F.lit(json.dumps(values)), f"map<string,{value_type}>")
    return F.try_element_at(feed_map, "feed")


def _is_feed_sheet(feed: Feed) -> Column:
    def find_sheet_name(predicate: Callable[[Column], Column]) -> Column:
        return F.get(F.filter("sheet_names", predicate), 0)

    if feed is layouts.WAREHOUSE_ORDERS_FEED:
        is_selected = F.col("sheet_name") == F.coalesce(
            find_sheet_name(lambda name: name == "Sheet1"),
            find_sheet_name(lambda name: name.contains("订单")),
            F.get("sheet_names", 0),
        )
    elif feed is layouts.WAREHOUSE_PRODUCTS_FEED:
        is_selected = F.col("sheet_name") == find_sheet_name(
            lambda name: contains_any(F.lower(name), ("商品", "product"))
        )
    else:
        is_selected = F.col("sheet_no") == 1
    return (F.col("role") == feed.role) & is_selected


@reusable
def _detect_header() -> Column:
    feed = F.col("feed")
    is_workbook = F.isnotnull("sheet_name")
    return (
        F.when(
            feed == layouts.AMAZON_FEED.name,
            headers.first_row_with_marker(layouts.AMAZON_HEADER_MARKERS),
        )
        .when((feed == layouts.TEMU_FEED.name) & is_workbook, headers.two_row_header())
        .otherwise(headers.first_row())
    )


def _missing_fields() -> Column:
    return F.map_keys(F.map_filter("positions", lambda _, position: F.isnull(position)))


def extract_feed_rows(pages: DataFrame, *feeds: Feed) -> DataFrame:
    """Extract the feeds' data rows with raw values. Fields not in a row's own feed are null."""
    feed_pages = pages.filter(F.col("feed").isin([feed.name for feed in feeds]))
    # Avoid a filter here: predicate pushdown would repeat header detection for every header alias.
    masked_pages = feed_pages.withColumn(
        "rows", F.when(F.size("lacking") == 0, F.col("rows"))
    )
    positions = {
        field: F.try_element_at("positions", F.lit(field))
        for feed in feeds
        for field in feed.headers
    }
    return headers.extract_data_rows(masked_pages, positions, "feed", "source_path")


def read_feed(files: DataFrame, feed: Feed) -> DataFrame:
    """Read the data rows from all files of a single feed."""
    return extract_feed_rows(read_feed_pages(files, [feed]), feed).drop("feed")


def feed_sheets(pages: DataFrame) -> DataFrame:
    """Return one row per file and feed, with its header."""
    return pages.filter("first_page AND feed IS NOT NULL").drop("rows")


def summarize_layout_drift(pages: DataFrame) -> DataFrame:
    """Return one row per feed and header layout, with its export time range and missing fields."""
    return (
        feed_sheets(pages)
        .groupBy("feed", F.array_join("headers", "|").alias("layout"))
        .agg(
            F.count("*").alias("file_count"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
            F.min("source_path").alias("example_path"),
            F.min_by(join_sorted(_missing_fields(), ", "), "source_path").alias(
                "missing_fields"
            ),
        )
    )


def skipped_files(pages: DataFrame) -> DataFrame:
    """Return the fully or partially skipped files in `read_feed_pages` output, with the reason."""
    missing_message = F.concat(
        "feed", F.lit(" lacks a column for "), join_sorted("lacking", ", ")
    )
    skip_reason = F.coalesce("problem", F.when(F.size("lacking") > 0, missing_message))
    file_summary = (
        pages.filter("first_page")
        .groupBy("source_path")
        .agg(
            join_sorted(F.collect_set(skip_reason), "; ").alias("trouble"),
            F.count("feed").alias("used"),
        )
    )
    return file_summary.filter("trouble != '' OR used = 0").selectExpr(
        "source_path", "if(trouble != '', trouble, 'no sheet to read') AS reason"
    )
