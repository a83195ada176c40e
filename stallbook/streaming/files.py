"""Streaming ingestion of Amazon and TikTok export files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stallbook.mart.marketplaces import build_direct_lines
from stallbook.mart.tables import LINE_SCHEMA, PRODUCT_ATTRIBUTES
from stallbook.schemas import LONG, schema
from stallbook.session import run_concurrently
from stallbook.sources import feeds
from stallbook.sources.ingest import SKIPPED_FILES
from stallbook.sources.layouts import AMAZON_FEED, TIKTOK_FEED
from stallbook.storage.store import Transaction, Table
from stallbook.streaming.sink import store_writer

# Sales lines before enrichment with product attributes.
LANDED_LINES = Table(
    "landed_lines",
    schema(
        *(
            field
            for field in LINE_SCHEMA
            if field.name not in ("master_sku", *PRODUCT_ATTRIBUTES)
        ),
        "source_path",
        ("row_no", LONG),
    ),
)


def file_lines_writer(files: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that appends each new file's sales lines and records unreadable files."""
    return store_writer(files, output_dir, _load_files)


def _load_files(draft: Transaction, files: DataFrame) -> None:
    direct_feeds = (AMAZON_FEED, TIKTOK_FEED)
    pages = feeds.read_feed_pages(files, direct_feeds).persist()
    try:
        lines = build_direct_lines(
            *(feeds.extract_feed_rows(pages, feed) for feed in direct_feeds)
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(LANDED_LINES, lines),
            lambda: draft.append(SKIPPED_FILES, feeds.skipped_files(pages)),
        )
    finally:
        pages.unpersist()
