"""Normalization of platforms, SKUs, item codes, batch numbers, statuses and product titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName, as_column, reusable
from stallbook.functions.text import (
    WHITESPACE_PATTERN,
    base_name,
    contains_any,
    is_blank,
    or_empty,
    strip,
    trim,
)

AMAZON, TIKTOK, TEMU = "Amazon", "TikTok", "Temu"
# Marketplaces in report display order.
PLATFORMS = (AMAZON, TIKTOK, TEMU)

SETTLED, UNSETTLED = "Settled", "Unsettled"

UNMAPPED = "Unmapped SKU"
# Placeholders that users and spreadsheets enter for an unknown product.
_MISSING_SKU_VALUES = ("", "nan", "none", "unknown", "unmatched")

_FULFILMENT_SUFFIX_PATTERN = rf"(?i)-FB[AM]{WHITESPACE_PATTERN}*+\z"
# Batch numbers are delimited by punctuation, whitespace or Chinese characters.
_BATCH_NUMBER_PATTERN = rf"([^\x{{4e00}}-\x{{9fff}},，;；/、{WHITESPACE_PATTERN}]+)"


@reusable
def clean_sku(cell: ColumnOrName) -> Column:
    """Trim a SKU and remove one trailing -FBA or -FBM, which only marks the fulfilment channel."""
    return or_empty(trim(F.regexp_replace(cell, _FULFILMENT_SUFFIX_PATTERN, "")))


@reusable
def item_code(cell: ColumnOrName) -> Column:
    """Trim an item code and remove the trailing '.0' that spreadsheets add to numbers."""
    return F.regexp_replace(strip(cell), r"\.0\z", "")


def batch_numbers(cell: ColumnOrName) -> Column:
    """Extract batch numbers from free text, preserving order and duplicates."""
    return F.regexp_extract_all(cell, F.lit(_BATCH_NUMBER_PATTERN))


@reusable
def settlement_status(path: ColumnOrName) -> Column:
    """Derive a statement's settlement status from its file name, the only place it is recorded."""
    is_unsettled = contains_any(F.lower(base_name(path)), ("unsettled", "未结算"))
    return F.when(is_unsettled, UNSETTLED).otherwise(SETTLED)


def _lookup_marketplace(name: Column) -> Column:
    canonical_names = F.str_to_map(
        F.lit(",".join(f"{platform.lower()}:{platform}" for platform in PLATFORMS))
    )
    return F.try_element_at(canonical_names, F.replace(F.lower(name), F.lit(" ")))


@reusable
def platform_name(cell: ColumnOrName) -> Column:
    """Canonicalize a marketplace name, ignoring case and spaces. Unknown names are only trimmed."""
    name = strip(cell)
    return F.coalesce(_lookup_marketplace(name), name)


@reusable
def channel_name(cell: ColumnOrName) -> Column:
    """Like `platform_name`, but title-case each run of letters in unknown names."""
    name = strip(cell)
    tokens = F.split(name, r"(?<=\P{L})(?=\p{L})")
    return F.coalesce(
        _lookup_marketplace(name), F.array_join(F.transform(tokens, F.initcap), "")
    )


def platform_sort_order(platform: ColumnOrName) -> Column:
    """Return a marketplace's 1-based sort order in reports. Other channels sort last."""
    position = F.array_position(F.lit(list(PLATFORMS)), as_column(platform))
    return F.coalesce(F.nullifzero(position), F.lit(len(PLATFORMS) + 1)).cast("int")


def _collapse_whitespace(text: ColumnOrName) -> Column:
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


@reusable
def sku_title(
    master_sku: ColumnOrName, flavor: ColumnOrName, pack_size: ColumnOrName
) -> Column:
    """Build a display title such as 'Sea Salt 90g', or 'Unmapped SKU' if any field is unknown."""
    flavor_title = F.initcap(_collapse_whitespace(F.translate(flavor, "_", " ")))
    title = _collapse_whitespace(F.concat_ws(" ", flavor_title, pack_size))
    is_unmapped = (
        F.lower(strip(master_sku)).isin(*_MISSING_SKU_VALUES)
        | is_blank(flavor)
        | is_blank(pack_size)
        | (F.lower(title) == "other")
    )
    return F.when(is_unmapped, UNMAPPED).otherwise(title)


@reusable
def mix_label(value: ColumnOrName) -> Column:
    """Return a chart label, mapping nulls, placeholders and 'other' to 'Unmapped SKU'."""
    is_unmapped = F.lower(or_empty(value)).isin(*_MISSING_SKU_VALUES, "other")
    return F.when(is_unmapped, UNMAPPED).otherwise(as_column(value))
