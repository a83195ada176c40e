"""Brute-force reference implementations used to verify the library's algorithms."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, zip_longest

from stallbook.sources.decoding import Sheet


def number(cell: str) -> Decimal | None:
    """Parse a cell as a decimal, returning None if it is invalid or out of range."""
    text = cell.strip()
    with suppress(ValueError):
        if set(text) <= set("0123456789+-.eE") and abs(float(text)) < 1e10:
            return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return None


def money(cell: str) -> Decimal | None:
    """Parse a cell as a monetary amount, treating parentheses as a negative sign."""
    return number(re.sub("[,$¥￥)]", "", cell).replace("(", "-"))


def time(cell: str) -> datetime | None:
    """Parse a cell as a naive timestamp, returning None if it is invalid or out of range."""
    text = re.sub(" ([ECMP][SD]T|UTC|GMT)$", "", cell.strip().upper())
    text = re.sub(r"(T\d+:\d+:\d+)(Z|[+-]\d\d:\d\d)$", r"\1", text)
    # Reject irregular whitespace and single-digit minutes or seconds, which strptime would accept.
    if re.search(r"\s\s|[^\S ]|[-/] |:\d(?!\d)", text):
        return None
    date_formats = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y")
    formats = [
        date_fmt + time_fmt
        for date_fmt in date_formats
        for time_fmt in ("", " %H:%M", " %H:%M:%S")
    ]
    for fmt in (
        *formats,
        "%b %d, %Y %I:%M:%S %p",
        "%m/%d/%Y %I:%M:%S %p",
        "%Y-%m-%dT%H:%M:%S",
    ):
        with suppress(ValueError):
            parsed = datetime.strptime(text, fmt)
            return parsed if 1678 <= parsed.year <= 2261 else None
    return None


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
            component = component | frontier
        unvisited -= component
        result.append(component)
    return result


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def subset_counts(baskets: Iterable[Iterable], max_size: int) -> Counter:
    """Count the baskets containing each itemset (a sorted tuple) of up to `max_size` items."""
    return Counter(
        subset
        for basket in baskets
        for size in range(1, max_size + 1)
        for subset in combinations(sorted(basket), size)
    )


def feed_sheets(role: str, sheets: list[Sheet]) -> dict[str, Sheet]:
    """Map each feed in a file to the sheet it is read from."""
    if role != "warehouse":
        return {role: sheets[0]}
    named_sheets = [sheet for sheet in sheets if sheet.name is not None]
    candidates_by_feed = {
        "warehouse_orders": sorted(
            named_sheets, key=lambda s: (s.name != "Sheet1", "订单" not in s.name)
        ),
        "warehouse_products": [
            s for s in named_sheets if "商品" in s.name or "product" in s.name.lower()
        ],
    }
    return {
        feed: candidates[0]
        for feed, candidates in candidates_by_feed.items()
        if candidates
    }


def find_header(
    feed: str, in_workbook: bool, rows: dict[int, list[str]]
) -> tuple[int, list[str]]:
    """Return the header row number and column names of a feed's sheet."""
    stripped_rows = {
        row_no: [cell.strip() for cell in cells] for row_no, cells in rows.items()
    }
    if feed == "temu_settlement" and in_workbook:
        group_header, headers = "", []
        for top_cell, bottom_cell in zip_longest(
            stripped_rows.get(1, []), stripped_rows.get(2, []), fillvalue=""
        ):
            group_header = top_cell or group_header
            headers.append(f"{group_header} {bottom_cell}".strip())
        return 2, headers
    for row_no, cells in stripped_rows.items():
        matched_headers = {"order id", "sku", "product sales"} & {
            cell.lower() for cell in cells
        }
        if feed == "amazon" and row_no <= 20 and matched_headers:
            return row_no, cells
    return min(stripped_rows.items())
