"""Tests for parsing and normalizing raw cell values. All malformed values are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.functions import amounts, catalog, states, text, times
from tests import brute_force
from tests.tables import create_df

MILLIONTH = Decimal("0.000001")


def evaluate_expression(spark, schema: str, rows: list[tuple], expression) -> list:
    return (
        create_df(spark, schema, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


PARSER_CASES = {
    text.strip: {
        None: "",
        " ": "",
        "\t a b\xa0\u3000\n": "a b",
        "a\n": "a",
        "\u200ba": "\u200ba",
    },
    text.base_name: {"a/b c/d.csv": "d.csv", "d.csv": "d.csv", "a/": ""},
    amounts.money: {
        "$1,234.50": Decimal("1234.5"),
        "(12.30)": Decimal("-12.3"),
        "\u3000￥8": 8,
        "$ 5": 5,
        "1e3": 1000,
        "-0.0000005": -MILLIONTH,
        "9999999999.999999": Decimal("9999999999.999999"),
        **dict.fromkeys(
            ["(-5)", "€5", "abc", "", None, "NaN", "1e10", "1 2", "５", "5d", "."], 0
        ),
    },
    amounts.quantity: {
        "2.5": Decimal("2.5"),
        " -3. ": -3,
        ".5": Decimal("0.5"),
        "000000000000000000000000000000000000000000007": 7,
        **dict.fromkeys(["0", "0e999", "1e-99999999"], 0),
        **dict.fromkeys(
            ["1,000", "$2", "x", "", None, "1e99999999999", "10000000000"], 1
        ),
    },
    times.wall_clock: {
        "Jun 30, 2026 11:23:39 PM PDT": datetime(2026, 6, 30, 23, 23, 39),
        "mar 04, 2025 12:02:03 am gmt": datetime(2025, 3, 4, 0, 2, 3),
        "3/8/2026 2:30:00 AM": datetime(2026, 3, 8, 2, 30),
        "\u300003/04/2025 13:02\t": datetime(2025, 3, 4, 13, 2),
        "2025-03-04t13:02:03+08:00": datetime(2025, 3, 4, 13, 2, 3),
        "2025/3/4": datetime(2025, 3, 4),
        "2024-2-29 1:02:03 UTC": datetime(2024, 2, 29, 1, 2, 3),
        "1678-1-1": datetime(1678, 1, 1),
        "12/31/2261": datetime(2261, 12, 31),
        **dict.fromkeys(
            ["1677-12-31", "2262-1-1", "2025-2-29", "13/4/2025", "2025-3/4"]
        ),
        **dict.fromkeys(
            ["3/4/2025 0:02:03 PM", "3/4/2025 13:02:03 PM", "3/4/2025 1:02 PM"]
        ),
        **dict.fromkeys(
            ["2025-3-4 24:00", "2025-3-4 1:02:60", "2025-3-4  UTC", "2025-3-4 CET"]
        ),
        **dict.fromkeys(
            ["Sept 4, 2025 1:02:03 PM", "2025-03-04 13:02:03Z", "2025-3", "", None]
        ),
        **dict.fromkeys(["45720.5", "########", "2025年3月4日"]),
    },
    times.month_in: {
        " 2025-3 ": "2025-03",
        "6/15/2025": "2025-06",
        "2025-13": None,
        "soon": None,
    },
    states.state_code: {
        "california": "CA",
        "加州": "CA",
        " n.y. ": "NY",
        "华盛顿": "WA",
        "华盛顿特区": "DC",
        "pr\t": "pr",
        "广东": "广东",
        **dict.fromkeys(["Ontario", "纽约州", "new  york", "p.r.", "A1", None], ""),
    },
    catalog.clean_sku: {
        " 77 -fba ": "77",
        "77-FBA-FBM": "77-FBA",
        "77-FBMX": "77-FBMX",
        "77.0": "77.0",
        None: "",
    },
    catalog.item_code: {
        " 077.0 ": "077",
        "77.00": "77.00",
        "770": "770",
        "7.0.0": "7.0",
        None: "",
    },
    catalog.batch_numbers: {
        "批次A1，B2、C3/ D4;A1": ["A1", "B2", "C3", "D4", "A1"],
        "中文": [],
        None: None,
    },
    catalog.platform_name: {
        "tik tok": "TikTok",
        "AMAZON\t": "Amazon",
        " eBay ": "eBay",
        None: "",
    },
    catalog.channel_name: {"TIKTOK": "TikTok", " own webSHOP-2go": "Own Webshop-2Go"},
    catalog.mix_label: {
        "Lime": "Lime",
        **dict.fromkeys([None, "", "OTHER", "nan"], "Unmapped SKU"),
    },
}
_VALID_TIMESTAMPS = [
    cell for cell, timestamp in PARSER_CASES[times.wall_clock].items() if timestamp
]


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, read):
    cells = list(PARSER_CASES[read])
    values = evaluate_expression(
        spark, "cell string", [(cell,) for cell in cells], read("cell")
    )
    assert dict(zip(cells, values, strict=True)) == PARSER_CASES[read]


@pytest.mark.parametrize(
    ("read", "plain", "examples"),
    [
        (
            amounts.try_number,
            brute_force.number,
            ["12.5", "-.5e+3", "9999999999", "0.0000015 "],
        ),
        (amounts.try_money, brute_force.money, ["$1,234.50", "(12.30)", "-￥8e1"]),
        (times.wall_clock, brute_force.time, _VALID_TIMESTAMPS),
    ],
    ids=["number", "money", "time"],
)
def test_parser_matches_python_reference_on_fuzzed_input(spark, read, plain, examples):
    rng = random.Random(6)

    def add_typo(cell: str) -> str:
        position = rng.randrange(len(cell) + 1)
        char = rng.choice(["", *"0123456789+-./:,eTZP$( \n"])
        return cell[:position] + char + cell[position + rng.randrange(2) :]

    def maybe_replace_digit(match: re.Match) -> str:
        return str(rng.randrange(10)) if rng.random() < 0.2 else match[0]

    cells = [add_typo(cell) for cell in examples * 1500]
    cells += [add_typo(cell) for cell in cells]
    cells += [re.sub(r"\d", maybe_replace_digit, cell) for cell in examples * 1500]
    values = evaluate_expression(
        spark, "cell string", [(cell,) for cell in cells], read("cell")
    )
    assert [
        cell for cell, value in zip(cells, values, strict=True) if value != plain(cell)
    ] == []
    assert 0.1 < values.count(None) / len(values) < 0.9


def test_state_code_maps_all_names_and_is_idempotent(spark):
    cases = [
        (name, code)
        for code, names in states.STATE_NAMES.items()
        for name in (code, *names)
    ]
    codes = evaluate_expression(
        spark, "cell string, code string", cases, states.state_code("cell")
    )
    assert codes == [code for _, code in cases]
    assert len(set(codes)) == 51


def test_sku_title(spark):
    cases = {
        ("M1", "sea_SALT", "90g"): "Sea Salt 90g",
        ("M1", " sweet-onion\u3000dip", "2  x 40G"): "Sweet-onion Dip 2 x 40G",
        ("M1", "sea_salt", " "): "Unmapped SKU",
        ("M1", None, "90g"): "Unmapped SKU",
        (" Unknown", "lime", "90g"): "Unmapped SKU",
        ("M1", "_", "Other"): "Unmapped SKU",
    }
    schema = "sku string, flavor string, pack string"
    title_expr = catalog.sku_title("sku", "flavor", "pack")
    assert evaluate_expression(spark, schema, list(cases), title_expr) == list(
        cases.values()
    )


def test_only_amounts_below_a_cent_become_zero(spark):
    values = [
        None,
        Decimal("0.009"),
        Decimal("-0.009"),
        Decimal("0.01"),
        Decimal("-0.014"),
    ]
    zeroed = evaluate_expression(
        spark, "v decimal(28,6)", [(v,) for v in values], amounts.zero_small("v")
    )
    assert zeroed == [0, 0, 0, *values[3:]]


_AMOUNT_STRATEGY = st.decimals(-(10**9), 10**9, places=6)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            _AMOUNT_STRATEGY, _AMOUNT_STRATEGY, _AMOUNT_STRATEGY, st.integers(2, 9)
        ),
        min_size=30,
    )
)
def test_share_of_avoids_double_rounding(spark, cases):
    def compute_expected_share(total, weight, total_weight, num_parts):
        ratio = (
            Fraction(weight) / Fraction(total_weight)
            if total_weight > 0
            else Fraction(1, num_parts)
        )
        share = Fraction(total) * ratio
        with localcontext(prec=80, rounding=ROUND_HALF_UP):
            rounded = (Decimal(share.numerator) / share.denominator).quantize(MILLIONTH)
        return rounded if abs(rounded) >= amounts.ONE_CENT else 0

    cases = [case for case in cases if abs(compute_expected_share(*case)) < 10**22]
    schema = (
        "whole decimal(28,6), weight decimal(28,6), weights decimal(28,6), parts int"
    )
    share_expr = amounts.zero_small(
        amounts.share_of("whole", "weight", "weights", "parts")
    )
    assert evaluate_expression(spark, schema, cases, share_expr) == [
        compute_expected_share(*case) for case in cases
    ]
