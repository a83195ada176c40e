"""Tests for decoding CSV and workbook bytes into cells. All corrupt files are synthetic."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.sources.decoding import Sheet, UnreadableFileError, read_sheets
from tests.files import build_csv, build_workbook


def decode(path: str, content: bytes) -> list[Sheet]:
    return read_sheets(path, io.BytesIO(content))


@settings(database=None)
@given(st.lists(st.lists(st.text('a,"\r\n\x00 é订 '), max_size=5), max_size=6))
def test_csv_round_trip_preserves_cells(rows):
    rows = [[*cells, "end"] for cells in rows]
    assert list(decode("a.csv", build_csv(rows))[0].rows) == list(
        enumerate(rows, start=1)
    )


@pytest.mark.parametrize(
    ("text", "written", "detected"),
    [
        ("订单", "utf-8", "utf-8"),
        ("订单", "utf-8-sig", "utf-8"),
        ("订单号", "gb18030", "gb18030"),
        ("café ñ", "latin1", "latin1"),
    ],
)
def test_detects_encoding(text, written, detected):
    (sheet,) = decode("A.CSV", build_csv([[text]], written))
    assert (sheet.name, sheet.encoding, list(sheet.rows)) == (
        None,
        detected,
        [(1, [text])],
    )


def test_encoding_detection_scans_entire_file():
    assert decode("a.csv", "订,\n".encode() * 500_000)[0].encoding == "utf-8"
    assert decode("a.csv", b"plain\n" * 500_000 + b"caf\xe9")[0].encoding == "latin1"


def test_empty_records_are_counted_but_not_returned():
    (sheet,) = decode("a.csv", b'note\n\n,,\r\n,a\rb, ,,\n"' + b"x" * 200_000 + b'"')
    assert list(sheet.rows) == [
        (1, ["note"]),
        (4, ["", "a\rb", " "]),
        (5, ["x" * 200_000]),
    ]


@settings(database=None)
@given(
    st.lists(
        st.sampled_from([b'"', b",", b"\r", b"\n", b"a", b"\x00", b"\x81", b"\xff"])
    )
)
def test_csv_parsing_tolerates_malformed_quoting(fragments):
    assert all(cells for _, cells in decode("a.csv", b"".join(fragments))[0].rows)


def test_workbook_cells_keep_raw_values_except_dates():
    shared_strings = "<si><t> a </t></si><si><r><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh></si>"
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs>"
    )
    sheet_xml = (
        '<sheetData><row r="2"><c r="B2" t="s"><v>0</v></c><c r="D2" t="s"><v>1</v></c></row>'
        '<row r="5"><c r="A5"><v>5236031</v></c><c r="B5" s="3"><v>1.50</v></c>'
        '<c r="C5" s="1"><v>45720.543090277</v></c><c r="D5" s="2"><v>45720.999999</v></c></row>'
        '<row r="6"><c r="A6"><v>1</v></c><c r="B6"><v>2</v></c><c r="AA6"><v>3</v></c></row>'
        '<row r="7"><c r="A7"><v>4</v></c><c r="C7" s="1"/></row></sheetData>'
        '<mergeCells><mergeCell ref="A6:B7"/></mergeCells>'
    )
    cover, sheet = decode(
        "a.xlsx",
        build_workbook({"Cover": [], "明细": sheet_xml}, shared_strings, styles),
    )
    assert cover == Sheet("Cover", None, [])
    assert sheet.rows == [
        (2, ["", " a ", "", "bc"]),
        (5, ["5236031", "1.50", "2025-03-04 13:02:03", "2025-03-05 00:00:00"]),
        (6, ["1", *[""] * 25, "3"]),
    ]


@pytest.mark.parametrize(
    ("declared", "day"),
    [
        ("", "2025-03-04"),
        ('date1904="0"', "2025-03-04"),
        ('date1904="true"', "2029-03-05"),
    ],
)
def test_uses_1904_date_system_only_when_enabled(declared, day):
    sheet_xml = '<sheetData><row><c s="0"><v>45720</v></c></row></sheetData>'
    styles = '<cellXfs><xf numFmtId="14"/></cellXfs>'
    content = build_workbook(
        {"Sheet1": sheet_xml}, styles=styles, settings=f"<workbookPr {declared}/>"
    )
    assert decode("a.xlsx", content)[0].rows == [(1, [f"{day} 00:00:00"])]


@pytest.mark.parametrize(
    "content",
    [
        b"\xd0\xcf\x11\xe0 an old binary workbook",
        build_workbook({"Sheet1": [["a"]]})[:-40],
        build_workbook({"Good": [["a"]], "Cut off": "<sheetData><row>"}),
        build_workbook(
            {"Sheet1": '<sheetData><row><c t="s"><v>9</v></c></row></sheetData>'}
        ),
    ],
    ids=["binary", "truncated", "broken sheet", "unknown string"],
)
def test_corrupt_workbook_raises_unreadable_file_error(content):
    with pytest.raises(UnreadableFileError):
        decode("a.xls", content)
