"""A slow, simple reference workbook reader that shares no code with the library under test.

It supports only the features that the supplied workbooks use.
"""

import io
import re
import zipfile
from datetime import datetime, timedelta
from html import unescape

_ODS_ROW = r"<table:table-row([^>]*)>(.*?)</table:table-row>"
_ODS_CELL = r"<table:table-cell([^>]*?)(?:/>|>(.*?)</table:table-cell>)"


def read_cells(file_path: str, content: bytes) -> dict[tuple[int, int], object] | None:
    """Return the first sheet's values keyed by (row, column), or None for a non-ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    cells = (
        _parse_ods_cells(parts)
        if file_path.endswith(".ods")
        else _parse_xlsx_cells(parts)
    )
    return {position: value for position, value in cells if value != ""}


def _get_attribute(name: str, attributes: str, default: str = "") -> str:
    match = re.search(rf'[ :]{name}="([^"]*)"', attributes)
    return match[1] if match else default


def _find_tag_contents(tag: str, xml: str) -> list[str]:
    return re.findall(rf"<{tag}(?: [^>]*)?>(.*?)</{tag}>", xml, re.S)


def _parse_xlsx_cells(parts: dict[str, str]):
    rel_id = _get_attribute("r:id", parts["xl/workbook.xml"])
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = _find_tag_contents("si", parts.get("xl/sharedStrings.xml", ""))
    format_ids = re.findall(
        r'numFmtId="(\d+)"', _find_tag_contents("cellXfs", parts["xl/styles.xml"])[0]
    )
    sheet_xml = parts["xl/" + sheet_path.removeprefix("/xl/")]
    for col_letter, row_no, cell_attrs, body in re.findall(
        r'<c r="(\D)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.S
    ):
        if _get_attribute("t", cell_attrs) == "s":
            body = shared_strings[int(_find_tag_contents("v", body)[0])]
        if _get_attribute("t", cell_attrs):
            value = unescape("".join(_find_tag_contents("t", body)))
        else:
            value = float(_find_tag_contents("v", body)[0])
            if format_ids[int(_get_attribute("s", cell_attrs, "0"))] in (
                "14",
                "22",
                "164",
            ):
                value = datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
        yield (int(row_no), ord(col_letter) - ord("A") + 1), value


def _parse_ods_cells(parts: dict[str, str]):
    row_no = 1
    for row_attrs, cells_xml in re.findall(
        _ODS_ROW, _find_tag_contents("table:table", parts["content.xml"])[0], re.S
    ):
        col_no = 1
        row_repeats = int(_get_attribute("number-rows-repeated", row_attrs, "1"))
        for cell_attrs, body in re.findall(_ODS_CELL, cells_xml, re.S):
            col_repeats = int(
                _get_attribute("number-columns-repeated", cell_attrs, "1")
            )
            text = "\n".join(_find_tag_contents("text:p", body)).replace(
                "<text:tab/>", "\t"
            )
            value = re.sub(
                "<text:s(.*?)/>",
                lambda match: " " * int(_get_attribute("c", match[1], "1")),
                text,
            )
            value = unescape(value)
            if _get_attribute("date-value", cell_attrs):
                value = datetime.fromisoformat(_get_attribute("date-value", cell_attrs))
            if _get_attribute("value", cell_attrs):
                value = float(_get_attribute("value", cell_attrs))
            for offset in range(row_repeats * col_repeats if value != "" else 0):
                yield (
                    row_no + offset // col_repeats,
                    col_no + offset % col_repeats,
                ), value
            col_no += col_repeats
        row_no += row_repeats
