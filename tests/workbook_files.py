"""Helpers that build small XLSX and ODS test files from cell values or raw sheet XML."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ODF_XMLNS = " ".join(
    f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
    for name in ("office", "table", "text")
)
# Style indexes: 0 = general, 1 = built-in date, 2 = custom date, 3 = custom number with literal text.
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="[$-42A]dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;\\h"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def make_zip_archive(files: dict[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of file names to text content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def xlsx_from_xml(rows: str, shared_strings: str = "", properties: str = "") -> bytes:
    """Build an XLSX file with `rows` in its first sheet (`sheet2.xml`), followed by a dummy sheet."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets, start=1)
        )
        return f"<Relationships>{entries}</Relationships>"

    sheets = '<sheets><sheet name="Data" r:id="rId2"/><sheet name="Old" r:id="rId1"/></sheets>'
    workbook = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}{sheets}</workbook>'
    sheet_template = (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{{}}</sheetData></worksheet>"
    )
    return make_zip_archive(
        {
            "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": workbook,
            "xl/_rels/workbook.xml.rels": render_relationships(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/styles.xml": _STYLES_XML,
            "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
            "xl/worksheets/sheet1.xml": sheet_template.format(
                '<row r="9"><c r="A9"><v>9</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": sheet_template.format(rows),
        }
    )


def ods_from_xml(rows: str) -> bytes:
    """Build an ODS file with `rows` and ~1M empty rows in its first sheet, then a dummy sheet."""
    padding = (
        '<table:table-row table:number-rows-repeated="1048000"><table:table-cell/>'
    )
    dummy_row = (
        "<table:table-row><table:table-cell><text:p>old</text:p></table:table-cell>"
    )
    sheets = "".join(
        f"<table:table>{content}</table:table-row></table:table>"
        for content in (rows + padding, dummy_row)
    )
    body = (
        f"<office:body><office:spreadsheet>{sheets}</office:spreadsheet></office:body>"
    )
    document = f"<office:document-content {_ODF_XMLNS}>{body}</office:document-content>"
    return make_zip_archive({"content.xml": document})


def xlsx_file(rows: list[list]) -> bytes:
    """Build an XLSX file from rows of strings, numbers, datetimes and None (empty cells)."""

    def render_cell(value) -> str:
        if value is None:
            return '<c s="1"/>'
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, datetime):
            return f'<c s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
        return f"<c><v>{value}</v></c>"

    return xlsx_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def ods_file(rows: list[list]) -> bytes:
    """Build an ODS file from rows of strings, numbers, datetimes and None (empty cells)."""

    def render_cell(value) -> str:
        if value is None:
            return "<table:table-cell/>"
        if isinstance(value, str):
            return (
                f"<table:table-cell><text:p>{escape(value)}</text:p></table:table-cell>"
            )
        if isinstance(value, datetime):
            attributes = (
                f'office:value-type="date" office:date-value="{value.isoformat()}"'
            )
        else:
            attributes = f'office:value-type="float" office:value="{value}"'
        return f"<table:table-cell {attributes}><text:p>as shown</text:p></table:table-cell>"

    xml_rows = [
        f"<table:table-row>{''.join(map(render_cell, row))}</table:table-row>"
        for row in rows
    ]
    return ods_from_xml("".join(xml_rows))
