"""Build small XLSX files for tests."""

import io
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_raw_workbook(rows_xml, *, strings_xml="", formats=(0, 14), date1904=False):
    """Build XLSX bytes from raw row XML, storing the first sheet as ``sheet2.xml``.

    Each item in ``formats`` is a number format ID or a custom format code.
    """
    format_ids = [
        fmt if isinstance(fmt, int) else 200 + index
        for index, fmt in enumerate(formats)
    ]
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(fmt)}/>'
        for format_id, fmt in zip(format_ids, formats)
        if isinstance(fmt, str)
    )
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet name="list" r:id="rId1"/><sheet name="notes" r:id="rId0"/></sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(
            '<row r="6"><c r="A6"><v>-1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows_xml),
        "xl/styles.xml": (
            f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{custom_formats_xml}</numFmts>"
            '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(*rows):
    """Build XLSX bytes with a header on row 5, followed by the given rows of Python values."""
    return build_raw_workbook(
        "".join(
            f'<row r="{row_number}">{"".join(map(_cell_xml, values))}</row>'
            for row_number, values in enumerate([["date", "code"], *rows], start=5)
        )
    )


def _cell_xml(value):
    if isinstance(value, datetime):
        return f'<c s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "<c/>" if value is None else f"<c><v>{value}</v></c>"


def _sheet_xml(rows_xml):
    return (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{entries}</Relationships>"
