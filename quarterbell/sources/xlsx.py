"""Extract raw cell values from a single XLSX file. Type conversion happens later in Spark."""

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Built-in number formats that show a date or time (ECMA-376, 18.8.30), East Asian ones included.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a custom format whose letters are not placeholders: quoted, bracketed or escaped.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

RawCell = tuple[str, str] | None


class FirstSheet:
    """Reader for the first sheet listed in a workbook, regardless of its path in the archive."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_path = self._related_parts("").get("officeDocument", "xl/workbook.xml")
        workbook = fromstring(self._archive.read(workbook_path))
        parts = self._related_parts(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        sheet_attrs = workbook.find("{*}sheets/{*}sheet").attrib
        self._path = parts[
            next(value for name, value in sheet_attrs.items() if name.endswith("}id"))
        ]
        date1904_flags = {
            entry.get("date1904") for entry in workbook.iterfind("{*}workbookPr")
        }
        self._date_kind = "date1904" if date1904_flags & {"1", "true"} else "date1900"
        self._date_styles = self._read_date_styles(parts.get("styles"))
        string_items = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else []
        )
        self._shared_strings = [self._joined_runs(item) for item in string_items]

    def rows(self, first_row: int) -> Iterator[tuple[int, list[RawCell]]]:
        """Yield each row's number and its ``(kind, raw value)`` cells; blank cells are ``None``."""
        row_number = 0
        for row in self._elements(self._path, "row"):
            row_number = int(row.get("r", row_number + 1))
            if row_number >= first_row:
                cells, column = {}, -1
                for cell in row.findall(f"{self._ns}c"):
                    column = (
                        _parse_column_index(cell.get("r"))
                        if cell.get("r")
                        else column + 1
                    )
                    cells[column] = self._stored_value(cell)
                yield row_number, [
                    cells.get(column) for column in range(max(cells, default=-1) + 1)
                ]

    def _stored_value(self, cell: Element) -> RawCell:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            value = "".join(map(self._joined_runs, cell.findall(f"{self._ns}is")))
        elif cell_type == "s" and value:
            value = self._shared_strings[int(value)]
        if not value or cell_type == "e":
            return None
        if cell_type == "n":
            number = float(value)
            kind = (
                self._date_kind
                if int(cell.get("s", 0)) in self._date_styles
                else "number"
            )
            return kind, str(int(number) if number.is_integer() else number)
        if cell_type == "b":
            return "bool", str(value.strip() in ("1", "true"))
        return "iso_date" if cell_type == "d" else "text", value

    def _joined_runs(self, item: Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic runs."""
        runs = [item, *item.findall(f"{self._ns}r")]
        text = "".join([run.findtext(f"{self._ns}t", "") for run in runs])
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _read_date_styles(self, path: str | None) -> set[int]:
        if path is None:
            return set()
        styles = fromstring(self._archive.read(path))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date_format[int(custom_format.get("numFmtId"))] = not set(
                "ymdhs"
            ).isdisjoint(placeholders)
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            style_index
            for style_index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _related_parts(self, path: str) -> dict[str, str]:
        """Return the package parts that ``path`` references, keyed by relationship ID and type."""
        directory, name = posixpath.split(path)
        rels_path = posixpath.join(directory, "_rels", f"{name}.rels")
        archive_paths = self._archive.namelist()
        parts = {}
        for relationship in (
            fromstring(self._archive.read(rels_path))
            if rels_path in archive_paths
            else []
        ):
            target = posixpath.normpath(
                posixpath.join(directory, relationship.get("Target"))
            ).lstrip("/")
            if target in archive_paths:
                parts[relationship.get("Id")] = parts[
                    posixpath.basename(relationship.get("Type", ""))
                ] = target
        return parts

    def _elements(self, path: str, name: str) -> Iterator[Element]:
        """Stream elements from a large XML part, keeping only one element's content in memory."""
        tag = self._ns + name
        with self._archive.open(path) as part:
            for _, element in iterparse(part):
                if element.tag == tag:
                    yield element
                    element.clear()


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in _CELL_ADDRESS.fullmatch(address)[1]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
