"""Naive pure-Python reference implementations for logic that SQL cannot express.

They share no code with the library.
"""

import io
import json
import re
import unicodedata
from datetime import date, datetime, timedelta
from functools import cache
from html import unescape
from html.parser import HTMLParser
from zipfile import BadZipFile, ZipFile

from tests.support import read_input_rows

SITE_URL = "https://exchange.example"


def extract_hrefs(html):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                hrefs.append(dict(attrs)["href"] or "")

    AnchorParser().feed(html or "")
    return hrefs


@cache
def anchors(data_dir):
    """Return (page, position, href, absolute URL) for each anchor in successfully fetched pages."""
    prefixes = {"/": SITE_URL, "http": "", "": f"{SITE_URL}/"}
    return [
        (page, position, href, prefixes[re.match("/|http|", href)[0]] + href)
        for page in read_input_rows(data_dir, "schedule_pages")
        if page["status"] == 200
        for position, href in enumerate(extract_hrefs(page["html"]))
    ]


def find_workbook_anchors(data_dir):
    return [anchor for anchor in anchors(data_dir) if anchor[2][-5:] == ".xlsx"]


def parse_first_sheet(content):
    """Parse the first sheet with regexes into ``{row: {column: value}}``, starting at row 6.

    Return ``None`` if the workbook is unreadable.
    """
    try:
        archive = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return None
    xml = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(fragment):
        return unescape(
            re.sub(r"<rPh.*?</rPh>|<f>.*?</f>|<[^>]*>", "", fragment, flags=re.S)
        )

    sheet_id = re.search(r'<sheet [^>]*r:id="(\w+)"', xml["workbook.xml"])[1]
    target = re.search(
        rf'Id="{sheet_id}"[^>]*Target="([^"]*)"', xml["_rels/workbook.xml.rels"]
    )[1]
    uses_1904_epoch = 'date1904="1"' in xml["workbook.xml"]
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    shared_strings = re.findall(
        r"<si>(.*?)</si>", xml.get("sharedStrings.xml", ""), re.S
    )
    date_formats = {
        "14",
        "22",
        *re.findall(r'numFmtId="(\d+)" formatCode="y', xml["styles.xml"]),
    }
    styles = re.findall(r'numFmtId="(\d+)"', xml["styles.xml"].partition("<cellXfs")[2])

    rows = {}
    for col_letter, row, attrs, body in re.findall(
        r'<c r="(\D)(\d+)"([^/>]*)>(.*?)</c>', xml[target], re.S
    ):
        attrs = dict(re.findall(r'(\w+)="(\w+)"', attrs))
        value = extract_text(body)
        match attrs.get("t"):
            case "s":
                value = extract_text(shared_strings[int(value)])
            case "b":
                value = value == "1"
            case "e":
                value = ""
            case None if styles[int(attrs.get("s", 0))] in date_formats:
                value = epoch + timedelta(seconds=round(float(value) * 86400))
            case None:
                value = float(value)
        if int(row) >= 6 and value != "":
            rows.setdefault(int(row), {})[ord(col_letter) - ord("A")] = value
    return rows


@cache
def downloads(data_dir):
    """Return the successful workbook downloads, oldest first, each with its parsed ``sheet``."""
    files = [
        file
        for file in read_input_rows(data_dir, "workbook_files")
        if file["status"] == 200
    ]
    files.sort(key=lambda file: (file["fetched_at"], file["file_id"]))
    return [{**file, "sheet": parse_first_sheet(file["content"])} for file in files]


def parse_sheet_announcements(file):
    def to_text(value):
        return str(value).removesuffix(".0") if isinstance(value, float) else str(value)

    for row_pos, cells in sorted((file["sheet"] or {}).items()):
        if isinstance(cells.get(0), datetime) and 1 in cells:
            code, year_end = cells[1], cells.get(4, "")
            year_end = to_text(
                year_end.date() if isinstance(year_end, datetime) else year_end
            )
            yield {
                "url": file["url"],
                "file_id": file["file_id"],
                "row_pos": row_pos,
                "event_date": cells[0].date(),
                "code": (
                    "%04d" % code if isinstance(code, float) else to_text(code).strip()
                ),
                "company_name": to_text(cells.get(2, "")).strip(),
                "fiscal_quarter": to_text(cells.get(7, "")).strip(),
                "fiscal_year_end": year_end,
                "fiscal_year": year_end.partition("-")[0],
            }


def get_linked_workbooks(data_dir):
    """Map each linked URL, in sorted order, to its latest download or ``None``."""
    latest = {file["url"]: file for file in downloads(data_dir)}
    return {
        url: latest.get(url)
        for url in sorted({url for *_, url in find_workbook_anchors(data_dir)})
    }


def get_linked_announcements(data_dir):
    first_by_key = {}
    for file in filter(None, get_linked_workbooks(data_dir).values()):
        for row in parse_sheet_announcements(file):
            first_by_key.setdefault((row["code"], row["event_date"]), row)
    return list(first_by_key.values())


def get_response_failure_reason(response):
    if response["status"] != 200 or not response["body"]:
        return "status" if response["status"] != 200 else "empty"
    try:
        records = json.loads(response["body"]).get(response["endpoint"])
    except (ValueError, AttributeError):
        return "malformed"
    is_array = isinstance(records, list) and all(
        isinstance(item, dict) for item in records
    )
    return None if is_array else "no_records"


def read_deduplicated_records(data_dir, endpoint=None):
    """Return (response ID, position, record) tuples from the first valid response for each page."""
    pages = {}
    for response in sorted(
        read_input_rows(data_dir, "api_responses"), key=lambda r: r["response_id"]
    ):
        if endpoint in (None, response["endpoint"]) and not get_response_failure_reason(
            response
        ):
            key = response["endpoint"], response["pull_id"], response["sent_key"]
            pages.setdefault(key, response)
    return [
        (page["response_id"], position, record)
        for page in pages.values()
        for position, record in enumerate(json.loads(page["body"])[page["endpoint"]])
    ]


def try_parse_date(text):
    try:
        return date(
            *map(int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return None


def name_key(name):
    return "".join(unicodedata.normalize("NFKC", name or "").split())


def escape_ical_text(text):
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    return "".join("\\n" if c == "\n" else "\\" + c if c in ";,\\" else c for c in text)


def fold_ical_line(line):
    segments = [""]
    for character in line:
        if len((segments[-1] + character).encode()) > 75:
            segments.append(" ")
        segments[-1] += character
    return "\r\n".join(segments)


def parse_feed(path):
    """Validate the format of an iCalendar feed and return its events as property dicts."""
    content = path.read_bytes()
    assert content.endswith(b"\r\n")
    for line in content.split(b"\r\n"):
        assert len(line) <= 75 and not {"\r", "\n"} & set(line.decode())
    lines = content.decode().replace("\r\n ", "").split("\r\n")[:-1]
    assert lines[:2] == ["BEGIN:VCALENDAR", "VERSION:2.0"] and lines[2].startswith(
        "PRODID:"
    )
    assert (
        lines.count("BEGIN:VCALENDAR") == 1
        and lines.index("END:VCALENDAR") == len(lines) - 1
    )
    events = []
    for name, _, value in (line.partition(":") for line in lines[:-1]):
        if (name, value) == ("BEGIN", "VEVENT"):
            events.append({})
        elif events:
            events[-1][name] = re.sub(
                r"\\(.)", lambda match: match[1].replace("n", "\n"), value
            )
    for event in events:
        assert list(event) == ["DTSTART;VALUE=DATE", "DTSTAMP", "SUMMARY", "UID", "END"]
    return events


def components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_node_depths(edges, root):
    depths, depth = {root: 0}, 0
    while frontier := {
        b for a, b in edges if depths.get(a) == depth and b not in depths
    }:
        depth += 1
        depths |= dict.fromkeys(frontier, depth)
    return depths
