"""iCalendar (RFC 5545) text: escaping, line folding and VEVENT blocks."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.functions.dates import iso_date
from quarterbell.functions.text import ColumnOrName, as_column

CRLF = "\r\n"
CALENDAR_FOOTER = f"END:VCALENDAR{CRLF}"

_PRODUCT_ID = "-//quarterbell//Market events//JA"
_MAX_OCTETS = 75
# Stores the feed name losslessly. The display name is lossy, as escaping normalizes line breaks.
_FEED_KEY = "X-QUARTERBELL-FEED"

# Matches the longest segment that is not followed by a UTF-8 continuation byte. Segments after
# the first reserve one octet for the leading space of a folded line.
_FOLD_SEGMENT_PATTERN = (
    rf"(?s)(?:\A.{{1,{_MAX_OCTETS}}}|.{{1,{_MAX_OCTETS - 1}}})(?![\x80-\xBF])"
)


def escape_text(text: ColumnOrName) -> Column:
    escaped = F.regexp_replace(text, r"[;,\\]", r"\\$0")
    return F.regexp_replace(escaped, r"\r\n?|\n", r"\\n")


def unescape_text(text: ColumnOrName) -> Column:
    """Reverse ``escape_text``. All line breaks are restored as line feeds."""
    # Escaped text never contains CR, so it is a safe placeholder for escaped backslashes.
    masked = F.replace(text, F.lit("\\\\"), F.lit("\r"))
    return F.translate(F.regexp_replace(masked, r"\\[nN]", "\n"), "\r\\", "\\")


def fold_line(line: ColumnOrName) -> Column:
    """Fold a line into segments of at most 75 octets, without splitting a character."""
    line = as_column(line)
    # In Latin-1 each octet is one character, which lets a regular expression count octets.
    octets = F.decode(line.cast("binary"), "ISO-8859-1")
    folded = F.array_join(
        F.regexp_extract_all(octets, F.lit(_FOLD_SEGMENT_PATTERN), 0), f"{CRLF} "
    )
    is_within_limit = F.octet_length(line) <= _MAX_OCTETS
    return F.when(is_within_limit, line).otherwise(
        F.encode(folded, "ISO-8859-1").cast("string")
    )


def unfold_lines(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\r\n[ \t]", "")


def extract_property_value(unfolded_text: ColumnOrName, name: str) -> Column:
    """Extract the still-escaped value of the first ``name`` property, or ``''`` if absent."""
    return F.regexp_extract(
        unfolded_text, rf"(?dm)^{name}(?:;[^:\r\n]*)?:([^\r\n]*)", 1
    )


def vevent(
    uid: ColumnOrName, summary: ColumnOrName, day: ColumnOrName, dtstamp: datetime
) -> Column:
    """Build an all-day VEVENT block. A naive ``dtstamp`` is treated as UTC."""
    dtstamp = dtstamp.astimezone(UTC) if dtstamp.tzinfo else dtstamp
    return _join_lines(
        F.lit("BEGIN:VEVENT"),
        F.concat(F.lit("DTSTART;VALUE=DATE:"), F.replace(iso_date(day), F.lit("-"))),
        F.lit(f"DTSTAMP:{dtstamp:%Y%m%dT%H%M%SZ}"),
        _format_text_property("SUMMARY", summary),
        _format_text_property("UID", uid),
        F.lit("END:VEVENT"),
    )


def build_calendar_header(name: ColumnOrName) -> Column:
    """Build the VCALENDAR header that precedes a feed's events."""
    return _join_lines(
        F.lit("BEGIN:VCALENDAR"),
        F.lit("VERSION:2.0"),
        F.lit(f"PRODID:{_PRODUCT_ID}"),
        _format_text_property("X-WR-CALNAME", name),
        _format_text_property(_FEED_KEY, F.url_encode(name)),
    )


def extract_calendar_name(unfolded_header: ColumnOrName) -> Column:
    """Extract the feed name that was passed to ``build_calendar_header``."""
    return F.url_decode(extract_property_value(unfolded_header, _FEED_KEY))


def _format_text_property(name: str, text: ColumnOrName) -> Column:
    return fold_line(F.concat(F.lit(f"{name}:"), escape_text(text)))


def _join_lines(*lines: Column) -> Column:
    return F.concat_ws(CRLF, *lines, F.lit(""))
