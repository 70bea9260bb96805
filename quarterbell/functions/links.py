"""HTML link extraction and URL resolution."""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.conventions import SITE_URL
from quarterbell.functions.text import ColumnOrName, as_column

# Quantifiers are possessive and unclosed markup matches to the end of the page, so a scan takes
# linear time and constant stack space on pages of any length.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_ATTRIBUTE_PATTERN = rf"[\s/]++|[^\s/>][^\s/>=]*+{_ATTRIBUTE_VALUE_PATTERN}"
_ATTRIBUTE_LIST_PATTERN = rf"(?:{_ATTRIBUTE_PATTERN})*+"

# Consume all markup, so that its contents are never mistaken for an anchor. Only the first
# alternative captures group 1: the anchor's last href attribute.
_MARKUP_PATTERN = "(?is)<(?:{})".format(
    "|".join(
        [
            rf"a(?=[\s/]{_ATTRIBUTE_LIST_PATTERN}>)(?:(href(?=[\s/>=]){_ATTRIBUTE_VALUE_PATTERN})|{_ATTRIBUTE_PATTERN})*+>",
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"(script|style)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}.*?(?:</\2(?=[\s/>])|\z)",
            rf"[a-z][^\s/>]*+{_ATTRIBUTE_LIST_PATTERN}",
            r"[!?/][^>]*+",
        ]
    )
)
_HREF_VALUE_PATTERN = r"""(?is)\Ahref\s*+=\s*+(["']?+)(.*)\1\z"""


def extract_href_attributes(page: ColumnOrName) -> Column:
    """Extract the raw ``href=...`` attribute of each anchor that has one, in document order."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP_PATTERN), 1), "")


def extract_href_value(attribute: ColumnOrName) -> Column:
    """Return the unquoted, entity-decoded value of an ``extract_href_attributes`` element."""
    return F.arrow_udf(_decode_entities, "string")(
        F.regexp_extract(attribute, _HREF_VALUE_PATTERN, 2)
    )


def _decode_entities(values: pa.Array) -> pa.Array:
    needs_decoding = pc.match_substring(values, "&")
    decoded = [
        html.unescape(value) for value in values.filter(needs_decoding).to_pylist()
    ]
    return pc.replace_with_mask(values, needs_decoding, pa.array(decoded, values.type))


def is_workbook_link(href: ColumnOrName) -> Column:
    """Check whether a link ends in ``.xlsx`` (case-sensitive)."""
    return as_column(href).endswith(".xlsx")


def to_absolute_url(href: ColumnOrName, site_url: str = SITE_URL) -> Column:
    """Resolve a link against the site root, not its page, following the exchange's convention."""
    href = as_column(href)
    prefix = F.when(href.startswith("/"), site_url).when(href.startswith("http"), "")
    return F.concat(prefix.otherwise(f"{site_url}/"), href)
