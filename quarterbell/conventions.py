"""Constants that upstream systems and subscribers rely on."""

# Values of the ``source`` column: the JSON API and the exchange's Excel workbooks.
SOURCE_API = "j-quants"
SOURCE_EXCEL = "jpx-excel"

# Calendar event titles: the earnings announcement prefix and the market closure summary.
ANNOUNCEMENT_PREFIX = "[決算]"
MARKET_CLOSURE_SUMMARY = "[休場日] 取引所休場"

# The exchange's base URL and the index page that links to its schedules.
SITE_URL = "https://exchange.example"
INDEX_PAGE_PATH = "/schedule/index.html"

# Workbook layout: the header row number and the zero-based column indices (column A is 0).
HEADER_ROW = 5
DATE_COL_INDEX = 0
CODE_COL_INDEX = 1
NAME_COL_INDEX = 2
YEAR_END_COL_INDEX = 4
QUARTER_COL_INDEX = 7

# Holiday division codes for market closures. 1 is open, 2 a half day, 3 a holiday session.
CLOSED_DIVISIONS = ("0",)

# Look-ahead window for market closures in a calendar, in days.
HORIZON_DAYS = 365

HTTP_OK = 200
