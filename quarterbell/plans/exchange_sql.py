"""DuckDB reference query for the exchange job that needs no HTML or XLSX decoding."""

from quarterbell.plans.archive_sql import build_statement

PARSE_WORKBOOK_ROWS = build_statement("""
    select distinct * exclude (cells, fetched_at), fetched_at from parsed_rows""")
