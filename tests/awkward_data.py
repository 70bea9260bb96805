"""Inject dirty data into the input tables within their key constraints, using synthetic values."""

import json
import random
from datetime import date, datetime

from quarterbell.sources.schemas import INPUT_SCHEMAS
from tests.support import Folder, cell, read_input_rows

_DATES = [
    "2024-5-10",
    "2024-05-10",
    "2024-05-11",
    "2023-12-31",
    "2024-02-30",
    "2019-01-01",
    "2031-1-1",
]
_TEXTS = [
    None,
    "",
    " ",
    "0",
    "-3",
    "2.5e0",
    "0.5",
    "x;y,\r\nz",
    "ｘ",
    "𠮷",
    "FY",
    "true",
]
_CODES = ["777X0", "777X0", "777X0", "777X", "777x0", "7/\r\n;", "", None]
_TIMESTAMPS = [
    datetime(2024, 5, 9, 23, 59, 59, 999_999),
    datetime(2024, 5, 10),
    datetime(2024, 10, 10),
]
_CELLS = [
    *map(cell, [None, "", "　", "777X", -7.5, 1e19, float("nan"), *_TIMESTAMPS]),
    {"kind": "date"},
    {"kind": "number", "text": " 12 "},
    {"kind": None, "ts": _TIMESTAMPS[0]},
]


def make_dirty_copy(data_dir, folder: Folder, seed: int = 1) -> Folder:
    """Copy the tables in ``data_dir``, adding nulls, bad values, ties, duplicates and key skew."""
    rng = random.Random(seed)
    for name in INPUT_SCHEMAS:
        distinct_rows = {
            repr(row): row for row in read_input_rows(data_dir, name)
        }.values()
        rows = [_corrupt_row(rng, row) for row in distinct_rows]
        if {"record_id", "row_pos", "market_date"} & set(rows[0]):
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        for part in range(3):
            folder.add(name, *rows[part::3])
    return folder


def _corrupt_row(rng, row):
    def maybe_replace(value, replacements, probability=0.06):
        return rng.choice(replacements) if rng.random() < probability else value

    def corrupt_field(field, value):
        if field == "cells":
            cells = [maybe_replace(entry, _CELLS) for entry in value or []]
            return maybe_replace(cells, [None, [], cells[:2]])
        if field == "body":
            return _corrupt_response_body(rng, value, row["endpoint"])
        if field == "pull_id":
            return maybe_replace(value, [1], 0.3)
        if field.lower() in ("code", "local_code"):
            return maybe_replace(value, _CODES, 0.4)
        if field.endswith("_at"):
            return maybe_replace(value, _TIMESTAMPS, 0.2)
        if field in ("on_date", "from_date", "to_date"):
            return maybe_replace(
                value, [None, date.min, date.max, date(2024, 5, 10)], 0.3
            )
        if field.lower().endswith("date"):
            return maybe_replace(value, _DATES + _TEXTS[:2], 0.2)
        if field == "is_trading_day":
            return maybe_replace(value, [None, True, False])
        is_free_text = isinstance(value, str | None) and field not in (
            "url",
            "endpoint",
            "source_file",
        )
        return maybe_replace(value, _TEXTS) if is_free_text else value

    return {field: corrupt_field(field, value) for field, value in row.items()}


def _corrupt_response_body(rng, body, endpoint):
    try:
        page = json.loads(body)
        return json.dumps(
            {**page, endpoint: [_corrupt_row(rng, record) for record in page[endpoint]]}
        )
    except (KeyError, TypeError, ValueError):
        return body
