"""Synthetic edge-case data with nulls, ties, duplicates, malformed text and a skewed group key."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from rollcall.catalog import DEFAULT_FAMILIES
from tests.builders import at, stored

GROUPS = ["hot"] * 8 + [None, "", "é", "\U0001f600", "￮", *(f"g{n}" for n in range(11))]
DRIVERS = ["nodejs", "PyMongo", "mongo-csharp-driver"] * 8 + list(DEFAULT_FAMILIES)
UNKNOWN_DRIVERS = [
    None,
    "",
    "NODEJS",
    "nödejs",
    "mg",
    "nodejs|",
    "nodejs /x",
    "PyMongo|Motor|odm",
    "PyMongo|Motorised",
    "mongoc / mongocxx / orm",
]
VERSIONS = [
    None,
    "",
    "dev",
    "3.9.1",
    "3.10.0",
    "v3.010",
    "4.0",
    "4.1-rc",
    "12345.67890",
    "0.0",
]
PLATFORMS = [
    None,
    "",
    " ",
    "CPython 3.9.2.final.12|a b|c",
    "CPython 3.8.final.٣",
    "Node.js v18.1.0, LE",
    "ggoo1.18",
    "Java/x/17.0.1+2|Scala/3.3.0",
    "Java//",
    "2.6, mongoid",
    "mongoid-7",
    "Perl  v5.30",
    "\U0001f600Mono 6.12 Preview Build (x)",
    '\nNET "8"\t{"java": "1"}\\',
    "cfg=0x1f GCC 12.1",
]
SPELLINGS = ["a", "a", "A", None]
ALIASES = [
    ("os", " A ", "First"),
    ("os", "a", " Corrected"),
    ("os", "A", None),
    ("os", None, "Nothing"),
    ("OSA", "a", "Wrong field"),
    ("osa", "\ta", "Tab"),
    (None, "", ""),
]
STORED_PERIODS = [("2023-08-28", 3), ("2023-10-02", 20), ("2023-10-26", 60)]
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
    timedelta(hours=6),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    reports = [_random_report(rng, report_id) for report_id in range(900)]
    resent = [
        {**_random_report(rng, 1000 + i), **_report_content(row)}
        for i, row in enumerate(reports[:40])
    ]
    return {
        "handshake_reports": reports + resent + reports[:60] + reports[:5] * 20,
        "report_lines": [_random_line(rng, line_id) for line_id in range(300)],
        "stored_rollup": [_random_history_row(rng, row_id) for row_id in range(1800)],
        "driver_catalog": [
            {"d": d, "family": family} for d, family in DEFAULT_FAMILIES.items()
        ],
        "load_requests": [
            _random_request(rng, request_id)
            for request_id in rng.sample(range(-9, 99), 20)
        ],
        "parsed_rollup": [_random_parsed_row(rng, row_id) for row_id in range(200)],
        "os_aliases": [
            {"alias_id": alias_id, "field": field, "spelling": spelling, "name": name}
            for alias_id, (field, spelling, name) in enumerate(ALIASES)
        ],
    }


def _random_timestamp(rng: random.Random, start_date: str, n_days: int) -> datetime:
    offset = rng.choice([*OFFSETS, timedelta(seconds=rng.randrange(86_400))])
    return at(start_date) + timedelta(rng.randrange(n_days)) + offset


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.07 else value


def _random_entry(rng: random.Random) -> dict | None:
    os_info = {
        key: rng.choice(SPELLINGS) for key in ("name", "architecture", "version")
    }
    driver = {
        "name": rng.choice(DRIVERS + UNKNOWN_DRIVERS),
        "version": rng.choice(VERSIONS),
    }
    application = rng.choice(["", None, "shell"] * 8 + [f"app{rng.randrange(150)}"])
    raw = {
        "driver": _maybe_null(rng, driver),
        "os": _maybe_null(rng, os_info),
        "platform": rng.choice(PLATFORMS),
        "application": _maybe_null(rng, {"name": application}),
    }
    count = rng.choice([None, 0, -700, 1, 3, 900])
    return _maybe_null(rng, {"count": count, "raw": _maybe_null(rng, raw)})


def _random_report(rng: random.Random, report_id: int) -> dict:
    rt = (
        _random_timestamp(rng, "2023-12-15", 47)
        if rng.random() < 0.98
        else at("1969-12-31T23:59:59.5")
    )
    delay = timedelta(hours=rng.choice([0, 0, 1, 24, 72, 480, -30]))
    entries = [_random_entry(rng) for _ in range(rng.randrange(4))] * rng.choice(
        [1, 1, 2]
    )
    return {
        "report_id": report_id,
        "rt": _maybe_null(rng, rt),
        "gid": rng.choice(GROUPS),
        "mv": rng.choice(VERSIONS[:5]),
        "entries": _maybe_null(rng, entries),
        "landed_at": _maybe_null(rng, max(rt + delay, at("2023-12-15"))),
    }


def _report_content(report: dict) -> dict:
    return {field: report[field] for field in ("rt", "gid", "mv", "entries")}


def _random_line(rng: random.Random, line_id: int) -> dict:
    content = _report_content(_random_report(rng, line_id))
    content["rt"] = content["rt"] and content["rt"].isoformat()
    mistyped_entry = {
        "count": "7",
        "raw": {"driver": {"name": "nodejs", "version": 4}, "os": "x"},
    }
    mutations = [
        {"rt": "2024-02-30T00:00:00Z"},
        {"rt": "2024-01-05T23:30:00-08:00"},
        {"rt": 1704464295},
        {"mv": 7.0},
        {"entries": _random_entry(rng)},
        {"entries": [mistyped_entry, 5, [_random_entry(rng)]]},
        {"": {"a.b": [[{"deep": [True, None]}]]}, "GID": 1},
    ]
    text = json.dumps(content | rng.choice([{}] * 10 + mutations))
    malformed_lines = [None, "", "[]", "null", text[:-1], f"{text} {text}"]
    file_name = rng.choice(["", "a b%20/c.jsonl", "_é", "day-1", "day-2"])
    text = rng.choice([text] * 40 + malformed_lines)
    return {"line_id": line_id, "file_name": file_name, "json_text": text}


def _random_history_row(rng: random.Random, row_id: int) -> dict:
    ts = _random_timestamp(rng, *rng.choice(STORED_PERIODS * 2))
    run_id = rng.choice([5, 5, ts.day % 7])
    return stored(
        ts,
        _id=f"{rng.randrange(3):08x}{run_id:010x}{row_id:06x}",
        d=rng.choice([*DRIVERS, "retired"]),
        dv=rng.choice(VERSIONS),
        gid=rng.choice(GROUPS),
        os=rng.choice(["a", None]),
        p=rng.choice(PLATFORMS),
        sv=rng.choice(VERSIONS),
        c=rng.choice([0, -2, 1, 2, 5, 5, 9, 400]),
    ) | ({"d": "anonymous", "gid": None, "c": 0} if row_id < 3 else {})


def _random_parsed_row(rng: random.Random, row_id: int) -> dict:
    row = _random_history_row(rng, row_id) | {
        "row_id": row_id,
        "parse_status": "no_platform",
    }
    return row | rng.choice([{"p": None}] * 6 + [{}, {"p": None, "fr": ""}])


def _random_request(rng: random.Random, request_id: int) -> dict:
    dates = ["20231220", "20240103", "20240110"] * 3 + [
        None,
        "20240230",
        "20240110\n",
        "２0240110",
        "00000101",
        "00010101",
    ]
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng, "2023-12-20", 42),
        "default_dates": rng.choice([True, None, False, False]),
        "start_date": rng.choice(dates),
        "end_date": rng.choice(dates),
    }
