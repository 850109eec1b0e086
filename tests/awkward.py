"""A small synthetic dataset of edge cases and dirty values, covering all input tables.

Low-cardinality institutions, endpoints and timestamps produce shared group keys, ties and arrivals
exactly on a deadline. Columns also contain occasional nulls and malformed values.
"""

import json
import random
from datetime import date, datetime, timedelta

BUSY_SERVER = "3ba6bc4b-0013-47df-ac5b-b50d0d4e3f5f"
BUSY_ENDPOINT = "/share/wallets/v1/purses/{purseId}/movements"

INSTITUTIONS = [
    (BUSY_SERVER, 'Bank "Ç", Ltd', "holding"),
    ("b", " spaced \r\nname ", "c"),
    ("c", "", "b"),
    ("007", None, "b"),
    ("é/x=%41", "back\\slash", "nobody"),
    ("holding", "Holding", None),
    ("idle", "Idle", "idle"),
    ("", "No id", "007"),
]
CATALOGUE = [
    (BUSY_ENDPOINT, "wallets", 300),
    ("/grants/v1/{grantId}", "permits", 100),
    ("/grants/v1/expiring", "permits", None),
    ("/grants/v22/{grantId}", "permits", 250),
    ("/{area}/v22/x", "areas", 250),
    ("/V3/v4x/plain", "plain", 1),
]
EDGE_CASE_PATHS = [
    "",
    "/",
    " /GRANTS/v1/Expiring// ?page=2",
    "/grants/v1/17",
    "/grants/v1//",
    "/grants/v22/x",
    '/grants/v1/ç,"口"\n',
    "//v22/x",
]
# Timestamps at the boundaries of local days, months and the indicators' default windows, and in
# the hours that daylight saving time skips or repeats in New York.
BURST_START_TIMES = [
    datetime(2025, 3, 9, 2, 29),
    datetime(2025, 6, 1, 2, 58),
    datetime(2025, 6, 30, 23, 58),
    datetime(2025, 7, 2, 14, 0),
    datetime(2025, 8, 1, 2, 58),
    datetime(2025, 9, 7, 23, 58),
    datetime(2025, 10, 1, 2, 58),
    datetime(2025, 11, 2, 1, 29),
    datetime(2025, 11, 16, 2, 58),
    datetime(2025, 12, 1, 2, 58),
]
MICROSECOND = timedelta(microseconds=1)


def _choose_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return (
        rng.choice(edge_cases + [None])
        if rng.random() < 0.1
        else rng.choice(typical_values)
    )


def _random_report(rng: random.Random) -> dict:
    if rng.random() < 0.7:
        ts = rng.choice(BURST_START_TIMES) + timedelta(seconds=rng.randrange(300))
    else:
        ts = datetime(2025, 8, 10) + timedelta(hours=rng.randrange(24 * 40))
    ts += rng.choice([0, 0, 0, 1, -1, 500_000]) * MICROSECOND
    day = (ts - timedelta(hours=3)).date()
    morning_cutoff = datetime.combine(day, datetime.min.time()) + timedelta(hours=35)
    period_end = ts + timedelta(days=7)
    org_ids = [BUSY_SERVER] * 4 + ["b", "b", "007"]
    edge_case_ids = ["", "B", "c", "é/x=%41", "unlisted", "～", "\U0001f600"]
    server = _choose_with_edge_cases(rng, org_ids, edge_case_ids)
    statuses = ["PAIRED"] * 3 + ["UNPAIRED"] * 3 + ["PAIRED_INCONSISTENT", "DISCARDED"]
    status_codes = ["200"] * 14 + [
        "201",
        "422",
        "404",
        "423",
        "429",
        "529",
        "500",
        "408",
    ]
    return {
        "role": _choose_with_edge_cases(
            rng, ["CLIENT", "CLIENT", "SERVER"], ["client", ""]
        ),
        "status": _choose_with_edge_cases(rng, statuses, ["paired"]),
        "serverorgid": server,
        "clientorgid": _choose_with_edge_cases(
            rng, ["b", "b", "007", BUSY_SERVER], edge_case_ids
        ),
        "endpoint": _choose_with_edge_cases(
            rng, [BUSY_ENDPOINT] * 9 + [row[0] for row in CATALOGUE], EDGE_CASE_PATHS
        ),
        "httpmethod": _choose_with_edge_cases(rng, ["GET"] * 9 + ["POST"], ["get", ""]),
        "statuscode": _choose_with_edge_cases(
            rng,
            status_codes + ["503"] * 30 * (server == "007"),
            [" 200", "529 ", "2xx", "5", "0", "4220", "200\n", "٢٠٠", ""],
        ),
        "processtimespan": _choose_with_edge_cases(
            rng,
            [100, rng.randrange(1, 400)],
            [0, -5, 2**33 + rng.randrange(50), 2**33 + rng.randrange(2**20), 65_536],
        ),
        "ts": _choose_with_edge_cases(rng, [ts], [ts]),
        "arrived_at": _choose_with_edge_cases(
            rng,
            [ts + timedelta(seconds=3)] * 4
            + [
                morning_cutoff,
                morning_cutoff + MICROSECOND,
                period_end,
                period_end + MICROSECOND,
            ],
            [ts - timedelta(minutes=9), ts],
        ),
        "ts_to_date_gmt": _choose_with_edge_cases(
            rng, [day], [day + timedelta(days=1)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 10)]
    for row in duplicates:
        if row["arrived_at"] and row["arrived_at"] < BURST_START_TIMES[-3]:
            row["arrived_at"] += timedelta(days=rng.choice([0, 0, 1, 30]))
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _to_opendata_report(rng: random.Random, row: dict) -> dict:
    edge_case_latencies = [
        0.0,
        -1.5,
        0.3,
        0.5,
        2.5,
        3e9,
        1e300,
        float("nan"),
        float("inf"),
    ]
    return {
        **row,
        "organisationid": row["serverorgid"],
        "ts_to_date": row["ts"],
        "processtimespan": _choose_with_edge_cases(
            rng, [rng.uniform(0, 400)], edge_case_latencies
        ),
    }


def _random_payload(rng: random.Random) -> str | None:
    fields = _random_report(rng)
    del fields["ts_to_date_gmt"]
    for name in ("ts", "arrived_at"):
        fields[name] = (
            fields[name] and fields[name].isoformat(timespec="milliseconds") + "Z"
        )
    # Deliberately corrupted values and payloads.
    corruptions = [
        {"statuscode": 200},
        {"processtimespan": "12"},
        {"processtimespan": 12.5},
        {"processtimespan": 2**63},
        {"ts": "2025-02-30T10:00:00.000Z"},
        {"arrived_at": "2025-07-02T13:05:09Z"},
        {"agent": {"status": "nested"}},
    ]
    fields.update(_choose_with_edge_cases(rng, [{}], corruptions) or {})
    sampled_fields = rng.sample(
        list(fields.items()), len(fields) - (rng.random() < 0.1)
    )
    text = json.dumps(
        dict(sampled_fields),
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    return _choose_with_edge_cases(
        rng, [text], [text[:-9], text + " x", text + text, f"[{text}]", "", "null"]
    )


def _random_feed(rng: random.Random) -> list[dict]:
    lines = [
        {
            "line_id": line_id * 7,
            "report_id": rng.randrange(200),
            "report_kind": rng.choice(["clients", "payments", "security"]),
            "changed_at": rng.choice(BURST_START_TIMES[:4]),
            "payload": _random_payload(rng),
        }
        for line_id in range(500)
    ]
    return lines + rng.sample(lines, 30)


def _random_requests(rng: random.Random) -> list[dict]:
    requests = []
    for request_id in range(60):
        report = _random_report(rng)
        first_day = report["ts_to_date_gmt"]
        last_day = first_day and first_day + timedelta(days=rng.choice([0, 1, 30, -2]))
        requests.append(
            {
                "request_id": request_id,
                "init_date": first_day,
                "final_date": _choose_with_edge_cases(rng, [last_day], [date.max]),
                "orgid": report["serverorgid"],
                "ndpnt": report["endpoint"],
                "mthd": report["httpmethod"],
            }
        )
    return requests


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_reports(count: int) -> list[dict]:
        return _with_duplicates(rng, [_random_report(rng) for _ in range(count)])

    return {
        "reports_clients": make_reports(7000),
        "reports_payments": make_reports(2000),
        "reports_security": make_reports(1000),
        "reports_opendata": [
            _to_opendata_report(rng, row) for row in make_reports(1500)
        ],
        "report_feed": _random_feed(rng),
        "p95_requests": _random_requests(rng),
        "institutions": [
            dict(zip(("orgid", "org_name", "parent_orgid"), row))
            for row in INSTITUTIONS
        ],
        "api_endpoints": [
            dict(zip(("endpoint", "product", "p95_limit_ms"), row)) for row in CATALOGUE
        ],
    }
