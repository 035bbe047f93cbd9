"""Generate edge-case tables that satisfy only the minimal guarantees of the inputs.

All data is synthetic, including the deliberately malformed CSV.
"""

from __future__ import annotations

import csv
import io
import math
import unicodedata
from datetime import date, datetime, timedelta
from random import Random

from doorstep.schemas import ATTEMPT_FIELDS, CRITERIA, FEED_HEADERS
from tests.rows import Rows

PHRASES = ["Không nghe máy", "Hẹn lại", "Sai số", "Hẹn lạ", "Không nghe máy", "nan"]

_DAYS = [
    *(date(2022, 9, 26) + timedelta(days) for days in range(12)),
    *(date(2022, 10, 24), date(2022, 11, 11), date(2022, 11, 12), date(2023, 1, 4)),
]
_REASONS = [
    *PHRASES[:3] * 6,
    *(
        "\u2003Hẹn  lại;\t",
        "Hẹn lại ;",
        "hẹn LẠI",
        "Sai s",
        "Khng nghe my",
        "",
        " ",
        ";",
    ),
    unicodedata.normalize("NFD", PHRASES[0]),
    *(
        'said "no", left\\',
        "two\nlines",
        "two\r\nlines",
        "return\ronly",
        "# 🚚",
        "long, " * 900,
    ),
]
_NAMES = [
    "FRLA-An",
    "frla-an",
    "next-Bo",
    "NEXT-Bo",
    "518-FRLA-Cy",
    "AHA-Di",
    "xdock Em",
    "",
    "Vũ",
]
_PHONES = [
    "84900000001",
    "84350000002",
    "9000000003",
    "84",
    "-",
    " 84900000001",
    "84900000001\n",
]
_SHEETS = ["a", "b", "c", "A", "unlisted"]


def _generate_attempt(rng: Random, waypoint_id: int) -> dict:
    day = rng.choice(_DAYS)
    hour, minute = rng.choice([(2, 30), (11, 58), (16, 28), (23, 57)])
    seconds = rng.choice([0, 59.999999, 60, 120, 120.000001, 180, 240, 361])
    result = rng.choice(["fake_fail", "qualified", "need_to_check"] * 6 + ["Fake_Fail"])
    violation_values = ["1", "1.0"] * (4 if result == "fake_fail" else 1)
    parcel_id = rng.randrange(400)
    driver_id = rng.choice([0] * 20 + list(range(-1, 25)))
    return {
        "order_id": rng.choice([parcel_id - 50] * 9 + [7]),
        "waypoint_id": waypoint_id,
        "waypoint_photo_id": rng.choice([None, 1, 2]),
        "tracking_id": ["SPE", "NLVN", "KNJVNSPE", "KNJVN", "spe", "🚚", "Ａ", ""][
            parcel_id % 8
        ]
        + (str(parcel_id) if parcel_id > 7 else ""),
        "route_id": rng.randrange(300),
        "attempt_datetime": datetime(*day.timetuple()[:3], hour, minute)
        + timedelta(seconds=seconds),
        "attempt_date": day,
        "hub_id": rng.choice([1, 1, 2, 3, 0]),
        "hub_name": rng.choice(["Hub"] * 6 + ["hub ", ""]),
        "region": rng.choice(["HCM", "HN"] * 8 + ["", "it's \\ ${x}", "🚚", "Ａ"]),
        "driver_id": driver_id,
        "driver_name": rng.choice([_NAMES[driver_id % len(_NAMES)]] * 20 + _NAMES),
        "driver_contact": rng.choice([f"84350001{driver_id + 1:03}"] * 500 + _PHONES),
        "callee": rng.choice([f"35000{waypoint_id}"] * 9 + _PHONES),
        "reason": rng.choice(_REASONS),
        "result": result,
        "fully_driver_result": rng.choice(
            [None] * 9 + ["fake_fail", "need_to_check", ""]
        ),
        "sales_channel": rng.choice([None, "Direct", "xRSPVNSPEVN", "rspvnspevn", ""]),
        "count_call_log": rng.choice([0, 3, -1]),
        "pod_photo": rng.choice(["no photo", "No photo", "photo.jpg"]),
        **{
            name: rng.choice(["0", "0.0", "-", "#N/A", " 1", *violation_values])
            for name in CRITERIA
        },
        "shipper_id": "007",
        "shipper_name": rng.choice(_REASONS[:-1]),
    }


def _inject_nulls(rng: Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _attempts(rng: Random) -> Rows:
    rows = [
        _inject_nulls(rng, _generate_attempt(rng, rng.randrange(900)))
        for _ in range(1200)
    ]
    unseen = {"result": "need_to_check", "driver_name": "FRLA-An", "region": "Central"}
    rows += [
        _generate_attempt(rng, 901) | unseen,
        _generate_attempt(rng, 902) | unseen | {"reason": "Hẹn lạ"},
    ]
    rows += [*rng.choices(rows, k=100), {}, {}]
    rng.shuffle(rows)
    return [row | {"row_id": 3 * i - 100} for i, row in enumerate(rows)]


def _format_csv_record(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_feed_cell(rng: Random, value: object) -> object:
    if isinstance(value, datetime):
        timestamp = value.replace(microsecond=0)
        edge_cases = [
            timestamp.isoformat(),
            value,
            f"{timestamp:%F} 24:00:00",
            f"{timestamp:%F %H:%M}",
            f"{timestamp}Z",
        ]
        return rng.choice([timestamp] * 9 + edge_cases)
    if isinstance(value, date):
        return rng.choice(
            [value] * 30 + ["2022-02-30", "0000-01-01", f" {value}", "2022-1-5"]
        )
    if isinstance(value, int):
        edge_cases = [
            f"{value}.0",
            f"00{value}",
            f"{value}.00",
            f"{value}\n",
            "9" * 19,
            "٣",
            "#REF!",
        ]
        return rng.choice([value] * 90 + edge_cases)
    return value


def _generate_feed_lines(rng: Random) -> Rows:
    lines = []
    for file_index in range(6):
        columns = rng.sample(list(ATTEMPT_FIELDS), len(ATTEMPT_FIELDS) - file_index % 3)
        columns += ["reason", "late_attempt"]
        header = _format_csv_record(
            [rng.choice(FEED_HEADERS[name]) for name in columns] + ['a "b"', ""]
        )
        records = []
        for _ in range(40):
            row = _generate_attempt(rng, rng.randrange(12)) | {"order_id": 7}
            row = _inject_nulls(rng, row | {"attempt_date": rng.choice(_DAYS[-3:])})
            cells = [_generate_feed_cell(rng, row.get(name)) for name in columns[:-2]]
            records.append(_format_csv_record([*cells, "other", "1", " ", ""]))
        commas = "," * (len(columns) + 1)
        records += [
            records[0],
            header,
            "",
            commas,
            f'""{commas}""',
            f" {commas}",
            commas[1:],
        ]
        records += [
            f"{cell}{commas}" for cell in ('a"b', '"a"b', '"open', "a\nb", "a\r", ",")
        ]
        rng.shuffle(records)
        for i, line in enumerate(["\ufeff" * (file_index % 2) + header, *records]):
            lines.append(
                {
                    "file_name": f"desk {file_index}.csv",
                    "line_no": 2 * i - 4,
                    "line": line,
                }
            )
    lines += [
        {"file_name": "broken.csv", "line": line} for line in ('order_id,"x', "1,2")
    ]
    return [*lines, {"file_name": "header only.csv", "line": "order_id"}]


def _generate_volumes(rng: Random, num_rows: int) -> Rows:
    volumes = [40.0, 55.5, 70.0, 120.0] * 5 + [0.0, -5.0, math.nan, math.inf, -math.inf]
    return [
        _inject_nulls(
            rng,
            {
                "volume_date": rng.choice([*_DAYS, date(2022, 8, 1), date(2023, 2, 1)]),
                "hub_id": rng.randrange(5),
                "hub_name": rng.choice(["Hub", "", " padded "]),
                "sales_channel": rng.choice(["Shopee", "Lazada", "Direct", ""]),
                "volume": rng.choice(volumes),
            },
        )
        | {"source_seq": rng.randrange(4)}
        for _ in range(num_rows)
    ]


def _generate_sheet_rows(rng: Random, column: str, values: list[str]) -> Rows:
    return [
        _inject_nulls(
            rng, {"waypoint_id": rng.randrange(400), column: rng.choice(values)}, 0.1
        )
        | {"sheet_url": rng.choice(_SHEETS), "row_seq": row_seq}
        for row_seq in rng.sample(range(-300, 300), 500)
    ]


def _generate_bug_report(rng: Random, attempts: Rows) -> dict:
    def generate_route_token() -> str:
        route_id = rng.randrange(320)
        templates = [
            "{}",
            " {} ",
            "0{}",
            "{};{}",
            "{}.0",
            "\t{}",
            "{},1",
            "-{}",
            "{}\n",
            "",
            "9" * 19,
        ]
        return rng.choice(templates).format(route_id, route_id)

    report = {
        "tracking_id": rng.choice([*attempts[:150], {"tracking_id": "typo"}]).get(
            "tracking_id"
        ),
        "decision": rng.choice(["accept", "accept", "reject", "Accept"]),
        "report_scope": rng.choice(["Single report", "Route report", "route report"]),
        "route_ids": ";".join(generate_route_token() for _ in range(4)),
    }
    return _inject_nulls(rng, report, 0.1) | {"form_no": rng.choice([1, 1, 2, 2, 3])}


def _generate_route(rng: Random) -> dict:
    driver_id = rng.randrange(-1, 22)
    failed, succeeded = [(9, 1), (8, 2), (3, 7), (1, 9), (0, 0)][driver_id % 5]
    row = {
        "route_id": rng.randrange(320),
        "route_date": rng.choice(_DAYS),
        "driver_id": driver_id,
        "driver_name": rng.choice(_NAMES),
        "fail_waypoints_on_route": failed,
        "success_waypoints_on_route": succeeded,
    }
    return _inject_nulls(rng, row)


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    rng = Random(seed)
    attempts = _attempts(rng)
    noon = datetime(2022, 10, 2, 12)
    night = datetime(2022, 10, 2, 2, 31)
    outage_windows = [
        (night, noon, None),
        (night, noon, False),
        (noon, noon + timedelta(days=2), True),
        (noon, night, False),
        (None, noon, False),
        (noon, None, True),
        (datetime(2020, 1, 1), datetime(2020, 1, 1), False),
    ]
    manifest = [
        ("pod", "b"),
        ("dispute", "c"),
        ("pod", None),
        ("dispute", "empty"),
        ("pod", "a"),
    ]
    manifest += [("dispute", "a"), ("dispute", "c"), ("Pod", "A"), ("dispute", "b")]
    return {
        "attempts": attempts,
        "feed_lines": _generate_feed_lines(rng),
        "sheet_manifest": [{"kind": kind, "sheet_url": url} for kind, url in manifest],
        "pod_reviews": _generate_sheet_rows(
            rng, "verdict", ["Qualified", "Unqualified", "unqualified"]
        ),
        "disputes": _generate_sheet_rows(
            rng, "status", ["Corrected", "Product xin loại trừ", "no", "No", "-"]
        ),
        "bug_reports": [_generate_bug_report(rng, attempts) for _ in range(200)],
        "hub_volume": _generate_volumes(rng, 250),
        "channel_volume": _generate_volumes(rng, 600),
        "route_stats": [_generate_route(rng) for _ in range(300)],
        "hubs": [
            {"hub_id": 1, "province": "", "hub_type": "city", "is_deleted": True},
            {"hub_id": 2, "province": "Huế"},
        ],
        "outages": [
            dict(zip(("starts_at", "ends_at", "carrier_only"), row))
            for row in outage_windows
        ],
        "reason_codes": [
            {"reason_code": code, "phrase": phrase}
            for code, phrase in zip((9, 2, 10, 4, 1, 7), PHRASES)
        ],
    }
