"""Fixed schemas and CSV header mappings for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

Headers = Mapping[str, tuple[str, ...]]
"""Mapping of column names to accepted CSV headers, in priority order."""

# Feed headers for the eight rules an attempt can violate: the current header first, then
# the legacy header where it differs.
CRITERION_HEADERS: Headers = {
    "late_attempt": (
        "Fail attempt sau 10PM",
        "Thời gian ghi nhận fail attempt phải trước 10PM",
    ),
    "too_few_calls": (
        "Lịch sử tối thiểu 3 cuộc gọi ra",
        "Lịch sử tối thiểu 3 cuộc gọi",
    ),
    "calls_too_close": (
        "Thời gian giữa mỗi cuộc gọi tối thiểu 1p",
        "Thời gian giữa mỗi cuộc gọi tối thiểu 1 phút",
    ),
    "call_after_fail": ("Thời gian gọi sớm hơn hoặc bằng thời gian xử lý thất bại",),
    "ring_too_short": (
        "Tối thiểu 3 cuộc gọi với thời gian đổ chuông >10s trong trường hợp khách không nghe máy",
        "Thời gian đổ chuông >10s trong trường hợp khách không nghe máy",
    ),
    "no_connected_call": ("Không có cuộc gọi thành công", "No Record"),
    "no_standard_call": ("Không có cuộc gọi tiêu chuẩn",),
    "no_pod_photo": ("Không có hình ảnh POD",),
}
CRITERIA = tuple(CRITERION_HEADERS)

ATTEMPT_FIELDS: Schema = {
    "order_id": "bigint",
    "waypoint_id": "bigint",
    "waypoint_photo_id": "bigint",
    "tracking_id": "string",
    "route_id": "bigint",
    "attempt_datetime": "timestamp_ntz",
    "attempt_date": "date",
    "hub_id": "bigint",
    "hub_name": "string",
    "region": "string",
    "driver_id": "bigint",
    "driver_name": "string",
    "driver_contact": "string",
    "callee": "string",
    "reason": "string",
    "result": "string",
    "fully_driver_result": "string",
    "sales_channel": "string",
    "count_call_log": "int",
    "pod_photo": "string",
    **dict.fromkeys(CRITERIA, "string"),
    "transaction_id": "string",
    "reason_no": "string",
    "link_to_search_callee": "string",
    "fail_pod_reason": "string",
    "count_valid_call_log": "string",
    "shipper_id": "string",
    "shipper_name": "string",
}

FEED_HEADERS: Headers = {
    name: CRITERION_HEADERS.get(name, (name,)) for name in ATTEMPT_FIELDS
}

# An attempt missing any of these fields cannot be audited.
REQUIRED_FIELDS = ("order_id", "waypoint_id", "hub_id", "tracking_id", "attempt_date")

# Deduplication key: rows that share it are versions of the same photo of the same attempt.
PHOTO_KEY = ("order_id", "waypoint_id", "waypoint_photo_id")

# The 0/1 flag columns added when an attempt is adjudicated.
VERDICT_FLAGS = (
    "pod_sampled",
    "pod_unqualified",
    "disputed",
    "dispute_upheld",
    "in_outage",
    "bug_reported",
    "final_result",
    "final_pod_result",
)

# Verdict columns, excluding attempt details.
VERDICT_COLUMNS = (
    "row_id",
    "waypoint_id",
    "tracking_id",
    "attempt_date",
    "first_attempt_date",
    "driver_result",
    *VERDICT_FLAGS,
)

TABLES: Mapping[str, Schema] = {
    "attempts": {"row_id": "bigint", **ATTEMPT_FIELDS},
    "feed_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "sheet_manifest": {"entry_no": "bigint", "kind": "string", "sheet_url": "string"},
    "pod_reviews": {
        "waypoint_id": "bigint",
        "verdict": "string",
        "sheet_url": "string",
    },
    "disputes": {
        "waypoint_id": "bigint",
        "status": "string",
        "sheet_url": "string",
        "row_seq": "bigint",
    },
    "bug_reports": {
        "tracking_id": "string",
        "decision": "string",
        "report_scope": "string",
        "route_ids": "string",
        "form_no": "int",
        "row_seq": "bigint",
    },
    "hub_volume": {
        "volume_date": "date",
        "hub_id": "bigint",
        "hub_name": "string",
        "volume": "double",
        "source_seq": "int",
        "row_seq": "bigint",
    },
    "channel_volume": {
        "volume_date": "date",
        "hub_id": "bigint",
        "hub_name": "string",
        "sales_channel": "string",
        "volume": "double",
        "source_seq": "int",
        "row_seq": "bigint",
    },
    "route_stats": {
        "route_id": "bigint",
        "route_date": "date",
        "driver_id": "bigint",
        "driver_name": "string",
        "fail_waypoints_on_route": "bigint",
        "success_waypoints_on_route": "bigint",
    },
    "reason_remarks": {
        "remark_id": "bigint",
        "waypoint_id": "bigint",
        "reason": "string",
    },
    "hubs": {
        "hub_id": "bigint",
        "hub_name": "string",
        "region": "string",
        "province_code": "string",
        "is_deleted": "boolean",
        "province": "string",
        "hub_type": "string",
    },
    "outages": {
        "starts_at": "timestamp_ntz",
        "ends_at": "timestamp_ntz",
        "carrier_only": "boolean",
    },
    "reason_codes": {"reason_code": "bigint", "phrase": "string"},
}

# Column name aliases used as headers in exported sheets, forms and extracts.
SHEET_HEADERS: Mapping[str, Headers] = {
    "attempts": CRITERION_HEADERS,
    "sheet_manifest": {"sheet_url": ("url",)},
    "pod_reviews": {
        "waypoint_id": ("Waypoint ID",),
        "verdict": ("FinalQualified/ Unqualified2",),
    },
    "disputes": {"status": ("Status",)},
    "bug_reports": {
        "tracking_id": ("Mã đơn hàng (TID)",),
        "decision": ("PDT confirm",),
        "report_scope": ("Mức ảnh hưởng",),
        "route_ids": ("Mã route (Route ID)",),
    },
    **dict.fromkeys(
        ("hub_volume", "channel_volume"),
        {
            "volume_date": ("dest_hub_date",),
            "hub_id": ("dest_hub_id",),
            "hub_name": ("dest_hub_name",),
            "volume": ("volume_of_ontime_KPI",),
        },
    ),
    "hubs": {
        "hub_id": ("ID",),
        "hub_name": ("Name",),
        "region": ("Region",),
        "province_code": ("Province Code",),
        "is_deleted": ("Is Deleted",),
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
