"""Audit rules: the tokens, statuses, windows and thresholds that determine results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

# Upstream verdicts that the audit acts on.
FAKE_FAIL = "fake_fail"
UNDECIDED = "need_to_check"

# Driver contract types.
FULL_TIME = "fulltime"
THIRD_PARTY = "3PLs"
FREELANCER = "freelancer"
OTHER_DRIVER = "others"

# Values used in review sheets and bug report forms.
UNQUALIFIED = "Unqualified"
ACCEPTED = "accept"
PARCEL_SCOPE = "Single report"
ROUTE_SCOPE = "Route report"

# Feed placeholder for a missing photo link.
NO_PHOTO = "no photo"

# Fallback code for failure reasons that match no known phrase.
OTHER_REASON_CODE = 16

# Failure reasons offered by the delivery app, ordered by code starting at 1. Used as the
# default when the data directory has no reason_codes table.
STANDARD_REASONS = (
    "Người nhận không nghe máy",
    "Khách hàng yêu cầu thay đổi ngày/giờ giao",
    "Khách hàng muốn hủy đơn hàng",
    "Số điện thoại không chính xác",
    "Giao sai hàng hóa - Đã đồng kiểm",
    "Không đủ thời gian để tài xế hoàn thành lộ trình",
    "Khách không đặt hàng",
    "Khách hàng yêu cầu thay đổi địa điểm giao hàng",
    "Khách hàng đặt trùng đơn hàng",
    "Từ chối do không cho phép đồng kiểm",
    "Bị trì hoãn do thiên tai hoặc những trường hợp khẩn cấp",
    "Bị hư hỏng - Đã đồng kiểm",
    "Địa chỉ nằm ngoài khu vực giao hàng",
    "Giao sai hàng hóa - Chưa đồng kiểm",
    "Shop báo hủy đơn hàng",
)


class KeywordRule(NamedTuple):
    """A rule that assigns ``label`` to text containing any of ``tokens``."""

    label: str
    tokens: tuple[str, ...]


class OutageWindow(NamedTuple):
    """A local time window, with inclusive bounds, in which failed attempts are excused."""

    starts_at: datetime
    ends_at: datetime
    carrier_only: bool = False


@dataclass(frozen=True)
class Rules:
    """Audit configuration. Override values with ``dataclasses.replace``."""

    # Last date of the legacy feed format, which lacks the standard-call and photo criteria.
    legacy_until: date = date(2022, 11, 11)

    # Contract tokens matched against upper-cased driver names, for reports. The first match wins.
    driver_types: tuple[KeywordRule, ...] = (
        KeywordRule(FULL_TIME, ("NEXT",)),
        KeywordRule(
            THIRD_PARTY, ("AGAR", "518-FRLA", "XDOCT", "XDOCK", "936-TSS", "GRAB")
        ),
        KeywordRule(FREELANCER, ("FRLA",)),
    )

    # Case-sensitive contract tokens in driver names, for risk tiers. The first match wins.
    sampling_driver_types: tuple[KeywordRule, ...] = (
        KeywordRule(FULL_TIME, ("NEXT",)),
        KeywordRule(FREELANCER, ("FRLA",)),
        KeywordRule(
            THIRD_PARTY, ("FTS", "AGAR", "XDOCT", "TSS", "GRAB", "RAGA", "AHA")
        ),
    )

    # Marketplace tokens matched against the tracking ID first, then the parcel's booked channel.
    tracking_channels: tuple[KeywordRule, ...] = (
        KeywordRule("Shopee", ("SPE",)),
        KeywordRule("Lazada", ("NLVN",)),
        KeywordRule("Tiktok", ("KNJVN",)),
    )
    booked_channels: tuple[KeywordRule, ...] = (KeywordRule("Shopee", ("RSPVNSPEVN",)),)

    # Dispute statuses that excuse the attempt.
    upheld_statuses: tuple[str, ...] = ("Corrected", "Product xin loại trừ", "no")

    # Phone number prefixes of the carrier affected by carrier-only outages.
    carrier_prefixes: tuple[str, ...] = ("90", "93", "89", "70", "79", "77", "76", "78")

    # Outages applied in addition to those in the outages table.
    standing_outages: tuple[OutageWindow, ...] = (
        OutageWindow(datetime(2022, 9, 28, 12, 0), datetime(2022, 9, 29, 23, 59)),
        OutageWindow(datetime(2022, 10, 5, 16, 30), datetime(2022, 10, 5, 23, 59)),
        OutageWindow(
            datetime(2022, 10, 24, 6, 0),
            datetime(2022, 10, 24, 23, 59),
            carrier_only=True,
        ),
        OutageWindow(
            datetime(2023, 1, 4, 15, 0), datetime(2023, 1, 4, 23, 59), carrier_only=True
        ),
    )

    # The channel volume extract counts every parcel this many times.
    channel_volume_divisor: float = 2.0

    # Inclusive fail percentage bounds of the middle risk tier.
    low_risk_below: float = 30.0
    high_risk_above: float = 80.0

    # Sampling fractions for suspects in risk tiers 0, 1 and 2.
    tier_shares: tuple[float, ...] = (0.5, 0.15, 0.05)

    # Review lists with at least this many rows are capped at ``rows_per_driver`` rows per driver.
    review_budget: int = 11_000
    rows_per_driver: int = 50


DEFAULT_RULES = Rules()
