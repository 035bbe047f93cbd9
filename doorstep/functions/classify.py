"""Rule-based labels for drivers, parcels, phones and fail rates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnan,
    lit,
    substring,
    transform,
    upper,
    when,
)

from doorstep.rules import DEFAULT_RULES, OTHER_DRIVER, Rules, KeywordRule


def first_match(
    text: Column, keyword_rules: Sequence[KeywordRule], default: Column
) -> Column:
    """Return the label of the first rule with a keyword in ``text``, or ``default`` if none match."""
    label = default
    for rule in reversed(keyword_rules):
        is_match = reduce(
            or_, (text.contains(token) for token in rule.tokens), lit(False)
        )
        label = when(is_match, rule.label).otherwise(label)
    return label


def classify_driver(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a driver name to the contract type used in reports (case-insensitive)."""
    # Uppercasing accented names is slow. Bind the result in a lambda so it runs once, not per keyword.
    labels = transform(
        array(upper(name)),
        lambda upper_name: first_match(upper_name, rules.driver_types, lit(None)),
    )
    return coalesce(labels[0], lit(OTHER_DRIVER))


def classify_driver_sampling(name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a driver name to the contract type used for risk tiers (case-sensitive)."""
    return first_match(col(name), rules.sampling_driver_types, lit(OTHER_DRIVER))


def classify_channel(
    tracking_id: str, booked_channel: str, rules: Rules = DEFAULT_RULES
) -> Column:
    """Infer the marketplace from the tracking ID or booked channel, defaulting to the booked channel."""
    fallback = first_match(
        col(booked_channel), rules.booked_channels, col(booked_channel)
    )
    return first_match(col(tracking_id), rules.tracking_channels, fallback)


def carrier_prefix(phone: str, start: int) -> Column:
    """Extract the two-character carrier prefix at position ``start`` of a phone number."""
    return substring(phone, start, 2)


def risk_tier(fail_percent: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a fail rate to a risk tier: 0 for high, 1 for medium, 2 for low or unknown."""
    percent = col(fail_percent)
    return (
        when(isnan(percent), 2)
        .when(percent > rules.high_risk_above, 0)
        .when(percent >= rules.low_risk_below, 1)
        .otherwise(2)
    )
