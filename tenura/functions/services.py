"""Definitions and SQL expressions for the nine services a customer can subscribe to."""

from tenura.functions.sql import Sql, bit_mask, is_true, weighted_count

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
SERVICES = ("phone_service", "multiple_lines", "internet_service", *ADD_ONS)

SERVICE_FLAGS = {service: f"has_{service}" for service in SERVICES}
SERVICE_BITS = {service: 1 << position for position, service in enumerate(SERVICES)}


def service_count() -> Sql:
    """Count the customer's subscribed services, from 0 to 9."""
    return weighted_count((flag, 1) for flag in SERVICE_FLAGS.values())


def service_mask() -> Sql:
    """Encode the customer's subscribed services as a bitmask of `SERVICE_BITS`."""
    return bit_mask(SERVICE_FLAGS.values())


def service_indicator(service: str) -> Sql:
    """Return 1 for customers with the service and 0 for those without.

    Customers without internet service get 0 for its add-ons. Customers without phone service get null for
    `multiple_lines`, which excludes them from both groups.
    """
    flag = SERVICE_FLAGS[service]
    return f"int({is_true(flag) if service in ADD_ONS else flag})"
