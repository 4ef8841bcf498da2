"""Masking functions for PII columns."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.types import DataType, StringType

from veilhouse.functions.text import IPV4_PATTERN, matches

# Placeholders shown in masked exports for a redacted value and for an IP address's last octet.
REDACTED = "[REDACTED]"
MASKED_OCTET = "***"


def redacted(_value: Column) -> Column:
    """Return the redaction placeholder, even for nulls, to hide whether a value was present."""
    return lit(REDACTED)


def hashed(value: Column) -> Column:
    """Return the hex SHA-256 of the raw value. It is unsalted so that exports can be joined."""
    return sha2(value, 256)


def hmac_sha256(value: Column, key: bytes) -> Column:
    """Return the value's hex HMAC-SHA-256 (RFC 2104), which cannot be computed without the key."""
    block_size = hashlib.sha256().block_size
    padded_key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, value.cast("binary")), 256))),
        256,
    )


def is_hash(value: Column) -> Column:
    """Check whether ``value`` matches the hex SHA-256 format produced by `hashed`."""
    return matches(value, "[0-9a-f]{64}")


def last_digits_hidden(value: Column) -> Column:
    """Mask up to three trailing digits. Values that do not end in a digit are left unmasked."""
    return regexp_replace(value, r"[0-9]{1,3}\z", MASKED_OCTET)


def mask_last_octet(address: Column) -> Column:
    """Mask the last octet of a dotted IPv4 address. Return null for any other value."""
    subnet = concat(substring_index(address, ".", 3), lit(f".{MASKED_OCTET}"))
    return when(matches(address, IPV4_PATTERN), subnet)


def subnet_or_redacted(address: Column) -> Column:
    """Like `mask_last_octet`, but redact other non-null values such as IPv6 addresses and lists."""
    return when(address.isNotNull(), coalesce(mask_last_octet(address), lit(REDACTED)))


# Masking functions, keyed by the names used in policies.
MASKS: dict[str, Callable[[Column], Column]] = {
    "redact": redacted,
    "hash_sha256": hashed,
    "partial_mask": last_digits_hidden,
    "strict_ip_mask": subnet_or_redacted,
}


def apply_mask(mask_name: str, value: Column, data_type: DataType) -> Column:
    """Apply the named mask to ``value``. Return null for an unknown mask or a non-string column."""
    if mask_name in MASKS and isinstance(data_type, StringType):
        return MASKS[mask_name](value)
    return lit(None).cast(data_type)
