"""Scalar Column functions of the campaign; all native Spark expressions."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_reference(person_id: Column | str, given_name: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of person id followed directly
    by the name, with no separator or salt. NULL when either is NULL.

    This is a pseudonym, not encryption: person ids can be enumerated."""
    return F.sha2(F.concat(F.col(person_id) if isinstance(person_id, str) else person_id, F.col(given_name) if isinstance(given_name, str) else given_name), 256)


def keyed_reference(person_id: Column | str, secret: str) -> Column:
    """Lowercase hex HMAC-SHA-256 of the person id under ``secret``. Without
    the secret nobody can tell whose it is, and a new name does not change it."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.encode(F.col(person_id) if isinstance(person_id, str) else person_id, "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def letter_reference(secret: str | None) -> Column:
    """The reference under which the ledger knows a receiver (person_id,
    given_name): keyed if there is a ``secret``. NULL for a nameless one."""
    if secret is None:
        return hash_reference("person_id", "given_name")
    return F.when(F.col("given_name").isNotNull(), keyed_reference("person_id", secret))


def format_arrival(date: Column | str) -> Column:
    """A date as day-month-year text, e.g. ``05-03-2024``."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "dd-MM-yyyy")


def uuid_text(seed: Column) -> Column:
    """A UUID-formatted text derived from ``seed`` (stable for equal seeds).

    The hex digest of SHA-256 is cut into the 8-4-4-4-12 layout with the
    version nibble set to 5 and the variant bits to RFC 4122."""
    h = F.sha2(seed, 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def element_id_for(queue_name: Column, reference: Column, arrival_date: Column) -> Column:
    """Identity of a new ledger element: stable for one (queue, person, arrival)."""
    return uuid_text(F.concat_ws("|", F.lit("element"), queue_name, reference, F.date_format(arrival_date, "yyyy-MM-dd")))


def message_uuid_for(element_id: Column) -> Column:
    """Message id of the letter for one element; a retry keeps the same id."""
    return uuid_text(F.concat_ws("|", F.lit("message"), element_id))


def salutation(name: Column | str) -> Column:
    """The name followed by a comma."""
    return F.concat(F.col(name) if isinstance(name, str) else name, F.lit(","))


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` (all of it when there is none)."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def base64_text(content: Column | str) -> Column:
    """Standard base64 with ``=`` padding and no line breaks at any length."""
    return F.translate(F.base64(F.col(content) if isinstance(content, str) else content), "\r\n", "")


def fill_template(body: Column | str, name: Column | str) -> Column:
    """Template text with every ``{salutation}`` replaced by the name and a comma."""
    return F.replace(F.col(body) if isinstance(body, str) else body, F.lit("{salutation}"), salutation(name))


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal for an instant; a naive ``datetime`` is read as
    UTC, whatever the time zone of the Python process."""
    aware = value if value.tzinfo is not None else value.replace(tzinfo=dt.timezone.utc)
    micros = (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at UTC midnight opening ``day``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_date(c).cast("long") * F.lit(_MICROS_PER_DAY)
