"""Run parameters: every constant of the campaign is a field here.

One frozen dataclass is passed through the whole plan so that a run is fully
described by its inputs and these values; nothing reads the clock.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

#: End date of an interval that is still open ("still lives there").
OPEN_END = dt.date(9999, 12, 31)

#: Street codes that mean "no fixed address".
NO_FIXED_ADDRESS_STREETS = ("9901", "9902")

#: Status values of a ledger element, from its first to its final state.
NEW, IN_PROGRESS, DONE, FAILED = "NEW", "IN_PROGRESS", "DONE", "FAILED"

#: Preference among status rows that tie on seq and updated_at: the most
#: advanced state wins.
STATUS_RANK = {DONE: 4, FAILED: 3, IN_PROGRESS: 2, NEW: 1}

#: Outcomes of classifying one receiver row, in the order they are tested.
OUTCOMES = ("invalid", "already_sent", "not_registered", "deferred", "send")


@dataclasses.dataclass(frozen=True)
class CampaignParams:
    """Parameters of one campaign run.

    ``as_of`` is the day the run judges; the arrival window is
    ``[as_of - max_days, as_of - min_days]``, both ends inclusive.
    ``reference_secret`` is the key of a ledger whose references are keyed.
    """

    as_of: dt.date = dt.date(2024, 3, 31)
    min_days: int = 21
    max_days: int = 30
    target_muni: str = "0751"
    open_end: dt.date = OPEN_END
    min_age: int = 18
    home_origin: str = "DK"
    excluded_streets: tuple[str, ...] = NO_FIXED_ADDRESS_STREETS
    service: str = "digitalpost"
    queue_name: str = "welcome"
    language: str = "en"
    process_name: str = "welcome_letters"
    run_ts: dt.datetime = dt.datetime(2024, 3, 31, 8, 0, 0)
    max_attempts: int = 3
    message_type: str = "DIGITALPOST"
    recipient_id_type: str = "CPR"
    encoding_format: str = "application/pdf"
    reference_secret: str | None = dataclasses.field(default=None, repr=False)

    def replace(self, **changes) -> "CampaignParams":
        return dataclasses.replace(self, **changes)

    @property
    def earliest_arrival(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.max_days)

    @property
    def latest_arrival(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.min_days)


def days(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every date from ``start`` to ``end``, both inclusive."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
