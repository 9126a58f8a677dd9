"""Business rules of the reports, gathered in one immutable object.

The defaults are the rules the reports have always used; callers may pass
another ``Rules`` to any operator, for example for a state with other status
names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Ballot statuses from most to least resolved; they rank 1, 2, 3, 4 and
    # every other status ranks one past the last.
    status_order: tuple[str, ...] = ("Marked", "Pre-Processed", "On Machine", "Unmarked")
    # Statuses of records that no longer stand for a ballot.
    void_statuses: tuple[str, ...] = ("Deleted", "Not Issued")
    # Statuses that mean the voter voted in person, and by mail.
    in_person_statuses: tuple[str, ...] = ("On Machine",)
    mail_statuses: tuple[str, ...] = ("Marked", "Pre-Processed")
    # Likely-party codes: always Democratic, always Republican, and decided
    # by the support score (at or above the threshold is Democratic).
    dem_codes: tuple[str, ...] = ("sd", "ld")
    rep_codes: tuple[str, ...] = ("sr", "lr")
    scored_codes: tuple[str, ...] = ("nd", "U", "I")
    score_threshold: float = 50.0
    # Text of the ongoing flag for a ballot that is still live.
    ongoing_true: str = "True"

    @property
    def returned_statuses(self) -> tuple[str, ...]:
        return self.mail_statuses + self.in_person_statuses

    @property
    def other_rank(self) -> int:
        return len(self.status_order) + 1


DEFAULT_RULES = Rules()
