"""Linkage rules. Both records in a pair must share a scope (hospital) and have a timestamp."""

from collections.abc import Sequence
from dataclasses import dataclass

from linkflow import schema, settings
from linkflow.functions.times import SECOND_US

# Sort order for ranking candidate pairs, best first.
BEST_MATCH_ORDER = ("gap_us", "encntr_id", "row_id")


@dataclass(frozen=True)
class Tier:
    """A rule that joins each arrival to its nearest attendance in the window by the ``on`` columns.

    Pairs are then deduplicated on each ``best_per`` column in turn, keeping the best match: first
    any ``on`` columns, then ``encntr_id``. Arrivals whose pair is dropped are not rematched.
    ``null_safe`` treats null join keys as equal, and ``service_only`` restricts matching to
    attendances conveyed by the ambulance service.
    """

    label: str
    on: Sequence[str] = ()
    best_per: Sequence[str] = ()
    window_s: int = settings.NEAR_WINDOW_S
    service_only: bool = False
    null_safe: bool = True

    def __post_init__(self) -> None:
        if unknown := set(self.best_per) - {*self.on, "encntr_id"}:
            raise ValueError(
                f"tier {self.label!r} cannot keep a best pair per {sorted(unknown)}"
            )

    @property
    def window_us(self) -> int:
        return self.window_s * SECOND_US

    def contests(self, one_to_one: bool) -> list[str]:
        """Return the columns to deduplicate pairs on, in order."""
        dedup_encounters = one_to_one or "encntr_id" in self.best_per
        return [name for name in self.best_per if name in self.on] + [
            "encntr_id"
        ] * dedup_encounters


@dataclass(frozen=True)
class ExactTier:
    """A rule that links every pair with the same call-and-callsign key within the window.

    A complete key shared by multiple attendance rows is ambiguous and produces no links. Incomplete
    keys are compared as plain strings, and only they can produce multiple pairs per arrival.
    """

    label: str = schema.BY_KEY
    window_s: int = settings.EXACT_WINDOW_S

    @property
    def window_us(self) -> int:
        return self.window_s * SECOND_US


Tiers = Sequence[Tier | ExactTier]

KEY_TIER = ExactTier()
VEHICLE_TIER = Tier(schema.BY_VEHICLE, on=("vehicle",))
CALL_TIER = Tier(schema.BY_CALL, on=("call",), best_per=("call",))
TIME_TIER = Tier(schema.BY_TIME, best_per=("encntr_id",), service_only=True)

IDENTIFIER_TIERS = (KEY_TIER, VEHICLE_TIER, CALL_TIER)
STANDARD_TIERS = (*IDENTIFIER_TIERS, TIME_TIER)
