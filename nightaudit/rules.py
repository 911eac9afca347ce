"""Configurable business rules for row validation."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

Bounds = tuple[int, int]


@dataclass(frozen=True)
class Rules:
    """Allowed labels, the reporting window and numeric limits. All ranges are inclusive.

    Labels are trimmed and case-normalized in the same way as the data they are compared with.
    """

    # The hotel group's default allowed values, reporting window and limits.
    cities: tuple[str, ...] = ("Hyderabad", "Bengaluru", "Delhi", "Mumbai", "Chennai")
    room_types: tuple[str, ...] = ("Standard", "Deluxe", "Suite", "Family")
    payment_statuses: tuple[str, ...] = ("Paid", "Failed", "Refunded")
    window: tuple[date, date] = (date(2025, 7, 1), date(2025, 12, 31))
    total_rooms: Bounds = (10, 500)
    base_rate: Bounds = (1_000, 50_000)
    nights: Bounds = (1, 30)
    nightly_price: Bounds = (500, 100_000)
    available_rooms: Bounds = (1, 1_000)

    def __post_init__(self) -> None:
        for name in ("cities", "room_types", "payment_statuses"):
            raw_labels = getattr(self, name)
            labels = [label.strip(" ") for label in raw_labels]
            if isinstance(raw_labels, str) or not labels or not all(labels):
                raise ValueError(
                    f"{name} must be a list of non-blank labels, got {raw_labels!r}"
                )
            object.__setattr__(
                self,
                name,
                tuple(label[:1].upper() + label[1:].lower() for label in labels),
            )
        for name in (
            "window",
            "total_rooms",
            "base_rate",
            "nights",
            "nightly_price",
            "available_rooms",
        ):
            low, high = getattr(self, name)
            if low > high:
                raise ValueError(f"{name} ends before it starts: {low} to {high}")
            object.__setattr__(self, name, (low, high))

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object. Missing keys use their defaults; unknown keys raise an error."""
        settings = json.loads(text)
        if "window" in settings:
            settings["window"] = tuple(map(date.fromisoformat, settings["window"]))
        return cls(**settings)
