"""Column layouts and settings shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# Separator placed between the tracked values when the row hash is built; the
# stored histories were fingerprinted with exactly this text.
HASH_SEPARATOR = "|DM_NULL_SEPERATOR|"
# Text that stands for NULL inside the row hash.
HASH_NULL_TEXT = "NULL"
# Stand-in for a NULL e-mail in the optional sentinel mode of the customer upsert.
NULL_SENTINEL = "-777"


@dataclass(frozen=True)
class HistorySpec:
    """Describes one versioned table.

    key: business key column.
    tracked: the columns whose values make up a version, in hash order (the key
        is part of it).
    numeric: tracked columns delivered as text and stored as DOUBLE.
    gap: minutes between a version's end and its successor's start; 1 closes a
        version one minute before the next run, 0 gives half-open intervals.
    retention_days: closed versions are purged this many days after closing.
    """

    key: str = "entity_id"
    tracked: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    hash_key: str = "hash_key"
    run_id: str = "run_id"
    gap_minutes: int = 1
    retention_days: int = 365
    flags: tuple[str, ...] = field(default=())

    @property
    def history_columns(self) -> list[str]:
        return [*self.tracked, self.valid_from, self.valid_to, self.hash_key]

    @property
    def version_key(self) -> list[str]:
        return [self.key, self.valid_from]

    def with_gap(self, minutes: int) -> "HistorySpec":
        return HistorySpec(
            key=self.key, tracked=self.tracked, numeric=self.numeric,
            valid_from=self.valid_from, valid_to=self.valid_to,
            hash_key=self.hash_key, run_id=self.run_id, gap_minutes=minutes,
            retention_days=self.retention_days, flags=self.flags,
        )


# The contact records: twelve tracked columns in the fixed hash order.
CONTACT_TRACKED = (
    "entity_id", "email", "status", "route_category", "phone_type",
    "ping_result", "ping_ts", "is_marketable", "is_existing_customer",
    "is_blacklisted", "address_class", "is_public",
)
CONTACT_FLAGS = ("is_marketable", "is_existing_customer", "is_blacklisted", "is_public")

CONTACT_SPEC = HistorySpec(
    key="entity_id",
    tracked=CONTACT_TRACKED,
    numeric=("ping_result",),
    flags=CONTACT_FLAGS,
)
