"""Table specifications: which columns play which role in a load."""

from __future__ import annotations

from dataclasses import dataclass

EFFECTIVE_START = "effective_start_datetime"
EFFECTIVE_END = "effective_end_datetime"
IS_CURRENT = "is_current"
LAST_UPDATED = "last_updated_datetime"
LOAD_DATETIME = "load_datetime"
UNKNOWN_KEY = -1
UNKNOWN_TEXT = "unknown"


@dataclass(frozen=True)
class DimensionSpec:
    """A slowly changing dimension.

    ``type1`` columns are overwritten in place on every version of a member;
    a change in a ``type2`` column ends the current version and starts a new
    one.  With no ``type2`` columns the load keeps no history.
    """

    surrogate_key: str
    natural_key: tuple[str, ...]
    type1: tuple[str, ...]
    type2: tuple[str, ...] = ()
    key_bucket_digits: int = 3

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.type1 + self.type2

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, *self.natural_key, *self.type1, *self.type2,
                EFFECTIVE_START, EFFECTIVE_END, IS_CURRENT, LAST_UPDATED,
                LOAD_DATETIME]


@dataclass(frozen=True)
class FactSpec:
    """A fact merged on its natural key: new keys insert, changes overwrite."""

    surrogate_key: str
    natural_key: tuple[str, ...]
    tracked: tuple[str, ...]
    key_bucket_digits: int = 3

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, *self.natural_key, *self.tracked,
                LOAD_DATETIME, LAST_UPDATED]
