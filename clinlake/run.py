"""Context and metadata for a single job run."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    """Generate a unique run id that sorts chronologically."""
    return f"{utc_now():%Y%m%dt%H%M%S}_{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Run:
    """Run context that jobs use instead of the system clock to keep results reproducible.

    ``date`` is the logical run date, ``salt`` is the secret used for all hashing and ``id`` is the key
    under which rejected rows and stage outcomes are stored.
    """

    date: dt.date
    salt: str = field(repr=False)
    id: str = field(default_factory=new_run_id)
    started_at: dt.datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if not self.salt:
            raise ValueError("a run needs a non-empty salt")
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.id):
            raise ValueError(f"run id {self.id!r} cannot be used as a folder name")

    def timestamp(self) -> Column:
        """Return the UTC run start time as a literal column, independent of the session time zone."""
        return lit(self.started_at.isoformat(" ")).cast("timestamp_ntz")
