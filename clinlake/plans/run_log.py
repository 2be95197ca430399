"""Persist the status of each stage of a run."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from clinlake.run import Run, utc_now
from clinlake.sinks import files
from clinlake.sinks.lake import AUDIT, Lake

log = logging.getLogger(__name__)

PENDING = "PENDING"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_SETTINGS = "settings"


@dataclass(frozen=True)
class RunLog:
    """A status log with one JSON file per stage under the run ID, so concurrent stages have no write conflicts."""

    lake: Lake
    run_id: str

    def run_date(self) -> dt.date | None:
        """Return the run date recorded at the most recent start, or None if the run never started."""
        saved_settings = files.read_json(self.lake.spark, self._path(_SETTINGS))
        return saved_settings and dt.date.fromisoformat(saved_settings["run date"])

    def begin(self, run: Run, rules: str) -> None:
        """Save the settings fingerprint and start time. ``rules`` covers all settings outside ``run`` that affect output."""
        settings = _fingerprint_settings(run, rules) | {"started": str(run.started_at)}
        files.write_json(self.lake.spark, self._path(_SETTINGS), settings)

    def resumed(self, run: Run, rules: str) -> Run:
        """Return the run with its original start time. Raise if its settings changed, to keep the tables consistent."""
        saved_settings = files.read_json(self.lake.spark, self._path(_SETTINGS))
        if changed_settings := [
            name
            for name, value in _fingerprint_settings(run, rules).items()
            if saved_settings[name] != value
        ]:
            raise ValueError(
                f"run {run.id} cannot be resumed, because these differ now: {', '.join(changed_settings)}"
            )
        return replace(
            run, started_at=dt.datetime.fromisoformat(saved_settings["started"])
        )

    def entry(self, stage: str) -> dict[str, Any]:
        """Return the stage's latest ``status``, its ``time`` and, if it failed, its ``error``."""
        return files.read_json(self.lake.spark, self._path(stage)) or {
            "status": PENDING,
            "time": None,
            "error": None,
        }

    def record(self, stage: str, status: str, error: str | None = None) -> None:
        log.info("run %s, stage %s: %s", self.run_id, stage, status)
        files.write_json(
            self.lake.spark,
            self._path(stage),
            {"status": status, "time": str(utc_now()), "error": error},
        )

    @contextmanager
    def stage(self, stage: str) -> Iterator[None]:
        """Record whether the enclosed block succeeds or fails. A stage that is killed stays ``RUNNING``."""
        self.record(stage, RUNNING)
        try:
            yield
        except Exception as error:
            self.record(stage, FAILED, format_error(error))
            raise
        self.record(stage, SUCCESS)

    def _path(self, stage: str) -> str:
        return self.lake.path(AUDIT, f"runs/{self.run_id}/{stage}.json")


def _fingerprint_settings(run: Run, rules: str) -> dict[str, str]:
    # Use a slow hash so the salt is hard to brute-force from the stored fingerprint.
    salt_hash = hashlib.pbkdf2_hmac(
        "sha256", run.salt.encode(), run.id.encode(), 100_000
    ).hex()
    return {
        "run date": str(run.date),
        "salt": salt_hash,
        "rules": hashlib.sha256(rules.encode()).hexdigest(),
    }


def format_error(error: Exception) -> str:
    """Return the error's type and first line. Later lines may include a query plan that would leak the salt."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
