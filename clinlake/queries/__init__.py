"""Built-in jobs and reports over a directory of Parquet tables.

Each is a function that takes ``(spark, data_dir, settings)`` and returns a DataFrame. ``data_dir`` contains one
``<table>.parquet`` per table. The ``sql`` directory has plain SQL equivalents of most queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clinlake.queries import (
    batch,
    claims,
    ingestion,
    interop,
    models,
    orders,
    privacy,
    quality,
    skew,
    streams,
    workforce,
)
from clinlake.queries.dataset import DEMO, Dataset, Settings

__all__ = ["DEMO", "Dataset", "Settings", "ready_made"]


def ready_made() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports in this package, keyed by name."""
    return {
        name: function
        for module in (
            batch,
            ingestion,
            quality,
            privacy,
            orders,
            interop,
            workforce,
            claims,
            skew,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }
