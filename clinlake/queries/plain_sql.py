"""Reference implementations of the queries in DuckDB SQL, used for testing with the demo settings."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_sql(name: str, folder: Path = SQL_DIR) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{part}}`` placeholder from ``sql/shared/<part>.sql``."""
    statement = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({load_sql(match[1], SQL_DIR / 'shared')})",
        statement,
    )
