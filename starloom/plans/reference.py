"""Reference SQL for the registered jobs, used to test them on a second engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, source
tables as views under their own names) what the job of the same name
returns.  A file may embed another job's statement as ``{{other_job}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_EMBED = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The statement for ``name`` with embedded statements expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _EMBED.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
