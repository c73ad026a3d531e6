"""Reference SQL for the jobs, written independently of the Spark plans.

Each ``sql/<job>.sql`` file states in DuckDB SQL what the job of that name
returns, over the tables registered as views under their own names.  Shared
decoding steps live in ``sql/_<part>.sql`` and are pulled in by a
``-- include: <part>`` marker.  Tests run both sides and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"-- include: (\w+)")


def _part(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(job: str) -> str:
    """The complete reference SQL of a job."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    return _INCLUDE.sub(lambda m: _part(m.group(1)), text)


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
