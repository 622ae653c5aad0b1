"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each ``sql/<job>.sql`` file states what a job returns, independently of the
Spark plan, and the test suite compares the two. Files may include a shared
fragment with ``@NAME@``, which stands for ``sql/<name lower-cased>.sql``
from the same folder (``@BATCH@`` is ``silver_positions_batch.sql``).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_FRAGMENTS = {
    "BATCH": "silver_positions_batch",
    "LANDED": "landed_positions",
    "REGISTRY": "current_registry",
    "RULES": "integrity_rules",
    "CLEANED": "cleaned_positions",
    "TOPIC_JSON": "ingest_topic_json",
    "TYPED": "typed_positions",
    "TOPIC_SILVER": "refresh_silver_topic_positions",
    "REFRESHED": "refresh_silver_positions",
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load(name: str) -> str:
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())

    def include(match: re.Match) -> str:
        return load(_FRAGMENTS[match.group(1)])

    return re.sub(r"@([A-Z_]+)@", include, text).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _FRAGMENTS.values())
