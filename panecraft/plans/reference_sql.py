"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over views named after the tables
(``shop_sales``, ``game_battles``, ``shop_feed``...). The tests run it beside
the Spark job and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(job: str) -> str:
    with open(os.path.join(SQL_DIR, f"{job}.sql"), encoding="utf-8") as fh:
        return fh.read()
