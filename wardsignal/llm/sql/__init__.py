"""Brute-force (all-pairs) DuckDB SQL reference implementations of selected corpus jobs."""

from pathlib import Path


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
