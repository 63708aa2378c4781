"""The landed tables as DuckDB views."""

from __future__ import annotations

import os

LANDED_TABLES = ("feed_sources", "api_responses", "post_versions", "comment_versions", "audit_log",
                 "orders", "lineitem")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
