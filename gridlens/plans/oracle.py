"""Reference SQL of the reports, one .sql file per query beside this
module, each an independent statement of what the query returns over the
tables registered as views under their names. A statement built on another
report names it as {{report}}, replaced by that report's statement."""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def all_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(_DIR):
        for name in sorted(os.listdir(_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(_DIR, name), encoding="utf-8") as f:
                    out[name[:-4]] = f.read()
    for name, sql in out.items():
        for other, text in out.items():
            token = "{{" + other + "}}"
            if token in sql:
                sql = sql.replace(token, text.strip().rstrip(";"))
        out[name] = sql
    return out
