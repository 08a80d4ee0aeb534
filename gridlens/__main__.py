"""Command line: python -m gridlens list | run NAME ROOT [OUT]

`run` executes one job over the tables under ROOT and prints its rows, or
writes them as Parquet to OUT.
"""

from __future__ import annotations

import sys

from gridlens.catalog import jobs
from gridlens.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        print("\n".join(jobs()))
        return 0
    name, root = argv[1], argv[2]
    spark = build_session()
    df = jobs()[name](spark, root)
    if len(argv) > 3:
        df.write.parquet(argv[3])
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
