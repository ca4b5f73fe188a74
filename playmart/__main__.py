"""Command line: load landing files into a warehouse, or print a report from one.

    python -m playmart etl --landing URI --warehouse URI
    python -m playmart refresh --landing URI --warehouse URI
    python -m playmart report plays_per_hour --warehouse URI

``--landing`` holds ``log_data/`` and ``song_data/`` (nested folders allowed). Bad log
lines go to ``<warehouse>/staging/quarantine`` and their files are not staged.
``refresh`` empties all tables first. ``--paths`` names a JSON file that lists one JSON
path per column of staging.events, for logs that name or nest their fields otherwise.
"""

from __future__ import annotations

import argparse
import json
from pathlib import Path

from playmart.plans import reports, staging
from playmart.session import build_session
from playmart.warehouse import Warehouse

REPORTS = {
    "plays_per_hour": lambda wh: reports.plays_per_hour(wh.table("model", "songplays"), wh.table("model", "time")),
    "top_songs": lambda wh: reports.top_songs(wh.table("model", "songplays"), wh.table("model", "songs"),
                                              wh.table("model", "artists")),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playmart")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, purpose in (("etl", "stage landing files and load the model"), ("refresh", "empty all tables, then do the same")):
        load = sub.add_parser(name, help=purpose)
        load.add_argument("--landing", required=True)
        load.add_argument("--warehouse", required=True)
        load.add_argument("--paths")
    rep = sub.add_parser("report", help="print a report from a loaded warehouse")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    wh = Warehouse(spark, args.warehouse)
    if args.command in ("etl", "refresh"):
        root = args.landing.rstrip("/")
        paths = json.loads(Path(args.paths).read_text()) if args.paths else None
        if args.command == "refresh":
            wh.reset_tables()
        staging.load_landing(wh, f"{root}/log_data", f"{root}/song_data", paths=paths)
        for ns, t in wh.all_tables():
            print(f"{ns}.{t}: {wh.table(ns, t).count()} rows")
    else:
        REPORTS[args.name](wh).show(50, truncate=False)


if __name__ == "__main__":
    main()
