"""Run a report, an audit or a model over a warehouse, or over a folder of raw Parquet extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from nightaudit.audit import queries as audit
from nightaudit.cli.common import create_parser, show_preview, create_sized_session
from nightaudit.incremental import queries as incremental
from nightaudit.landing import queries as landing
from nightaudit.models import queries as models
from nightaudit.quality import queries as quality
from nightaudit.refresh import queries as refresh
from nightaudit.reports import queries as reports
from nightaudit.sources.csv_files import write_csv
from nightaudit.streaming import queries as streaming


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    query_groups = {
        "reports": discover_queries(reports, quality, audit, models),
        "for extract folders only": discover_queries(
            landing, refresh, incremental, streaming
        ),
    }
    registry, help_lines = {}, []
    for title, queries in query_groups.items():
        registry |= queries
        help_lines += [
            f"\n{title}:",
            *(
                f"  {name:28}{query.__doc__.splitlines()[0]}"
                for name, query in queries.items()
            ),
        ]
    parser = create_parser(__doc__, "\n".join(help_lines))
    parser.add_argument("report", choices=registry, metavar="REPORT")
    parser.add_argument(
        "--data", required=True, help="a warehouse or an extract folder"
    )
    parser.add_argument(
        "--out",
        help="a new folder for the whole result; without it, the first rows are printed",
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    df = registry[args.report](create_sized_session(args.data), args.data)
    if not args.out:
        show_preview(df)
    elif args.format == "csv":
        write_csv(df, args.out)
    else:
        df.write.parquet(args.out)


if __name__ == "__main__":
    main()
