"""Run a corpus operator on a folder of Parquet tables: documents, plus labels or pages if required."""

from __future__ import annotations

from collections.abc import Sequence

from nightaudit.cli.common import create_parser, show_preview, create_sized_session
from nightaudit.cli.report import discover_queries
from nightaudit.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {
        name: job
        for name, job in discover_queries(queries).items()
        if job is not queries.read_table
    }
    parser = create_parser(
        __doc__, "\n".join(f"  {name:20}{job.__doc__}" for name, job in jobs.items())
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder of tables, on any Hadoop file system"
    )
    parser.add_argument(
        "--out",
        help="a new folder for the whole result; without it, the first rows are printed",
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](create_sized_session(args.data), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        show_preview(result)


if __name__ == "__main__":
    main()
