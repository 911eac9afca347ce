"""Export warehouse tables to other tools.

dashboard   write the monthly dashboard as one CSV file
database    copy tables, by default all of silver and gold, to the database in spark.nightaudit.database.url
sql         run a Spark SQL query, in which a table such as gold.dashboard_monthly is called gold_dashboard_monthly
superseded  list the folders of old table versions, which can be deleted once no running job reads them
"""

from __future__ import annotations

from collections.abc import Sequence

from nightaudit.cli.common import (
    show_preview,
    create_sized_session,
    create_warehouse_parser,
)
from nightaudit.refresh import export_dashboard, export_query, publish_layers
from nightaudit.sources.database import Database
from nightaudit.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = create_warehouse_parser(__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("dashboard").add_argument("file")
    subparsers.add_parser("database").add_argument(
        "tables", nargs="*", metavar="LAYER.TABLE"
    )
    sql_parser = subparsers.add_parser("sql")
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--out",
        help="folder for the whole result as CSV; without it, the first rows are printed",
    )
    subparsers.add_parser("superseded")
    args = parser.parse_args(argv)

    warehouse = Warehouse(create_sized_session(args.warehouse), args.warehouse)
    if args.command == "dashboard":
        export_dashboard(warehouse, args.file)
    elif args.command == "database":
        tables = warehouse.all_tables()
        database = Database.from_session(warehouse.spark)
        if not set(args.tables) <= set(tables):
            parser.error(f"the warehouse has only these tables: {', '.join(tables)}")
        row_counts = {
            name: database.replace(name, tables[name]) for name in args.tables
        }
        for name, count in (row_counts or publish_layers(warehouse, database)).items():
            print(f"{name}: {count} rows")
    elif args.command == "sql" and args.out:
        export_query(warehouse, args.query, args.out)
    elif args.command == "sql":
        show_preview(warehouse.sql(args.query))
    else:
        for folder in warehouse.superseded():
            print(folder)


if __name__ == "__main__":
    main()
