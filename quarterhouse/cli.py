"""Keep company financial statements current and queryable with Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from quarterhouse import settings
from quarterhouse.jobs import landed, scrape, statements, store
from quarterhouse.layout import STATEMENTS
from quarterhouse.operators.documents import parse_documents
from quarterhouse.plans.catalog import QUERY_MODULES, QUERIES, discover_queries
from quarterhouse.plans.reading import read_crawl, read_documents
from quarterhouse.session import get_session
from quarterhouse.sources.warehouse import Warehouse

_STATEMENTS_BY_TABLE = {statement.table: statement for statement in STATEMENTS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_queries:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quarterhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(dict(args.conf))
    try:
        args.command(spark, args)
    except statements.StrictLoadError as error:
        print(f"strict load failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_setting,
        "metavar": "KEY=VALUE",
    }

    def add_command(name: str, command: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_queries)

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from `list`"
    )
    run_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    run_parser.add_argument(
        "--option", help="an argument of the query, as text or JSON", **kv_kwargs
    )

    scrape_parser = add_command("scrape", _scrape)
    scrape_parser.add_argument("output_folder")
    scrape_parser.add_argument(
        "ticker_file", help="a headed CSV file with a ticker column"
    )
    scrape_parser.add_argument(
        "--metric", default=settings.SCRAPED_METRIC, help="its column name"
    )
    scrape_parser.add_argument("--url-template", default=settings.PAGE_URL_TEMPLATE)

    build_parser = add_command("build", _build)
    build_parser.add_argument(
        "--table", action="append", choices=_STATEMENTS_BY_TABLE, metavar="TABLE"
    )
    build_parser.add_argument(
        "--strict", action="store_true", help="build nothing if a value is unfit"
    )

    load_parser = add_command("load-landed", _load_landed)
    load_parser.add_argument(
        "observation_folder", help="where the scraper leaves its CSV files"
    )
    load_parser.add_argument(
        "document_folder", help="where the fetcher leaves <ticker>.json"
    )
    load_parser.add_argument(
        "--incremental", action="store_true", help="write only changed tickers' rows"
    )
    load_parser.add_argument(
        "--keep-newer", action="store_true", help="replace only older documents"
    )

    tables_parser = add_command("tables", _list_tables)
    tables_parser.add_argument(
        "--unused", action="store_true", help="list folders that can be expired"
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")

    for command_parser in (run_parser, scrape_parser, build_parser):
        command_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
    for command_parser in (
        run_parser,
        scrape_parser,
        build_parser,
        load_parser,
        tables_parser,
        sql_parser,
    ):
        command_parser.add_argument(
            "--warehouse",
            required=command_parser is not run_parser,
            help="the folder of the written tables",
        )
        command_parser.add_argument(
            "--database", default="quarterhouse", help="their catalog database"
        )
        command_parser.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _list_queries() -> None:
    """List the queries."""
    for module in QUERY_MODULES:
        print(f"\n{module.__doc__}")
        for name, query in discover_queries(module).items():
            print(f"  {name:33} {query.__doc__.splitlines()[0]}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query, such as nightly_refresh, and show the first rows of its result."""
    query = QUERIES[args.query]
    supported_options = list(inspect.signature(query).parameters)[2:]
    options = {name: _parse_json_or_text(value) for name, value in args.option}
    if args.warehouse:
        options["warehouse"] = _get_warehouse(spark, args)
    if unknown_options := sorted(options.keys() - supported_options):
        raise SystemExit(f"{args.query} takes no {', '.join(unknown_options)}")
    result = query(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape crawled pages for the tickers in a CSV file and write the results as CSV."""
    warehouse = _get_warehouse(spark, args)
    observations = scrape.scrape(
        warehouse,
        *read_crawl(spark, args.data),
        args.output_folder,
        args.ticker_file,
        args.metric,
        args.url_template,
    )
    print(f"{observations.count()} observations; lines without any:")
    warehouse.read(scrape.REJECTS).groupBy("reason").count().show()


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all or selected statement tables from the document store."""
    warehouse = _get_warehouse(spark, args)
    documents = read_documents(spark, args.data, warehouse)
    if args.strict:
        statements.validate_load(warehouse, documents, strict=True)
    selected = [
        _STATEMENTS_BY_TABLE[table]
        for table in dict.fromkeys(args.table or _STATEMENTS_BY_TABLE)
    ]
    parsed = parse_documents(documents)
    tables = statements.build_tables(
        warehouse, parsed, selected, revision=store.get_store_revision(warehouse)
    )
    for statement, table in tables.items():
        print(f"{statement.table}: {table.count()} rows, {len(table.columns)} columns")


def _load_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new files from the two landing folders into the statement tables and the work list."""
    warehouse = _get_warehouse(spark, args)
    landed.load_landed_files(
        warehouse,
        args.observation_folder,
        args.document_folder,
        args.incremental,
        args.keep_newer,
    )
    print(f"{warehouse.read(landed.STILL_DUE).count()} tickers still need a load")


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tables in a warehouse."""
    warehouse = _get_warehouse(spark, args)
    for line in warehouse.unused_folders() if args.unused else warehouse.tables():
        print(line)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query warehouse tables by name with Spark SQL."""
    _get_warehouse(spark, args).publish()
    session = spark.newSession()
    session.catalog.setCurrentDatabase(args.database)
    session.sql(args.statement).show(truncate=40)
