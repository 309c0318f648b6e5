"""The nightly run: observe, compare, replace the stale documents, rebuild."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from quarterhouse import settings
from quarterhouse.concurrency import run_concurrently
from quarterhouse.jobs import store
from quarterhouse.jobs.scrape import LATEST_OBSERVATIONS, scrape_watch_list
from quarterhouse.jobs.statements import (
    LOAD_VIOLATIONS,
    StrictLoadError,
    StatementTables,
    write_tables,
)
from quarterhouse.layout import QUARTERLY_INCOME
from quarterhouse.operators import versions
from quarterhouse.operators.allowance import build_request_plan
from quarterhouse.operators.audits import load_violations, find_violations_by_stage
from quarterhouse.operators.freshness import (
    get_latest_document_periods,
    get_latest_table_periods,
    work_list,
)
from quarterhouse.operators.pages import RepairRule
from quarterhouse.operators.statements import EMPTY_STATEMENT_SCHEMA
from quarterhouse.sources.filesystem import Location
from quarterhouse.sources.scratch import checkpoint
from quarterhouse.sources.warehouse import Warehouse

OBSERVATION_FOLDER = "observations"
WORK_LIST = "work_list"
REQUEST_PLAN = "api_request_plan"
NIGHT_VIOLATIONS = "night_violations"

_RUN_PREFIX = "run_"
_log = logging.getLogger(__name__)


def get_latest_loaded_periods(warehouse: Warehouse) -> DataFrame:
    """Each ticker's newest period in the quarterly income statement.

    If that table was never built, the store answers in its place, so that documents already
    held are not paid for again. With neither, nothing is held.
    """
    if not warehouse.exists(QUARTERLY_INCOME.table) and warehouse.exists(store.STORE):
        held = get_latest_document_periods(store.read_store(warehouse))
    else:
        held = get_latest_table_periods(
            warehouse.read(QUARTERLY_INCOME.table, empty_as=EMPTY_STATEMENT_SCHEMA)
        )
    return held.select("ticker", "held")


def write_work_list(
    warehouse: Warehouse, observations: DataFrame, run: int | None = None
) -> DataFrame:
    """Replace ``work_list`` by the observed tickers that the warehouse is behind on.

    A ``run`` that is started again keeps what it had listed, also if that is loaded by now.
    """
    listed = work_list(observations, get_latest_loaded_periods(warehouse))
    if run is not None and warehouse.has_batch(WORK_LIST, run):
        earlier = warehouse.read(WORK_LIST)
        listed = earlier.unionByName(listed.join(earlier, "ticker", "left_anti"))
    return warehouse.replace(WORK_LIST, listed, batch_id=run)


def run_nightly_pipeline(
    warehouse: Warehouse,
    lines: DataFrame,
    pages: DataFrame,
    rules: Sequence[RepairRule],
    responses: DataFrame,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
    incremental: bool = False,
    strict: bool = False,
    api_url_template: str = settings.API_URL_TEMPLATE,
    document_folder: str = settings.DOCUMENT_FOLDER,
) -> StatementTables:
    """Run all stages in order, and return the twelve statement tables.

    Each stage commits its output before the next reads it, and repeating a stage does no harm.
    So a stopped run is finished by starting it again, and an empty warehouse needs no set-up.
    What went wrong stands in ``scrape_rejects``, ``failed_fetches`` and ``invalid_documents``.

    With ``incremental``, tables that exist get only the documents that they lack. With ``strict``,
    a page label that names no month or a value that strict column types would refuse fails the
    run, before the store or any statement table changes; ``night_violations`` lists them all.
    ``api_url_template`` and ``document_folder`` shape ``api_request_plan``, which has a
    placeholder where the API key goes.
    """
    finished_runs = Location(warehouse.spark, warehouse.folder("finished_nights"))
    run = max(finished_runs.numbered_children(_RUN_PREFIX), default=0) + 1

    _log.info("scraping pages")
    folder = warehouse.folder(OBSERVATION_FOLDER)
    scrape_watch_list(warehouse, lines, pages, rules, folder, metric, url_template)
    observations = warehouse.read(LATEST_OBSERVATIONS)

    _log.info("making the work list")
    listed = write_work_list(warehouse, observations, run)
    held = store.read_store(warehouse)
    plan = build_request_plan(listed, held, api_url_template, document_folder)
    write_plan = partial(warehouse.replace, REQUEST_PLAN, plan)
    land = partial(store.fetch_listed, warehouse, listed, responses)

    _log.info("landing documents")
    if strict:
        write_plan()
        before, after = _find_document_violations(warehouse, listed, responses)
        found = find_violations_by_stage(
            observations, before, after, url_template, document_folder
        )
        if not warehouse.replace(NIGHT_VIOLATIONS, found).isEmpty():
            table = warehouse.catalog_name(NIGHT_VIOLATIONS)
            raise StrictLoadError(f"unfit labels, flags or values, see {table}")
        land()
    else:
        run_concurrently(warehouse.spark, write_plan, land)

    _log.info("writing statement tables")
    tables = write_tables(warehouse, incremental)
    (finished_runs / f"{_RUN_PREFIX}{run}").create_text("")
    return tables


def _find_document_violations(
    warehouse: Warehouse, listed: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The violations of the store as it is, and as the fetch would leave it.

    Each document is parsed once. The latter ones are also written, as ``load_violations``.
    """
    held = store.read_store(warehouse)
    before, chosen = run_concurrently(
        warehouse.spark,
        partial(checkpoint, load_violations(held)),
        partial(checkpoint, versions.get_latest_versions(responses, listed, held)),
    )
    fetched = load_violations(versions.with_bodies(chosen, responses))
    after = before.join(chosen, "ticker", "left_anti").unionByName(fetched)
    return before, warehouse.replace(LOAD_VIOLATIONS, after)
