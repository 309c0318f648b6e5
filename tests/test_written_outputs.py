"""Tests for the outputs that queries write to the warehouse as a side effect."""

import pytest
from pyspark.sql import functions as F

from quarterhouse.jobs.clean_up import EXCLUDED_OBJECTS
from quarterhouse.jobs.nightly import OBSERVATION_FOLDER
from quarterhouse.plans.catalog import QUERIES
from quarterhouse.sources.csv_files import ObservationFolder
from quarterhouse.sources.inputs import (
    DOCUMENT_FILES,
    OBSERVATION_FILES,
    OBSERVATIONS,
    STORED_DOCUMENTS,
)
from tests.helpers import to_multiset, read_rows, collect_rows


@pytest.mark.parametrize(
    "name", ["scrape_rejects", "statement_facts", "quarterly_panel"]
)
def test_result_is_readable_by_catalog_name(spark, awkward_dir, warehouse, name):
    result_df = QUERIES[name](spark, awkward_dir, warehouse)
    assert to_multiset(
        spark.newSession().table(warehouse.catalog_name(name))
    ) == to_multiset(result_df)


def test_resumed_scrape_writes_saved_and_scraped_rows(spark, awkward_dir, warehouse):
    result_df = QUERIES["resume_stopped_scrape"](spark, awkward_dir, warehouse)
    written_df = ObservationFolder(spark, warehouse.folder(OBSERVATION_FOLDER)).read()
    assert set(collect_rows(result_df, "origin")) == {("saved",), ("scraped",)}
    assert to_multiset(written_df) == to_multiset(result_df.drop("origin"))


def test_cleanup_copies_retained_objects_unchanged_and_records_exclusions(
    spark, awkward_dir, warehouse
):
    QUERIES["clean_up_store"](spark, awkward_dir, warehouse)
    excluded_keys = set(
        collect_rows(warehouse.read(EXCLUDED_OBJECTS), "source_table", "object_key")
    )
    for table in (STORED_DOCUMENTS, OBSERVATION_FILES, DOCUMENT_FILES):
        source_rows = read_rows(awkward_dir, table)
        expected_rows = [
            row for row in source_rows if (table.name, row[0]) not in excluded_keys
        ]
        assert 0 < len(expected_rows) < len(source_rows)
        assert to_multiset(warehouse.read(f"kept_{table.name}")) == to_multiset(
            expected_rows
        )


def test_union_of_stored_hll_sketches_matches_distinct_ticker_count(
    spark, awkward_dir, warehouse
):
    QUERIES["approx_ticker_coverage"](spark, awkward_dir, warehouse)
    sketches_df = warehouse.read("nightly_ticker_sketches")
    tickers = {row[0] for row in read_rows(awkward_dir, OBSERVATIONS)} - {None}
    assert sketches_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[
        0
    ] == len(tickers)
