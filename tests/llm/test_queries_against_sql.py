"""Compare queries with their reference SQL implementations on the sample corpus."""

import duckdb
import pytest

from quarterhouse.llm import expected_sql, queries
from tests.helpers import to_multiset


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.common_line_removal, expected_sql.COMMON_LINE_REMOVAL),
        (queries.exact_duplicates, expected_sql.EXACT_DUPLICATES),
        (queries.near_duplicate_components, expected_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["lines", "exact", "near"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
    )
    expected = connection.sql(sql)
    result_df = query(spark, str(data_root / "sf0.01"))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
