"""Test that every exact query matches its reference SQL."""

import pytest

from tests.comparison import assert_matches_sql
from trailset.queries.catalogue import all_queries, get_reference_sql

REFERENCE_SQL = {
    name: sql
    for name, query in all_queries().items()
    if (sql := get_reference_sql(query))
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("shop", ["awkward", "sample", "empty"])
def test_query_matches_reference_sql(result_of, shops, shop, query):
    assert_matches_sql(result_of(query, shop), REFERENCE_SQL[query], shops[shop])
