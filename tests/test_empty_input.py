import pytest

from doiweave.queries.registry import QUERIES
from tests.support.data import add_rows, rows


@pytest.fixture(scope="module")
def results(start_queries, tmp_path_factory):
    return start_queries(
        test_empty_tables_give_an_empty_result,
        add_rows(tmp_path_factory.mktemp("empty")),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_an_empty_result(results, name):
    assert rows(results[name].result()) == (
        [(0, 0)] if name == "map_key_counts" else []
    )
