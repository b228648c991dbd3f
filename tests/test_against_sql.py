"""Results expressible in SQL must match their reference query on typical and edge-case data."""

import pytest

from changewarden.entry_points import discover_entry_points, parameters
from tests.comparing import STATEMENTS
from tests.side_by_side import side_by_side

ENTRY_POINTS = discover_entry_points()
ENTRY_POINTS_WITH_SQL = sorted(ENTRY_POINTS.keys() & STATEMENTS.keys())
ENTRY_POINTS_WITHOUT_SQL = sorted(
    name
    for name, function in ENTRY_POINTS.items()
    if name not in STATEMENTS and "data_dir" in parameters(function)
)


@pytest.fixture(scope="module")
def data_dirs(medium_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"ordinary": medium_dir, "hostile": awkward_dir, "empty": empty_dir}


@pytest.mark.parametrize("name", ENTRY_POINTS_WITHOUT_SQL)
@side_by_side
def test_entry_points_without_sql_handle_edge_case_and_empty_data(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_input_df = (
        ENTRY_POINTS[name](spark, data_dir) for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(edge_case_df.collect()) > len(empty_input_df.collect())
