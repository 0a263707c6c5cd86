"""Every query with reference SQL matches DuckDB on the shared tables and the odd rows."""

import pytest

from feedlens import jobs
from feedlens.oracles import ORACLE_FILES, oracle_sql
from tests.oracle_compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, which):
    base_dir = request.getfixturevalue(which)
    result = getattr(jobs, f"{name}_job")(spark, base_dir)
    assert_same_rows(result, oracle_sql(name), base_dir)
