"""Tests that jobs with exactly defined results match their reference SQL."""

import pytest

from rarefit.plans import (
    tuning,
)
from rarefit.sources.tables import SCHEMAS
from rarefit.streaming import scores
from tests.support import write_table

QUERIES_REQUIRING_ROWS = (tuning.grid_search_knn, tuning.refit_best_and_score)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("job", QUERIES_REQUIRING_ROWS)
def test_grid_search_raises_on_empty_input(spark, empty_dir, job):
    with pytest.raises(ValueError, match="folds"):
        job(spark, empty_dir)
