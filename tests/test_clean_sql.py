import os

import pytest

from scour import clean_table
from scour.jobs import permits as jobs
from scour.jobs.sql import SHIPPED_CLEANING_EXACT
from tests.conftest import DATA_DIR
from tests.oracle_util import duck, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shipped_cleaning_with_exact_medians_matches_sql(spark, scale):
    data_dir = os.path.join(DATA_DIR, scale)
    result = clean_table(jobs.permits(spark, data_dir), jobs.rule_set(spark, data_dir), exact_median=True)
    try:
        ok, missing, extra = same_rows(result.table, duck(data_dir), SHIPPED_CLEANING_EXACT)
        assert ok, (missing, extra)
    finally:
        result.release()
