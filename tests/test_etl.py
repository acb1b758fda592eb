"""Results ETL tables against their reference SQL."""

from __future__ import annotations

import pytest

from goalline.plans import etl, etl_sql
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    (etl.scanned_results, etl_sql.SCANNED_RESULTS_SQL),
    (etl.parsed_results, etl_sql.PARSED_RESULTS_SQL),
    (etl.seasons_of_results, etl_sql.DERIVED_SEASONS_SQL),
    (etl.standardized_results, etl_sql.STANDARDIZED_RESULTS_SQL),
    (etl.labelled_results, etl_sql.LABELLED_RESULTS_SQL),
    (etl.first_landed_fixtures, etl_sql.FIRST_LANDED_SQL),
    (etl.validated_results, etl_sql.VALIDATED_RESULTS_SQL),
    (etl.validation_counts, etl_sql.VALIDATION_COUNTS_SQL),
    (etl.clean_match_table, etl_sql.CLEAN_MATCHES_SQL),
    (etl.selected_matches, etl_sql.SELECTED_MATCHES_SQL),
    (etl.last_meetings, etl_sql.LAST_MEETINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), duck(d), sql)
