"""Text-file parsing and score-file jobs against reference SQL."""

from __future__ import annotations

import pytest

from leadsift.plans import docking, external, library
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (library.library_read, library.LIBRARY_ROWS_SQL),
        (library.library_id_collisions, library.LIBRARY_ID_COLLISIONS_SQL),
        (library.predicted_active_summary, library.PREDICTED_ACTIVE_SQL),
        (docking.docking_scores, docking.DOCKING_SCORES_SQL),
        (docking.docking_modes, docking.DOCKING_MODES_SQL),
        (docking.docking_mode_summary, docking.DOCKING_MODE_SUMMARY_SQL),
        (external.external_potency_from_units, external.POTENCY_FROM_UNITS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_jobs_match_sql(spark, job, sql, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_as_sql(job(spark, d), d, sql)
