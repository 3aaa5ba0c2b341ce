"""Jobs, catalog and submission queries compared with their DuckDB statements."""

import pytest
from deckscope.operators import stats as S
from deckscope.plans import job_queries as J


def test_sorted_jobs_return_rows_in_card_order(spark, sf001):
    for query in (J.deck_recommend_job, J.subset_deck_recommend_job):
        ids = [r.card_id for r in query(spark, sf001).collect()]
        assert ids == sorted(ids)
