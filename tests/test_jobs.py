"""Run every job on full datasets and check it against its reference SQL or its guarantees."""

import pytest

from taglens.plans.estimates import approx_similar_tags
from taglens.plans.forests import score_with_stored_forests
from taglens.plans.learners import linear_target_baseline, tags_from_score_vectors
from tests import guarantees
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import JOBS, get_initial_plan, read_job_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Schema-preserving corruptions that the guarantee checks must reject.
RESULT_CORRUPTIONS = {
    "forest_leaf_rules": lambda result: result[:0],
    "forest_votes": lambda result: result.assign(votes=0, prediction=0.0),
    "predictions_with_labels": lambda result: result.assign(
        prediction=1.0, probability=0.0
    ),
}

JOBS_WITH_SQL = [name for name in JOBS if read_job_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not read_job_sql(name)]


@pytest.fixture
def run_job(spark, watch_writes):
    """Run a job and check the query plans of its result and writes for unscalable operators."""
    write_plans = watch_writes(lambda df: [get_initial_plan(df)])

    def run(name, data_dir):
        result = JOBS[name](spark, data_dir)
        table = result.toArrow()
        plan_text = "".join([*write_plans, get_initial_plan(result)])
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan_text
        ]
        return table

    return run


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(run_job, data_dir, name):
    assert_same_rows(run_job(name, data_dir), run_sql(data_dir, read_job_sql(name)))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_satisfies_guarantees(run_job, data_dir, odd_dir, name):
    result = run_job(name, data_dir).to_pandas()
    check = getattr(guarantees, name)
    check(result, data_dir)
    # On the small edge-case dataset, a valid forest may never vote 1.
    if name in RESULT_CORRUPTIONS and data_dir != odd_dir:
        with pytest.raises(AssertionError):
            check(RESULT_CORRUPTIONS[name](result), data_dir)


@pytest.mark.parametrize(
    ("job", "size"),
    [
        (tags_from_score_vectors, "sf0.1"),
        (linear_target_baseline, "sf0.001"),
        (approx_similar_tags, "sf0.001"),
        (approx_similar_tags, "sf0.1"),
        (score_with_stored_forests, "sf0.1"),
    ],
)
def test_guarantees_hold_at_worst_case_scale_factors(spark, data_root, job, size):
    data_dir = str(data_root / size)
    getattr(guarantees, job.__name__)(
        job(spark, data_dir).toArrow().to_pandas(), data_dir
    )
