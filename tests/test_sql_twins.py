"""Every job with a SQL statement of its result gives the same rows as that statement run in
DuckDB, on the smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from oracle import compare
from returnlens.plans import graph_jobs, model_prep, reports
from returnlens.plans.oracles import GRAPH_JOB_SQL, MODEL_PREP_SQL, REPORT_SQL

JOBS = {}
for module, statements in ((reports, REPORT_SQL), (graph_jobs, GRAPH_JOB_SQL), (model_prep, MODEL_PREP_SQL)):
    for name, sql in statements.items():
        JOBS[name] = (getattr(module, name), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = JOBS[name]
    tables = os.path.join(data_root, folder)
    ok, message = compare(job(spark, tables), sql, tables)
    assert ok, message
