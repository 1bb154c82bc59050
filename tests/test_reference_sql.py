"""Every job with reference SQL returns exactly what DuckDB computes from the same raw tables."""

import pytest

from cardwatch.plans import detection, ingestion, profiling, reports, run
from cardwatch.plans.reference_sql import available, reference_sql
from tests.compare import duck, normalised

MODULES = (detection, reports, profiling, ingestion, run)
# Reference SQL of results computed by other entry points (tested elsewhere).
OTHER_ENTRY_POINTS: set[str] = set()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if n not in OTHER_ENTRY_POINTS])
def test_job_matches_reference_sql(spark, data_root, scratch, name, folder):
    data = f"{data_root}/{folder}"
    fn = job(name)
    df = fn(spark, data, out_dir=scratch) if "out_dir" in fn.__code__.co_varnames else fn(spark, data)
    cur = duck(data).execute(reference_sql(name))
    assert [d[0] for d in cur.description] == df.columns
    assert normalised(df.collect()) == normalised(cur.fetchall())
