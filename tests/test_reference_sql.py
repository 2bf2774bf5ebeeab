"""Each job against its reference SQL in DuckDB, over the small and the dirty tables."""

import importlib
import pkgutil

import pytest

import daycarbon.jobs as jobs
from compare import SQL_DIR, compare, duckdb_result


def _job_functions():
    found = {}
    for info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"daycarbon.jobs.{info.name}")
        for name, value in vars(module).items():
            if callable(value) and getattr(value, "__module__", "") == module.__name__ and not name.startswith("_"):
                found[name] = value
    return found


JOBS = _job_functions()
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_reference_sql_has_a_job():
    assert set(QUERIES) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    location = str(data_dir / folder)
    df = JOBS[name](spark, location)
    expected = duckdb_result(location, (SQL_DIR / f"{name}.sql").read_text())
    assert compare(df, expected) == []
