"""Each query with reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from vulnlens.plans import catalog_jobs, feed_jobs, reference_sql, report_jobs

TABLES = ["nvd_records", "mitre_files", "kev_entries", "epss_scores", "exploitdb_rows", "msf_modules",
          "poc_files", "rca_tree", "nuclei_templates", "vulncheck_kev", "watchlist"]


def job(name):
    for module in (catalog_jobs, feed_jobs, report_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    return value


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(reference_sql.text(name)).fetchall()
    got = job(name)(spark, folder)
    assert rows_of(got.collect()) == rows_of(expected)
