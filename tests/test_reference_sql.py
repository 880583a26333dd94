"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from airsentinel.plans import batch, streams
from airsentinel.reference_sql import load_reference_sql
from tests.compare import diff, duck_connection

SQL = load_reference_sql()


def _job(name):
    return getattr(batch, name, None) or getattr(streams, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = _job(name)(spark, tables)
    rel = duck_connection(tables).sql(SQL[name])
    assert df.columns == rel.columns
    only_spark, only_duck = diff([tuple(r) for r in df.collect()], rel.fetchall())
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
