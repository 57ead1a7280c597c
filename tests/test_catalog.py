from dataward.functions.text import size_pretty
from dataward.plans import catalog
from tests.oracle import assert_same_rows


def test_row_counts_match_sql(spark, sf01, odd):
    for data_dir in (sf01, odd):
        assert_same_rows(catalog.table_row_counts(spark, data_dir), data_dir, catalog.TABLE_ROW_COUNTS_SQL)


def test_sizes_are_positive_and_pretty(spark, sf01):
    rows = {r.table_name: r for r in catalog.table_sizes(spark, sf01).collect()}
    assert set(rows) == set(catalog.SIZED_TABLES)
    assert all(r.bytes > 0 and r.size for r in rows.values())


def test_size_pretty_ladder(spark):
    df = spark.createDataFrame([(0,), (10239,), (10240,), (221 * 1024 * 1024,), (None,)], "b long")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(size_pretty(F.col("b"))).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "221 MB", None]
