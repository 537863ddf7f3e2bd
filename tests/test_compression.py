"""Test the compression codec used for tables and materialized intermediate results."""

from fxspark import tables
from fxspark.session import materialize
from fxspark.sources.warehouse import Table, partition_by_month
from tests.builders import make_rate_series


def test_all_write_methods_use_zstd_compression(spark, warehouse):
    rates_df = make_rate_series(spark, 1.0, 2.0)
    monthly_table = Table("monthly", partitioning=partition_by_month("date"))
    files_per_write = [materialize(rates_df).inputFiles()]
    for table in (tables.BRONZE, monthly_table):
        for write in (warehouse.replace, warehouse.replace, warehouse.append):
            write(table, rates_df)
            files_per_write.append(warehouse.read(table).inputFiles())
    assert all(files_per_write)
    assert all(
        path.endswith(".zstd.parquet") for files in files_per_write for path in files
    )
