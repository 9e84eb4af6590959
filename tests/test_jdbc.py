"""JDBC helpers that need no database."""

from __future__ import annotations

from pawlytics.sources.jdbc import JdbcTable


def test_table_defaults_to_slicing_on_id():
    t = JdbcTable("jdbc:postgresql://db.example/sales", "pet_sales_a", {"user": "reader"}, lower_bound=1,
                  upper_bound=1000, num_partitions=16)
    assert t.partition_column == "id" and t.num_partitions == 16
