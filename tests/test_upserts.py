"""Late counts merged into a published table; the rows are made up for the test."""

from tributary.streaming.upserts import correct_counts, current_table


def test_late_counts_change_only_their_rows(spark, scratch):
    schema = "word string, count bigint"
    published = spark.createDataFrame([("a", 3), ("b", 1)], schema)
    late = spark.createDataFrame([("a", 2), ("c", 4)], schema)
    changed = correct_counts(published, late, f"{scratch}/counts", ["word"])
    assert sorted(map(tuple, changed.collect())) == [("a", 3, 2, 5), ("c", 0, 4, 4)]
    table = current_table(spark, f"{scratch}/counts", ["word"])
    assert sorted(map(tuple, table.collect())) == [("a", 5), ("b", 1), ("c", 4)]
