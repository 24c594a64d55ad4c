"""The approximate data dictionary against the exact one."""

from subfunnel.operators.profile import data_dictionary


def test_approximate_dictionary_agrees_with_the_exact_one(spark, odd):
    subs = spark.read.parquet(f"{odd}/subscriptions.parquet")
    exact = {r.column_name: r for r in data_dictionary(subs).collect()}
    approx = {r.column_name: r for r in data_dictionary(subs, approximate=True).collect()}
    assert list(exact) == list(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a.position, a.data_type, a.null_count, a.min_value, a.max_value) == (
            e.position, e.data_type, e.null_count, e.min_value, e.max_value
        )
        assert abs(a.distinct_count - e.distinct_count) <= max(2, 0.05 * e.distinct_count), name
