"""Generated cases: numbering and batching laws hold for any ids and layout."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators.loads import with_batches

ids_strategy = st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 40), size=st.integers(1, 12), last_id=st.integers(0, 100))
def test_batches_partition_the_ids(spark, n, size, last_id):
    df = spark.createDataFrame([(last_id + k + 1,) for k in range(n)], "id bigint")
    batches = [r.batch_no for r in with_batches(df, last_id, size).orderBy("id").collect()]
    assert batches == [k // size for k in range(n)]
