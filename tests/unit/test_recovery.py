"""Results must not change when the shuffle files of an executor are lost in the middle of a job."""

import pytest
from pyspark.sql.functions import col, when

from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import number_rows


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_partitions_are_recomputed_consistently_after_shuffle_loss(
    spark, many_partitions, partition_by
):
    df = spark.range(0, 6000, 1, 5).withColumn(
        "key", when(col("id") % 2 == 0, col("id") % 100)
    )
    numbered = number_rows(df.repartition(7, "id"), ["id"], "n", partition_by)
    result_rdd = salted_lookup_join(numbered, df.groupBy("key").count(), ["key"]).rdd
    expected = result_rdd.collect()
    partition_ids = list(range(result_rdd.getNumPartitions()))

    rows_before_loss = spark.sparkContext.runJob(result_rdd, iter, partition_ids[::2])
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        spark.sparkContext.getConf().get("spark.executor.id")
    )
    rows_after_loss = spark.sparkContext.runJob(result_rdd, iter, partition_ids[1::2])
    assert (
        sorted(rows_before_loss + rows_after_loss) == sorted(expected)
        and len(expected) == 6000
    )
