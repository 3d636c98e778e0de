import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hirehouse.llm import cluster, worker_memory
from hirehouse.sources.settings import settings


def test_arrow_batch_limit_applies_to_later_actions(spark):
    spark.conf.unset(cluster.ARROW_BATCH_SETTING)
    cluster.prepare_workers(spark)

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(1000, 3000, 1, 1).select(
        F.repeat(F.col("id").cast("string"), 2000)
    )
    assert (
        texts_df.toDF("text").select(F.max(batch_bytes("text"))).first()[0] < 3 * 2**20
    )


def test_explicit_batch_size_is_not_overridden(spark):
    with settings(spark, {cluster.ARROW_BATCH_SETTING: "16m"}):
        cluster.prepare_workers(spark)
        assert spark.conf.get(cluster.ARROW_BATCH_SETTING) == "16m"


def test_cached_object_is_retained_until_worker_memory_reset():
    cached_ref = weakref.ref(worker_memory.kept(np.zeros, 8))
    worker_memory.release_unused_memory()
    assert worker_memory.kept(np.zeros, 8) is cached_ref()
    worker_memory.reset_worker_memory()
    assert cached_ref() is None
