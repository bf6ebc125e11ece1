from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from formbook.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    TEXT_BATCH_BYTES,
    split_batch_by_size,
    use_small_batches,
)


def test_long_texts_arrive_untruncated_in_small_arrow_batches(spark):
    session = spark.newSession()
    num_rows = 100
    text_length = 100_000
    use_small_batches(session)
    texts_df = session.range(num_rows, numPartitions=1).select(
        F.rpad("id", text_length, "x").alias("text")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches
        ),
        "bytes long",
    )
    sizes = [row.bytes for row in batch_sizes_df.collect()]
    assert sum(sizes) >= num_rows * text_length
    assert max(sizes) < TEXT_BATCH_BYTES + 2 * text_length


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"


def test_split_batch_preserves_all_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"size": [4, 6, 0, 25, 3, 8]})
    slices = [
        chunk["size"].to_pylist()
        for chunk in split_batch_by_size(batch, batch["size"], 10)
    ]
    assert slices == [[4, 6, 0], [25], [3], [8]]
