"""Test that Python workers receive size-limited batches and release unused memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from greenhorn.llm import batches


def test_long_text_batches_stay_within_byte_limit(spark):
    def measure_batches(input_batches):
        for batch in input_batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts_df = spark.range(4000, numPartitions=1).select(
        lpad(col("id").cast("string"), 4000, "a").alias("text")
    )
    n_rows, max_bytes = (
        texts_df.mapInArrow(measure_batches, "rows long, size long")
        .agg(F.sum("rows"), F.max("size"))
        .first()
    )
    assert n_rows == 4000 and max_bytes <= batches.SLICE_BYTES


def test_releases_memory_once_after_last_slice(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    for batch in batches.slice_batches(
        [pa.record_batch({"text": ["a", "b"]}), pa.record_batch({"text": ["c"]})]
    ):
        events.append(len(batch))
    assert events == [2, 1, "released"]
