"""Encoding and decoding as jobs over a table. Neither shuffles; the model, about 2 MB, is broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from greenhorn.llm.batches import slice_batches, unflatten_lists, flatten_lists
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.pieces.model import PieceModel
from greenhorn.llm.workers import share


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_begin: bool = False,
    add_end: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Encode each whole ``text``. Returns ``doc_id`` and ``ids``, and with ``decode`` the ids' text as ``decoded``.

    Each input row gives one row, also if it is repeated or its ``doc_id`` is null. A null or empty text has no
    ids but the begin and end ids that were asked for. Time is linear in a text's length, also without spaces.
    An empty table gives no rows.
    """
    if (add_begin and model.begin_id is None) or (add_end and model.end_id is None):
        raise ValueError("the model lacks the begin or end piece that was asked for")
    shared = share(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in slice_batches(batches):
            ids, offsets = pieces.encode(batch["text"])
            if add_begin:
                ids = np.insert(ids, offsets[:-1], pieces.begin_id)
                offsets = offsets + np.arange(len(offsets))
            if add_end:
                ids = np.insert(ids, offsets[1:], pieces.end_id)
                offsets = offsets + np.arange(len(offsets))
            decoded = {"decoded": pieces.decode(ids, offsets)} if decode else {}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": unflatten_lists(ids, offsets),
                    **decoded,
                }
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return repartition_if_small(select_texts(docs)).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Turn each row's ``ids`` back into text. Returns ``doc_id`` and ``text``.

    A null list is empty, and null ids are skipped. An id outside the vocabulary fails the job.
    """
    shared = share(encoded.sparkSession, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": shared.value.decode(*flatten_lists(batch["ids"])),
                }
            )

    ids = array_compact(col("ids").cast("array<int>"))
    return encoded.select(col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        decode, "doc_id long, text string"
    )
