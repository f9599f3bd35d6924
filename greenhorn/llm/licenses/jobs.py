"""Spark job for license scanning. It reads each text once and needs no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from greenhorn.llm.batches import slice_batches
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.licenses.catalogue import IDENTIFIER_TAGS, NOTICES, Policy
from greenhorn.llm.licenses.scanner import FINDING_TYPE, LicenseScanner
from greenhorn.llm.workers import share

SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "findings": pa.list_(FINDING_TYPE)}
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    tags: Sequence[str] = IDENTIFIER_TAGS,
    policy: Policy = Policy(),
) -> DataFrame:
    """Scan each document's full ``text`` for license notices and identifier tags.

    Returns ``doc_id``, ``n_words``, ``findings``, their ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, and matching ignores ASCII case. A finding records
    the matched ``phrase``, its zero-based ``word`` index and its ``start`` and ``end`` byte offsets. A notice takes its
    label from ``notices``. A tag has an ``expression``, and its ``labels`` are the licenses that apply after choosing
    the least restrictive alternatives. ``is_nested`` flags a finding contained in a longer one, such as the GPL in the
    name of the Lesser GPL.

    The score is the maximum ``restriction`` of the non-nested findings, or 0 if there are none.

    Each input row produces one output row, including duplicates and rows with a null id, so empty input produces empty
    output. Null text is treated as empty. Time and memory are linear in the text length.
    """
    shared_scanner = share(docs.sparkSession, LicenseScanner(notices, tags, policy))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *shared_scanner.value.scan(batch["text"])],
                schema=SCAN_SCHEMA,
            )

    scanned_df = repartition_if_small(select_texts(docs)).mapInArrow(
        scan_partition, from_arrow_schema(SCAN_SCHEMA)
    )
    top_level_findings = F.filter("findings", lambda finding: ~finding["is_nested"])
    score = coalesce(array_max(top_level_findings["restriction"]), lit(0.0))
    return scanned_df.withColumns(
        {"labels": labels_of(col("findings")), "score": score}
    )


def labels_of(findings: Column) -> Column:
    """Return the distinct labels in an array of findings, sorted in ascending order."""
    return sort_array(array_distinct(flatten(findings["labels"])))
