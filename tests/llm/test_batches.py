"""Tests for limiting the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from tritally.llm.batches import BATCH_BYTES, BATCH_BYTES_OPTION, limit_arrow_batch_size


def test_limits_batch_size_for_long_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(0, 2_000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (
            pa.record_batch({"rows": [len(b)], "bytes": [b.nbytes]}) for b in batches
        ),
        "rows long, bytes long",
    )
    row_count, max_batch_bytes = batch_sizes.selectExpr(
        "sum(rows)", "max(bytes)"
    ).first()
    assert row_count == 2_000 and max_batch_bytes < 1.1 * BATCH_BYTES


def test_preserves_existing_session_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_OPTION, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_OPTION) == "32m"
