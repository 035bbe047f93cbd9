import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.batches import slice_by_bytes, rebatch_by_key
from doorstep.llm.staging import stage


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_no_key_is_split_between_batches(keys, batch_size):
    keys = sorted(keys)
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert all(
        batch[-1] != next_batch[0]
        for batch, next_batch in zip(rebatched, rebatched[1:])
    )


def test_slice_ends_after_text_that_reaches_byte_limit():
    texts = pa.array([b"aa", b"", b"b" * 50, b"c", b"dd"])
    assert [len(texts[text_slice]) for text_slice in slice_by_bytes(texts, 10)] == [
        3,
        2,
    ]
    assert list(slice_by_bytes(pa.array([], pa.binary()))) == []


def test_stage_truncates_lineage_and_preserves_session_config(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    staged_df = stage(spark.range(5).repartition(2))
    assert staged_df.count() == 5 and all(
        "zstd" in path for path in staged_df.inputFiles()
    )
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
