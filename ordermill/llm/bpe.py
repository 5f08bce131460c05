"""Byte-level BPE encoding and decoding of documents, matching the tokenizers library exactly.

Token ids use the format training jobs read: little-endian unsigned 32-bit integers in a binary column.
Each task streams its partition through a single encoder or decoder, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.llm.arrays import to_binary_array, get_bytes_and_offsets
from ordermill.llm.documents import slice_batches, sanitised_text
from ordermill.llm.merge_list import MergeList
from ordermill.llm.transducer import StreamDecoder, StreamEncoder
from ordermill.sources.folder import read_json

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 4 << 20


def load_merge_list(spark: SparkSession, path: str) -> MergeList:
    """Read a ``tokenizer.json`` from any file system accessible to Spark."""
    return MergeList.from_definition(read_json(spark, path))


def encode(
    docs: DataFrame, merges: MergeList, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenise each input row, returning ``doc_id``, ``n_tokens`` and the packed ``token_ids``.

    Special tokens are recognised in the text but never added. Null and empty texts produce
    no tokens. ``chunk_bytes`` controls memory usage and does not affect the result.
    """
    input_df = docs.select("doc_id", sanitised_text().alias("text"))
    schema = (
        StructType([input_df.schema[0]])
        .add("n_tokens", "long")
        .add("token_ids", "binary")
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StreamEncoder(merges)
        for batch in slice_batches(batches, size=CHUNK_BYTES):
            ids, offsets = _encode_texts(
                encoder, batch["text"].cast(pa.string()), chunk_bytes
            )
            yield pa.record_batch(
                [batch[0], pa.array(np.diff(offsets)), to_binary_array(ids, offsets)],
                names=schema.names,
            )

    return input_df.mapInArrow(encode_partition, schema)


def decode(
    encoded_df: DataFrame, merges: MergeList, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decode packed ``token_ids`` into a ``text`` column, keeping special tokens. Null ids give an empty string."""
    input_df = encoded_df.drop("text")
    schema = input_df.withColumn("text", F.lit(None).cast("string")).schema
    column_index = input_df.columns.index("token_ids")
    ids_per_chunk = max(chunk_bytes // ID_TYPE.itemsize, 1)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamDecoder(merges)

        def decode_ids(packed_ids: bytes | None) -> str:
            ids = np.frombuffer(packed_ids or b"", ID_TYPE)
            return (
                "".join(
                    decoder.feed(ids[i : i + ids_per_chunk])
                    for i in range(0, len(ids), ids_per_chunk)
                )
                + decoder.finish()
            )

        for batch in slice_batches(batches, column_index):
            yield batch.append_column(
                "text",
                pa.array(map(decode_ids, batch[column_index].to_pylist()), pa.string()),
            )

    return input_df.mapInArrow(decode_partition, schema)


def _encode_texts(
    encoder: StreamEncoder, texts: pa.StringArray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts in chunks, returning a flat array of token ids and the per-text offsets."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    text_ends, token_count = byte_offsets[1:], 0
    id_chunks = []
    id_offsets = [np.zeros(1, np.int64)]
    for start in range(0, len(data) + 1, chunk_bytes):
        first, last = np.searchsorted(text_ends, [start, start + chunk_bytes])
        ids, id_ends = encoder.feed(
            data[start : start + chunk_bytes].tobytes(), text_ends[first:last] - start
        )
        id_chunks.append(ids.astype(ID_TYPE))
        id_offsets.append(token_count + id_ends)
        token_count += len(ids)
    return np.concatenate(id_chunks), np.concatenate(id_offsets)
