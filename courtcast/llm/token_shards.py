"""Read and write a tokenised corpus as Huffman-coded binary shards sorted by ascending ``doc_id``.

A corpus is a directory of ``shard-*.huff`` files and a Parquet ``manifest`` that lists them and is
committed last. Each shard is self-contained. All numbers are little-endian::

    shard   magic, vocabulary size u32, tokens per block u32, code length u8 per token id, frames
    frame   document count u32, body size u64, body CRC-32 u32, body
    body    per document: doc_id i64, has_id u8, token count i64, byte count i64
            per block: bit offset i64 within its document
            the encoded documents, most significant bit first, each padded to a byte boundary
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm.batches import (
    split_batches,
    from_binary,
    lengths_to_offsets,
    select_texts,
    to_binary,
)
from courtcast.llm.counting import count_cells
from courtcast.llm.huffman import HuffmanCode, compute_code_lengths
from courtcast.llm.tokenizer import SharedTokenizer
from courtcast.sources import files
from courtcast.sources.scratch import WorkingTables

_MAGIC = b"HUFFIDS1"
_SHARD_HEADER = "<8sII"
_FRAME_HEADER = "<IQI"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("n_bytes", "<i8")]
)
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints binary, codes binary"
_MANIFEST_SCHEMA = "shard long, file string, n_docs long, n_tokens long"


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    max_code_bits: int = 18,
    block_tokens: int = 512,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenise each document, append ``end_id`` and write the shards to a new directory ``path``.

    A single Huffman code is built from corpus-wide token counts. Texts are tokenised once and only
    their compressed token ids are shuffled. Each shard is written to a temporary file and renamed
    when complete, and task retries write identical bytes.

    Null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first. Rows with a
    duplicate ``doc_id`` are all kept and ordered deterministically by content. Empty input produces
    an empty manifest. Raises ``FileExistsError`` if ``path`` already contains a corpus.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token shards")
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    vocab_size = max(tokenizer.local().n_ids, end_id + 1)
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def iter_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            from_binary(chunk["ids"], id_type)[0]
            for chunk in split_batches(batches, "ids")
        )

    with WorkingTables(spark) as work:
        tokenize = partial(
            _tokenize, tokenizer=tokenizer, end_id=end_id, id_type=id_type
        )
        tokenized = work.store(
            select_texts(docs).mapInArrow(tokenize, "doc_id long, ids binary")
        )
        token_counts = count_cells(tokenized.select("ids"), iter_token_ids, vocab_size)
        code = HuffmanCode(
            compute_code_lengths(token_counts, max_code_bits), block_tokens
        )
        encoded = work.store(
            tokenized.mapInArrow(
                partial(_encode, code=code, id_type=id_type), _ENCODED_SCHEMA
            )
        )
        work.release(tokenized)

        n_full_shards = int(token_counts @ code.lengths) // (8 * shard_bytes)
        n_shards = max(n_full_shards + 1, spark.sparkContext.defaultParallelism)
        sort_keys = [F.col("doc_id"), F.xxhash64("codes")]
        sorted_docs = encoded.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        folder = _qualify_path(spark, path)
        job_id = uuid.uuid4().hex[:8]
        write_partition = partial(_write_shard, folder=folder, job=job_id, code=code)
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{path}/manifest"
        )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode a corpus into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the document's token offset within the corpus, and ``ids`` are packed as
    little-endian unsigned 32-bit integers. A corrupt or truncated shard raises an error.
    """
    # The manifest has only one row per file, so an unpartitioned window is safe.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    shards = manifest.withColumn("start", start_offset).repartition(
        max(manifest.count(), 1)
    )
    read_partition = partial(_read_shards, folder=_qualify_path(spark, path))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        ids, offsets = tokenizer.local().encode(chunk["text"], end_id)
        packed = to_binary(ids.astype(id_type), offsets)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed})


def _encode(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, id_type: str
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "ids", max_bytes=1 << 19):
        ids, offsets = from_binary(chunk["ids"], id_type)
        data, byte_offsets, checkpoints = code.encode(ids, offsets)
        n_tokens = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "checkpoints": to_binary(
                    checkpoints, lengths_to_offsets(code.n_blocks(n_tokens))
                ),
                "codes": to_binary(data, byte_offsets),
            }
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, job: str, code: HuffmanCode
) -> Iterator[pa.RecordBatch]:
    frames = split_batches(batches, "codes")
    if (first_frame := next(frames, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{job}.huff"
    file_system, root = _open_storage(folder)
    file_system.create_dir(root)
    temp_path = f"{root}/_{file_name}.{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with file_system.open_output_stream(temp_path) as out:
        out.write(
            struct.pack(_SHARD_HEADER, _MAGIC, len(code.lengths), code.block_tokens)
        )
        out.write(code.lengths.tobytes())
        for frame in chain([first_frame], frames):
            out.write(_pack_frame(frame))
            n_docs += len(frame)
            n_tokens += int(frame["n_tokens"].to_numpy().sum())
    if file_system.get_file_info(f"{root}/{file_name}").is_file:
        file_system.delete_file(temp_path)
    else:
        file_system.move(temp_path, f"{root}/{file_name}")
    manifest_entry = {
        "shard": shard_id,
        "file": file_name,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _pack_frame(frame: pa.RecordBatch) -> bytes:
    data, byte_offsets = from_binary(frame["codes"])
    documents = np.empty(len(frame), _DOCUMENT_DTYPE)
    documents["doc_id"] = frame["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = frame["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = frame["n_tokens"].to_numpy()
    documents["n_bytes"] = np.diff(byte_offsets)
    body = (
        documents.tobytes()
        + from_binary(frame["checkpoints"])[0].tobytes()
        + data.tobytes()
    )
    return struct.pack(_FRAME_HEADER, len(frame), len(body), zlib.crc32(body)) + body


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _open_storage(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_stream(f"{root}/{shard['file']}") as stream:
            magic, vocab_size, block_tokens = _read_header(stream, _SHARD_HEADER)
            if magic != _MAGIC:
                raise ValueError(f"{shard['file']} is not a token shard")
            code = HuffmanCode(
                np.frombuffer(stream.read(vocab_size), np.uint8), block_tokens
            )
            start = shard["start"]
            while start < shard["start"] + shard["n_tokens"]:
                n_docs, body_size, checksum = _read_header(stream, _FRAME_HEADER)
                if zlib.crc32(body := stream.read(body_size)) != checksum:
                    raise ValueError(f"{shard['file']} is damaged")
                frame = _unpack_frame(body, n_docs, code, start)
                start += int(frame["n_tokens"].to_numpy().sum())
                yield frame


def _unpack_frame(
    body: bytes, n_docs: int, code: HuffmanCode, start: int
) -> pa.RecordBatch:
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs)
    n_tokens = documents["n_tokens"].copy()
    checkpoints = np.frombuffer(
        body, "<i8", code.n_blocks(n_tokens).sum(), documents.nbytes
    )
    data = np.frombuffer(body, np.uint8, offset=documents.nbytes + checkpoints.nbytes)
    offsets = lengths_to_offsets(n_tokens)
    ids = code.decode(
        data, lengths_to_offsets(documents["n_bytes"]), checkpoints, offsets
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": n_tokens,
            "ids": to_binary(ids, offsets),
        }
    )


def _read_header(stream: pa.NativeFile, header_format: str) -> tuple:
    return struct.unpack(header_format, stream.read(struct.calcsize(header_format)))


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = files.locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
