"""Random-access storage for a tokenised corpus: any token can be read without decoding its neighbours.

A corpus directory contains ``codes/*.dac`` in the ``direct_codes`` format and the Parquet table ``index``, which
stores each file's ``start`` offset in the global token stream. The index is written last, so a directory without it
is incomplete. Task retries are idempotent (same bytes, same file names), and each file is committed atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm.corpus import sanitize_text
from termwatch.llm.direct_codes import (
    DEFAULT_WIDTHS,
    DOCUMENT_DTYPE,
    CodeReader,
    CodeWriter,
    validate_widths,
)
from termwatch.llm.pieces import sizes_to_offsets
from termwatch.llm.vocabularies import (
    BYTE_BPE_TOKENIZER,
    HuggingFaceTokenizer,
    resolve_vocabulary_path,
)
from termwatch.llm.workers import (
    PerWorker,
    bounded_slices,
    prepare_workers,
    text_slices,
)
from termwatch.operators.ordered import in_order
from termwatch.session import materialize, get_parallelism
from termwatch.sources import filesystem

_ID_BYTES = 4
_POSITIONS_PER_BUCKET = 1 << 22


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    end_id: int,
    tokenizer_file: str = BYTE_BPE_TOKENIZER,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    tokens_per_file: int = 1 << 25,
) -> None:
    """Tokenise each text, append ``end_id``, and write the ids to a new ``corpus_dir`` in ascending ``doc_id`` order.

    Null or empty text is encoded as ``end_id`` alone. Null ids sort first, duplicate rows are kept, and ties on
    ``doc_id`` are broken by a hash of the text. Other columns are ignored. Files roll over after the first batch
    that reaches ``tokens_per_file``, so no document spans two files.
    """
    spark = docs.sparkSession
    validate_widths(widths)
    if filesystem.exists(spark, corpus_dir):
        raise FileExistsError(corpus_dir)
    prepare_workers(spark)
    tokenizer = PerWorker(
        spark, HuggingFaceTokenizer, resolve_vocabulary_path(tokenizer_file)
    )
    codes_uri = _resolve_codes_uri(spark, corpus_dir)

    def encode_to_writers(batches: Iterator[pa.RecordBatch]) -> Iterator[CodeWriter]:
        writer = CodeWriter(widths)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids = tokenizer.get().encode(batch["text"][row_slice])
                terminated_ids = np.insert(
                    ids.values.to_numpy().view(np.uint32),
                    ids.offsets.to_numpy()[1:],
                    end_id,
                )
                writer.append(
                    _build_document_records(
                        batch["doc_id"][row_slice], ids.value_lengths().to_numpy() + 1
                    ),
                    terminated_ids,
                )
                if writer.n_tokens >= tokens_per_file:
                    yield writer
                    writer = CodeWriter(widths)
        if writer.n_documents:
            yield writer

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_number, writer in enumerate(encode_to_writers(batches)):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}.dac"
            _commit_code_file(writer, codes_uri, file_name)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_stats = materialize(
        sorted_texts.mapInArrow(
            write_partition, "file string, n_documents long, n_tokens long"
        )
    )
    index = in_order(
        file_stats.withColumn("stream", F.lit(0)),
        ["stream"],
        ["file"],
        sum_before={"start": "n_tokens"},
    )
    index.drop("stream").write.parquet(f"{corpus_dir}/index")


def read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the index: one row per ``file``, with its ``n_documents``, ``n_tokens`` and global ``start`` offset."""
    return spark.read.parquet(f"{corpus_dir}/index")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers)."""
    prepare_workers(spark)
    codes_uri = _resolve_codes_uri(spark, corpus_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with _open_code_file(codes_uri, entry["file"]) as file:
                    yield from _read_document_batches(CodeReader(file), entry["start"])

    index = read_index(spark, corpus_dir).repartition(get_parallelism(spark))
    return index.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, corpus_dir: str) -> DataFrame:
    """Return the ``token_id`` at each distinct corpus ``position``, dropping null and out-of-range positions."""
    spark = positions.sparkSession
    prepare_workers(spark)
    codes_uri = _resolve_codes_uri(spark, corpus_dir)

    def read_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                with _open_code_file(codes_uri, file_name) as file:
                    reader = CodeReader(file)
                    ids += [
                        reader.tokens(row["place"], row["place"] + 1).item()
                        for row in rows
                    ]
            yield pa.record_batch(
                {"position": batch["position"], "token_id": pa.array(ids, pa.int64())}
            )

    start = F.col("start")
    offset = F.col("position") - F.col("start")
    buckets = F.sequence(
        *(
            F.floor(bound / _POSITIONS_PER_BUCKET)
            for bound in (start, start + F.col("n_tokens"))
        )
    )
    file_buckets = read_index(spark, corpus_dir).withColumn(
        "bucket", F.explode(buckets)
    )
    distinct_positions = positions.select(F.col("position").cast("long")).distinct()
    matched = distinct_positions.join(
        file_buckets,
        F.floor(F.col("position") / _POSITIONS_PER_BUCKET) == F.col("bucket"),
    )
    matched = matched.filter((offset >= 0) & (offset < F.col("n_tokens"))).select(
        "position", "file", offset.alias("place")
    )
    return matched.sortWithinPartitions("position").mapInArrow(
        read_token_ids, "position long, token_id long"
    )


def _resolve_codes_uri(spark: SparkSession, corpus_dir: str) -> str:
    """Return the fully qualified URI of the codes directory, so Spark and the workers resolve the same location."""
    fs, path = filesystem.locate(spark, f"{corpus_dir}/codes")
    return fs.makeQualified(path).toUri().toASCIIString()


def _open_code_file(codes_uri: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(codes_uri)
    return fs.open_input_file(f"{path}/{file_name}")


def _commit_code_file(writer: CodeWriter, codes_uri: str, file_name: str) -> None:
    fs, path = FileSystem.from_uri(codes_uri)
    fs.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        writer.write(file)
    fs.move(temp_path, f"{path}/{file_name}")


def _build_document_records(doc_ids: pa.Array, n_tokens: np.ndarray) -> np.ndarray:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), has_id, n_tokens], dtype=DOCUMENT_DTYPE
    )


def _read_document_batches(
    reader: CodeReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    documents = reader.documents()
    sizes = documents["n_tokens"].astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    for row_slice in bounded_slices(sizes * _ID_BYTES):
        ids = reader.tokens(
            int(offsets[row_slice.start]), int(offsets[row_slice.stop])
        ).astype("<u4", copy=False)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes[row_slice] * _ID_BYTES)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"][row_slice].copy(),
                    mask=~documents["has_id"][row_slice],
                ),
                "start": offsets[row_slice] + file_start,
                "n_tokens": sizes[row_slice],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), row_slice.stop - row_slice.start, buffers
                ).cast(pa.binary()),
            }
        )
