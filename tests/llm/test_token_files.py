import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from termwatch.llm import jobs
from termwatch.llm.direct_codes import (
    DEFAULT_WIDTHS,
    DOCUMENT_DTYPE,
    CodeReader,
    CodeWriter,
)
from termwatch.llm.token_files import (
    read_index,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, session_settings


class CountingFile:
    def __init__(self, content):
        self.bytes_read = 0
        self._file = pa.BufferReader(content)
        self.size = self._file.size

    def read_at(self, size, offset):
        self.bytes_read += size
        return self._file.read_at(size, offset)


def encode_ids(ids, widths=DEFAULT_WIDTHS):
    writer = CodeWriter(widths)
    sink = pa.BufferOutputStream()
    for doc_id, chunk in enumerate(np.array_split(ids, 3)):
        writer.append(np.array([(doc_id, True, len(chunk))], DOCUMENT_DTYPE), chunk)
    writer.write(sink)
    return sink.getvalue()


def generate_mixed_width_ids(count):
    rng = np.random.default_rng(count)
    return rng.integers(0, 1 << 32, count, np.uint32) >> rng.integers(
        0, 32, count, np.uint32
    )


@pytest.mark.parametrize("widths", [DEFAULT_WIDTHS, (1, 1, 2, 4, 8, 8, 8), (2,) * 16])
@pytest.mark.parametrize("count", [0, 1, 512, 513, 1_500])
def test_single_tokens_and_ranges_round_trip(widths, count):
    ids = generate_mixed_width_ids(count)
    reader = CodeReader(pa.BufferReader(encode_ids(ids, widths)))
    assert [
        reader.tokens(position, position + 1).item() for position in range(count)
    ] == ids.tolist()
    assert reader.tokens(count // 3, count).tolist() == ids[count // 3 :].tolist()
    with pytest.raises(IndexError):
        reader.tokens(0, count + 1)


def test_random_access_reads_bounded_bytes_per_token():
    ids = generate_mixed_width_ids(1_000_000)
    file = CountingFile(encode_ids(ids))
    reader = CodeReader(file)
    for position in (0, 511, 500_223, 999_999):
        file.bytes_read = 0
        assert reader.tokens(position, position + 1) == ids[position]
        assert file.bytes_read <= 70 * len(DEFAULT_WIDTHS)


def test_small_ids_encode_compactly_and_truncation_is_detected():
    encoded = encode_ids(np.arange(80_000, dtype=np.uint32) % 300)
    assert len(encoded) < 1.25 * 80_000
    with pytest.raises(ValueError, match="bytes instead of"):
        CodeReader(pa.BufferReader(encoded[:-1]))


def test_edge_case_rows_are_written_in_order_and_support_position_lookup(
    spark, tmp_path
):
    rows = make_edge_case_rows() + [(100 - n, generate_text(n)) for n in range(40)]
    output_dir = str(tmp_path / "a corpus")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            with_clashing_columns(documents(spark, rows)),
            output_dir,
            end_id=70_000,
            tokens_per_file=10,
        )
    actual_rows = rows_of(read_token_files(spark, output_dir).orderBy("start"))
    id_lists = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual_rows]

    assert (
        read_index(spark, output_dir).count()
        == len(list(Path(output_dir, "codes").iterdir()))
        > 4
    )
    assert [row["doc_id"] for row in actual_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sorted(
        map(repr, zip((row["doc_id"] for row in actual_rows), id_lists))
    ) == sorted(
        repr((doc_id, [*reference_token_ids(text), 70_000])) for doc_id, text in rows
    )
    assert [row["start"] for row in actual_rows] == list(
        accumulate(map(len, id_lists), initial=0)
    )[:-1]

    token_stream = [token for ids in id_lists for token in ids]
    valid_positions = [
        *range(0, len(token_stream), 97),
        *(row["start"] for row in actual_rows),
        len(token_stream) - 1,
    ]
    positions_df = create_local_dataframe(
        spark, zip([*valid_positions, -1, len(token_stream), None]), "position long"
    )
    assert dict(lookup_tokens(positions_df, output_dir).collect()) == {
        position: token_stream[position] for position in valid_positions
    }


def test_writes_empty_input_and_rejects_existing_output_directory(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/corpus", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/corpus").count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), f"{tmp_path}/corpus", end_id=2)


def test_job_matches_library(spark, small_dir):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(jobs.token_files(spark, small_dir), expected)
