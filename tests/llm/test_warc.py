"""Test WARC archive round trips and compatibility with a standard Zstandard reader."""

import hashlib
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpus import generate_text, table
from tests.support import assert_rows_equal
from tripgrid.llm.warc import ARCHIVE_SUFFIX, read_archives, write_archives

SHARED = f"<p>{generate_text(1, 400)}</p>"
AT_LIMIT = "é" * 500
BELOW_LIMIT = "x" * 999

# Synthetic pages. The last field is the ID of the response that the page's revisit record should refer to, if any.
PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", SHARED, 40 if page_id < 40 else None)
        for page_id in (*range(10, 41), 40)
    ),
    *(
        (page_id, "https://b.example/", generate_text(page_id, 300), None)
        for page_id in range(50, 90)
    ),
    (None, "https://c.example/", SHARED, 40),
    (1, "https://c.example/", AT_LIMIT, 2),
    (2, "https://c.example/a b\r\nWARC-Type: revisit", AT_LIMIT, None),
    (3, None, BELOW_LIMIT, None),
    (4, "", BELOW_LIMIT, None),
    (5, "https://c.example/é", None, None),
    (
        6,
        "https://c.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
        None,
    ),
    (7, "https://c.example/", generate_text(7, 60_000), None),
]


def create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    write_archives(
        create_pages_df(spark, PAGES),
        str(archive_dir),
        archive_bytes=20_000,
        dictionary_bytes=8192,
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, folder):
    def build_expected_record(page_id, _url, html, refers_to):
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest(), refers_to
        return (
            (*metadata, "revisit", None)
            if refers_to
            else (*metadata, "response", payload)
        )

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert_rows_equal(
        read_archives(spark, str(folder)).select(*columns),
        [build_expected_record(*page) for page in PAGES],
    )


def test_each_record_decompresses_independently_with_embedded_dictionary(spark, folder):
    assert len(list(folder.glob(f"*{ARCHIVE_SUFFIX}"))) > 3
    for record in read_archives(spark, str(folder)).collect():
        archive = (folder / record.archive.rpartition("/")[2]).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[record.offset :]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            > 0
        )
        content = (
            zstandard.ZstdDecompressor(dictionary).decompressobj().decompress(frame)
        )
        assert content.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert content.endswith((record.payload or b"") + b"\r\n\r\n")


def test_truncated_archive_raises_error(spark, folder, tmp_path):
    # Deliberately corrupt the archive by dropping its last 20 bytes.
    (tmp_path / f"cut{ARCHIVE_SUFFIX}").write_bytes(
        next(folder.glob(f"*{ARCHIVE_SUFFIX}")).read_bytes()[:-20]
    )
    with pytest.raises(PythonException, match="ends within"):
        read_archives(spark, str(tmp_path)).collect()


def test_write_fails_if_output_directory_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(create_pages_df(spark, PAGES[:1]), str(folder))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
