from __future__ import annotations

import struct
from pathlib import Path

import pytest
import zstandard

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_pages,
    make_page_table,
    generate_text,
    run_reference_sql,
)
from trailset.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from trailset.llm.warc import ArchiveLayout, read_warc, write_warc
from trailset.llm.warc_format import parse_record, read_frames

PAGES = [
    (
        n,
        f"http://a.example/{n}",
        f"<nav>{generate_text('menu', 60)}</nav><p>{generate_text(n, 40)}</p>",
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    write_warc(
        spark.createDataFrame(make_page_table(PAGES)).coalesce(1),
        str(archive_dir),
        ArchiveLayout(file_bytes=32_000),
    )
    return archive_dir


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))


def test_query_matches_reference_sql(spark, corpus):
    result_df = warc_round_trip(spark, corpus)
    assert (result_df.columns, collect_sorted_rows(result_df)) == run_reference_sql(
        WARC_ROUND_TRIP_SQL, corpus
    )


def test_payloads_round_trip_through_response_and_revisit_records(spark, tmp_path):
    pages = make_edge_case_pages() + [
        (n, None, generate_text("error page", 40)) for n in range(100, 1300)
    ]
    write_warc(spark.createDataFrame(make_page_table(pages)), str(tmp_path / "out"))
    records = read_warc(spark, str(tmp_path / "out")).collect()
    payloads_by_id = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (record.page_id, payloads_by_id[record.refers_to_record or record.record_id])
        for record in records
    ]
    assert sorted(restored, key=repr) == sorted(
        ((n, (html or "").encode()) for n, _, html in pages), key=repr
    )
    assert "http://a.example/%C3%BC%203%0D%0AWARC-Type:%20forged" in {
        record.url for record in records
    }


def test_each_record_is_a_separate_frame_compressed_with_file_dictionary(
    spark, archives
):
    files = {path.name: path.read_bytes() for path in archives.glob("*.warc.zst")}
    records = read_warc(spark, str(archives)).collect()
    size_without_dictionary = 0
    assert len(files) > 2 and sorted(record.page_id for record in records) == list(
        range(600)
    )
    for record in records:
        archive = files[record.file.rpartition("/")[2]]
        frame = archive[record.offset : record.offset + record.frame_bytes]
        dictionary = read_zstd_dictionary(archive)
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            f"{PAGES[record.page_id][2]}\r\n\r\n".encode()
        )
        size_without_dictionary += len(zstandard.compress(content))
    assert sum(map(len, files.values())) < 0.7 * size_without_dictionary


def test_standard_zstd_stream_reader_reads_all_records(archives):
    record_count = 0
    for archive in map(Path.read_bytes, archives.glob("*.warc.zst")):
        reader = zstandard.ZstdDecompressor(
            read_zstd_dictionary(archive)
        ).stream_reader(archive, read_across_frames=True)
        record_count += reader.readall().count(b"WARC/1.1\r\n")
    assert record_count == 600


def test_reads_committed_files_when_writer_stops_before_rename(
    spark, archives, tmp_path
):
    for i, path in enumerate(archives.glob("*.warc.zst")):
        name = path.name.replace(".warc.zst", ".txt") if i % 2 else path.name
        (tmp_path / name).write_bytes(path.read_bytes())
    (tmp_path / "notes.txt").write_text("no archive")
    assert sorted(
        collect_sorted_rows(read_warc(spark, str(tmp_path)).select("page_id"))
    ) == [(n,) for n in range(600)]


def test_reads_frames_without_content_size(archives):
    records = [
        record
        for _, _, record in read_frames(
            memoryview(next(archives.glob("*.warc.zst")).read_bytes())
        )
    ]
    compressed = b"".join(
        map(
            zstandard.ZstdCompressor(
                write_content_size=False, write_checksum=True
            ).compress,
            records,
        )
    )
    assert [record for _, _, record in read_frames(memoryview(compressed))] == records
    # Deliberately truncate the last checksum.
    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(memoryview(compressed[:-2])))


def test_detects_corruption(archives):
    # Deliberately truncate the archive and corrupt a record.
    archive = next(archives.glob("*.warc.zst")).read_bytes()
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_frames(memoryview(archive[:-40])))
    _, _, record = next(read_frames(memoryview(archive)))
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"<nav>", b"<NAV>"))
