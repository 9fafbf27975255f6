import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from riskframe.llm import warc
from riskframe.llm.seekable import BundleBuilder, BundleReader
from riskframe.llm.warc import ArchiveLayout, read_index, read_warc, write_warc
from tests.llm.made_up import ODD_TEXTS, make_documents, make_text

SCHEMA = "page_id long, url string, html string"
COMMON_TEXT = make_text(0, 100)
ROWS = [
    *(
        (key, f"https://site.test/{key}", text)
        for key, text in enumerate(ODD_TEXTS * 2)
    ),
    *((key, "https://site.test/é", make_text(key, 50)) for key in range(20, 120)),
    *((key, None, COMMON_TEXT) for key in (None, 200, 200, 201, 201, *range(202, 260))),
    *((key, "", "é" * 50) for key in (301, 300)),
    *((key, "", "x" * 99) for key in (303, 302)),
    (304, "https://site.test/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (305, "https://site.test/long", make_text(1, 100_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    layout = ArchiveLayout(frame_bytes=2_000, bundle_bytes=8_000)
    timestamp = datetime(2020, 1, 2, tzinfo=UTC)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "_BROADCAST_REVISITS", 0)
        write_warc(
            make_documents(spark, ROWS, SCHEMA),
            str(path),
            layout=layout,
            captured_at=timestamp,
        )
    return path


def test_round_trip_preserves_all_pages(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    records_by_id = {record.record_id: record for record in records}
    page_counts = Counter()
    for record in records:
        response = records_by_id[record.refers_to or record.record_id]
        assert record.payload_digest == hashlib.sha256(response.payload).hexdigest()
        assert (record.record_type == "revisit") == (record.payload is None)
        assert record.captured_at == "2020-01-02T00:00:00Z"
        page_counts[
            record.page_id, record.url, response.payload.decode(), response.page_id
        ] += 1

    def build_expected_page(key, url, html):
        page_id = None if key is None else str(key)
        encoded_url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        return (
            page_id,
            encoded_url,
            html or "",
            {COMMON_TEXT: "200", "é" * 50: "300"}.get(html, page_id),
        )

    assert page_counts == Counter(build_expected_page(*row) for row in ROWS)


def test_standard_zstd_reader_returns_records_in_index_order(spark, archive):
    index = read_index(spark, str(archive)).toPandas().sort_values(["frame", "offset"])
    assert (
        index.bundle.nunique() > 3 and index.frame.max() > 1 and index.offset.max() > 0
    )
    assert {path.name for path in (archive / "bundles").iterdir()} == set(index.bundle)
    for name, entries in index.groupby("bundle"):
        compressed = io.BytesIO((archive / "bundles" / name).read_bytes())
        reader = zstandard.ZstdDecompressor().stream_reader(
            compressed, read_across_frames=True
        )
        content = io.BytesIO(reader.read())
        for record_id, length in zip(entries.record_id, entries.length):
            record = content.read(length)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{record_id}>".encode() in record
        assert content.read() == b""


def test_reads_single_record_by_index_lookup(spark, archive):
    filtered_index = read_index(spark, str(archive)).where("page_id = '77'")
    [record] = read_warc(spark, str(archive), filtered_index).collect()
    assert record.payload.decode() == make_text(77, 50)


def test_corruption_is_detected_and_other_frames_remain_readable():
    builder = BundleBuilder(frame_bytes=12, level=3)
    assert [builder.add(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    corrupted = bytes(builder.finish()).replace(b"first", b"frost")
    reader = BundleReader(pa.BufferReader(corrupted))
    assert reader.frame(1) == b"third"
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(corrupted[:-1]))


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert write_warc(make_documents(spark, [], SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
