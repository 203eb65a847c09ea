"""Tests for manifest and upload ingestion. All hosts, pages and corrupt data are synthetic."""

import hashlib
import http.client
import io
import json
import ssl
import urllib.request
from collections import Counter
from itertools import groupby, pairwise
from types import SimpleNamespace

import pytest

from epilake.ingest.manifest_files import ingest_manifest
from epilake.ingest.population_uploads import ingest_uploads, diff_uploads
from epilake.sources.hosts import HttpHosts, RecordedHosts, secure_opener
from epilake.sources.manifest import write_manifest
from epilake.sources.tables import Tables
from epilake.sources.uploads import cells, read_landing_folder
from tests.odd_rows import HOST, make_population_file
from tests.support import (
    assert_rows_equal,
    at,
    read_files,
    make_df,
    write_files,
    get_modification_times,
)
from tests.uploads import extract_2019_cells, load_readable_uploads

RESPONSE_BODY = b"a,b\r\n\xff,2"


def answer(
    status: int, body: bytes = b"", header: str = "", length: int | None = None
) -> bytes:
    head = (
        f"HTTP/1.1 {status} -\r\n{header}Content-Length: {length or len(body)}\r\n\r\n"
    )
    return head.encode() + body


# Responses for each path, in request order. The last one repeats for any further requests.
SCRIPTED_RESPONSES = {
    "/plain.csv": [answer(200, RESPONSE_BODY)],
    "/caf%C3%A9%20x.csv": [answer(200, RESPONSE_BODY)],
    "/busy.csv": [answer(503), b"", answer(200, RESPONSE_BODY)],
    "/moved.csv": [answer(302, header="Location: /plain.csv\r\n")],
    "/unsafe.csv": [answer(302, header="Location: http://plain.invalid/plain.csv\r\n")],
    "/gone.csv": [answer(404), answer(200, RESPONSE_BODY)],
    "/cut.csv": [answer(200, RESPONSE_BODY, length=999)],
    "/page.csv": [answer(200, b"\n <html>")],
}


class FakeHttpsHost(urllib.request.BaseHandler):
    """HTTPS handler that returns scripted responses without opening a connection."""

    handler_order = 0

    def __init__(self):
        self.requests = Counter()

    def https_open(self, request):
        responses = SCRIPTED_RESPONSES[request.selector]
        raw_response = responses[
            min(self.requests[request.selector], len(responses) - 1)
        ]
        self.requests[request.selector] += 1
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda _: io.BytesIO(raw_response))
        )
        response.begin()
        return response


def scripted_opener() -> urllib.request.OpenerDirector:
    opener = secure_opener()
    opener.add_handler(FakeHttpsHost())
    return opener


def test_downloads_retry_follow_redirects_and_reject_invalid_sources(
    lake, lake_root, tmp_path
):
    write_files(tmp_path, {"local.csv": "on the executor's disk"})
    expected = dict.fromkeys(
        ["plain.csv", "café x.csv", "busy.csv", "moved.csv"], "landed"
    )
    expected |= dict.fromkeys(["unsafe.csv", "gone.csv", "cut.csv"], "unavailable")
    expected |= {"page.csv": "html"}
    entries = [{"sourceRelativeURL": name, "sinkFileName": name} for name in expected]
    local_entry = {"sourceRelativeURL": "local.csv", "sinkFileName": "local.csv"}
    entries.append({"sourceBaseURL": tmp_path.as_uri(), **local_entry})
    write_files(lake_root, {"configs/manifest.json": json.dumps(entries)})

    hosts = HttpHosts(first_pause_seconds=0, make_opener=scripted_opener)
    report = ingest_manifest(lake, lake.manifest, HOST, hosts).collect()

    statuses = {row.sink_file_name: row.status for row in report}
    assert statuses == expected | {"local.csv": "unavailable"}
    landed_names = [name for name, status in expected.items() if status == "landed"]
    assert read_files(lake_root / "raw") == dict.fromkeys(landed_names, RESPONSE_BODY)
    file_metadata = {(row.size_bytes, row.sha256) for row in report}
    assert file_metadata == {
        (len(RESPONSE_BODY), hashlib.sha256(RESPONSE_BODY).hexdigest()),
        (None, None),
    }
    log_df = lake.spark.read.parquet(lake.folder("logs", "manifest"))
    errors = dict(log_df.select("sink_file_name", "error").collect())
    assert (errors["gone.csv"], errors["unsafe.csv"]) == ("HTTP 404", "HTTP 302")


def test_client_verifies_tls_certificates():
    handlers = secure_opener().handlers
    (context,) = [
        h._context for h in handlers if isinstance(h, urllib.request.HTTPSHandler)
    ]
    assert context.verify_mode == ssl.CERT_REQUIRED and context.check_hostname


def test_rerun_writes_only_missing_or_changed_files(odd, lake, lake_root):
    write_manifest(odd.manifest, lake.manifest)
    hosts = RecordedHosts(odd.responses)
    raw_dir = lake_root / "raw"
    report = ingest_manifest(lake, lake.manifest, HOST, hosts).collect()
    bodies = {row.url: row.body for row in odd.responses.collect()}
    expected = {
        r.sink_file_name: bodies[r.url].encode() for r in report if r.status == "landed"
    }
    assert read_files(raw_dir) == expected

    write_files(raw_dir, {"testing/1.csv": "stale"})
    mtimes_before = get_modification_times(raw_dir)
    assert_rows_equal(ingest_manifest(lake, lake.manifest, HOST, hosts), report)
    assert read_files(raw_dir) == expected
    rewritten_paths = [
        path
        for path, mtime in get_modification_times(raw_dir).items()
        if mtime != mtimes_before[path]
    ]
    assert rewritten_paths == [raw_dir / "testing/1.csv"]


def test_invalid_sink_name_does_not_block_other_files(spark, lake, lake_root):
    sinks = ["a", "a", "a/b.csv", "é" * 128, "nul\0"]
    entries = [(entry_id, None, "f", sink) for entry_id, sink in enumerate(sinks)]
    write_manifest(make_df(spark, "file_manifest", entries), lake.manifest)
    hosts = RecordedHosts(
        make_df(spark, "source_files", [(f"{HOST}/f", 200, None, "data")])
    )
    report_df = ingest_manifest(lake, lake.manifest, HOST, hosts).orderBy("entry_id")
    assert [row.status for row in report_df.collect()] == [
        "landed" if sink == "a/b.csv" else "bad_sink" for sink in sinks
    ]
    assert read_files(lake_root / "raw") == {"a/b.csv": b"data"}


def test_latest_readable_upload_per_file_name_lands_unchanged(
    spark, tables_dir, lake, lake_root
):
    tables = Tables(spark, tables_dir)
    decompressed = {
        upload.upload_id: data for upload, data in load_readable_uploads(tables)
    }
    raw_names = {
        u.upload_id: u.file_name.removesuffix(".gz") for u in tables.uploads.collect()
    }
    latest_ids = {raw_names[upload_id]: upload_id for upload_id in decompressed}
    expected = [(i, name, "damaged", None, None, None) for i, name in raw_names.items()]
    expected = [row for row in expected if row[0] not in decompressed]
    for upload_id, data in decompressed.items():
        header, *lines = data.decode().split("\n")
        status = "landed" if upload_id in latest_ids.values() else "superseded"
        file_metadata = (len(data), header, sum(map(bool, lines)))
        expected.append((upload_id, raw_names[upload_id], status, *file_metadata))

    assert_rows_equal(ingest_uploads(lake, tables.uploads), expected)

    landed_files = read_files(lake_root / "raw")
    assert sorted(landed_files.values()) == sorted(
        decompressed[i] for i in latest_ids.values()
    )
    assert all(name.startswith("population/") for name in landed_files)
    mtimes_before = get_modification_times(lake_root / "raw")
    ingest_uploads(lake, tables.uploads)
    assert get_modification_times(lake_root / "raw") == mtimes_before


def test_diff_uploads_matches_full_snapshot_comparison(spark, tables_dir):
    tables, expected = Tables(spark, tables_dir), []
    sorted_uploads = sorted(
        load_readable_uploads(tables), key=lambda item: item[0].file_name
    )
    for name, uploads in groupby(sorted_uploads, key=lambda item: item[0].file_name):
        snapshots = [
            (
                upload.upload_id,
                {
                    key: (text or "").strip(" ")
                    for key, text in extract_2019_cells(data)
                },
            )
            for upload, data in uploads
        ]
        for (old_id, old), (new_id, new) in pairwise(snapshots):
            for key in {key for key, _ in old.items() ^ new.items()}:
                change_type = (
                    "added"
                    if key not in old
                    else "changed" if key in new else "removed"
                )
                expected.append(
                    (new_id, key, old_id, name, change_type, old.get(key), new.get(key))
                )
    assert_rows_equal(diff_uploads(tables.uploads), expected)


@pytest.mark.parametrize("lines", [0, 3_000])
def test_large_upload_preserves_line_numbers_across_blocks(spark, lines):
    content = make_population_file(
        [f"key {n}\t{'é' * 600}\t{n}" for n in range(2, lines + 2)]
    )
    upload_df = make_df(
        spark, "population_uploads", [(1, "a.gz", at("2021-01-01"), content)]
    )
    actual_df = cells(upload_df, 2019).select("line_number", "cell_key", "value")
    assert_rows_equal(actual_df, [(n, f"key {n}", str(n)) for n in range(2, lines + 2)])


def test_landing_files_are_decompressed_and_readable_by_year(spark, lake, tmp_path):
    content = make_population_file(["PC_Y0_14,XA\t15.6 p\t1 "], ("2019 ", "2018 "))
    write_files(
        tmp_path / "landing", {"monday/a.tsv.gz": content, "b.tsv.gz": b"not gzip"}
    )
    report_df = ingest_uploads(
        lake, read_landing_folder(spark, str(tmp_path / "landing"))
    )
    assert_rows_equal(
        report_df.select("raw_name", "status"),
        [("a.tsv", "landed"), ("b.tsv", "damaged")],
    )
    assert_rows_equal(
        lake.read_population([2019, 2020]), [("PC_Y0_14,XA", "15.6 p", None)]
    )
