"""Tests that each landing file version is processed exactly once. Corrupt files are synthetic."""

import gzip
import hashlib
import os

import pytest

from epilake.sources.lake import PROCESSED_POPULATION
from epilake.streaming import landing_folder
from epilake.streaming.landing_folder import LandingFolder
from tests.odd_rows import make_population_file
from tests.support import (
    assert_rows_equal,
    at,
    read_files,
    write_files,
    get_modification_times,
)


@pytest.fixture
def watcher(small_lake, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(str(tmp_path / "landing"), small_lake)


@pytest.fixture
def upload(tmp_path):
    def write_upload(
        name: str, content: bytes, modified_at: str = "2021-03-11"
    ) -> None:
        write_files(tmp_path / "landing", {name: content})
        os.utime(tmp_path / "landing" / name, (0, at(modified_at).timestamp()))

    return write_upload


def make_snapshot(country_code: str, share: int) -> bytes:
    return make_population_file([f"PC_Y0_14,{country_code}\t0\t{share}"])


def outcomes(log_df) -> list[tuple]:
    return log_df.select(
        "look", "file", "status", "processed_rows", "share_total"
    ).collect()


def test_overwritten_and_backdated_files_are_each_processed_once(
    watcher, upload, lake_root
):
    assert watcher.look().isEmpty()
    upload("a.tsv.gz", make_snapshot("XA", 5))
    watcher.look()
    assert len(make_snapshot("XA", 5)) == len(make_snapshot("XA", 6))
    upload("a.tsv.gz", make_snapshot("XA", 6))
    upload("_late:1.tsv.gz", make_snapshot("XB", 10), modified_at="2021-03-01")
    expected = [
        (0, "a.tsv.gz", "new", 1, 5),
        (1, "a.tsv.gz", "replaced", 2, 16),
        (1, "_late:1.tsv.gz", "new", 2, 16),
    ]
    assert_rows_equal(outcomes(watcher.look()), expected)
    assert read_files(lake_root / "raw")["population/a.tsv"] == gzip.decompress(
        make_snapshot("XA", 6)
    )
    mtimes_before = get_modification_times(lake_root)
    assert_rows_equal(outcomes(watcher.look()), expected)
    assert get_modification_times(lake_root) == mtimes_before


def test_corrupt_or_superseded_version_does_not_replace_current_snapshot(
    watcher, upload
):
    upload("a.gz", make_snapshot("XA", 5))
    upload("b.gz", b"")
    watcher.look()
    upload("a.gz", make_snapshot("XA", 6)[:-3])
    upload("february/a.gz", make_snapshot("XA", 7), modified_at="2021-02-01")
    digest = hashlib.sha256(gzip.decompress(make_snapshot("XA", 5))).hexdigest()
    expected = [
        ("a.gz", "new", digest, 5),
        ("b.gz", "damaged", None, 5),
        ("a.gz", "damaged", digest, 5),
        ("february/a.gz", "superseded", digest, 5),
    ]
    assert_rows_equal(
        watcher.look().select("file", "status", "snapshot_sha256", "share_total"),
        expected,
    )


def test_interrupted_poll_resumes_after_source_file_is_overwritten(
    watcher, upload, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    upload("a.gz", make_snapshot("XA", 5))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(landing_folder, "rebuild_population", raise_connection_error)
        watcher.look()
    upload("a.gz", make_snapshot("XC", 7), modified_at="2020-01-01")
    assert_rows_equal(
        outcomes(watcher.look()),
        [(0, "a.gz", "new", 1, 5), (1, "a.gz", "replaced", 1, 7)],
    )
    assert_rows_equal(
        watcher.lake.read(PROCESSED_POPULATION).select("country"), [("Gamma",)]
    )
