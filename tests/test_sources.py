"""Round-trip and edge-case tests for file readers and writers."""

import gzip
import json
from itertools import product
from pathlib import Path

import pytest

from epilake import schemas
from epilake.session import session_settings
from epilake.sources import delimited, delivered, scratch
from epilake.sources import lake as datasets
from epilake.sources.lake import Lake
from epilake.sources.manifest import read_manifest, write_manifest
from epilake.sources.storage import validate_path_segment
from epilake.sources.task_files import TaskFolder, InvalidFileNameError
from tests.support import assert_rows_equal, read_files, write_files


def test_input_datasets_round_trip_through_lake(odd, lake_root):
    restored = odd.restore(str(lake_root))
    original = odd.mount(str(lake_root))
    for dataset in datasets.INPUTS:
        assert_rows_equal(restored.read(dataset), original.read(dataset).collect())


def test_population_restore_preserves_nonstandard_headers(odd, lake_root):
    odd.restore(str(lake_root), datasets.RAW_POPULATION)
    (file,) = (lake_root / "raw" / "population").glob("*.csv")
    assert file.read_text().startswith("indic_de,geo\\time\t2015 \t2016 \t")


def test_gzip_with_custom_delimiter_round_trip(spark, odd, tmp_path):
    df = odd.hospital.drop("landed_at")
    folder = str(tmp_path / "out")
    delimited.write_folder(df, folder, delimiter="|", compression="gzip")
    assert_rows_equal(delimited.read_folder(spark, folder, delimiter="|"), df.collect())


def test_special_characters_round_trip(spark, tmp_path):
    special_chars = [
        '"',
        "\\",
        ",",
        "\t",
        "\r",
        "\n",
        " ",
        "#",
        "\0",
        "\ufeff",
        "é",
        "",
    ]
    texts = [None, *sorted(set(map("".join, product(special_chars, repeat=3))))]
    df = spark.createDataFrame(
        [(text, "between", text) for text in texts], ["a", "b", "c"]
    )
    delimited.write_folder(df, str(tmp_path))
    assert_rows_equal(
        delimited.read_folder(spark, str(tmp_path), df.schema), df.collect()
    )


def test_schema_is_applied_by_position_and_ignores_extra_columns(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "x,y,z\n1,2021-01-05,more\nbad,2021-01-06,more\n"})
    schema = schemas.schema(number=schemas.INT, text=schemas.TEXT)
    actual_df = delimited.read_folder(spark, str(tmp_path), schema)
    assert_rows_equal(actual_df, [(1, "2021-01-05"), (None, "2021-01-06")])


@pytest.mark.parametrize("split_bytes", ["23", "700", "128m"])
def test_read_by_header_resolves_columns_per_file(spark, tmp_path, split_bytes):
    write_files(
        tmp_path,
        {
            "long.csv": "a,b\n" + "".join(f"{n},x\n" for n in range(500)) + "a,b\n",
            "swapped.csv": '\ufeff\r\n\r\nb,a,b\r\n"1,\\"2",3,4\r\n\r\n5',
            "deeper/other.csv.gz": gzip.compress(b"c,a\n6, 7 ,8\n"),
            "header.csv": "\ufeffa,b",
            "empty.csv": "",
            "one line.json": str(list(range(3000))),
            "lone return.csv": "a,b\n3,4\r",
        },
    )
    expected = [(str(n), "x") for n in range(500)]
    expected += [("a", "b"), ("3", '1,"2'), (None, "5"), (" 7 ", None), ("3", "4\r")]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual_df = delivered.read_by_header(spark, str(tmp_path), {"a": "a", "b": "b"})
        assert_rows_equal(actual_df.select("a", "b"), expected)


@pytest.mark.parametrize("split_bytes", ["1", "2", "5"])
def test_split_boundaries_do_not_drop_or_duplicate_lines(spark, tmp_path, split_bytes):
    write_files(tmp_path, {"a.csv": "\ufeff\na\r\n1\r\n\na\né\n333"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual_df = delivered.read_by_header(spark, str(tmp_path), {"a": "a"})
        assert_rows_equal(actual_df.select("a"), [("1",), ("a",), ("é",), ("333",)])


def test_delivered_files_are_read_regardless_of_file_name(spark, tmp_path):
    names = [
        "_b.csv",
        ".c.csv",
        "_late/d.csv",
        "e.csv.gz",
        "10:00.csv",
        "[f]{g}*%20?",
        "_SUCCESS",
    ]
    write_files(tmp_path, {name: f"name\n{name}" for name in names})
    write_files(tmp_path, {"packed.csv": gzip.compress(b"name\npacked.csv")})
    actual_df = delivered.read_by_header(spark, str(tmp_path), {"name": "name"})
    assert_rows_equal(
        actual_df.select("file", "name"),
        [(name, name) for name in [*names, "packed.csv"]],
    )


def test_spark_metadata_and_temporary_files_are_ignored(spark, tmp_path):
    delimited.write_folder(spark.range(3), str(tmp_path))
    write_files(tmp_path, {"_temporary/0/_temporary/attempt_1/part-0.csv": "id\n9"})
    actual_df = delivered.read_by_position(
        spark, str(tmp_path), schemas.schema(id=schemas.LONG)
    )
    assert_rows_equal(actual_df.select("id"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("as_array", [True, False], ids=["array", "lines"])
def test_manifest_entries_are_numbered_in_list_order(spark, tmp_path, as_array):
    entries = [
        {"sourceRelativeURL": f"{n}.csv", "sinkFileName": f"é/{n}"}
        for n in range(1, 60)
    ]
    text = (
        json.dumps(entries, indent=1)
        if as_array
        else "\n".join(map(json.dumps, entries))
    )
    write_files(tmp_path, {"manifest.json": f"\n {text}"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual_df = read_manifest(spark, str(tmp_path / "manifest.json"))
        assert_rows_equal(
            actual_df, [(n, None, f"{n}.csv", f"é/{n}") for n in range(1, 60)]
        )


def test_manifest_round_trip(spark, odd, tmp_path):
    write_manifest(odd.manifest, str(tmp_path / "manifest"))
    assert_rows_equal(
        read_manifest(spark, str(tmp_path / "manifest")), odd.manifest.collect()
    )


def test_malformed_manifest_raises_instead_of_dropping_entries(spark, tmp_path):
    write_files(tmp_path, {"manifest.json": '{"sinkFileName": "a"}\n{"sinkFileName": '})
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_manifest(spark, str(tmp_path / "manifest.json")).collect()


def test_lake_supports_one_storage_container_per_zone(spark):
    lake = Lake(spark, "store://{zone}@account/")
    assert lake.path(datasets.RAW_TESTING) == "store://raw@account/testing"
    assert lake.incoming == "store://raw@account/_incoming"


def test_interrupted_write_preserves_existing_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise ConnectionError

    folder = TaskFolder((tmp_path / "raw").as_uri(), (tmp_path / "work").as_uri())
    folder.write("a/b.csv", [b"old"])
    with pytest.raises(ConnectionError):
        folder.write("a/b.csv", yield_chunk_then_fail())
    assert read_files(tmp_path / "raw") == {"a/b.csv": b"old"}


@pytest.mark.parametrize("name", ["a", "a/b.csv/c", "x" * 300, "nul\0"], ids=range(4))
def test_unwritable_names_raise_invalid_file_name_error(tmp_path, name):
    folder = TaskFolder((tmp_path / "raw").as_uri(), (tmp_path / "work").as_uri())
    folder.write("a/b.csv", [b"old"])
    with pytest.raises(InvalidFileNameError):
        folder.write(name, [b"new"])


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    shared = spark.conf.get(
        scratch.SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    first = scratch.create_scratch_folder(spark, "a")
    second = scratch.create_scratch_folder(spark, "a")
    assert first != second and Path(first).parent == Path(shared)


def test_create_scratch_folder_raises_on_cluster_without_shared_folder(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(spark, "a")


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_validate_path_segment_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        validate_path_segment(name)
