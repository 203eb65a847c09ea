"""Change detection for a landing folder whose population files are overwritten in place.

Spark's file stream source tracks files by path only, so it would miss overwrites. Here a file
version is identified by its modification time, size and last eight bytes (the gzip trailer, which
holds the content checksum). A scan reads nothing more than that from unchanged files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    left,
    length,
    lit,
    sha2,
    when,
)

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.functions.columns import alias_columns
from epilake.functions.measures import or_zero
from epilake.ingest.population_uploads import unpack_into_raw
from epilake.operators.age_bands import DEFAULT_YEAR
from epilake.operators.reshape import max_per_key, filter_not_null, union_all
from epilake.session import get_task_slots
from epilake.sources import uploads as packed
from epilake.sources.lake import COUNTRIES, PROCESSED_POPULATION, Lake
from epilake.sources.listing import list_files
from epilake.sources.scratch import materialize_and_measure, store
from epilake.sources.storage import Storage
from epilake.sources.task_files import TaskFolder
from epilake.streaming.layered_table import LayeredTable
from epilake.streaming.population import (
    AGE_SHARE_COLUMNS,
    build_country_profiles,
    rebuild_population,
)

_TRAILER_BYTES = 8
_VERSION_COLUMNS = ["landed_at", "size", "trailer"]
_LOG_SCHEMA = schemas.schema(
    look=schemas.INT,
    file=schemas.TEXT,
    file_name=schemas.TEXT,
    landed_at=schemas.UTC_TIME,
    size=schemas.LONG,
    trailer=schemas.BYTES,
    status=schemas.TEXT,
    snapshot_sha256=schemas.TEXT,
    processed_rows=schemas.LONG,
    share_total=schemas.SHARE_TOTAL,
)
_PROFILES_SCHEMA = schemas.schema(
    file_name=schemas.TEXT,
    look=schemas.INT,
    area_code=schemas.TEXT,
    **dict.fromkeys(AGE_SHARE_COLUMNS, schemas.SHARE_SUM),
)


@dataclass(frozen=True)
class LandingFolder:
    """Syncs a folder of gzipped population snapshots to a lake.

    Snapshots are keyed by basename, so a delivery may overwrite the previous file or arrive in its
    own subfolder. Deleting a file leaves its snapshot active.
    """

    folder: str
    lake: Lake
    year: int = DEFAULT_YEAR

    def look(self) -> DataFrame:
        """Scan for unseen file versions of any age, process them and return the full log.

        Scan results are persisted before anything else changes. After an interruption, the next
        call resumes the scan from the persisted copy, even if the files have since been overwritten.
        """
        self._finish_open_look()
        self._find_changes()
        self._finish_open_look()
        return self.log()

    def log(self) -> DataFrame:
        """Return one row per detected file version, with its scan ID (``look``) and ``status``.

        ``new``, ``replaced``  it became the first, or the next, snapshot for its file name
        ``damaged``            it is not a complete gzip stream
        ``superseded``         a newer snapshot with the same file name arrived at another path

        ``snapshot_sha256`` is the digest of the file name's active snapshot after the scan.
        ``processed_rows`` and ``share_total`` describe the processed population at that time.
        """
        paths = [self._path("log", scan_id) for scan_id in self._looks("finished")]
        return self.lake.spark.read.schema(_LOG_SCHEMA).parquet(*paths)

    def _find_changes(self) -> None:
        spark = self.lake.spark
        scan_id = len(self._looks("finished"))
        task_folder, files, _ = list_files(spark, self.folder)
        versions = files.repartition(get_task_slots(spark)).mapInArrow(
            partial(_add_trailers, task_folder),
            f"{files.schema.toDDL()}, trailer binary",
        )
        seen = max_per_key(self.log(), ["file"], ["look", *_VERSION_COLUMNS])
        unseen = versions.join(seen, ["file", *_VERSION_COLUMNS], "left_anti")
        changed, changed_count = materialize_and_measure(unseen, "versions", count("*"))
        if changed_count:
            uploads = packed.as_uploads(task_folder, changed).withColumn(
                "look", lit(scan_id)
            )
            store(uploads, self._path("found"))
            Storage(spark).touch(self._path("opened", f"{scan_id:08d}"))

    def _finish_open_look(self) -> None:
        spark = self.lake.spark
        for scan_id in sorted(
            set(self._looks("opened")) - set(self._looks("finished"))
        ):
            uploads = spark.read.parquet(self._path("found"))
            classified = _classify_versions(packed.inspect_uploads(uploads), self.log())
            classified, accepted_count = materialize_and_measure(
                classified, "versions", count_if(_is_new_or_replaced())
            )
            if accepted_count or not self.lake.holds(PROCESSED_POPULATION):
                self._apply(
                    uploads.join(
                        classified.filter(_is_new_or_replaced()), "file", "left_semi"
                    ),
                    scan_id,
                )
            share_sum = or_zero(F.sum(sum(map(or_zero, AGE_SHARE_COLUMNS))))
            row_count, share_total = (
                self.lake.read(PROCESSED_POPULATION).agg(count("*"), share_sum).first()
            )
            metrics = {
                "processed_rows": lit(row_count),
                "share_total": lit(share_total),
            }
            store(
                classified.withColumns(metrics).to(_LOG_SCHEMA),
                self._path("log", scan_id),
            )
            Storage(spark).touch(self._path("finished", scan_id))

    def _apply(self, snapshots: DataFrame, look: str) -> None:
        """Apply snapshots to the lake, storing profiles per file name to avoid reparsing others."""
        table = LayeredTable(
            self.lake.spark,
            self._path("profiles"),
            _PROFILES_SCHEMA,
            _get_latest_profiles,
        )
        snapshot_keys = snapshots.select("upload_id", "file_name", "look")
        profiles = snapshot_keys.join(
            build_country_profiles(snapshots, self.year), "upload_id", "left"
        )
        unpacked = unpack_into_raw(
            self.lake, snapshots.withColumn("raw_name", _raw_file_name())
        )
        run_in_parallel(
            self.lake.spark, [unpacked.count, partial(table.merge, profiles, look)]
        )
        rebuild_population(self.lake, table.read(), self.lake.read(COUNTRIES))

    def _looks(self, state: str) -> list[str]:
        return Storage(self.lake.spark).names(self._path(state))

    def _path(self, *segments: str) -> str:
        return self.lake.folder("checkpoints", "landing_folder", *segments)


def _add_trailers(
    folder: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_trailer(name: str) -> bytes:
        with folder.open(name) as file:
            return file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))

    for batch in batches:
        trailers = pa.array(map(read_trailer, batch["file"].to_pylist()), pa.binary())
        yield batch.append_column("trailer", trailers)


def _is_new_or_replaced() -> Column:
    return col("status").isin("new", "replaced")


def _classify_versions(inspected: DataFrame, log: DataFrame) -> DataFrame:
    """Add each version's ``status`` and the digest of its file name's snapshot after the scan."""
    sort_keys = ["landed_at", "file", "look", "snapshot_sha256"]
    active = max_per_key(log.filter(_is_new_or_replaced()), ["file_name"], ["look"])
    active = log.filter(_is_new_or_replaced()).join(active, ["file_name", "look"])
    readable = filter_not_null(inspected, "sha256").withColumnRenamed(
        "sha256", "snapshot_sha256"
    )
    # An overwrite replaces the snapshot from the same path even if its timestamp is older.
    candidates = union_all(
        active.join(readable, "file", "left_anti").select("file_name", *sort_keys),
        readable.select("file_name", *sort_keys),
        active.select("file_name", lit(True).alias("had_one")),
    )
    latest = max_per_key(
        candidates, ["file_name"], sort_keys, had_one=bool_or("had_one")
    )
    latest = latest.select(
        "file_name", "snapshot_sha256", "had_one", *alias_columns(winner="file")
    )
    status = (
        when(~col("readable"), "damaged")
        .when(col("winner") != col("file"), "superseded")
        .when(col("had_one"), "replaced")
        .otherwise("new")
    )
    return inspected.join(latest, "file_name", "left").withColumn("status", status)


def _raw_file_name() -> Column:
    """Strip ``.gz`` from the file name. Names without that suffix are hashed to avoid collisions."""
    name = col("file_name")
    hashed_name = concat(sha2(name, 256), lit(".txt"))
    return when(name.endswith(".gz"), left(name, length(name) - 3)).otherwise(
        hashed_name
    )


def _get_latest_profiles(rows: DataFrame) -> DataFrame:
    latest = max_per_key(rows, ["file_name"], ["look"])
    return rows.join(latest, ["file_name", "look"], "left_semi")
