"""Read and write token ids as binary shards with Elias-Fano encoded document boundaries.

A folder contains ``shards/*.tokens`` and a Parquet ``manifest``. Sorted by name, the shards form
one array of token ids in ascending ``doc_id`` order. Each shard has this little-endian layout:

* the token ids, two bytes each if the vocabulary fits and four otherwise, ready to be memory-mapped;
* the document offsets, from 0 to the token count, Elias-Fano encoded;
* the document ids minus the first id, also Elias-Fano encoded. Documents with a null id come first
  in the shard and are omitted from this index;
* a footer: bytes per token id, token count, first document id, both index sizes, and magic bytes.

Shard writes are atomic and idempotent: a retried task writes the same bytes under the same name.
The manifest is committed last, and readers open only the shards it lists.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from epilake.llm import elias_fano
from epilake.llm.common.arrays import (
    to_binary_array,
    iter_bounded_slices,
    lengths_to_offsets,
)
from epilake.llm.common.documents import select_id_and_text
from epilake.llm.common.numbering import with_range_offsets
from epilake.llm.common.workers import prepare_workers
from epilake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from epilake.session import get_shuffle_partitions
from epilake.sources.storage import Storage
from epilake.sources.task_files import TaskFolder, make_task_folder

IDS_PER_SHARD = 1 << 28

_MAGIC = b"EFTOKEN1"
_FOOTER = struct.Struct("<BQqQQ8s")
_MAX_DOCUMENTS_PER_SHARD = 1 << 20
_DOCUMENTS_PER_SELECT = 1 << 13
_IDS_PER_READ = 1 << 21
_MANIFEST_SCHEMA = (
    "name string, range int, start_in_range long, n_documents long, n_ids long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Encode all documents into a new or empty ``folder``, in shards of about ``shard_ids`` tokens.

    A null or empty text encodes to just the end-of-document id, and a document is never split
    across shards. Null ids sort first. Rows with duplicate ids are all written, ordered by text
    hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if Storage(spark).names(folder):
        raise FileExistsError(f"{folder} is not empty")
    id_type = np.dtype("<u2") if encoder.largest_id() < 1 << 16 else TOKEN_ID_DTYPE
    write_partition = partial(
        _write_range, encoder, _get_shard_folder(spark, folder), id_type, shard_ids
    )
    # Including the text hash lets range partitioning split a skewed id across partitions.
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = select_id_and_text(
        docs, id_column, text_column
    ).repartitionByRange(*sort_keys)
    manifest = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    start = (col("range_start") + col("start_in_range")).alias("start")
    shards = with_range_offsets(manifest, col("n_ids")).select("name", start)
    read_partition = partial(_read_shards, _get_shard_folder(spark, folder))
    return shards.repartition(get_shuffle_partitions(spark), "name").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenShard:
    """Random-access reader for the documents of an open shard, in a Spark task or training job."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a token shard, or one that was cut off")
        itemsize, n_ids, self._first_doc_id, offset_bytes, doc_id_bytes, _ = (
            _FOOTER.unpack(footer)
        )
        self._id_type = np.dtype(f"<u{itemsize}")
        self._offsets = elias_fano.EliasFano(
            file.read_at(offset_bytes, n_ids * itemsize)
        )
        self._doc_ids = elias_fano.EliasFano(
            file.read_at(doc_id_bytes, n_ids * itemsize + offset_bytes)
        )

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number``."""
        return self.ids(*self.offsets(number, number + 1))

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, end)`` and the last one's end offset."""
        return self._offsets.select(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ``doc_id`` of each document in ``[start, end)``."""
        ranks = np.arange(start, end) - (len(self) - len(self._doc_ids))
        non_null_ids = (
            self._doc_ids.select(ranks[ranks >= 0]).view(np.int64) + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(ranks) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the shard's token ids at offsets ``[start, end)``."""
        itemsize = self._id_type.itemsize
        buffer = self._file.read_at((end - start) * itemsize, start * itemsize)
        return np.frombuffer(buffer, self._id_type)


class _ShardWriter:
    """Streaming serializer for one shard of encoded documents. Keeps only its index in memory."""

    def __init__(self, id_type: np.dtype, shard_ids: int):
        self._id_type = id_type
        self._shard_ids = shard_ids
        self.n_documents = self.n_ids = 0

    def chunks(
        self, encoded_batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]
    ) -> Iterator[bytes]:
        """Yield the shard's bytes, consuming ``encoded_batches`` until the shard is full."""
        doc_id_chunks, lengths = [], []
        for doc_ids, ids, offsets in encoded_batches:
            yield ids.astype(self._id_type).tobytes()
            doc_id_chunks.append(doc_ids.drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            self.n_documents += len(doc_ids)
            self.n_ids += len(ids)
            if (
                self.n_ids >= self._shard_ids
                or self.n_documents >= _MAX_DOCUMENTS_PER_SHARD
            ):
                break
        non_null_ids = np.concatenate(doc_id_chunks)
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        indexes = [
            lengths_to_offsets(np.concatenate(lengths)),
            (non_null_ids - first_doc_id).view(np.uint64),
        ]
        indexes = [elias_fano.encode(values) for values in indexes]
        yield from indexes
        yield _FOOTER.pack(
            self._id_type.itemsize, self.n_ids, first_doc_id, *map(len, indexes), _MAGIC
        )


def _get_shard_folder(spark: SparkSession, folder: str) -> TaskFolder:
    prepare_workers(spark)
    return make_task_folder(spark, f"{folder}/shards", f"{folder}/_unfinished")


def _write_range(
    encoder: DocumentEncoder,
    folder: TaskFolder,
    id_type: np.dtype,
    shard_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    start = 0
    encoded_batches = encoder.encode(batches)
    for shard_idx, first_batch in enumerate(encoded_batches):
        filename = f"{partition_id:08d}-{shard_idx:06d}.tokens"
        writer = _ShardWriter(id_type, shard_ids)
        folder.write(filename, writer.chunks(chain([first_batch], encoded_batches)))
        yield pa.record_batch(
            {
                "name": [filename],
                "range": pa.array([partition_id], pa.int32()),
                "start_in_range": [start],
                "n_documents": [writer.n_documents],
                "n_ids": [writer.n_ids],
            }
        )
        start += writer.n_ids


def _read_shards(
    folder: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["name"]) as file:
            yield from _read_shard_documents(TokenShard(file), entry["start"])


def _read_shard_documents(
    shard: TokenShard, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(shard), _DOCUMENTS_PER_SELECT):
        end = min(start + _DOCUMENTS_PER_SELECT, len(shard))
        doc_ids = shard.doc_ids(start, end)
        all_offsets = shard.offsets(start, end)
        for row_slice in iter_bounded_slices(np.diff(all_offsets), _IDS_PER_READ):
            offsets = all_offsets[row_slice.start : row_slice.stop + 1]
            ids = shard.ids(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets - offsets[0]),
                }
            )
