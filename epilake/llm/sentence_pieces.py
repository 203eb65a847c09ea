"""Encode and decode documents with a SentencePiece model.

The sentencepiece library only loads the model and normalizes the text. Segmentation is done by
:mod:`epilake.llm.piece_lattice`, which indexes the words of a batch that the worker has not cached.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from epilake.functions.columns import quoted
from epilake.llm.common.arrays import (
    to_binary_array,
    iter_bounded_slices,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from epilake.llm.common.documents import normalize_id, select_id_and_text
from epilake.llm.common.word_memo import PROBE_TEXT, WordEncodingCache
from epilake.llm.common.workers import prepare_workers
from epilake.llm.piece_lattice import NO_PIECE, UNKNOWN, Lattice

_SPACE_MARKER = "▁"
_SLICE_BYTES = 2 << 20
_IDS_PER_CHUNK = 1 << 20
_ENCODED_SCHEMA = "doc_id long, ids array<int>, n_pieces long, round_trip boolean"


def encode_documents(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. It is false for a text that the
    model's normalization changes or that contains the space marker U+2581.

    The model must have byte fallback, and its file is only needed on the driver. Texts are not
    truncated; null and empty texts have no ids. Rows with null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    encode = partial(_encode, Path(model_path).read_bytes())
    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        encode, _ENCODED_SCHEMA
    )


def decode_documents(
    encoded_df: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row to ``doc_id`` and ``text``, which is empty for a null or empty id list.

    Control pieces are skipped, null and out-of-vocabulary ids decode to the model's unknown
    marker, and invalid UTF-8 is replaced with U+FFFD. Rows and columns are handled as in
    :func:`encode_documents`.
    """
    prepare_workers(encoded_df.sparkSession)
    model = Path(model_path).read_bytes()

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(ids.value_lengths().to_numpy(), _IDS_PER_CHUNK)
        return pa.concat_arrays(
            [_get_codec(model).decode(ids[row_slice]) for row_slice in slices]
        )

    ids = coalesce(col(quoted(ids_column)).cast("array<long>"), array())
    text = make_valid_utf8(decode(ids).cast("string"))
    return encoded_df.select(
        normalize_id(id_column).alias("doc_id"), text.alias("text")
    )


class PieceCodec:
    """SentencePiece encoder and decoder for a task's Arrow batches."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.int32(
            processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
        )
        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError("the SentencePiece model has no byte fallback")
        self._pieces, surfaces = {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._pieces[piece] = piece_id
        # The first piece of a text is decoded without the leading space added by normalization.
        initial_surfaces = list(surfaces)
        for piece_id in self._pieces.values():
            initial_surfaces[piece_id] = processor.decode([piece_id]).encode()
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array(list(map(bool, surfaces)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        return self._memo.encode(self._normalized(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        vocab_size = len(self._model)
        unk_id = self._model.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where((flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, unk_id)
        is_visible = self._is_visible[flat_ids]
        offsets = lengths_to_offsets(is_visible)[
            lengths_to_offsets(ids.value_lengths().to_numpy())
        ]
        flat_ids = flat_ids[is_visible]
        flat_ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = to_bytes_and_offsets(self._surfaces.take(flat_ids))
        return to_binary_array(data, piece_offsets[offsets])

    @cached_property
    def _memo(self) -> WordEncodingCache:
        scores = np.array(self._model.get_score(list(range(len(self._model)))))
        # BPE scores are integer ranks, whereas unigram scores are log probabilities.
        lattice = Lattice(
            self._pieces, scores, by_merges=np.array_equal(scores, scores.round())
        )
        cache = WordEncodingCache(partial(self._match, lattice), self._pieces)
        probe_ids = cache.encode(self._normalized(pa.array([PROBE_TEXT])))
        if probe_ids.to_pylist() != [self._model.encode(PROBE_TEXT)]:
            raise ValueError(
                "the SentencePiece model is neither plain BPE nor plain unigram"
            )
        return cache

    def _normalized(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        return pc.replace_substring(normalized, _SPACE_MARKER, " ")

    def _match(self, lattice: Lattice, texts: pa.Array) -> pa.ListArray:
        """Segment normalized texts into piece ids, using byte fallback for unknown characters."""
        data, offsets = to_bytes_and_offsets(texts)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        piece_ids = lattice.segment(code_points, np.searchsorted(char_starts, offsets))
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_starts] = piece_ids
        needs_fallback = np.repeat(
            piece_ids == UNKNOWN, np.diff(char_starts, append=len(data))
        )
        ids[needs_fallback] = self._byte_ids[data[needs_fallback]]
        return to_list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the codec, cached per Python worker and reused across its tasks."""
    return PieceCodec(model)


def _encode(
    model: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        codec = _get_codec(model)
        ids = codec.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_pieces": ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(
                    codec.decode(ids), batch["text"].cast(pa.binary())
                ),
            }
        )
