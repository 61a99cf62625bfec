"""Shuffle-free encoding and decoding of corpora with a SentencePiece BPE model.

Each task splits its texts between any two bytes that are never adjacent in a vocabulary piece, since no token can
span such a boundary. Most resulting chunks are words, and each distinct chunk is encoded once and cached.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from dataclasses import asdict
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.arrays import lengths_to_offsets
from candlemill.llm.frames import with_computed_columns
from candlemill.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    BacktrackingEncoder,
    PieceModel,
)
from candlemill.llm.texts import Texts

# Per-worker token id cache limits: maximum number of chunks, and maximum size of a cached chunk in bytes.
CACHED_CHUNKS, CACHED_CHUNK_BYTES = 1 << 18, 48
# The caches use most of the memory budgeted for a block's arrays, so each block is processed in slices.
SLICES_PER_BLOCK = 4

# Map each invalid UTF-8 byte to the Unicode replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def load_model(path: str) -> PieceModel:
    """Load a ``.model`` file. The file only needs to exist on the driver."""
    return PieceModel.parse(Path(path).read_bytes())


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Append ``ids``, the token ids of ``text``, matching SentencePiece exactly and without BOS or EOS ids.

    An existing ``ids`` column is replaced. Null or empty text yields an empty list. Rows are encoded independently,
    regardless of their other columns. Empty input returns an empty DataFrame.
    """
    tokenize = _broadcast_tokenizer(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        "text",
        lambda column: [tokenize(column)],
        "ids array<int>",
        SLICES_PER_BLOCK,
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Append ``decoded``, the text decoded from ``ids``, matching SentencePiece exactly.

    An existing ``decoded`` column is replaced. A null or empty list yields an empty string, and null or
    out-of-vocabulary ids decode as the unknown piece. Empty input returns an empty DataFrame.
    """
    decoder = BatchDecoder(model)
    return with_computed_columns(
        encoded,
        "ids",
        lambda column: [decoder.decode(column)],
        "decoded string",
        SLICES_PER_BLOCK,
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass.

    Two passes in one task would chain two Python workers, which transfers all ids three times and can fill
    a worker's socket buffers in both directions at once.
    """
    tokenize = _broadcast_tokenizer(docs.sparkSession, model)
    decoder = BatchDecoder(model)

    def encode_and_decode(column):
        ids = tokenize(column)
        return [ids, decoder.decode(ids)]

    return with_computed_columns(
        docs,
        "text",
        encode_and_decode,
        "ids array<int>, decoded string",
        SLICES_PER_BLOCK,
    )


def _broadcast_tokenizer(
    spark: SparkSession, model: PieceModel
) -> Callable[[pa.Array], pa.Array]:
    """Broadcast the model and return a function that tokenizes an Arrow column.

    Workers retain broadcast values between tasks, so the encoder stored there is reused along with its cache.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": asdict(model)})

    def tokenize(column):
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = BatchEncoder(PieceModel(**worker_state["model"]))
        return worker_state["encoder"].encode(column)

    return tokenize


class BatchEncoder:
    """Encodes Arrow text columns into token ids."""

    def __init__(self, model: PieceModel) -> None:
        self.dummy_prefix = model.dummy_prefix
        self.encoder = BacktrackingEncoder(model)
        # Caching a bound method would create a reference cycle that holds worker memory long after the job ends.
        self.remembered = lru_cache(CACHED_CHUNKS)(
            partial(_encode_packed_ids, self.encoder)
        )
        # Indexed by [second byte, first byte]. Never split before a UTF-8 continuation byte.
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.encoder.scores), np.uint8
        )
        self.may_cut[piece_bytes[1:], piece_bytes[:-1]] = False

    def encode(self, column: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        texts = Texts.of(pc.replace_substring(column, SPACE_SYMBOL, " "))
        if self.dummy_prefix:
            non_empty = np.diff(texts.bounds) > 0
            texts = Texts(
                np.insert(texts.data, texts.bounds[:-1][non_empty], ord(" ")),
                texts.bounds + lengths_to_offsets(non_empty),
            )
        splits = np.zeros(len(texts.data) + 1, bool)
        splits[1:-1] = self.may_cut.ravel()[
            texts.data[1:].astype(np.uint16) << 8 | texts.data[:-1]
        ]
        splits[texts.bounds] = True
        splits = np.flatnonzero(splits)

        chunks = Texts(texts.data, splits).to_arrow().dictionary_encode()
        encoded_chunks = [
            (
                self.remembered(chunk)
                if len(chunk) <= CACHED_CHUNK_BYTES
                else _encode_packed_ids(self.encoder, chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids = Texts.of(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        ids = packed_ids.data.view(np.int32)
        offsets = (
            packed_ids.bounds[np.searchsorted(splits, texts.bounds)] // ids.itemsize
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _encode_packed_ids(encoder: BacktrackingEncoder, chunk: bytes) -> bytes:
    return array("i", encoder.encode(_decode_utf8_lossy(chunk))).tobytes()


class BatchDecoder:
    """Decodes Arrow columns of token id lists into text."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        unprefixed = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.dummy_prefix
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self.size = len(surfaces)
        self.unknown = model.kinds.index(UNKNOWN)
        self.surfaces = pa.array(surfaces + unprefixed, pa.large_binary())
        self.visible = np.array(model.kinds) != CONTROL

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each id list, stripping the dummy prefix from its first non-control piece."""
        offsets = lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(column).fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown).astype(
            np.int32
        )
        is_visible = self.visible[ids]
        visible_idx = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[first_visible_idx[first_visible_idx < offsets[1:]]] += self.size
        # Split at control pieces so that the bytes on either side never combine into one character.
        pieces = Texts.of(self.surfaces.take(ids))
        splits = np.union1d(offsets, np.flatnonzero(~is_visible))
        decoded = Texts.of(
            _cast_to_strings(Texts(pieces.data, pieces.bounds[splits]).to_arrow())
        )
        return (
            Texts(decoded.data, decoded.bounds[np.searchsorted(splits, offsets)])
            .to_arrow()
            .cast(pa.string())
        )


def _cast_to_strings(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [_decode_utf8_lossy(segment) for segment in segments.to_pylist()],
            pa.large_string(),
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
