"""SentencePiece encoding and decoding for DataFrames, matching the output of the `sentencepiece` library.

The library is only used to load the model file. Texts are split into segments at boundaries that no piece
can span, each distinct segment in a chunk is encoded once by a `PrefixTable`, and Arrow reassembles the ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallyweir.functions.columns import column
from tallyweir.llm.batches import map_chunks, sanitize_text
from tallyweir.llm.prefix_table import PrefixTable
from tallyweir.llm.runs import (
    lengths_to_bounds,
    byte_runs,
    ranges,
    to_binaries,
    to_lists,
)

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_SEGMENT_CACHE_SIZE = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 48
# Texts that encode differently under any other normaliser, whitespace rule or model type.
_PROBE_TEXTS = ("  Ａ  ﬁ é\t1234 ", "unbelievably\nretokenizing thththeen")

# Sentinel bytes that never occur in UTF-8. `_CONTROL` marks a control token, which ends a run of byte pieces.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDCFF: None
}


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no normalisation other than a dummy prefix space."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    begin_id: int
    end_id: int
    surfaces: pa.Array
    _stretches: dict[str, bytes] = field(default_factory=dict, init=False, repr=False)

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a model from a local file. Raises `ValueError` if the model type is unsupported."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        ids, scores, surfaces = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_control(token_id):
                surfaces.append(_CONTROL)
            elif processor.is_unknown(token_id):
                surfaces.append(_UNKNOWN_SURFACE.encode())
            elif processor.is_byte(token_id):
                surfaces.append(
                    bytes([byte_ids.index(token_id)]).replace(_CONTROL, _INVALID)
                )
            else:
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
                surfaces.append(piece.encode())
        model = PieceModel(
            ids,
            scores,
            byte_ids,
            processor.bos_id(),
            processor.eos_id(),
            pa.array(surfaces),
        )
        if replace(model).encode(
            pa.array(_PROBE_TEXTS), framed=False
        ).to_pylist() != processor.encode(list(_PROBE_TEXTS)):
            raise ValueError(f"{path} is not a BPE model that leaves texts as they are")
        return model

    def encode(self, texts: pa.Array, framed: bool = True) -> pa.ListArray:
        """Encode each text as token ids, adding the BOS and EOS ids if `framed` is true."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, text_bounds = byte_runs(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)

        segments = (
            to_binaries(data, segment_bounds).view(pa.string()).dictionary_encode()
        )
        encoded = self._encode_stretches(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, byte_bounds = byte_runs(pa.array(encoded, pa.binary()))
        segment_indices = segments.indices.to_numpy()
        id_bounds = byte_bounds // np.int32().itemsize
        lengths = np.diff(id_bounds)[segment_indices]
        ids = packed.view(np.int32)[ranges(id_bounds[segment_indices], lengths)]
        bounds = lengths_to_bounds(lengths)[
            np.searchsorted(segment_bounds, text_bounds)
        ]
        if framed:
            ids = np.insert(
                ids,
                np.repeat(bounds, 2)[1:-1],
                np.tile([self.begin_id, self.end_id], len(texts)),
            )
            bounds = bounds + 2 * np.arange(len(bounds))
        return to_lists(ids, bounds)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Returns null for a list that is null or contains a null or out-of-range id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        is_invalid = (ids < 0) | (ids >= len(self.surfaces))
        joined = pc.binary_join(
            to_lists(self.surfaces.take(pa.array(ids, mask=is_invalid)), bounds), b""
        )
        joined = pc.if_else(id_lists.is_valid(), joined, None)

        # Strip the dummy prefix space added during encoding from the first non-control piece.
        non_control_positions = np.flatnonzero(~self._is_control.take(ids, mode="clip"))
        first_ids = np.append(ids[non_control_positions], 0)[
            np.searchsorted(non_control_positions, bounds[:-1])
        ]
        has_prefix_space = self._starts_with_space.take(first_ids, mode="clip").tolist()
        pairs = zip(joined.to_numpy(zero_copy_only=False), has_prefix_space)
        return pa.array(
            [
                None if data is None else _decode_bytes(data)[skip:]
                for data, skip in pairs
            ],
            pa.string(),
        )

    def _encode_stretches(self, segments: list[str]) -> list[bytes]:
        cache = self._stretches
        encode = self._table.encode
        if len(cache) > _SEGMENT_CACHE_SIZE:
            cache.clear()
        encoded = list(map(cache.get, segments))
        for i, segment in enumerate(segments):
            if encoded[i] is None:
                encoded[i] = encode(segment).tobytes()
                if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
                    cache[segment] = encoded[i]
        return encoded

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self.ids, self.scores, self.byte_ids)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table keyed by adjacent byte pair: true at a character boundary that no piece spans."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        data = np.frombuffer(
            _CONTROL.join(piece.encode() for piece in self.ids), np.uint8
        )
        separable[data[:-1], data[1:]] = False
        return separable.ravel()

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.asarray(pc.equal(self.surfaces, _CONTROL))

    @cached_property
    def _starts_with_space(self) -> np.ndarray:
        space_prefixed_ids = [
            token_id for piece, token_id in self.ids.items() if piece.startswith(" ")
        ]
        return np.isin(np.arange(len(self.surfaces)), space_prefixed_ids)


def _decode_bytes(data: bytes) -> str:
    """Decode UTF-8, dropping control markers and replacing each invalid byte with U+FFFD."""
    try:
        return data.strip(_CONTROL).decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    *,
    framed: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids` for each row's full text, including the BOS and EOS ids if `framed` is true.

    Null or empty text produces no content tokens. There is no shuffle: duplicate rows are preserved and
    empty input gives empty output. An existing `token_ids` column is overwritten.
    """
    ids = map_chunks(
        lambda texts: model.encode(texts, framed),
        sanitize_text(text_column),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    df: DataFrame, model: PieceModel, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` text column.

    Control tokens produce no text. The result is null if the array is null or contains a null or out-of-range
    id. Duplicate rows are preserved, empty input gives empty output, and an existing `decoded` column is overwritten.
    """
    return df.withColumn(
        "decoded",
        map_chunks(model.decode, column(ids_column).try_cast("array<int>"), "string"),
    )
