"""Vectorized SentencePiece BPE model for encoding and decoding batches of texts."""

import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripcast.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from tripcast.llm.pieces.merging import MergeTable
from tripcast.llm.pieces.normalizer import (
    SPACE_MARKER,
    CharacterMap,
    Normalizer,
    UserDefinedSymbols,
    is_char_start,
)
from tripcast.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"
_PIECE_TYPE = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def load_piece_model(spark: SparkSession, path: str | None = None) -> "PieceModel":
    """Load a model from a Spark-readable path. Defaults to `DEFAULT_MODEL` in the local directory `$TOKENIZER_DIR`."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return parse_piece_model(files.read_bytes(spark, path))


def parse_piece_model(content: bytes) -> "PieceModel":
    """Parse a serialized model. Raises ValueError if it uses a feature that cannot be reproduced exactly."""
    proto = ModelProto.FromString(content)
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    texts = [piece.piece.replace(SPACE_MARKER.decode(), " ") for piece in proto.pieces]
    piece_types = np.array([piece.type for piece in proto.pieces])
    normal_vocab = {
        texts[id]: id
        for id in np.flatnonzero(piece_types == _PIECE_TYPE.NORMAL).tolist()
    }
    user_vocab = {
        texts[id]: id
        for id in np.flatnonzero(piece_types == _PIECE_TYPE.USER_DEFINED).tolist()
    }
    unsupported = {
        "another algorithm than BPE": trainer_spec.model_type != TrainerSpec.BPE,
        "unused pieces": _PIECE_TYPE.UNUSED in piece_types,
        "unmarked spaces in a piece": any(" " in piece.piece for piece in proto.pieces),
        "unmarked or trailing spaces": trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces,
        "denormalisation rules": proto.denormalizer_spec.precompiled_charsmap,
        "characters that are no pieces of their own": not set("".join(normal_vocab))
        <= normal_vocab.keys(),
    }
    if used_features := [
        feature for feature, is_used in unsupported.items() if is_used
    ]:
        raise ValueError(
            f"Cannot use a SentencePiece model with {' and '.join(used_features)}."
        )

    surfaces = [
        b"" if piece_type == _PIECE_TYPE.CONTROL else text.encode()
        for text, piece_type in zip(texts, piece_types)
    ]
    unknown_id = int(np.argmax(piece_types == _PIECE_TYPE.UNKNOWN))
    surfaces[unknown_id] = trainer_spec.unk_surface.encode()
    byte_ids = np.full(256, unknown_id, np.int32)
    for id in np.flatnonzero(piece_types == _PIECE_TYPE.BYTE):
        byte = int(texts[id][1:-1], 16)
        surfaces[id], byte_ids[byte] = bytes([byte]), id
    character_map = (
        CharacterMap(normalizer_spec.precompiled_charsmap)
        if normalizer_spec.precompiled_charsmap
        else None
    )
    symbols = (
        UserDefinedSymbols(
            [proto.pieces[id].piece.encode() for id in user_vocab.values()]
        )
        if user_vocab
        else None
    )
    normalizer = Normalizer(
        character_map,
        symbols,
        normalizer_spec.add_dummy_prefix,
        normalizer_spec.remove_extra_whitespaces,
    )
    merges = MergeTable(normal_vocab, np.array([piece.score for piece in proto.pieces]))
    return PieceModel(
        normalizer,
        merges,
        normal_vocab,
        user_vocab,
        surfaces,
        byte_ids,
        unknown_id,
        trainer_spec.eos_id,
    )


class PieceModel:
    """A BPE tokenizer. Out-of-vocabulary characters fall back to byte pieces if available, else to the unknown id.

    The user-defined pieces in `user_vocab` are matched before any merge, and are never split or merged.
    """

    def __init__(
        self,
        normalizer: Normalizer,
        merges: MergeTable,
        normal_vocab: dict[str, int],
        user_vocab: dict[str, int],
        surfaces: Sequence[bytes],
        byte_ids: np.ndarray,
        unknown_id: int,
        end_id: int,
    ):
        self.n_ids, self.end_id = len(surfaces), end_id
        self._normalizer = normalizer
        self._merges = merges
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._sizes = np.array([len(surface) for surface in surfaces], np.int32)
        # Length of each piece in normalized bytes. An unknown piece is one byte until adjacent unknowns are collapsed.
        self._widths = np.where(np.arange(self.n_ids) == unknown_id, 1, self._sizes)
        self._opens_word = np.zeros(self.n_ids, bool)
        self._opens_word[
            [id for text, id in (normal_vocab | user_vocab).items() if text[0] == " "]
        ] = True
        self._symbols = (
            UserDefinedSymbols(list(map(str.encode, user_vocab)))
            if user_vocab
            else None
        )
        self._whole_ids = np.array(list(user_vocab.values()), np.int32)
        char_to_id = {
            ord(text): id for text, id in normal_vocab.items() if len(text) == 1
        }
        self._character_ids = np.full(max(char_to_id, default=0) + 2, -1, np.int32)
        self._character_ids[list(char_to_id)] = list(char_to_id.values())
        # No merge crosses a character boundary whose byte pair occurs in no piece, so it is safe to split there.
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, normal_vocab)), np.uint8
        )
        self._separable = np.tile(is_char_start(np.arange(256)), 256)
        self._separable[_byte_pairs(vocab_bytes)] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS ids."""
        normalized = [
            self._normalizer.normalize(text)[0]
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return self._segment(normalized)[0]

    def encode_with_spans(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
        """Return the token ids of each text, with each token's start and end byte offsets in the original text."""
        normalized, alignments = zip(
            *map(self._normalizer.normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        ids, token_offsets = self._segment(normalized)
        # Each alignment has one extra entry for the end of its text, which shifts the indices of later texts.
        alignment = np.concatenate(alignments)
        shift = np.repeat(np.arange(len(ids), dtype=np.int32), ids.value_lengths())
        starts = alignment[token_offsets[:-1] + shift]
        ends = alignment[token_offsets[1:] + shift]
        return (
            ids,
            pa.ListArray.from_arrays(ids.offsets, starts),
            pa.ListArray.from_arrays(ids.offsets, ends),
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < self.n_ids:
            raise ValueError(f"Token ids must lie between 0 and {self.n_ids - 1}.")
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        contents = pc.binary_join(
            surfaces, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        return [
            self._as_text(content, flat_ids[start:end])
            for content, start, end in zip(contents, offsets, offsets[1:])
        ]

    def _segment(self, texts: Sequence[np.ndarray]) -> tuple[pa.ListArray, np.ndarray]:
        """Tokenize normalized texts, returning their ids and the token offsets within the concatenated texts."""
        data = np.concatenate(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[text_offsets] = (
            self._separable[_byte_pairs(data)],
            True,
        )
        if self._symbols:
            for text, text_start in zip(texts, text_offsets):
                for start, end in self._symbols.spans(text.tobytes()):
                    is_boundary[text_start + start : text_start + end] = False
                    is_boundary[text_start + start] = is_boundary[text_start + end] = (
                        True
                    )
        words = to_binary_array(data, np.flatnonzero(is_boundary)).dictionary_encode()
        ids = (
            self._encode_words(words.dictionary)
            .take(words.indices)
            .flatten()
            .to_numpy()
        )
        token_offsets = lengths_to_offsets(self._widths[ids])
        if (is_unknown := ids == self._unknown_id).any():
            keep_mask = ~(is_unknown & np.roll(is_unknown, 1)) | np.isin(
                token_offsets[:-1], text_offsets
            )
            ids = ids[keep_mask]
            token_offsets = token_offsets[np.append(keep_mask, True)]
        return (
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(token_offsets, text_offsets), pa.int32()), ids
            ),
            token_offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        merged = self._merge_words(words)
        if not self._symbols:
            return merged
        user_ids = pa.LargeListArray.from_arrays(
            np.arange(len(self._whole_ids) + 1), self._whole_ids
        )
        return pc.coalesce(
            user_ids.take(
                pc.index_in(words, value_set=self._surfaces.take(self._whole_ids))
            ),
            merged,
        )

    def _merge_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_bytes(words)
        is_first_byte = is_char_start(data)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_first_byte, dtype=np.int32) - 1
        ]
        keep_mask = is_first_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[offsets]
        merged = self._merges.apply(symbols, np.diff(offsets))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(merged >= 0)[offsets], merged[merged >= 0]
        )

    def _as_text(self, content: bytes, ids: np.ndarray) -> str:
        """Decode `content` as UTF-8. Byte pieces separated by a control id do not combine into one character."""
        sizes = self._sizes[ids]
        prefix_length = self._added_spaces(ids)
        boundaries = [
            prefix_length,
            *np.maximum(np.cumsum(sizes)[sizes == 0], prefix_length),
            len(content),
        ]
        return "".join(
            _decode_utf8(content[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded text that are only word-start markers."""
        collapses_spaces = self._normalizer.squeezes_spaces
        count = 0
        for id in (
            ids if collapses_spaces or self._normalizer.adds_leading_space else ()
        ):
            count += int(self._opens_word[id])
            if self._widths[id] > (collapses_spaces and self._opens_word[id]):
                break
        return count


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )
