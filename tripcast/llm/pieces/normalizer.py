"""SentencePiece text normalization that tracks the alignment: each output byte's offset in the original text."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np

from tripcast.llm.batches import lengths_to_offsets

SPACE = ord(" ")
# SentencePiece escapes spaces as this character, so a literal one in the input is indistinguishable from a space.
SPACE_MARKER = "▁".encode()


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


class UserDefinedSymbols:
    """Longest-match finder for symbols that the model never splits, such as a chat template's special tokens."""

    def __init__(self, symbols: Collection[bytes]):
        pattern = b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        self._apart = re.compile(pattern)
        self._overlapping = re.compile(b"(?=(%b))" % pattern)

    def spans(self, text: bytes) -> list[tuple[int, int]]:
        """Return the spans of non-overlapping matches, from left to right."""
        return [match.span() for match in self._apart.finditer(text)]

    def lengths(self, text: bytes) -> dict[int, int]:
        """Map the start offset of each match to its length, including overlapping matches."""
        return {
            match.start(): len(match[1]) for match in self._overlapping.finditer(text)
        }


class CharacterMap:
    """Precompiled normalization rules: a double-array trie of source strings, then null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._value = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(
        self, data: np.ndarray, alignment: np.ndarray, protected: Mapping[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the longest matching rule at each position, left to right. Replacements align to the match start.

        `protected` maps start offsets to the lengths of spans that are copied unchanged instead.
        """
        match_lengths, replacement_starts = self._longest_rules(data)
        match_lengths[list(protected)] = list(protected.values())
        output_lengths = np.ones(len(data), np.int64)
        source_starts = np.arange(len(data))
        cursor = 0
        replacement_ends = self._terminators[
            np.searchsorted(self._terminators, replacement_starts[match_lengths > 0])
        ]
        for start, end in zip(
            np.flatnonzero(match_lengths).tolist(), replacement_ends.tolist()
        ):
            if start >= cursor:
                cursor = start + match_lengths[start]
                output_lengths[start:cursor] = 0
                if start in protected:
                    output_lengths[start] = match_lengths[start]
                else:
                    output_lengths[start], source_starts[start] = (
                        end - replacement_starts[start],
                        len(data) + replacement_starts[start],
                    )
        offsets = lengths_to_offsets(output_lengths)
        indices = np.repeat(source_starts - offsets[:-1], output_lengths) + np.arange(
            offsets[-1]
        )
        replaced = self._replacements.take(indices - len(data), mode="clip")
        return np.where(
            indices < len(data), data.take(indices, mode="clip"), replaced
        ), np.repeat(alignment, output_lengths)

    def _longest_rules(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's longest match length and replacement offset, using a vectorized trie traversal."""
        match_lengths = np.zeros(len(data), np.int64)
        replacement_starts = np.zeros(len(data), np.int64)
        starts = np.flatnonzero(is_char_start(data))
        nodes, depth = np.zeros(len(starts), np.int64), 0
        # 0xFF never occurs in UTF-8, so it acts as a sentinel that ends every traversal.
        data = np.append(data, np.uint8(0xFF))
        while len(starts):
            byte = data[starts + depth]
            nodes = self._children[nodes] ^ byte
            active = self._label[nodes] == byte
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            matched = self._ends_rule[nodes]
            match_lengths[starts[matched]], replacement_starts[starts[matched]] = (
                depth,
                self._value[self._children[nodes[matched]]],
            )
        return match_lengths, replacement_starts


@dataclass(frozen=True)
class Normalizer:
    """Text normalizer with an optional character map, optional symbols exempt from it, and whitespace settings."""

    character_map: CharacterMap | None
    symbols: UserDefinedSymbols | None
    adds_leading_space: bool
    squeezes_spaces: bool

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes, with spaces unescaped, and their offsets in `text` plus a final end offset."""
        data = np.frombuffer(text, np.uint8)
        alignment = np.arange(len(data), dtype=np.int32)
        if not text.isascii():
            alignment = np.maximum.accumulate(alignment * is_char_start(data))
        if self.character_map and text:
            data, alignment = self.character_map.rewrite(
                data, alignment, self.symbols.lengths(text) if self.symbols else {}
            )
        elif self.symbols:
            for start, end in self.symbols.spans(text):
                alignment[start:end] = start
        prefix_length = (
            _leading_space_length(text, data, alignment) if self.squeezes_spaces else 0
        )
        if self.squeezes_spaces:
            data, alignment = _collapse_spaces(data, alignment)
        if SPACE_MARKER in data.tobytes():
            data, alignment = _unescape_spaces(data, alignment)
        alignment = np.append(alignment, np.int32(len(text)))
        if self.squeezes_spaces:
            length = len(data.tobytes().rstrip(b" "))
            data = data[:length]
            alignment = alignment[: length + 1]
        if self.adds_leading_space and (len(data) if self.squeezes_spaces else text):
            data = np.append(np.uint8(SPACE), data)
            alignment = np.append(np.int32(prefix_length), alignment)
        return data, alignment


def _leading_space_length(text: bytes, data: np.ndarray, alignment: np.ndarray) -> int:
    """Return the byte length of the leading characters that each normalize to one space. No token span covers them."""
    char_starts = np.flatnonzero(is_char_start(np.frombuffer(text + b" ", np.uint8)))
    count = min(len(data), len(char_starts) - 1)
    is_single_space = (data == SPACE) & (np.diff(alignment, append=len(text)) > 0)
    return char_starts[
        np.argmin(
            np.append(
                is_single_space[:count] & (alignment[:count] == char_starts[:count]),
                False,
            )
        )
    ]


def _collapse_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces, and collapse every other run to the spaces produced by its first source character."""
    run_start = np.maximum.accumulate(np.arange(1, len(data) + 1) * (data != SPACE))
    keep_mask = (data != SPACE) | (
        (run_start > 0) & (alignment == alignment.take(run_start, mode="clip"))
    )
    return data[keep_mask], alignment[keep_mask]


def _unescape_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    padded = np.frombuffer(data.tobytes().replace(SPACE_MARKER, b" \xff\xff"), np.uint8)
    return padded[padded != 0xFF], alignment[padded != 0xFF]
