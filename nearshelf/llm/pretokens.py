r"""Pre-tokens: the stretches of text that a byte-level BPE tokenizer encodes separately.

They are the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on its neighbours, so a whole batch of texts is
split with array operations, and only its distinct pre-tokens are ever handled one by one.
"""

from __future__ import annotations

import codecs
import itertools
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nearshelf.llm.batches import (
    CharacterPropertyCache,
    to_code_points,
    lengths_to_offsets,
)

_LETTER, _NUMBER, _OTHER, _WHITESPACE = range(4)
# The endings that the pattern joins to an apostrophe before them.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_MAX_CACHED_PRETOKENS = 1 << 18
_MAX_CACHED_PRETOKEN_LENGTH = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def serialize_ids(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


@dataclass(frozen=True)
class PreTokens:
    """The pre-tokens of some texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Each text's total of a number that is given per distinct pre-token."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])

    def ids_per_text(self, encode: Callable[[pa.Array], pa.Array]) -> pa.ListArray:
        """Each text's token ids, given a function from pre-tokens to their ``packed_ids``."""
        encoded = encode(self.distinct).cast(pa.large_binary())
        _, offsets, data = encoded.take(self.codes).buffers()
        bounds = np.frombuffer(offsets, np.int64)[self.bounds] // 4
        return pa.ListArray.from_arrays(bounds, np.frombuffer(data, "<i4", bounds[-1]))


def _classify_character(character: str) -> int:
    """Asks the tokenizer library, whose Unicode version need not be that of the interpreter."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(split(example + character)) == 1
        ),
        _WHITESPACE,
    )


class PreTokenizer:
    """Cuts texts into pre-tokens. Each of the ``specials`` is one, and ends the text before it."""

    def __init__(self, specials: Sequence[str] = ()) -> None:
        self._kinds = CharacterPropertyCache(_classify_character, np.int8)
        self._specials = sorted(specials, key=len, reverse=True)

    def split(self, texts: list[str]) -> PreTokens:
        joined = "".join(texts)
        text_starts = lengths_to_offsets(map(len, texts))
        specials = list(self._special_spans(texts, text_starts))
        fresh = np.zeros(len(joined) + 1, bool)
        fresh[text_starts] = True
        fresh[np.array(specials, np.int64)] = True

        starts = self._match_starts(to_code_points(joined), fresh)
        for start, end in specials:
            starts[start + 1 : end] = False
        cuts = np.flatnonzero(starts)

        data = joined.encode()
        character_starts = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = pa.py_buffer(character_starts[cuts]), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *buffers
        ).dictionary_encode()
        return PreTokens(
            pieces.dictionary,
            pieces.indices.to_numpy(),
            np.searchsorted(cuts, text_starts),
        )

    def _special_spans(
        self, texts: list[str], text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._specials:
            special = re.compile("|".join(map(re.escape, self._specials)))
            for text, start in zip(texts, text_starts.tolist()):
                yield from (
                    (start + match.start(), start + match.end())
                    for match in special.finditer(text)
                )

    def _match_starts(self, points: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Marks where the pattern's matches start, given the places where matching starts afresh."""
        kinds = self._kinds.of(points)
        blank = kinds == _WHITESPACE
        starts = fresh.copy()
        starts[1:-1] |= (kinds[1:] != kinds[:-1]) & (points[:-1] != ord(" "))
        # The last white space before a word leaves its run; a plain space then leads that word.
        starts[:-2] |= blank[:-1] & ~blank[1:] & ~fresh[1:-1]

        apostrophes = np.flatnonzero((points == ord("'")) & starts[:-1])
        for ending in _CONTRACTIONS:
            found = apostrophes
            for distance, letter in enumerate(ending, 1):
                found = found[~fresh[found + distance]]
                found = found[points[found + distance] == ord(letter)]
            starts[found + 1] = False
            starts[found + 1 + len(ending)] = True
        return starts


class PreTokenCache[Value](dict[str, Value]):
    """A worker's memory of what it computed per pre-token. When full, it forgets its newer half.

    Frequent pre-tokens tend to come early, so the older half is the one worth keeping.
    """

    def __init__(
        self, compute: Callable[[str], Value], capacity: int = _MAX_CACHED_PRETOKENS
    ) -> None:
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, piece: str) -> Value:
        value = self._compute(piece)
        if len(piece) <= _MAX_CACHED_PRETOKEN_LENGTH:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[piece] = value
        return value

    def of(self, pieces: pa.Array) -> list[Value]:
        return list(map(self.__getitem__, pieces.to_numpy(zero_copy_only=False)))


def _build_byte_alphabet() -> str:
    """How a vocabulary file spells the 256 bytes: visible ones as themselves, the others from U+0100 on."""
    visible = set(ByteLevel.alphabet())
    stand_ins = map(chr, itertools.count(0x100))
    return "".join(
        chr(byte) if chr(byte) in visible else next(stand_ins) for byte in range(256)
    )


class ByteLevelTokenizer:
    """A byte-level tokenizer file of the ``tokenizers`` library, applied one pre-token at a time."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        rule = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder()
        if (
            tokenizer.normalizer is not None
            or not (
                isinstance(rule, ByteLevel)
                and rule.use_regex
                and not rule.add_prefix_space
            )
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added.values()
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._model = tokenizer.model
        self._alphabet = _build_byte_alphabet()
        self._specials = {token.content: token_id for token_id, token in added.items()}
        self._encoded = PreTokenCache(self._packed)
        self.splitter = PreTokenizer(list(self._specials))

    def count(self, piece: str) -> int:
        return len(self._packed(piece)) // 4

    def encode(self, pieces: pa.Array) -> pa.Array:
        """The ``packed_ids`` of many pre-tokens, through this copy's cache."""
        return pa.array(self._encoded.of(pieces), pa.large_binary())

    def _packed(self, piece: str) -> bytes:
        if piece in self._specials:
            return serialize_ids([self._specials[piece]])
        spelled, _ = codecs.charmap_decode(piece.encode(), "strict", self._alphabet)
        return serialize_ids([token.id for token in self._model.tokenize(spelled)])
