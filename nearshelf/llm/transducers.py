"""Finite-state transducers for byte-level BPE: encode bytes to tokens, and decode tokens to text."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearshelf.llm.pretokens import serialize_ids

# A candidate tokenization of the bytes read so far: the ids of completed tokens that have not been
# emitted yet, and the bytes of the current partial token.
type _Guess = tuple[tuple[int, ...], bytes]

_MAX_TRANSITIONS = 1 << 19
# Below this many pre-tokens, a vectorized step is slower than a plain loop.
_MIN_VECTORIZED_BATCH_SIZE = 32
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# Well-formed UTF-8: continuation bytes, and the narrower ranges that must follow four lead bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    b"\xe0": range(0xA0, 0xC0),
    b"\xed": range(0x80, 0xA0),
    b"\xf0": range(0x90, 0xC0),
    b"\xf4": range(0x80, 0x90),
}


def _find_last_merge(
    token: bytes, ranks: dict[bytes, int]
) -> tuple[bytes, bytes] | None:
    """Return the pair whose merge produces ``token``, or ``None`` if it is unreachable by merging."""
    parts = [_SINGLE_BYTES[byte] for byte in token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class _RaggedIdArray:
    """An append-only sequence of short id lists, stored in one contiguous buffer with offsets."""

    def __init__(self) -> None:
        self._ends = array("q", [0])
        self._packed = bytearray()

    def append(self, ids: tuple[int, ...]) -> None:
        self._packed += serialize_ids(ids)
        self._ends.append(len(self._packed))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._packed)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._ends) - 1, buffers
        ).take(indices)


class BpeTransducer:
    """Encodes a pre-token in one pass over its bytes, with one table lookup per byte.

    A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary
    between two adjacent tokens. This defines a nondeterministic transducer over token boundaries.
    A deterministic state is the set of viable candidate tokenizations, and a token is emitted as soon
    as they all agree on it. The required lookahead is bounded by the merges alone (Berglund and van der
    Merwe, 2023). States and transitions are built lazily, and the cache is reset after ``most_moves``
    transitions.
    """

    def __init__(
        self, ranks: dict[bytes, int], most_moves: int = _MAX_TRANSITIONS
    ) -> None:
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = {
            token: parts
            for token in ranks
            if len(token) > 1 and (parts := _find_last_merge(token, ranks))
        }
        if any(
            len(part) > 1 and ranks[part] > ranks[token]
            for token, parts in merges.items()
            for part in parts
        ):
            raise ValueError("the ranks are not in the order of their merges")
        self._ranks = ranks
        self._parts = {
            ranks[token]: (ranks[left], ranks[right])
            for token, (left, right) in merges.items()
        }
        self._merged = {parts: token for token, parts in self._parts.items()}
        self._prefixes = {
            token[:end] for token in merges for end in range(1, len(token))
        }
        self._unbuilt = pa.array(
            [token for token in ranks if len(token) > 1 and token not in merges],
            pa.large_binary(),
        )
        self._most_moves = most_moves
        self._forget()

    def feed(self, state: int, data: bytes) -> tuple[int, bytes]:
        """Consume bytes from state 0 or the last returned state; return the new state and the emitted ids, serialized."""
        transitions = []
        for byte in data:
            transitions.append(self._move_for(state << 8 | byte))
            state = self._targets[transitions[-1]]
        return state, b"".join(
            self._outputs.take(np.array(transitions, np.int64)).to_pylist()
        )

    def finish(self, state: int) -> bytes:
        """Return the serialized ids still buffered when the pre-token ends in ``state``."""
        buffered, _ = self._guesses[state][-1]
        return serialize_ids(buffered)

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Encode a batch of pre-tokens in lockstep and return the ids of each in ``serialize_ids`` format."""
        if len(self._moves) >= self._most_moves:
            self._forget()
        pretokens = pretokens.cast(pa.large_binary())
        _, offsets_buffer, data = pretokens.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(pretokens) + 1, 8 * pretokens.offset
        )
        data = np.frombuffer(data, np.uint8)
        states = np.zeros(len(pretokens), np.int64)
        byte_transitions = np.zeros(offsets[-1], np.int64)
        active, depth = np.arange(len(pretokens)), 0
        while (
            len(active := active[offsets[active] + depth < offsets[active + 1]])
            > _MIN_VECTORIZED_BATCH_SIZE
        ):
            positions = offsets[active] + depth
            keys, inverse = np.unique(
                states[active] << 8 | data[positions], return_inverse=True
            )
            transitions = np.fromiter(map(self._move_for, keys.tolist()), np.int64)
            byte_transitions[positions], states[active], depth = (
                transitions[inverse],
                np.take(self._targets, transitions)[inverse],
                depth + 1,
            )
        for index in active.tolist():
            state = int(states[index])
            for position in range(offsets[index] + depth, offsets[index + 1]):
                byte_transitions[position] = transition = self._move_for(
                    state << 8 | data.item(position)
                )
                state = self._targets[transition]
            states[index] = state

        emitted = pc.binary_join(
            pa.LargeListArray.from_arrays(
                offsets, self._outputs.take(byte_transitions)
            ),
            _EMPTY_BINARY,
        )
        encoded = pc.binary_join_element_wise(
            emitted, self._held.take(states), _EMPTY_BINARY
        )
        # By rank file convention, a pre-token in the vocabulary is a single token even if no merge produces it.
        is_unreachable = pc.is_in(pretokens, self._unbuilt)
        unreachable_ids = [
            serialize_ids([self._ranks[token]])
            for token in pretokens.filter(is_unreachable).to_pylist()
        ]
        return pc.replace_with_mask(
            encoded, is_unreachable, pa.array(unreachable_ids, pa.large_binary())
        )

    def _forget(self) -> None:
        self._moves: dict[int, int] = {}
        self._targets, self._outputs, self._held = (
            array("q"),
            _RaggedIdArray(),
            _RaggedIdArray(),
        )
        self._guesses: list[tuple[_Guess, ...]] = []
        self._states: dict[tuple[_Guess, ...], int] = {}
        self._state_of((((), b""),))

    def _state_of(self, candidates: tuple[_Guess, ...]) -> int:
        state = self._states.setdefault(candidates, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(candidates)
            self._held.append(candidates[-1][0])
        return state

    def _move_for(self, key: int) -> int:
        """Return the index of the transition from state ``key // 256`` on byte ``key % 256``, building it if needed."""
        if (transition := self._moves.get(key)) is not None:
            return transition
        extended = [
            (buffered, partial + _SINGLE_BYTES[key & 0xFF])
            for buffered, partial in self._guesses[key >> 8]
        ]
        viable = [candidate for candidate in extended if candidate[1] in self._prefixes]
        # The encoding of a text is unique, so exactly one candidate can complete its token at this byte.
        viable.append(
            next(
                ((*buffered, self._ranks[partial]), b"")
                for buffered, partial in extended
                if self._can_close(buffered, partial)
            )
        )
        (first, _), (last, _), prefix_len = min(viable), max(viable), 0
        while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
            prefix_len += 1
        self._targets.append(
            self._state_of(
                tuple(
                    [(buffered[prefix_len:], partial) for buffered, partial in viable]
                )
            )
        )
        self._outputs.append(first[:prefix_len])
        return self._moves.setdefault(key, len(self._moves))

    def _can_close(self, buffered: tuple[int, ...], partial: bytes) -> bool:
        token = self._ranks.get(partial)
        return (len(partial) == 1 or token in self._parts) and (
            not buffered or self._stay_apart(buffered[-1], token)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary of two tokens, by undoing the merges next to it in reverse order."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if right in self._parts and (right >= left or left not in self._parts):
                # Merges of equal rank apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = right + 1
                right = self._parts[right][0]
            elif left in self._parts:
                rank_limit, left = left, self._parts[left][1]
            else:
                return True
        return False


def _decode_utf8_byte(pending: bytes, byte: int) -> tuple[str, bytes]:
    """Advance the UTF-8 state machine by one byte. Its state is the bytes of an incomplete character."""
    if not pending:
        if byte < 0x80:
            return chr(byte), b""
        return (
            ("", _SINGLE_BYTES[byte])
            if 0xC2 <= byte <= 0xF4
            else (_REPLACEMENT_CHAR, b"")
        )
    if byte not in _SECOND_BYTE_RANGES.get(pending, _CONTINUATION_BYTES):
        text, pending = _decode_utf8_byte(b"", byte)
        return _REPLACEMENT_CHAR + text, pending
    pending += _SINGLE_BYTES[byte]
    length = 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0)
    return (pending.decode(), b"") if len(pending) == length else ("", pending)


class StreamingDecoder:
    """Incrementally decodes token ids to text, handling tokens that end in the middle of a character.

    Malformed bytes and unknown ids decode to U+FFFD. Per-token transitions are built lazily and cached.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._moves: dict[object, tuple[str, bytes]] = {}

    def feed(self, pending: bytes, ids: Iterable[int]) -> tuple[bytes, str]:
        """Consume ids and return the new pending bytes and the decoded text. Pass empty ``pending`` on the first call."""
        transitions, chunks = self._moves, []
        for token in ids:
            text, pending = transitions.get(
                (pending, token) if pending else token
            ) or self._build_move(pending, token)
            chunks.append(text)
        return pending, "".join(chunks)

    def decode(self, ids: Iterable[int]) -> str:
        pending, text = self.feed(b"", ids)
        return text + _REPLACEMENT_CHAR if pending else text

    def _build_move(self, pending: bytes, token: int) -> tuple[str, bytes]:
        if len(self._moves) >= _MAX_TRANSITIONS:
            self._moves.clear()
        key = (pending, token) if pending else token
        decoded = ""
        for byte in self._tokens.get(token, b"\xff"):
            text, pending = _decode_utf8_byte(pending, byte)
            decoded += text
        transition = self._moves[key] = decoded, pending
        return transition
