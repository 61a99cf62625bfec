"""SentencePiece BPE model parsing and an exact backtracking encoder for single chunks of text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that pair's
text, so the encoder never has to run merges over the full input. It picks the longest token compatible with the
previous one, backtracks to shorter ones, and records dead-end positions, which keeps the search linear.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick

# The symbol that represents a space inside pieces.
SPACE_SYMBOL = "▁"

# Piece types and the BPE model type, as defined in sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

PAIR_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id, with its encoding and decoding settings. Pieces use literal spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised model. It must be a BPE model with byte fallback and no input normalisation."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        kinds = [entry.get(3, NORMAL) for entry in entries]
        requirements = {
            "the BPE type": trainer.get(3) == BPE,
            "byte fallback": trainer.get(35),
            "spaces as prefixes": not trainer.get(24) and normalizer.get(5, True),
            "no normalization": not normalizer.get(2) and not normalizer.get(4, True),
            "no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [name for name, met in requirements.items() if not met]:
            raise ValueError(f"the model must have {', '.join(unmet)}")
        return cls(
            pieces=[entry[1].decode().replace(SPACE_SYMBOL, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            dummy_prefix=bool(normalizer.get(3, True)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


class BacktrackingEncoder:
    """BPE encoder for text chunks that use literal spaces and already include any dummy prefix."""

    def __init__(self, model: PieceModel) -> None:
        normal_ids = [token for token, kind in enumerate(model.kinds) if kind == NORMAL]
        self.pieces = model.pieces
        self.lengths = [len(piece) for piece in model.pieces]
        self.scores = {model.pieces[token]: model.scores[token] for token in normal_ids}
        if not set("".join(self.scores)) <= self.scores.keys():
            raise ValueError("every character of a piece must be a piece itself")
        surfaces = model.surfaces()
        self.byte_tokens = {
            surfaces[token][0]: token
            for token, kind in enumerate(model.kinds)
            if kind == BYTE
        }

        vocab = {
            self.pieces[token]: token
            for token in normal_ids
            if len(_apply_bpe_merges(self.pieces[token], self.scores)) == 1
        }
        self.automaton, self.shorter = ahocorasick.Automaton(ahocorasick.STORE_INTS), [
            None
        ] * len(self.pieces)
        for piece, token in vocab.items():
            self.automaton.add_word(piece, token)
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self.shorter[token] = next(
                (vocab[prefix] for prefix in prefixes if prefix in vocab), None
            )
        self.automaton.make_automaton()
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_compatible_pair, self.pieces, self.scores)
        )

    def encode(self, text: str) -> list[int]:
        """Encode a chunk as token ids. Out-of-vocabulary characters fall back to bytes, and merges never cross them."""
        lengths = self.lengths
        longest_matches = [None] * (len(text) + 1)
        for last_index, token in self.automaton.iter(text):
            longest_matches[last_index + 1 - lengths[token]] = token
        ids, start = [], 0
        while start < len(text):
            end = longest_matches.index(None, start)
            ids += self._search(longest_matches[start : end + 1])
            if end < len(text):
                ids += [self.byte_tokens[byte] for byte in text[end].encode()]
            start = end + 1
        return ids

    def _search(self, longest_matches: list[int | None]) -> list[int]:
        """Find the unique sequence of compatible tokens covering a span, given the longest match at each position."""
        lengths = self.lengths
        shorter = self.shorter
        compatible = self.compatible
        tokens = []
        dead_ends = bytearray(len(longest_matches) // 8 + 1)
        position, token = 0, longest_matches[0]
        while token is not None:
            end = position + lengths[token]
            if not dead_ends[end >> 3] >> (end & 7) & 1 and (
                not tokens or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
                continue
            while shorter[token] is None:
                dead_ends[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= lengths[token]
            token = shorter[token]
        return tokens


def _apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE merges to a short text, highest-scoring pair first. Ties go to the leftmost pair."""
    symbols = list(text)
    get_score = scores.get
    no_merge = float("-inf")
    pair_scores = [
        get_score(left + right, no_merge) for left, right in zip(text, text[1:])
    ]
    while pair_scores and (best_score := max(pair_scores)) > no_merge:
        i = pair_scores.index(best_score)
        symbols[i] += symbols.pop(i + 1)
        del pair_scores[i]
        if i:
            pair_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
        if i < len(pair_scores):
            pair_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
    return symbols


def _is_compatible_pair(
    pieces: list[str], scores: dict[str, float], left: int, right: int
) -> bool:
    return _apply_bpe_merges(pieces[left] + pieces[right], scores) == [
        pieces[left],
        pieces[right],
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, message[offset : offset + size]
            offset += size
