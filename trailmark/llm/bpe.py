"""Count the byte-pair encoding (BPE) tokens in every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, i.e.
encodes to the same two tokens in isolation. The encoding of a prefix is therefore that of a shorter prefix
plus one token: the unique suffix compatible with the shorter prefix's last token. No merges are applied.
"""

import json
import math
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Preprocessing for tokenizers with an end-of-word suffix: apply NFC, lowercase, then split into pieces.
# A piece is a contraction, a run of letters, a single digit or a run of other non-whitespace characters.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
# Plain byte-level pieces: a contraction, a run of one character class with an optional leading space, or whitespace.
_SPACED_PIECE_PATTERN = regex.compile(
    "|".join([*CONTRACTIONS, r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"])
)
_WHITESPACE_PATTERN = regex.compile(r"\s")
_MAX_CACHED_PIECES = 200_000
_MAX_CACHED_PIECE_CHARS = 32

_CHAR_CLASS_PATTERN = regex.compile(
    r"(?P<letter>\p{L})|(?P<digit>\p{N})|(?P<space>\p{White_Space})|(?P<other>.)",
    regex.DOTALL,
)
# Matches a character plus any following characters that NFC normalization may compose with it or reorder.
_NFC_CLUSTER_PATTERN = regex.compile(r".[\P{ccc=0}\P{NFC_QC=Yes}]*", regex.DOTALL)

# Byte-to-character mapping of byte-level vocabularies: visible bytes map to themselves, the rest to U+0100 and up.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_SYMBOLS = [
    chr(256 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte)
    for byte in range(256)
]


class _PieceState(NamedTuple):
    """The tail of one piece's DP table, long enough to cover the longest token."""

    symbols: str
    # The last token and token count of each prefix, assuming the piece continues.
    table: tuple[tuple[str, int], ...]
    # The token count if the piece ends here, with the end-of-word suffix on its last byte.
    tokens: int


_EMPTY_PIECE_STATE = _PieceState("", (("", 0),), 0)

# Scanner state: the token count of completed pieces, the current piece, its character class, and any
# candidate contraction as (token count before the apostrophe, characters from the apostrophe on).
_ScanState = tuple[int, _PieceState, str | None, tuple[int, str] | None]


class _BaseTokenCounter(ABC):
    """Dynamic program over a tokenizer's merges. Subclasses implement pre-tokenization into pieces."""

    def __init__(self, spec: dict):
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in spec["model"]["merges"]
        ]
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        self.merges = merges
        self._ranks = {merge: rank for rank, merge in enumerate(merges)}
        self.born = {
            symbol + suffix: -1
            for symbol in BYTE_SYMBOLS
            for suffix in ("", self.word_end)
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in self.born
                and right in self.born
                and self._stay_apart(left, right, rank)
            ):
                self.born[left + right] = rank
        self._reach = max(map(len, self.born))
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self.special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )

    def counts(self, text: str) -> list[int]:
        """Return the token counts of ``text[:1]``, ``text[:2]`` and so on, each encoded independently."""
        counts, start = [0], 0
        for match in self.special.finditer(text):
            # An incomplete special token is encoded as ordinary text.
            counts += self._ordinary(text[start : match.end() - 1], counts[-1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        counts += self._ordinary(text[start:], counts[-1])
        return counts[1:]

    @abstractmethod
    def _ordinary(self, text: str, base_count: int) -> Iterator[int]:
        """Yield ``base_count`` plus the token count of each prefix of a text without special tokens."""

    def _grow(self, piece: _PieceState, symbol: str) -> _PieceState:
        """Extend the piece's DP table by one symbol."""
        table = (*piece.table[-self._reach :], self._last_token(piece, symbol))
        _, final_count = (
            self._last_token(piece, symbol + self.word_end)
            if self.word_end
            else table[-1]
        )
        return _PieceState(piece.symbols[-self._reach :] + symbol, table, final_count)

    def _last_token(self, piece: _PieceState, token: str) -> tuple[str, int]:
        for lookback, (prev_token, count) in enumerate(reversed(piece.table), 1):
            if token in self.born and (
                not prev_token or self._stay_apart(prev_token, token)
            ):
                break
            token = piece.symbols[-lookback] + token
        return token, count + 1

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` would cross the boundary between two tokens.

        Undoes the tokens' merges in reverse rank order. Each pair at the boundary must have lost one side
        to another merge before its own rank was reached. On equal ranks, the leftmost pair merges first.
        """
        left_limit = right_limit = rank_limit
        while True:
            rank = self._ranks.get((left, right), math.inf)
            if rank < left_limit and rank <= right_limit:
                return False
            left_rank = self.born[left]
            right_rank = self.born[right]
            if left_rank > right_rank:
                left_limit = left_rank
                left = self.merges[left_rank][1]
            elif right_rank >= 0:
                right_limit = right_rank
                right = self.merges[right_rank][0]
            else:
                return True


class PrefixTokenCounter(_BaseTokenCounter):
    """Token counter that matches the ``tokenizers`` library for byte-level BPE files that drop whitespace."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        super().__init__(spec)
        self._characters: dict[str, tuple[str, str]] = {}

    def describe(self, char: str) -> tuple[str, bytes, bool]:
        """Return a character's class, its lowercased bytes, and whether both are independent of context."""
        lowered = char.lower()
        char_class = _CHAR_CLASS_PATTERN.match(lowered).lastgroup
        is_context_free = (
            len(lowered) == 1
            and char != "'"
            and not _NFC_CLUSTER_PATTERN.fullmatch(f" {char}")
        )
        return (
            char_class,
            b"" if char_class == "space" else lowered.encode(),
            is_context_free,
        )

    def _ordinary(self, text: str, base_count: int) -> Iterator[int]:
        state = (base_count, _EMPTY_PIECE_STATE, None, None)
        for segment in (
            [text]
            if unicodedata.is_normalized("NFC", text)
            else _NFC_CLUSTER_PATTERN.findall(text)
        ):
            checkpoint = state
            is_normalized = unicodedata.is_normalized("NFC", segment)
            for length, char in enumerate(segment, 1):
                if is_normalized:
                    chars = char.lower()
                else:
                    state = checkpoint
                    chars = "".join(
                        map(str.lower, unicodedata.normalize("NFC", segment[:length]))
                    )
                for lowered in chars:
                    state = self._advance(state, lowered)
                yield state[0] + state[1].tokens

    def _advance(self, state: _ScanState, char: str) -> _ScanState:
        base_count, piece, piece_class, contraction = state
        char_class, symbols = self._characters.get(char) or self._classify(char)
        if contraction:
            contraction = (
                (contraction[0], contraction[1] + char)
                if len(contraction[1]) < 3
                else None
            )
        if contraction and contraction[1] in CONTRACTIONS:
            (base_count, symbols), piece, char_class, contraction = (
                contraction,
                _EMPTY_PIECE_STATE,
                None,
                None,
            )
        elif char_class != piece_class or char_class == "digit":
            base_count = base_count + piece.tokens
            piece = _EMPTY_PIECE_STATE
            if char == "'":
                contraction = (base_count, char)
        for symbol in symbols:
            piece = self._grow(piece, symbol)
        return base_count, piece, char_class, contraction

    def _classify(self, char: str) -> tuple[str, str]:
        char_class, char_bytes, _ = self.describe(char)
        return self._characters.setdefault(
            char, (char_class, "".join(BYTE_SYMBOLS[byte] for byte in char_bytes))
        )


class SpacePreservingTokenCounter(_BaseTokenCounter):
    """Token counter for files that satisfy ``preserves_whitespace``, where a word includes its leading space."""

    def __init__(self, tokenizer_json: str):
        super().__init__(json.loads(tokenizer_json))
        self._tables: dict[str, list[int]] = {}

    def _ordinary(self, text: str, base_count: int) -> Iterator[int]:
        """Yield ``base_count`` plus the token count of each prefix.

        A prefix splits like the full text unless it ends on the last of several spaces or inside a contraction.
        """
        prev_whitespace = ""
        for piece in _SPACED_PIECE_PATTERN.findall(text):
            table = self._table(piece)
            counts = [base_count + count for count in table]
            if prev_whitespace and _WHITESPACE_PATTERN.match(piece):
                counts[0] = (
                    base_count
                    - self._table(prev_whitespace)[-1]
                    + self._table(prev_whitespace + piece[0])[-1]
                )
            elif len(piece) == 3 and piece in CONTRACTIONS:
                counts[1] = base_count + 2
            yield from counts
            base_count, prev_whitespace = base_count + table[-1], (
                piece if _WHITESPACE_PATTERN.match(piece[-1]) else ""
            )

    def _table(self, piece_text: str) -> list[int]:
        if piece_text in self._tables:
            return self._tables[piece_text]
        piece, table = _EMPTY_PIECE_STATE, []
        for char in piece_text:
            for byte in char.encode():
                piece = self._grow(piece, BYTE_SYMBOLS[byte])
            table.append(piece.tokens)
        if len(self._tables) >= _MAX_CACHED_PIECES:
            self._tables.clear()
        if len(piece_text) <= _MAX_CACHED_PIECE_CHARS:
            self._tables[piece_text] = table
        return table


def preserves_whitespace(tokenizer_json: str) -> bool:
    """Return whether a tokenizer file is plain byte-level BPE, which does not modify text before splitting it."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "end_of_word_suffix",
                "continuing_subword_prefix",
                "ignore_merges",
                "dropout",
            ),
        ),
        *(
            token[option]
            for token in spec.get("added_tokens", [])
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    normalizers = [
        step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])
    ]
    pre_tokenizers = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    steps = [(step["type"], step.get("pattern")) for step in pre_tokenizers]
    expected = [("Split", {"Regex": PIECE_PATTERN}), ("ByteLevel", None)]
    if (
        not spec["model"].get("end_of_word_suffix")
        or normalizers != NORMALIZERS
        or steps != expected
    ):
        raise ValueError(
            f"expected byte-level BPE with word ends that lower-cases and splits by {PIECE_PATTERN}"
        )
