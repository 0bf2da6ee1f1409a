"""Byte-level BPE encoding and decoding as streaming transducers.

Text is cut into pieces by the tokenizer's split pattern.  A piece's tokens are
found from left to right: for every prefix exactly one token can end it such
that each pair of neighbours is what merging alone would give, so the encoder
needs no second pass.  A later token can begin no further back than the longest
token reaches; this lookahead is computed from the merge list.  Tokens that all
still open ends have in common are stable and are emitted, so even a piece of
any length takes constant memory.  Decoding feeds the tokens' bytes to an
incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keelson.session import ship_package

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BREAK = regex.compile(r"(?<=\S) ")  # no piece of the pattern reaches over such a place
_BLOCK = 1 << 16  # characters that are split at once
_SHORT = 64  # bytes of a piece that is merged directly and remembered
_REMEMBERED = 400_000
_ID_BITS = 32  # a merge is one number: its rank, then the token that it makes
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 63


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Tokens of pieces, as the bytes of an array.  Short pieces that were met lately are remembered."""

    def __init__(self, coder: Transducer):
        super().__init__()
        self.coder, self.older = coder, {}

    def __missing__(self, piece: str) -> bytes:
        tokens = self.older.get(piece)
        if tokens is None:
            raw = piece.encode()
            if len(raw) > _SHORT:
                return array("i", self.coder.stream(raw)).tobytes()
            tokens = array("i", self.coder.merge(raw)).tobytes()
        if len(self) >= _REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = tokens
        return tokens


class Transducer:
    """Encoder and decoder for one tokenizer file's JSON text."""

    def __init__(self, model: str):
        spec = json.loads(model)
        names = _byte_names()
        ids = {token: i for token, i in spec["model"]["vocab"].items()}
        self.bytes_of = {i: bytes(names[c] for c in token) for token, i in ids.items() if all(c in names for c in token)}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = rank << _ID_BITS | ids[left + right]
        self.lookahead = max(len(self.bytes_of[i & _ID_MASK]) for i in self.merges.values())
        self.bytes = [self.id_of.get(bytes([b])) for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = _Pieces(self)
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a short piece: merge the pair of lowest rank, leftmost first."""
        tokens = [self.bytes[b] for b in piece]
        known = self.merges.get
        merges = [known(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while merges and (best := min(merges)) != _NO_MERGE:
            at = merges.index(best)
            tokens[at : at + 2] = [best & _ID_MASK]
            del merges[at]
            if at:
                merges[at - 1] = known((tokens[at - 1], tokens[at]), _NO_MERGE)
            if at < len(merges):
                merges[at] = known((tokens[at], tokens[at + 1]), _NO_MERGE)
        return tokens

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging leaves this pair of neighbours as it is."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= _REMEMBERED:
                self.pairs.clear()
            known = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def stream(self, piece: bytes):
        """Yield the tokens of one piece of any length, each once it is stable."""
        start, left = 0, None  # what is before ``start`` has been emitted, ``left`` last
        ends: dict[int, int] = {}  # the token that ends each prefix
        for end in range(1, len(piece) + 1):
            for begin in range(max(start, end - self.lookahead), end):
                token = self.id_of.get(piece[begin:end])
                if token is None or (begin > start and begin not in ends):
                    continue
                before = ends[begin] if begin > start else left
                if self.merge(piece[begin:end]) == [token] if before is None else self._follows(before, token):
                    ends[end] = token
                    break
            if end % (4 * self.lookahead) == 0 or end == len(piece):
                last = end == len(piece)
                open_ends = {end} if last else {e for e in range(max(start, end - self.lookahead + 1), end + 1) if e in ends or e == start}
                while len(open_ends) > 1:
                    e = max(open_ends)
                    open_ends.remove(e)
                    open_ends.add(e - len(self.bytes_of[ends[e]]))
                stable = at = open_ends.pop()
                found = []
                while at > start:
                    found.append(ends[at])
                    at -= len(self.bytes_of[ends[at]])
                yield from reversed(found)
                if found:
                    start, left = stable, found[0]
                    ends = {e: t for e, t in ends.items() if e > start}

    def _plain(self, text: str, out: array) -> None:
        at = 0
        while at < len(text):
            cut = _BREAK.search(text, at + _BLOCK) if len(text) - at > _BLOCK else None
            end = cut.start() if cut else len(text)
            out.frombytes(b"".join(map(self.pieces.__getitem__, SPLIT.findall(text[at:end]))))
            at = end

    def encode(self, text: str, out: array) -> None:
        """Append the token ids of ``text`` to ``out``."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                out.append(self.special[part])
            else:
                self._plain(part, out)

    def decode(self, tokens: list[int]) -> str:
        """Text of the tokens; bytes that are not UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table = self.bytes_of
        parts = [state.decode(b"".join([table.get(t, b"") for t in tokens[i : i + 4096]])) for i in range(0, len(tokens), 4096)]
        return "".join(parts) + state.decode(b"", final=True)


@lru_cache(maxsize=2)
def _transducer(model: str) -> Transducer:
    return Transducer(model)


class Codec:
    """Column functions for one tokenizer file, whose text is sent to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            model = spark.sparkContext.broadcast(file.read())
        ship_package(spark)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            coder, flat, ends = _transducer(model.value), array("i"), [0]
            for text in texts:
                coder.encode(text.as_py() or "", flat)
                ends.append(len(flat))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, dtype=np.int32)))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            coder = _transducer(model.value)
            return pa.array([coder.decode(x.as_py() or []) for x in ids], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts; a null or empty text has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """Text of token ids, special tokens included; null ids give an empty text."""
        return self._decode(ids)
