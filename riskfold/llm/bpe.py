"""Byte-pair encoding as a streaming transducer with bounded lookahead, and decoding as a state machine.

From the merge list alone follows how many symbols to the right can still
change a token (:func:`sufficient_lookahead`).  The encoder therefore holds
only that many symbols of an unfinished piece: a token further left is stable
and is emitted at once, so memory does not grow with the length of a piece.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.llm.hashing import small_batches

#: Distinct white-space-free chunks, and pieces of them, whose ids a worker remembers.
REMEMBERED = 1 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols from a token's start on that decide whether it is formed there.

    A merge (a, b) depends on what decides a, on what decides b behind it, and
    on earlier merges that could take b away together with what follows it.
    """
    reach: dict[str, int] = {}
    rivals: dict[str, int] = {}  # by left part: the furthest reach of the merges so far that take it away
    for left, right in merges:
        a, b = reach.get(left, 1), reach.get(right, 1)
        width = _width(left)
        whole = max(a, width + max(b, _width(right) + rivals.get(right, 0)))
        reach[left + right] = max(reach.get(left + right, 1), whole)
        rivals[left] = max(rivals.get(left, 0), whole)
    return max(reach.values(), default=1)


def _width(token: str) -> int:
    return len(token.removesuffix("</w>")) or 1


class _Remembering(dict):
    """Works out a missing value once."""

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.work_out(key)
        return value


class Transducer:
    """Encodes and decodes with a tokenizer file of type BPE with byte symbols and word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.end = model.get("end_of_word_suffix") or ""
        self.symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)))
        self.tokens = np.full(max([*self.vocab.values(), *self.special.values()]) + 1, "", object)
        for token, at in chain(self.vocab.items(), self.special.items()):
            self.tokens[at] = token
        self.separators = regex.compile("[\x1c-\x1f]")
        self.known = _Remembering(lambda chunk: b"".join(self._chunk_ids(chunk)))
        self.known_pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.known_pieces.clear()
        # pieces never cross white space; the separators U+001C to U+001F are no white space here
        chunks = text.split() if not self.separators.search(text) else regex.split(r"\s+", text)
        return b"".join(map(self.known.__getitem__, chunks))

    def _chunk_ids(self, chunk: str) -> Iterator[bytes]:
        if "<|" not in chunk:
            return self._plain_ids(chunk)
        parts, at = [], 0
        for found in self.special_pattern.finditer(chunk):
            parts += [*self._plain_ids(chunk[at:found.start()]), self.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return iter([*parts, *self._plain_ids(chunk[at:])])

    def _plain_ids(self, text: str) -> Iterator[bytes]:
        if text.isascii():
            text = text.lower()
        else:  # letter by letter: lower case does not depend on a letter's place in the word
            text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return map(self._piece_ids, self.pieces.findall(text))

    def _piece_ids(self, piece: str) -> bytes:
        ids = self.known_pieces.get(piece)
        if ids is None:
            if piece.isascii() and piece.isprintable():
                ids = array("I", self.stream(piece)).tobytes()
            else:
                ids = array("I", self.stream("".join(map(self.symbols.__getitem__, piece.encode())))).tobytes()
            if len(piece) <= 4 * self.lookahead:
                self.known_pieces[piece] = ids
        return ids

    def stream(self, symbols: str) -> Iterator[int]:
        """Ids of one piece; holds at most ``4 * lookahead`` of its symbols at a time."""
        size, at = 4 * self.lookahead, 0
        while len(symbols) - at > size:
            limit = at + size - self.lookahead
            for token in self._merge(list(symbols[at:at + size])):
                if at > limit:  # what follows the held symbols may still change this token
                    break
                yield self.vocab[token]
                at += len(token)
        last = [*symbols[at:]]
        last[-1] += self.end
        for token in self._merge(last):
            yield self.vocab[token]

    def _merge(self, parts: list[str]) -> list[str]:
        """Apply the earliest merge in the list, leftmost first, until none applies."""
        rank_of, never = self.ranks.get, 1 << 30
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            token = parts[at] + parts.pop(at + 1)
            parts[at] = token
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], token), never)
            if at < len(ranks):
                ranks[at] = rank_of((token, parts[at + 1]), never)
        return parts

    def decode(self, ids: bytes) -> str:
        """The tokens as the file names them, one space between: it defines no decoder of its own."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")])

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text piece by piece: bytes turn into characters as soon as they are complete."""
        byte_of = {s: b for b, s in enumerate(self.symbols)}
        state = Utf8()
        for at in ids:
            token = self.tokens[at]
            if token in self.special:
                yield state.finish() + token
                continue
            ends = bool(self.end) and token.endswith(self.end)
            yield state.feed(bytes(byte_of[s] for s in (token.removesuffix(self.end) if ends else token)))
            if ends:
                yield state.finish() + " "
        yield state.finish()


class Utf8:
    """Incremental UTF-8: keeps the bytes of an unfinished character, replaces what cannot be one."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        keep = 0
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                keep = back if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4) else 0
            if lead >= 0xC0 or lead < 0x80:
                break
        self.held = data[len(data) - keep:]
        return data[:len(data) - keep].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


_loaded: dict[str, Transducer] = {}


def load_transducer(path: str) -> Transducer:
    """The tokenizer file's transducer, built once per worker process."""
    if path not in _loaded:
        _loaded[path] = Transducer(path)
    return _loaded[path]


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus ``token_ids`` (little-endian unsigned 32-bit) and ``decoded``.

    Whole texts are encoded; null and empty texts have no ids and decode to an
    empty string.  Input columns with the added names are replaced.  The
    tokenizer file must lie at ``tokenizer_path`` on every worker.
    """
    docs = docs.drop("token_ids", "decoded")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_transducer(tokenizer_path)
        for batch in small_batches(batches, "text"):
            ids = [coder.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"row": batch.column("row"), "token_ids": pa.array(ids, pa.binary()),
                                   "decoded": pa.array(map(coder.decode, ids), pa.string())})

    held = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([held.schema["row"], T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return held.mapInArrow(coded, schema).select("row.*", "token_ids", "decoded")
