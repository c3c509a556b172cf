"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text machine.

The merge list says which neighbouring tokens may merge, lowest rank first.  Two
facts make streaming possible:

* A sequence of tokens is the encoding of its bytes exactly if each neighbouring
  pair is, on its own, the encoding of the pair's bytes.
* So every beginning of an encoding is itself the encoding of the bytes it covers.
  Whatever text follows, the final encoding passes through the encoding of the text
  up to one of the last ``lookahead`` positions, the length of the longest token.

The transducer keeps, for each position, the last token of the encoding of the
text so far.  Tokens common to all of the last ``lookahead`` positions are stable
and are emitted; nothing older is kept.  Many pieces of text run through it side
by side, one position at a time, as numpy arrays.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from keyedstreams.llm.tables import documents
from keyedstreams.llm.text_arrays import BYTE_VALUES, GOLDEN, mix64, pieces, powers, tidy

# How byte-level vocabularies cut a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = np.int64(1 << 40)
SIDE_BY_SIDE = 1 << 15      # pieces that run together
LONG = 64                   # longer pieces run alone, in constant memory
CACHE = 1_000_000           # distinct pieces that a task remembers
BATCH_BYTES = 8 << 20       # of text encoded at once


class Table:
    """A fixed map from 64-bit keys to numbers, for whole arrays of keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        # Where each of 2^16 leading parts begins: most lookups then need one comparison.
        bits = 18
        self.shift = np.uint64(64 - bits)
        self.begin = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.deepest = int(np.diff(np.append(self.begin, len(keys))).max(initial=0))

    def get(self, keys: np.ndarray, missing: int) -> np.ndarray:
        at = self.begin[(keys >> self.shift).astype(np.int64)]
        found = np.full(len(keys), missing, dtype=np.int64)
        for step in range(self.deepest):
            here = np.minimum(at + step, len(self.keys) - 1)
            hit = self.keys[here] == keys
            found[hit] = self.values[here[hit]]
        return found


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                         if token not in self.special}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        n = max(self.bytes_of) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array([ids[f(m)] for m in merges], dtype=np.int64)
                             for f in (lambda m: m[0], lambda m: m[1], "".join))
        self.rank = np.full(n, -1, dtype=np.int64)          # when a token is made; single bytes: before all
        self.left, self.right = np.arange(n), np.arange(n)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(merges)), left, right
        self.merge_rank = Table(self._pair(left, right), np.arange(len(merges)))
        plain = [i for i in self.bytes_of if i not in self.special.values()]
        self.token = Table(np.array([self._hash(self.bytes_of[i]) for i in plain], dtype=np.uint64), np.array(plain))
        self.lookahead = max(len(self.bytes_of[i]) for i in plain)
        self.lengths = np.zeros(n, dtype=np.int64)
        for i, b in self.bytes_of.items():
            self.lengths[i] = len(b)
        self.first_byte = np.append(0, np.cumsum(self.lengths))
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(n)), dtype=np.uint8)
        self.stops = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special) or "(?!)")
        self._forget()

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix64((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64))

    @staticmethod
    def _hash(data: bytes) -> int:
        values = BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)] * powers(GOLDEN, len(data))
        return int(mix64(values.sum(dtype=np.uint64, keepdims=True))[0])

    def together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token a, then b, is how their joined bytes are encoded.

        Goes back in time from the finished pair.  At each step the later made of the two
        touching tokens is still in its two parts; had the tokens that touched then a merge
        of lower rank than what used them up, it would have joined the two sides.
        """
        good = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a_used, b_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            rank = self.merge_rank.get(self._pair(a, b), NEVER)
            # Equal merges run from left to right: a's own came first, b's own would have come later.
            joined = (rank < NEVER) & (rank < a_used) & (rank <= b_used)
            good[at[joined]] = False
            go = ~joined & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b, a_used, b_used = at[go], a[go], b[go], a_used[go], b_used[go]
            in_b = self.rank[b] >= self.rank[a]
            a_used, b_used = np.where(in_b, a_used, self.rank[a]), np.where(in_b, self.rank[b], b_used)
            a, b = np.where(in_b, a, self.right[a]), np.where(in_b, self.left[b], b)
        return good

    def last_tokens(self, data: np.ndarray, before: np.ndarray, start: int = 0) -> np.ndarray:
        """Run rows of equally long text through the transducer.

        ``before`` has the last token at the positions already done (-1: no token ends
        there); no new token begins before ``start``.  Returns the last tokens at all
        positions of ``data``.
        """
        n, length = data.shape
        done = before.shape[1]
        last = np.concatenate([before, np.full((n, length + 1 - done), -1)], axis=1)
        sums = np.zeros((n, length + 1), dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(GOLDEN, length), axis=1, out=sums[:, 1:])
        inverse = powers(pow(GOLDEN, -1, 2**64), length + 1)
        for end in range(done, length + 1):
            begin = np.arange(max(start, end - self.lookahead), end)
            token = self.token.get(mix64((sums[:, end, None] - sums[:, begin]) * inverse[begin]).ravel(), -1)
            previous = last[:, begin].ravel()
            at = np.flatnonzero((token >= 0) & ((previous >= 0) | np.tile(begin == 0, n)))
            row, token, previous = at // len(begin), token[at], previous[at]
            # Of all tokens that end here, one fits behind the encoding before it.
            fits = previous < 0
            pairs, which = np.unique((previous[~fits] << 32) | token[~fits], return_inverse=True)
            fits[~fits] = self.together(pairs >> 32, pairs & 0xFFFFFFFF)[which]
            last[row[fits], end] = token[fits]
        return last

    def path(self, last: np.ndarray, end: int) -> list[int]:
        """The tokens up to position ``end``, last one first."""
        tokens = []
        while end > 0:
            tokens.append(int(last[end]))
            end -= int(self.lengths[last[end]])
        return tokens

    def stream(self, data: Iterator[bytes]) -> Iterator[int]:
        """Tokens of one piece of text that arrives in parts, each emitted once it is stable."""
        text, last = np.zeros(0, dtype=np.uint8), np.full(1, -1)
        previous = -1           # the token before what is kept
        for part in data:
            text = np.append(text, np.frombuffer(part, dtype=np.uint8))
            last = self._advance(text, last, previous)
            # Follow the last positions back to where all their encodings meet.
            ends = set(range(max(1, len(text) - self.lookahead + 1), len(text) + 1))
            while len(ends) > 1:
                end = max(ends)
                ends.remove(end)
                ends.add(end - int(self.lengths[last[end]]))
            stable = ends.pop() if ends else 0
            if stable > 0:
                tokens = self.path(last, stable)
                yield from reversed(tokens)
                previous, text, last = tokens[0], text[stable:], last[stable:].copy()
                last[0] = previous
        yield from reversed(self.path(last, len(text)))

    def _advance(self, text: np.ndarray, last: np.ndarray, previous: int) -> np.ndarray:
        if previous < 0:
            return self.last_tokens(text[None, :], last[None, :])[0]
        # Put the token before in front, so that the first new token is checked against it.
        front = self.all_bytes[self.first_byte[previous]:self.first_byte[previous + 1]]
        padded = np.full(len(front), -1)
        full = self.last_tokens(np.append(front, text)[None, :], np.append(padded, last)[None, :], len(front))[0]
        return full[len(front):]

    def _learn(self, texts: list[str]) -> None:
        """Encode distinct pieces of text and remember their tokens."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        names, tokens, counts = [], [self.known_ids], [self.known_counts]
        for text in texts:
            data = text.encode()
            if text in self.special:
                ids = np.array([self.special[text]])
            elif len(data) > LONG:
                ids = np.fromiter(self.stream(data[i:i + 4096] for i in range(0, len(data), 4096)), dtype=np.int64)
            else:
                by_length.setdefault(len(data), []).append((text, data))
                continue
            names.append(text)
            tokens.append(ids)
            counts.append([len(ids)])
        for length, rows in by_length.items():
            for i in range(0, len(rows), SIDE_BY_SIDE):
                some = rows[i:i + SIDE_BY_SIDE]
                data = np.frombuffer(b"".join(d for _, d in some), dtype=np.uint8).reshape(-1, length)
                last = self.last_tokens(data, np.full((len(some), 1), -1))
                # Walk all rows back from the end together.
                end, row, steps = np.full(len(some), length), np.arange(len(some)), []
                while (end > 0).any():
                    steps.append(np.where(end > 0, last[row, end], -1))
                    end = end - np.where(end > 0, self.lengths[steps[-1]], 0)
                found = np.stack(steps[::-1], axis=1)
                names += [text for text, _ in some]
                tokens.append(found[found >= 0])
                counts.append((found >= 0).sum(axis=1))
        self.places.update(zip(names, range(len(self.places), len(self.places) + len(names))))
        self.known_ids, self.known_counts = np.concatenate(tokens), np.concatenate(counts).astype(np.int64)

    def _forget(self) -> None:
        """Start with nothing remembered."""
        self.places: dict[str, int] = {}
        self.known_ids, self.known_counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one text after the other, and where each text's begin.

        The strings of special tokens in a text give their ids.
        """
        parts, ends = [], [0]
        for text in texts:
            for part in self.stops.split(text) if any(t in text for t in self.special) else [text]:
                parts += [part] if part in self.special else SPLIT.findall(part or "")
            ends.append(len(parts))
        new = set(parts) - self.places.keys()
        if len(self.places) + len(new) > CACHE:
            self._forget()
            new = set(parts)
        self._learn(list(new))
        where = np.fromiter(map(self.places.__getitem__, parts), dtype=np.int64, count=len(parts))
        counts = self.known_counts[where]
        begin = np.append(0, np.cumsum(counts))
        source = (np.cumsum(self.known_counts) - self.known_counts)[where]
        ids = self.known_ids[np.arange(begin[-1]) + np.repeat(source - begin[:-1], counts)]
        return ids.astype(np.uint32), begin[ends]

    def decode(self, ids: np.ndarray, chunk: int = 1 << 16) -> Iterator[str]:
        """The text of ``ids`` in parts.  A character split over tokens waits for its last byte."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in range(0, len(ids), chunk):
            some = ids[i:i + chunk].astype(np.int64)
            lengths = self.lengths[some]
            shift = np.repeat(self.first_byte[some] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
            yield machine.decode(self.all_bytes[np.arange(len(shift)) + shift].tobytes())
        yield machine.decode(b"", final=True)


@functools.cache
def load_codec(path: str) -> Codec:
    """The codec of a tokenizer file, once for each Python worker."""
    return Codec(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Returns doc_id, ids (array of int) and decoded.  A null or empty text has no ids and
    decodes to the empty text.  Rows are independent, so repeated rows give repeated
    results.  ``path`` names a byte-level BPE tokenizer file that all executors can read.
    """
    def run(batches):
        codec = load_codec(path)
        for batch in tidy(batches):
            for piece in pieces(batch["text"], BATCH_BYTES):
                part = batch.slice(piece.rows.start, piece.rows.stop - piece.rows.start)
                ids, begin = codec.encode([t or "" for t in part["text"].to_pylist()])
                decoded = ["".join(codec.decode(ids[a:b])) for a, b in zip(begin, begin[1:])]
                lists = pa.ListArray.from_arrays(begin.astype(np.int32), ids.view(np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(decoded, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def digest(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (32-bit little-endian) and of the decoded text."""
    def run(batches):
        for batch in tidy(batches):
            ids = batch["ids"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in batch["decoded"]])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary() -> str:
    """The tokenizer file that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents; digests of both directions."""
    return digest(encode_documents(documents(spark, tables), vocabulary()))
