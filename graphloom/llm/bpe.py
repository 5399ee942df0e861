"""Byte-level BPE as a finite-state transducer that is built while it runs.

Merging by rank looks as if it needs a whole piece at once, but an encoding is
valid exactly when each pair of neighbouring tokens is: re-encoding the two
together gives the same two back. So the last token of every prefix follows from
the last tokens of shorter prefixes, and a token can be emitted as soon as every
way in which a longer token may still begin agrees on it. That bounds the
look-ahead by the longest token.

A state is the last emitted token with the bytes still pending. States and their
transitions are worked out when a text first needs them and looked up from then
on. Decoding is the reverse table followed by an incremental UTF-8 decoder, so
characters whose bytes are spread over tokens or over chunks come out whole.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: How a text is cut into pieces before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Remembered(dict):
    """Results of a function by its argument."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        found = self[key] = self.function(key)
        return found


class Transducer:
    """Encoder over the given ranks. Each table is emptied when it is full, which changes no id.

    ``limit`` bounds the tables of states and of pairs, three times that the table of pieces of text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, limit: int = 400_000):
        import regex

        self.ranks, self.limit, self.text_limit = ranks, limit, 3 * limit
        self.pieces_of = regex.compile(pattern).findall
        self.longer = {t[:n] for t in ranks for n in range(1, len(t))}  # what a longer token may begin with
        self.texts = Remembered(self._decimal)
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._clear()

    def _clear(self) -> None:
        # a state: (last emitted token, pending bytes, for each place where a token may still begin the tokens up to it)
        self.states: list[tuple] = [(None, b"", ((0, ()),))]
        self.numbers: dict[tuple, int] = {(None, b""): 0}
        self.steps: dict[int, tuple[tuple, int]] = {}
        self.pairs: dict[tuple[bytes, bytes, int], bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Tokens by the definition: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, len(self.ranks) + 256) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best >= len(self.ranks) + 256:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that ``token`` is merged from; None for a single byte and for a token that merging never yields."""
        found = self.halves.get(token, 0)
        if found == 0:
            found = None
            for i in range(1, len(token)):
                a, b = token[:i], token[i:]
                if self._known(a) and self._known(b) and self._fits(a, b, self.ranks[token]):
                    found = a, b
                    break
            self.halves[token] = found
        return found

    def _known(self, token: bytes) -> bool:
        return len(token) == 1 or (token in self.ranks and self._halves(token) is not None)

    def _fits(self, a: bytes | None, b: bytes, below: int = 1 << 62) -> bool:
        """Whether token ``b`` may follow ``a``: no merge of a rank under ``below`` joins them, at any time.

        Undoing the merges of both from the last one back gives all pairs that ever stood at
        the boundary. A pair is joined if its merge ranks before the one that ended the pair,
        or equal to it and further left.
        """
        if a is None:
            return self._known(b)
        found = self.pairs.get((a, b, below))
        if found is None:
            if len(self.pairs) > self.limit:
                self.pairs = {}
            found = self.pairs[a, b, below] = self._stay_apart(a, b, below)
        return found

    def _stay_apart(self, a: bytes, b: bytes, below: int) -> bool:
        ranks = self.ranks
        while True:
            if ranks.get(a + b, below) < below:
                return False
            left = ranks[a] if len(a) > 1 else -1
            right = ranks[b] if len(b) > 1 else -1
            if left < 0 and right < 0:
                return True
            if left > right:
                below, a = left, self._halves(a)[1]
            else:
                below, b = right + 1, self._halves(b)[0]

    def _step(self, state: int, byte: int) -> tuple[tuple, int]:
        last, pending, ways = self.states[state]
        pending += bytes((byte,))
        token = None
        open_ways = []
        for at in ways:  # from the longest token that may end here to the shortest
            part = pending[at[0]:]
            if token is None and part in self.ranks and self._fits(at[1][-1] if at[1] else last, part):
                token, way = part, at[1]
            if part in self.longer:
                open_ways.append(at)
        latest = (len(pending), (*way, token))
        if not open_ways:  # no longer token can begin before this place, so all is settled
            out, key, ways = latest[1], (token, b""), ((0, ()),)
        else:
            open_ways.append(latest)
            agreed = 0
            for same in zip(*[w for _, w in open_ways]):
                if same.count(same[0]) < len(same):
                    break
                agreed += 1
            out = latest[1][:agreed]
            cut = sum(map(len, out))
            key = (out[-1] if out else last, pending[cut:])
            ways = tuple([(i - cut, w[agreed:]) for i, w in open_ways]) if agreed else tuple(open_ways)
        to = self.numbers.get(key)
        if to is None:
            to = self.numbers[key] = len(self.states)
            self.states.append((*key, ways))
        return tuple([self.ranks[t] for t in out]), to

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is itself a token stands for itself."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > self.limit:
            self._clear()
        ids: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = steps[state << 8 | byte] = self._step(state, byte)
            ids += step[0]
            state = step[1]
        return ids + [self.ranks[token] for token in self.states[state][2][-1][1]]

    def encode(self, text: str | None) -> bytes:
        """Decimal ids joined by commas; the form in which pieces are remembered and joined fastest."""
        if not text:
            return b""
        if len(self.texts) > self.text_limit:
            self.texts = Remembered(self._decimal)
        return b",".join(map(self.texts.__getitem__, self.pieces_of(text)))

    def _decimal(self, piece: str) -> bytes:
        return ",".join(map(str, self.encode_piece(piece.encode()))).encode()


def decode_bytes(ids: Iterable[int | bytes], tokens: dict[int | bytes, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def decode_stream(chunks: Iterable[Iterable[int | bytes]], tokens: dict[int | bytes, bytes]) -> Iterator[str]:
    """Text of id chunks as they arrive; an unfinished character waits for its remaining bytes."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield utf8.decode(decode_bytes(ids, tokens))
    yield utf8.decode(b"", final=True)


def decode_text(ids: list[int | bytes], tokens: dict[int | bytes, bytes], chunk: int = 4096) -> str:
    """Text of all ``ids``, decoded as a stream of ``chunk`` ids at a time."""
    return "".join(decode_stream((ids[at:at + chunk] for at in range(0, len(ids), chunk)), tokens))


@lru_cache(maxsize=2)
def _tables(path: str) -> tuple[Transducer, dict[bytes, bytes]]:
    ranks = read_ranks(path)
    return Transducer(ranks), {str(i).encode(): token for token, i in ranks.items()}


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids, decoded)`` of every row: ids as decimals joined by commas, and the bytes they decode to.

    One row per input row, in one pass without a shuffle. A null text counts as
    empty: no tokens and empty strings. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, tokens = _tables(ranks_path)
        gc.disable()  # the tables hold no cycles, and looking for some takes a quarter of the time
        try:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    ids = [coder.encode(t) for t in part.column(1).to_pylist()]
                    split = [x.split(b",") if x else [] for x in ids]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(map(len, split), pa.int64()), pa.array(ids, pa.binary()),
                         pa.array([decode_text(x, tokens).encode() for x in split], pa.binary())],
                        ["id", "n_tokens", "ids", "decoded"])
        finally:
            gc.enable()

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded binary")

