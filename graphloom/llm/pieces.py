"""SentencePiece encoding through a table of distinct chunks.

The tokenizer writes each space as a marker, and none of its pieces has a marker after
another character. So a marked word, which is one or more markers with the characters up to
the next marker, is segmented alike in every text. Nor does a piece join Latin letters with
other characters, which parts a word from its punctuation. Each distinct chunk that is left
is segmented once and kept in a table; a text's ids are the table's entries in the order of
its chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARKER = "▁"

#: Latin letters, as a character class.
LETTERS = "A-Za-z\u00C0-\u024F\u1E00-\u1EFF"


class ChunkTable:
    """Encoder and decoder of one model file. The table is emptied when it holds ``limit`` chunks, which changes no id."""

    def __init__(self, path: str, limit: int = 1_000_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        if self._crosses_chunks() or self._rewrites():
            raise ValueError(f"{path}: pieces cross chunks, or texts are changed before they are segmented")
        self.limit = limit
        self.end = self.model.eos_id()
        self.chunks_of = re.compile(f" *[{LETTERS}]+| *[^ \n{LETTERS}]+| +|\n").findall
        self.line_feed = self.model.encode("\n")[-1]
        self._clear()

    def _clear(self) -> None:
        self.ids: dict[str, bytes] = {"\n": np.int32(self.line_feed).tobytes()}

    def _crosses_chunks(self) -> bool:
        crossing = re.compile(f"[^{MARKER}]{MARKER}|[{LETTERS}][^{LETTERS}]|[^{MARKER}{LETTERS}][{LETTERS}]|\n").search
        m = self.model
        return any(crossing(m.id_to_piece(i)) for i in range(m.get_piece_size())
                   if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i)))

    def _rewrites(self) -> bool:
        sample = "".join(map(chr, range(32, 127))) + "\t\n \uff21e\u0301\u00a0  "
        return self.model.normalize(sample) != MARKER + sample.replace(" ", MARKER)

    def _segment(self, chunks: list[str]) -> None:
        """Add chunks to the table. They are segmented as lines of one text: no piece holds a line feed."""
        ids = np.array(self.model.encode("\n" + "\n".join(chunks) + "\n"), np.int32)
        ends = np.flatnonzero(ids == self.line_feed) * 4
        data = ids.tobytes()
        self.ids.update((chunk, data[a + 4:b]) for chunk, a, b in zip(chunks, ends[:-1].tolist(), ends[1:].tolist()))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text with the end id. Null and empty texts have the end id only."""
        chunks = self.chunks_of(" " + text.replace(MARKER, " ")) if text else []
        new = set(chunks).difference(self.ids)
        if len(self.ids) + len(new) > self.limit:
            self._clear()
            new = set(chunks).difference(self.ids)
        if new:
            self._segment(list(new))
        return np.append(np.frombuffer(b"".join(map(self.ids.__getitem__, chunks)), np.int32), np.int32(self.end))

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def chunk_table(path: str) -> ChunkTable:
    """The table of this worker process; tasks that follow each other share it."""
    return ChunkTable(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` of every row: the ids with an end id, and the text they decode to.

    One row per input row, in one pass without a shuffle; an empty table gives an empty result.
    A null text counts as empty. Other columns are not read. Raises ``ValueError`` for a model
    whose pieces cross white space or that rewrites texts.
    """
    kind = docs.select(f"`{id_col}`").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [table.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids)), pa.array(map(table.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])

    return docs.select(f"`{id_col}`", f"`{text_col}`").mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
