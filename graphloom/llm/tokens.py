"""Token ids of whole texts from a byte-pair tokenizer that drops white space.

No token of such a tokenizer spans white space, so a text's ids are those of
its words in turn. Words repeat far more often than texts do, and the parts of
words (letters without their punctuation, in lower case) more often still:
remembering both makes encoding mostly dictionary look-ups. Each memory is
emptied when it holds ``limit`` entries, which bounds it without changing any id.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

#: Below this code point no character combines with another, so canonical composition changes nothing.
PLAIN = 0x250


class WordEncoder:
    """Little-endian unsigned 32-bit ids of whole texts, without added special tokens.

    The tokenizer file must compose (NFC), lower-case, split by one pattern and
    drop white space; words with characters outside the Latin blocks go through
    the whole tokenizer, the others through the same steps taken one by one.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.parts_of = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = tuple(t["content"] for t in rules["added_tokens"])
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: alphabet.pre_tokenize_str(chr(c))[0][0] for c in range(PLAIN)}
        self.limit = limit
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            ids = [t.id for t in self.model.tokenize(part.translate(self.letters))]
            found = self.parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _word(self, word: str) -> bytes:
        low = word.lower()
        if low.isascii() or max(low) < chr(PLAIN):
            if not ("<" in word and any(s in word for s in self.special)):
                if low.isalpha():  # most words are one part, or one and a full stop or comma
                    return self._part(low)
                if low[:-1].isalpha() and low[-1] in ".,":
                    return self._part(low[:-1]) + self._part(low[-1])
                return b"".join([self._part(p) for p in self.parts_of(low)])
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        # only characters that every white-space pattern covers; others stay inside a "word"
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > self.limit:
            self.words, new = {"": b""}, set(words) - {""}
        if len(self.parts) > self.limit:
            self.parts = {}
        for word in new:
            self.words[word] = self._word(word)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; tasks that follow each other share its memory."""
    return WordEncoder(path)
