"""Exact token ids of whole texts, with each distinct word encoded once.

Byte-pair encoders split a text into words before merging. Where a tokenizer
file uses one of the two word splits known here, a text is cut at its spaces,
each distinct chunk is encoded once per worker and the ids are joined. Any
other file, and any text whose words depend on unusual spacing, goes to the
``tokenizers`` library whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

#: Chunks that a worker remembers for a tokenizer, and the most characters of one: some 200 MB at most.
REMEMBERED, LONGEST = 1_000_000, 40
#: A line break between two words.
BREAK = re.compile(r"(?<=\S)\n(?=\S)")
#: Characters that are not white space to tokenizers but are to ``str.split``.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible ones as themselves, others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


class _Whole(Exception):
    """A chunk whose tokens depend on the text around it."""


class _Chunks(dict):
    """Ids by chunk, as little-endian 32-bit bytes. ``space``: chunks follow a space that counts."""

    letters = byte_letters()

    def __init__(self, tokenizer, space: bool, newline: bytes, after: _Chunks | None = None):
        super().__init__()
        self.prefix, self.newline, self.after = " " * space, newline, self if after is None else after
        self.room = REMEMBERED
        self.mark = self.prefix.translate(self.letters)
        self.model = tokenizer.model.tokenize
        self.whole = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha() and (chunk.isascii() or unicodedata.is_normalized("NFC", chunk)):
            written = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model(self.mark + written)]).tobytes()
        elif not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Whole
        elif "\n" in chunk and len(lines := BREAK.split(chunk)) > 1:
            return self.newline.join([self[lines[0]], *map(self.after.__getitem__, lines[1:])])
        elif chunk[-1] in ".,!?;:" and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self.after[chunk[-1]]
        else:
            ids = self.whole(self.prefix + chunk)
        if len(chunk) <= LONGEST and len(self) < self.room:
            self[chunk] = ids
        return ids


class Encoder:
    """Token ids of a text as little-endian 32-bit bytes; null and empty texts have none.

    ``path`` names a file of the ``tokenizers`` library. The names of special
    tokens are ordinary text where they occur in a document.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        byte_level = steps[-1]["type"] == "ByteLevel" and not steps[-1]["add_prefix_space"]
        self.keeps_space = byte_level and len(steps) == 1 and steps[0]["use_regex"] and not parts["normalizer"]
        self.drops_space = byte_level and len(steps) == 2 and steps[0].get("behavior") == "Removed" and "Lowercase" in str(parts["normalizer"])
        self.first = _Chunks(tokenizer, False, b"")
        self.first.newline = self.first.whole("\n") if self.keeps_space else b""
        self.rest = _Chunks(tokenizer, True, self.first.newline, self.first) if self.keeps_space else self.first
        if self.keeps_space:
            self.first.room = self.rest.room = REMEMBERED // 2

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.drops_space and not any(c in text for c in SEPARATORS + "Σİ"):
            return b"".join(map(self.first.__getitem__, text.lower().split()))
        if self.keeps_space:
            head, *tail = text.split(" ")
            try:
                return self.first[head] + b"".join(map(self.rest.__getitem__, tail))
            except _Whole:
                pass
        return self.first.whole(text)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)
