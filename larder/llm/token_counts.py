"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie. Where a word leaves it, the node's failure link says
which node to go on from, and a number stored with the link says how many
tokens were finished on the way. Only numbers are added; no token is built.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from unicodedata import normalize

import regex
from pyspark.sql import DataFrame, SparkSession

from larder.llm.common import map_rows, read_documents
from larder.llm.encoding import LONGEST, REMEMBERED, byte_letters

END = "\n"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class LongestMatch:
    """Number of tokens of a word, by longest match from the left.

    Tokens that end in ``end`` match at a word's end only, as vocabularies with
    word ends have it; after any other token, the word's end costs nothing. A word with a character that no token covers is one
    unknown token.
    """

    def __init__(self, tokens, end: str = "</w>"):
        children, final, frontier = [{}], [False], [0]
        for token in [*tokens, END]:
            node = 0
            for char in token[: -len(end)] + END if token.endswith(end) and token != end else token:
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][char]
            final[node] = node > 0
        link, popped = [None] * len(children), [0] * len(children)
        for node in frontier:
            for char, child in children[node].items():
                frontier.append(child)
                if final[child]:
                    link[child], popped[child] = 0, int(child != children[0][END])
                    continue
                back, count = link[node], popped[node]
                while back is not None and char not in children[back]:
                    back, count = link[back], count + popped[back]
                if back is not None:
                    link[child], popped[child] = children[back][char], count
        self.children, self.link, self.popped = children, link, popped

    def __getitem__(self, word: str) -> int:
        node, count = 0, 0
        for char in word + END:
            while node is not None and char not in self.children[node]:
                node, count = self.link[node], count + self.popped[node]
            if node is None:
                break
            node = self.children[node][char]
        while node:
            node, count = self.link[node], count + self.popped[node]
        return 1 if node is None else count


class _Chunks(dict):
    """Number of tokens between two spaces."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            self.words = LongestMatch(json.load(file)["model"]["vocab"])
        self.letters = byte_letters()

    def __missing__(self, chunk: str) -> int:
        count = sum(
            self.words[word.encode().decode("latin-1").translate(self.letters)]
            for word in WORDS.findall(normalize("NFC", chunk))
        )
        if len(chunk) <= LONGEST and len(self) < REMEMBERED:
            self[chunk] = count
        return count


@lru_cache(maxsize=2)
def _counter(path: str) -> _Chunks:
    return _Chunks(path)


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, 0 for null and empty texts.

    ``vocabulary`` names a ``tokenizers`` file with byte-level tokens and word
    ends; texts are lower-cased. Other columns are ignored.
    """

    def rows(batch):
        count = _counter(vocabulary).__getitem__
        return {"doc_id": batch["doc_id"], "n_tokens": [sum(map(count, (text or "").lower().split())) for text in batch["text"]]}

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Count the longest-match tokens of a folder's ``documents``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_documents(spark, folder), vocabulary)
