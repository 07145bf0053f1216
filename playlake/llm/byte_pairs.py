"""Encoding texts as byte-pair token ids, and decoding them again.

Texts are cut into words, and each distinct word of a batch is encoded once.
The symbols of all these words lie in one flat array. In each round, every word
merges its pair with the lowest rank, wherever it stands in the word; the ranks
are found by binary search over the sorted pairs of the tokenizer. Words leave
the array when none of their pairs can be merged. Only the neighbours of merged
symbols are looked up again.

The ids are those of the tokenizers library for the same file, without special
tokens around the text; the tokens that the file adds are found inside texts.
Nothing is shuffled, and a task holds the words of about `WORDS` words at a time.

Defined results: null text counts as empty and has no ids; null ids give an
empty text; bytes that are no UTF-8 decode to U+FFFD, and unknown ids to
nothing; repeated rows give a row each; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlake.llm.common import ragged, text_bytes

#: Words that are encoded together, and characters of a text that are cut into words at a time.
WORDS = 1 << 20
PART = 1 << 20
#: Bytes of text that a task takes from a batch at a time.
STEP = 1 << 23
#: The rank of a pair that can't be merged.
NEVER = np.iinfo(np.int32).max

_WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A word always ends before white space, so texts can be cut there.
_GAP = regex.compile(r"(?<=\S)\s")


def byte_letters() -> list[str]:
    """The character that stands for each byte in tokenizer files: itself if it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def has_new_characters(text: str) -> bool:
    """Whether a character isn't assigned in this Python's Unicode tables: newer tables may count it as a letter or not."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class BytePairs:
    """The encoder and decoder of one tokenizer file."""

    def __init__(self, tokenizer_text: str):
        spec = json.loads(tokenizer_text)
        model, before, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not spec["normalizer"]
        if model["type"] != "BPE" or not plain or model.get("ignore_merges") or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("only byte-level BPE tokenizers that take texts as they are can be used")
        self.cutter = Tokenizer.from_str(tokenizer_text).pre_tokenizer
        vocab, letters = model["vocab"], byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.added = {t["content"]: t["id"] for t in added}
        longest = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.find_added = regex.compile("|".join(longest)) if longest else None
        back = {c: b for b, c in enumerate(letters)}
        tokens = {i: bytes(back[c] for c in token) for token, i in vocab.items()} | {i: token.encode() for token, i in self.added.items()}
        in_order = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_ends = np.concatenate([[0], np.cumsum([len(t) for t in in_order])])

    def words(self, text: str) -> Iterator[list[str]]:
        """The text's words, some at a time; tokens that the file adds are words of their own."""
        at = 0
        for found in self.find_added.finditer(text) if self.find_added else ():
            yield from self._cut(text[at : found.start()])
            yield [found[0]]
            at = found.end()
        yield from self._cut(text[at:])

    def _cut(self, text: str) -> Iterator[list[str]]:
        at = 0
        while at < len(text):
            gap = _GAP.search(text, at + PART) if len(text) - at > PART else None
            part = text[at : gap.start() if gap else len(text)]
            at += len(part)
            yield [part[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(part)] if has_new_characters(part) else _WORD.findall(part)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER) if len(self.keys) else np.full(len(wanted), NEVER, np.int32)

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words given by their bytes and n+1 offsets, with the n+1 offsets of the ids."""
        symbols, word = self.first[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        rank = np.full(len(symbols), NEVER, np.int32)  # of each symbol with the next one
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(heads, append=len(word))
            least = np.minimum.reduceat(rank, heads)
            if (least == NEVER).any():
                ready = np.repeat(least == NEVER, sizes)
                done.append((word[ready], symbols[ready]))
                symbols, word, rank = symbols[~ready], word[~ready], rank[~ready]
                least, sizes = least[least < NEVER], sizes[least < NEVER]
            hits = np.flatnonzero(rank == np.repeat(least, sizes))
            # In a run of equal symbols the pairs overlap: every second one counts, from the left.
            new = np.diff(hits, prepend=-2) != 1
            run = np.arange(len(hits))
            hits = hits[(run - np.maximum.accumulate(np.where(new, run, 0))) % 2 == 0]
            if not len(hits):
                break
            symbols[hits] = self.merged[rank[hits]]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            hits -= np.arange(len(hits))
            near = np.zeros(len(word) + 1, bool)
            near[hits] = near[hits - 1] = True  # before the first symbol comes the spare last place
            changed = np.flatnonzero(near[:-1])
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        word, symbols = (np.concatenate(part) for part in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(offsets)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the n+1 offsets of the words' ids."""
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        ids, ends = self.merge(*text_bytes(coded.dictionary))
        sizes = np.diff(ends)
        for k, word in enumerate(coded.dictionary.to_pylist() if self.added else ()):
            if word in self.added:  # its first id is replaced, and the others go
                ids[ends[k]], sizes[k] = self.added[word], 1
        place = coded.indices.to_numpy()
        return ids[ragged(ends[:-1][place], sizes[place])], np.concatenate([[0], np.cumsum(sizes[place])])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        found: list[list[bytes]] = [[] for _ in texts]
        held: list[str] = []
        parts: list[tuple[int, int, int]] = []  # text, first and end word

        def settle() -> None:
            ids, ends = self._encode_words(held)
            ids = ids.astype("<u4")
            for k, a, b in parts:
                found[k].append(ids[ends[a] : ends[b]].tobytes())
            held.clear()
            parts.clear()

        for k, text in enumerate(texts):
            for words in self.words(text or ""):
                parts.append((k, len(held), len(held) + len(words)))
                held += words
                if len(held) >= WORDS:
                    settle()
        if held:
            settle()
        return [b"".join(ids) for ids in found]

    def decode(self, ids: bytes | None) -> str:
        """The text of ids as `encode` gives them."""
        tokens = np.frombuffer(ids or b"", "<u4").astype(np.int64)
        tokens = tokens[tokens < len(self.token_ends) - 1]
        starts = self.token_ends[tokens]
        return self.token_bytes[ragged(starts, self.token_ends[tokens + 1] - starts)].tobytes().decode("utf-8", "replace")


@lru_cache(2)
def byte_pairs(tokenizer_text: str) -> BytePairs:
    return BytePairs(tokenizer_text)


def _by_rows(df: DataFrame, source: str, result: pa.Field, spark_type: str, convert: Callable[[BytePairs, list], list], tokenizer_path: str | None) -> DataFrame:
    """Rows (id, source) with one more column, which `convert` makes of the source with the tokenizer, some rows at a time."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = df.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer.value)
        for batch in batches:
            step = max(1, batch.num_rows * STEP // max(batch.nbytes, 1))
            for first in range(0, batch.num_rows, step):
                rows = batch.slice(first, step)
                yield rows.append_column(result, pa.array(convert(pairs, rows.column(source).to_pylist()), result.type))

    types = dict(df.dtypes)
    return df.mapInArrow(run, ", ".join(f"`{c}` {types[c]}" for c in df.columns) + f", {result.name} {spark_type}")


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """One row per input row: its id and the ids of its text (binary, little-endian unsigned 32-bit).

    `tokenizer_path` names the tokenizer's .json file, by default byte_bpe_50k.json
    in $TOKENIZER_DIR; it is read here and sent along with the tasks.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    encoded = _by_rows(texts, "text", pa.field("ids", pa.binary()), "binary", lambda pairs, rows: pairs.encode(rows), tokenizer_path)
    return encoded.select(id_col, "ids")


def decode_ids(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", tokenizer_path: str | None = None) -> DataFrame:
    """One row per input row: its id, its ids and their text; special tokens stay in the text."""
    ids = encoded.select(F.col(id_col), F.col(ids_col).alias("ids"))
    return _by_rows(ids, "ids", pa.field("text", pa.string()), "string", lambda pairs, rows: [pairs.decode(r) for r in rows], tokenizer_path)
