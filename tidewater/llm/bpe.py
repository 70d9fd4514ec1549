"""BPE encoding and decoding of whole texts with a public vocabulary.

The vocabulary file (JSON of a lower-casing word BPE) gives the merges; nothing is
trained. Each task keeps the words it has met, so a word is merged once per task. New
words are merged together: their symbols lie in one flat array, every round looks up the
rank of each adjacent pair by binary search in the sorted pair keys, and each word
applies its lowest-ranked pair.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat import SpanHash, mixed, spread
from tidewater.sources.tables import read_table

#: Words that a task remembers before it starts afresh; bounds memory, not results.
REMEMBERED_WORDS = 200_000
#: Bytes of text, or tokens, that are worked on at once.
BATCH_BYTES = 1 << 17
BATCH_TOKENS = 1 << 15

#: Kinds of characters that words are cut by.
SPACE, LETTER, NUMBER, OTHER = range(4)
#: English endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    # Decoded from one array: a string object for each character would take a hundred megabytes.
    everything = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the rest take code points from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    out, spare = [], 256
    for b in range(256):
        if b in printable:
            out.append(chr(b))
        else:
            out.append(chr(spare))
            spare += 1
    return out


class WordBpe:
    """Encoder of one vocabulary, built from the file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.end = spec["model"].get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.tokens = [""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.tokens[i] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.tokens[i] = token
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = (left << 32) | right
        # A pair listed twice has its last rank, as in a map filled in order.
        order = np.lexsort((-np.arange(len(keys)), keys))
        first = np.ones(len(keys), bool)
        first[1:] = keys[order][1:] != keys[order][:-1]
        order = order[first]
        self.keys, self.rank, self.made = keys[order], order.astype(np.int64), made[order]
        alphabet = byte_alphabet()
        self.inner = np.array([vocab.get(c, -1) for c in alphabet], np.int64)
        self.final = np.array([vocab.get(c + self.end, -1) for c in alphabet], np.int64)
        self.kinds = character_kinds()
        self.forget()

    def forget(self) -> None:
        """Start the memory of words afresh; the special tokens come first in it."""
        self.flat = np.array([*self.special.values()], np.int32)
        self.begin = np.arange(len(self.flat))
        self.count = np.ones(len(self.flat), np.int64)
        self.hashes = np.zeros(0, np.uint64)
        self.index = np.zeros(0, np.int64)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, end to end, and how many each word has."""
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        word = np.repeat(np.arange(len(words)), size)
        symbol = self.inner[data]
        last = np.cumsum(size) - 1
        symbol[last] = self.final[data[last]]
        known = symbol >= 0
        symbol, word = symbol[known], word[known]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        while len(symbol) > 1:
            pair = (symbol[:-1] << 32) | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.rank[at], none)
            lowest = np.full(len(words), none, np.int64)
            np.minimum.at(lowest, word[:-1], rank)
            # Words without a pair left are finished and leave the array.
            open_word = lowest < none
            keep = open_word[word]
            if not keep.all():
                done.append((word[~keep], symbol[~keep]))
                both = keep[:-1] & keep[1:]
                rank, at = rank[both], at[both]
                symbol, word = symbol[keep], word[keep]
                if not len(symbol):
                    break
                # Pairs across two words that now touch have no rank.
                full_rank = np.full(len(symbol) - 1, none, np.int64)
                full_at = np.zeros(len(symbol) - 1, np.int64)
                place = np.flatnonzero(keep)
                adjacent = np.diff(place) == 1
                full_rank[adjacent], full_at[adjacent] = rank, at
                rank, at = full_rank, full_at
            hit = (rank < none) & (rank == lowest[word[:-1]])
            # In a run of overlapping hits (a a a) every second one merges, from the left.
            where = np.flatnonzero(hit)
            fresh = np.ones(len(where), bool)
            fresh[1:] = np.diff(where) > 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(where)), 0))
            where = where[(np.arange(len(where)) - run) % 2 == 0]
            symbol[where] = self.made[at[where]]
            stay = np.ones(len(symbol), bool)
            stay[where + 1] = False
            symbol, word = symbol[stay], word[stay]
        done.append((word, symbol))
        word = np.concatenate([w for w, _ in done])
        symbol = np.concatenate([s for _, s in done])
        order = np.argsort(word, kind="stable")
        return symbol[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # Capital sigma has one lower case here, whatever follows it.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word: a run of letters, one number, or a run of others."""
        kind = self.kinds[codes]
        first = np.ones(len(codes), bool)
        first[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        quote = np.flatnonzero(first & (codes == ord("'")))
        if len(quote):
            padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
            for ending in ENDINGS:
                same = np.ones(len(quote), bool)
                for k, c in enumerate(ending, 1):
                    same &= padded[quote + k] == ord(c)
                found = quote[same]
                first[found + 1] = False
                after = found + 1 + len(ending)
                first[after[after < len(codes)]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(codes))
        word = kind[start] != SPACE
        return start[word], end[word]

    def learn(self, text: str, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Index in the memory of each word, after merging those not met before."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        unique, place, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, unique)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == unique[known]
        new = place[~known]
        if len(new):
            flat, count = self.merge_words([text[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())])
            index = len(self.count) + np.arange(len(new))
            self.begin = np.concatenate([self.begin, np.cumsum(count) - count + len(self.flat)])
            self.count = np.concatenate([self.count, count])
            self.flat = np.concatenate([self.flat, flat])
            self.hashes = np.insert(self.hashes, at[~known], unique[~known])
            self.index = np.insert(self.index, at[~known], index)
            at = np.searchsorted(self.hashes, unique)
        return self.index[at][back]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each text has."""
        parts: list[str] = []
        special: list[tuple[int, int]] = []  # a special token's own string: after which part, which one
        last = np.zeros(len(texts) + 1, np.int64)
        for k, text in enumerate(texts):
            if text and self.split_special and "<|" in text:
                for j, part in enumerate(self.split_special.split(text)):
                    if j % 2:
                        special.append((len(parts), [*self.special].index(part)))
                    else:
                        parts.append(self.normal(part))
            else:
                parts.append(self.normal(text) if text else "")
            last[k + 1] = len(parts)
        joined = "\n".join(parts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edge = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
        start, end = self.spans(codes) if len(codes) else (np.zeros(0, np.int64),) * 2
        hashes = mixed(SpanHash(codes.astype(np.uint64) + np.uint64(1))(start, end))
        word = self.learn(joined, start, end, hashes) if len(start) else np.zeros(0, np.int64)
        words_to = np.searchsorted(start, edge)  # words before each part
        bounds = words_to[last]
        if special:
            after = np.array([p for p, _ in special])
            word = np.insert(word, words_to[after], [i for _, i in special])
            bounds = bounds + np.searchsorted(after, last)
        count = self.count[word]
        group, place = spread(count)
        total = np.concatenate([[0], np.cumsum(count)])
        return self.flat[self.begin[word][group] + place], np.diff(total[bounds])


def _runs_of(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """First and last row of runs whose sizes add up to about ``most`` each."""
    group = np.cumsum(np.asarray(pc.fill_null(sizes, 0), np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, b
    pa.default_memory_pool().release_unused()  # else the worker holds what Arrow has freed


def _encoder(bpe: WordBpe):
    """Turns batches of (id, text) into (id, ids)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _runs_of(pc.binary_length(batch.column(1)), BATCH_BYTES):
                ids, counts = bpe.encode(batch.column(1).slice(a, b - a).to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["id", "ids"])
    return encode


def _decoder(bpe: WordBpe):
    """Turns batches of (id, ids) into (id, ids, decoded)."""
    tokens = pa.array(bpe.tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _runs_of(pc.list_value_length(batch.column(1)), BATCH_TOKENS):
                ids = batch.column(1).slice(a, b - a)
                begin, end = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
                lists = pa.ListArray.from_arrays(pc.subtract(ids.offsets, begin), tokens.take(ids.values.slice(begin, end - begin)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), ids, pc.binary_join(lists, " ")], ["id", "ids", "decoded"])
    return decode


def encode_texts(documents: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every text: one row per document with its id and ``ids``.

    ``vocabulary`` is the content of the vocabulary file. A null or empty text has no
    ids. Rows with equal or null document ids are encoded one by one; other columns are
    left out.
    """
    encode = _encoder(WordBpe(vocabulary))  # built once; tasks get its arrays, a few megabytes
    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col), F.col(text_col))
            .mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``: the tokens of ``ids``, special ones included, joined by a space.

    The vocabulary marks the end of each word inside its tokens, so joining them this way
    loses nothing. No ids give an empty text.
    """
    decode = _decoder(WordBpe(vocabulary))
    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(id_col, "ids")
            .mapInArrow(decode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col))


def encode_and_decode(documents: DataFrame, vocabulary: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``ids`` and ``decoded`` of every text, as the two functions above give them.

    Both run in one pass, so each task needs one Python process instead of two.
    """
    bpe = WordBpe(vocabulary)
    encode, decode = _encoder(bpe), _decoder(bpe)
    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col), F.col(text_col))
            .mapInArrow(lambda batches: decode(encode(batches)), f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def read_vocabulary(folder: str, name: str = "word_bpe_49k.json") -> str:
    """Content of a vocabulary file in a folder that the driver can read."""
    with open(f"{folder.rstrip('/')}/{name}", encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and checksums of every document's tokens and of the text they decode to."""
    import os
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return encode_and_decode(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
