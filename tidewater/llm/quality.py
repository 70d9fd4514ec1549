"""Text quality from many weak rules instead of one strict filter.

Each rule looks at simple counts of a text and votes for it, against it, or abstains. How
far a rule can be trusted is not set by hand: expectation-maximisation estimates it from
how the rules agree over the whole corpus, without labels. The result is the probability
that a text is good, so one failed rule no longer decides alone.

The corpus is read once. Estimation needs only how often each combination of votes occurs,
which is a table of at most ``3 ** len(RULES)`` rows at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat import FlatTexts, flat_texts
from tidewater.llm.staging import staged, text_batches
from tidewater.sources.tables import read_table

#: Counts of a text: words, their characters, symbols, lines that repeat an earlier one, words in
#: repeated windows of three, lines with a word, words with a letter, letters, letters A-Z and capitals
#: among them, exclamation marks, and lines that end like a sentence.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words",
          "n_letters", "n_latin", "n_capitals", "n_exclamations", "n_closed_lines")

#: What makes each rule vote for a text, and what makes it vote against. Otherwise it abstains.
RULES = {
    "words of usual length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    "few symbols": ("100 * n_symbols <= n_words", "100 * n_symbols > 10 * n_words"),
    "words are made of letters": ("100 * n_letter_words >= 95 * n_words", "100 * n_letter_words < 80 * n_words"),
    "characters are mostly letters": ("100 * n_letters >= 90 * word_chars", "100 * n_letters < 75 * word_chars"),
    "few capitals": ("100 * n_capitals <= 15 * n_latin AND n_latin > 0", "100 * n_capitals > 40 * n_latin"),
    "few exclamations": ("100 * n_exclamations <= n_words", "100 * n_exclamations > 10 * n_words"),
    "lines differ": ("n_dup_lines = 0 AND n_lines > 1", "100 * n_dup_lines > 30 * n_lines"),
    "phrases differ": ("100 * n_repeat_words <= 10 * n_words", "100 * n_repeat_words > 30 * n_words"),
    "lines end like sentences": ("100 * n_closed_lines >= 80 * n_lines", "100 * n_closed_lines < 20 * n_lines"),
}
#: Texts this short or this repetitive are not put to the vote.
FAILED_OUTRIGHT = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
GOOD_FROM = 0.5


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_BLANK = _bytes(" \t\n\v\f\r")
_SYMBOL = _bytes("#*$%&|<>")
_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LATIN = _CAPITAL | _bytes("abcdefghijklmnopqrstuvwxyz")
_CLOSING = _bytes(".!?\"')")
#: The first byte of a character outside ASCII counts as a letter.
_LETTER = _LATIN | (np.arange(256) >= 0xC0)


def _runs(texts: FlatTexts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and code of every run of marked bytes; equal runs share a code."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    bounds = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[inside])])
    code = pc.dictionary_encode(pieces).indices.to_numpy().astype(np.int64)
    return start, start + np.diff(bounds), np.searchsorted(texts.offsets, start, side="right") - 1, code


def _repeated_words(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Marks words in a window of three that occurs at least twice in the same text."""
    marked = np.zeros(len(word), bool)
    at = np.flatnonzero(text[2:] == text[:-2])
    window = text[at]
    for k in range(3):
        window = pd.factorize(window * (int(word.max(initial=0)) + 1) + word[at + k])[0]
    again = at[np.bincount(window)[window] > 1] if len(at) else at
    for k in range(3):
        marked[again + k] = True
    return marked


def count_texts(texts: FlatTexts) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text."""
    data, n = texts.data, len(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[texts.offsets])

    def sums(group: np.ndarray) -> np.ndarray:
        return np.bincount(group, minlength=n)

    solid = ~_BLANK[data]
    start, end, text, word = _runs(texts, solid)
    letters = np.append(0, np.cumsum(_LETTER[data]))
    line_start, line_end, line_text, line = _runs(texts, data != ord("\n"))
    solid_before = np.append(0, np.cumsum(solid))
    filled = solid_before[line_end] > solid_before[line_start]
    line_text, line = line_text[filled], line[filled]
    distinct = np.unique(np.stack([line_text, line]), axis=1)[0]
    last = np.flatnonzero(solid)[solid_before[line_end[filled]] - 1]
    return {
        "n_words": sums(text),
        "word_chars": per_text(solid & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": sums(line_text) - sums(distinct),
        "n_repeat_words": sums(text[_repeated_words(text, word)]),
        "n_lines": sums(line_text),
        "n_letter_words": sums(text[letters[end] > letters[start]]),
        "n_letters": per_text(_LETTER[data]),
        "n_latin": per_text(_LATIN[data]),
        "n_capitals": per_text(_CAPITAL[data]),
        "n_exclamations": per_text(data == ord("!")),
        "n_closed_lines": sums(line_text[_CLOSING[data[last]]]),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in flat_texts(batch.column(1)):
            counts = count_texts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["id", *COUNTS])


def estimate_trust(votes: np.ndarray, times: np.ndarray, steps: int = 200) -> tuple[float, np.ndarray, np.ndarray]:
    """Log odds that a text is good: a base, and what a vote for and against adds, per rule.

    ``votes`` has a row per combination of votes (1, 0 or -1) and ``times`` says how often
    it occurs. Each rule has two accuracies: how often it is right about good texts, and
    about bad ones. They start from the majority and are refined until they settle.
    """
    good = 1 / (1 + np.exp(-votes.sum(1, dtype=float)))
    for _ in range(steps):
        share = (times @ good + 1) / (times.sum() + 2)
        # One imagined right and one wrong vote keep rules that never vote neutral.
        right_if_good = ((times * good) @ (votes > 0) + 1) / ((times * good) @ (votes != 0) + 2)
        right_if_bad = ((times * (1 - good)) @ (votes < 0) + 1) / ((times * (1 - good)) @ (votes != 0) + 2)
        base = float(np.log(share / (1 - share)))
        for_it, against = np.log(right_if_good / (1 - right_if_bad)), np.log((1 - right_if_good) / right_if_bad)
        odds = base + (votes > 0) @ for_it + (votes < 0) @ against
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return base, for_it, against


def rate_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``COUNTS``, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the probability that the text is good, given all votes. ``kept`` is true
    from 0.5 on, unless the text fails outright for being short or repetitive. A null text
    has no words and fails. Rows that repeat an id are rated one by one, other columns are
    ignored, and an empty table gives an empty result.
    """
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = ", ".join(f"{c} long" for c in COUNTS)
    with text_batches(documents.sparkSession):
        counted = staged(chosen.mapInArrow(_count_batches, f"id {chosen.schema['id'].dataType.simpleString()}, {fields}"), "text-counts")
    votes = [F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0) for good, bad in RULES.values()]
    rated = counted.withColumn("base_failed", F.expr(FAILED_OUTRIGHT)).withColumn("votes", F.array(*votes))
    seen = rated.where("NOT base_failed").groupBy("votes").count().collect()
    base, for_it, against = estimate_trust(np.array([r["votes"] for r in seen]).reshape(-1, len(RULES)),
                                           np.array([r["count"] for r in seen], float))
    odds: Column = F.lit(base)
    for k in range(len(RULES)):
        vote = F.col("votes")[k]
        odds = odds + F.when(vote > 0, float(for_it[k])).when(vote < 0, float(against[k])).otherwise(0.0)
    quality = 1 / (1 + F.exp(-odds))
    return rated.withColumn("quality", quality).select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= GOOD_FROM)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality and verdict of every document."""
    return rate_quality(read_table(spark, sf_dir, "documents"))
