"""Language identification in two steps: the family first, then the language within it.

Texts become hashed counts of three-byte sequences. Linear support vector machines tell
each family from the rest; within the chosen family, one machine per pair of languages
votes. The machines are fitted on a bounded sample of labelled rows, and every text is
scored whole, in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat import LOWER, WORD_BYTES, FlatTexts, flat_texts, list_column
from tidewater.llm.heldout import held_out, learnable
from tidewater.sources.tables import read_table

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "da": "germanic", "sv": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}
#: Labelled rows that the machines are fitted on, spread evenly over the languages.
SAMPLE_ROWS = 4_000
UNDETERMINED = "und"

_BITS = 12
_SCALE = 20.0
_LETTERS = np.where(WORD_BYTES & ~((np.arange(256) >= 48) & (np.arange(256) < 58)), LOWER, 32).astype(np.uint32)


def sequence_buckets(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each three-byte sequence that holds a letter, and its text's index.

    Everything but letters counts as one blank before the hashing.
    """
    c = _LETTERS[texts.data]
    if len(c) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:]
    inside = (c[1:-1] != 32) | ((c[:-2] != 32) & (c[2:] != 32))
    edge = texts.offsets[1:-1]
    for back in (1, 2):  # sequences that cross into the next text
        crossing = edge - back
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    at = np.flatnonzero(inside)
    bucket = (code[at] * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    return bucket.astype(np.int64), np.searchsorted(texts.offsets, at, side="right") - 1


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> np.ndarray:
    """Weights and bias (last) of a linear SVM with squared hinge loss.

    Both classes weigh the same. Accelerated gradient steps over the whole sample.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    ahead, momentum = w.copy(), 1.0
    rate = 1.0 / (2.0 * float((np.einsum("ij,ij->i", x, x) * weight).sum()) + 2.0 + penalty)
    for _ in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = -2 * weight * y * gap
        gradient = np.append(pull @ x, pull.sum()).astype(np.float32)
        gradient[:-1] += penalty * ahead[:-1]
        new = ahead - rate * gradient
        grown = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / grown * (new - w), new, grown
    return w


@dataclass
class LanguageModel:
    """Weights by sequence bucket: families against the rest, then pairs of languages."""

    languages: list[str]
    family_of: np.ndarray  # by language
    families: np.ndarray  # (buckets + bias, families)
    pairs: list[tuple[int, int]]
    between: np.ndarray  # (buckets + bias, pairs)

    def predict(self, texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of each text, and how sure that is (0 to 1)."""
        bucket, owner = sequence_buckets(texts)
        rows, wide = len(texts), 1 << _BITS
        counts = np.bincount(owner * wide + bucket, minlength=rows * wide).reshape(rows, wide).astype(np.float32)
        x = counts * (_SCALE / np.maximum(1, counts.sum(1, keepdims=True)))
        by_family = x @ self.families[:-1] + self.families[-1]
        family = by_family.argmax(1)
        by_pair = x @ self.between[:-1] + self.between[-1]
        votes = np.zeros((rows, len(self.languages)))
        least = np.full((rows, len(self.languages)), 5.0)  # the closest call of each language
        for k, (a, b) in enumerate(self.pairs):
            margin = by_pair[:, k]
            votes[:, a] += margin > 0
            votes[:, b] += margin <= 0
            least[:, a] = np.minimum(least[:, a], margin)
            least[:, b] = np.minimum(least[:, b], -margin)
        standing = np.where(self.family_of == family[:, None], votes + np.tanh(least) / 4, -np.inf)
        best = standing.argmax(1)
        each = np.arange(rows)
        sure = np.minimum(by_family[each, family] if self.families.shape[1] > 1 else 5.0, least[each, best])
        return best, 1 / (1 + np.exp(-3.0 * np.clip(sure, -5, 5)))


def _sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Languages and features of an even sample of about ``rows`` labelled texts."""
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    wide = 1 << _BITS
    if not counts:
        return np.zeros(0, object), np.zeros((0, wide), np.float32)
    each, draws = rows // len(counts), 1 << 20
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(draws, draws * each // n))])
    drawn = labelled.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(draws)) < share[F.col(lang_col)])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in flat_texts(batch.column(1)):
                bucket, owner = sequence_buckets(texts)
                x = np.bincount(owner * wide + bucket, minlength=len(texts) * wide).reshape(-1, wide)
                x = (x * (_SCALE / np.maximum(1, x.sum(1, keepdims=True)))).astype(np.float32)
                text, some = np.nonzero(x)
                size = np.bincount(text, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), list_column(some.astype(np.int16), size, pa.int16()),
                     list_column(x[text, some], size, pa.float32())], ["lang", "buckets", "shares"])

    table = drawn.select(lang_col, text_col).mapInArrow(
        features, "lang string, buckets array<smallint>, shares array<float>").toArrow()
    x, at = np.zeros((len(table), wide), np.float32), 0
    for batch in table.to_batches():
        row = at + np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1)).to_numpy())
        x[row, batch.column(1).flatten().to_numpy()] = batch.column(2).flatten().to_numpy()
        at += len(batch)
    return np.array(table["lang"].to_pylist(), object), x


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  families: Mapping[str, str] = FAMILIES, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on about ``sample_rows`` of the rows with a language, or None without any.

    The sample (a few kilobytes a row) is all that reaches the driver.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    lang, x = _sample(known, id_col, text_col, lang_col, sample_rows)
    languages = sorted(set(lang))
    if not languages:
        return None
    names = sorted({families.get(n, n) for n in languages})
    family_of = np.array([names.index(families.get(n, n)) for n in languages])
    row_family = family_of[[languages.index(n) for n in lang]]
    by_family = np.stack([fit_svm(x, row_family == k) for k in range(len(names))], 1)
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    between = [np.zeros((x.shape[1] + 1, 0), np.float32)]
    for a, b in pairs:
        rows = (lang == languages[a]) | (lang == languages[b])
        between.append(fit_svm(x[rows], lang[rows] == languages[a])[:, None])
    return LanguageModel(languages, family_of, by_family, pairs, np.concatenate(between, 1))


def predict_languages(documents: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with ``lang_pred`` and ``score`` (0 to 1) added.

    A text that is null or has no letter is undetermined (``und``) with score 0, and so is
    every text when there was nothing to learn from. Ties go to the first language in
    alphabetical order. Columns that already bear the new names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return documents.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang string, sure double")
    def identify(texts: pa.Array) -> pa.Array:
        names = pa.array(model.languages)
        parts = [model.predict(flat) for _, flat in flat_texts(texts)]
        best = np.concatenate([np.zeros(0, np.int64), *(b for b, _ in parts)])
        sure = np.concatenate([np.zeros(0), *(s for _, s in parts)])
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(sure, pa.float64())], ["lang", "sure"])

    guess = identify(F.col(text_col))
    return (documents.select(*kept, guess.alias("_guess"), lettered.alias("_lettered"))
            .select(*kept,
                    F.when(F.col("_lettered"), F.col("_guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                    F.when(F.col("_lettered"), F.col("_guess.sure")).otherwise(0.0).alias("score")))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_languages(documents.where(learnable("doc_id")))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
