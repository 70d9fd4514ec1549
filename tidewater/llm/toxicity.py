"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Only documents carry labels, so words are labelled first: a word, or a word beginning, is
toxic if it stands in many different places of toxic sample texts and hardly any of the
others. The field learns from these labelled tokens by what words look like and what stands
before them. Forward-backward marginals over whole texts give the spans; a document's score
is a logistic function of how many toxic tokens the marginals add up to.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat import BYTE_VALUES, LOWER, FlatTexts, SpanHash, flat_texts, forget_tables, list_column, mixed
from tidewater.llm.heldout import held_out, learnable
from tidewater.sources.tables import read_table

#: Labelled texts the field is fitted on, half of them toxic, and the longest among them.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 3_000, 20_000
#: Share of a word's contexts that must lie in toxic texts, and the number of words that may
#: pass by chance in the whole sample; the contexts that a word needs follow from it.
TOXIC_SHARE, BY_CHANCE = 0.95, 0.01

_BITS = 17
_VIEWS = 6


def token_features(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of every word (views x words), its span, and its text.

    The views are the word, its first four, five and six bytes, its last three, and the
    word before it.
    """
    start, end, text = texts.word_spans()
    hashes = SpanHash(BYTE_VALUES[LOWER[texts.data]])
    spans = [(start, end), *[(start, np.minimum(end, start + k)) for k in (4, 5, 6)], (np.maximum(start, end - 3), end)]
    word = [mixed(hashes(a, b) + np.uint64(k)) for k, (a, b) in enumerate(spans)]
    before = np.roll(word[0], 1) ^ np.uint64(0x5BD1E995)
    if len(text):
        before[np.append(True, text[1:] != text[:-1])] = 0
    shift = np.uint64(64 - _BITS)
    return np.stack([w >> shift for w in [*word, mixed(before)]]).astype(np.int32), start, end, text


def _along(steps: np.ndarray) -> np.ndarray:
    """Row vectors v(t) = v(t-1) @ steps(t), scaled to sum 1, for a long chain of 2 x 2 steps.

    The chain is cut into lanes that advance together: first the product of each lane, then
    its entry vector, then all vectors inside.
    """
    n = len(steps)
    wide = max(1, int(np.sqrt(n)))
    lanes = -(-n // wide)
    padded = np.tile(np.eye(2), (lanes * wide, 1, 1))
    padded[:n] = steps
    m = np.ascontiguousarray(padded.reshape(lanes, wide, 4).transpose(1, 2, 0))
    a, b, c, d = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for p, q, r, s in m:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    entry = np.empty((2, lanes))
    x, y = 0.5, 0.5
    for k in range(lanes):
        entry[:, k] = x, y
        x, y = x * a[k] + y * c[k], x * b[k] + y * d[k]
        x, y = x / (x + y), y / (x + y)
    out = np.empty((wide, 2, lanes))
    x, y = entry
    for k, (p, q, r, s) in enumerate(m):
        x, y = x * p + y * r, x * q + y * s
        total = x + y
        x, y = x / total, y / total
        out[k] = x, y
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


@dataclass
class ToxicField:
    """Weights of the toxic state against the clean one, by view and bucket, and transitions."""

    weights: np.ndarray  # views x buckets
    bias: float
    moves: np.ndarray  # 2 x 2, log scale
    by_count: tuple[float, float] = (1.0, 0.0)  # slope and offset of the document score

    def marginals(self, features: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each token is toxic, and of each pair of states at each step (2 x 2)."""
        n = features.shape[1]
        if not n:
            return np.zeros(0), np.zeros((0, 2, 2))
        odds = self.bias + sum(w[f] for w, f in zip(self.weights, features))
        odds = np.clip(odds, -30, 30)
        seen = np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], 1)
        steps = np.exp(self.moves)[None] * seen[:, None, :]
        first = np.append(True, text[1:] != text[:-1])
        steps[first] = seen[first][:, None, :]  # a new text forgets what was before
        ahead = _along(steps)
        back = np.full((n, 2), 0.5)
        if n > 1:
            back[:-1] = _along(steps[:0:-1].transpose(0, 2, 1))[::-1]
        both = ahead * back
        pairs = np.concatenate([np.full((1, 2), 0.5), ahead[:-1]])[:, :, None] * steps * back[:, None, :]
        pairs[first] = 0
        total = pairs.sum((1, 2), keepdims=True)
        return both[:, 1] / both.sum(1), pairs / np.where(total > 0, total, 1)

    def score(self, amount: np.ndarray) -> np.ndarray:
        slope, offset = self.by_count
        return 1 / (1 + np.exp(-np.clip(slope * np.log(amount + 1e-3) + offset, -30, 30)))


def label_tokens(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens of toxic texts are toxic themselves.

    Occurrences after the same word count once, so copies of one text prove nothing.
    """
    labelled = np.zeros(features.shape[1], bool)
    size = 1 << _BITS
    for view in range(4):
        context = np.unique(features[view].astype(np.int64) * size * 2 + features[5].astype(np.int64) * 2 + toxic[text])
        word, bad = context // (size * 2), context % 2
        contexts = np.bincount(word, minlength=size)
        in_toxic = np.bincount(word, bad, minlength=size)
        usual = in_toxic.sum() / max(1, contexts.sum())
        enough = np.log(BY_CHANCE / max(1, (contexts > 0).sum())) / np.log(min(usual, 0.99)) if usual else np.inf
        labelled |= ((in_toxic >= enough) & (in_toxic >= TOXIC_SHARE * contexts))[features[view]]
    return labelled & toxic[text].astype(bool)


def fit_field(texts: list[str], toxic: np.ndarray, rounds: int = 30) -> ToxicField:
    """Fit tokens by likelihood (Adam steps over the sample), then the document score."""
    parts = [token_features(flat) + (at,) for at, flat in flat_texts(pa.array(texts, pa.string()), 1 << 30, len(texts))]
    features, _, _, text, _ = parts[0]
    tag = label_tokens(features, text, toxic)
    field = ToxicField(np.zeros((_VIEWS, 1 << _BITS), np.float32), -2.0, np.zeros((2, 2)))
    inner = np.append(False, text[1:] == text[:-1])
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (tag[:-1][inner[1:]].astype(int), tag[1:][inner[1:]].astype(int)), 1)
    speed, scale, moved = 0.3, np.zeros_like(field.weights), np.zeros_like(field.weights)
    for k in range(1, rounds + 1):
        chance, pairs = field.marginals(features, text)
        off = tag - chance
        slope = np.stack([np.bincount(f, off, minlength=1 << _BITS) for f in features]) - 0.05 * field.weights
        moved = 0.8 * moved + 0.2 * slope
        scale = 0.9 * scale + 0.1 * slope**2
        field.weights = (field.weights + speed * (moved / (1 - 0.8**k)) / (np.sqrt(scale / (1 - 0.9**k)) + 1e-2)).astype(np.float32)
        field.bias += float(np.clip(10 * off.mean(), -0.2, 0.2))
        field.moves += np.clip((seen_pairs - pairs.sum(0)) / (seen_pairs + 10), -0.2, 0.2)
    amount = np.bincount(text, field.marginals(features, text)[0] ** 2, minlength=len(texts))
    field.by_count = _logistic(np.log(amount + 1e-3), toxic)
    return field


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, kept finite by a little shrinkage."""
    design, w, shrink = np.stack([x, np.ones(len(x))], 1), np.zeros(2), np.array([0.1, 0.01])
    loss = lambda w: np.logaddexp(0, design @ w).sum() - y @ (design @ w) + (shrink * w * w).sum() / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.diag(shrink), design.T @ (y - p) - shrink * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return float(w[0]), float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> ToxicField | None:
    """Fit on about ``sample_texts`` labelled texts; None unless both labels occur.

    Only texts of up to ``SAMPLE_CHARACTERS`` characters are used, so the sample is bounded.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col)
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return None
    draws = 1 << 20
    share = F.when(F.col(label_col) == 1, draws * sample_texts // 2 // counts[1]).otherwise(draws * sample_texts // 2 // counts[0])
    drawn = usable.where(F.pmod(F.xxhash64(id_col), F.lit(draws)) < share)
    # The sample is bounded, so its ids can go to every task that reads the texts.
    sample = documents.where(F.length(text_col) <= SAMPLE_CHARACTERS).join(F.broadcast(drawn), id_col).select(
        text_col, label_col).toArrow()
    toxic = sample[label_col].to_numpy().astype(np.int64)
    field = fit_field(sample[text_col].to_pylist(), toxic) if 0 < toxic.sum() < len(toxic) else None
    forget_tables()
    return field


def toxic_spans(documents: DataFrame, field: ToxicField | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1) and ``spans`` (start, end in characters).

    Spans cover neighbouring words that are more likely toxic than not. A text without
    words, null or not, has score 0 and no span, and so has every text when there was nothing
    to learn from. Rows are scored one by one, whatever their ids.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            for at, texts in flat_texts(batch.column(1)):
                features, start, end, text = token_features(texts)
                if field is None:
                    chance, score = np.zeros(len(text)), np.zeros(len(texts))
                else:
                    chance = field.marginals(features, text)[0]
                    score = field.score(np.bincount(text, chance**2, minlength=len(texts)))
                    score[np.bincount(text, minlength=len(texts)) == 0] = 0
                hit = np.flatnonzero(chance > 0.5)
                new = np.ones(len(hit), bool)
                new[1:] = (np.diff(hit) > 1) | (np.diff(text[hit]) > 0)
                first, last = hit[new], hit[np.append(new[1:], True)] if len(hit) else hit
                characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                base = characters[texts.offsets[text[first]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array((characters[start[first]] - base).astype(np.int32)),
                     pa.array((characters[end[last]] - base).astype(np.int32))], fields=list(place))
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=len(texts)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array(score),
                    pa.ListArray.from_arrays(pa.array(offsets), spans)], ["id", "score", "spans"])

    return documents.select(id_col, text_col).mapInArrow(
        tag, f"id {kind}, score double, spans array<struct<start:int,end:int>>").withColumnRenamed("id", id_col)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learnt outside the held-out third."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(learnable("doc_id")).select("doc_id", "toxic")
    field = fit_toxicity(documents, labels)
    return toxic_spans(documents, field).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
