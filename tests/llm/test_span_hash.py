"""Different texts must not share a hash, also those made up to collide.

The made-up texts follow the parity of the ones in a binary number. Swapping the two
characters of such a text keeps every polynomial hash modulo a power of two.
"""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe, flat, lines


def mirrored(one, other, size=2048):
    odd = [bin(i).count("1") % 2 for i in range(size)]
    return "".join(other if x else one for x in odd), "".join(one if x else other for x in odd)


@pytest.mark.parametrize("size", [1, 300, 40_000])
def test_a_span_hashes_alike_wherever_it_stands(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 1 << 63, size, dtype=np.int64).astype(np.uint64)
    at = flat.SpanHash(np.concatenate([values, values[:1], values]))
    start = rng.integers(0, size, 500)
    end = rng.integers(start, size) + 1
    assert (at(start, end) == at(start + size + 1, end + size + 1)).all()
    assert len({tuple(values[a:b]) for a, b in zip(start, end)}) == len(np.unique(at(start, end)))


def test_a_crafted_line_is_no_repeat(spark):
    rows = list(enumerate(mirrored("a", " ")))
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows)


def test_a_crafted_word_keeps_its_own_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    text = " ".join(mirrored("a", "b"))
    (row,) = bpe.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), bpe.read_vocabulary(folder)).collect()
    assert row.ids == library.encode(text, add_special_tokens=False).ids
