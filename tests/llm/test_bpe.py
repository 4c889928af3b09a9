"""Encoding and decoding against the tokenizers library; all texts are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from blockwise.llm.bpe import ForcedBoundaryBpe, encoded, read_tokenizer, round_trip

PARTS = list(" \n\t\r\v\f'\"!?.,;aeiouthsndr0129_-ÉéßäΩж中文字👍") + list("\x85\xa0\x1c\x1f\x00 　​́²½ⅷ")
PARTS += ["'s", "'re", "'LL", "<|endoftext|>", "  ", "the", " and", " world", "\n\n", "''s", "!'s", "qxz", "zq", "aaaaaaaa"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_library(tokenizer_file):
    rng = random.Random(0)
    ours, library = ForcedBoundaryBpe(read_tokenizer(tokenizer_file)), Tokenizer.from_file(tokenizer_file)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.choice([1, 2, 3, 5, 8, 30, 120]))) for _ in range(5000)]
    texts += ["", "a" * 5000, "ab" * 3000, " " * 3000, "中文" * 2000, "thequick" * 2000]
    for text in texts:
        ids = ours.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected, repr(text)
        assert ours.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_fragments_join_to_the_piece_and_no_token_spans_a_cut(tokenizer_file):
    ours = ForcedBoundaryBpe(read_tokenizer(tokenizer_file))
    for piece in ("qxzqjx", "中文字é", "word"):
        parts = ours.fragments(piece)
        assert "".join(parts) == piece
        for left, right in zip(parts, parts[1:]):
            pair = left.encode()[-1:] + right.encode()[:1]
            assert not any(pair in token for token in ours.tokens if token != b"<|endoftext|>")
    assert len(ours.fragments("qxzqjx")) > 1


def test_rejects_other_kinds(tokenizer_file):
    with pytest.raises(ValueError):
        ForcedBoundaryBpe(read_tokenizer(os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")))


def test_tables(spark, tokenizer_file):
    frame = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "two words", 5)], "doc_id long, text string, ids int")
    out = {(r.doc_id, r.ids) for r in encoded(frame, tokenizer_file).collect()}
    assert {(d, len(i)) for d, i in out} == {(1, 0), (None, 8)}
    assert [r.n_tokens for r in round_trip(frame, tokenizer_file).orderBy("n_tokens").collect()] == [0, 0, 2]
    assert round_trip(frame.limit(0), tokenizer_file).count() == 0
