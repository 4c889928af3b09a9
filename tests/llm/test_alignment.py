"""Aligned tokens against the tokenizer libraries; all texts are made up for the test."""

import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from blockwise.llm.alignment import TokenizerPair, align, count_links
from blockwise.llm.bpe import byte_characters

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = ["the", "Quick", "brown-fox", "don't", "x1y22", "naïve", "漢字", "🙂", "  ", "\n", "\t \n", "<|endoftext|>", "<s>", "<0x0A>", "３", "12345678", "aaaaaaaa", "..."]
TEXTS = [None, "", " ", "  ", "\n", "a", " a ", "a ▁ b", "\x00\x1c x", "one two two", "one two two", "<|endoftext|>", "é" * 50, "word " * 400]


def mixed(seed, words):
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "", "  "]) for _ in range(words))


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(BPE, PIECES)


@pytest.fixture(scope="module")
def aligner(pair):
    return pair.encoders.get()


def tokens_of(texts):
    """(ids, ends) of both libraries for every text; none where they differ from a space and the text."""
    bpe, pieces, to_byte = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_characters()
    bpe.encode_special_tokens = True
    out = []
    for text in texts:
        a = bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        same = b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode()
        out.append([(a, a_bytes), (b, b_bytes)] if same else [([], []), ([], [])])
    return out


def expected(texts):
    """Groups and linked pairs by comparing the bytes of all tokens."""
    rows = []
    for (a, a_bytes), (b, b_bytes) in tokens_of(texts):
        owners = [[i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
        ends = [{n + 1 for n, i in enumerate(o) if n + 1 == len(o) or o[n + 1] != i} for o in owners]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            sides = [sorted(set(o[start:end])) for o in owners]
            groups.append("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((a, b), sides)))
            start = end
        links = [(a[i], b[j]) for i, j in sorted(set(zip(*owners)))]
        rows.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in rows for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, len(groups.split(";")) if groups else 0, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for n_a, n_b, groups, links in rows
    ]


@pytest.mark.parametrize("range_size, max_broadcast", [(1 << 16, 1 << 20), (40, 0)])
def test_equals_library_tokens(spark, pair, range_size, max_broadcast):
    texts = TEXTS + [mixed(s, 30) for s in range(40)] + [mixed(99, 900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    out = count_links(align(docs, pair, range_size), pair, max_broadcast).collect()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in out}
    assert got == dict(enumerate(expected(texts)))


@pytest.mark.parametrize("seed", range(30))
def test_joining_is_associative(aligner, seed):
    text = " " + mixed(seed, 40)
    parts = [aligner.fragment(aligner.stretch(a, b, shift)) for a, b, shift in aligner.ranges(text, 1 + seed)]

    def tree(fragments):
        if len(fragments) == 1:
            return fragments[0]
        middle = random.Random(len(fragments)).randrange(1, len(fragments))
        return aligner.join(tree(fragments[:middle]), tree(fragments[middle:]))

    whole = aligner.groups(aligner.stretch(text, text))
    for joined in (reduce(aligner.join, parts), tree(parts)):
        closed = aligner.join(aligner.start, joined).closed
        assert closed == whole


def test_ranges_of_the_tokenizers_differ(aligner):
    ranges = list(aligner.ranges(" " + mixed(1, 200), 50))
    assert any(shift for *_, shift in ranges) and "".join(a for a, *_ in ranges) == "".join(b for _, b, _ in ranges)


def test_text_without_certain_cuts(aligner):
    text = " " + "a" * 5000
    parts = [aligner.fragment(aligner.stretch(a, b, shift)) for a, b, shift in aligner.ranges(text, 100)]
    assert aligner.join(aligner.start, reduce(aligner.join, parts)).closed.text == aligner.groups(aligner.stretch(text, text)).text


def test_empty_table(spark, pair):
    docs = spark.createDataFrame([], "doc_id long, text string, links string")
    assert count_links(align(docs, pair), pair).collect() == []


def test_rows_without_id_and_repeated_rows(spark, pair):
    docs = spark.createDataFrame([(None, "one two " * 30, 1), (None, "one two " * 30, 2), (3, None, 3)], "doc_id long, text string, n_a int")
    out = count_links(align(docs, pair, 50), pair).collect()
    assert sorted((str(r["doc_id"]), r["n_a"]) for r in out) == [("3", 0), ("None", 61), ("None", 61)]
