"""Quality measurements against a plain version; all texts are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from blockwise.llm.quality import MEASURES, default_rules, first_failed, judge, measured, order_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_version(spark):
    rng = random.Random(8)
    pool = ["a", "b", "É#", "|", "<b>", " ", "\n", "\t\n", "\x0b", "\x1c", "x\xa0y"]
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a", "same\nsame\n same\n\n\n"]
    texts += ["".join(rng.choice(pool) + rng.choice([" ", " ", "\n", ""]) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["ab cd ef gh ij kl mn\n" * 3000, " ".join(str(i) for i in range(30_000))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in measured(frame).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    sound = "The quick brown fox jumps over a lazy dog while nobody in the old garden looks."
    texts = {1: sound, 2: "too short", 3: sound.upper(), 4: " ".join(w + "***" for w in sound.split()), 5: (sound + "\n") * 4, 6: "12 34 56 78 90 " * 1 + "1 2 3 4 5 6 7", 7: None}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = {r.doc_id: (r.base_failed, r.kept) for r in judge(frame).collect()}
    assert out == {1: (False, True), 2: (True, False), 3: (False, False), 4: (False, False), 5: (True, False), 6: (False, False), 7: (True, False)}
    assert judge(frame.limit(0)).count() == 0


def test_order_does_not_change_the_verdict(spark):
    frame = measured(spark.createDataFrame([(1, "ONE TWO"), (2, "one two"), (3, "1 2")], "doc_id long, text string"))
    rules = default_rules()
    assert sorted(order_rules(frame, rules)) == sorted(rules)
    for order in (list(rules), list(rules)[::-1]):
        assert [r[0] for r in frame.select(first_failed(rules, order).isNull()).collect()] == [False, True, False]
    assert frame.select(F.count_if(first_failed(rules, []).isNull())).first()[0] == 3
