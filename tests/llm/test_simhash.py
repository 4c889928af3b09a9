"""SimHash groups against all-pairs comparison; all texts and fingerprints are made up for the test."""

import random

import numpy as np
import xxhash

from blockwise.llm import simhash
from blockwise.llm.components import connected_components


def plain_fingerprint(text, shingle=3):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in (text or "")).split(" ") if w]
    words = [bytes(w, "utf-8").lower() for w in words]
    if not words:
        return 0
    grams = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """doc_id to component by flooding over all pairs."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_matches_definition(monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 7)
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "One TWO", "a b c", "É é a", "a b c d e f"]
    texts += [" ".join(rng.choice("abcdeÉ") for _ in range(n)) for n in (3, 9, 10, 40, 300)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def clustered_prints(rng, centres, members, flips):
    out = []
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(members):
            x = centre
            for _ in range(rng.randrange(flips + 1)):
                x ^= 1 << rng.randrange(64)
            out.append(x)
    return sorted(set(out))


def test_links_connect_exactly_the_all_pairs_groups(spark, monkeypatch):
    rng = random.Random(3)
    for max_bits, block in ((3, 4096), (3, 5), (0, 4096), (2, 4096), (5, 64)):
        monkeypatch.setattr(simhash, "BUCKET_BLOCK", block)
        prints = dict(enumerate(clustered_prints(rng, 12, 12, 3)))
        frame = spark.createDataFrame([(d, simhash._signed(p)) for d, p in prints.items()], "doc_id long, fingerprint long")
        found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(frame, max_bits)).collect()}
        assert {d: found.get(d, d) for d in prints} == plain_groups(prints, max_bits)


def test_block_links_form_a_forest():
    prints = np.array(clustered_prints(random.Random(9), 3, 40, 2), dtype=np.uint64)
    assert len(simhash.block_links(prints, simhash.chain_budgets(0, 3))) < len(prints)


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base), (4, base), (4, base), (7, base + " more"), (2, None), (3, ""), (5, "quite another text here"), (None, "alone with no id")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    out = simhash.near_duplicate_groups(frame).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.component_id) for r in out} == {(9, 4), (4, 4), (7, 4), (2, 2), (3, 2), (5, 5), (None, None)}
    assert simhash.near_duplicate_groups(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(5, 5), (200, 100), (100, 200), (None, 3)]
    random.Random(2).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 200: 100}
