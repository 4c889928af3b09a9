"""Sequence packing: every token once, no padding, curve order; texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from blockwise.llm.packing import hilbert_keys, pack_documents


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (3, 3)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_each_token_lies_in_one_piece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["ant", "bee", "cow", "Straße", "\n"]) for _ in range(rng.choice([0, 1, 5, 90, 700]))) for i in range(80)}
    texts |= {100: None, 101: "", 102: "very long " * 20_000}
    frame = spark.createDataFrame([(*t, 1) for t in texts.items()], "doc_id long, text string, start int")
    pieces = pack_documents(frame, path, 256).collect()
    library = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc, own in by_doc.items():
        ids, at = [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0], 0
        for p in sorted(own, key=lambda p: p.start):
            part = np.array(ids[at : at + p.length], dtype="<u4")
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= 256 and at.bit_count() == 1


def test_empty_table_and_repeated_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert sum(r.length for r in pack_documents(frame, path).collect()) == 9
    assert pack_documents(frame.limit(0), path).count() == 0
