"""The corpus jobs on whole tables: columns, held-out rows, thresholds and digests, each worked out again in plain Python."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from blockwise.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_token_digests(spark, sf0001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    found = jobs.token_round_trip(spark, sf0001).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert {tuple(r) for r in found.collect()} == expected


def test_toxicity_folds_and_threshold(spark, sf0001, texts):
    rows = jobs.document_toxicity(spark, sf0001).select("doc_id", "held_out", "score", "predicted").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (fold(r["doc_id"], 4) == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_language_folds_and_values(spark, sf0001, texts):
    learned = {r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("lang").distinct().collect()} - {None}
    rows = jobs.document_languages(spark, sf0001).select("doc_id", "held_out", "lang_pred", "score").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (fold(r["doc_id"], 3) == 1) and 0 <= r["score"] <= 1
        has_letters = any(c.isalpha() for c in texts[r["doc_id"]] or "")
        assert r["lang_pred"] in learned if has_letters else r["lang_pred"] == "und"


def test_shared_lines(spark, sf0001, texts):
    blanks, lower = " \t\n\v\f\r", {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    lines = {doc_id: [(line, line.strip(blanks).translate(lower)) for line in (text or "").split("\n")] for doc_id, text in texts.items()}
    holders: dict[str, set] = {}
    for doc_id, found in lines.items():
        for _, key in found:
            holders.setdefault(key, set()).add(doc_id)
    expected = set()
    for doc_id, found in lines.items():
        kept = [line for line, key in found if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id]
        expected.add((doc_id, len(found), len(found) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert {tuple(r) for r in jobs.shared_line_removal(spark, sf0001).collect()} == expected


def test_page_archives(spark, sf0001):
    pages = dict(spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html").collect())
    rows = jobs.page_archives(spark, sf0001).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    last: dict[str, int] = {}
    for page_id, html in pages.items():
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    expected = set()
    for page_id, html in pages.items():
        first = last[html or ""]
        expected.add((page_id, len((html or "").encode()), *(("response", None) if first == page_id else ("revisit", first))))
    assert {tuple(r) for r in rows} == expected


def test_packed_pieces(spark, sf0001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces = [tuple(r) for r in jobs.packed_sequences(spark, sf0001).select(*columns).collect()]
    reached, filled = dict.fromkeys(texts, 0), {}
    ids = {doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for doc_id, text in texts.items()}
    for doc_id, start, length, crc, doc_tokens, *_ in sorted(pieces):
        assert start == reached[doc_id] and doc_tokens == len(ids[doc_id]) and length > 0
        assert crc == zlib.crc32(struct.pack(f"<{length}I", *ids[doc_id][start : start + length]))
        reached[doc_id] += length
    assert reached == {doc_id: len(found) for doc_id, found in ids.items()}
    for *_, length, _, _, sequence_id, offset in sorted(pieces, key=lambda p: p[-2:]):
        assert offset == filled.get(sequence_id, 0)
        filled[sequence_id] = offset + length
    assert max(filled.values()) <= 1024


def test_url_rules_decide_before_the_classifier(spark, sf0001):
    pages = dict(spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect())
    rows = jobs.page_url_verdicts(spark, sf0001).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(r["page_id"] for r in rows) == sorted(pages)
    for r in rows:
        fits = []
        for verdict, rule in jobs.URL_RULES:
            host, slash, path = rule.partition("/")
            if (r["host"] == host or r["host"].endswith(f".{host}")) and r["path"].startswith(slash + path):
                fits.append((len(rule), rule, verdict))
        if fits:
            assert (r["rule"], r["verdict"]) == max(fits)[1:]
        else:
            assert r["rule"] is None and r["verdict"] in ("allow", "block")


def test_quality_measurements(spark, sf0001, texts):
    rows = {r["doc_id"]: r for r in jobs.document_quality(spark, sf0001).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        r = rows[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r["base_failed"] and r["kept"])
