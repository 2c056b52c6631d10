"""Packing, compressed texts and source comparison against brute force and exact round trips.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from olapkit.llm import compressed_texts, packing, source_terms

SCHEMA = "doc_id long, text string, lang string, source string, start string, output string, offset string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["the", "house,", "it's", "Wörter", "улица", "\U0001f600", "x1", "(a+b)", "\t", "\n\n", " ", "end. "]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 60, 400, 3000]))) for _ in range(60)]
    texts += [None, "", " ", "\x1c a\x1c", "a　 b  \tc", "has <P> in it", "<|endoftext|>", "y" * 150_000, texts[0]]
    docs = [(i, t, rng.choice(["en", "de"]), rng.choice("abc")) for i, t in enumerate(texts)]
    docs += [(200, "only here", "fr", "a"), (201, None, "fr", None), (202, "more", None, "b"), (None, "the", "en", "a")]
    docs += [docs[1], docs[1]]
    return [(*d, "own", "own", "own") for d in docs]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_pieces_hold_the_tokens_of_whole_texts(docs, rows):
    path = packing.default_tokenizer()
    pieces = packing.cut_tokens(docs, packing.load_tokenizer(path), ["doc_id", "text", "start"]).collect()
    other = Tokenizer.from_file(path)
    other.encode_special_tokens = True
    found, firsts = defaultdict(list), Counter()
    for r in sorted(pieces, key=lambda r: r["piece"]):
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert len(ids) == r["length"] and (r["length"] == 1024 or r["piece"] == 0)
        firsts[r["doc_id"], r["text"]] += r["piece"] == 0
        if r["doc_id"] != rows[1][0]:
            assert r["start"] == len(found[r["doc_id"], r["text"]])
            found[r["doc_id"], r["text"]] += ids
    assert firsts == Counter((r[0], r[1]) for r in rows)
    for (_, text), ids in found.items():
        assert ids == [*other.encode(text or "", add_special_tokens=False).ids, 2]


def check_places(packed, capacity):
    """Every sequence is filled from 0 without gaps; returns the number of sequences."""
    held = defaultdict(list)
    for r in packed:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert set(held) == set(range(len(held)))
    return len(held)


@pytest.mark.parametrize("draw", [lambda r: r.randrange(1, 101), lambda r: r.choice([60, 41, 39, 1]),
                                  lambda r: 33, lambda r: r.choice([1, 2]), lambda r: int(100 / r.randrange(1, 60))])
def test_sequences_are_as_few_as_the_lengths_allow(spark, draw):
    rng = random.Random(3)
    lengths = [draw(rng) for _ in range(1500)]
    frame = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    packed = packing.pack(frame, ["id"], capacity=100).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == list(enumerate(lengths))
    # No packing needs fewer than the total allows, or than there are pieces over a half, a third.
    least = max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths), -(-sum(n > 33 for n in lengths) // 2),
                -(-sum(n > 25 for n in lengths) // 3))
    assert check_places(packed, 100) <= least * 1.01 + 1


def test_packing_of_odd_rows_and_joined_sequences(spark, docs):
    frame = spark.createDataFrame([(1, None), (2, 0), (3, 5), (3, 5), (None, 2)], "id long, length long")
    packed = packing.pack(frame, ["id"], capacity=8).collect()
    assert [r["sequence_id"] for r in packed if not r["length"]] == [None, None]
    assert check_places([r for r in packed if r["length"]], 8) == 2
    assert packing.pack(frame.limit(0), ["id"]).count() == 0
    with pytest.raises(ValueError):
        packing.pack(frame, ["id"], capacity=4)
    pieces = packing.cut_tokens(docs, packing.load_tokenizer(packing.default_tokenizer()), ["doc_id"])
    packed = packing.pack(pieces, ["doc_id", "piece"]).cache()
    joined = {r["sequence_id"]: r["token_ids"] for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        own = joined[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])]
        assert own == r["token_ids"]
    packed.unpersist()


def rearranged(doc_id, text):
    """Form, prefix and middle length and new text, computed from the whole text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, moved, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or moved % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if order % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("units", [7, compressed_texts.FRAME_UNITS])
def test_moved_middles_match_whole_texts_and_can_be_undone(docs, rows, units):
    small = docs.where("length(text) < 20000 or text is null") if units == 7 else docs
    stored = compressed_texts.store_frames(small, ["doc_id", "text", "output"], units)
    assert all((r["text"] or "") == (r["original"] or "") for r in compressed_texts.unpack_texts(
        stored.withColumnRenamed("text", "original"), ["original"], "frames").collect())
    moved = compressed_texts.move_middles(stored.withColumnRenamed("text", "original"), ["doc_id", "original", "n", "output"])
    digests = compressed_texts.add_digests(moved, [*moved.columns])
    found = compressed_texts.unpack_texts(digests, [c for c in digests.columns if c != "output"]).collect()
    assert len(found) == small.count() and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        original = r["original"] or ""
        assert r["n"] == len(original)
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) == rearranged(r["doc_id"], original)
        assert r["output_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(original.encode()).hexdigest()
    assert compressed_texts.move_middles(stored.limit(0), ["doc_id"]).count() == 0


def brute_divergences(rows, min_docs, top):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    expected = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        own = {s: {t: c[t] for t in kept} for (x, s), c in groups.items() if x == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in own.items()}
        for s in own.keys() - {None}:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in own.keys() - {None, s}]
            terms = [(-((p[s][t] - p[None][t])**2 // p[None][t]), t.encode()) for t in kept
                     if own[s][t] and p[s][t] > p[None][t]]
            expected += [(lang, s, "pair", o, -v, k + 1) for k, (v, o) in enumerate(sorted(pairs))]
            expected += [(lang, s, "term", t.decode(), -v, k + 1) for k, (v, t) in enumerate(sorted(terms)[:top])]
    return sorted(expected)


def test_divergences_match_brute_force(docs, rows, monkeypatch):
    for held in (source_terms.HELD_ROWS, 3):
        monkeypatch.setattr(source_terms, "HELD_ROWS", held)
        found = source_terms.divergences(docs, top_terms=4).collect()
        assert sorted(map(tuple, found)) == brute_divergences(rows, 3, 4)
    assert source_terms.divergences(docs.limit(0)).count() == 0


def test_probabilities_of_very_large_counts_are_exact():
    counts, total = np.array([0, 1, 5 * 10**14, 10**15 - 1]), np.array([10**15 + 7])
    assert source_terms.whole_part(counts, total).tolist() == [10**9 * int(c) // int(total[0]) for c in counts]
