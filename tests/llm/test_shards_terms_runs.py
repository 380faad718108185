"""Balanced shards, term divergence and periodic runs against brute force, with odd rows made up for the tests."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txsentry.llm import balanced_shards, periodic_runs, term_divergence


def best_fit_by_search(sizes, capacity):
    room, found = [], []
    for size in sizes:
        fitting = [(left, shard) for shard, left in enumerate(room) if left >= size]
        if not fitting:
            room.append(capacity)
            fitting = [(capacity, len(room) - 1)]
        shard = min(fitting)[1]
        room[shard] -= size
        found.append(shard)
    return found


def test_best_fit_takes_the_tightest_shard():
    random = np.random.default_rng(2)
    for n in (0, 1, 7, 60, 400):
        sizes = -np.sort(-random.integers(1, 90, n))
        assert balanced_shards.best_fit_decreasing(sizes, 100).tolist() == best_fit_by_search(sizes.tolist(), 100)
    assert balanced_shards.best_fit_decreasing(np.array([101]), 100) is None
    assert balanced_shards.best_fit_decreasing(np.array([60, 60]), 100, most=1) is None


def test_large_items_stand_alone_and_the_rest_is_even():
    sizes = np.array([5] * 100 + [1000, 300])
    found = np.bincount(balanced_shards.even_shards(sizes, 7), sizes, 7)
    assert sorted(found.tolist()) == [100] * 5 + [300, 1000]


@pytest.mark.parametrize("parts", [200, 50_000])
def test_shards_hold_every_row_once_and_copies_together(spark, scratch, monkeypatch, parts):
    monkeypatch.setattr(balanced_shards, "PARTS", parts)
    monkeypatch.setattr(balanced_shards, "PARTS_PER_SHARD", 1)
    texts = [None, "", "é", "same", "same"] + [f"text {i} " * (i % 13) for i in range(400)] + ["same"] * 300
    rows = [(None if i % 50 == 0 else i % 600, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, size int").repartition(5)
    found = balanced_shards.shard_documents(docs, f"{scratch}/s", 6).collect()
    expected = Counter((i, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for i, text, *_ in rows)
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in found) == expected
    shards, slots = defaultdict(set), defaultdict(list)
    bytes_of = Counter()
    for row in found:
        shards[row.text_crc32].add(row.shard)
        slots[row.shard].append(row.slot)
        bytes_of[row.shard] += row.size
    assert all(len(some) == 1 for some in shards.values())
    assert all(sorted(some) == list(range(len(some))) for some in slots.values()) and set(slots) == set(range(6))
    mean = sum(bytes_of.values()) / 6
    assert max(abs(size - mean) for size in bytes_of.values()) < 0.05 * mean


def divergence_by_definition(rows, least_docs, top):
    counts, total, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for (lang, _), own in counts.items():
        total[lang].update(own)
    found = []

    def shares(own, kept):
        n = sum(own[term] for term in kept)
        return {term: 1 + 10**9 * (own[term] + 2) // (n + 2 * len(kept)) for term in kept}

    for (lang, source), own in counts.items():
        kept = [term for term, n in held[lang].items() if n >= least_docs]
        p, q = shares(own, kept), shares(total[lang], kept)
        pairs = []
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang and other != source:
                r = shares(theirs, kept)
                pairs.append((sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept), other))
        terms = [((p[t] - q[t]) ** 2 // (p[t] + q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(values, key=lambda one: (-one[0], one[1].encode()))[:most]
            found += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)]
    return Counter(found)


@pytest.mark.parametrize("block_terms", [8, 1 << 13])
def test_divergence_as_by_definition(spark, scratch, monkeypatch, block_terms):
    monkeypatch.setattr(term_divergence, "BLOCK_TERMS", block_terms)
    random = np.random.default_rng(4)
    words = ["The", "the", "é", "ÉTÉ", "x1y", "a-b", "ß", "日本", "z", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(random.choice(words[int(random.integers(0, 9)):], int(random.integers(0, 40)))),
             "en" if i % 3 else "de", f"s{int(random.integers(0, 4))}") for i in range(120)]
    rows += [(None, "en", None), ("", None, "s"), ("only once", None, "t"), (None, None, None), ("9 !", "fr", "s"), rows[0]]
    docs = spark.createDataFrame([(*row, "n") for row in rows], "text string, lang string, source string, term string")
    found = term_divergence.source_divergence(docs.repartition(3), f"{scratch}/d", least_docs=4, top=5)
    assert Counter(map(tuple, found.collect())) == divergence_by_definition(rows, 4, 5)


def test_shares_are_exact_for_huge_counts():
    counts, total, terms = np.array([0, 7, 10**12, 9 * 10**14]), 10**15, 10**8
    assert term_divergence.scaled_share(counts, total, terms).tolist() == [
        1 + 10**9 * (n + 2) // (total + 2 * terms) for n in counts.tolist()]


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_as_by_definition(spark):
    random = np.random.default_rng(6)
    texts = [None, "", " \t", "a", "x " * 300, "a b " * 6, "  " * 12, " ".join("abaababaabaab" * 9)]
    for n in random.integers(0, 150, 150).tolist():
        words = random.choice(list("abcdé")[:int(random.integers(1, 6))], n).tolist()
        start, parts = int(random.integers(0, n + 1)), int(random.integers(2, 9))
        period = 1 + (n - start) // parts
        texts.append(" \n".join(words[:start] + [words[start + i % period] for i in range(n - start)]))
    frame = spark.createDataFrame([(text, 1) for text in texts], "text string, runs int").coalesce(1)
    found = frame.select("text", periodic_runs.periodic_runs(F.col("text")).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = runs_by_definition(words)
        beyond = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.found.runs] == runs
        assert (row.found.n_words, row.found.collapsed) == (
            len(words), " ".join(word for i, word in enumerate(words) if i not in beyond))


def test_runs_of_a_very_long_text():
    words = [str(i * i % 100_003) for i in range(60_000)] * 3 + ["end"]
    found = periodic_runs.runs_of_texts(pa.array([" ".join(words), "a b"], pa.large_string())).to_pylist()
    assert {"start": 0, "length": 180_000, "period": 60_000} in found[0]["runs"] and found[1]["runs"] == []


def test_transforms_multiply_polynomials():
    random = np.random.default_rng(8)
    a, b = np.zeros((2, 3, 64), np.uint64)
    a[:, :30], b[:, :30] = random.integers(0, periodic_runs.PRIME, (2, 3, 30))
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME),
                                      inverse=True)
    for x, y, z in zip(a.tolist(), b.tolist(), product.tolist()):
        exact = [sum(x[i] * y[k - i] for i in range(k + 1)) * 64 % periodic_runs.PRIME for k in range(64)]
        assert z == exact


def test_operators_take_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    assert balanced_shards.shard_documents(none, f"{scratch}/s", 24).count() == 0
    assert term_divergence.source_divergence(none, f"{scratch}/t").count() == 0
    assert none.select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
