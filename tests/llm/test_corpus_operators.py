"""The corpus operators against brute force, round trips and held-out rows, with odd rows made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txsentry.llm import (
    capture_index, decontamination, exact_dedup, huffman, jobs, language, packing, quality, simhash,
    surrogates, token_counts, token_files, warc, word_tokens,
)
from txsentry.operators import components

LONG = "the cat  sat\n on é mats " * 9000
TEXTS = [None, "", " ", "a", "A\tb", "A b", "x<|endoftext|> y", "  two   gaps \n\n ", LONG, "ab" * 30_000, "A b"]


@pytest.fixture()
def docs(spark):
    # Repeated ids, a NULL id, and extra columns named like results.
    rows = [(i if i != 3 else None, text, "en", i) for i, text in enumerate(TEXTS)] + [(1, "", "fr", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_tokens int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text):
    words = word_tokens.WordTokenizer(tokenizer(name))
    return words.library.encode(text or "", add_special_tokens=False).ids


def test_chunked_counts_equal_whole_texts():
    counter = token_counts.ChunkedCounter(tokenizer("piece_bpe_32k.model"), chunk_chars=500, overlap_chars=8)
    texts = [text or "" for text in TEXTS]
    assert counter.count(texts) == [len(ids) for ids in counter.model.encode(texts)]


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/set", tokenizer("byte_bpe_50k.json"), end_id=2)
    found = token_files.read_token_files(spark, f"{scratch}/set").collect()
    ids = [(row.doc_id, [*library_ids("byte_bpe_50k.json", row.text), 2]) for row in docs.collect()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(own), zlib.crc32(np.array(own, "<u4"))) for i, own in ids)
    start = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens


def test_huffman_codes_round_trip():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 150_000) - 1, 999).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids), max_bits=11)
    assert lengths.max() <= 11
    parts = [ids[:0], ids[:1], ids, ids[:64]]
    book = huffman.Codebook(lengths)
    coded = book.encode(np.concatenate(parts), np.cumsum([len(part) for part in parts]))
    assert all((a == b).all() for a, b in zip(book.decode(coded), parts, strict=True))


def test_packing_places_every_token_once(docs, scratch):
    rows = packing.pack_documents(docs, f"{scratch}/pieces", tokenizer("word_bpe_49k.json"), 1, capacity=64).collect()
    total = sum(len(library_ids("word_bpe_49k.json", row.text)) + 1 for row in docs.collect())
    assert sum(row.length for row in rows) == total
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-total // 64) + 1


def test_copies_are_found_and_colliding_digests_told_apart(docs, scratch):
    for n, digest in enumerate((exact_dedup.sha256, lambda text: F.length(text).cast("string"))):
        rows = exact_dedup.find_copies(docs, f"{scratch}/{n}", digest=digest).collect()
        assert len(rows) == len(TEXTS) + 1
        found = {row.doc_id: (row.keep_id, row.group_size) for row in rows}
        assert found[0] == found[1] == (0, 3) and found[4] == found[5] == found[10] == (4, 3) and found[2] == (2, 1)
    assert exact_dedup.drop_copies(docs, f"{scratch}/drop").columns == docs.columns


def test_later_batches_are_compared_with_the_texts_of_earlier_ones(spark, scratch):
    def length(text):
        return F.length(text).cast("string")  # a digest that collides

    batches = [[(5, "aa"), (6, "ccc")], [(7, "bb"), (8, "aa"), (9, "dddd"), (None, None)], [(1, "bb"), (2, "aa"), (3, "")]]
    expected = [{5: (5, 1), 6: (6, 1)}, {7: (7, 1), 8: (5, 2), 9: (9, 1), None: (None, 1)}, {1: (1, 2), 2: (2, 3), 3: (3, 2)}]
    for n, (rows, groups) in enumerate(zip(batches, expected)):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/in put {n}")
        found = exact_dedup.find_copies(spark.read.parquet(f"{scratch}/in put {n}"), f"{scratch}/state", digest=length)
        assert {row.doc_id: (row.keep_id, row.group_size) for row in found.collect()} == groups


def test_one_row_stays_of_copies_that_repeat_an_id_or_have_none(spark, scratch):
    rows = [(1, "a b", 0), (1, "a  b", 0), (2, "a b", 0), (1, "c", 0), (None, "d", 0), (None, "d", 0), (None, "a b", 0),
            (None, "e", 0), (3, None, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest int")
    kept = exact_dedup.drop_copies(docs, f"{scratch}/e")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text and r.text.replace("  ", " ")) for r in kept.collect()) == Counter(
        [(1, "a b"), (1, "c"), (None, "d"), (None, "e"), (3, None)])


def test_benchmark_windows_as_by_brute_force(spark):
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(list("abcd"), n)) for n in random.integers(0, 60, 80)] + [None, "", "É-a b"]
    items = [(str(i), " ".join(random.choice(list("abcd"), n))) for i, n in enumerate([3, 5, 8, 2, 9])] + [("n", None)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    matches = decontamination.find_matches(F.col("text"), spark.createDataFrame(items, "item_id string, text string"), 5)
    rows = frame.select("text", matches.alias("m")).select(
        "text", "m.*", decontamination.words_covered(F.col("m.matches")).alias("n_hit")).collect()
    for row in rows:
        words, hit, held = (row.text or "").replace("-", " ").split(), set(), set()
        for name, text in items:
            own = (text or "").split()
            size = min(5, len(own))
            for at in range(len(own) - size + 1 if own else 0):
                for place in range(len(words) - size + 1):
                    if words[place:place + size] == own[at:at + size]:
                        hit |= set(range(place, place + size))
                        held.add(name)
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), held)


def test_matches_are_verbatim_and_say_where_they_stand(spark):
    item = " ".join(f"w{i}" for i in range(40))
    words = item.split()
    text = " ".join(["so", *words[:5], *words[20:27], "then", *words[3:12]])  # two places of the item touch in the text
    docs = spark.createDataFrame([(text,)], "text string")
    items = spark.createDataFrame([("x", item)], "item_id string, text string")
    row = docs.select(decontamination.find_matches(F.col("text"), items, 5).alias("m")).first().m
    assert sorted((m.first_word, m.n_words, m.item_word) for m in row.matches) == [(1, 5, 0), (6, 7, 20), (14, 9, 3)]
    assert docs.select(decontamination.find_matches(F.col("text"), items.filter("false"), 5).alias("m")).first().m.matches == []


def test_benchmark_items_without_an_id_are_searched_for(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "one two"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(None, "one two three"), ("x", None)], "item_id string, text string")
    assert [row.doc_id for row in decontamination.drop_contaminated(docs, items, 3).collect()] == [2, 3]


def test_languages_and_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).filter("held_out").join(truth, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count() > 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scored.filter("quality = predicted").count() >= 0.95 * scored.count() > 0


def test_texts_without_letters_and_models_without_rows():
    model = language.LanguageModel.from_counts(pd.DataFrame({"lang": [], "gram": [], "n": []}))
    assert model.identify(pa.array(["a", ""], pa.large_string()))[0].tolist() == ["und", "und"]
    assert 0 <= quality.fit(pa.array([], pa.string()), np.zeros(0)).forward(
        *quality.passages(pa.array([""], pa.large_string())))["score"][0] <= 1


def test_archives_round_trip_in_global_order(spark, scratch):
    page = "<p>WARC/1.1\r\n\r\nContent-Length: 3</p>" * 9  # a payload that looks like a record
    rows = [(1, "http://b.org/x", page), (2, "http://www.a.org", page), (3, None, None), (4, "http://a.org/#f", "é"),
            (5, "http://a.org", "é"), (6, "http://b.org/x", page + " ")]
    frame = spark.createDataFrame(rows, "capture_id bigint, url string, payload string")
    warc.write_archives(frame.withColumn("captured_at", F.lit("2026-01-01T00:00:00Z")), f"{scratch}/warc")
    found = capture_index.merge_index(warc.read_archives(spark, f"{scratch}/warc"), f"{scratch}/index").collect()
    for row in found:
        payload = (rows[row.capture_id - 1][2] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if row.capture_id == 2 else ("response", None))
    assert [row.capture_id for row in sorted(found, key=lambda r: (r.url_key, r.nth))] == [3, 2, 4, 5, 1, 6]


def test_a_history_is_numbered_over_all_parts_of_the_index(spark, scratch):
    rows = [(i, "http://hot.org" if i % 3 else f"http://{i % 7}.org", f"{i * 37 % 101:03}") for i in range(3000)]
    rows += [(None, None, None), (None, None, None)]
    captures = spark.createDataFrame(rows, "capture_id bigint, url string, captured_at string").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = capture_index.merge_index(captures, f"{scratch}/index").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    histories = {}
    for row in sorted(found, key=lambda r: (r.url_key, r.nth)):
        histories.setdefault(row.url_key, []).append(row)
    assert len({row.part for row in histories["org,hot)/"]}) > 1
    for history in histories.values():
        assert [row.nth for row in history] == list(range(len(history)))
        keys = [(row.captured_at or "", row.capture_id or -1) for row in history]
        assert keys == sorted(keys) and [row.part for row in history] == sorted(row.part for row in history)
    assert capture_index.merge_index(captures.filter("false"), f"{scratch}/none").count() == 0


def test_loser_tree_merges_any_number_of_runs():
    random = np.random.default_rng(5)
    for k in range(9):
        runs = [sorted((int(v),) for v in random.integers(0, 9, n)) for n in random.integers(0, 7, k)]
        assert list(capture_index.LoserTree(runs)) == sorted(value for run in runs for value in run)


def test_surrogates_keep_references_and_format(spark, scratch):
    # Invented personal data.
    texts = ["Ann.B@x.org, ann.b@X.org and bob@x.org", "+1 (523) 555-1055 or +1-523-555-1055", None, "", "nothing here"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    settings = surrogates.SurrogateSettings("key")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, f"{scratch}/a", settings).collect()}
    first, second, third = found[0].replace(" and", ",").split(", ")
    assert first == second != third and "x.org" not in found[0].lower()
    phones = found[1].split(" or ")
    assert phones[0].translate({ord(c): None for c in " ()-"}) == phones[1].replace("-", "") != "+15235551055"
    assert [found[i] for i in (2, 3, 4)] == [None, "", "nothing here"]


def test_names_are_replaced_wherever_the_text_repeats_them(spark, scratch):
    # Invented people; two texts share a missing id.
    texts = [(None, "Mr John Smith came. John Smith said that Mr Smith, Smith's son and John left for Smithfield."),
             (None, "Smith is a trade, says ann@x.org."),
             (1, "Schmidts Hund bellt. Herr Schmidt und Frau Schmidt schlafen."),
             (2, "Госпожа Анна Иванова пришла. Иванова ушла.")]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    rows = surrogates.replace_personal_data(frame, f"{scratch}/a", surrogates.SurrogateSettings("key")).collect()
    english, trade, german, russian = (next(row for row in rows if part in row.text) for part in (
        "came", "trade", "Hund", "пришла"))
    given, family = english.text.split()[1:3]
    family = family.rstrip(".")
    assert not {given, family} & {"John", "Smith", "came"}
    assert english.text == (f"Mr {given} {family} came. {given} {family} said that Mr {family}, {family}'s son and {given} "
                            "left for Smithfield.")
    assert english.n_replaced == 5 and trade.text.startswith("Smith is a trade, says ") and trade.n_replaced == 1
    him, her = german.text.split()[4], german.text.split()[7]
    assert german.text == f"{him}s Hund bellt. Herr {him} und Frau {her} schlafen."
    assert len({him, her, "Schmidt"}) == 3
    her = russian.text.split()[2]
    assert russian.text.endswith(f"{her} пришла. {her} ушла.") and "Иванова" != her and her.endswith("а")


@pytest.mark.parametrize("kind, number", [
    ("phone", "+14155550123"), ("phone", "4155550123"), ("phone", "06 12 34 56 78"), ("phone", "+33 6 12 34 56 78"),
    ("phone", "030 12345678"), ("phone", "(030) 12345678"), ("phone", "+49 170 1234567"), ("phone", "+49 (0)30 12345678"),
    ("phone", "(017) 555-7713"), ("card", "3782 822463 10005"), ("card", "4111 1111 1111 1111")])
def test_numbers_are_found_as_written_in_several_countries(spark, kind, number):
    # Invented numbers.
    text = F.lit(f"call 12 or {number}, in 2024 3.4155550123 of 1767225600")
    found = spark.range(1).select(surrogates.entities(text).alias("all"), surrogates.kind_of(F.lit(number)).alias("kind"))
    assert found.first() == ([number], kind)


@pytest.mark.parametrize("text, hidden, kept", [
    ("Mr McDonald met Ronald McDonald", ["Donald", "Ronald"], ["Mr ", " met "]),
    ("Then Mrs O'Brien and D'Angelo", ["Brien"], ["Then Mrs ", " and D'Angelo"]),
    ("Mr J. Smith left. J. Smith came.", ["Smith"], ["Mr ", " left. ", " came."]),
    ("Dr Smith saw Herr Prof. Dr. Schmidt von Hohen", ["Smith", "Schmidt", "Hohen"], ["Dr ", " saw Herr Prof. Dr. ", " von "]),
    ("MR SMITH WENT HOME, said Smith", ["SMITH", "Smith"], ["MR ", " WENT HOME, said "]),
    ("Yesterday Mary Jones sang", ["Mary", "Jones"], ["Yesterday ", " sang"]),
    ("Will you? Mr Will Grant and Will do. Will Grant left", ["Grant"], ["Will you? Mr ", " and ", " do. ", " left"]),
    ("SSN 536-22-8145, not 2024-10-12", ["536-22", "8145"], ["SSN ", ", not 2024-10-12"]),
    ("to DE89 3704 0044 0532 0130 00.", ["3704", "0532"], ["to DE", "."]),
    ("from 2001:db0:85a3::8a2e:370:7334 at 12:30:45", ["85a3", "7334"], ["from ", " at 12:30:45"]),
    ("jörg@example.org wrote", ["jö", "example.org"], [" wrote"]),
    ("pay 4111 1111 1111 1111 now", ["4111 1111"], ["pay ", " now"]),
])
def test_people_and_numbers_are_replaced_whole(spark, scratch, text, hidden, kept):
    # Invented people and numbers.
    row = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), f"{scratch}/a",
                                           surrogates.SurrogateSettings("key")).first()
    assert row.n_replaced > 0 and not [part for part in hidden if part in row.text], row.text
    at = 0
    for part in kept:
        assert (at := row.text.find(part, at) + len(part)) >= len(part), (part, row.text)


def test_texts_without_personal_data_stay_as_they_are(spark, scratch):
    texts = ["sha256 " + "0f" * 32, "order 2123465659789240 of 1234567890123", "Will you? The General Public License, Version 2.",
             "std::vector a::b 00:1a:2b:3c:4d:5e", "Main Street $1 \\1 {x}", " ", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = surrogates.replace_personal_data(docs, f"{scratch}/a", surrogates.SurrogateSettings("key")).collect()
    assert sorted(map(tuple, found)) == [(i, text, 0) for i, text in enumerate(texts)]


def test_near_duplicates_as_by_brute_force(spark, scratch):
    random = np.random.default_rng(7)
    base = np.repeat(random.integers(0, 2**62, 40), 12)
    for _ in range(3):
        base ^= np.left_shift(1, random.integers(0, 62, len(base)))
    values = np.unique(base)
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint bigint"), 4, 6, 50)
    roots = {r.node: r.root for r in components.connected_components(links, f"{scratch}/c").collect()}
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    label = values.copy()
    while (new := np.where(near, label[None], np.iinfo(np.int64).max).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [roots.get(int(v), int(v)) for v in values] == label.tolist()


def test_near_duplicates_leave_one_row_and_no_other_text_is_lost(spark, scratch):
    long = " ".join(f"word{i}" for i in range(400))
    other, third = long.replace("word", "term"), long.replace("word", "noun")
    rows = [(1, long), (None, long + " end"), (None, other), (None, other), (1, third), (2, third), (2, "short text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = {r.fingerprint for r in simhash.near_duplicates(docs.limit(2), f"{scratch}/n").collect()}
    assert max(groups) ^ min(groups) and (max(groups) ^ min(groups)).bit_count() <= 4
    kept = simhash.drop_near_duplicates(docs, f"{scratch}/d").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, long), (None, other), (1, third), (2, "short text")])


def test_operators_take_empty_tables(spark, docs, scratch):
    none = docs.filter("false")
    assert simhash.near_duplicates(none, f"{scratch}/s").count() == 0
    assert exact_dedup.find_copies(none, f"{scratch}/e").count() == 0
    assert packing.pack_documents(none, f"{scratch}/p", tokenizer("word_bpe_49k.json"), 1).count() == 0
    token_files.write_token_files(none, f"{scratch}/t", tokenizer("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0
    assert surrogates.replace_personal_data(none, f"{scratch}/r", surrogates.SurrogateSettings("k")).count() == 0
