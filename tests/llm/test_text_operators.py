"""Each text operator against a plain reading of what it promises, on small made-up texts."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from railtrace.llm import components, decontaminate, divergence, language, licenses, lines, packing, passages, sharding, simhash, tokens
from railtrace.llm.texts import plain_words
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, shard string, link int, bits string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and to in is that for".split()) if rng.random() < 0.5 else "".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts with nulls, empty and long texts, copies, near copies, shared passages and a repeated row."""
    long, shared = prose(1, 3000), prose(2, 80)
    rows = [(i, prose(10 + i, 120)) for i in range(30)]
    rows += [(40, long), (41, long), (42, long.replace(" the ", " THE ", 3)), (43, long + " changed ending")]
    rows += [(50 + i, f"{prose(100 + i, 60)}\n{shared}\n{prose(200 + i, 60)}") for i in range(4)]
    rows += [(60, ""), (61, None), (62, " \n\t"), (None, prose(10, 120)), (0, prose(10, 120)), (63, "É\x85x\x1fz $$ | a a a a a a")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 7, "y") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_words(text):
    return (text or "").encode().split()


def test_base_measures_and_kept(docs, none, texts):
    judged = divergence.judge_documents(docs)
    got = Counter((r["document"]["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in judged.collect())
    want = Counter()
    for doc_id, text in texts:
        words, covered, seen = ascii_words(text), set(), set()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        for i, window in enumerate(windows):
            if windows.count(window) > 1 if len(windows) < 500 else False:
                covered.update(range(i, i + 3))
        if len(windows) >= 500:
            counts = Counter(windows)
            covered = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        repeats = 0
        for line in (text or "").encode().split(b"\n"):
            repeats += bool(line.split()) and line in seen
            seen.add(line)
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want[(doc_id, len(words), len(b"".join(words).decode()), symbols, repeats, len(covered), failed)] += 1
    assert got == want
    assert divergence.judge_documents(none).count() == 0
    assert divergence.keep_good(docs).columns == docs.columns


def test_symbol_junk_is_rejected_and_prose_kept(spark):
    junk = " ".join(word + "$$%%&&" for word in prose(999, 200).split())
    rows = [(i, prose(i, 200), "en") for i in range(40)] + [(100, junk, "en")]
    judged = divergence.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["document"]["doc_id"] for r in judged if not r["kept"]} == {100}


def test_short_word_lists_are_rejected(spark):
    rng = random.Random(8)
    listed = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80))
    rows = [(i, prose(i, 80), "en") for i in range(60)] + [(100, listed, "en")]
    judged = divergence.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["document"]["doc_id"] for r in judged if not r["kept"]} == {100}


def test_copies_and_small_languages_do_not_change_verdicts(spark):
    junk = " ".join(word + "$$%%&&" for word in prose(999, 200).split())
    copied = " ".join("".join(random.Random(5).choices("abcdefghij", k=6)) for _ in range(120))
    copies = [(1000 + i, copied, "en") for i in range(200)]
    for good, more in ((15, []), (40, []), (60, copies)):
        rows = [(i, prose(i, 120), "en") for i in range(good)] + [(500, junk, "en"), (501, prose(7, 90), "xx")] + more
        judged = divergence.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
        assert {r["document"]["doc_id"] for r in judged if not r["kept"] and r["document"]["doc_id"] < 1000} == {500}


def test_license_phrases(spark, none):
    mit = " ".join("permission is hereby granted free of charge to any person obtaining a copy".split())
    rows = [(1, "Released UNDER the MIT-License. x under the mit license"), (2, "Apache License, Version 2.0; cc-by-nc"), (3, mit), (4, None), (5, "under the mit")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (2, 1, 6, "mit")
    assert (got[2]["n_base"], got[2]["base_labels"], got[2]["n_words"]) == (2, "apache-2,cc-by-nc", 8)
    assert (got[3]["labels"], got[3]["score"]) == ("", 0.25)
    assert (got[4]["n_words"], got[4]["first_word"], got[4]["labels"]) == (0, None, "")
    assert got[5]["n_base"] == 0
    assert licenses.scan_licenses(none).count() == 0


def test_license_texts_and_file_headers(spark):
    header = "// This program is free software: you can redistribute it and/or modify\n// it under the terms of the GNU {}General Public License as published by\n// the Free Software Foundation, either version {} of the License, or\n// (at your option) any later version.\n"
    rows = [(label, f"int x;\n{text.replace('[', '').replace(']', '')} the copyright holders") for label, text in licenses.LICENSE_TEXTS]
    rows += [("gpl-3", header.format("", 3)), ("gpl-2", header.format("", 2)), ("lgpl", header.format("Lesser ", 3))]
    rows += [("mpl,mpl-2", "subject to the terms of the Mozilla Public\n# License, v. 2.0."), ("", " ".join(["license software the"] * 50_000)), ("gpl-3", header.format("", 3))]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r["doc_id"], r["labels"]) for r in got] == [(label, label) for label, _ in rows]


def test_phrases_equal_a_plain_search():
    rng, phrases = random.Random(4), [*licenses.BASE_PHRASES, *licenses.NOTICES]
    index = licenses.PhraseIndex({b"license": 90, b"the": 200, b"mit": 3})
    for _ in range(300):
        words = " ".join(rng.choice(phrases) if rng.random() < 0.4 else rng.choice("the by cc license mit 2 version bsd".split()) for _ in range(12)).encode().split()
        want = {}
        for phrase in phrases:
            parts = phrase.encode().split()
            if places := [i for i in range(len(words)) if words[i : i + len(parts)] == parts]:
                want[phrase] = places
        assert {phrase: sorted(places) for phrase, places in index.find(words).items()} == want


def test_packing_is_an_exact_round_trip(docs, none, texts):
    capacities = (256, 1024, 4096)
    rows = packing.packed_sequences(docs, capacities).collect()
    held = Counter()
    for spans in packing.pack_documents(docs, capacities).collect():
        assert sum(s["length"] for s in spans["spans"]) == spans["n_tokens"] <= spans["capacity"]
        assert spans["capacity"] == min(c for c in capacities if c >= spans["n_tokens"])
        for s in spans["spans"]:
            held[s["doc_id"]] += s["length"]
    assert held == Counter({i: n for i, n in ((i, sum(len((t or "").encode()) for j, t in texts if i == j)) for i, _ in texts) if n})
    assert all(len(r["tokens"]) == r["n_tokens"] for r in rows)
    alone = next(r for r in rows if r["doc_ids"] == [40])
    assert bytes(alone["tokens"]) in dict(texts)[40].encode()
    assert packing.pack_documents(none).count() == 0


def test_packing_plan_places_every_piece_once():
    histogram = {length: random.Random(length).randrange(1, 9) for length in range(1, 200, 7)}
    used, seen = Counter(), Counter()
    for p in packing.plan_sequences(histogram, (50, 100, 200)):
        assert p.rank == seen[p.length]
        seen[p.length] += p.count
        for nth in range(p.count):
            used[p.sequence + nth // p.per_sequence] += p.length
    assert seen == histogram and max(used.values()) <= 200


def test_shards_are_level_and_keep_equal_texts_together(docs, none, texts):
    rows = sharding.shard_documents(docs, shards=4).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    assert len({r["shard"] for r in rows if r["doc_id"] in (40, 41)}) == 1
    assert sharding.shard_documents(none).count() == 0


@pytest.mark.parametrize("sizes", [[40] * 8, [30] * 30, [150, 60, 60, 50], [3] * 160])
def test_groups_that_fit_stay_together(spark, sizes):
    texts = [f"group {i}" for i, n in enumerate(sizes) for _ in range(n)]
    texts += [f"alone {i}" for i in range(1000 - len(texts))]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    held = {}
    for r in rows:
        held.setdefault(texts[r["doc_id"]], Counter())[r["shard"]] += 1
    assert all(len(held[f"group {i}"]) == 1 for i, n in enumerate(sizes) if n <= 62)
    counts = Counter(r["shard"] for r in rows)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1


def test_groups_are_drawn_in_rounds_until_none_fits(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FEW", 1)
    groups = spark.createDataFrame([(i, 3, [3, 0, 0, 0]) for i in range(100)], "link long, n long, votes array<long>")
    placed = sharding.place_groups(groups, 75, 4).collect()
    assert sorted(r["link"] for r in placed) == list(range(100))
    assert set(Counter(r["target"] for r in placed).values()) == {25}


def test_documents_are_drawn_to_where_most_of_their_neighbours_are(spark):
    """Even a small table cuts hardly more links than keeping all groups whole, and every group stays where most of it was."""
    texts = [f"pair {i // 3}" for i in range(300)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    shard = {r["doc_id"]: r["shard"] for r in rows}
    cut = sum(shard[i] != shard[j] for group in range(0, 300, 3) for i, j in ((group, group + 1), (group, group + 2), (group + 1, group + 2)))
    assert cut <= 4
    votes = spark.createDataFrame([(i, 4, [int(s == i % 4) * 3 + int(s == (i + 1) % 4) for s in range(4)]) for i in range(40)], "link long, n long, votes array<long>")
    placed = {r["link"]: r["target"] for r in sharding.place_groups(votes, 100, 4).collect()}
    assert placed == {i: i % 4 for i in range(40)}


def test_token_counts_equal_the_tokenizer(spark, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = texts + [(70, "it's <|endoftext|> we'll　go\xa0on ΣΑΣ é 12345 <|endoftext|>."), (71, "naïve…co-op,,,x")]
    tokenizer = tokens.plain_tokenizer(open(path, encoding="utf-8").read())
    got = Counter(map(tuple, tokens.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, limit=500).collect()))
    want = Counter()
    for doc_id, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[(doc_id, len((text or "").encode()), n, n > 500)] += 1
    assert got == want
    assert tokens.count_tokens(none, path).count() == 0


def test_learned_words_are_forgotten_when_they_take_too_much_room():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    counter = tokens.WordCounter(definition, {b"the": 1}, {}, room=2000)
    for i in range(40):
        words = f"the word{i} {'blob' * 200}{i} the".encode().split()
        assert counter.count(words) == len(counter.tokenizer.encode(b" ".join(words).decode()).ids)
        assert tokens.WordCounter.size(counter.own) <= 2000 + tokens.WordCounter.size(words)


def test_benchmark_items_are_found_whole_and_nearly_whole(spark, docs, none):
    item = "Which colour has the third lantern on the old pier. It is painted deep crimson with silver edges."
    near = item.replace("silver", "golden").replace("old pier", "old pier")
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    rows = [(1, prose(5, 300) + " " + item.upper() + " " + prose(6, 40)), (2, prose(7, 90)), (3, "Which colour has the third lantern?"), (4, None), (5, near)]
    leaks = {r["document"]["doc_id"]: [x["item"] for x in r["leaks"]] for r in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert leaks == {1: [1], 2: [], 3: [], 4: [], 5: [1]}
    assert decontaminate.remove_leaks(docs, bench).count() == docs.count()
    assert decontaminate.remove_leaks(none, bench).count() == 0


def test_items_without_id_short_items_and_slices(spark):
    """Made-up items; slicing the benchmark changes nothing."""
    items = [(i, prose(700 + i, 20 + i)) for i in range(12)] + [(None, prose(720, 25)), (50, "Yes."), (51, "of the")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, f"{prose(730 + i, 7 * i)} {text} {prose(750 + i, 60)}") for i, (_, text) in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = lambda **how: {r["document"]["doc_id"]: [(x["item"], x["first_word"]) for x in r["leaks"]] for r in decontaminate.find_leaks(docs, bench, **how).collect()}
    assert leaks() == leaks(items_at_once=4) == {i: [(item, 7 * i)] if i < 13 else [] for i, (item, _) in enumerate(items)}


def test_block_max_wand_equals_scoring_every_item():
    rng = random.Random(6)
    words = [f"w{i}".encode() for i in range(60)]
    texts = [(rng.choices(words, k=rng.randrange(5, 12)), 4) for _ in range(400)]
    holders = {word: rng.randrange(1, 900) for word in words}
    index = decontaminate.ItemIndex(texts, holders, 1000, 0.6, 8.0)
    weights = [{word: posting.weights[posting.items.index(item)] for word, posting in index.postings.items() if item in posting.items} for item in range(len(texts))]
    for _ in range(200):
        passage = set(rng.choices(words, k=14))
        scores = {item: sum(own[word] for word in passage & own.keys()) for item, own in enumerate(weights)}
        assert index.search(passage) == pytest.approx({item: score for item, score in scores.items() if score >= 0.6 - 1e-9})


def near_groups(prints, radius):
    group = {i: {i} for i in range(len(prints))}
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] is not group[j]:
                joined = group[i] | group[j]
                for k in joined:
                    group[k] = joined
    return group


def test_near_duplicates_equal_all_pairs(docs, none, texts):
    def fingerprint(text):
        words = [w.decode().translate({c: c + 32 for c in range(65, 91)}).encode() for w in ascii_words(text)]
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    prints = [fingerprint(t) for _, t in texts]
    groups = near_groups(prints, 4)
    want = Counter((texts[i][0], f"{prints[i]:016x}", min(texts[j][0] for j in groups[i] if texts[j][0] is not None)) for i in groups)
    assert Counter(map(tuple, simhash.group_near_duplicates(docs).collect())) == want
    assert simhash.group_near_duplicates(none).count() == 0
    stay = {doc_id for doc_id, _, group in want if doc_id == group}
    assert Counter(r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()) == Counter(stay)


def test_crowded_blocks_are_cut_into_tiles_without_losing_links(spark):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    values = sorted({base ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(60)} | {rng.getrandbits(62) for _ in range(60)})
    dealt = simhash.deal_by_blocks(spark.createDataFrame([(v,) for v in values], "bits long"), radius=4, tile=7)
    met = {}
    for r in dealt.collect():
        met.setdefault((r["block"], r["value"], r["low"], r["high"]), set()).add(r["bits"])
    pairs = {(a, b) for group in met.values() for a in group for b in group}
    assert all((a, b) in pairs for a in values for b in values if (a ^ b).bit_count() <= 4)


def test_similar_lines_stay_once(spark, none):
    line = prose(77, 40)
    edited = line.replace(line.split()[20], "edited", 1)
    rows = [(1, f"{line}\nshort one\nown {prose(78, 20)}"), (2, f"first {prose(79, 20)}\n{edited}\nshort one"), (3, line), (4, None), (None, line.upper())]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["document"]["doc_id"]: (r["document"]["text"], r["n_removed_lines"]) for r in found}
    assert got[1] == (rows[0][1], 0) and got[3] == ("", 1) and got[4] == (None, 0) and got[None] == ("", 1)
    assert got[2] == (f"first {prose(79, 20)}", 2)
    assert lines.drop_repeated_lines(none).count() == 0


def test_most_similar_lines_are_found(spark):
    """Of the documents' own lines, a tenth against all others: two similar ones must not both stay."""
    texts = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("text").collect()
    distinct = sorted({tuple(plain_words(line.encode())) for row in texts for line in (row["text"] or "").split("\n")} - {()})
    rows = [(i, b" ".join(words).decode()) for i, words in enumerate(distinct)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r["document"]["doc_id"] for r in found if r["n_removed_lines"]}
    own = [set(words) for words in distinct]
    pairs = [
        (i, j) for i in range(0, len(distinct), 10) for j, words in enumerate(distinct)
        if i != j and 0.8 <= len(words) / len(distinct[i]) <= 1.25 and len(own[i] - own[j]) <= 0.25 * len(words) and lines.similar_words(distinct[i], words, 0.8)
    ]
    assert len(pairs) > 20 and sum(i in removed or j in removed for i, j in pairs) >= 0.9 * len(pairs)


def test_links_of_lines_do_not_depend_on_the_size_of_their_group(spark):
    """Small groups meet as a whole, large ones by blocks; the fingerprints are made up, the first two differ in each block."""
    low, each = 1 | 1 << 13, sum(1 << round(64 * i / lines.BLOCKS) for i in range(lines.BLOCKS))
    words = prose(502, 40).encode()
    rows = spark.createDataFrame([(1, 40, 0, 0, words), (2, 40, each, each, words), (3, 40, each, each ^ low, words)], "key long, size int, bits long, more_bits long, words binary")
    small = lines.near_lines(rows.selectExpr("*", "-1 AS block", "0L AS value").where("key < 3"), 0.8)
    large = lines.near_lines(simhash.bit_blocks(rows.where("key < 3"), lines.BLOCKS, columns=lines.BITS), 0.8)
    assert small.collect() == large.collect() == []
    whole = lines.near_lines(rows.selectExpr("*", "-1 AS block", "0L AS value"), 0.8)
    by_blocks = lines.near_lines(simhash.bit_blocks(rows, lines.BLOCKS, columns=lines.BITS), 0.8)
    groups = lambda links: sorted(components.connected_components(links).collect())
    assert groups(whole) == groups(by_blocks) == [(1, 1), (2, 1), (3, 1)]


def test_one_of_thousands_of_similar_lines_stays(spark):
    words = prose(500, 40).split()
    rows = [(i, " ".join([*words[: i % 40], f"own{i}", *words[i % 40 + 1 :]])) for i in range(5000)] + [(5000, prose(501, 40))]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r["document"]["doc_id"] for r in found if not r["n_removed_lines"]} == {0, 5000}


@pytest.mark.parametrize("window", [50, 100])
def test_repeated_passages_equal_all_windows(docs, none, texts, window):
    first = {}
    for doc_id, text in texts:
        words = ascii_words(text)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    want = Counter()
    for doc_id, text in texts:
        words, gone = ascii_words(text), set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want[(doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest())] += 1
    assert Counter(map(tuple, passages.remove_repeated_passages(docs, window).collect())) == want
    assert passages.remove_repeated_passages(none, window).count() == 0


@pytest.mark.parametrize("later_only", [True, False])
def test_common_windows_are_looked_up_in_parts(spark, later_only):
    rows = [(i, 0, [0, 5], [1, 100 + i]) for i in range(50)] + [(60, 0, [2, 3], [100, 100])]
    marked = spark.createDataFrame(rows, "doc_id long, text_key long, places array<int>, hashes array<long>")
    found = [{(r["doc_id"], tuple(sorted(r["places"]))) for r in passages.repeated_places(marked, later_only, n).collect()} for n in (3, 10**6)]
    assert found[0] == found[1] == {(i, (0,)) for i in range(1, 50)} | {(60, (2, 3))} | (set() if later_only else {(0, (0, 5))})


def test_page_languages_on_held_out_texts(spark):
    speak = {"en": "the of and to in is that for with water", "de": "der die und das nicht ein mit auch wasser ist"}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(speak[lang].split(), k=60))
    labelled = spark.createDataFrame([(text(lang, i), lang) for lang in speak for i in range(20)], "text string, lang string")
    rows = [(i, f"https://h{i % 2}.example.org/p", f"<html><body><p>{text(('en', 'de')[i % 2], 100 + i)}</p>") for i in range(20)]
    rows += [(30, "https://h1.example.org/x", None), (31, None, '<html lang="de"><p></p>'), (32, "http://x.example.de/", "")]
    got = {r["page_id"]: r["lang"] for r in language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled).collect()}
    assert got == {i: ("en", "de")[i % 2] for i in range(20)} | {30: "de", 31: "de", 32: "de"}


def test_visible_text_of_pages():
    page = b"<HTML><head><title>no</title></HEAD><!-- <b>no --><nav>no</nav><script>if (a<b) no()</script><p class=x>Yes <b>and</b> yes</p> 1 < 2"
    assert language.visible_text(page).split() == b"yes and yes 1 < 2".split()
    for unclosed in (b"<", b"<nav>", b"<!--", b"<head <script "):
        assert len(language.visible_text(unclosed * 200_000)) > 0


def test_pages_of_odd_shapes(spark, none):
    labelled = spark.createDataFrame([("the of and water", "en"), ("der die das wasser", "de"), (None, "fr"), ("x" * 30_000, "es")], "text string, lang string")
    schema = "page_id long, url string, html string"
    rows = [(1, "https://a.co.uk/", "<p>" + "the water of " * 100_000), (2, None, "der die das wasser " * 20), (2, None, "der die das wasser " * 20)]
    got = language.identify_languages(spark.createDataFrame(rows, schema), labelled).collect()
    assert sorted((r["page_id"], r["lang"]) for r in got) == [(1, "en"), (2, "de"), (2, "de")]
    assert language.identify_languages(spark.createDataFrame([], schema), labelled).count() == 0
    assert [r["lang"] for r in language.identify_languages(spark.createDataFrame(rows[:1], schema), none.select("text", "lang")).collect()] == [None]


def test_merged_links_connect_the_same_nodes(spark):
    rng = np.random.default_rng(5)
    edges = [(int(a), int(b)) for a, b in rng.integers(-300, 300, (260, 2))] + [(7, 7), (1, 2), (1, 2), (2, 1)]
    smallest = {node: node for edge in edges for node in edge}
    for _ in smallest:
        for a, b in edges:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    for per_task in (1_000_000, 50):
        merged = components.merged_links(spark.createDataFrame(edges, "a long, b long"), per_task)
        assert merged.count() <= len(edges)
        got = {row["node"]: row["component"] for row in components.connected_components(merged).collect()}
        assert {node: got.get(node, node) for node in smallest} == smallest
    assert components.merged_links(spark.createDataFrame([], "a long, b long")).count() == 0
