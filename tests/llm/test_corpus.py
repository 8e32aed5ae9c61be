"""Corpus operators on small rows, against brute force, exact round trips or held-out accuracy.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hexsignal.llm import (exact_dedup, fingerprints, html_text, language_id, license_scan, mixing, ngram_join, packing,
                           quality, substring_dedup)
from hexsignal.llm.queries import cycling_weights

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size long"


def _texts():
    r = random.Random(5)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(300)]
    some = lambda n: " ".join(r.choice(words) for _ in range(n))
    base, shared = some(120), some(60)
    near = [" ".join(w if k != 7 * i else "edit" for k, w in enumerate(base.split())) for i in range(5)]
    return [None, "", " \n ", "one", "one two", base, base, base.replace(" ", "\n", 3), *near, shared + " " + some(20),
            some(30) + " " + shared, "the MIT  License.\nGNU General Public License; mit license", "a" * 700, some(3000), some(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, [None, "b", "a"][k % 3], len(t or ""), "clash", k) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_and_forced_collisions(docs, empty):
    first = {}
    for k, t in enumerate(_texts()):
        first.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), k)
    for bits in (64, 2):
        for r in exact_dedup.duplicate_groups(docs, capacity=4, key_bits=bits).collect():
            text = re.sub(r"[ \t-\r]+", " ", _texts()[r.doc_id] or "")
            assert (r.keep_id, r.text_sha256) == (first[text], hashlib.sha256(text.encode()).hexdigest())
            assert r.kept == (r.doc_id == r.keep_id)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_buckets_split_until_none_is_overfull(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 2000).alias("text"))
    placed = exact_dedup.in_buckets(exact_dedup._keyed(many), capacity=100)
    loads = [r.n for r in placed.groupBy("bucket").agg(F.count_distinct("key").alias("n")).collect()]
    assert len(loads) >= 20 and sum(loads) == 2000 and max(loads) <= 100
    found = exact_dedup.duplicate_groups(many, capacity=100)
    assert found.count() == 3000 and found.where("keep_id <> doc_id % 2000 or kept <> (doc_id < 2000)").isEmpty()


def test_near_duplicates_match_brute_force(docs, empty):
    def shingles(t):
        w = (t or "").split()
        return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in _texts()]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    for r in ngram_join.near_duplicates(docs, 3, 90).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_duplicates_around_the_threshold(spark):
    # Made-up texts: chains of edited copies, and unlike texts that share a long passage.
    rng = random.Random(7)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for family, size in enumerate([12, 40, 90, 250, 600, 1500]):
        base = [f"w{family}x{rng.randrange(3 * size)}" for _ in range(size)]
        for _ in range(12):
            words = texts[-1].split() if texts and rng.random() < 0.4 else list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words))
        texts += [" ".join([f"u{rng.randrange(10**6)}" for _ in range(size)] + passage) for _ in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    links = [(a, b) for a in group for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs, 5, 80).collect()}
    assert 6 < len(set(group)) < len(texts)
    assert found == dict(enumerate(group))


def test_repeated_passages_match_brute_force(spark, docs, empty):
    single = docs.dropDuplicates(["doc_id"])
    raw = [(t or "").encode() for t in _texts()]
    seen = {}
    for b in raw:
        for p in range(len(b) - 199):
            seen[b[p:p + 200]] = seen.get(b[p:p + 200], 0) + 1
    for r in substring_dedup.without_repeats(single).collect():
        b = raw[r.doc_id]
        gone = {q for p in range(len(b) - 199) if seen[b[p:p + 200]] > 1 for q in range(p, p + 200)}
        assert bytes(r.kept) == bytes(x for k, x in enumerate(b) if k not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))
    assert substring_dedup.without_repeats(empty).count() == 0


def test_licence_phrases(docs, empty):
    found = {r.doc_id: r for r in license_scan.license_labels(docs).collect()}
    r = found[15]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (9, 3, 1, 7, "gpl,mit")
    assert (found[0].n_words, found[0].first_word, found[0].labels, found[0].score) == (0, None, "", 0.0)
    assert license_scan.license_labels(empty).count() == 0


def test_creative_commons_licences_are_told_apart(spark):
    # Made-up licence lines.
    lines = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY 4.0.": "cc-by",
             "Licensed under a CC BY-NC-SA 4.0 license": "cc-by-nc", "Licensed under CC BY-SA 4.0": "cc-by-sa",
             "Licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
             "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
             "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
             "4.0 cc: licensed by or under": ""}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.license_labels(docs).collect()}
    assert [found[k] for k in range(len(lines))] == list(lines.values())


def test_boost_and_mit_notices_are_told_apart(spark):
    boost = ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
             "and accompanying documentation covered by this license (the \"Software\") to use it.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in it.")
    docs = spark.createDataFrame([(0, boost), (1, mit), (2, mit.replace("free of charge, ", "free of charges, ")), (3, boost + " " * 9 + mit)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.license_labels(docs).collect()}
    assert found == {0: "boost", 1: "mit", 2: "mit", 3: "boost,mit"}


def test_mix_meets_its_targets(docs, empty):
    single = docs.dropDuplicates(["doc_id"])
    plan = mixing.mixing_plan(single, cycling_weights)
    taken = mixing.words_taken(single, plan)
    assert taken.where("taken > 2 * size").count() == 0
    for r in taken.groupBy("target").agg(F.sum("taken").alias("n")).collect():
        assert abs(r.n - r.target) <= 1
    mixed = mixing.mixed_documents(single, plan)
    assert mixed.columns == single.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == taken.agg(F.sum("taken")).first()[0]
    assert mixing.words_taken(empty, mixing.mixing_plan(empty, cycling_weights)).count() == 0


def test_repetitions_of_a_document_lie_apart(spark, docs, tmp_path):
    docs.dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/docs")
    single = spark.read.parquet(f"{tmp_path}/docs")
    mixed = mixing.mixed_documents(single, mixing.mixing_plan(single, cycling_weights))
    assert not mixed.groupBy("doc_id").count().where("count > 1").isEmpty()
    assert mixed.groupBy(F.spark_partition_id(), "doc_id").count().where("count > 1").isEmpty()


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    single = docs.dropDuplicates(["doc_id"])
    pieces, windows = {}, {}
    for r in packing.packed(single).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        windows.setdefault(r.sequence_id, []).append(r)
    for k, t in enumerate(_texts()):
        ids, at = np.array(coder.encode(t or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for w in windows.values():
        w.sort(key=lambda r: r.offset)
        assert [r.offset for r in w] == [sum(x.length for x in w[:k]) for k in range(len(w))]
        total = sum(r.length for r in w)
        assert total <= 1024 and total & (total - 1) == 0
    assert packing.packed(empty).count() == 0


def test_fingerprints_follow_the_next_smaller_id(docs, empty):
    texts = [t or "" for t in _texts()]
    for r in fingerprints.fingerprints(docs.dropDuplicates(["doc_id"])).collect():
        changed = fingerprints.edited(texts[r.doc_id], texts[r.doc_id - 1])
        assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == fingerprints.fingerprint(texts[r.doc_id])
        assert 0 <= r.near_next <= 1
    assert fingerprints.fingerprints(empty).count() == 0


def test_fingerprints_of_long_texts_share_their_common_passages():
    rng = random.Random(3)
    some = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passages = [some(60) for _ in range(10)]
    anchors = lambda text: {f[k:k + 8] for f in (fingerprints.fingerprint(text),) for k in range(0, len(f), 8)}
    long = anchors(" ".join(some(2000) + " " + p for p in passages))
    assert all(long & anchors(some(20000) + " " + p) for p in passages)
    one, other = some(20000), some(20000)
    assert abs(fingerprints.likeness(*map(fingerprints.fingerprint, (one, fingerprints.edited(one, other)))) - 0.5) < 0.05
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (one, other))) < 0.01


def test_quality_and_language_on_held_out_documents(spark):
    r = random.Random(2)
    rows = []
    for k in range(300):
        good, german = k % 3 > 0, k % 2 == 0
        w = [r.choice("der die und ist nicht ein".split() if german else "the of and is not a".split()) + r.choice(["", "en"]) for _ in range(40)]
        rows.append((k, " ".join(w if good else [x + "%%%" for x in w]), "de" if german else "en", int(good)))
    table = spark.createDataFrame(rows + [(300, None, None, None), (301, "123 ! ½ ² ① Ⅷ", "en", 1)], "doc_id long, text string, lang string, quality int")
    learn = F.col("doc_id") % 4 != 0
    scores = quality.quality_scores(table, table.select("doc_id", "quality"), learn).collect()
    assert np.mean([(s.score >= 0.5) == (s.doc_id % 3 > 0) for s in scores if s.doc_id < 300 and s.doc_id % 4 == 0]) > 0.95
    found = language_id.languages(table, language_id.language_model(table, learn)).collect()
    assert np.mean([(s.lang_pred == "de") == (s.doc_id % 2 == 0) for s in found if s.doc_id < 300 and s.doc_id % 4 == 0]) > 0.95
    assert {s.lang_pred for s in found if s.doc_id >= 300} == {"und"}


def test_main_text_of_pages():
    page = ("<html><head><title>t</title></head><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
            "<p>One\n  <b>two</b><p>Hi.<script>var a='</p>'</script></article><div id=comments>me</div><footer>&copy;</footer>")
    assert html_text.main_text(page) == "A & B\nOne two\nHi."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_unclosed_paragraphs_end_where_the_next_block_starts():
    # Made-up pages with a marked paragraph that is never closed.
    text = "This is the story of a town and of the people who live in it."
    for following in (f"<p>{text}", f"<div>{text}</div>", f"<h2>{text}</h2>", f"<hr>{text}"):
        assert html_text.main_text(f"<body><p class='notice'>We use cookies.{following}</body>") == text


STORY = "This is the story of a town and of the people who live in it, as they told it to us."
RUSSIAN = "Это длинная история о городе и о людях, которые живут в нём уже очень много лет подряд."


def test_odd_markup_loses_no_text(spark):
    # Made-up pages, each with the text that belongs to its article.
    menu = "<nav><a href=x>Menu</a></nav>"
    pages = [(f'<div class="content no-sidebar"><p>{STORY}</div>', STORY),
             (f'<div class="post tag-social"><p>{STORY}</div>', STORY),
             (f'<p class="share-price">{STORY}</p><div class="shareButtons">{STORY}</div>', STORY),
             (f"<form id=all>{menu}<p>{STORY}</p></form>", STORY),
             (f"{menu}<p>{RUSSIAN}</p><p>{RUSSIAN}</p><div><a href=x>{RUSSIAN}</a></div>", f"{RUSSIAN}\n{RUSSIAN}"),
             (f'<article><ul><li class="share">Send<li>{STORY}<li>{STORY}</ul></article>', f"{STORY}\n{STORY}"),
             (f'<article><p class="x"">{STORY}</p><p title=Bob\'s>{STORY}</p><p>It\'s so</article>', f"{STORY}\n{STORY}\nIt's so"),
             (f"<article>{STORY}</article><footer>{STORY} {STORY}</footer>", STORY),
             (f'<p>{STORY}</p><div class="comments">{STORY} {STORY}</div>', STORY),
             (f"<article><p>{STORY} a<b or c<d", f"{STORY} a<b or c<d"), ("", ""), (None, "")]
    schema = "page_id long, url string, html string, text string"
    table = spark.createDataFrame([(k, "u", page, "clash") for k, (page, _) in enumerate(pages)], schema)
    assert {r.page_id: r.text for r in html_text.extracted(table).collect()} == {k: t for k, (_, t) in enumerate(pages)}
    assert html_text.extracted(spark.createDataFrame([], schema)).count() == 0


def test_time_for_a_page_grows_with_its_length():
    for part in ("c<d or ", "<div>", "<!", "<a b='\"", "<li>", "<form><h1>", "</p><div>", "<script "):
        start = time.process_time()
        html_text.main_text(part * (1_000_000 // len(part)) + "</p>" * 1000)
        assert time.process_time() - start < 15


def test_pipeline_keeps_columns_and_packs(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_folder)
        assert docs.columns == columns
        docs = corpus_pipeline.written(docs)
        assert docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_folder).count() > 0
