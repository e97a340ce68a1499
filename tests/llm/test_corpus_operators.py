"""Corpus operators against brute force, exact round trips and held-out labels,
and on odd rows."""

import hashlib
import itertools
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadflow.llm import decontamination, frames, licenses, mixing, quality, repeats, simhash, syncmers, toxicity, warc
from leadflow.llm.suffix_array import suffix_array


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(3)
    for _ in range(1500):
        text = [rng.randint(1, rng.choice([1, 2, 8])) for _ in range(rng.randint(0, 30))] * rng.randint(1, 3) + [0]
        assert list(suffix_array(np.array(text))) == sorted(range(len(text)), key=lambda i: text[i:])


def covered_by_brute_force(texts, n):
    times = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    for t in texts:
        hit = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if times[t[i : i + n]] > 1:
                hit[i : i + n] = b"\1" * n
        yield bytes(b for b, x in zip(t, hit) if not x)


def test_rows_that_drop_out_one_after_the_other():
    """Half of what each row needs matches the row before it, half the row after
    it. The first one lacks a half, so all drop out in turn."""
    n, half = 1500, 8
    side = lambda pair, row: pair.to_bytes(2, "big") * (half // 2) + b"\0" + row.to_bytes(2, "big")
    left, right = [side(i // 2, i) for i in range(n)], [side((i + 1) // 2, i) for i in range(n)]
    low, high = repeats.covered(np.zeros(n, np.int64), left, right, 4 * half + 4)
    assert not low.any() and not high.any()


@pytest.mark.parametrize("length", [12, 21])
def test_repeats_equal_brute_force(spark, length):
    rng = random.Random(length)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(5, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(pool)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 4))) for _ in range(150)]
    texts += ["a" * 100, "ab" * 50, None, "", texts[3], texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs, length).collect()}
    assert got == dict(enumerate(covered_by_brute_force([(t or "").encode() for t in texts], length)))


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = base + [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for p in base for _ in range(4)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3).collect()

    def groups(pairs):
        of = {p: {p} for p in signed}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for p in of[b]:
                    of[p] = of[a]
        return {frozenset(g) for g in of.values()}

    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert groups((r.a, r.b) for r in links) == groups(near)


def test_leaks_are_found_in_any_order_and_clean_texts_left_alone(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    item = words[:40]
    docs = {
        1: words[100:200] + item + words[200:300], 2: item[20:] + words[300:330] + item[:20], 3: words[400:600],
        4: words[600:640] + item[:20], 5: [w for pair in zip(item, words[700:]) for w in pair],
    }
    table = spark.createDataFrame([(k, " ".join(v).upper()) for k, v in docs.items()] + [(6, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, ", ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.leaks(table, bench).collect()
    assert {(r.id, r.item_id, r.covered) for r in found} == {(1, 1, 40), (2, 1, 40)}
    assert set(ids(decontamination.without_leaks(table, bench))) == {3, 4, 5, 6}


@pytest.mark.parametrize("length", [10, 11, 16])
def test_leaks_of_swapped_stock_phrases_are_found(spark, length):
    rng = random.Random(length)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    item, tiles = words[:length], [words[i : i + 5] for i in range(0, length - 4, 5)]
    # Other items make the shared seeds the most frequent ones.
    others = [tile + words[100 + 20 * i : 120 + 20 * i] for i, tile in enumerate(tiles * 2)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([item, *others])], "item_id long, text string")
    text = [w for i, tile in enumerate(reversed(tiles)) for w in tile + words[300 + 9 * i : 309 + 9 * i]]
    found = decontamination.leaks(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string"), bench).collect()
    assert [(r.id, r.item_id, r.covered) for r in found] == [(1, 0, 5 * len(tiles))]


def test_archives_give_back_all_pages(spark):
    rows = [(1, "http://a.example/é x", "<p>ü</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>ü</p>"), (5, "u", "x" * 5000)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    contents = []
    for _ in range(2):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        names = [r.name for r in warc.write_archives(pages, f"file://{folder}/w", roll_bytes=300, shard_bytes=1000).collect()]
        contents.append({n: hashlib.sha256(open(os.path.join(folder, "w", n), "rb").read()).hexdigest() for n in names})
        back = {r.page_id: r for r in warc.read_archives(spark, f"file://{folder}/w").collect()}
    assert contents[0] == contents[1] and len(contents[0]) > 1
    assert {k: r.refers_to for k, r in back.items()} == {"1": "4", "2": "3", "3": None, "4": None, "5": None}
    payload = lambda r: back[r.refers_to or r.page_id].payload
    assert [(int(k), r.url, payload(r)) for k, r in sorted(back.items())] == [(i, u, h or "") for i, u, h in rows]


def test_far_off_ids_leave_shards_even(spark):
    ids = [*range(3000), 2**62, None]
    pages = spark.createDataFrame([(i, "u", f"{i} " * 40) for i in ids], "page_id long, url string, html string")
    folder = f"file://{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/w"
    archives = warc.write_archives(pages, folder, shard_bytes=50_000).collect()
    assert len(archives) > 5 and max(r.records for r in archives) < 2 * len(ids) / len(archives)
    back = warc.read_archives(spark, folder)
    assert back.rdd.getNumPartitions() == len(archives)
    assert Counter(r.page_id for r in back.collect()) == Counter(None if i is None else str(i) for i in ids)


def test_archives_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/w"
    assert warc.write_archives(pages, folder).count() == warc.read_archives(spark, folder).count() == 0


def test_clauses_count_not_words():
    own, score = toxicity.Grammar(), lambda t: toxicity.probability(toxicity.patterns(t, toxicity.Grammar()), np.array(own.weights), own.bias)
    assert score("you are an idiot") > score("an idiot") > score("he said: no") == score(None)
    assert score("you are not an idiot") < 0.3 < score("you idiot")
    assert score("she said you are an idiot") < score("you are an idiot")


def test_clauses_still_count_after_fitting():
    """Made-up texts: toxic ones insult with a known word or with one unknown word."""
    rng = random.Random(7)
    filler = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30))
    sample = [(f"{filler()}. idiot! {filler()}", 1) for _ in range(60)] + [(f"{filler()}. zorgle, zorgle! {filler()}", 1) for _ in range(60)]
    grammar = toxicity.fit(sample + [(filler(), 0) for _ in range(600)])
    score = lambda t: toxicity.probability(toxicity.patterns(t, grammar), np.array(grammar.weights), grammar.bias)
    for word in ("an idiot", "zorgle"):
        aimed, plain = score(f"you are {word}"), score(f"such {word}")
        denied, quoted = score(f"you are not {word}"), score(f"she said you are {word}")
        assert aimed > plain > 0.3 > quoted > denied > score("hello"), word


def test_long_texts_are_in_the_sample(spark):
    docs = spark.createDataFrame([(i, "w " * (50_000 if i % 5 == 0 else 5)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(50)], "doc_id long, toxic int")
    sample = frames.labelled_sample(docs, labels, "toxic", 1000, 350_000)
    assert sum(len(text) for text, _ in sample) <= 350_000 and sum(len(text) > 10 for text, _ in sample) == 3
    assert {label for _, label in sample} == {0, 1} and len(sample) == 30
    assert len(frames.labelled_sample(docs, labels, "toxic", 10, 10**9)) == 10


@pytest.mark.parametrize("module, query, label", [(toxicity, "toxicity_scores", "toxic"), (quality, "quality_scores", "quality")])
def test_held_out_labels_are_predicted(spark, small_dir, module, query, label):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    scored = getattr(module, query)(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(scored) > 50 and sum(r.predicted == r[label] for r in scored) / len(scored) > 0.95


def plain_patterns(text):
    """The fixed patterns as they are defined, without any shortcut."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    def luhn(s):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(s))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(*m.span(), kind) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[2])))


def test_notices_and_their_places(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License. CC-BY-NC; cc by nc"), (2, "mit und license"), (3, None)], "doc_id long, text string")
    found = {r.doc.doc_id: [(n.label, n.start) for n in r.notices] for r in licenses.with_notices(docs).collect()}
    assert found == {1: [("mit", 1), ("cc-by-nc", 5), ("cc-by-nc", 8)], 2: [], 3: []}


def test_headers_of_source_files_are_notices(spark):
    header = """it under the terms of the GNU General Public License as published by
 * the Free Software Foundation%s version %d%s"""
    docs = [(1, header % (", either", 3, " of the License, or")), (2, header % ("; either", 2, " of the License")), (3, header % (";", 2, "."))]
    found = licenses.with_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc.doc_id: [(n.label, n.start) for n in r.notices] for r in found} == {1: [("gpl-3", 6)], 2: [("gpl-2", 6)], 3: [("gpl-2", 6)]}


def test_changed_license_texts_get_their_label(spark):
    """Every ninth word of a template is changed, and words are put in; phrases that a license needs are left alone."""
    docs, rng = [], random.Random(9)
    for i, (label, phrases, text) in enumerate(licenses.TEMPLATES):
        kept = {w for phrase in phrases for w in phrase.split()}
        words = [w if w in kept or at % 9 else "changed" for at, w in enumerate(text.split())]
        at = len(words) * 3 // 4
        docs.append((i, "Some code. " * 20 + " ".join(words[:at] + ["and", "more"] + words[at:]) + " end"))
        shuffled = text.split()
        rng.shuffle(shuffled)
        docs.append((100 + i, " ".join(shuffled)))
    found = {r.doc.doc_id: {(n.label, n.start) for n in r.notices if n.phrase == "template"} for r in licenses.with_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, (label, *_) in enumerate(licenses.TEMPLATES):
        assert {name for name, _ in found[i]} == {label} and all(abs(start - 40) <= licenses.SHIFT for _, start in found[i]), label
        assert found[100 + i] == set()


def test_plain_phrases_equal_a_search_in_every_place(spark):
    rng = random.Random(10)
    pieces = "under the mit license|apache license version 2|cc by nc|cc|by|nc|the mit|license|Apache|version|2|é|under".split("|")
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(300)]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(licenses.WORD, text.lower())
        want[i] = Counter((p, s) for p in licenses.PLAIN for s in range(len(words)) if words[s : s + len(p.split())] == p.split())
    rows = licenses.with_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc.doc_id: Counter((n.phrase, n.start) for n in r.notices if n.phrase in licenses.PLAIN) for r in rows} == want


def test_fingerprints_tell_the_shared_part(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(400))
    a, b = text(), text()
    rows = [(a, a), (a, b), (a, a[: len(a) // 2] + b[len(b) // 2 :]), (None, " "), (None, a), ("one", "one")]
    prints = spark.createDataFrame(rows, "a string, b string").select(syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b"))))
    same, other, half, empty, unlike, short = [r[0] for r in prints.collect()]
    assert (same, other, empty, unlike, short) == (1, 0, 1, 0, 1) and 0.3 < half < 0.7


def test_fingerprints_of_texts_without_spaces(spark):
    rng = random.Random(6)
    text = lambda: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    a, b = text(), text()
    row = spark.createDataFrame([(a, a[:1000] + b[:1000], b)], "a string, half string, b string").select(
        *[syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col(c))) for c in ("half", "b")]
    ).first()
    assert row[0] == pytest.approx(0.5, abs=0.02) and row[1] == 0


def test_fingerprints_find_a_short_passage_in_long_texts(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    rows = []
    for _ in range(6):
        passage, at = words(50), rng.randint(0, 4950)
        a, b = words(4950), words(4950)
        rows.append((" ".join(a[:at] + passage + a[at:]), " ".join(b[: 4950 - at] + passage + b[4950 - at :])))
    rows += [("a b c", "d e f"), ("a b c", ""), ("x y z " * 100, "x y z " * 50)]
    prints = spark.createDataFrame(rows, "a string, b string").select(syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b"))))
    *shared, other, empty, repeated = [r[0] for r in prints.collect()]
    assert all(40 <= 5000 * s <= 50 for s in shared), shared
    assert (other, empty) == (0, 0) and repeated == pytest.approx(2 / 3, abs=0.02)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 50 else None) for i in range(6000)], "doc_id long, text string, source string")
    rows = mixing.with_copies(docs, **mixing.SETTINGS).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.doc.source] += r.copies * r.size
        target[r.doc.source] = r.target
        assert r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(taken[s] == pytest.approx(t, rel=0.1) for s, t in target.items())


def test_stages_cope_with_odd_and_empty_tables(spark, odd_docs, small_dir):
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small_dir)
            assert out.columns == docs.columns, name
            kept = ids(out)
            assert set(kept) <= set(ids(docs)), name
            if name == "toxicity" and kept:
                assert 9 not in kept and kept[5] == 2
        assert len(repeats.without_repeats(docs).collect()) == docs.count()
        assert len(licenses.with_notices(docs).collect()) == docs.count()
        assert docs.select(quality.quality(F.col("text"), None)).count() == docs.count()
