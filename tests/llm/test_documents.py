"""Document operators against brute force and hand-made rows; all texts here are made up for the tests."""

import gzip
import random
import re
import zlib

import numpy as np
import pytest

from formline.llm import (
    decontamination,
    fingerprints,
    language_model,
    mixing,
    near_duplicates,
    passages,
    quality,
    secret_scan,
    toxicity,
    web_archive,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, bands int"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(n))


def table(spark, texts):
    """One row per text; ``bands`` is an extra column whose name operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def test_near_duplicates_group_copies_and_edits(spark):
    base = prose(1, 200)
    texts = [base, base, edited(base, [50]), edited(base, [9, 120]), prose(2, 200), None, "", "two words", "Two  words"]
    rows = {r.doc_id: r for r in near_duplicates.duplicate_groups(table(spark, texts)).collect()}
    assert [rows[i].group_id for i in range(9)] == [0, 0, 0, 0, 4, 5, 5, 7, 7]
    assert [i for i in rows if rows[i].kept] == [i for i in rows if i in (0, 4, 5, 7)]
    docs = table(spark, texts).union(table(spark, texts[:1]))
    kept = near_duplicates.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 7]
    assert kept.columns == docs.columns
    assert near_duplicates.duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_groups_equal_those_of_comparing_all_texts(spark):
    # Families of copies, each edited in its own way or in a way that part of the family shares.
    pick, texts = random.Random(6), []
    for family in range(4):
        base = prose(100 + family, 80).split()
        branches = [base, [*base[:40], *prose(200 + family, 9).split(), *base[49:]]]
        for k in range(60):
            words = list(branches[k % 2])
            for _ in range(pick.choice([0, 1, 1, 2, 3, 4])):
                words[pick.randrange(80)] = prose(1000 * family + k, 1)
            texts.append(" ".join(words[: pick.choice([80, 80, 76])]))

    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                group[max(root(i), root(j))] = min(root(i), root(j))
    found = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(table(spark, texts)).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert len(set(found.values())) > 20


def test_dart_signatures_estimate_weighted_similarity():
    with np.errstate(over="ignore"):
        x = near_duplicates.mixed(np.arange(1, 301, dtype=np.uint64))
        elements, owner = np.concatenate((x[:200], x[100:])), np.repeat([0, 1], 200)
        weights = np.concatenate((np.full(200, 2.5), np.full(200, 1.25)))
        a, b = near_duplicates.dart_signatures(elements, weights, owner, 2, 2000)
    assert np.mean(a == b) == pytest.approx(125 / (250 + 500 - 125 + 0), abs=0.04)


def test_leaks_are_found_inside_long_documents(spark):
    items = [prose(10, 40), prose(11, 15), prose(12, 90), "too short", None, ""]
    texts = [prose(20, 3000) + " " + items[0].upper() + " " + prose(21, 3000), items[1], prose(22, 500), None, ""]
    texts.append(prose(23, 700) + "\n" + edited(items[2], [0]) + "\n" + prose(24, 9))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts)
    for block in (2, 100):
        found = decontamination.find_leaks(docs, bench, items_per_pass=block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (5, 2)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, bench).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_secret_spans_equal_python_matches(spark):
    key, code = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    random_string = "q7Xz0Lp4Vt9Rb2Nk8Wd5Hs1Jc6"
    texts = [
        f'é password = "hunter22" then {key} end', f"token:ab secret: {code}", "passwd=token: abcdefgh", None, "",
        f"id {random_string} ok", "see zzzzzzzzzzzzzzzzzzzzzzzzzzzz1 and 1234567890123456789012",
    ]
    rows = secret_scan.secret_spans(table(spark, texts)).select("doc_id", secret_scan.spans_text(F.col("spans")).alias("s"))
    found = {r.doc_id: r.s for r in rows.collect()}
    shapes = [
        (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 20),
        (r"[0-9a-f]+", 0, 24),
    ]
    for i, text in enumerate(texts):
        spans = [
            (m.start(), k, f"{secret_scan.SHAPES[k].kind}:{m.start()}:{m.end()}")
            for k, (p, g, least) in enumerate(shapes)
            for m in re.finditer(p, text or "")
            if len(m[g]) >= least
        ]
        known = [s for s in found[i].split(",") if s and not s.startswith("entropy")]
        assert known == [s for _, _, s in sorted(spans)]
    assert found[5] == f"entropy:3:{3 + len(random_string)}"
    assert found[6] == ""
    clean = {r.doc_id: r.text for r in secret_scan.redacted(table(spark, texts)).collect()}
    assert clean[0] == 'é [SECRET]" then [SECRET] end'
    assert clean[3] is None and clean[4] == ""


def test_random_values_are_found_behind_an_equals_sign(spark):
    # Made-up credentials; the last one reaches 20 characters only with its padding.
    value, padded = "q7Xz0Lp4Vt9Rb2Nk8Wd5Hs1Jc6Mf3Yg/Ta+EuBoQ", "q7Xz0Lp4Vt9Rb2Nk8W=="
    texts = [f"AWS_SECRET_ACCESS_KEY={value}", f"https://e.example/a?x=1&sig={value}==&y=2", f"THE_QUICK_BROWN_FOX_JUMPS={value}", f"id {padded} ok"]
    clean = [r.text for r in secret_scan.redacted(table(spark, texts)).orderBy("doc_id").collect()]
    assert clean == ["AWS_SECRET_ACCESS_KEY=[SECRET]", "https://e.example/a?x=1&sig=[SECRET]&y=2", "THE_QUICK_BROWN_FOX_JUMPS=[SECRET]", "id [SECRET] ok"]


def test_window_entropy_equals_direct_count(spark):
    values = ["abcabcabcabcabcabcabcabcd", "x" * 30, "short", "q7Xz0Lp4Vt9Rb2Nk8Wd5Hs1Jc6"]

    def direct(v, w=20):
        parts = [v[i : i + w] for i in range(len(v) - w + 1)]
        return max((-sum(p.count(c) / w * np.log2(p.count(c) / w) for c in set(p)) for p in parts), default=None)

    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.largest_window_entropy(F.col("v")).alias("e"))
    for r in rows.collect():
        assert r.e == (None if direct(r.v) is None else pytest.approx(direct(r.v), abs=1e-9))


def test_toxic_words_are_learnt_and_seen_through_disguise(spark):
    texts = [prose(i, 60) + (f" grumbler {prose(i + 500, 3)} zonkhead" if i % 4 == 0 else "") + " fine" for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table(spark, texts), labels, exceptions=["zonkhead valley"])
    score = lexicon.score
    assert score("a grumbler is here") >= 0.5 and score("what a z0nkheаd") >= 0.5
    assert score("the zonkhead valley railway") < 0.5 and score(prose(999, 500)) < 0.5
    odd = toxicity.toxicity_scores(table(spark, [None, "", "zonkhead"]), lexicon)
    assert [r.score >= 0.5 for r in odd.orderBy("doc_id").collect()] == [False, False, True]
    assert toxicity.learn_lexicon(table(spark, texts), labels.limit(0)).score("zonkhead") < 0.5


def test_quality_model_separates_held_out_junk(spark):
    def text(i):
        return prose(i, 80) if i % 3 else " ".join([prose(i, 1)] * 80)

    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.fit_quality(table(spark, [text(i) for i in range(200)]), labels)
    scored = quality.quality_scores(table(spark, [text(i) for i in range(300, 360)] + [None, ""]), model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in scored[:60]] == [i % 3 > 0 for i in range(300, 360)]
    assert scored[60].score == scored[61].score
    assert quality.monotone(np.array([0.0, 2.0, 1.0, 3.0]), np.ones(4)).tolist() == [0, 1.5, 1.5, 3]


def test_language_model_base_score_and_gain(spark):
    texts = ["the cat sat", "the dog sat", "the cat ran", None, "", "The bird sang"] * 5
    held_out = F.col("doc_id") >= 25
    rows = language_model.text_scores(table(spark, texts), held_out).collect()
    train = [(t or "").lower().split() + ["\n"] for t in texts[:25]]
    counts = {w: sum(x.count(w) for x in train) for x in train for w in x}
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        tokens = (texts[r.doc_id] or "").lower().split() + ["\n"]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in tokens)
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(tokens) and r.train_tokens == total
        assert r.n_known == sum(w in counts for w in tokens)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_rare_words_learn_their_class_from_their_neighbours(spark):
    # More common words than are clustered one by one, then rare ones that all end alike and stand where alpha or omega do.
    common = [f"{prose(700, 1)}{i}" for i in range(1100)]
    left, right = ([f"{side}{i}ing" for i in range(40)] for side in "pq")
    texts = [" ".join(common)] * 4 + [f"before {a} after {b}" for a, b in zip(left, right)] * 2 + ["before alpha after omega"] * 200
    texts += ["before p1ing after q2ing", "before q2ing after p1ing"]
    rows = language_model.text_scores(table(spark, texts), F.col("doc_id") >= len(texts) - 2).where("held_out").orderBy("doc_id").collect()
    assert rows[0].base_score == pytest.approx(rows[1].base_score) and rows[0].score > rows[1].score + 1


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = 10
    label = language_model.exchange_classes(pairs, classes=2)
    assert len(set(label[:3])) == len(set(label[3:])) == 1 and label[0] != label[3]


def test_fingerprints_share_interior_phrases(spark):
    body = prose(5, 300)
    docs = table(spark, [body, "xy " + body, prose(6, 300), body, None, ""])
    rows = fingerprints.with_fingerprints(docs, {"f": "text"})
    f = {r.doc_id: r.f for r in rows.collect()}
    assert f[0] == f[3] != f[1] and f[4] == f[5] == ""
    pairs = spark.createDataFrame([(f[0], f[1]), (f[0], f[2]), (f[0], f[3]), ("", "")], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] > 0.9 and near[1] < 0.1 and near[2:] == [1.0, 1.0]


def test_fingerprints_of_repetitive_texts_are_full():
    line = prose(50, 300) + "\n"
    once, often = fingerprints.fingerprints(fingerprints.pd.Series([line * 3, line * 400]))
    assert len(once) == len(often) == 8 * fingerprints.KEPT
    shared = {once[i : i + 8] for i in range(0, len(once), 8)} & {often[i : i + 8] for i in range(0, len(often), 8)}
    assert len(shared) > 0.8 * fingerprints.KEPT


def test_repeated_passages(spark):
    shared, boiler = prose(30, 60), prose(31, 22)
    texts = [f"{prose(32, 40)}\n{shared}\n{prose(33, 40)}", f"{edited(shared, [30])}\n{boiler}x", f"{prose(34, 70)}\n\n{boiler}", boiler, None, ""]
    rows = passages.repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.kept, r.links) for r in rows] == [(0, True, 1), (1, False, 1)] or {r.doc_id for r in rows} == {0, 1}
    assert texts[0][rows[0].start : rows[0].end] == shared
    assert passages.repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_runs_are_found_inside_paragraphs_and_across_line_breaks(spark):
    shared = prose(40, 50)
    wrapped = shared.replace(" ", "\n", 25)
    texts = [f"{prose(41, 300)} {shared} {prose(42, 90)}", f"{prose(43, 7)} {wrapped} é {prose(44, 200)}", prose(45, 400), shared[:100], None, ""]
    rows = {r.doc_id: r for r in passages.repeated_runs(table(spark, texts)).collect()}
    assert set(rows) == {0, 1} and rows[0].kept and not rows[1].kept
    for i, r in rows.items():
        assert " ".join(texts[i][r.start : r.end].split()) in shared and r.n_words >= passages.ANCHOR_WORDS and r.documents == 2
    # Twenty passages of the least length, each at another place of its texts.
    texts = [f"{prose(100 + i, i)} {prose(200 + i % 20, 50)} {prose(300 + i, 40 - i)}" for i in range(40)]
    assert {r.doc_id for r in passages.repeated_runs(table(spark, texts)).collect()} == set(range(40))


def test_each_part_of_a_repeated_passage_keeps_a_copy(spark):
    passage = [f"word{i}" for i in range(300)]
    texts = [" ".join(passage[:100]), " ".join(passage), " ".join(passage)]
    left = [list(t) for t in texts]
    for r in passages.repeated_runs(table(spark, texts)).where("not kept").collect():
        left[r.doc_id][r.start : r.end] = " " * (r.end - r.start)
    assert {w for t in left for w in "".join(t).split()} >= set(passage)


def test_mixture_follows_weights_and_passes_shortages_to_siblings(spark):
    # 100 documents of 10 words in each of three sources; source c has only 5.
    rows = [(i, prose(i, 10), "en" if s != "b" else "fr", s, 1) for i, s in enumerate("a" * 100 + "b" * 100 + "c" * 5)]
    docs = spark.createDataFrame(rows + [(999, None, None, None, 1)], SCHEMA)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mixture(docs, levels, {("en",): 1.0, ("fr",): 1.0, ("en", "c"): 3.0}, budget_tokens=1000, max_epochs=2)
    spent = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * 10).alias("n")).collect()}
    assert spent == {"a": 400, "b": 500, "c": 100}
    assert mixed.columns == [*docs.columns, "copies"]
    again = mixing.mixture(docs, levels, {("en",): 1.0, ("fr",): 1.0, ("en", "c"): 3.0}, budget_tokens=1000, max_epochs=2)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in again.collect())
    assert mixing.mixture(docs.limit(0), levels, {}).count() == 0


def test_archive_records_round_trip(spark):
    page = '<html lang="en"><title>A &amp; B</title><script>no()</script><p>One <b>two</b></p><p>three</p><a href="/x">y</a></html>'
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page.encode()
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://e.example/", "WARC-Date": "2026-01-01T00:00:00Z"}
    record = web_archive.Record(source | {"Content-Length": str(len(body))}, body)
    assert web_archive.parse_record(record.to_bytes()) == record
    docs = spark.createDataFrame([(1, bytearray(record.to_bytes())), (2, None), (3, bytearray())], "page_id long, record binary")
    rows = {r.warc_type: r for r in web_archive.derived_records(docs, "page_id").collect()}
    assert set(rows) == {"metadata", "conversion"}
    for r in rows.values():
        back = web_archive.parse_record(bytes(r.record))
        assert back.headers["WARC-Refers-To"] == "<urn:uuid:1>" and back.block == bytes(r.block)
        assert r.block_digest == web_archive.digest(bytes(r.block)) and r.target_uri == "http://e.example/"
    assert bytes(rows["conversion"].block).decode() == "One two\nthree\ny"
    assert b"title: A & B\r\n" in bytes(rows["metadata"].block)


def test_archived_pages_keep_text_after_an_open_head_and_repeated_headers():
    page = b"<html><head><meta charset=utf-8><title>T</title><style>p {}</style><body><p>One</p><p>two</p></html>"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n"
    metadata, conversion = web_archive.derivatives(web_archive.Record({}, head + page))
    assert conversion.block == b"One\ntwo"
    assert b"http-header-set-cookie: a=1\r\nhttp-header-set-cookie: b=2\r\n" in metadata.block
    assert web_archive.plain_text("<head><title>T</title><p>One") == "One"


def test_long_strings_are_scanned_in_proportion_to_their_length(spark):
    # Made-up strings: one random stretch lies across the end of the first piece, the other after a million letters.
    value = "q7Xz0Lp4Vt9Rb2Nk8Wd5"
    texts = ["xy" * 251 + value + "xy" * 300, "xy" * 500_000 + value, "xy1" * 300_000]
    longest = table(spark, texts[:1]).select(secret_scan.largest_window_entropy(F.col("text")).alias("e")).first().e
    assert longest == pytest.approx(np.log2(20))
    spans = secret_scan.secret_spans(table(spark, texts)).orderBy("doc_id").select(secret_scan.spans_text(F.col("spans")).alias("s"))
    assert [r.s for r in spans.collect()] == [f"entropy:0:{len(texts[0])}", f"entropy:0:{len(texts[1])}", ""]


def test_mixture_accepts_columns_with_its_own_names(spark):
    docs = table(spark, [prose(i, 20) for i in range(8)]).withColumns({c: F.lit(7) for c in ("epochs", "cut", "copies", "tokens", "place")})
    rows = mixing.mixture(docs, {"source": F.col("source")}, {})
    assert rows.columns == ["doc_id", "text", "lang", "source", "bands", "epochs", "cut", "tokens", "place", "copies"]
    assert {(r.epochs, r.cut, r.copies) for r in rows.collect()} == {(7, 7, 1)}


def test_archived_bodies_are_unpacked_before_conversion():
    # Made-up responses with the encodings and faults of real crawls.
    page = b"<html><body><p>Hello</p></body></html>"
    chunked = b"5\r\n" + page[:5] + b"\r\n" + f"{len(page) - 5:x};x=1\r\n".encode() + page[5:] + b"\r\n0\r\n\r\n"

    def converted(head, body, length=None):
        http = b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + body
        record = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {length or len(http)}\r\n\r\n".encode() + http
        return [r.block.decode() for r in web_archive.derivatives(web_archive.parse_record(record))][1:]

    packed = gzip.compress(page)
    assert converted(b"Content-Type: Text/HTML", page) == ["Hello"]
    assert converted(b"Content-Type: text/html\r\nContent-Encoding: gzip", packed) == ["Hello"]
    assert converted(b"Content-Type: text/html\r\nContent-Encoding: gzip", page) == ["Hello"]
    assert converted(b"Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(page)[2:-4]) == ["Hello"]
    assert converted(b"Content-Type: text/html\r\nTransfer-Encoding: chunked", chunked) == ["Hello"]
    assert converted(b"Content-Type: text/html\r\nTransfer-Encoding: chunked", page) == ["Hello"]
    assert converted(b"Content-Type: text/html", page, "unknown") == ["Hello"]
    assert converted(b"Content-Type: image/png", b"\x89PNG") == []
    assert converted(b"Content-Type: text/html\r\nContent-Encoding: br", b"\x01\x02") == []
