"""Near-duplicates, repeats, search, mixing, URL lists and personal data against brute force."""

import datetime as dt
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crawlwatch.llm import mixing, personal_data, simhash, substrings, top_k, url_lists
from tests.llm.test_text_operators import WORD, by_id


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, nothing):
    rows = docs.collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    smallest = {i: i for i in prints}
    for _ in prints:
        smallest = {i: min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = by_id(simhash.near_duplicates(docs, 3, 3))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in got.items()} == {i: (prints[i], smallest[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))
    assert simhash.near_duplicates(nothing, 3, 3).count() == 0


def test_one_row_of_each_class_stays(spark):
    """Null and repeated ids: a lone text stays whatever its id, copies leave one row."""
    rows = [(None, "a lone text without an id"), (None, "twice without an id"), (None, "twice without an id"), (4, "one id with two texts"),
            (4, "quite another text under the same id"), (7, "the very same row"), (7, "the very same row"), (9, "shared words here"), (None, "shared words here")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, key string")
    kept = simhash.drop_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted({t: (t, i) for i, t in reversed(rows)}.values())


def test_links_survive_tiles(spark, monkeypatch):
    """One large group of near copies, cut into tiles: a chain that steps one bit at a time."""
    monkeypatch.setattr(simhash, "TILE", 8)
    values = [(i, sum(1 << b for b in range(i))) for i in range(0, 60, 2)]
    prints = spark.createDataFrame(values, "node long, bits long")
    links = simhash.near_links(prints, 3).collect()
    found = simhash.connected_components(spark.createDataFrame(links), "a", "b").collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i, _ in values}


def test_repeats_are_removed_like_by_hand(docs, nothing):
    rows = docs.dropDuplicates(["doc_id"])
    seen, want = set(), {}
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(r.text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[r.doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = by_id(substrings.remove_repeats(rows))
    assert {i: tuple(r)[1:] for i, r in got.items()} == want and any(n for _, n, *_ in want.values())
    assert substrings.remove_repeats(nothing).count() == 0


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    rows += [(i + 300, rows[i][1]) for i in range(40)]  # equal vectors tie
    rows += [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ints = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows[:340]}
    want = []
    for q in (i for i in ints if i % 50 == 0):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.top_k(df, 50).collect())) == sorted(want)
    assert top_k.top_k(df.limit(0), 50).count() == 0


def test_budgets_flow_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 1.0, "b": 1.0}, "leaf": {}}, 1200, 1).collect()
    # x can take only 100 of its 300; its sibling y takes the rest, and b is not touched.
    assert {r.leaf: round(r.budget, 6) for r in got} == {"x": 100, "y": 500, "z": 600}
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 9.0, "b": 1.0}, "leaf": {}}, 1500, 1).collect()
    assert {r.leaf: round(r.budget, 6) for r in got} == {"x": 100, "y": 1000, "z": 400}


def test_mix_meets_budgets_and_repeats(spark, docs, nothing):
    rows = [(i, "w " * (i % 9 + 1), "s1" if i % 4 else "s2") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    levels, weights = {"source": F.col("source")}, {"source": {"s1": 0.5, "s2": 0.5}}
    mixed = mixing.mix_sources(df, levels, weights, max_epochs=4, seed=3).collect()
    total, read = sum(i % 9 + 1 for i, _, _ in rows), {"s1": 0, "s2": 0}
    for r in mixed:
        read[r.source] += r.mix_epochs * (r.doc_id % 9 + 1)
    assert all(0 <= n - total / 2 < 9 for n in read.values())
    assert mixed == mixing.mix_sources(df, levels, weights, max_epochs=4, seed=3).collect()
    everything = mixing.mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {})
    assert everything.count() == docs.count() and everything.columns == [*docs.columns, "mix_epochs"]
    assert mixing.mix_sources(nothing, levels, weights).count() == 0


def test_long_text_does_not_end_an_epoch_early(spark):
    """Whatever the order, each source reads its budget, and exceeds it by less than one text."""
    rows = [(i, "w " * (500 if i % 50 == 0 else 5), f"s{i // 50}") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, {"source": F.col("source")}, {"source": {}}, 0.5, seed=1)
    read = mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text")) * F.col("mix_epochs")).alias("n")).collect()
    budget = (500 + 49 * 5) / 2
    assert len(read) == 8 and all(budget <= r.n < budget + 500 for r in read)
    # A budget of whole epochs reads every text equally often.
    thrice = mixing.mix_sources(df, {"source": F.col("source")}, {"source": {}}, 3, max_epochs=3, seed=1)
    assert {r.mix_epochs for r in thrice.collect()} == {3} and thrice.count() == 400


def test_url_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    changes = spark.createDataFrame(
        [("bad.example", True, day(5)), ("BAD.example.", False, day(10)), ("bad.example", True, day(20)), ("ok.example/private/", True, day(0)),
         ("both.example", True, day(1)), ("both.example", False, day(1)), (None, True, day(0)), ("x.example", True, None)],
        "entry string, listed boolean, changed_at timestamp",
    )
    cases = [
        ("http://www.bad.example/a?b", 4, None), ("http://www.bad.example/a?b", 5, "bad.example"), ("https://u@BAD.example:80", 9, "bad.example"),
        ("http://bad.example/", 10, None), ("http://bad.example/", 25, "bad.example"), ("http://notbad.example/", 25, None),
        ("http://ok.example/private/x", 3, "ok.example/private"), ("http://ok.example/privateer", 3, None), ("http://both.example", 2, "both.example"),
        ("", 3, None), (None, 3, None), ("http://x.example/", 3, None), ("http://bad.example/", 25, "bad.example"),
    ]
    captures = spark.createDataFrame([(i, u, day(d), "x") for i, (u, d, _) in enumerate(cases)], "page_id int, url string, fetched_at timestamp, entry string")
    got = url_lists.filter_urls(captures, changes)
    assert {r.page_id: r.blocked_by for r in got.collect()} == {i: b for i, (_, _, b) in enumerate(cases)}
    assert got.count() == len(cases)
    assert url_lists.filter_urls(captures, changes.limit(0)).where("blocked_by IS NOT NULL").count() == 0


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented personal data; the card number is a well-known test number.
PRIVATE = [
    "a@b.c%d@e.f x@y.z@q.w 1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4 4111 1111-1111 1111 +1 (2) 345-6789-", "é🤗 a.b@c.d.e 🤗 +12345678 1.1.1.1",
    None, "", "1" * 5000, "a" * 20000 + "@", "4111111111111111" * 3, "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "clean words only", "1.1.1.1 " * 300,
]


def plain_spans(text):
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_formed_personal_data(spark, docs, nothing):
    df = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    got = by_id(personal_data.personal_data(df))
    for i, text in enumerate(PRIVATE):
        want = list(plain_spans(text))
        assert got[i].spans == ",".join(want) and got[i].base_sha256 == hashlib.sha256(got[i].spans.encode()).hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[1] == "é🤗 [email] 🤗 [phone]"
    assert masked[8] == PRIVATE[8] and masked[2] is None
    whole = personal_data.mask_personal_data(docs)
    assert whole.columns == docs.columns and whole.count() == docs.count()
    assert personal_data.personal_data(nothing).count() == 0


def test_contexts_find_identifiers_without_a_form(spark):
    """"member:" stands before addresses, so what else it introduces is an identifier; "in" is no such word."""
    rows = [(i, f"hello member: u{i}@mail.example and in 2019{i} we met") for i in range(8)] + [(99, "the member: KX-44871-22 wrote in 20191 again")]
    got = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[99].spans == "id:12:23" and all(got[i].n_id == 0 for i in range(8))


def test_contexts_find_identifiers_written_in_groups(spark):
    """The word before the first group introduces all groups; addresses among them keep their own kind."""
    # Invented numbers and addresses.
    cases = {
        "the member: 4471 2290 118 wrote": "the member: [id] wrote", "a member: DE89 3704 0044 0532 here": "a member: [id] here",
        "member: 030 1234567": "member: [id]", "member: 4471 2290 u9@mail.example 12": "member: [id] [email] 12",
        "member: 4471 2290, 3 times": "member: [id] 3 times", "member: 4471  2290 x": "member: [id]  2290 x",
        "some 4471 2290 118 more": "some 4471 2290 118 more", "member: 12 7 x": "member: 12 7 x",
        "old md5 77123 90": "old md5 [id]", "member: md5 77123 90": "member: [id]",
    }
    rows = [(i, f"hello {w} u{i}@mail.example and") for i, w in enumerate(["member:"] * 30 + ["md5"] * 30)]
    rows += [(100 + i, text) for i, text in enumerate(cases)]
    masked = by_id(personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {text: masked[100 + i].text for i, text in enumerate(cases)} == cases


def test_pipeline_mix_repeats_small_sources(spark):
    """The mix is as large as the corpus: 40% from the bulk source, and a small source read three times for the rest."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, "ten words " * 5, "en", "src0" if i < 80 else "src1", 50) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.source_mixing(spark, df, "")
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"src0": 40, "src1": 60}
    assert {r["count"] for r in mixed.where("source = 'src1'").groupBy("doc_id").count().collect()} == {3}


def test_pipeline_stages_keep_document_columns(spark, docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    df = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, df, "")
        n = out.select("doc_id").distinct().count() if stage is corpus_pipeline.source_mixing else out.count()
        assert out.dtypes == df.dtypes and 0 < n <= df.count()
        df = out
    assert corpus_pipeline.STAGES[-1][1](spark, df, "").count() == df.count()


def test_masking_leaves_no_character_of_any_span(spark):
    """Made-up addresses, a public test card and random digits, run together so that spans overlap."""
    rnd = random.Random(7)
    parts = ["10.0.0.1", "4111111111111111", "+49 30 1234567", "a@example.com", " ", ".", "-", "(", "é", "card", "12", "x "]
    texts = ["10.0.0.0 4111111111111111 x", *("".join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(300))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'own' AS masked_spans")
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(df).collect()}
    overlapping = 0
    for r in personal_data.mask_personal_data(df).collect():
        text, found = texts[r.doc_id], sorted((int(a), -int(b), k) for k, a, b in (s.split(":") for s in spans[r.doc_id].split(",") if s))
        want, at = "", 0
        for start, minus_end, kind in found:
            overlapping += at > start
            want += text[at:start] + (f"[{kind}]" if -minus_end > at else "")
            at = max(at, -minus_end)
        assert (r.text, r.masked_spans) == (want + text[at:], "own")
    assert overlapping > 20


def test_long_list_of_addresses_is_masked_in_time(spark):
    text = " ".join(f"user{i}@example.com" for i in range(20_000))
    masked = personal_data.mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert set(masked.text.split()) == {"[email]"}


def plain_budgets(paths, tokens, weights, levels, budget, epochs):
    """Budgets of leaves by recursion: children that are full give what they can't use to their siblings."""
    if not levels:
        return {(): budget}
    room = lambda held: sum(tokens[p] for p in held if all(weights[n].get(v, 1.0) > 0 for n, v in zip(weights, p))) * epochs
    held = {v: [p for p in paths if p[-len(levels)] == v] for v in {p[-len(levels)] for p in paths}}
    held = {v: ps for v, ps in held.items() if room(ps) > 0}
    weight, shares, open_, left = {v: weights[levels[0]].get(v, 1.0) for v in held}, {}, set(held), budget
    while open_:
        rate = left / sum(weight[v] for v in open_)
        full = {v for v in open_ if rate * weight[v] >= room(held[v])}
        shares |= {v: room(held[v]) if v in full else rate * weight[v] for v in (full or open_)}
        left -= sum(room(held[v]) for v in full)
        open_ = open_ - full if full else set()
    return {(v, *rest): b for v in held for rest, b in plain_budgets(held[v], tokens, weights, levels[1:], shares[v], epochs).items()}


def test_budgets_equal_a_plain_recursion(spark):
    rnd = random.Random(2)
    for _ in range(6):
        tokens = {(a, b, c): rnd.randint(1, 1000) for a in "pq" for b in "rst" for c in "uvw" if rnd.random() < 0.8}
        weights = {n: {v: rnd.choice([0.0, 0.5, 1.0, 3.0]) for v in values[1:]} for n, values in (("x", "pq"), ("y", "rst"), ("z", "uvw"))}
        budget = rnd.uniform(0.2, 1.5) * sum(tokens.values())
        leaves = spark.createDataFrame([(*p, n) for p, n in tokens.items()], "x string, y string, z string, tokens long")
        got = {(r.x, r.y, r.z): r.budget for r in mixing.leaf_budgets(leaves, ["x", "y", "z"], weights, budget, 2).collect()}
        want = plain_budgets(list(tokens), tokens, weights, ["x", "y", "z"], budget, 2)
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * budget for k in want)


def test_mixing_keeps_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", "own") for i in range(10)], "doc_id long, text string, mix_lang string, mix_plan string")
    mixed = mixing.mix_sources(docs, {"lang": docs["mix_lang"]}, {"lang": {}})
    assert mixed.drop("mix_epochs").exceptAll(docs).count() == 0 and mixed.count() == 10


def test_masking_joins_no_text_without_digits_or_at_signs(spark, monkeypatch):
    # Made up: texts with an address, with a number and with neither.
    rows = [(1, "meadow a@b.example"), (2, "client AB-1234"), (3, "green hills"), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    joined, join = [], type(df).join
    monkeypatch.setattr(type(df), "join", lambda self, *args, **kwargs: joined.append(self) or join(self, *args, **kwargs))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked == {1: "meadow [email]", 2: "client AB-1234", 3: "green hills", 4: None}
    assert joined and not any(r.asDict().get(c) == "green hills" for d in joined for r in d.collect() for c in d.columns)
