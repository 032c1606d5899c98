"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small rows built here."""

import hashlib
import math
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lendroll.llm import components, decontamination, html_text, neighbours, packing, quality, scoring, sharding, simhash, suffix_dedup, url_filter
from tests.support import assert_frames_match, sf, spark_pdf

SCHEMA = "doc_id long, text string, lang string, score double, n_bytes long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words with copies, near copies, a shared passage, empties, NULLs, periodic and long texts."""
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("aeiourstlnmé"), rng.integers(1, 8))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    passage, long = say(60), say(6000)
    out = [say(int(n)) for n in rng.integers(1, 300, 40)]
    out += [out[3], out[3], out[5].replace(" ", "  ", 1), out[7] + " end", out[8][40:]]
    out += [f"{say(30)} {passage} {say(20)}" for _ in range(6)] + [long, long[500:], "ab " * 300, "x" * 250, "", None, None, " \n\t ", "one", "é" * 120]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, 0.5, 7) for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, none, texts):
    seen, want = set(), {}
    for i, t in texts:
        b = (t or "").encode()
        covered = np.zeros(len(b), bool)
        for p in range(len(b) - 99):
            if b[p : p + 100] in seen:
                covered[p : p + 100] = True
            seen.add(b[p : p + 100])
        kept = bytes(np.frombuffer(b, np.uint8)[~covered])
        want[i] = (len(b), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert suffix_dedup.remove_repeats(docs).columns == ["doc_id", "text", "lang", "score", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert suffix_dedup.remove_repeats(none).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_repeated_rows_are_one_document(spark, docs, texts, parts):
    once = {r.doc_id: (r.text, r.n_removed) for r in suffix_dedup.remove_repeats(docs).collect()}
    twice = suffix_dedup.remove_repeats(docs.union(docs).repartition(parts)).collect()
    assert len(twice) == 2 * len(texts) and all((r.text, r.n_removed) == once[r.doc_id] for r in twice)


def test_pipeline_keeps_one_of_repeated_rows(spark, texts):
    rows = [(1, texts[0][1] * 3), (1, texts[0][1] * 3), (2, texts[1][1] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert sorted(r.doc_id for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()) == [1, 2]


def test_pipeline_keeps_documents_without_an_id(spark, texts):
    shared = texts[2][1] * 3
    rows = [(None, texts[0][1] * 3), (None, texts[0][1] * 3), (None, texts[1][1] * 3), (None, shared), (4, texts[3][1] * 3 + shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(rows) and kept.count() == 4
    cut = {(r.doc_id, r.text) for r in suffix_dedup.remove_repeats(kept).collect()}
    lone = suffix_dedup.remove_repeats(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows[1:])], "doc_id long, text string"))
    assert cut == {(4 if r.doc_id == 3 else None, r.text) for r in lone.collect()}


def test_removed_runs_keep_whole_characters():
    text = "aébc".encode()
    assert suffix_dedup.strip_repeats(text, [{"lo": 0, "end": 2}], characters=True)[0].decode() == "ébc"
    assert suffix_dedup.strip_repeats(text, [{"lo": 2, "end": 5}], characters=True)[0].decode() == "aé"
    assert suffix_dedup.strip_repeats("a€b".encode(), [{"lo": 2, "end": 3}], characters=True)[0].decode() == "a€b"
    assert suffix_dedup.strip_repeats(text, [{"lo": 2, "end": 9}])[0] == text[:2]


def test_near_duplicate_groups_equal_brute_force(docs, none, texts):
    def mark(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    marks = np.array([mark(t) for _, t in texts], np.uint64)
    near, label = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4, np.arange(len(marks))
    for _ in marks:
        label = np.array([label[row].min() for row in near])
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (int(marks[i]), int(label[i])) for i, _ in texts}
    assert simhash.near_duplicate_groups(none).count() == 0


def test_every_pair_within_the_distance_shares_a_chain(spark):
    rng = np.random.default_rng(2)
    pairs = []
    for _ in range(300):
        a, flips = int(rng.integers(-(2**63), 2**63)), rng.choice(64, rng.integers(1, 7), replace=False)
        b = (a % 2**64) ^ sum(1 << int(f) for f in flips)
        pairs.append((a, b - 2**64 * (b >= 2**63), len(flips)))
    found = {(r.a, r.b) for r in simhash.near_fingerprints(spark.createDataFrame([(x,) for a, b, _ in pairs for x in (a, b)], "fp long")).collect()}
    assert all(((a, b) in found) == (n <= 4) for a, b, n in pairs)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 299), (298, 299), (7, 100)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in [*range(21), *range(100, 130)]}, **{i: 298 for i in (298, 299, 300)}}


def test_packing_round_trip(docs, none, texts):
    from tokenizers import Tokenizer

    model = packing.load_tokenizer()
    encode = Tokenizer.from_str(model)
    rows = packing.pack_documents(docs, model, 64).collect()
    whole, filled = {}, Counter()
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and len(ids(r)) == r.length > 0
        filled[r.sequence_id] += r.length
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += ids(r)
    assert whole == {i: [*encode.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    assert set(list(filled.values())[:-1]) == {64} and sorted(filled) == list(range(len(filled)))
    assert packing.pack_documents(none, model).count() == 0


def test_checksums_of_packed_documents(spark, tmp_path):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(1, "a short text"), (2, "word " * 3000), (3, None)], "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    encode = Tokenizer.from_str(packing.load_tokenizer())
    whole = {r.doc_id: np.array([*encode.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    got = packing.pack_corpus(spark, str(tmp_path)).collect()
    assert len(got) > 4 and sum(r.length for r in got) == sum(map(len, whole.values()))
    assert all(r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start : r.start + r.length].tobytes()) for r in got)


@pytest.mark.parametrize("text", ["", " ", "a  b", "don't\n x", "a <|endoftext|> b", "é\u00a0 ß  12 3!", "\x1c a \u0085 b", "日本 語", "a\r\n b"])
def test_cached_tokens_are_the_tokenizers(text):
    cached = packing.CachedTokenizer(packing.load_tokenizer())
    assert cached.encode(text).tolist() == cached.tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_gapless_and_even_with_a_hot_text(spark, docs, none):
    hot = docs.select("doc_id", "text").union(spark.range(1000, 1400).select("id", F.lit("the same text in a third of all rows")))
    got = spark_pdf(sharding.shard_documents(hot.union(hot), 4))
    assert len(got) == 2 * hot.count()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    even = sharding.place_bundles(np.random.default_rng(0).integers(1, 100, (2000, 3)).astype(float), 16)
    assert np.bincount(even).max() <= 130
    assert sharding.shard_documents(none).count() == 0


def test_equal_texts_share_a_shard(spark):
    """Made-up groups of up to 600 equal texts; only the text that fills half of the table is split."""
    rng = np.random.default_rng(6)
    sizes = {f"{i} " + "x" * int(rng.integers(1, 400)): int(n) for i, n in enumerate(np.minimum(rng.zipf(1.3, 3000), 600))}
    rows = [t for t, n in sizes.items() for _ in range(n)]
    rows += ["common"] * len(rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(7)
    got = spark_pdf(sharding.shard_documents(docs).join(docs, "doc_id"))
    shards = got.groupby("text").shard.nunique()
    assert shards.pop("common") > 1 and (shards == 1).all()
    weights = got.groupby("shard")["size"].sum()
    assert len(weights) == 16 and weights.max() < 1.03 * weights.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_url_verdicts(spark):
    cases = {
        "https://a.example.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://EXAMPLE.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://x.example.com/de/1": ("x.example.com", "/de/1", "example.com/de/", "block"), "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://net?x=/": ("net", "", None, "allow"), "x.org/fr/": ("", "", None, "allow"), "s://a.org/fr/#/": ("a.org", "/fr/", "org/fr/", "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*cases, None])], "page_id long, url string, rule string")
    got = url_filter.filter_urls(pages, url_filter.rule_table(spark, url_filter.CRAWL_RULES)).collect()
    assert len(got) == len(cases) + 1 and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)


def test_url_with_a_very_long_host(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "example.net/en/")], "page_id long, url string")
    assert url_filter.filter_urls(pages, url_filter.rule_table(spark, url_filter.CRAWL_RULES)).first().rule == "example.net/en/"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_page_verdicts_match_sql(spark, size):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(sf(size), 'pages.parquet')}')")
    assert_frames_match(spark_pdf(url_filter.judge_pages(spark, sf(size))), con.execute(url_filter.JUDGE_PAGES_SQL).df(), ["page_id"])


def test_main_text_on_unseen_layouts(spark):
    pages = spark.read.parquet(os.path.join(sf("sf0.01"), "pages.parquet"))
    model, rng = html_text.train_extractor(pages), np.random.default_rng(77)
    prose = [f"Made-up sentence number {i}, which has a comma. It is followed by another one." for i in range(50)]
    right = 0
    for _ in range(100):
        html = html_text.lay_out(rng, prose, ["Home", "News", "Ünder"])
        page = html_text.parse(html)
        right += html_text.main_texts([html], model) == ["\n\n".join(t for n, t in page.blocks if page.marked[n])]
    assert right >= 90
    odd = spark.createDataFrame([(None,), ("",), ("<p",), ("<article><h1>A &amp;\n b</h1><p>One<b>two</b> <br>three.<p>Four, five.</article><nav><a>x</a></nav>",)], "html string")
    assert [r[0] for r in odd.select(html_text.main_text(model)).collect()][:2] == ["", ""]
    assert odd.select(html_text.main_text(model)).collect()[3][0] == "A & b\n\nOnetwo three.\n\nFour, five."


def test_quality_on_held_out_documents(spark, none):
    got = quality.score_corpus_quality(spark, sf("sf0.01"))
    labels = spark.read.parquet(os.path.join(sf("sf0.01"), "labels.parquet"))
    held = got.join(labels, "doc_id").where("held_out").select((F.col("quality") == F.col("predicted")).cast("int").alias("ok"))
    assert held.agg(F.avg("ok")).first()[0] >= 0.95
    model = quality.train_quality(none, none.select("doc_id", F.lit(1).alias("quality")))
    empty = spark.createDataFrame([(None,), ("",), ("\n",)], "text string").select(quality.quality_score(model).alias("s")).collect()
    assert all(r.s > quality.THRESHOLD for r in empty)


def test_text_scores_equal_counts_and_are_probabilities(docs, none, texts):
    learn = F.col("doc_id") % 3 != 0
    counts = Counter(w for i, t in texts if i % 3 for w in [*(t or "").encode().lower().split(), None])
    total, different = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scoring.score_texts(docs, learn).collect()}
    for i, t in texts:
        w, r = [*(t or "").encode().lower().split(), None], got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + different + 1)) for x in w)) and r.score < 0
    assert scoring.score_texts(none, learn).count() == 0
    rng, n = np.random.default_rng(5), 700
    model = scoring.LogBilinear(rng.dirichlet(np.ones(n)) + 1e-6)
    model.fit(*rng.integers(0, n, (3, 5000)), rng)
    far, near = np.repeat(rng.integers(0, n, (2, 500)), n, axis=1)
    assert np.allclose((10.0 ** model.log_probability(far, near, np.tile(np.arange(n), 500))).reshape(500, n).sum(axis=1), 1, atol=1e-3)


def test_text_scores_know_which_word_follows_a_word(spark):
    """Made-up word pairs; all first words end alike, and so do all second ones."""
    rng = np.random.default_rng(8)
    say = lambda shift: " ".join(f"{i}first {(i + shift) % 400}second" for i in rng.permutation(400).tolist())
    rows = [(i, say(0)) for i in range(150)] + [(1000, say(0)), (1001, say(7))]
    got = {r.doc_id: r.score for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert got[1000] > got[1001] + 100, (got[1000], got[1001])


def test_benchmark_leaks(spark, none):
    rng = np.random.default_rng(4)
    say = lambda n: " ".join(f"w{int(x)}" for x in rng.integers(0, 900, n))
    items = [(i, f"{say(25)}. {say(12)}.") for i in range(60)] + [(60, ""), (61, None), (62, f"{say(200)}. {say(40)}.")]
    held = {0: 5, 1: 17, 2: 62}
    rows = [(k, f"{say(90)} {items[i][1]} {say(70)}") for k, i in held.items()] + [(3, say(500)), (4, items[5][1].split(". ")[0]), (5, None), (6, ""), (7, items[9][1].upper())]
    docs, tests = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, tests).collect()} == {*held.items(), (7, 9)}
    assert decontamination.find_contamination(none, tests).count() == 0
    assert decontamination.find_contamination(docs, tests.limit(0)).count() == 0


def test_benchmark_items_glued_to_other_text_are_found():
    item = "Wie heißt der Ort am Fluss? Über dem Tal."
    index = decontamination.ItemIndex([(1, item.encode()), (2, b"What else is asked here? Nothing at all."), (3, b"?! ...")])
    around = ["{}", "Vorher {} nachher", "Vorher.{}%%% nachher", "***{}Und weiter", "({})", "_{}_"]
    texts = [a.format(t).encode() for a in around for t in (item, item.upper(), item.replace(" am ", "  am\n"))]
    assert {(t, i) for t, i, *_ in index.matches([*texts, item.split("?")[0].encode(), b"?! ..."])} == {(t, 1) for t in range(len(texts))}


def test_neighbours_reach_the_recall_and_break_ties(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    d, hits = x.astype(float), 0
    for q in range(0, 3000, 20):
        s = (d * d[q]).sum(axis=1)
        s[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -s))[:20]) & set(found[q]))
    assert hits >= 0.9 * 20 * 150 and len(found) == 150
    assert found[120] == [i for i in range(100, 121) if i != 120][:20]
    few = neighbours.nearest(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_folds_are_those_of_crc32(spark):
    from lendroll.llm.common import remainder

    assert [r[0] for r in spark.range(50).select(remainder("id", 7)).collect()] == [zlib.crc32(str(i).encode()) % 7 for i in range(50)]
