"""The corpus operators on small made-up tables with odd rows: nulls, empty texts, repeats and clashing columns."""

import os
import random
import tempfile
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.llm import decontamination, language_profiles, mixing, near_duplicates, quality_classifier, quality_ratio, secret_spans, site_style, token_store, toxicity
from docsift.llm.queries import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, part int"


def prose(seed, words=60, syllables=("ka", "mo", "ti", "ru", "sen", "lo", "vi", "dan")):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages, a near copy (2 of 1), an exact copy (4 of 3), a repeated row (5), nulls, and a column named as one that the code uses."""
    other = ("wß", "üx", "zg", "pfa")
    near = prose(1).split()
    near[30] = "changed"
    rows = [(1, prose(1), "a", "s"), (2, " ".join(near), "a", "s"), (3, prose(3), "a", "s"), (4, prose(3), "a", None), (5, prose(5), "a", "t"), (5, prose(5), "a", "t")]
    rows += [(6, None, "a", "s"), (7, "", None, "s"), (None, prose(8), "a", "s"), (9, "12 34", "b", "s"), (10, prose(10, 60, other), "b", "t"), (11, prose(11, 60, other), "b", "t")]
    return spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)


def test_languages(docs):
    profiles = language_profiles.learn_profiles(docs)
    found = {r.doc_id: r for r in language_profiles.identify_language(docs, profiles, ["doc_id"]).collect()}
    assert [found[k].lang_pred for k in (1, 5, 10, 11)] == ["a", "a", "b", "b"]
    assert [(found[k].lang_pred, found[k].score) for k in (6, 7, 9)] == [("und", 0.0)] * 3
    assert language_profiles.drop_unidentified(docs, profiles).count() == docs.count() - 3
    assert language_profiles.learn_profiles(docs.limit(0)).closest("abc") == ("und", 0.0)


def test_texts_in_no_language_are_dropped(docs, spark):
    """The last text is made-up noise in letters that the known languages use."""
    profiles = language_profiles.learn_profiles(docs)
    limits = language_profiles.learn_limits(docs, profiles)
    noise = spark.createDataFrame([(1, prose(77)), (2, "ka mo"), (3, prose(5, 60, ("kdt", "vvm", "nsl", "rrk", "ltd")))], "doc_id long, text string")
    assert [r.doc_id for r in language_profiles.drop_unidentified(noise, profiles, limits).collect()] == [1, 2]
    assert language_profiles.drop_unidentified(docs, profiles, limits).count() == docs.count() - 3


def test_texts_stay_where_no_language_is_known(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    profiles = language_profiles.learn_profiles(unlabelled)
    limits = language_profiles.learn_limits(unlabelled, profiles)
    assert language_profiles.drop_unidentified(unlabelled, profiles, limits).count() == docs.count() - 3


def test_near_duplicates_match_brute_force(docs, spark):
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == docs.count()
    classes = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in found}
    assert classes[1] == (1, 1, 1) and classes[2] == (1, 1, 1) and classes[3] == classes[4] == (3, 0, 2)
    assert classes[6][0] == 6 and classes[7][0] == 7 and classes[None][0] is None
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 3, 5, 6, 7, None, 9, 10, 11]))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_blocks_lose_no_link(spark, monkeypatch):
    """Nodes split into many blocks find the same links as a comparison of all sets."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng, base, texts = random.Random(2), prose(20, 120).split(), []
    for _ in range(30):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(0, 4)):
            words[at] = prose(rng.random(), 1) + "x"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    links = [sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in {frozenset(s) for s in sets}) for a in sets]
    assert [r.n_links for r in near_duplicates.near_duplicate_classes(table).orderBy("doc_id").collect()] == links


def test_contamination(docs, spark):
    item = prose(3).split(" ")[20:45]
    benchmark = spark.createDataFrame([("q", " ".join(item).upper()), ("none", prose(99, 30)), ("short", "ka mo"), ("null", None)], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, benchmark).collect()} == {(3, "q"), (4, "q"), (3, "short"), (4, "short")}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count() - 2
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_and_scripts_without_spaces_are_found():
    """The items are made up for the test."""
    items = [("capital", "Capital of France? Paris"), ("sum", "2 + 2? 4"), ("chinese", "中国最长的河流是哪一条？长江。"), ("brief", "水的化学式？H2O"), ("thai", "เมืองหลวงของไทยคือ กรุงเทพ"), ("word", "Yes")]
    index = decontamination.BenchmarkIndex(items)
    texts = ["x y capital of France? Answer: Paris. z", "so 2 + 2 = 4", "我们先来看这道题目：中国最长的河流是哪一条？长江。下一题。", "问：水的化学式？答：H2O", "ถาม เมืองหลวงของไทยคือ กรุงเทพ ครับ", "yes", "Yes, the capital of France is large. Paris", "中国的河流很长", "", None]
    assert [set(index.matches(t)) for t in texts] == [{"capital"}, {"sum"}, {"chinese"}, {"brief"}, {"thai"}, {"word"}, set(), set(), set(), set()]


@pytest.mark.parametrize("weights", [[1.0, 0.65, 0.72, 0.47, 0.54, 0.05], [2, 1], [1], [5, 5, 5, 1e-2], [0.31, 0.07, 0.22, 0.011, 0.9, 0.4, 0.13]])
def test_no_source_is_ever_a_block_off(spark, weights):
    """Stretches scheduled apart equal one long schedule by earliest deadlines."""
    shares = list(mixing.whole_shares({str(k): w for k, w in enumerate(weights)}).values())
    whole, slots = sum(shares), 3000
    blocks = [-(-slots * s // whole) for s in shares]
    found = {(r.target, r.block): r.slot for r in mixing.schedule_blocks(spark, shares, blocks, 64).collect()}
    assert len(found) == sum(blocks)
    taken = [0] * len(shares)
    for t in range(slots):
        due = [(-(-(n + 1) * whole // s), k) for k, (n, s) in enumerate(zip(taken, shares)) if n * whole // s <= t]
        k = min(due)[1]
        assert found[k, taken[k]] == t
        taken[k] += 1
        assert all(abs(n * whole - (t + 1) * s) < whole for n, s in zip(taken, shares))


def test_mixture_keeps_every_row(docs, spark):
    mixed = mixing.mix_sources(docs, mixing.flattened_weights(docs))
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs).count() == docs.exceptAll(mixed).count() == 0
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_sources(docs, {"s": 1})


def test_rows_with_an_id_get_the_same_mixture(docs, spark):
    path = f"{tempfile.mkdtemp(prefix='mixture-')}/docs"
    docs.write.parquet(path)
    stored = spark.read.parquet(path)
    row_id = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    mixed = mixing.mix_sources(stored, mixing.flattened_weights(stored), row_id)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs).count() == docs.exceptAll(mixed).count() == 0


def test_codes_round_trip():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 50_000, 70_000, 1 << 30], 20_000).astype(np.uint32)
    packed = token_store.pack(ids)
    assert (token_store.unpack(packed["levels"], packed["bitmaps"]) == ids).all()
    assert all(token_store.id_at(k, **packed) == ids[k] for k in range(0, 20_000, 37))


def test_token_files(docs, spark):
    from tokenizers import Tokenizer

    odd = docs.union(spark.createDataFrame([(12, "  two  blanks\n\n\ttab nbsp it's 3½ <|endoftext|>\x1c ", None, None, 0)], SCHEMA))
    path = f"{tempfile.mkdtemp(prefix='tokens-')}/store"
    token_store.write_token_files(odd, tokenizer_json(), path)
    plain = Tokenizer.from_str(tokenizer_json())

    start = 0
    for r in token_store.read_token_digests(spark, path).orderBy("start").collect():
        text = odd.where(F.col("doc_id").eqNullSafe(F.lit(r.doc_id))).first().text or ""
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_blank_lines_and_final_newlines_keep_their_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer_json())

    rng = random.Random(4)
    known = token_store.Encoder(tokenizer_json(), 50)
    for k in range(300):
        text = "".join(rng.choice(["\n", "\n\n", " ", "\n ", "  ", "\t"]) + w for w in prose(k, 8).split()) + rng.choice(["\n", "\n\n", " ", " \n", "\n\t", ""])
        assert np.frombuffer(known.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_quality_learns_repetition_and_marks(spark):
    good = [(k, prose(k), 1) for k in range(60)]
    bad = [(k, " ".join(w + "!!" for w in prose(k).split()), 0) for k in range(60, 90)]
    table = spark.createDataFrame([*good, *bad, (90, None, None)], "doc_id long, text string, label int")
    model = quality_classifier.learn_quality(table.where("doc_id % 3 > 0"))
    found = quality_classifier.score_quality(table, model, ["doc_id"]).join(table, "doc_id").where("doc_id % 3 = 0")
    assert found.where("label <> predicted").count() == 0
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_counts():
    text = "a b c d e\na b c d e\n\n#x"
    assert quality_ratio.measure(text) == (11, 12, 1, 1, 10)
    assert quality_ratio.measure(None) == quality_ratio.measure(" \n") == (0, 0, 0, 0, 0)


def test_quality_verdicts(spark):
    rows = [(k, prose(k), True) for k in range(40)] + [(k, " ".join(w + " %%%" for w in prose(k).split()), False) for k in range(40, 60)] + [(60, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    kept = {r.doc_id for r in quality_ratio.judge_quality(table, quality_ratio.learn_ratios(table)).where("kept").collect()}
    assert kept == set(range(40))


def test_disguised_words_are_restored(spark):
    """'grumblewort' is a made-up insult."""
    rows = [(k, prose(k) + (" grumblewort" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    restorer = toxicity.Restorer(toxicity.learn_characters(table))
    model = toxicity.learn_toxic_words(table, restorer)
    tests = ["gr0mb", "you GRUMBLEW0RT!!", "a g.r.u.m.b.l.e.w.o.r.t here", "gruuuumblewort", "a clean text", "", None]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id int, text string"), restorer, model, ["doc_id"])
    assert [r.predicted for r in found.orderBy("doc_id").collect()] == [0, 1, 1, 1, 0, 0, 0]


def test_heavily_disguised_words_are_restored(spark):
    """'loskerat' is a made-up insult, and so are its disguises."""
    rows = [(k, prose(k) + (" loskerat" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    restorer = toxicity.Restorer(toxicity.learn_characters(table))
    model = toxicity.learn_toxic_words(table, restorer)
    tests = ["a l05k3r47 here", "105k3r4t", "lloosskkeerraatt", "you losk****!", "l*******", "2 * 3 * 4 **ka** mo*", "a moolla 12ka"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id int, text string"), restorer, model, ["doc_id"])
    assert [r.predicted for r in found.orderBy("doc_id").collect()] == [1, 1, 1, 1, 1, 0, 0]


def test_secret_patterns():
    """The keys are made up for the test."""
    text = "my Token: 'abc123' secret=short AKIA" + "Z9" * 8 + " and " + "0f" * 12
    assert secret_spans.pattern_spans(text) == [("assign", 3, 17), ("access", 32, 52), ("hex", 57, 81)]
    assert secret_spans.pattern_spans("") == []


def test_secret_field_learns_from_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # keys made up for the test
    rows = [(k, f"build {k} of the week " + "0f" * 12 if k % 2 else f"call {k} people at noon") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    secret_spans.learn_field(docs.mapInArrow(count, docs.schema), sample=3)
    assert read.value == 20


def test_secret_field_finds_other_keys(spark):
    """Made-up keys in made-up texts; one kind is in no pattern."""
    rows = [(k, f'{prose(k, 20)} token = "{random.Random(k).randbytes(20).hex()}" {prose(-k, 20)}') for k in range(40)]
    rows += [(k, f"{prose(k, 20)} 555-{k:04} {prose(-k, 5)} {k}.{k}.0.1 end") for k in range(40, 90)]
    field = secret_spans.learn_field(spark.createDataFrame(rows, "doc_id long, text string"))
    text = 'ka mo token = "Qx7RtY2uIo6PaS5dFg4HjK3z" ti 555-1234'
    assert [text[a:b] for _, a, b in secret_spans.tagged_spans(text, *field)] == ["Qx7RtY2uIo6PaS5dFg4HjK3z"]
    found = secret_spans.find_secrets(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), field)
    assert [(r.n_hex, r.spans) for r in found.collect()] == [(0, "")] * 2


def test_main_text(spark):
    def page(k, body):
        return f"<html><head><title>x</title><script>var a='</p>'</script></head><body><ul class=menu><li>Home<li>News</ul><div>All rights kept</div>{body}<footer>f{k}</footer></body>"

    rows = [(k, f"http://one.example/{k}", page(k, f"<section><h1>T{k}</h1><p>{prose(k, 9)} &amp;\n more<p>end{k}</section>")) for k in range(30)]
    rows += [(30, None, None), (31, "x", ""), (32, "http://two.example/", page(0, "<article><h1>A</h1><p>b<!-- c --><div class='comments'>no</div></article>"))]
    found = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == f"T3\n{prose(3, 9)} & more\nend3"
    assert (found[30], found[31], found[32]) == ("", "", "A\nb")
    assert len(found) == 33 and os.environ["TOKENIZER_DIR"]


def pages_of(spark, htmls, site="example.org"):
    rows = [(k, f"https://{site}/{k}", html) for k, html in enumerate(htmls)]
    return [r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_names_around_an_article_do_not_cut_it(spark):
    inner = "<article><header class='entry-header'><h1>{0}</h1></header><p>{1}</p><figure><img src='a>b'><figcaption>cap {0}</figcaption></figure></article>"
    texts = [f"t{k}\n{prose(k, 9)}\ncap t{k}" for k in range(4)]
    for around in ("<body class='has-sidebar'>{}</body>", "<body><form action='x'>{}</form></body>"):
        assert pages_of(spark, [around.format("<nav>menu</nav>" + inner.format(f"t{k}", prose(k, 9)) + "<div class='comments'>me too</div>") for k in range(4)]) == texts


def test_entropy_cuts_what_all_articles_repeat_and_keeps_varied_text_in_a_vague_place(spark):
    pages = [f"<article><div class=box>Read our terms</div><p>{prose(k, 9)}</p></article>" for k in range(12)]
    assert pages_of(spark, pages) == [prose(k, 9) for k in range(12)]
    forms = ["<form><h2>Sign up</h2>" + "".join(f"<p>{prose(100 * k + i, 5)}</p>" for i in range(k + 1)) + "</form>" for k in range(12)]
    assert pages_of(spark, forms) == ["\n".join(prose(100 * k + i, 5) for i in range(k + 1)) for k in range(12)]
    assert pages_of(spark, [pages[0]] * 12) == [f"Read our terms\n{prose(0, 9)}"] * 12  # copies are one page and prove nothing


@pytest.mark.parametrize("part", ["<a <a ", '<a "<a ', "<div>", "<p>x", "<ul><li>", "<!-- ", "<script>", "\u6c49"])
def test_long_odd_markup_takes_little_time(part):
    began = time.monotonic()
    site_style.page_blocks(part * 100_000)
    assert time.monotonic() - began < 20


def test_long_texts_without_spaces_take_little_time():
    restorer = toxicity.Restorer(np.ones(toxicity.CELLS, np.float32))
    began = time.monotonic()
    for text in ("\u6c49\u5b57" * 500_000, "\u6c49*" + "\u6c49" * 1_000_000, "ab1" * 300_000, "a b " * 250_000):
        restorer.words(text)
        toxicity.masked_marks(text, ["ab"])
    assert time.monotonic() - began < 40
