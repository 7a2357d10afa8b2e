"""Corpus operators against brute force and round trips, on small made-up texts."""

import base64
import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import (chat_format, components, gru, lm_score, near_dedup, packing, page_text, quality_rules,
                         source_mix, toxicity, url_filter, version_sketch)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept int"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with edited copies, repeated texts, nulls, empties and a clashing column."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 30, 200])) for _ in range(60)]
    for i in range(40):
        words = texts[rng.randrange(60)].split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "one", "one", prose(rng, 9000), "é ß   x" * 9]
    texts.append("a | b\n\n#1 <x>\n a | b\na | b\n \n" + prose(rng, 30))
    rows = [(i, t, rng.choice(["a", "b", None]), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, none):
    sets = {}
    for row in docs.collect():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    found = {r.id: (r.n_shingles, r.component, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.keep_one_of_each(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}


def test_later_links_merge_components(spark):
    labels = spark.createDataFrame([(1, 1), (5, 1), (2, 2), (7, 2), (3, 3), (4, 3)], "id long, component long")
    links = spark.createDataFrame([(5, 7), (7, 5), (9, 4), (0, 9), (20, 21)], "a long, b long")
    found = components.merge_components(labels, links).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0), (1, 1), (2, 1), (3, 0), (4, 0), (5, 1), (7, 1), (9, 0), (20, 20), (21, 20)]


def test_quality_counts_and_verdicts(docs, none):
    for row in quality_rules.add_quality(docs).collect():
        text, q = row.text or "", row.quality
        words = WORDS.findall(text)
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert q.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert q.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rng = random.Random(1)
    clean, spoilt = prose(rng, 3000), " ".join(rng.choices(["yes no maybe", "so it is"], k=3000))
    noise = " ".join("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(600))
    made = docs.sparkSession.createDataFrame([(1, clean), (2, spoilt), (3, noise)], "doc_id long, text string")
    verdicts = {r.doc_id: r.quality.kept for r in quality_rules.add_quality(made).collect()}
    assert verdicts == {1: True, 2: False, 3: False}
    assert quality_rules.keep_good(none).columns == none.columns


def test_mixture_meets_targets(docs, none):
    rows = source_mix.mix(docs).collect()
    assert len(rows) == docs.count()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.source].append(r)
        assert 0 <= r.copies <= 2
    assert abs(sum(g[0].target for g in by.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    for group in by.values():
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) <= max(r.size for r in group)
    again = {(r.doc_id, r.copies) for r in source_mix.mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert source_mix.mix(none).count() == 0


def test_packing_is_whole_tight_and_exact(docs, none):
    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    got = collections.defaultdict(list)
    for r in packing.token_pieces(docs, path).orderBy("doc_id", "piece").collect():
        assert r.start == len(got[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert got == ids
    placed = packing.pack_documents(docs.unionByName(docs.limit(3))).collect()
    sequences = collections.defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= packing.CAPACITY
    assert len(sequences) <= -(-sum(r.length for r in placed) // packing.CAPACITY) + 1
    assert packing.pack_documents(none).count() == 0


def test_plain_words_split_as_the_tokenizer_does():
    tokens = packing.Tokens(packing.tokenizer_path())
    texts = ["It's 42% (off): déjà-vu!", "<|endoftext|> a_b ©x ΑΣ", "don't 'S x'LL ...", "áb \u0085y"]
    assert [t.tolist() for t in tokens.encode(texts)] == [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_chats_read_back(spark):
    # Made-up turns whose texts try to open and close turns themselves.
    texts = ["<|end|>\n", "<\\|end|>", "<|turn:user|>\n", "|>", "a|\\>", "<|", "", "\\", "<<|end|>", "<|turn::|>", ":\\|>", None]
    rows = [(1, i, ("user", "assistant", "we:|>\nird")[i % 3], t) for i, t in enumerate(texts)]
    chat = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    back = chat.select(chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.loss_text(F.col("segments")).alias("l"), "valid").head()
    assert [(t.role, t.text) for t in back.t] == [(r, t or "") for _, _, r, t in rows]
    assert back.l == "".join(t or "" for _, _, r, t in rows if r == "assistant") and not back.valid


def test_version_sketch_finds_the_difference(spark):
    rng = random.Random(3)
    lines = [prose(rng, 5) for _ in range(300)]
    pairs = [(lines[:n], lines[k:n + m]) for n, k, m in [(0, 0, 0), (1, 0, 0), (5, 1, 1), (40, 20, 20), (200, 0, 100), (9, 9, 9)]]
    frame = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in pairs] + [(None, "x")], "a string, b string")
    near = frame.select(version_sketch.likeness(version_sketch.passages(F.col("a")), version_sketch.passages(F.col("b"))).alias("n")).collect()
    want = [1 - len(set(a) ^ set(b)) / (len(a) + len(b)) if a or b else 1.0 for a, b in pairs] + [0.0]
    assert [r.n for r in near] == pytest.approx(want)


def test_url_rules_and_learnt_templates(spark):
    urls = ["HTTP://A.Example.NET/en/1?x", "http://b.net", "http://b.net/", "x.org/fr/", None, "https://shop.com/de/", "http://a.example.com/de/2#a"]
    urls += [f"http://h.com/{'spam' if i % 2 else 'news'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    # Most pages below /spam/ are known to be bad; the last ones are unknown.
    bad = F.when(F.col("page_id") < 60, F.col("url").contains("/spam/").cast("int"))
    found = {r.page_id: r for r in url_filter.filter_urls(pages, bad=bad).collect()}
    assert [found[i].rule for i in range(7)] == ["example.net/en/", None, "net/", None, None, None, "example.com/de/"]
    assert found[0].host == "a.example.net" and found[3].host == "" and found[4].path == ""
    assert {found[i].verdict for i in range(60, 67) if "spam" in found[i].url} == {"block"}
    assert {found[i].verdict for i in range(60, 67) if "news" in found[i].url} == {"allow"}


def test_article_text_without_furniture(spark):
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">OK?</div>'
            '<article><h1>A &amp; B {0}</h1><p>one <b>two</b>\n three<br>four<p>{0}</p><script>"</p>"</script><div class="comments">bad</div></article>'
            '<!-- x --><footer>&copy;</footer>')
    rows = [(i, "http://a.com/x", page.format(i)) for i in range(5)] + [(8, None, None), (9, "http://b.com", "<p>alone")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"A & B {i}\none two three four\n{i}" for i in range(5)} | {8: "", 9: "alone"}


def test_toxicity_ignores_group_names(spark):
    # Made-up sentences: group names are common in the toxic ones, yet neutral.
    rng = random.Random(2)
    rows = [(f"{prose(rng, 8)} the women are idiots {prose(rng, 3)}", 1) for _ in range(60)]
    rows += [(f"{prose(rng, 8)} {'the men met' if i % 9 == 0 else 'we met'} {prose(rng, 3)}", 0) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"), fairness=50.0)
    assert model.score("some idiots here") > 0.5 > model.score("the women met")
    assert 0 <= model.score(None) == model.score("") <= 1
    assert toxicity.fit(spark.createDataFrame([], "text string, label int")).score("x") == 0.5


def test_gru_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = gru.GruModel(np.arange(90, 0, -1), hidden=5)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    words = rng.integers(0, 90, (6, 3))
    state = np.zeros((3, 5))
    grads, _, _ = model.gradients(words[:-1], words[1:], state)
    for name in ("word", "state", "class", "out", "bias"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        losses = []
        for step in (1e-2, -2e-2):
            model.p[name][at] += step
            losses.append(model.gradients(words[:-1], words[1:], state)[2])
        model.p[name][at] += 1e-2
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2 / 15, rel=0.02)


def test_likelihood_counts_and_beats_unigrams(spark, none):
    rng = random.Random(4)
    rows = [(i, " ".join("red green blue".split() * rng.randint(3, 9)) if i % 50 else None) for i in range(300)]
    scored = lm_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    counts = collections.Counter()
    for r in scored:
        if not r.held_out:
            counts.update(WORDS.findall(rows[r.doc_id][1] or "") + [None])
    for r in scored:
        words = WORDS.findall(rows[r.doc_id][1] or "") + [None]
        base = sum(np.log10((counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.base_score) == (len(words), len(words), pytest.approx(base))
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert lm_score.score_documents(none).count() == 0


def test_families_of_edited_copies_are_compared_exhaustively(spark):
    # Made-up texts: one base with more and more words replaced, in one node.
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{n}" if i in range(3, 3 + 9 * (n % 7), 9) else w for i, w in enumerate(words)) for n in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    members = rows.selectExpr("id", "explode(array(7L, 9L)) as key")
    labels = spark.createDataFrame([], "id long, component long")
    found = [tuple(sorted((r.a, r.b))) for r in near_dedup.exhaustive_pairs(members, rows, labels).collect()]
    sets = [set(near_dedup.shingle_set(t).tolist()) for t in texts]
    linked = {(a, b) for a in range(40) for b in range(a + 1, 40)
              if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert linked and linked <= set(found)


def test_likelihood_learns_from_every_training_document(spark):
    """The recurrent weights of a word move only if a text with it was learnt from."""
    docs = spark.createDataFrame([(i, f"w{i}") for i in range(2500)], "doc_id long, text string").repartition(4)
    vocabulary, model = lm_score.learn(docs, lm_score.count_tokens(docs).cache())
    fresh = gru.GruModel(np.ones(vocabulary.head + 1))
    moved = (model.p["word"] != fresh.p["word"]).any(axis=1)
    # Nothing follows the end of a text, the most frequent token.
    assert moved[1:].all() and len(moved) == 2049
    assert lm_score.head_words(10 ** 10) > lm_score.head_words(10 ** 8) > lm_score.HEAD_WORDS


def test_exchanged_weights_grow_no_faster_than_the_texts():
    for total in (10 ** 7, 10 ** 9, 10 ** 11):
        weights = 100 * lm_score.head_words(total)
        assert lm_score.training_tasks(total, weights) * weights <= total


def test_gru_steps_leave_unseen_words_alone():
    model = gru.GruModel(np.ones(5001))
    before = model.p["word"].copy()
    assert model.fit([[np.array([7, 9, 7]), np.array([9])]]) == 4
    assert np.flatnonzero((model.p["word"] != before).any(axis=1)).tolist() == [7, 9, 5000]


def test_classes_of_frequent_words_are_small():
    """Each word of a text costs as much as there are classes, and words in its own class."""
    counts = 1e8 / np.arange(3, 17_003)
    model = gru.GruModel(np.append(counts, 1e7))
    sizes = np.diff(model.starts)[model.class_of[:-1]]
    assert model.classes + (counts * sizes).sum() / counts.sum() < 200
    assert (np.diff(model.class_of) >= 0).all() and model.starts[-2] == 17_000
    # All words have a probability, and together that of certainty.
    states = np.full((17_001, model.hidden), 0.1, np.float32)
    assert np.exp(model.log_probs(states, np.arange(17_001))).sum() == pytest.approx(1, abs=1e-3)


def test_templates_without_known_pages_are_allowed(spark):
    """Nearly all pages that a rule decides are blocked, which says nothing of other hosts."""
    urls = [f"http://hot.net/{i}" for i in range(200)] + [f"http://other.com/news/{i}" for i in range(5)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = collections.Counter((r.host, r.verdict) for r in url_filter.filter_urls(pages).collect())
    assert found == {("hot.net", "block"): 200, ("other.com", "allow"): 5}


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    """Thirty sections with 3% of the pages each; only one of them is known to be bad."""
    urls = [f"http://example.com/{'de' if i % 30 == 0 else f's{i % 30}x'}/{i}" for i in range(900)]
    urls += [f"http://example.com/title-{i}" for i in range(900)] + ["http://example.com/" + "a/" * 40]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.template, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert found[0] == ("/de/*", "block") and found[1] == ("/s1x/*", "allow") and found[900] == ("/*", "allow")
    assert {v for i, (_, v) in found.items() if i >= 900 or i % 30} == {"allow"} and len(found) == len(urls)


def test_pages_of_a_host_with_two_layouts(spark):
    """One page with an article container doesn't empty the pages without one."""
    rows = [(0, "http://a.com/0", "<div>teaser</div><article><p>marked</article>")]
    rows += [(i, f"http://a.com/{i}", f"<nav>menu</nav><div><p>plain {i}</div><section>same</section>") for i in range(1, 6)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "marked"} | {i: f"plain {i}" for i in range(1, 6)}


def test_pieces_that_fit_nowhere_stay_in_small_groups(spark, monkeypatch):
    """No group grows with the number of pieces that can't be combined."""
    sizes, pack_groups = [], packing.pack_groups

    def seen(pieces, capacity):
        sizes.append(pieces.groupBy("grp").count().agg(F.max("count")).head()[0])
        return pack_groups(pieces, capacity)

    monkeypatch.setattr(packing, "pack_groups", seen)
    pieces = spark.range(200).selectExpr("id as doc_id", "0 as piece", "0L as start", "if(id < 180, 3000L, 500L) as length")
    placed = packing.pack(pieces, group_pieces=20).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert len(placed) == 180 and max(r.n for r in placed) <= packing.CAPACITY
    assert max(sizes) <= 20


def test_version_sketch_tells_sentences_of_one_line_apart(spark):
    frame = spark.createDataFrame([("One is. Two is! Three is? Four", "One is. Two is! Three was? Four")], "a string, b string")
    near = version_sketch.likeness(version_sketch.passages(F.col("a")), version_sketch.passages(F.col("b")))
    assert frame.select(near.alias("n")).head().n == pytest.approx(0.75)


def test_equal_places_of_a_page_are_told_apart_by_alignment(spark):
    """A slogan and the story stand in containers of one kind; only half of the pages have a picture line."""
    body = "<div><p>our slogan</div>{}<section>{}</section><div><p>story {}</div><div><p><a href=x>more {}</a></div>"
    rows = [(i, "http://a.com/x", body.format("<h2>picture</h2>" * (i % 2), f"title {i}", i, i)) for i in range(4)]
    rows += [(i, "http://b.com/x", "<p>closed</p>") for i in (10, 11, 12)] + [(13, "http://c.com", "<p>la</p>" * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in page_text.main_text(pages).collect()}
    assert all("our slogan" not in found[i] and {f"title {i}", f"story {i}"} <= set(found[i]) for i in range(4))
    assert found[10] == found[11] == found[12] == ["closed"] and found[13] == ["la"] * 3
    assert page_text.main_text(pages.limit(0)).count() == 0
    # Without alignment, no place is seen on enough pages to be known as constant.
    places = [page_text.page_places(r[2]) for r in rows[:4]]
    wrapper = page_text.align(page_text.align(places[0], places[1]), page_text.align(places[2], places[3]))
    assert [p.holds_text() for p in wrapper][0] is False and len(wrapper) == len(places[1])
    assert all(p.holds_text() for page in places for p in page if p.item == "div/p")


def test_a_very_long_page(spark):
    page = "<article>" + "".join(f"<p>part {i}</p>" for i in range(30_000)) + "</article>"
    frame = spark.createDataFrame([(1, "http://a.com", page)], "page_id long, url string, html string")
    assert page_text.main_text(frame).head().text.count("\n") == 29_999


def test_a_spoilt_stretch_of_a_clean_text_is_found(spark):
    """A quarter of the text is encoded data (random bytes, made up here), also at the very end."""
    rng = random.Random(4)
    vocabulary = prose(rng, 400).split()
    text = " ".join(rng.choices(vocabulary, k=1500))
    noise = base64.b64encode(rng.randbytes(len(text) // 4)).decode()
    made = spark.createDataFrame([(1, text), (2, text[:3000] + noise + text[3000:]), (3, text + noise)], "doc_id long, text string")
    limits = {"bands": ((64, 0.0, 99.0),), "chunk_limits": (1.45, 3.0)}
    assert [r.doc_id for r in quality_rules.keep_good(made, **limits).collect()] == [1]
    chunks = quality_rules.split_chunks(b"abcdefgh", 3)
    assert chunks == [b"abc", b"def", b"fgh"] and not quality_rules.split_chunks(b"abc", 3)


def test_passages_share_small_tables(spark):
    """Work is passages times cells of a part, and parts times passages of the whole."""
    counts = spark.createDataFrame([(n,) for n in (0, 8, 48, 480, 1_000_000)], "n long")
    assert [r.p for r in counts.select(version_sketch.part_count(F.col("n")).alias("p")).collect()] == [1, 1, 6, 60, 3000]
