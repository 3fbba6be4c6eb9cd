"""Text operators against plain Python versions, libraries and round trips, on small and odd rows."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import bpe, credentials, mixing, page_text, repeats, simhash, toxicity

# Made-up texts: white space of all kinds, special-token strings, long runs, many scripts.
ODD = [None, "", " ", "  a \n\n b ", "don't 'S we'LL '' 's", "a<|endoftext|> b<|startoftext|>", "x" * 3000, " " * 500,
       "ÉTÉ naïve Σς İi ½²", "中文字 ́é é 🙂", "a\x00b \x1c \u0085c", "same text", "same text"]
LETTERS = " \n\t'abcsdtrevm1290.,!?éüßΣ中🙂́    "


def odd_docs(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 80))) for _ in range(300)]
    return spark.createDataFrame([(i, t, "junk", "junk") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, mix string").repartition(5)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_library_and_decodes_back(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs(spark).withColumn("packed", bpe.encoded(spark, F.col("text"), path))
    for row in docs.withColumn("back", bpe.decoded(spark, F.col("packed"), path)).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["packed"], "<u4").tolist() == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_library(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in odd_docs(spark).withColumn("n", bpe.token_count(spark, F.col("text"), path)).collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_whole_tokens_encode_alone(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    whole, library = bpe.whole_tokens(bpe.read_spec(path)), Tokenizer.from_file(path)
    words = [w.decode() for w in sorted(whole)[::400] if w.isalpha()]
    assert len(whole) > 10_000 and words
    assert all(len(library.encode(w, add_special_tokens=False).ids) == 1 for w in words)


def plain_print(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    words = ["w%d" % i for i in range(50)]
    base = [rng.choice(words) for _ in range(200)]
    texts = [t if t is None else t.replace("\x00", "") for t in ODD]
    for _ in range(60):  # near copies of one text
        copy = list(base)
        copy[rng.randrange(200)] = "other"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:  # enough passes for any path
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(2)
    a = rng.integers(-(2**63), 2**63 - 1, 500)
    b = a.view(np.uint64).copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 3, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    errors = simhash._golay_errors()
    pairs = zip(simhash.golay_keys(a, errors, 1), simhash.golay_keys(b.view(np.int64), errors, 0), strict=True)
    assert all(set(p) & set(q) for p, q in pairs)


# The credentials below are made up for these tests.
SECRETS = {
    1: None, 2: "", 3: "é" * 5 + 'password: "abcdefgh12" x', 4: "secret: token: abcdefgh AKIAABCDEFGHIJKLMN " + "0" * 40,
    5: "user=bob\npwd=hun4\nhttps://a.example/x", 6: "user=bob", 7: "pwd=hun4", 8: "pwd=hun4\n\nuser=bob", 9: "api_key='aaaaaaaa' " * 40,
}


def test_credentials_link_complementary_parts(spark):
    docs = spark.createDataFrame([*SECRETS.items(), (5, SECRETS[5])], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in credentials.find_credentials(docs).collect()}
    assert found[3] == [("assign", 5, 26)]
    assert found[4] == [("phrase", 0, 14), ("access", 24, 42), ("hex", 43, 83)]  # an account beside it makes the first part count
    assert [k for k, *_ in found[5]] == ["account", "phrase", "endpoint"]
    assert [found[i] for i in (1, 2, 6, 7, 8)] == [[]] * 5  # a part alone, or across a blank line, says nothing
    assert len([1 for k, *_ in found[9] if k == "assign"]) == 40
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(docs).collect()}
    assert clean[1] is None and clean[8] == SECRETS[8]
    assert clean[5] == "[secret]\n[secret]\n[secret]" and "abcdefgh12" not in clean[3]
    assert credentials.redact(docs).count() == 10


def test_credentials_link_across_a_long_paragraph(spark):
    filler = "".join(f"option_{i}: {i}\n" for i in range(200))
    docs = spark.createDataFrame([(1, f"user: bob\n{filler}pwd: hun4"), (2, f"user: bob\n{filler}\npwd: hun4")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(docs).collect()}
    assert clean[1] == f"[secret]\n{filler}[secret]" and clean[2].endswith("pwd: hun4")


def without_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        out[doc_id] = bytes(x for x, g in zip(data, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize(("crowd", "batch"), [(100_000, 10_000), (3, 10_000), (100_000, 7)])
def test_repeated_passages_equal_comparing_all_strings(spark, crowd, batch):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = [text(40) for _ in range(4)]
    rows = [(i, rng.choice([text(50), text(20) + rng.choice(shared) + text(20), rng.choice(shared)[:150], rng.choice(shared)[7:] + "x",
                            "a" * rng.randint(90, 400), "ab" * 150 + text(3) + "ab" * 100, "", None])) for i in range(-5, 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, batch)
    try:
        got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs, crowd).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == without_repeats(rows)


def test_toxicity_learns_from_examples_and_leaves_clean_texts(spark):
    rng = random.Random(4)
    words = ["word%d" % i for i in range(400)]
    rows, labels = [], []
    for i in range(400):
        text = [rng.choice(words) for _ in range(40)]
        if i % 5 == 0:
            text[3:3] = ["zorgish", "blah", "vilenik"]  # invented insults
        rows.append((i, " ".join(text), "score"))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "You ZORGISH, vilenik!", "x"), (1002, "You ZORGISH, vilenik!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels[:300], (5000, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    find = toxicity.fit_toxicity(docs, known)
    scores = [(r["doc_id"], r["x"]["score"]) for r in docs.select("doc_id", find(F.col("text")).alias("x")).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    assert all((s >= 0.5) == (i % 5 == 0) for i, s in scores if i < 1000)
    assert all((s >= 0.5) == (i == 1002) for i, s in scores if i >= 1000)
    unlearned = toxicity.fit_toxicity(docs, known.limit(0))
    assert {r["x"]["score"] for r in docs.select(unlearned(F.col("text")).alias("x")).collect()} == {0.0}


def test_toxicity_knows_a_wide_vocabulary(spark):
    rng = random.Random(9)
    syllables = ["ba", "ke", "lo", "mi", "nu", "pra", "sti", "vor", "zen", "dul"]
    insults = ["".join(x) for x in itertools.product(syllables, syllables, syllables)][::2]  # 500 invented insults
    words = ["word%d" % i for i in range(400)]
    rows = []
    for i in range(6000):
        text = [rng.choice(words) for _ in range(20)]
        if i % 4 == 0:
            text[3:3] = [insults[i // 4 % 500]]  # each in three texts, the last of them without a label
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    find = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(4000)], "doc_id long, toxic int"))
    scores = docs.where("doc_id >= 4000").select("doc_id", find(F.col("text"))["score"].alias("score")).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scores]
    assert sum(right) > 0.98 * len(right)


def test_block_max_search_equals_comparing_all_examples():
    rng = np.random.default_rng(6)
    dense = rng.random((700, 12)) * (rng.random((700, 12)) < 0.3)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.BlockMaxIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 12)
    for query in dense[::20]:
        ids, similarity = index.search(np.flatnonzero(query), query[query > 0], 10)
        assert np.allclose(similarity, np.sort(dense @ query)[::-1][:10]) and np.allclose(dense[ids] @ query, similarity)


def test_votes_equal_those_of_plain_cosines():
    rng = random.Random(3)
    known = ["word%s" % "".join(rng.choices("abcdefgh", k=3)) for _ in range(120)] + ["été", "x"]
    forms = sorted({f for w in known for f in toxicity.forms(w.encode())}, key=lambda f: int(toxicity.hashes([f])[0]))
    strength = dict(zip(forms, [rng.choice([0, 0.1, 0.5, 1]) for _ in forms], strict=True))
    idf = dict(zip(forms, [1 + 5 * rng.random() for _ in forms], strict=True))
    vectors = toxicity.Vectors(toxicity.hashes(forms), np.array(list(strength.values())), np.array(list(idf.values())))

    def plain(text):
        held = [f for w in toxicity.words(text) for f in toxicity.forms(w) if f in idf]
        whole = {f: (1 + np.log(held.count(f))) * idf[f] for f in held}
        length = np.sqrt(sum((w * strength[f]) ** 2 + (toxicity.PLAIN_SHARE * w) ** 2 for f, w in whole.items()))
        return {f: w * strength[f] / length for f, w in whole.items()}

    texts = [" ".join(rng.choices([*known, "unknown", "É."], k=rng.randint(1, 60))) for _ in range(300)]
    labels = np.array([rng.randint(0, 1) for _ in texts], float)
    scorer = toxicity.Scorer([vectors.vector(t) for t in texts], labels, np.arange(len(texts)), len(forms))
    examples = [plain(t) for t in texts]
    for text in [*texts[::10], None, "", "unknown", "word " * 5000 + known[0]]:
        mine, (near, similarity) = plain(text), scorer.index.search(*vectors.vector(text), toxicity.NEIGHBOURS)
        cosines = np.array([sum(w * other.get(f, 0) for f, w in mine.items()) for other in examples])
        best = np.sort(cosines)[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(similarity, best[best > 0], atol=1e-5)
        assert np.allclose(cosines[scorer.ids[near]], similarity, atol=1e-5)


def test_vectors_of_many_texts_equal_those_of_single_texts():
    strength = {b"odd": 0.5, b"odd*": 0, b"stra*": 0.1, "straß".encode(): 1, b"plain": 0.2}
    terms = toxicity.hashes(strength)
    order = np.argsort(terms)
    terms = terms[order]
    vectors = toxicity.Vectors(terms, np.array(list(strength.values()))[order], np.arange(1.0, 6.0))
    texts = ["odd ODD", None, "", "Straß-odd, plain", "unknown words", "odd"]
    read = vectors.read(texts)
    for text, (held, weights) in zip(texts, vectors.weigh(read), strict=True):
        alone, same = vectors.vector(text)
        assert held.tolist() == alone.tolist() and weights.tolist() == same.tolist()
    assert vectors.telling(read) == [["odd"], [], [], ["odd", "straß"], [], ["odd"]]


def test_mixing_meets_targets_and_handles_odd_rows(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(5, 60), "big" if i % 3 else rng.choice("abc"), rng.choice(["en", "en", "de", None]), "x") for i in range(3000)]
    rows += [(None, None, None, None, None), (1, "", "a", "en", "x"), (2, "w w", "a", "en", "x"), (2, "w w", "a", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mix string")
    mixed = mixing.mix(docs, F.lit("all"), {"en": 0.5, "de": 0.3}, {"all": 1.0}, share=0.3).select("mix.*").collect()
    assert len(mixed) == len(rows)
    expected = {lang: sum(r["tokens"] * r["probability"] for r in mixed if r["lang"] == lang) for lang in ("en", "de", "(none)")}
    whole = sum(expected.values())
    assert abs(expected["en"] / whole - 0.5) < 0.01 and abs(expected["de"] / whole - 0.3) < 0.01
    assert abs(whole / sum(r["tokens"] for r in mixed) - 0.3) < 0.01
    assert abs(sum(r["tokens"] for r in mixed if r["drawn"]) / whole - 1) < 0.1
    assert mixing.mix(docs.limit(0), F.lit("all"), {"en": 1.0}, {}).count() == 0


@pytest.mark.parametrize("sent", [mixing.MAX_SENT, 10])
def test_every_source_has_its_own_target(spark, monkeypatch, sent):
    monkeypatch.setattr(mixing, "MAX_SENT", sent)
    sizes = [1000] * 1000 + [10] * 3000
    docs = spark.createDataFrame([(i, "w " * n, f"s{i}", "en") for i, n in enumerate(sizes)], "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs, F.lit("all"), {"en": 1.0}, {"all": 1.0}, share=0.01).select("mix.*").collect()
    kept = {n: sum(r["tokens"] * r["probability"] for r in mixed if r["tokens"] == n) for n in (1000, 10)}
    assert len(mixed) == len(sizes)
    assert abs(kept[10] / sum(kept.values()) - 3000 * 10**0.7 / (3000 * 10**0.7 + 1000 * 1000**0.7)) < 1e-3


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>"</script></head><body>
<nav><ul><li><a href=/a>Home</a><li><a>News</a></ul></nav><div class="cookie-notice">We use cookies, many of them, read on.</div>
<article><header><h1>A &amp; B</h1></header><p>First  paragraph with
some text in it&hellip;<p>Short.<br>Next line<div class=share><a>Share</a></div><p><b>Last</b> words &lt;here&gt;</p>
<section id="comments"><p>A reader says a great deal of things here.</p></section></article>
<aside>Related things to read</aside><form><p>Your name</p></form><footer>&copy; someone</footer>"""


def test_page_text_keeps_the_article_alone():
    assert page_text.main_text(PAGE) == "A & B\n\nFirst paragraph with some text in it…\n\nShort. Next line\n\nLast words <here>"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>Home</nav>") == ""
    plain = "<body><div><a>x</a><a>y</a></div><div>" + "<p>Many words make up this long paragraph of text.</p>" * 5 + "<p>End.</p></div>"
    assert page_text.main_text(plain).endswith("End.") and not page_text.main_text(plain).startswith("xy")


BODY = "<h1>Title</h1>" + "<p>Many words make up this long paragraph of text.</p>" * 3


@pytest.mark.parametrize("page", [
    f'<div class="content with-sidebar">{BODY}</div>', f'<div class="no-sidebar"><article>{BODY}</article></div>',
    f'<form id="page"><div>{BODY}</div></form>', f'<form><nav>Home</nav><main>{BODY}</main></form>',
    f'<div class="site-banner-page">{BODY}</div>', f'<div class="widget"><article>{BODY}</article></div><div>Some site</div>',
    f'<article><header class="entry-header">{BODY[:14]}</header>{BODY[14:]}</article>',
    f'<article><div class="entry-header">{BODY[:14]}</div>{BODY[14:]}</article>'])
def test_page_text_survives_names_and_forms_around_the_page(page):
    text = page_text.main_text(f"<body>{page}</body>")
    assert text.startswith("Title\n\nMany words") and text.count("Many words") == 3


def test_page_text_leaves_comments_and_related_articles_out():
    extra = "".join(f"<article class='comment-body'><p>Reader {i} says a great deal about many things here.</p></article>" for i in range(9))
    related = "<div class=related><article><p>Another article that has nothing to do with this one.</p></article></div>"
    page = f"<body><article>{BODY}</article>{related}<div id=comments>{extra}</div><form><p>Your name</p></form></body>"
    for html in (page, page.replace("<body>", "<body><div class=widget>").replace("</body>", "</div></body>")):
        text = page_text.main_text(html)
        assert text.count("Many words") == 3 and not re.search("Reader|Another|Your name", text)


def test_rows_that_repeat_a_document_keep_its_text(spark):
    docs = spark.createDataFrame([(1, "b" + "xy z" * 40), (1, "b" + "xy z" * 40), (None, "c" * 50)], "doc_id long, text string")
    rows = [(r["doc_id"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()]
    once = without_repeats([(1, "b" + "xy z" * 40)])[1]
    assert sorted(rows, key=str) == sorted([(1, once), (1, once), (None, b"c" * 50)], key=str)


@pytest.mark.parametrize("crowd", [100_000, 1])
@pytest.mark.parametrize("doc_id", [None, 7])
def test_different_texts_of_one_id_are_judged_apart(spark, doc_id, crowd):
    rng = random.Random(12)
    passage, before, after = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (150, 400, 90))
    long, short = before + passage + after, "x" + passage + "y"
    docs = spark.createDataFrame([(doc_id, long), (doc_id, short)], "doc_id long, text string")
    kept = {r["n_bytes"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(docs, crowd).collect()}
    # Either text may count as the first; the other one loses the passage and nothing else.
    assert (kept[len(long)], kept[len(short)]) in ((long, "xy"), (before + after, short))


@pytest.mark.parametrize("markup", ["<![foo]>", "<![ x ]]>", "<![CDATA[ x ]]>", "<!-->", "<!--->", "<!-- x --!>", "<!x>", "<!DOCTYPE>", "<?x y?>", "</ >"])
def test_odd_markup_is_skipped(markup):
    # Made-up page with malformed declarations and comments inside its article.
    words = "Some words of an article that go on for a while. " * 3
    page = f"<html><body><nav><a>Home</a></nav><article><p>{words}</p>{markup}<p>{words}</p></article></body></html>"
    assert page_text.main_text(page) == f"{words.strip()}\n\n{words.strip()}"


def test_comment_without_end_hides_the_rest():
    words = "Some words of an article that go on for a while. " * 3
    assert page_text.main_text(f"<article><p>{words}</p><!-- x <p>{words}</p></article>") == words.strip()
    assert page_text.main_text(f"<article><p>{words}</p></article><![") == words.strip()
