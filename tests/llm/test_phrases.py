"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import count

from starmart.llm import phrases


def plain_collocations(rows, least, longest, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    covered = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and 100 * a >= 80 * f[lang, p[i:j]]}
    found: dict = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in covered:
            score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                  for lang, some in found.items() for i, (score, a, p, left, right) in enumerate(sorted(some)[:top]))


def made_up_rows():
    rng = random.Random(2)
    words = ["a", "B", "été", "the", "of", "x1", "ß", " q", "zz", "%%"]
    gaps = ["  ", " ", "\t", " ", " ", ". ", ",", "\n", " "]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    return rows + [(None, None), ("en", ""), ("en", "the of the of " * 3000)]


def test_collocations_equal_counting_everything(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "junk", 0) for row in rows], "lang string, text string, phrase string, n int").repartition(5)
    want = plain_collocations(rows, 30, 4, 40)
    assert len(want) > 30
    assert sorted(map(tuple, phrases.collocations(docs, 30, 4, 40).collect())) == want
    monkeypatch.setattr(phrases, "BLOCK_PHRASES", 40)  # too many for a trie in some rounds
    assert sorted(map(tuple, phrases.collocations(docs, 30, 4, 40).collect())) == want


def test_many_phrases_never_pass_through_the_driver(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)

    def refuse(*_):
        raise AssertionError("phrases were collected")

    monkeypatch.setattr(phrases, "BLOCK_PHRASES", 1)
    monkeypatch.setattr(phrases, "PhraseTrie", refuse)
    assert sorted(map(tuple, phrases.collocations(docs, 30, 4, 40).collect())) == plain_collocations(rows, 30, 4, 40)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", "one two three")], docs.schema)).collect() == []


def test_trie_finds_its_phrases_only():
    rng = random.Random(4)
    words = [b"w%d" % i for i in range(3000)]
    held = sorted({(rng.choice("xy"), rng.choice(words[:20]), rng.choice(words)) for _ in range(20_000)})
    trie = phrases.PhraseTrie([p[0] for p in held], [list(p[1:]) for p in held])
    place = {p: i for i, p in enumerate(held)}
    text = [rng.choice(words[:20] + words[:200]) for _ in range(20_000)]
    numbers = phrases.np.array([trie.words.get(w, 0) for w in text])
    at, found = trie.walk(numbers, phrases.np.full(len(text), trie.roots["y"]))
    assert dict(zip(at.tolist(), found.tolist(), strict=True)) == {
        i: place["y", a, b] for i, (a, b) in enumerate(zip(text, text[1:], strict=False)) if ("y", a, b) in place}


def test_words_of_many_texts_are_numbered_at_once():
    numbers = defaultdict(count(1).__next__, {b".": 0})
    texts = [None, "", "One two,, ONE", ". \t.", " é\u00a0\x1c  two\n", "two"]
    words, owners = phrases.tokens([x and x.encode() for x in texts], numbers)
    names = {n: w.decode() for w, n in numbers.items()}
    assert [names[w] for w in words.tolist()] == ["one", "two", ".", "one", ".", "é\u00a0\x1c", "two", ".", "two", "."]
    assert owners.tolist() == [2] * 5 + [4] * 3 + [5] * 2
    assert [len(x) for x in phrases.tokens([None, "?!".encode()], numbers)] == [0, 0]
