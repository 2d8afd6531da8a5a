"""Operators over texts against brute-force versions, on invented texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import pytest

from odocheck.llm.decontamination import leaked_items, tiles
from odocheck.llm.hidden_markov import language_model_scores
from odocheck.llm.language_id import UNKNOWN, document_records, identify, train_letters
from odocheck.llm.near_duplicates import _meetings, near_duplicates, signatures

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = "doc_id long, text string, digest string, component long, row int"


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def made_up_texts(seed=3):
    """Random sentences, copies with changed words, one text repeated often, and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "Ä", "THE", "the"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(60)]
    for base in texts[:12]:
        for changes in range(8):
            copy = base.split(" ")
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\t".join(copy))
    return [*texts, *[texts[0]] * 40, None, "", " \n", "one", "ONE", "one two", "x" * 30_000, "a b c " * 4_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "d", 0, 1) for i, t in enumerate(texts)], COLUMNS).repartition(5)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80), (2, 60), (3, 95)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    first = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and 100 * len(a & b) >= percent * len(a | b) and first[i] != first[j]:
                    first[i] = first[j] = min(first[i], first[j])
                    changed = True
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(frame(spark, texts), size, percent).collect()}
    assert got == {i: (len(s), first[i], first[i] == i) for i, s in enumerate(sets)}



def test_texts_that_only_share_passages_are_not_compared_in_full(spark):
    # Made-up texts: each shares its halves with the texts before and behind it; the last one is a near copy of the first.
    passages = [" ".join(f"w{p}x{k}" for k in range(100)) for p in range(9)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:])]
    links = _meetings(signatures(frame(spark, [*texts, texts[0] + " more"]), 3), 85).collect()
    assert {tuple(sorted(r)) for r in links} == {(0, len(texts))}

def test_sketches_need_a_similarity_they_can_tell(spark):
    with pytest.raises(ValueError, match="34 to 100"):
        near_duplicates(frame(spark, ["one two three", "one two four"]), percent=20)


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(5)
    kinds = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=40)) for i in range(200)] + [None, "", "never seen"]
    df = spark.createDataFrame([(i, t, i % 5 == 0 if i < 200 else None if i == 200 else True, 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, held_out boolean, symbols int")
    rows = {r.doc_id: r for r in language_model_scores(df).collect()}
    counts = Counter(w for i, t in enumerate(texts) if not rows[i].held_out for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        tokens = [*words(t), None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert rows[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    held = [r for i, r in rows.items() if r.held_out and i < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [" ".join(f"t{rng.randrange(10_000)}" for _ in range(30)) for _ in range(20)]
    clean = ["other " + " ".join(f"c{rng.randrange(10_000)}" for _ in range(50)) for _ in range(20)]
    docs = [f"{c} {' '.join(i.split()[15:])} and {' '.join(i.split()[:15]).upper()}" for c, i in zip(clean, items)]
    few = [f"{c} {' '.join(i.split()[:9])}" for c, i in zip(clean, items)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = leaked_items(frame(spark, [*docs, *clean, *few, None, "", "too short"]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.tiles) for r in found} == {(i, i, 30, 2) for i in range(20)}
    assert leaked_items(frame(spark, docs), benchmark.where("false")).count() == 0


def leaks_by_hand(docs, items):
    """Greedy tiling of every document with every item, word by word."""
    out = set()
    for (d, doc), (i, item) in ((d, i) for d in enumerate(docs) for i in enumerate(items)):
        a, b, covered, n_tiles = words(doc), words(item), 0, 0
        used_a, used_b = set(), set()
        while True:
            best = max(((next((n for n in range(min(len(a) - x, len(b) - y)) if a[x + n] != b[y + n] or x + n in used_a or y + n in used_b),
                               min(len(a) - x, len(b) - y)), -x, -y) for x in range(len(a)) for y in range(len(b))), default=(0, 0, 0))
            if best[0] < 5:
                break
            n, x, y = best[0], -best[1], -best[2]
            used_a.update(range(x, x + n))
            used_b.update(range(y, y + n))
            covered, n_tiles = covered + n, n_tiles + 1
        if len(b) >= 5 and covered >= 0.6 * len(b):
            out.add((d, i, covered, n_tiles))
    return out


def test_leaks_equal_tiling_of_all_pairs(spark):
    # Made-up items that share their first words, and documents of their pieces.
    rng = random.Random(10)
    items = ["which of these is the right one " + " ".join(f"t{rng.randrange(40)}" for _ in range(rng.randrange(3, 25))) for _ in range(12)]
    items += ["a b c d e a b c d e a b c d e", "one two three four five"]
    docs = []
    for _ in range(50):
        parts = [rng.choice(items).split() for _ in range(rng.randrange(1, 4))]
        cut = [p[k:k + rng.randrange(4, 30)] for p in parts for k in (rng.randrange(len(p)), 0)]
        docs.append(" filler ".join(" ".join(c) for c in cut))
    docs += ["which of these is the right one", None, "", "a b c d e"]
    benchmark = spark.createDataFrame(list(enumerate(items)) * 2, "item_id long, text string")
    found = leaked_items(frame(spark, docs), benchmark).collect()
    wanted = leaks_by_hand(docs, items)
    assert {(r.doc_id, r.item_id, r.matched_words, r.tiles) for r in found} == wanted and len(found) == len(wanted) > 20


def test_tiles_take_the_longest_match_first():
    assert tiles([(0, 0, 6), (4, 10, 12)]) == [(4, 10, 12)]
    assert tiles([(0, 0, 10), (6, 6, 12)]) == [(6, 6, 12), (0, 0, 6)]


def test_few_words_among_numbers_and_codes_keep_their_language(spark):
    # Made-up numbers and tokens around a few words.
    rng = random.Random(11)
    german, french = "der hund schläft heute im garten und träumt von äpfeln".split(), "le chien dort dans la forêt près de la rivière gelée".split()
    texts = [(" ".join(rng.choices(words, k=40)), lang, lang) for words, lang in ((german, "de"), (french, "fr")) for _ in range(50)]

    def noise() -> str:
        return f'{rng.randrange(10**15, 10**16)}$$$ token = "{rng.randbytes(20).hex()}" '

    texts += [(f"{noise()}träumt garten{noise()}", None, "de"), (f"{noise()}forêt rivière%%%{noise()}", None, "fr"), ("4821 7730 #### 99", None, "de"),
              ("жшщ ъыэ юяё цчх фжщ", None, "de")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.language for r in identify(document_records(docs), train_letters(docs)).collect()}
    assert [got[i] for i in range(100, 104)] == ["de", "fr", UNKNOWN, UNKNOWN]


def test_languages_by_letters_and_by_host(spark):
    rng = random.Random(1)
    letters = {"xx": "abcd", "yy": "mnop"}
    rows = []
    for i in range(200):
        lang = "xx" if i % 2 else "yy"
        rows.append((i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12)), lang if i < 100 else None, f"host-{lang}", 1))
    rows += [(200, None, None, "host-xx", 1), (201, "", None, None, 1), (202, "一二三" * 30, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, logs int")
    got = {r.doc_id: r.language for r in identify(document_records(docs), train_letters(docs)).collect()}
    assert all(got[i] == ("xx" if i % 2 else "yy") for i in range(200))
    assert (got[200], got[201], got[202]) == ("xx", UNKNOWN, UNKNOWN)
    nothing = docs.where("false")
    assert identify(document_records(nothing), train_letters(nothing)).count() == 0


def test_no_documents(spark):
    nothing = frame(spark, ["x"]).where("false")
    assert near_duplicates(nothing).count() == 0
    assert language_model_scores(nothing.selectExpr("doc_id", "text", "true AS held_out")).count() == 0
