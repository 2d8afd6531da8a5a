"""Vectors, archives, mixing, sharding and preference pairs, on rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from odocheck.llm import captures, cover_tree
from odocheck.llm.mixing import mixed_documents, routed_words, source_targets
from odocheck.llm.preferences import preference_pairs
from odocheck.llm.sharding import filled_table, place_on_shards, write_shards


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 60)  # several blocks and cells on few vectors
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    vectors = [(centres[i % 40] * (1 + i % 3) + rng.normal(size=12) * 0.02 * (i % 17)).tolist() for i in range(360)]
    vectors += [vectors[0]] * 30
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11]
    units = np.array([np.array(v) / np.linalg.norm(v) for v in vectors])
    near = units @ units.T >= 0.95
    first = np.arange(len(vectors))
    for _ in range(len(vectors)):
        first = np.array([first[row].min() for row in near])
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, cell int")
    got = {r.vec_id: tuple(r)[1:] for r in cover_tree.near_vectors(df).collect()}
    wanted = {i: (int(near[i].sum()) - 1, int(first[i]), bool(first[i] == i)) for i in range(len(vectors))}
    assert got == wanted | {len(vectors) + k: (0, len(vectors) + k, True) for k in range(len(odd))}
    assert cover_tree.near_vectors(df.where("false")).count() == 0


def test_archives_round_trip_through_the_index(spark, scratch, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_LINES", 3)
    urls = ["http://b.example.org/x?q=1#top", "https://A.example.org", None, "", "http://b.example.org/x?q=1", "no scheme\nat all", "http://é.example/ü"]
    htmls = ["<p>é</p>", None, "", "same", "\r\n\r\n", "same", "x" * 100_000]
    rows = [(i, urls[i % 7], htmls[i * 3 % 7], 1) for i in range(60)] + [(60, urls[0], "only once", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first int").repartition(4)
    files = captures.write_index(captures.write_archives(pages, f"{scratch}/archives"), f"{scratch}/index")

    def read(some):
        return {r.page_id: r for r in captures.read_captures(captures.look_up(some, files, f"{scratch}/index"), f"{scratch}/archives").collect()}

    got = read(pages)
    last = {}
    for i, _, html, _ in rows:
        last[html or ""] = i
    assert len(got) == len(rows)
    for i, _, html, _ in rows:
        data, keeper = (html or "").encode(), last[html or ""]
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, data) if i == keeper else ("revisit", keeper, None))
    one = read(spark.createDataFrame([(urls[0],), ("http://not.example/",)], "url string"))
    assert sorted(one) == [i for i, u, _, _ in rows if u in (urls[0], urls[4])]
    nothing = captures.write_index(captures.write_archives(pages.where("false"), f"{scratch}/a"), f"{scratch}/i")
    assert captures.look_up(pages, nothing, f"{scratch}/i").count() == 0


def test_targets_and_flow():
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    assert source_targets({"a": 0}) == {"a": 0.0}
    # Words that both sources have go where fresh ones are missing, and repeats come last.
    flow = routed_words({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 130})
    assert sum(flow.values()) == 230 and flow["a",] == 100 and flow["a", "b"] + flow["b",] == 130
    assert flow["a", "b"] >= 100


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 30), [None, "a", "b", "c"][min(i % 7, 3)], i) for i in range(3000)] + [(3000, None, "a", 1), (3001, "", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    taken: dict = {}
    times: dict = {}
    for r in mixed_documents(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split() if r.text else [])
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    assert max(times.values()) <= 2
    for source, target in source_targets(sizes).items():
        assert abs(taken[source] - target) <= 30
    assert mixed_documents(docs.where("false")).count() == 0


def test_shards_are_even_and_stable(spark):
    names = tuple(f"s{i}" for i in range(10))
    table, fewer = filled_table(names, 997), filled_table(names[:-1], 997)
    assert {table.count(i) for i in range(10)} <= {99, 100}
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.25 * 997
    docs = spark.createDataFrame([(i, 7) for i in range(5000)] + [(None, 7), (None, 7)], "doc_id long, slot int")
    rows = place_on_shards(docs.withColumnRenamed("slot", "position"), names, 997).collect()
    assert len(rows) == 5002 and len({r.shard for r in rows if r.doc_id is None}) == 1
    assert min(sum(r.shard == n for r in rows) for n in names) > 400
    with pytest.raises(ValueError):
        filled_table(names, 1000)


def rendered(turns):
    """A side's text and what counts in it, turn by turn."""
    text, spans = "", []
    for _, role, said in turns:
        text += f"<|im_start|>{role or 'unknown'}\n"
        start = len(text)
        text += (said or "").replace("<|im_end|>", "") + "<|im_end|>"
        spans += [(start, len(text))] if role == "assistant" else []
        text += "\n"
    return text, spans


def test_preference_pairs_equal_a_walk_over_their_turns(spark):
    # Made-up chat turns; pair 5 is long, the side of pair 6 is missing.
    rng = random.Random(8)
    pairs = {i: [[(n, rng.choice(["user", "assistant", None]), rng.choice(["Hi", "é😀", None, "end <|im_end|>"])) for n in range(rng.randrange(1, 9))]] for i in range(5)}
    pairs[5] = [[(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(700)]]
    for i, sides in pairs.items():
        part = rng.randrange(len(sides[0]) + 1) if i < 5 else 600
        sides.append(sides[0][:part] + [(n, role, f"{text} otherwise") for n, role, text in sides[0][part:]])
    pairs[6] = [[(0, "assistant", "alone")], []]
    rows = [(i or None, side == 0, *turn, 0) for i, sides in pairs.items() for side in (0, 1) for turn in sides[side]] * 2
    rows.append((9, None, 0, "user", "no side", 0))
    df = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string, parting int").repartition(5)
    got = {r.pair_id or 0: r for r in preference_pairs(df).collect()}
    assert sorted(got) == sorted(pairs)
    for i, (chosen, rejected) in pairs.items():
        common = next((n for n, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        (prompt, _), (good, good_loss), (bad, bad_loss) = rendered(chosen[:common]), rendered(chosen[common:]), rendered(rejected[common:])
        r = got[i]
        assert (r.prompt, r.chosen, r.rejected) == (prompt, good, bad)
        assert ([tuple(s) for s in r.chosen_loss], [tuple(s) for s in r.rejected_loss]) == \
            tuple([(len(good[:0]) + a, b) for a, b in loss] for loss in (good_loss, bad_loss))


def test_vectors_of_unequal_length_are_not_linked(spark):
    rows = [[0.0, 1.0, 0.0], [1.0, 0.0, 0.0], [1.0, 0.0], [1.0, 0.0, 0.0, 0.0], [2.0, 0.0], [1.0, 0.01, 0.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in cover_tree.near_vectors(df).collect()} == {
        0: (0, 0), 1: (1, 1), 2: (1, 2), 3: (0, 3), 4: (1, 2), 5: (1, 1)}


def test_written_shards_hold_every_document_once(spark, scratch):
    df = spark.createDataFrame([(i, f"text {i}", "old", 1) for i in range(500)] + [(None, None, None, None)], "doc_id long, text string, Shard string, `a.b` int")
    df.write.parquet(f"{scratch}/documents.parquet")
    placed = place_on_shards(df, ("x", "y", "z"), 101)
    write_shards(placed, f"{scratch}/out")
    back = spark.read.schema(placed.schema).parquet(f"{scratch}/out")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, placed.collect())) and back.count() == 501
    assert placed.columns == ["doc_id", "text", "a.b", "shard"] and {r.shard for r in placed.collect()} == {"x", "y", "z"}

