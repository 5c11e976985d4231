"""Mixing and sharding on small made-up tables, compared with plain Python."""

import re
import tempfile
import zlib
from collections import Counter, defaultdict

from thermofeed.llm.mixing import mix_sources, plan_mix
from thermofeed.llm.sharding import plan_shards, shard_documents

SCHEMA = "doc_id long, text string, source string, shard string, size string"


def made_up(n=900):
    rows = [(i, "word " * (i * 7919 % 83) + "é", ["a", "b", "c", "B", None][0 if i % 3 else i % 5], "old", "s") for i in range(n)]
    rows += [(n + i, "copy of a text " * 9, "a", None, None) for i in range(300)]
    return rows + [(-1, None, "b", "", ""), (-2, "", "c", "", ""), (None, "one two", "zz", "", ""), (5000, "same", "b", "", ""), (5000, "same", "b", "", "")]


def filled(sizes, weights, share, most):
    """Targets by repeated sharing of what full sources leave."""
    wanted, full = share * sum(sizes.values()), set()
    while True:
        free = {s for s in sizes if s not in full}
        level = (wanted - sum(most * sizes[s] for s in full)) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weights[s] * level for s in sizes}
        full |= over


def test_mix_meets_its_targets(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = plan_mix(docs, tempfile.mkdtemp() + "/w").collect()
    assert len(got) == len(rows)
    words = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, s, *_ in rows}
    sizes, taken, target, longest = defaultdict(int), Counter(), {}, Counter()
    for i, t, s, *_ in rows:
        sizes[s] += words[i]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for r in got:
        s = source[r.doc_id]
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[s] and 0 <= r.copies <= 2
        assert abs(r.target - want[s]) < 1e-6 * max(1, want[s])
        taken[s] += r["size"] * r.copies
        longest[s] = max(longest[s], r["size"])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 * longest[s] + 1, (s, taken[s], want[s])
    again = plan_mix(docs, tempfile.mkdtemp() + "/w").collect()
    key = lambda r: (str(r.doc_id), r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))
    mixed = mix_sources(docs, tempfile.mkdtemp() + "/w")
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +sum((Counter({r.doc_id: r.copies}) for r in got), Counter())


def test_shards_are_near_equal_contiguous_and_gapless(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = plan_shards(docs, tempfile.mkdtemp() + "/w", 7).collect()
    assert len(got) == len(rows)
    text = {i: (t or "").encode() for i, t, *_ in rows}
    held, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r["size"] == len(text[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(text[r.doc_id])
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        of_text[text[r.doc_id]].add(r.shard)
    assert sorted(held) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - min(held.values()) <= 2 * max(r["size"] for r in got) + 0.02 * sum(held.values()) / 7
    whole = shard_documents(docs, tempfile.mkdtemp() + "/w", 7)
    assert whole.columns == ["doc_id", "text", "source", "size", "shard", "slot"]
    assert Counter((r.doc_id, r.shard, r.slot) for r in whole.collect()) == Counter((r.doc_id, r.shard, r.slot) for r in got)


def test_equal_texts_share_a_shard_if_one_has_room(spark):
    # Made-up texts: many single ones, groups of up to nine tenths of a shard, and one larger than a shard.
    copies = {"g%d " % n * 20: n for n in (700, 500, 400, 90, 60, 3, 2)} | {"larger than a shard " * 5: 4000}
    texts = [f"{i} " * 40 for i in range(2500)] + [t for t, n in copies.items() for _ in range(n)]
    got = plan_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), tempfile.mkdtemp() + "/w", 6).collect()
    held, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        of_text[texts[r.doc_id]].add(r.shard)
    room = sum(held.values()) / 6
    assert {t for t, s in of_text.items() if len(s) > 1} == {t for t, n in copies.items() if n * (len(t) + 8) > room} != set()
    assert max(held.values()) <= 1.02 * room and min(held.values()) >= 0.98 * room
    assert len(slots) == 6 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert plan_mix(empty, tempfile.mkdtemp() + "/w").collect() == [] and mix_sources(empty, tempfile.mkdtemp() + "/w").collect() == []
    assert plan_shards(empty, tempfile.mkdtemp() + "/w").collect() == [] and shard_documents(empty, tempfile.mkdtemp() + "/w").collect() == []
