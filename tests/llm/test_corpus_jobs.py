"""Distributed corpus operators on small made-up tables with nulls, repeats and clashing names."""

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlens.llm import decontamination, packing, sharding, simhash, substring_dedup, token_store, warc
from loanlens.llm.components import connected_components
from loanlens.llm.numbering import numbered

DOCS = "doc_id bigint, text string"


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, 90), (90, 95), (95, 100), (7, 7)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 31)}, 90: 90, 95: 90, 100: 90}


def test_components_equal_those_of_a_walk_over_the_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(500, other) for other in range(501, 900)]
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected = {}
    for top in sorted(near):
        todo = [top] if top not in expected else []
        while todo:
            node = todo.pop()
            if node not in expected:
                expected[node] = top
                todo += near[node]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    alone = {a for a, b in links if near[a] == {a}}
    assert found == {node: top for node, top in expected.items() if node not in alone}


def test_near_duplicates_link_within_two_bits(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base + " more"), (1, "quite another text than that"), (7, None), (8, ""), (None, base)]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 1: 1, 7: 7, 8: 7, None: 3}
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 400)
    draw = random.Random(window)
    base = [draw.choice("abcdefgh") * draw.randrange(1, 3) for _ in range(200)]
    docs = {i: base[(a := draw.randrange(150)) : a + draw.randrange(60)] + ["x"] * draw.randrange(4) for i in range(40)}
    seen = {}
    for words in docs.values():
        for k in range(len(words) - window + 1):
            seen[tuple(words[k : k + window])] = seen.get(tuple(words[k : k + window]), 0) + 1
    rows = [(i, " ".join(words)) for i, words in docs.items()] + [(100, None), (101, " ")]
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, DOCS), window=window).collect()}
    for i, words in docs.items():
        gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] > 1 for j in range(k, k + window)}
        assert found[i].kept_text == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
    assert found[100].kept_text == found[101].kept_text == ""


def test_shards_have_near_equal_bytes(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("key"), (F.col("id") % 97 + 1).alias("size"), F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("kind")
    )
    placed = numbered(sharding.kd_shards(spark, rows, 7, "size", ["kind", "key"], ["key"]), "shard", ["key"], "slot")
    shards = placed.groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot") + 1, F.countDistinct("slot")).collect()
    sizes = [r[1] for r in shards]
    assert len(shards) == 7 and max(sizes) - min(sizes) < 400
    assert all(r[2] == r[3] == r[4] for r in shards)
    assert sharding.kd_shards(spark, rows.limit(0), 7, "size", ["kind"], ["key"]).count() == 0


def test_packing_places_every_piece_without_gaps():
    draw = random.Random(4)
    for _ in range(100):
        capacity = draw.choice([8, 20, 64])
        counts = {length: draw.randrange(1, 9) for length in draw.sample(range(1, capacity + 1), 5)}
        plan, sequences = packing.packing_plan(counts, capacity), {}
        for length, count in counts.items():
            for rank in range(count):
                row = [r for r in plan if r[0] == length and r[1] <= rank][-1]
                repeat, within = divmod(rank - row[1], row[2])
                sequences.setdefault(row[3] + repeat, []).append((row[4] + within * length, length))
        for pieces in sequences.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.fill({7: 1, 5: 1, 3: 2}, 13) == {7: 1, 3: 2}
    assert len(packing.packing_plan({}, 8)) == 0


def test_elias_fano_round_trip():
    for step in (1, 2, 500, 100_000):
        values = np.cumsum(np.random.default_rng(step).integers(0, step, 700))
        data = io.BytesIO()
        token_store.EliasFano.encode(values).write(data)
        data.seek(0)
        found = token_store.EliasFano.read(data)
        assert found.all().tolist() == values.tolist() == [found[i] for i in range(700)]


def test_token_files_round_trip(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(9, "the end"), (2, "a b"), (4, None), (None, "x"), (2, "a b")], DOCS)
    files = token_store.write_token_files(spark, docs, tokenizer, file_tokens=3)
    found = sorted(token_store.read_token_files(*files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 2, 2, 4, 9]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert bytes(found[3].ids) == bytes(4)


def test_warc_round_trip(spark):
    rows = [(3, "http://a/ü\n", "<p>x</p>"), (1, None, "<p>x</p>"), (2, "http://b", None), (5, "http://c", ""), (6, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(*warc.write_archives(spark, pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 5: ("revisit", 2), 6: ("response", None)
    }
    assert bytes(found[6].payload).decode() == "é" and found[3].payload_bytes == 8
    assert found[3].payload_digest == found[1].payload_digest == warc.digest(b"<p>x</p>")


def test_benchmark_in_blocks_equals_one_block(spark, monkeypatch):
    items = spark.createDataFrame([(1, "a b c d"), (2, "c d e f g"), (3, None), (None, "zz")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "x A b, c d e f y"), (2, None), (3, ""), (4, "zz")], DOCS)

    def hits():
        return sorted(map(tuple, decontamination.with_benchmark_hits(spark, docs, items, window=4).select("doc_id", "hits").collect()))

    whole = hits()
    assert whole[0][1].items == ["1", "2"] and whole[0][1].rest == "x  y" and whole[3][1].n_hit == 1
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 2)
    assert hits() == whole


def test_one_document_of_every_group_stays_where_ids_repeat(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(400)) for letter in "abcd")
    rows = [(7, a), (7, b), (7, c), (7, c), (3, b + " more"), (9, a), (None, d), (None, d), (None, c), (8, None), (8, "")]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    found = sorted(((r.doc_id, r.text) for r in kept if r.text), key=str)
    assert found == sorted([(3, b + " more"), (7, a), (7, c), (None, d)], key=str)
    assert [r.doc_id for r in kept if not r.text] == [8]


def test_pipeline_keeps_clean_documents_and_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("hits", F.lit(1)).withColumn("length", F.lit("x"))
    own = ["_measures", "_hits", "_KEY", "_copy"]
    docs = docs.withColumns({name: F.lit("own") for name in own})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert {v for row in kept.select(*own).distinct().collect() for v in row} == {"own"}
        assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    rows = [(1, "some words to pack " * 700), (2, None), (3, ""), (4, "short"), (4, "short"), (5, "other words " * 300)]
    documents = spark.createDataFrame(rows, DOCS)
    found = corpus_pipeline.sequence_packing(spark, documents, "").collect()
    sequences = {}
    for piece in found:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    whole = {(piece.doc_id, piece.doc_tokens) for piece in found}
    assert sum(n for i, n in whole) + 2 == sum(piece.length for piece in found)  # Document 4 has two tokens and a copy.
    assert {(2, 1), (3, 1), (4, 2)} <= whole
