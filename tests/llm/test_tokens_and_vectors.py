"""Token counts, tokenizer alignment and vector codes against plain versions. All texts and vectors are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import alignment, recent, token_counts, vector_codes

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SNIPPETS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'", "23", "é", "中文", "ऀ", "\U0003fc3d", "\x1c", "　", "<|endoftext|>", "the", "...", "😀"]


def _texts(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices(SNIPPETS, k=draw.randrange(12))) for _ in range(count)]


def test_token_counts_equal_the_library():
    library, counter = Tokenizer.from_file(BYTE_LEVEL), token_counts.TokenCounter(BYTE_LEVEL)
    counter.words.room, count = 50, counter.count
    texts = [*_texts(1, 5000), "中文" * 20_000 + " " * 30_000 + "a" * 30_000]
    assert [count(text) for text in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_memory_of_words_is_bounded():
    words = recent.Recent(len, room=10)
    assert [words["x" * (i % 40)] for i in range(400)] == [i % 40 for i in range(400)]
    assert len(words) <= 10 and len(words.older) <= 10 and max(map(len, words)) <= recent.MOST_CHARACTERS


def test_token_count_of_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "the end"), (3, "the end")], "doc_id long, text string")
    found = rows.select("doc_id", token_counts.token_count(F.col("text"), BYTE_LEVEL)).collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert rows.limit(0).select(token_counts.token_count(F.col("text"), BYTE_LEVEL)).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _dense(matrix, width):
    full = np.zeros((len(matrix.starts) - 1, width), dtype=int)
    for i, (start, end) in enumerate(zip(matrix.starts, matrix.starts[1:])):
        full[i, matrix.columns[start:end]] = 1
    return full


def test_sparse_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "ROWS_PER_BLOCK", 3)
    draw = np.random.default_rng(5)
    a = draw.integers(1, 5, 20)
    cuts = np.sort(draw.choice(np.arange(1, a.sum()), 12, replace=False))
    b = np.diff([0, *cuts, a.sum()])
    left, right = alignment.bytes_of_tokens(a), alignment.tokens_of_bytes(b)
    product = np.zeros((len(a), len(b)), dtype=int)
    for rows, columns, values in alignment.row_products(left, right):
        product[rows, columns] = values
    assert (product == _dense(left, a.sum()) @ _dense(right, len(b))).all()


def _aligned(texts):
    """The plain version: two pointers over the tokens of each text."""
    library, model = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    sizes = alignment.Tokenizers(BYTE_LEVEL, PIECES)
    documents, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        links, groups, i, j = [], [([], [])], 0, 0
        a_ends, b_ends = (np.cumsum([len(v.tokens[t]) for t in ids]) for v, ids in ((sizes.a, a), (sizes.b, b)))
        if "▁" in (text or ""):
            a = b = []  # This character comes back as a space.
        while i < len(a):
            links.append((a[i], b[j]))
            first, second = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
            if first:
                groups[-1][0].append(a[i])
            if second:
                groups[-1][1].append(b[j])
            if first and second:
                groups.append(([], []))
            i, j = i + first, j + second
        documents.append((len(a), len(b), groups[:-1], links))
        counts.update(set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for n_a, n_b, groups, links in documents:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        shared = sum(len(a) * len(b) for a, b in groups)
        scores = sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links)
        yield n_a, n_b, len(groups), len(links), shared, digest, *scores


def test_alignment_equals_two_pointers(spark, monkeypatch):
    texts = [None, "", *_texts(2, 300), "don't stop", "don't stop", "x▁y", "antidisestablishmentarianism 12345"]
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, chunk int").repartition(3)
    found, pairs = alignment.align_tokenizers(spark, documents, BYTE_LEVEL, PIECES)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == list(_aligned(texts))
    assert pairs.where("best").select("a_id").distinct().count() == pairs.select("a_id").distinct().count()
    assert alignment.align_tokenizers(spark, documents.limit(0), BYTE_LEVEL, PIECES)[0].count() == 0


def test_links_within_groups_are_those_counted():
    aligned = alignment.Alignment(alignment.Tokenizers(BYTE_LEVEL, PIECES), [t for t in _texts(3, 50)])
    assert sum(len(rows) for rows, _ in aligned.shared_groups()) == aligned.shared_group_counts().sum()


def test_grid_finds_the_nearest_entry():
    draw = np.random.default_rng(6)
    for width, spread in ((1, 5), (3, 40), (8, 3000), (20, 1 << 25)):
        entries, parts = draw.integers(-spread, spread, (9, width)), draw.integers(-spread, spread, (400, width))
        entries[5] = entries[2]  # A tie goes to the first.
        distances = ((parts[:, None] - entries) ** 2).sum(2)
        found, errors = vector_codes.GridBook(entries).nearest(parts)
        assert (found == distances.argmin(1)).all() and (errors == distances.min(1)).all()


def test_vector_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(7)
    vectors = [list(map(float, v)) for v in draw.normal(size=(60, 4)).astype(np.float32)]
    odd = [(None, vectors[0]), (3, vectors[9]), (70, None), (71, [1.0, None, 1.0, 1.0]), (72, [float("nan")] * 4), (73, [float("inf")] * 4), (74, [1.0])]
    rows = [*enumerate(vectors), *odd]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, vector string")
    coded, books = vector_codes.compress_vectors(spark, table, parts=2, entries=5, rounds=3)
    whole = [(i, np.floor(np.array(v) * 4096).astype(int)) for i, v in rows[:62]]
    parts = np.array([v for _, v in whole]).reshape(-1, 2, 2)
    starts = [min(tuple(v) for i, v in whole if i == k) for k in range(5)]
    plain = np.array(starts).reshape(5, 2, 2).swapaxes(0, 1)
    for _ in range(3):
        nearest = ((parts[:, :, None] - plain) ** 2).sum(3).argmin(2)
        for p in range(2):
            for k in set(nearest[:, p].tolist()):
                members = parts[nearest[:, p] == k, p]
                plain[p, k] = members.sum(0) // len(members)
    distances = ((parts[:, :, None] - plain) ** 2).sum(3)
    expected = [(i, bytes(c), e) for (i, _), c, e in zip(whole, distances.argmin(2).tolist(), distances.min(2).sum(1).tolist())]
    assert (books == plain).all()
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in coded.collect()), key=str) == sorted(expected, key=str)
    assert vector_codes.compress_vectors(spark, table.limit(0))[0].count() == 0
