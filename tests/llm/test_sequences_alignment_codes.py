"""Packed sequences, aligned tokenisers and compressed vectors against brute force on small rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import byte_pairs, metric_tree, sequences, token_alignment, vector_codes
from flowlens.llm.jobs import align_tokenizers, compress_vectors, pack_sequences, tokenizer_file

WORDS = ["the", "Quick", "naïve", "über", "日本語", "don't", "12345", "\n\n", "  ", "e-mail@x.example", "\t", "ß", "👍🏽", "<s>", "<0x41>"]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty, repeated and very long texts, special tokens' strings, and runs of a million blanks and line breaks."""
    rows = [(i, prose(i, 3 + i % 50)) for i in range(60)]
    rows += [(60, None), (61, ""), (62, prose(1, 9)), (62, prose(1, 9)), (None, "no id"), (63, prose(5, 30_000)), (64, " " * 1_000_000 + "end"),
             (65, "a" + "\n" * 1_000_000), (66, "x" * 50_000), (67, "a <|endoftext|> b"), (68, "its own sign ▁ for blanks"), (69, "\0")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like those of the results come along."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], "doc_id long, text string, length int, groups string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_encoder_gives_the_ids_of_the_vocabulary(tokenizer, texts):
    ranks, special = byte_pairs.load_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    assert ranks == byte_pairs.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoder = byte_pairs.Encoder(ranks, special)
    blanks = "".join(random.Random(4).choice(" \n\t\r ") for _ in range(30_000))
    for text in [t for _, t in texts if t] + [f"a{blanks}b", blanks, f"{blanks}<|endoftext|>{blanks} c"]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_first_fit_takes_the_first_sequence_with_room():
    pieces = [sequences.Piece(i, 0, n) for i, n in enumerate([6, 5, 4, 4, 1])]
    assert [[p.length for p in s] for s in sequences.first_fit_decreasing(pieces, 10)] == [[6, 4], [5, 4, 1]]
    draw = random.Random(1)
    lengths = sorted((draw.randint(1, 50) for _ in range(300)), reverse=True)
    used = []
    for n in lengths:
        at = next((i for i, u in enumerate(used) if u + n <= 50), len(used))
        used[at:at + 1] = [(used[at] if at < len(used) else 0) + n]
    packed = sequences.first_fit_decreasing([sequences.Piece(i, 0, n) for i, n in enumerate(lengths)], 50)
    assert [sum(p.length for p in s) for s in packed] == used


def test_groups_hold_every_token_once_without_padding():
    draw = random.Random(2)
    for count in (0, 1, 2, 30, 400):
        lengths = [draw.choice([1, 3, 64, draw.randint(1, 63), draw.randint(65, 700)]) for _ in range(count)]
        packed = sequences.pack_group(lengths, 64)
        sizes = [sum(p.length for p in s) for s in packed]
        assert all(n & (n - 1) == 0 and 0 < n <= 64 for n in sizes) and sum(n < 64 for n in sizes) <= 6
        tokens = Counter((p.doc, at) for s in packed for p in s for at in range(p.start, p.start + p.length))
        assert tokens == Counter((doc, at) for doc, n in enumerate(lengths) for at in range(n))


def test_sequences_restore_the_documents(docs, texts, tokenizer):
    rows = sequences.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), size=256).collect()
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in texts)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.length * 4 == len(r.ids)
    for i, ids in want:
        if want[i, ids] == 1:
            pieces = sorted(by_doc[i], key=lambda r: r.start)
            assert b"".join(r.ids for r in pieces) == np.array(ids, "<u4").tobytes() and {r.doc_tokens for r in pieces} == {len(ids)}
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] in {1 << n for n in range(9)}


def test_common_ranks():
    draw = random.Random(3)
    for _ in range(200):
        a, b = (sorted(draw.sample(range(200), draw.randint(1, 150))) for _ in range(2))
        both = sorted(set(a) & set(b))
        assert token_alignment.common_ranks(a, b) == ([a.index(x) for x in both], [b.index(x) for x in both])


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 5, 40), draw.integers(0, 5, 50)
    in_a, in_b = np.array([1, 20, 3, 16]), np.array([2, 30, 1, 17])
    link_by_link = token_alignment.link_pairs(a, b, in_a, in_b)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 10)
    for one, other in zip(link_by_link, token_alignment.link_pairs(a, b, in_a, in_b)):
        assert one.tolist() == other.tolist()


def brute_groups(text, tokenizer, model):
    """Groups of ids between the byte offsets where both tokenisers end."""
    if not text:
        return []
    letters = byte_pairs._byte_letters()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
    groups = defaultdict(lambda: ([], []))
    cuts = np.intersect1d(ends_a, ends_b)
    for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
        for i, cut in zip(ids, np.searchsorted(cuts, ends)):
            groups[cut][side].append(i)
    return [groups[cut] for cut in range(len(cuts))]


def test_alignment_matches_brute_force(spark, docs, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer, path = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), tokenizer_file("piece_bpe_32k.model")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = [(i, brute_groups(t, tokenizer, model)) for i, t in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in want]
    counts, best = Counter(pair for one in links for pair in one), Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    expected = Counter(
        (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(one.values()),
         sum(n for pair, n in one.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in one.items()),
         ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))
        for (i, groups), one in zip(want, links))
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), path)
    for most in (1_000_000, 0):  # sent to all executors, and joined by a shuffle
        got = token_alignment.weigh_links(aligned, most).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
        assert Counter(map(tuple, got.collect())) == expected
    assert token_alignment.weigh_links(aligned.limit(0)).count() == 0


def brute_codes(v, parts, entries, rounds):
    v = v.reshape(len(v), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((v[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for k in range(books.shape[1]):
                if (codes[:, p] == k).any():
                    books[p, k] = v[codes[:, p] == k, p].sum(0) // (codes[:, p] == k).sum()
    codes = nearest()
    return codes, sum(((v[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts)), books


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies", "small numbers"])
def test_tree_search_equals_brute_force(kind):
    draw = np.random.default_rng(5)
    points = draw.normal(0, 900, (3000, 4))
    if kind == "clustered":
        points = points[:20][draw.integers(0, 20, 3000)] + draw.normal(0, 5, (3000, 4))
    elif kind == "copies":
        points[500:] = points[0]
    elif kind == "small numbers":  # many ties
        points = points / 900
    points = np.floor(points).astype(np.int64)
    tree, entries = metric_tree.build_tree(points), points[:16]
    total, count, owner = metric_tree.nearest_entries(tree, entries)
    want = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
    assert (owner == want[tree.order]).all() and (count == np.bincount(want, minlength=16)).all()
    assert (total == [points[want == k].sum(0) for k in range(16)]).all() and sorted(tree.order) == list(range(3000))
    if kind == "clustered":  # whole balls are owned, so few leaves are looked into
        assert len(tree.first) > 30


def test_codes_match_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(0, 0.2, 16).tolist(), i % 3 or None, 1) for i in range(400)]
    rows += [(401, rows[3][1], 1, 1), (401, rows[3][1], 1, 1), (402, None, 1, 1), (403, [float("nan")] + [0.0] * 15, 1, 1), (404, [None] + [0.0] * 15, 1, 1),
             (405, [float("inf")] + [0.0] * 15, 1, 1), (None, [0.5] * 16, 2, 1), (406, [0.1] * 9, 2, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error int").repartition(5)
    got, books = vector_codes.compress_vectors(table, keep=("label",), rounds=3)
    kept = rows[:402] + rows[406:]
    v = np.array([np.floor(np.array(r[1] + [0.0] * (16 - len(r[1]))) * 4096) for r in kept]).astype(np.int64)
    codes, errors, want_books = brute_codes(v, 8, 16, 3)
    assert (books == want_books).all()
    assert Counter((r.vec_id, r.label, bytes(r.codes), r.error) for r in got.collect()) == Counter(
        (r[0], r[2], bytes(c.astype(np.uint8)), e) for r, c, e in zip(kept, codes, errors))


def test_codes_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0] * 8), (1, [0.0] * 8), (3, [])], "vec_id long, embedding array<float>")
    got, books = vector_codes.compress_vectors(table)
    assert books.shape == (8, 3, 1) and {r.vec_id: bytes(r.codes)[0] for r in got.collect()}[2] == 1
    got, books = vector_codes.compress_vectors(table.limit(0))
    assert got.count() == 0 and books.size == 0


def test_jobs_over_the_given_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_sequences(spark, folder).agg(F.countDistinct("doc_id"), F.sum("length"), F.sum(F.when(F.col("start") == 0, F.col("doc_tokens")))).first()
    assert packed[0] == docs.select("doc_id").distinct().count() and packed[1] == packed[2]
    aligned = align_tokenizers(spark, folder)
    assert aligned.count() == docs.count() and aligned.where("n_best > n_links or (n_a = 0) != (groups_sha256 = '')").count() == 0
    compressed = compress_vectors(spark, folder).collect()
    vectors = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors.sort(key=lambda r: r.vec_id)
    codes, errors, books = brute_codes(np.floor(np.array([r.embedding for r in vectors], np.float64) * 4096).astype(np.int64), 8, 16, 6)
    by_label = Counter()
    for r, e in zip(vectors, errors):
        by_label[r.label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {tuple(r) for r in compressed} == {(r.vec_id, bytes(c.astype(np.uint8)).hex(), e, by_label[r.label], digest) for r, c, e in zip(vectors, codes, errors)}
    piece = pack_sequences(spark, folder).where("start = 0 and doc_tokens = 1").first()
    assert piece is None or piece.ids_crc32 == zlib.crc32(bytes(4))
