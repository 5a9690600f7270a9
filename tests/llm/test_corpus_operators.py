"""Corpus operators against brute force, exact round trips and hand-worked cases on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import hash_ring, mixing, near_duplicates, packing, phrase_index, pivot_search, pseudonyms, site_lines, suffix_dedup, toxicity
from flowlens.llm.jobs import tokenizer_file

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty, very long and repeated texts, repeated rows, and clashing column names."""
    base = sentence(1, 120)
    rows = [
        (1, base, "a", 1), (2, base, "a", 1), (3, base + " tail", None, None), (4, None, "b", 2), (5, "", "b", 2), (5, "", "b", 2),
        (None, sentence(2, 90), "c", 3), (7, sentence(3, 40) + " " + base + " " + sentence(4, 50), "a", 1), (8, sentence(5, 40_000), "c", 9),
        (9, "one two", "b", 1), (10, "ONE, two!", "b", 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(3)


def test_ring_gives_gapless_equal_shards_and_moves_little(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    small, grown = (hash_ring.shard_rows(ids, "doc_id", n).toPandas() for n in (16, 17))
    sizes = small.groupby("shard").size()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    for _, slots in small.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    both = small.merge(grown, on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.2


def test_ring_overflow_goes_clockwise():
    places, owners = hash_ring.ring_owners(4, 8, 256)
    plan = hash_ring.plan_loads({places[0]: 100}, 4, 8, 256)
    order = list(dict.fromkeys(owners))
    assert [shard for _, _, _, shard, _ in plan] == order and sum(last - first + 1 for _, first, last, _, _ in plan) == 100


def test_ring_keeps_odd_rows(spark, odd_docs):
    placed = hash_ring.shard_rows(odd_docs, "doc_id", 3)
    assert placed.count() == 11 and placed.columns == [*odd_docs.columns, "shard", "slot"]
    assert hash_ring.shard_rows(odd_docs.limit(0), "doc_id", 3).count() == 0


def brute_targets(sizes, share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def test_source_targets_match_repeated_resharing(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 0, "é": 90, None: 200}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_mix_follows_its_plan_and_is_stable(spark):
    docs = spark.createDataFrame([(i, sentence(i, 5 + i % 7), "abc"[i % 3], i) for i in range(600)], "doc_id long, text string, source string, rate int")
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    mixed = Counter(r.doc_id for r in mixing.mix(docs).select("doc_id").collect())
    assert mixed == Counter({i: r.copies for i, r in plan.items() if r.copies}) and max(mixed.values()) <= 2
    for source in range(3):
        rows = [r for i, r in plan.items() if i % 3 == source]
        assert sum(r.size * r.copies for r in rows) == pytest.approx(rows[0].target, rel=0.15)


def test_small_sources_come_near_their_targets(spark):
    docs = [(100 * s + i, sentence(i + s, 20 + (7 * i) % 60), f"source {s:02}") for s in range(30) for i in range(20)]
    plan = mixing.plan_mix(spark.createDataFrame(docs, "doc_id int, text string, source string"))
    words = defaultdict(list)
    for r in plan.collect():
        words[r.doc_id // 100].append((r.target, r.size * r.copies))
    assert all(sum(n for _, n in rows) == pytest.approx(rows[0][0], rel=0.1) for rows in words.values())


def test_mix_of_odd_and_empty_tables(odd_docs):
    assert mixing.plan_mix(odd_docs).count() == 11
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_site_lines(spark):
    pages = spark.createDataFrame(
        [(i, "x.example", ["menu", f"story {i}", "menu"]) for i in range(30)] + [(90, None, ["menu"]), (91, "y.example", None), (92, "y.example", [])],
        "page_id int, host string, lines array<string>")
    got = {r.page_id: (r.lines, r.n_lines, r.n_dropped) for r in site_lines.drop_site_boilerplate(pages).collect()}
    assert got[3] == (["story 3"], 3, 2) and got[90] == (["menu"], 1, 0) and got[91] == ([], 0, 0) and len(got) == 33


def test_site_lines_of_two_pages(spark):
    pages = spark.createDataFrame([(1, "x.example", ["one", "footer"]), (2, "x.example", ["two", "footer"]), (3, "y.example", ["only"])], "page_id int, host string, lines array<string>")
    assert {r.page_id: r.lines for r in site_lines.drop_site_boilerplate(pages).collect()} == {1: ["one"], 2: ["two"], 3: ["only"]}


def test_visible_lines_and_hosts(spark):
    html = "<html><script>if (a<b) x()</script><style>p{}</style><p>One </p><!-- no --><b>two</b>\nthree</html>"
    row = spark.range(1).select(site_lines.visible_lines(F.lit(html)).alias("l"), site_lines.host_of(F.lit("HTTP://me@A.Example:80/x?y")).alias("h"),
                                site_lines.host_of(F.lit("nothing")).alias("n")).first()
    assert row.l == ["One", "two", "three"] and row.h == "a.example" and row.n is None


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up numbers and addresses.
    rows = [(1, "pay 4539578763621486 or 4539-5787-6362-1486."), (2, "card 4539 5787 6362 1486, not 4539578763621487"), (3, "call +1 (555) 555-0100 or 555-555-0100"),
            (4, "10.0.0.1 and 300.1.1.1"), (5, "born 1987-03-01, 2024-02-29; 1987-02-30"), (6, "jo.99@mail.example.com"), (7, None), (8, ""), (9, "year 1987, 12 eggs")]
    got = {r.id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "id int, text string"), "key").collect()}
    card = re.search(r"\d{16}", got[1].text)[0]
    assert luhn(card) and card != "4539578763621486"
    assert got[1].text.endswith("-".join(re.findall("....", card)) + ".") and " ".join(re.findall("....", card)) in got[2].text
    assert got[2].text.endswith("not 4539578763621487") and got[2].n_replaced == 1
    assert re.fullmatch(r"call \+\d \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4}", got[3].text)
    assert got[4].text.endswith("300.1.1.1") and not got[4].text.startswith("10.0.0.1 ")
    assert re.fullmatch(r"born 19\d\d-\d\d-\d\d, 20\d\d-\d\d-\d\d; 1987-02-30", got[5].text) and got[5].n_replaced == 2
    assert re.fullmatch(r"[a-z]{2}\.\d\d@mail\.example\.com", got[6].text) and got[6].text != rows[5][1]
    assert (got[7].text, got[8].text, got[9].text) == (None, "", "year 1987, 12 eggs") and got[9].n_replaced == 0


def test_pseudonyms_of_neighbouring_values(spark):
    # Made-up numbers; each part in brackets is a personal value, the rest has to stay.
    marked = [
        "[123-45-6789] 2024", "[415-555-0100] [2024-01-15]", "[123-45-6789] [987-65-4321]", "[4539 5787 6362 1486] [10.0.0.1]",
        "[4539578763621486] 2024", "2024 [4539 5787 6362 1486]", "2024 [415-555-0100]", "[4539 5787 6362 1486] [4539-5787-6362-1486]",
        "[415-555-0100] [415-555-0101] [415 555 0102]", "[415-555-0100] [4539 5787 6362 1486]", "4539 5787 6362 1487",
        "[+1 415-555-0100] [10.0.0.1]", "[4539 5787 6362 1486] [123-45-6789]", "1 2 3 [4539578763621486] 5 6",
    ]
    rows = [(i, re.sub(r"[][]", "", m)) for i, m in enumerate(marked)]
    got = {r.id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "id int, text string"), "key").collect()}
    for i, m in enumerate(marked):
        parts = re.split(r"\[(.*?)\]", m)
        form = "".join(f"({re.sub('[0-9]+' if '.' in p else '[0-9]', lambda d: '[0-9]+' if '.' in p else '[0-9]', re.escape(p))})" if k % 2 else re.escape(p) for k, p in enumerate(parts))
        new = re.fullmatch(form, got[i].text)
        assert new and all(a != b for a, b in zip(new.groups(), parts[1::2])), (m, got[i].text)
        assert got[i].n_replaced == len(parts) // 2, (m, got[i].text)


def test_pseudonyms_of_written_dates_and_ibans(spark):
    # Made-up dates, and IBANs from public examples; the last IBAN has wrong check digits.
    texts = ["born 14.03.1985, 03/14/1985 or 1985-03-14", "on 3/4/1985.", "31.02.1985", "to DE89 3704 0044 0532 0130 00 2024", "GB29NWBK60161331926819", "DE88370400440532013000"]
    got = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "key").orderBy("id").collect()]
    day, month, year = re.match(r"born (\d\d)\.(\d\d)\.(19\d\d), ", got[0]).groups()
    assert got[0] == f"born {day}.{month}.{year}, {month}/{day}/{year} or {year}-{month}-{day}" and got[0] != texts[0]
    assert re.fullmatch(r"on \d\d?/\d\d?/19\d\d\.", got[1]) and got[1] != texts[1]
    assert (got[2], got[5]) == (texts[2], texts[5])
    for new, old, form in ((got[3], texts[3], r"to (DE\d\d(?: \d{4}){4} \d\d) 2024"), (got[4], texts[4], r"(GB\d\dNWBK\d{14})")):
        code = re.fullmatch(form, new)[1].replace(" ", "")
        assert new != old and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    days = spark.range(36524).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    both = days.select(F.date_format("d", "MM/dd/yyyy").alias("t")).union(days.where("day(d) > 12").select(F.date_format("d", "dd/MM/yyyy")))
    assert both.select(pseudonyms.pseudonym(F.col("t"), "k").alias("p")).intersect(both).count() == both.count()


def test_digit_and_date_pseudonyms_are_permutations(spark):
    for width in (1, 3, 4):
        numbers = spark.range(10**width).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), width, "0"), "k").alias("p"))
        assert numbers.distinct().count() == 10**width and numbers.where(F.length("p") != width).count() == 0
    days = spark.range(36525).select(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("d"))
    moved = days.select(pseudonyms.pseudonym(F.col("d"), "k").alias("p"))
    assert moved.intersect(days).count() == 36525


def test_packing_round_trip():
    draw = np.random.default_rng(1)
    docs = [(i, draw.integers(0, 99, int(n)).astype(np.uint32)) for i, n in enumerate(draw.lognormal(4, 1, 800) + 1)]
    back = defaultdict(dict)
    rows = list(packing.pack_documents(docs, 128, 99))
    for row in rows:
        for j, (doc, at) in enumerate(zip(row["doc_ids"], row["doc_offsets"])):
            first, end = row["cu_seqlens"][j: j + 2]
            back[doc][at] = row["ids"][first:end]
            assert row["positions"][first:end].tolist() == list(range(end - first))
    assert all((np.concatenate([part for _, part in sorted(back[i].items())]) == tokens).all() for i, tokens in docs)
    assert len(rows) <= sum(len(t) for _, t in docs) / 128 * 1.02 + 1


def test_packing_is_best_fit_decreasing():
    draw = random.Random(2)
    for _ in range(30):
        lengths = np.array([draw.randint(1, 20) for _ in range(40)])
        rooms = []
        for n in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
            if fits:
                rooms[min(fits)[1]] -= n
            else:
                rooms.append(20 - n)
        assert sorted(20 - lengths[row].sum() for row in packing.pack_lengths(lengths, 20)) == sorted(rooms)


def test_packed_texts_decode(spark, odd_docs, tmp_path):
    import base64

    vocabulary = tmp_path / "bytes.tiktoken"
    vocabulary.write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    rows = packing.pack_tokens(odd_docs.where("doc_id IN (1, 2, 4, 5)"), str(vocabulary), row_tokens=256).collect()
    found = defaultdict(dict)
    for number, row in enumerate(rows):
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 256
        for j, (doc, at) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            found[doc][at, number, j] = ids[row.cu_seqlens[j]: row.cu_seqlens[j + 1]].tolist()
    assert bytes(sum((p for _, p in sorted(found[1].items())), [])[:-1]).decode() == sentence(1, 120)
    assert found[4] and set(map(tuple, found[4].values())) == {(256,)} and len(found[5]) == 2


def test_benchmark_passages_match_brute_force(spark):
    items = [("b1", sentence(50, 30)), ("b2", "kam lin"), ("b3", sentence(51, 12)), ("b4", ""), ("b5", None), ("b1", sentence(52, 11))]
    cut = sentence(50, 30).split()
    docs = [(1, sentence(60, 50) + " " + " ".join(cut[3:20]).upper() + "; " + sentence(61, 9)), (2, "kam, LIN kam"), (3, "kam"), (4, None), (5, ""),
            (6, sentence(51, 12) + " " + sentence(52, 11)), (7, " ".join(cut[:9])), (8, " ".join(cut[:5] + ["new"] + cut[5:12]))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i: i + 10])].add(name)
    tables = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    for block_chars in (10_000, 80):
        got = {r.doc_id: r for r in phrase_index.find_benchmark(*tables, block_chars=block_chars).collect()}
        for doc, text in docs:
            w, hit, names = words(text), set(), set()
            for window, owners in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i: i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        names |= owners
            assert (got[doc].n_words, got[doc].n_hit, got[doc]["items"]) == (len(w), len(hit), sorted(names))
        assert got[8].n_hit == 0 and got[8].near_items == ["b1"]


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 1, 6).round(1).tolist()) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 480)]  # many equal vectors, and so ties
    odd = [(900, None), (950, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1000, [float("nan")] * 6), (1050, [float("inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, 0, 0.5) for i, v in rows + odd], "vec_id long, embedding array<double>, rank int, score double")
    got = sorted(map(tuple, pivot_search.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()))
    ids, whole = np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    want = []
    for q in range(0, 480, 50):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(q, n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    assert got == sorted(want)
    assert pivot_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_suffix_ranks():
    draw = np.random.default_rng(4)
    for n in (1, 2, 3, 4, 8, 50, 200):
        for letters in (1, 2, 30):
            text = draw.integers(1, letters + 1, n)
            order = sorted(range(n), key=lambda i: text[i:].tolist())
            assert (suffix_dedup.suffix_ranks(text, n) == np.argsort(order) + 1).all()


@pytest.mark.parametrize("block_pieces, frequent_runs", [(1000, 5000), (1, 5000), (1000, 2), (1, 1)])
def test_repeats_match_brute_force(spark, odd_docs, monkeypatch, block_pieces, frequent_runs):
    monkeypatch.setattr(suffix_dedup, "BLOCK_PIECES", block_pieces)
    monkeypatch.setattr(suffix_dedup, "FREQUENT_RUNS", frequent_runs)
    extra = spark.createDataFrame([(20, "na " * 300, None, None), (21, sentence(1, 120)[7:500] + "é" * 300, "a", 1)], odd_docs.schema)
    docs = odd_docs.union(extra).where("doc_id IS NOT NULL AND doc_id <> 8")
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(data[i: i + 400] for _, data in rows for i in range(len(data) - 399))
    want = []
    for doc, data in rows:
        gone = set()
        for i in range(len(data) - 399):
            if seen[data[i: i + 400]] > 1:
                gone |= set(range(i, i + 400))
        spans = sum(i not in gone for i in (x - 1 for x in gone))
        want.append((doc, spans, hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()))
    got = [(r.doc_id, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want) and any(n for _, n, _ in want)


def test_repeats_in_an_empty_table(odd_docs):
    assert suffix_dedup.remove_repeats(odd_docs.limit(0)).count() == 0


def test_near_duplicate_classes(spark, odd_docs):
    words = sentence(70, 300).split()
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    more = spark.createDataFrame([(30 + i, changed(10 * i), "a", 1) for i in range(12)] + [(60, sentence(71, 300), "a", 1)], odd_docs.schema)
    classes = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.label_near_duplicates(odd_docs.union(more)).collect()}
    assert {classes[i] for i in range(30, 42)} == {(30, 12)}
    assert {classes[i] for i in (1, 2, 3)} == {(1, 3)} and classes[9] == classes[10] == (9, 2)
    assert classes[60] == (60, 1) and classes[4] == (4, 1) and classes[5] == (5, 2) and classes[7] == (7, 1)
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(odd_docs.union(more)).select("doc_id").collect()]
    assert sorted(kept, key=lambda x: (x is None, x)) == [1, 4, 5, 7, 8, 9, 30, 60, None]
    assert near_duplicates.label_near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed, version", [(7340, 22), (11494, 21)])
def test_similar_texts_meet_only_beside_a_stranger(spark, seed, version):
    """The one bucket of the first two texts is led by the third, which is like neither."""
    def variant(version, step):
        return " ".join(f"w{seed}x{i}" + (f"v{version}" if step and i % step == step // 2 else "") for i in range(150))

    docs = spark.createDataFrame([(1, variant(0, 0)), (2, variant(1, 16)), (3, variant(version, 9))], "doc_id int, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.label_near_duplicates(docs, threshold=0.5).collect()}
    assert classes == {1: 1, 2: 1, 3: 3}


def test_signatures_estimate_similarity():
    words = sentence(80, 400).split()
    texts = [" ".join(words).encode(), " ".join(words[:330] + sentence(81, 70).split()).encode(), b"na na na na na na na na"]
    owner, shingle, count = near_duplicates.shingles(texts)
    assert count[owner == 2].tolist() == [4]
    signs = near_duplicates.signatures(owner, shingle, count, 3)
    stored = [(shingle[owner == i] << np.uint64(20)) | count[owner == i].astype(np.uint64) for i in range(3)]
    exact = near_duplicates.similarity(stored[0], stored[1])
    sets = [{tuple(t.split()[i: i + 5]) for i in range(396)} for t in texts[:2]]
    assert exact == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]), abs=0.02)
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.2


def test_weighted_similarity_follows_its_definition():
    draw = random.Random(5)
    for _ in range(20):
        a, b = ({k: draw.randint(1, 5) for k in draw.sample(range(1, 30), 12)} for _ in range(2))
        want = sum(1 / sum(max(a.get(q, 0) / a[k], b.get(q, 0) / b[k]) for q in a | b) for k in a.keys() & b.keys())
        stored = [np.array(sorted((k << 20) | n for k, n in x.items()), np.uint64) for x in (a, b)]
        assert near_duplicates.similarity(*stored) == pytest.approx(want)


def test_toxicity_on_unseen_misspellings(spark):
    # Invented insults: each toxic text has some forms of them, and held-out texts have forms never trained on.
    def text(i, endings):
        words = sentence(i, 80).split()
        if i % 2:
            for at in range(0, 80, 20):
                words[at] = "zorgblat" + endings[(i + at) % len(endings)]
        return " ".join(words)

    train = [(i, text(i, ["s", "en", "ig"]), i % 2) for i in range(400)]
    rows = spark.createDataFrame(train, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    held = [(i, text(i, ["ig", "s"]), "x") for i in range(1000, 1100)] + [(i, text(i, ["ox", "um"]), "x") for i in range(1100, 1200)]
    held += [(5000, None, "x"), (5001, "", "x")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(held, "doc_id int, text string, score string"), model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(1000, 1100)]) > 0.95
    assert min(got[i] for i in range(1101, 1200, 2)) > 10 * max(got[i] for i in range(1100, 1200, 2))
    assert got[5000] == got[5001]


def test_toxicity_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labels))
    assert scored.count() == 11 and scored.agg(F.max("score")).first()[0] < 0.01


def test_very_long_runs_finish(spark):
    # Made-up texts: a million blanks, line breaks and letters, and an address after them.
    runs = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "Qx7" * 300_000]
    docs = spark.createDataFrame([(i, f"{run} anna@mail.example 10.1.2.3") for i, run in enumerate(runs)], "doc_id long, text string")
    rows = packing.pack_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert {doc for r in rows for doc in r.doc_ids} == {0, 1, 2}
    replaced = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "k").collect()}
    assert all(replaced[i].startswith(run) and "anna" not in replaced[i] for i, run in enumerate(runs))
