"""Corpus operators against plain versions of what they compute, on small rows made up for these tests."""

import collections
import hashlib
import itertools
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import (components, fingerprints, license_scan, line_dedup, mixing, near_duplicates, packing, repeated_spans,
                           toxicity, vector_links, warc)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = {c: c + 32 for c in range(65, 91)}


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Copies, edited copies, shared passages, ties, repeated rows, nulls and texts without words."""
    base, passage = prose(1, 300), prose(2, 60)
    edited = base.replace("w1 ", "changed ", 1)
    rows = [(1, base), (2, base), (3, edited), (4, prose(3, 50) + " " + passage), (5, passage + "\n" + prose(4, 80)),
            (6, None), (7, ""), (8, "  \n\t "), (9, "one"), (10, "one"), (11, "Zwölf Wörter über Ähnliches"), (12, "a" * 1500),
            (13, base), (13, base), (14, prose(5, 20000)), (15, prose(5, 20000)[5000:])]
    return rows


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text, width):
    words = words_of(text)
    if len(words) >= width:
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
    return {tuple(words)} if words else set()


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_find_the_smallest_id(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(n, n + 1) for n in range(300, 340)] + [(5, 5)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert all(found.get(n, n) == c for n, c in expected.items())


def test_near_duplicates_equal_all_pairs(spark, odd_rows):
    rows = odd_rows + [(100 + n, " ".join(w for k, w in enumerate(prose(9, 120).split()) if k % 37 != n)) for n in range(20)]
    for width in (4, 5):
        sets = collections.defaultdict(set)
        for doc_id, text in rows:
            sets[doc_id] |= shingles(text, width)
        links = [(a, b) for a, b in itertools.combinations(sets, 2)
                 if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        expected = smallest_reachable(sets, links)
        found = near_duplicates.near_duplicate_classes(documents(spark, rows), width).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_only_compared_texts_are_shuffled(spark, tmp_path):
    """Rows that share an id stand for one document, and one without an id for none."""
    rows = [(1, prose(1, 60)), (2, prose(2, 60)), (2, prose(1, 60)), (3, prose(3, 60)), (4, None), (None, prose(1, 60))]
    documents(spark, rows + [(n, prose(n, 60)) for n in range(10, 400)]).write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(2, 1), (3, 1), (4, 1)], "a long, b long").coalesce(1).write.parquet(f"{tmp_path}/pairs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        found = near_duplicates.confirmed(spark.read.parquet(f"{tmp_path}/pairs"), spark.read.parquet(f"{tmp_path}/docs"), 4, 80)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(__doc" not in plan and "hashpartitioning(a" in plan
        assert {(r.a, r.b): r.linked for r in found.collect()} == {(2, 1): True, (3, 1): False, (4, 1): False}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_turn_follows_once_all_pairs_are_judged(spark, monkeypatch):
    """Texts in a chain are like their neighbours only, so most links aren't with a hub."""
    tables, stored = collections.defaultdict(list), near_duplicates.stored

    def noted(df, job):
        tables[job].append(df)
        return stored(df, job)

    monkeypatch.setattr(near_duplicates, "stored", noted)
    words = prose(7, 500, 10**6).split()
    chain = [(n, " ".join(words[20 * n:20 * n + 300])) for n in range(8)]
    found = near_duplicates.near_duplicate_classes(documents(spark, chain + [(50, prose(8, 300))]), 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {**{n: 0 for n in range(8)}, 50: 50}
    assert len(tables["open_bands"]) == len(tables["judged_links"]) - near_duplicates.HUB_TURNS > 0


def test_odd_sketches_estimate_high_similarity(spark):
    words = prose(1, 3000, 10**6).split()
    docs = documents(spark, [(0, " ".join(words)), (1, " ".join(words[150:])), (2, " ".join(words[:400])), (3, " ".join(words[20:400]))])
    features = near_duplicates.shingle_features(docs).select("doc_id", "n_shingles", *near_duplicates.sketch_columns())
    pair = features.alias("x").join(features.alias("y"), F.expr("x.doc_id < y.doc_id and x.doc_id div 2 = y.doc_id div 2"))
    got = [r[0] for r in near_duplicates.with_estimate(pair).select("estimate").collect()]
    assert sorted(got) == pytest.approx([0.95, 0.95], abs=0.02)


def test_repeated_spans_equal_a_set_of_seen_strings(spark, odd_rows):
    rows = sorted(set(odd_rows), key=lambda r: r[0])
    seen, expected = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[doc_id] = (len(data), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), kept)
    found = repeated_spans.removed_spans(documents(spark, odd_rows)).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) == expected[r.doc_id]


def test_a_passage_in_many_surroundings_is_named_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "RUNS_AT_ONCE", 7)
    passage = prose(7, 50)
    rows = [(n, f"{prose(100 + n, 40)} {passage} {prose(300 + n, 40)}") for n in range(60)]
    frame = repeated_spans.removed_spans(documents(spark, rows).repartition(5))
    found = {r.doc_id: bytes(r.kept_text).decode() for r in frame.collect()}
    assert found[0] == rows[0][1] and all(passage not in found[n] and len(found[n]) <= len(rows[n][1]) - len(passage) for n in range(1, 60))
    batch = repeated_spans._single_strings([5, 5, 5], [1, 2, 2], [1, 1, 1], [b"a" * 100] * 3, 100)
    assert batch.column("repeat").to_pylist() == [False, True]


def test_a_document_given_twice_keeps_its_text(spark):
    rows = [(1, prose(5, 90)), (1, prose(5, 90)), (2, prose(6, 90))]
    for parts in (1, 3):
        found = repeated_spans.removed_spans(documents(spark, rows).repartition(parts)).collect()
        assert sorted((r.doc_id, bytes(r.kept_text).decode()) for r in found) == sorted(rows)
    short = documents(spark, [(n, "too short to lose anything, even if repeated") for n in range(9)]).coalesce(1)
    assert [r.n_removed for r in repeated_spans.removed_spans(short).collect()] == [0] * 9


def test_line_windows_lose_later_occurrences_only(spark):
    shared = "first line\nsecond line\n\nthird line\nfourth line"
    rows = [(2, f"own\n{shared}\nend"), (1, f"{shared}\nother"), (3, "first line\nsecond line\nelse"), (4, None), (5, ""), (6, shared), (6, shared)]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(spark, rows).withColumn("n_lines_before", F.lit(1))).collect()}
    assert found[1].n_removed == 0 and found[1].text == rows[1][1]
    assert (found[2].text, found[2].n_removed) == ("own\nend", 4)
    assert (found[3].text, found[4].text, found[5].text) == (rows[2][1], None, "")
    assert (found[6].text, found[6].n_lines, found[6].n_removed) == ("", 4, 4)


def test_long_passages_go_whatever_lines_they_fill(spark):
    one, two, three = prose(1, 60), prose(2, 35), prose(3, 35)
    rows = [(1, f"start\n{one}\nmiddle\n{two}\n{three}\nend"), (2, f"own\n{one} \nother"), (3, f"here\n{two}\n{three}\nthere"),
            (4, one), (5, f"{prose(4, 40)} {one} {prose(5, 40)}"), (6, "short text"), (7, "short text"), (8, " \n ")]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert [(found[n].text, found[n].n_removed) for n in (1, 2, 3, 4, 6, 7, 8)] == [
        (rows[0][1], 0), ("own\nother", 1), ("here\nthere", 2), ("", 1), ("short text", 0), ("", 1), (" \n ", 0)]
    left = found[5].text
    assert left.startswith(prose(4, 40)) and left.endswith(prose(5, 40)) and len(left.split()) < 110


def test_licenses_are_found_at_every_place(spark):
    texts = ["All Rights Reserved. CC-BY and cc by; cc\nby", "GNU General Public License", None, "", "cc",
             "licensed, as agreed, under the Apache License (version 2.0)", "cc by", "cc by", "ÉCC by"]
    found = license_scan.scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in found] == [
        (10, 4, 0, 8), (4, 1, 1, 1), (0, 0, None, None), (0, 0, None, None), (1, 0, None, None), (10, 0, None, None),
        (2, 1, 0, 0), (2, 1, 0, 0), (2, 0, None, None)]
    assert (found[0].base_labels, found[1].labels, found[5].labels, found[5].base_labels) == ("cc-by,reserved", "gpl", "apache-2.0", "")
    assert all(0 <= r.score <= 1 for r in found)
    twice = license_scan.scan_licenses(documents(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by")])).collect()
    assert [r.n_base for r in twice] == [1, 1, 1]


def test_short_notices_with_an_inserted_word_are_found(spark):
    texts = ["This work is hereby licensed under a Creative Commons Attribution", "Licensed under the said Apache License, Version 2.0",
             "under the apache, a license version", "2 0 version 2 license version apache license the apache under the licensed under"]
    found = license_scan.scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["creative-commons", "apache-2.0", "", ""]


def test_fingerprints_follow_the_next_document(spark, odd_rows):
    rows = list({r[0]: r for r in odd_rows}.values())
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, rows), parts=4).collect()}
    texts = [t or "" for _, t in rows]
    for (doc_id, _), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and r.near_next == (1 if shingles(text, 5) == shingles(after, 5) else pytest.approx(r.near_next))
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1


def test_likeness_is_near_that_of_whole_shingle_sets():
    """Texts that share from none to all of 3,000 words: within four standard deviations of the exact likeness."""
    import pyarrow as pa

    for shared in range(0, 3001, 500):
        one = prose(3, 3000, 10**6)
        other = " ".join(one.split()[:shared] + prose(4 + shared, 3000 - shared, 10**6).split())
        a, b = shingles(one, 5), shingles(other, 5)
        exact = len(a & b) / len(a | b)
        error = 4 * (exact * (1 - exact) * fingerprints.SCALE / len(a | b)) ** 0.5
        assert abs(fingerprints.likeness(*fingerprints.sketches(pa.array([one, other]))) - exact) <= error


def test_fingerprints_merge_and_estimate_containment():
    import pyarrow as pa

    long, other = prose(1, 20000, 10**6), prose(2, 3000, 10**6)
    part = " ".join(long.split()[4000:6000])
    whole, inside, apart, both = fingerprints.sketches(pa.array([long, part, other, long + "\n" + other]))
    assert fingerprints.containment(inside, whole) > 0.98 and fingerprints.containment(apart, whole) < 0.02
    assert len(np.setxor1d(fingerprints.merged(whole, apart), both)) <= 4  # the shingles across the seam
    assert (fingerprints.decoded(fingerprints.encoded(inside)) == inside).all()


def test_packing_cuts_places_and_reassembles(spark, odd_rows):
    docs = documents(spark, odd_rows)
    pieces = packing.token_pieces(docs, packing.vocabulary_path(), 64, with_ids=True)
    packed = packing.packed(pieces, 64).collect()
    by_sequence, by_document = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        assert len(r.ids) == r.length <= 64 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        by_sequence[r.sequence_id].append(r)
        by_document[r.doc_id].append(r)
    for rows in by_sequence.values():
        ends = list(itertools.accumulate(r.length for r in sorted(rows, key=lambda r: r.offset)))
        assert [r.offset for r in sorted(rows, key=lambda r: r.offset)] == [0, *ends[:-1]] and ends[-1] <= 64
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    for doc_id, text in odd_rows:
        if doc_id != 13:  # given twice
            rows = sorted(by_document[doc_id], key=lambda r: r.piece)
            assert [i for r in rows for i in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
            assert [r.length for r in rows[1:]] == [64] * (len(rows) - 1)
    assert len(by_document[13]) == 2 * len(by_document[1])


def test_special_tokens_spelled_out_get_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n", "<|endoftext"]
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    pieces = packing.token_pieces(documents(spark, enumerate(texts)), packing.vocabulary_path(), with_ids=True).collect()
    assert {r.doc_id: r.ids[:-1] for r in pieces} == {n: tokenizer.encode(t, add_special_tokens=False).ids for n, t in enumerate(texts)}


@pytest.mark.parametrize("unit", ["<script>", "<script", "<title>", "<!--", "<a ", "<p '", "<a href=", "</p", "<svg><title>"])
def test_pages_of_unclosed_tags_take_linear_time(unit):
    began = time.time()
    warc.derivatives_of({"record_id": "r", "target_uri": None, "date": None, "payload_digest": None, "block": unit * (1_000_000 // len(unit))})
    assert time.time() - began < 5


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(1, 1025, 30000), rng.geometric(0.004, 20000).clip(1, 1024), np.full(999, 400), np.array([], int)):
        histogram = np.bincount(lengths, minlength=1025)
        plan = packing.packing_plan(histogram)
        used = np.zeros(1025, int)
        for parts, count in plan:
            assert sum(parts) <= 1024 and count > 0
            np.add.at(used, list(parts), count)
        assert (used == histogram).all()
        sequences = sum(count for _, count in plan)
        least = -(-int(lengths.sum()) // 1024) if len(set(lengths.tolist())) > 1 else -(-len(lengths) // 2)
        assert sequences <= least * 1.01 + 2


def test_mixing_meets_targets(spark):
    rng = random.Random(1)
    rows = [(n, prose(n, rng.randrange(1, 60)), f"s{n % 5}" if n % 11 else None) for n in range(1500)] + [(2000, None, "empty"), (2001, "", "empty")]
    docs = documents(spark, rows)
    found = mixing.sampled_copies(mixing.sized(docs)).collect()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, itertools.cycle((5, 2, 1))))
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while True:  # share by weight, cap, and share the rest again
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    target |= {s: level * weight[s] for s in free}
    taken = collections.Counter()
    for r in found:
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 60 for s in order)
    mixed = collections.Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert mixed == collections.Counter({r.doc_id: r.copies for r in found if r.copies})


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [c + rng.normal(size=16) * s for c in centres for s in (0.05, 0.1, 0.2, 0.3) for _ in range(6)]
    vectors = [p.tolist() for p in points] + [points[0].tolist(), (7 * points[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(n, v) for n, v in enumerate(vectors + odd)]
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    expected = smallest_reachable(range(len(rows)), np.argwhere(close).tolist())
    assert close.sum() > 100 and len(found) == len(rows)
    for r in found:
        links = int(close[r.vec_id].sum()) if r.vec_id < len(vectors) else 0
        assert (r.n_links, r.component_id, r.kept) == (links, expected[r.vec_id], expected[r.vec_id] == r.vec_id)


def test_label_model_finds_voters_shares_without_labels():
    """Votes drawn from known shares: posteriors come close to those of the true model, and a voter's copies add nothing."""
    draw = np.random.default_rng(5)
    toxic = draw.random(4000) < 0.15
    if_toxic, if_clean = np.array([0.7, 0.6, 0.5, 0.4, 0.6]), np.array([0.02, 0.05, 0.03, 0.01, 0.1])
    votes = (draw.random((4000, 5)) < np.where(toxic[:, None], if_toxic, if_clean)).astype(np.float32)
    odds = np.log(0.15 / 0.85) + votes @ np.log(if_toxic / if_clean) + (1 - votes) @ np.log((1 - if_toxic) / (1 - if_clean))
    found = toxicity.posteriors_from_votes(votes)
    assert np.abs(found - 1 / (1 + np.exp(-odds))).mean() < 0.02
    assert ((found >= 0.5) == toxic).mean() > 0.96
    copied = toxicity.posteriors_from_votes(np.hstack([votes, votes[:, [4]], votes[:, [4]]]))
    assert np.abs(copied - found).max() < 0.05


def test_toxicity_generalises_to_held_out_documents(spark):
    """Insults are made-up words; half of the toxic documents use inflected forms of one."""
    rng = random.Random(4)
    rows, labels = [], []
    for n in range(1200):
        toxic = n % 6 == 0
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(40)]
        if toxic:
            words[5:5] = rng.sample(["zworm", "zclot"], 1) if n % 12 else [f"zgrumo{rng.choice('abcdef')}{rng.randrange(9)}" for _ in range(3)]
        rows.append((n, " ".join(words)))
        labels.append((n, int(toxic)))
    docs, given = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, given)
    scored = toxicity.with_toxicity(docs.unionByName(documents(spark, [(5000, None), (5001, "")])), model).withColumn("out", toxicity.held_out()).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 6 == 0 and r.doc_id < 5000) for r in scored)
    assert sum(r.out for r in scored) == sum(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scored)


def test_warc_derivatives_keep_their_source(spark, tmp_path):
    block = ("HTTP/1.1 200 OK\r\nServer: test\r\nContent-Type: text/html\r\n\r\n<title>A &amp; b</title><script>x='</p>'</script>"
             "<p>One  two<br>three</p><a href=\"/x?a=1&amp;b=2\">link</a><!-- no -->")
    rows = [("response", "<urn:uuid:1>", "http://a", "2025-01-01T00:00:00Z", block, 7), ("request", "<urn:uuid:2>", "http://a", None, "GET", 8),
            ("response", "<urn:uuid:3>", None, None, None, 9)]
    records = spark.createDataFrame(rows, "warc_type string, record_id string, target_uri string, date string, block string, page long")
    made = warc.derivatives(records)
    found = {(r.page, r.warc_type): r for r in made.collect()}
    assert set(found) == {(7, "metadata"), (7, "conversion"), (9, "metadata"), (9, "conversion")}
    text, about = found[7, "conversion"], found[7, "metadata"]
    assert about.block.count("A & b") == 1 and text.block == "One two\nthree\nlink" and text.refers_to == about.refers_to == "<urn:uuid:1>"
    assert text.source_digest == warc.digest(block.partition("\r\n\r\n")[2].encode()) and '"Server", "test"' in about.block and "/x?a=1&b=2" in about.block
    columns = [c for c in made.columns if c != "page"]
    warc.write_records(made, str(tmp_path / "warc"))
    back = warc.read_records(spark, str(tmp_path / "warc")).select(columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, made.select(columns).withColumn("block", F.coalesce("block", F.lit(""))).collect()))


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_classes, repeated_spans.removed_spans, line_dedup.without_repeated_lines, license_scan.scan_licenses,
    fingerprints.edited_fingerprints, packing.pack_corpus, mixing.mixed_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0
