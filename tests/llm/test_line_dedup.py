"""Removal of repeated passages against a plain version that compares the pieces themselves."""

import random
import re

import pytest
import xxhash

from tributary.llm import line_dedup


def signed_hash(text):
    value = xxhash.xxh64(text.encode(), seed=42).intdigest()
    return value - (value >> 63 << 64)


def pieces(line):
    words = re.findall(r"\s*\S+\s*", line)
    if len(words) < 9:
        return [line]
    h = [signed_hash(w) for w in words]
    cuts = [n for n in range(4, len(words) - 4) if all(h[n] < h[n - k] and h[n] <= h[n + k] for k in (1, 2, 3))]
    return ["".join(words[a:b]) for a, b in zip([0, *cuts], [*cuts, len(words)])]


def expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        lines = re.split(r"\n(?=[^\S\n]*\S)", text)
        found = [(n, piece) for n, line in enumerate(lines) for piece in pieces(line)]
        stripped = [piece.strip() for _, piece in found]
        gone = set()
        for at in range(max(len(found) - 2, 1)):
            window = tuple(stripped[at:at + 3])
            if text.strip() and window in seen:
                gone.update(range(at, at + 3))
            seen.add(window)
        kept = [p for n, p in enumerate(found) if n not in gone]
        new = "".join(("\n" if n and line != kept[n - 1][0] else "") + piece for n, (line, piece) in enumerate(kept))
        out.append((doc_id, new if gone else text, len(lines), len(lines) - len({line for line, _ in kept}) if gone else 0))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_version(spark, seed):
    rng = random.Random(seed)
    passages = [" ".join(f"w{rng.randrange(90)}" for _ in range(rng.randrange(1, 70))) for _ in range(12)]
    rows = [(n, "".join(rng.choice([rng.choice(passages), f"own{n}", "  ", ""]) + rng.choice(["\n", "\n", " ", "\n\n"])
                        for _ in range(rng.randrange(1, 12)))) for n in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, line_dedup.without_repeated_lines(frame).collect()))
    assert got == expected(rows)


def test_columns_with_the_names_of_the_counts(spark):
    frame = spark.createDataFrame([(1, "a", 7, 8)], "doc_id long, text string, n_removed int, __n int")
    assert line_dedup.without_repeated_lines(frame).collect() == [(1, "a", 8, 1, 0)]
    assert line_dedup.without_repeated_lines(frame, "lines", "gone").collect() == [(1, "a", 7, 8, 1, 0)]
