"""Exact copies, clusters and codes against plain versions, on rows made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from barwright.llm import clusters, codes, copies, lattice

DOCS = "doc_id bigint, text string, group string, row int"   # the last two names clash with ones used inside
VECTORS = "vec_id bigint, embedding array<float>, label int, cluster int, entry int"


def _expected_copies(texts):
    found = {}
    for i, text in enumerate(texts):
        found.setdefault(text or "", []).append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in found.items() for i in ids}


@pytest.mark.parametrize("prime, piece", [(copies.PRIME, copies.PIECE), (3, copies.PIECE), (copies.PRIME, 2048), (3, 2048)])
def test_equal_texts(spark, monkeypatch, prime, piece):
    """With a tiny prime nearly all fingerprints are equal, so the comparison has to tell texts apart."""
    monkeypatch.setattr(copies, "PRIME", prime)
    monkeypatch.setattr(copies, "PIECE", piece)
    monkeypatch.setattr(copies, "BASES", copies.BASES % prime)
    long = "é漢🙂 text " * 1000
    texts = [None, "", " ", "a", "a\0", "b", "ab", "ba", "a", long, long[:-1] + "x", "x" + long[1:], long, "b", "b"] + ["same"] * 40
    docs = spark.createDataFrame([(i, t, "g", 7) for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in copies.equal_texts(docs).collect()}
    assert got == _expected_copies(texts)


def test_one_of_repeated_rows_stays(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (None, "a"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies.equal_texts(docs).collect()), key=str)
    assert got == sorted([(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (5, 5, 1, True),
                          (None, None, 2, True), (None, None, 2, False)], key=str)
    assert copies.equal_texts(docs.limit(0)).count() == 0


def test_pieces_add_up_to_the_whole():
    data = bytes(np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8))
    polynomial = copies.Polynomial()
    whole = [sum(b * pow(int(base), i, copies.PRIME) for i, b in enumerate(data)) % copies.PRIME for base in copies.BASES]
    parts = np.array([polynomial.of(data[i:i + 777], i) for i in range(0, 5000, 777)])
    assert polynomial.of(data) == whole == list(parts.sum(0) % copies.PRIME)


def _vectors(count, size, extra=()):
    rng = np.random.default_rng(count)
    centres = rng.standard_normal((9, size))
    rows = [(centres[rng.integers(9)] + 0.3 * rng.standard_normal(size)) for _ in range(count)]
    rows += [rows[0]] * 30 + [np.round(r) for r in rows[:20]]   # copies, and coarse values that tie
    vectors = [[float(x) for x in r.astype(np.float32)] for r in rows]
    return vectors + [None, [], [float("nan")] * size, [1.0] * (size - 1) + [None], [float("inf")] * size, *extra]


def _finite(vector, size):
    return vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)


def _rounded(vector, scale):
    return [math.floor(scale * x) for x in vector]


def _distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _lloyd(points, centres, rounds):
    """Assignments after ``rounds`` rounds, one centre list for all points."""
    def nearest(p):
        return min(range(len(centres)), key=lambda c: (_distance(p, centres[c]), c))
    for _ in range(rounds):
        at = [nearest(p) for p in points]
        for c in set(at):
            members = [p for p, a in zip(points, at) if a == c]
            centres[c] = [sum(x) // len(members) for x in zip(*members)]
    at = [nearest(p) for p in points]
    return at, [_distance(p, centres[a]) for p, a in zip(points, at)], centres


@pytest.mark.parametrize("count", [150, 0])
def test_centroid_clusters(spark, count):
    vectors = _vectors(max(count, 1), 8)[:None if count else 5]
    frame = spark.createDataFrame([(i, v, 1, 2, 3) for i, v in enumerate(vectors)], VECTORS).repartition(3)
    kept = {i: _rounded(v, 64) for i, v in enumerate(vectors) if _finite(v, 8)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    at, distance, centres = _lloyd(list(kept.values()), [kept[i] for i in first], 3)
    inertia = {c: sum(d for a, d in zip(at, distance) if a == c) for c in at}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    got = {r.vec_id: tuple(r)[1:] for r in clusters.centroid_clusters(frame, size=8).collect()}
    assert got == {i: (a, d, inertia[a], sum(distance), digest[a]) for i, a, d in zip(kept, at, distance)}


def test_a_tie_goes_to_the_smaller_number():
    planes = clusters.Bisectors(np.array([[2, 0], [0, 2], [2, 0], [0, 0]]))
    assert list(planes.nearest(np.array([[2, 2], [1, 1], [2, 0], [0, 1], [-5, -5]]))) == [0, 0, 0, 1, 3]


@pytest.mark.parametrize("salt_rows", [codes.SALT_ROWS, 20])
def test_vector_codes(spark, monkeypatch, salt_rows):
    monkeypatch.setattr(codes, "SALT_ROWS", salt_rows)
    vectors = _vectors(150, 8)
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(vectors))]
    frame = spark.createDataFrame([(i, v, label, 2, 3) for i, (v, label) in enumerate(zip(vectors, labels))], VECTORS).repartition(3)
    kept = {i: _rounded(v, 1024) for i, v in enumerate(vectors) if _finite(v, 8)}
    parts = []
    for position in range(4):
        cut = [p[2 * position:2 * position + 2] for p in kept.values()]
        parts.append(_lloyd(cut, [list(p) for p in cut[:20]], 4))
    books = ",".join(str(x) for _, _, centres in parts for c in centres for x in c)
    errors = dict(zip(kept, map(sum, zip(*(distance for _, distance, _ in parts)))))
    by_label = {label: sum(e for i, e in errors.items() if labels[i] == label) for label in set(labels)}
    want = {i: (labels[i], "".join(f"{a:02x}" for a in at), errors[i], by_label[labels[i]], hashlib.sha256(books.encode()).hexdigest())
            for i, at in zip(kept, zip(*(at for at, _, _ in parts)))}
    assert {r.vec_id: tuple(r)[1:] for r in codes.vector_codes(frame, entries=20).collect()} == want


def test_codes_of_few_odd_or_huge_vectors(spark):
    def coded(rows):
        return codes.vector_codes(spark.createDataFrame([(i, v, None, 2, 3) for i, v in enumerate(rows)], VECTORS)).collect()

    assert coded([None, [float("nan")]]) == []
    assert [r.code for r in coded([[1.0] * 8, [1.0] * 8, [2.0] * 8, [1.0] * 7])] == ["00000000", "00000000", "02020202"]
    assert [r.error for r in coded([[1.0, 2.0, 3.0], [3.0, 4.0, 5.0]])] == [0, 0]   # filled up to four components
    assert [r.error for r in coded([[3e38] * 8, [-3e38] * 8])] == [0, 0]


def test_both_number_types_find_the_same_entry():
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-50, 50, (300, 4)), rng.integers(-50, 50, (40, 4))
    scale = lattice.LIMIT // 64
    small, large = codes.nearest(parts, entries), codes.nearest(parts * scale, entries * scale)
    assert list(small[0]) == list(large[0]) and list(small[1] * scale * scale) == list(large[1])
