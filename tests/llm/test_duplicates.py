"""Exact, fingerprint and embedding duplicates against brute force, odd rows included."""

import hashlib
import re

import numpy as np
import pytest

from squadcraft.llm import exact_dedup, simhash, vector_links
from squadcraft.llm.components import connected_components

DOCS = "doc_id long, text string, row string, digest string"


def texts():
    """Made-up rows: copies that differ in white space, null and empty texts, a very long one, near copies."""
    words = [f"w{i}" for i in range(400)]
    near = [" ".join(words[:i] + ["other"] + words[i + 1 :]) for i in (3, 200, 390)]
    return ["a b", "a\t\n b", None, "", "  ", "one", "ONE", " ".join(words), *near, "x " * 200_000, "a b", "é ß 日本", " "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", "d") for i, t in enumerate(texts())], DOCS)


def test_marks_equal_texts(docs):
    found = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    digests = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for t in texts()]
    assert len(found) == len(digests)
    for i, digest in enumerate(digests):
        row = found[i]
        assert (row["text_sha256"], row["keep_id"], row["group_size"]) == (digest, digests.index(digest), digests.count(digest))
        assert row["kept"] == (i == row["keep_id"])


def test_drops_copies_and_keeps_columns(spark, docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14]
    keyless = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a")], "doc_id long, text string")
    assert [tuple(r) for r in exact_dedup.drop_copies(keyless).collect()] == [(3, "a")]


def test_saturated_filter_changes_nothing(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "cast(id % 2900 as string) text")
    digests = rows.selectExpr("unhex(sha2(text, 256)) digest")
    cells, blocks = exact_dedup.repeat_filter(digests, "digest", most_bits=1)
    flagged = exact_dedup.with_repeat_flag(digests, "digest", cells, blocks)
    assert flagged.where("maybe_repeated").count() >= 200
    assert exact_dedup.mark_copies(rows).where("group_size = 2").count() == 200


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == vector_links.link_vectors(vectors).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    prints = [simhash.fingerprint(t) for t in texts()]
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i]["fingerprint"] for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(prints))] == root
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(root))


def test_finds_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 40)]
    prints = sorted({b ^ sum(1 << int(i) for i in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 2, 3, 3, 4)})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()} == want


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_vector_links_match_full_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres[rng.integers(0, 60, 600)] + rng.normal(size=(600, 16)) * 0.12, rng.normal(size=(300, 16))]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, x[5].tolist()]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<float>")
    links = vector_links.link_vectors(rows, shard_size=200)
    found = {r["vec_id"]: r for r in links.collect()}
    unit = vector_links.unit_rows([*x, x[5]])
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    ids = [*range(900), 904]
    assert sum(min(found[i]["n_links"], t) for i, t in zip(ids, true, strict=True)) >= 0.9 * true.sum()
    assert all(found[i]["n_links"] <= t for i, t in zip(ids, true, strict=True))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902, 903))
    assert found[904]["component_id"] == found[5]["component_id"] and not found[904]["kept"]


def test_vectors_without_any_link(spark):
    rows = spark.createDataFrame([(i, [float(i == j) for j in range(5)]) for i in range(5)], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in vector_links.link_vectors(rows).collect()) == [(i, 0, i, True) for i in range(5)]


def test_keys_that_repeat_or_lack_are_vectors_of_their_own(spark):
    a, b, c = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = spark.createDataFrame([(7, a), (7, b), (None, b), (7, c), (None, [0.0, 1.0, 0.0]), (3, None), (9, a)], "vec_id long, embedding array<double>")
    found = sorted((tuple(r) for r in vector_links.link_vectors(rows).collect()), key=str)
    assert found == sorted([(7, 3, 7, True), (7, 3, 7, True), (None, 3, 7, False), (7, 0, 7, True), (None, 0, None, True), (3, 0, 3, True),
                            (9, 3, 7, False)], key=str)


def test_search_widens_until_lone_pairs_are_found(spark):
    rng = np.random.default_rng(4)
    x = vector_links.unit_rows(rng.normal(size=(1500, 48)))
    y = x + vector_links.unit_rows(rng.normal(size=x.shape)) * 0.42
    rows = spark.createDataFrame(list(enumerate(np.concatenate([x, y]).tolist())), "vec_id long, embedding array<double>")
    unit = vector_links.unit_rows(np.concatenate([x, y]))
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    share = []
    for wanted in (0.0, 0.95):
        links = vector_links.link_vectors(rows, shard_size=50, overlap=1, recall=wanted)
        share.append(links.agg({"n_links": "sum"}).first()[0] / true.sum())
    assert share[0] < 0.9 and 0.94 <= share[1] <= 1


def test_audit_counts_missing_links(spark):
    classes = spark.createDataFrame([(0, 2, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 5, [0.0, 1.0])], "node long, size long, vector array<double>")
    for links, share in (([(0, 1), (1, 2)], 1.0), ([(1, 1)], 0.25), ([(2, 9)], 0.0)):
        assert vector_links.audit_recall(classes, spark.createDataFrame(links, "node long, links long"), 0.9) == share
    assert vector_links.audit_recall(classes.where("node = 2"), spark.createDataFrame([], "node long, links long"), 0.9) == 1.0


def test_links_of_a_group_that_covers_many_shards(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=16) + rng.normal(size=(1500, 16)) * 0.2).astype(np.float32)
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in vector_links.link_vectors(rows, shard_size=100, most_guests=300).collect()}
    unit = vector_links.unit_rows(x)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    assert true.mean() > 800
    assert sum(abs(found[i]["n_links"] - t) for i, t in enumerate(true)) <= 0.001 * true.sum()
