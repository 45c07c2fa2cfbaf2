"""Near duplicates by shingle sets against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from roastline.llm.minhash import document_jaccard_duplicates, jaccard_duplicates, list_keys


def expected(rows, shingle_words):
    """Size of the set, component and whether it is kept, per document; ids are known and distinct."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = min(shingle_words, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.fixture(scope="module")
def edited():
    """Made-up texts: chains of copies with a few words changed, short ones, and texts that share a long passage."""
    rnd = random.Random(3)
    word = lambda: f"w{int(rnd.paretovariate(0.5)) % 4000}"
    passage = [word() for _ in range(60)]
    texts = []
    for base in range(12):
        words = [word() for _ in range(rnd.choice([3, 9, 40, 150, 400]))]
        for _ in range(12):
            texts.append(" ".join(words + (passage if base % 3 == 0 else [])))
            for _ in range(max(1, len(words) // 25)):
                words[rnd.randrange(len(words))] = word()
    return [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "a b"), (906, "A\tb "), (907, "É a"), (908, "é a")]


@pytest.mark.parametrize(("shingle_words", "block_values"), [(2, 1 << 21), (2, 700), (5, 1 << 21)])
def test_components_and_sizes(spark, edited, shingle_words, block_values):
    docs = spark.createDataFrame(edited, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as digest", "2 as row").repartition(3)
    found = jaccard_duplicates(docs, shingle_words=shingle_words, block_values=block_values).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == expected(edited, shingle_words)


def test_common_hashes_do_not_hide_links(spark, edited, monkeypatch):
    monkeypatch.setattr("roastline.llm.minhash.COMMON", 3)
    found = jaccard_duplicates(spark.createDataFrame(edited, "doc_id long, text string"), shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == expected(edited, 2)


def test_unlike_sets_of_common_hashes_share_no_long_list():
    rnd = random.Random(5)
    common = np.arange(100, dtype=np.uint32)
    sets = [np.array(sorted(rnd.sample(range(100), 20)), np.uint32) for _ in range(3000)]
    lists = Counter(key for s in sets for key in list_keys(s, common).tolist())
    assert max(lists.values()) < 40


@pytest.mark.parametrize("size", [5, 6, 12, 13, 15, 16, 20, 25, 40, 63])
def test_similar_sets_of_common_hashes_share_a_list(size):
    rnd = random.Random(size)
    common = np.arange(1000, dtype=np.uint32)
    for _ in range(300):
        union = sorted(rnd.sample(range(1000), size))
        changed = rnd.sample(union, size // 5)
        cut = rnd.randint(0, len(changed))
        one, other = (np.array([h for h in union if h not in gone], np.uint32) for gone in (changed[:cut], changed[cut:]))
        assert np.intersect1d(list_keys(one, common), list_keys(other, common)).size


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text = "a text of a few words"
    rows = [(None, text), (5, text), (5, text), (7, text), (None, "alone here"), (None, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in jaccard_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 5, False), (5, 5, True), (5, 5, True), (7, 5, False), (None, None, True), (None, None, True), (8, 8, True)], key=str)
    assert jaccard_duplicates(docs.where("false")).collect() == []
    with pytest.raises(ValueError, match="50"):
        jaccard_duplicates(docs, similarity=50)


def test_query(spark, edited, tmp_path):
    spark.createDataFrame(edited, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_jaccard_duplicates(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(edited, 2)
