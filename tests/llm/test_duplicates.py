"""Near-duplicate groups, repeated passages and shared passages against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.conftest import ODD_TEXTS
from tickerlake.llm.components import components, union_find
from tickerlake.llm.near_duplicates import near_duplicates, super_min_hash, without_near_duplicates
from tickerlake.llm import near_duplicates as near_module
from tickerlake.llm.repeated_passages import remove_repeated_passages
from tickerlake.llm.suffixes import ORDER, compare_neighbours, shared_passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_by_comparison(texts, percent=85):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(text, rng, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def near_texts(prose):
    rng = random.Random(3)
    base = [prose(i, 200) for i in range(6)]
    texts = [edited(rng.choice(base), rng, rng.choice([0, 1, 2, 3, 4, 6])) for _ in range(150)]
    return texts + base + [base[0].upper(), "one two three", "ONE  two three"] + ODD_TEXTS


def test_groups_match_comparison_of_all_pairs(documents, prose):
    texts = near_texts(prose)
    rows = {r.doc_id: r for r in near_duplicates(documents(texts)).collect()}
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == groups_by_comparison(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_groups_do_not_depend_on_block_size(documents, prose, monkeypatch):
    monkeypatch.setattr(near_module, "BLOCK_ROWS", 5)
    texts = near_texts(prose)
    rows = {r.doc_id: r.component_id for r in near_duplicates(documents(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [g for _, g in groups_by_comparison(texts)]


def test_one_row_of_each_group_stays_unchanged(documents, prose, spark):
    docs = documents([prose(1, 50), prose(1, 50), prose(2, 50), None])
    docs = docs.unionAll(docs.limit(1).withColumn("doc_id", docs["doc_id"].cast("long") * None))
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(left.select("doc_id").toPandas().doc_id.fillna(-1).astype(int)) == [-1, 0, 2, 3]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (3000, 1000, 1000))
    sets = [np.concatenate((common, a)), np.concatenate((common, b))]
    signatures = super_min_hash(np.concatenate(sets), np.array([0, 4000, 8000]), 128)
    assert abs((signatures[0] == signatures[1]).mean() - 0.6) < 0.15


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 150), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {150: 100, 200: 100}
    nodes, roots = union_find(np.array([5, 3]), np.array([3, 9]))
    assert dict(zip(nodes.tolist(), roots.tolist())) == {5: 3, 9: 3}


def test_passages_that_stand_earlier_are_removed(documents, prose):
    rng = random.Random(4)
    passages = [prose(i, 30) for i in range(5)]
    texts = [f"{prose(100 + i, rng.randrange(40))} {rng.choice(passages)}\n{prose(200 + i, 10)} {rng.choice(passages)}" for i in range(60)]
    texts += [texts[0], passages[0], " ".join(passages[0].split()[:20]), " ".join(passages[0].split()[:19]), *ODD_TEXTS]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, gone = words_of(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    rows = remove_repeated_passages(documents(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    assert remove_repeated_passages(documents(texts).limit(0)).count() == 0


def test_shared_passages_name_both_documents(documents, prose):
    passage = prose(1, 70)
    texts = [f"{prose(2, 40)} {passage} {prose(3, 5)}", prose(4, 300), f"{passage} {prose(5, 90)}", " ".join(passage.split()[:49]), *ODD_TEXTS]
    rows = shared_passages(documents(texts)).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.match_doc_id) for r in rows} == {(0, 40, 70, 2), (2, 0, 70, 0)}
    assert shared_passages(documents(texts).limit(0)).count() == 0


def test_every_copy_of_a_shared_passage_is_found(documents, prose):
    left, head, right = prose(1, 13), prose(2, 25), prose(3, 12)
    whole = f"{left} {head} {right}"
    rng = random.Random(5)
    # Many texts share only one half of the passage, and one text holds it three times.
    texts = [f"{prose(10, 30)} {whole} {prose(11, 30)}", f"{prose(12, 9)} {whole} {prose(13, 30)}"]
    texts += [f"{prose(100 + i, 20)} {rng.choice([f'{left} {head}', f'{head} {right}'])} {prose(200 + i, 20)}" for i in range(60)]
    texts += [f"{whole} {prose(14, 70)} {whole} {prose(15, 70)} {whole}", whole]
    holders, expected = {}, set()
    windows = [[tuple(w[at : at + 50]) for at in range(len(w) - 49)] for w in map(words_of, texts)]
    for i, own in enumerate(windows):
        for window in own:
            holders.setdefault(window, set()).add(i)
    for i, own in enumerate(windows):
        expected |= {(i, at, 50, min(holders[window] - {i})) for at, window in enumerate(own) if holders[window] - {i}}
    assert len(expected) == 6
    assert {tuple(r) for r in shared_passages(documents(texts)).collect()} == expected


def test_matches_do_not_depend_on_where_sorted_suffixes_are_cut(documents, prose, spark):
    rng = random.Random(6)
    rows = sorted((rng.randrange(4), rng.randrange(2), rng.randrange(5), i) for i in range(300))
    rows += [(9, 9, i // 3, i) for i in range(40)] + [(10, 0, 1, i) for i in range(30)]
    for size in (1, 2, 7, 1000):
        parts = [pa.RecordBatch.from_pylist([dict(zip(ORDER, r)) for r in rows[at : at + size]]) for at in range(0, len(rows), size)]
        found = [r for part in compare_neighbours(iter(parts)) for r in part.to_pylist()]
        sure = {(r["doc_id"], r["start"]): r["match_doc_id"] for r in found if r["head"] is None}
        expected = {}
        for head, tail, doc_id, start in rows:
            others = {r[2] for r in rows if r[:2] == (head, tail)} - {doc_id}
            if others and (head, tail) != rows[0][:2]:
                expected[doc_id, start] = min(others)
        assert sure == expected
        unsure = {(r["head"], r["tail"], r["doc_id"], r["start"]) for r in found if r["head"] is not None and r["start"] >= 0}
        assert sum(r["start"] < 0 for r in found) <= 4
        assert unsure == {r for r in rows if r[:2] in (rows[0][:2], (10, 0))}
    # One passage in every text takes many tasks.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [f"{prose(100 + i, i, 10**9)} {prose(1, 50)} {prose(300 + i, 9, 10**9)}" for i in range(200)]
    found = {tuple(r) for r in shared_passages(documents(texts)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {(i, i, 50, int(i == 0)) for i in range(200)}


def test_pairs_at_the_limit_are_found_at_any_similarity(documents, prose):
    """Pairs whose sets share just enough: replacing the last words of a text takes one shingle for each from its set."""
    for percent in (70, 80, 85):
        texts, shared = [], -(-2 * 400 * percent // (100 + percent))
        for seed in range(150):
            text = prose(seed, 404, 10**6).split(" ")
            texts += [" ".join(text), " ".join([*text[: shared + 4], *prose(seed + 1000, 400 - shared, 10**6).split(" ")])]
        rows = near_duplicates(documents(texts), percent).collect()
        assert all(r.component_id == r.doc_id - r.doc_id % 2 for r in rows), percent
