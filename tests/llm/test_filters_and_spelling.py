"""Filter audit and spelling variants against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tickerlake.llm import filter_audit, jobs, spelling

DOCUMENT = "doc_id long, text string, lang string"


def plain_audit(docs, labels):
    words = re.compile("[^\x20\x09-\x0d]+")
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = defaultdict(Counter)
    for i, text, lang in docs:
        text = text or ""
        split = words.findall(text)
        failed = {
            "A": len(split) < 200,
            "B": 100 * len(set(split)) < 50 * len(split),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and i > first[text],
        }
        quality, toxic = labels.get(i, (None, None))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                out = found[lang or "", "".join(order), step]
                out["kept"] += not gone and not failed[letter]
                out["removed"] += not gone and failed[letter]
                out["redundant"] += gone and failed[letter]
                out["unique_fails"] += failed[letter] and sum(failed.values()) == 1
                out["good_lost"] += not gone and failed[letter] and quality == 1
                out["toxic_lost"] += not gone and failed[letter] and toxic == 1
                gone = gone or failed[letter]
    shapley = Counter()
    for (part, order, step), out in found.items():
        shapley[part, order[step - 1]] += out["removed"]
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(*key, *(out[n] for n in names), shapley[key[0], key[1][key[2] - 1]]) for key, out in found.items()}


def test_filter_audit_matches_a_plain_version_on_odd_tables(spark):
    tables = data_dir("odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = jobs.filter_interactions(spark, tables).collect()
    assert len(rows) == 600 * len({lang or "" for _, _, lang in docs})
    assert {tuple(r) for r in rows} == plain_audit(docs, labels)


def test_filter_audit_counts_nulls_repeats_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, long, "en"), (1, long, "en"), (2, long, "en"), (None, long, "en"), (3, None, None), (4, "", ""), (5, "A# " * 300, None)]
    labels = [(2, 1, None), (2, None, 1), (5, 0, 1)]
    table = spark.createDataFrame(docs, DOCUMENT).selectExpr("*", "'x' as part", "1 as fails", "2 as good")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in filter_audit.audit_filters(table, marks).collect()} == plain_audit(docs, {2: (1, 1), 5: (0, 1)})
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0


def test_words_with_the_same_hash_get_different_codes(spark):
    words = filter_audit.split_words(filter_audit.pa.array(["one two one", "two"]))
    words.hashes[:] = 7  # as if all words had one hash
    codes = filter_audit._own_codes(words, filter_audit.np.array([7], "uint64"))
    matrix = filter_audit.TermMatrix.of(words, codes)
    assert matrix.row_entries().tolist() == [2, 1] and matrix.row_sums().tolist() == [3, 1]


def one_edit(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def plain_variants(docs):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = {c for w in words for c in w}
    rows, forms = {}, {}
    for word, n in words.items():
        near = {w for w in one_edit(word, letters) if w in words and w != word}
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            forms[word] = best
        rows[word] = (n, len(near))
    out = set()
    for word, (n, near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, forms.get(word), root, n, near, words.get(forms.get(word))))
    return out


def test_spelling_variants_match_a_plain_version_on_odd_tables(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()]
    expected = plain_variants(docs)
    assert any(row[1] for row in expected)
    assert {tuple(r) for r in jobs.spelling_groups(spark, data_dir("odd")).collect()} == expected


def test_chains_of_variants_lead_to_one_root(spark):
    # Made-up words whose counts grow fivefold along a chain, a very long run, and rows that are null or repeated.
    counts = {"abcdefgh": 5, "abcdefg": 30, "abcdefgz": 6, "abcdefgx": 160, "bcdefgx": 900, "zzzzzz": 5}
    docs = [(i, f"{word} {word.upper()}") for word, n in counts.items() for i in range(n)]
    docs += [(None, "Ärgernis×÷ " * 3)] * 3 + [(1, None), (2, ""), (3, f"{'long' * 5000} " * 6)]
    random.Random(1).shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as word", "1 as n")
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == plain_variants(docs)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=6, max_size=14), st.data())
def test_one_edit_leaves_an_indexed_gram_in_place(word, data):
    """Whatever grams are common, words one edit apart meet in the index."""
    other = data.draw(st.sampled_from(sorted({w for w in one_edit(word, "abc") if len(w) >= 6 and w != word})))
    grams = st.text("abc", min_size=2, max_size=7)
    common = data.draw(st.dictionaries(grams, st.integers(51, 99), max_size=60))
    short, long = sorted([word, other], key=len)
    left = {(g, at) for size, g, at in spelling.index_entries(short, common) if size == len(short)}
    right = {(g, at) for size, g, at in spelling.index_entries(long, common) if size == len(short)}
    shifted = {(g, at - 1) for g, at in right} if len(long) > len(short) else set()
    assert left & (right | shifted)


@pytest.mark.parametrize("text", ["", "no accents", "ÀÖØß÷× ñandú"])
def test_checksums_equal_those_of_zlib(text):
    data = spelling.np.frombuffer((text + "x" * 200).encode(), "uint8")
    at = spelling.np.array([0, 3, 1]), spelling.np.array([len(data), 90, 5])
    before = spelling.np.array([crc32(b"12:"), crc32(b""), 7], "uint32")
    expected = [crc32(data[a:b].tobytes(), int(c)) for a, b, c in zip(*at, before)]
    assert spelling._checksums(data, *at, before).tolist() == expected
