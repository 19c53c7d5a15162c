"""Tokens, personal data, quality, likelihood, language, benchmark overlaps and shuffling on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tickerlake.llm import contamination, language, lattice, ordering, personal_data, quality
from tickerlake.llm.bpe import WordBpe, encode_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library(documents):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdehinorst'. 1é!") for _ in range(200)) for _ in range(200)]
    texts += [*ODD_TEXTS, "<|endoftext|>a<|startoftext|> <|x", "don't ΟΔΟΣ İ ½", "ä \x85 é", "aaaa aaaaa hahahaha", "</w> w>"]
    library = Tokenizer.from_file(FILE)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = {r.doc_id: r for r in encode_decode(documents(texts), FILE).collect()}
    assert [rows[i].ids for i in range(len(texts))] == expected
    assert [rows[i].decoded for i in range(len(texts))] == library.decode_batch(expected, skip_special_tokens=False)


def test_every_speculation_failure_is_merged_exactly():
    with open(FILE, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    rng = random.Random(7)
    words = ["".join(rng.choice("aehinrst") for _ in range(rng.randrange(1, 12))) for _ in range(3000)]
    assert any(bpe.propose(w) != bpe.merge(w) for w in words)
    bpe.learn(set(words))
    assert all(list(bpe.words[w]) == bpe.merge(w) for w in words)


# Invented contact data and numbers.
PRIVATE = "Write a.b+c@mail.example.org or @x.y, call +49 (30) 1234-5678.\nHost 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111."


def test_personal_data_is_found_where_it_stands(documents):
    texts = [PRIVATE, "a@b.co_x@y.zz", "1.2.3.4.5.6.7.8", "9" * 30_000, *ODD_TEXTS]
    rows = {r.doc_id: [(personal_data.KINDS[s.kind], texts[r.doc_id][s.start : s.stop]) for s in r.spans] for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert rows[0] == [("email", "a.b+c@mail.example.org"), ("phone", "+49 (30) 1234-5678"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert rows[1] == [("email", "a@b.co"), ("email", "_x@y.zz")] and rows[2] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert all(rows[i] == [] for i in range(3, len(texts)))


def test_words_that_only_stand_with_an_address_disclose_it(documents, prose):
    # Invented address; "zebrafinch" appears on its lines only.
    texts = [f"{prose(i, 30)}\nask zebrafinch at q@w.example {prose(50 + i, 5)}\n{prose(90 + i, 30)}" for i in range(5)] + [prose(i, 99) for i in range(200, 240)]
    docs = documents(texts)
    masked = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert masked[0].text == texts[0].replace("q@w.example", "[EMAIL]").replace("zebrafinch", "[TERM]").replace("ask", "[TERM]").replace(" at ", " [TERM] ")
    assert masked[30].text == texts[30] and personal_data.redact(docs).columns == docs.columns
    assert personal_data.redact(docs.limit(0)).count() == 0


def test_disclosing_words_are_found_away_from_the_address(documents, prose):
    # Invented address; the last text names "zebrafinch" without it.
    texts = [f"{prose(i, 30)}\nask zebrafinch at q@w.example {prose(50 + i, 5)}\n{prose(90 + i, 30)}" for i in range(5)] + [prose(i, 99) for i in range(200, 240)]
    texts.append(f"é🎉 {prose(7, 9)}\nwrite Zebrafinch or zebrafinch@w.example today")
    masked = {r.doc_id: r.text for r in personal_data.redact(documents(texts)).collect()}
    assert masked[45] == texts[45].replace("zebrafinch@w.example", "[EMAIL]").replace("Zebrafinch", "[TERM]")
    assert "zebrafinch" not in "".join(masked.values())


def test_words_that_go_with_one_mail_domain_disclose_it(documents, prose):
    # Invented people and addresses.  Each address stands once; all that repeats is the domain of a firm and that of a large provider.
    texts = [f"{prose(i, 12, 200)}\n{prose(300 + i, 4, 200)} person{i} of Quillmark via n{i}x@qm.example {prose(600 + i, 4, 200)}" for i in range(12)]
    texts += [f"{prose(900 + i, 9, 200)}\n{prose(i, 5, 200)} guest{i % 90} m{i}y@post.example {prose(i, 5, 200)}" for i in range(20, 320)]
    texts += ["Someone from quillmark called."]
    masked = {r.doc_id: r.text for r in personal_data.redact(documents(texts)).collect()}
    for i, text in enumerate(texts):
        hidden = re.sub(r"\S+@\S+", "[EMAIL]", text)
        # "of" and "via" stand in the firm's lines alone.
        assert masked[i] == re.sub(r"\b([Qq]uillmark|of|via)\b", "[TERM]", hidden)


def spans_by_plain_patterns(text):
    """Spans as the definitions of the four kinds put them, each kind on its own."""

    def digits(match):
        return re.sub("[^0-9]", "", match)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(number))) % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0]))


def test_spans_and_digests_equal_plain_patterns(documents):
    rng = random.Random(8)
    # Random text from the characters that matter, with made-up numbers and addresses in between.
    parts = ["4111 1111-1111 1111", "a@b.c", "10.2.3.4", "+1 (555) 010-0199", "@", ".", "..", " ", "\n", "-", "+", "7", "300", "é", "x_y", "0" * 15]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(1500)] + ODD_TEXTS
    rows = {r.doc_id: r for r in personal_data.span_digests(personal_data.find_personal_data(documents(texts), contexts=10**6)).collect()}
    for i, text in enumerate(texts):
        found = spans_by_plain_patterns(text or "")
        written = ",".join(f"{personal_data.KINDS[kind]}:{a}:{b}" for a, kind, b in found)
        counts = tuple(sum(kind == k for _, k, _ in found) for kind in range(4))
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == counts, text
        assert rows[i].spans == written and rows[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_lines_with_many_addresses_stay_small(documents, prose):
    # Invented addresses; the long line stands in four texts, "heron" only there.
    line = " ".join(f"{prose(i, 20, 10**6)} a{i}@w.example heron{i}" for i in range(200))
    docs = documents([f"{line} {prose(500 + i, 3)}" for i in range(4)] + [prose(i, 99) + "\n" * 9 for i in range(600, 640)])
    found = personal_data.find_patterns(docs.select("doc_id", docs["key"].cast("long"), "text")).toArrow()
    assert found.nbytes < 3 * 4 * len(line)
    masked = personal_data.redact(docs).where("doc_id = 0").first().text
    assert "heron" not in masked and "@" not in masked and masked.count("[EMAIL]") == 200


def test_quality_measures_and_verdicts(documents, spark, prose):
    good, bad = [prose(i, 200, 300) for i in range(40)], [" ".join(f"$x{i}{j}" for j in range(60)) for i in range(10)]
    repeated = "a b c d e f\n" * 3 + "last line # here"
    docs = documents([*good, *bad, repeated, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(45, 0), (None, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert all(rows[i].kept for i in range(40)) and not any(rows[i].kept for i in range(40, 50))
    own = rows[50]
    assert (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words) == (22, 31, 1, 2, 18)
    assert own.base_failed and rows[51].base_failed and rows[51].n_words == 0
    assert quality.judge(docs, labels.limit(0)).where("ratio != 0").count() == 0


def test_quality_counts_equal_plain_ones(documents, spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "é#", "$|", "🎉", " ", "  ", "\n", "\t", "\x85"]) + " " * rng.randrange(2) for _ in range(rng.randrange(70))) for _ in range(800)]
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(documents(texts + ODD_TEXTS), no_labels).collect()}
    verdicts = set()
    for i, text in enumerate(t or "" for t in texts + ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        passages = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        counts = collections.Counter(passages)
        repeated = {at + j for at, passage in enumerate(passages) if counts[passage] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == expected, text
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        # Without trusted texts, the plain rules alone decide.
        assert (rows[i].base_failed, rows[i].kept) == (failed, not failed)
        verdicts.add(failed)
    assert verdicts == {True, False}


def test_base_score_and_lattice_match_plain_sums(documents, prose):
    texts = [prose(i, 50, 60) for i in range(40)] + ODD_TEXTS
    rows = {r.doc_id: r for r in lattice.score_texts(documents(texts), PIECES).collect()}
    tokens = [[w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = collections.Counter(w for i, own in enumerate(tokens) for w in own if zlib.crc32(str(i).encode()) % 10)
    total, size = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, own in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 0.1) / size) for w in own), rel_tol=1e-9)
        assert rows[i].score < 0


def test_forward_recursion_sums_all_segmentations():
    pieces = lattice.read_pieces(PIECES)
    (_, table), *_ = lattice._grouped(pa.array(["then"]))
    text, known = table[0].tobytes(), {}
    for to in range(1, len(text) + 1):
        for at in range(to):
            hashes = lattice.hash_spans(table[0], *map(lambda x: lattice.np.array([x]), (at, to)))
            hit, place = pieces.find(hashes)
            known[at, to] = (math.exp(pieces.logs[place[0]]) if len(hit) else 0) + (math.exp(pieces.byte_logs[text[at]]) if to == at + 1 else 0)

    def total(at):
        return 1 if at == len(text) else sum(known[at, to] * total(to) for to in range(at + 1, len(text) + 1))

    assert math.isclose(lattice.Lattice(table, pieces).forward()[-1][0], math.log(total(0)), rel_tol=1e-9)


def test_languages_of_held_out_texts(documents):
    # Invented words from letters that differ by language.
    parts = {"en": ["th", "ing", "wh"], "de": ["sch", "ung", "ei"], "fr": ["eau", "que", "é"], "es": ["ción", "ñ", "os"]}
    rng = random.Random(1)
    langs = [rng.choice(list(parts)) for _ in range(300)]
    texts = [" ".join(rng.choice(parts[x]) + rng.choice(parts[x]) for _ in range(30)) for x in langs]
    docs = documents([*texts, *ODD_TEXTS, "123 !!"], [*langs, *[None] * (len(ODD_TEXTS) + 1)])
    rows = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    held = [i for i in range(300) if rows[i].held_out]
    assert held and all(rows[i].lang_pred == langs[i] for i in held)
    assert rows[300].lang_pred == rows[len(rows) - 1].lang_pred == "und" and all(0 <= r.score <= 1 for r in rows.values())
    assert language.in_known_language(docs).columns == docs.columns
    for known in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        left = {r.doc_id for r in language.in_known_language(known).collect()}
        assert left == {r.doc_id for r in docs.collect() if r.text and any(map(str.isalpha, r.text))}
    assert {r.lang_pred for r in language.predict_languages(docs.withColumn("lang", F.lit(None))).collect()} == {"und"}


def test_benchmark_texts_are_found_with_replaced_words(documents, spark, prose):
    items = [prose(1, 40), prose(2, 20), "too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    words = items[0].split()
    words[5::7] = ["other"] * len(words[5::7])
    docs = documents([f"{prose(3, 50)} {' '.join(words)} {prose(4, 9)}", prose(5, 400), items[1].upper(), "it is too short", *ODD_TEXTS])
    found = contamination.find_contamination(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1)}
    left = contamination.without_contamination(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [3, 1000])
def test_every_record_gets_one_place(documents, prose, bucket_rows):
    docs = documents([*[prose(i, 5) for i in range(300)], *ODD_TEXTS])
    rows = ordering.shuffled_shards(docs, shards=4, bucket_rows=bucket_rows).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append((r.slot, r.record.doc_id))
        assert r.grown_shard in (r.shard, 4)
    assert sorted(slots) == [0, 1, 2, 3] and sum(map(len, slots.values())) == docs.count()
    for own in slots.values():
        assert [s for s, _ in sorted(own)] == list(range(len(own)))
        assert [i for _, i in sorted(own)] != sorted(i for _, i in own)
    assert ordering.shuffled_shards(docs.limit(0)).count() == 0


def test_places_are_the_same_with_any_number_of_partitions(documents, spark, prose):
    docs, before, found = documents([prose(i, 5) for i in range(500)]), spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("3", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = ordering.placements(ordering.shuffled_shards(docs.repartition(int(partitions)), shards=4, bucket_rows=20)).collect()
        found.append({r.doc_id: (r.shard, r.slot) for r in rows})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 500


def test_written_shards_hold_every_record_in_slot_order(documents, spark, prose, scratch):
    docs = documents([*[prose(i, 5) for i in range(200)], *ODD_TEXTS])
    ordering.write_shards(docs, f"{scratch}/shards", shards=3, bucket_rows=30)
    written = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    for shard in range(3):
        slots = [r._slot for r in written.where(F.col("_shard") == shard).select("_slot").collect()]
        assert sorted(slots) == list(range(len(slots)))


def test_short_benchmark_texts_match_exactly(documents, spark):
    items = [(1, "two words"), (2, "one two three four five"), (3, "a b c d e f g"), (4, ""), (5, None)]
    texts = ["Two  WORDS", "two words more", "x one two three four five y", "one two three FOUR six", "a b c d e f g", "a b c x e f g", *ODD_TEXTS]
    found = contamination.find_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(0, 1, 0, 2), (2, 2, 1, 5), (4, 3, 0, 7)}
