"""Find personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by pattern.  Each matched value is
a protected entity, and so is what the values of one owner have in common: a mail
domain, a name, a network or a block of phone numbers.  Most values stand in a
corpus once or twice, which is too rarely to learn from; what they share repeats.
A word can reveal an entity without being one, so the
corpus estimates how strongly: over all lines, the pointwise mutual information
of word and entity, as a share of the information in the entity itself.  The
share is 1 when the word stands only on lines with that entity.  A word and an
entity must also meet more often than chance explains in a corpus of that many
lines, so a common domain does not taint the rare words around it.  Words above
the disclosure threshold are found too, wherever they stand: away from the entity
they still give it away.

Null text counts as empty and has no spans.  Repeated rows, repeated ids and
null ids each get their own result.  Extra columns are ignored, or kept by `redact`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.frames import KeyFilter, saved, texts
from tickerlake.llm.words import slices, split_words

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.9
CONTEXTS = 3

_DIGIT = re.compile("[0-9]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every address and number, in code points, sorted."""
    out = []
    end = 0
    for m in _AT_DOMAIN.finditer(text) if "@" in text else ():
        # The local part is the longest run before the @, but never reaches into the match before it.
        head = text[max(end, text.rfind("@", end, m.start()) + 1) : m.start()]
        if size := len(head) - len(head.rstrip(_LOCAL)):
            out.append((m.start() - size, 0, end := m.end()))
    if not _DIGIT.search(text):
        return out
    for run in _DOTTED.finditer(text) if text.count(".") > 2 else ():
        if run[0].count(".") > 2:
            for m in _IP.finditer(run[0]):
                if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
                    out.append((run.start() + m.start(), 1, run.start() + m.end()))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def protected(kind: int, value: str) -> list[str]:
    """The entities that a matched value stands for: itself, and what it has in common with others of its owner."""
    value = "".join(value.split())
    if KINDS[kind] == "email":
        name, domain = value.lower().rsplit("@", 1)
        name = name.strip("0123456789._%+-")
        return [value, f"@{domain}", *([f"{name}@"] if name else [])]
    if KINDS[kind] == "ip":
        return [value, value[: value.rindex(".") + 1]]
    if KINDS[kind] == "phone":
        return [value, f"+{_NOT_DIGIT.sub('', value)[:-4]}"]
    return [value]


def _entity_lines(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, list[str], list[str]]]:
    """Each line with entities: its words joined by null characters, the entities' names, and the words beside them."""
    lines: dict[int, list[tuple[int, int, int]]] = {}
    for span in spans:
        lines.setdefault(text.rfind("\n", 0, span[0]) + 1, []).append(span)
    out = []
    for start, found in lines.items():
        stop = text.find("\n", start)
        line = text[start : stop if stop >= 0 else len(text)]
        words, beside, taken = [], [], 0
        for m in _WORD.finditer(line):
            words.append(m[0])
            while taken < len(found) and found[taken][2] <= start + m.start():
                taken += 1
            if taken == len(found) or found[taken][0] >= start + m.end():
                beside.append(m[0])
        if beside:
            out.append(("\0".join(words), [name for a, kind, b in found for name in protected(kind, text[a:b])], beside))
    return out


_SPAN = "struct<start:int,kind:int,stop:int>"
_FOUND = f"doc_id long, key long, n_lines long, spans array<{_SPAN}>, lines array<struct<line:long, entities:array<long>, terms:array<long>>>"


def _hashes(words: list[str], lower: bool = True) -> np.ndarray:
    return split_words(pa.array(words, pa.string()), lower).hashes.view(np.int64)


def find_patterns(docs: DataFrame) -> DataFrame:
    """Per row its pattern spans, and its different lines with entities: which entities and which other words each holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans, lines, n_lines = [], [], []
            for text in batch.column(2).to_pylist():
                text = text or ""
                found = pattern_spans(text)
                spans.append([{"start": a, "kind": k, "stop": b} for a, k, b in found])
                n_lines.append(text.count("\n") + 1 if text else 0)
                own = {}
                for line, entities, terms in _entity_lines(text, found) if found else ():
                    names = np.unique(_hashes(entities))
                    # The same words can hold other entities when they are spaced differently.
                    place = int(_hashes([line], lower=False)[0] ^ np.bitwise_xor.reduce(names))
                    own[place] = {"line": place, "entities": names, "terms": np.unique(_hashes(terms))}
                lines.append(list(own.values()))
            line = pa.struct([("line", pa.int64()), ("entities", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64()))])
            span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(n_lines, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(lines, pa.list_(line))],
                names=["doc_id", "key", "n_lines", "spans", "lines"],
            )

    return docs.mapInArrow(run, _FOUND)


def term_lines(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """On how many lines of the corpus each of the given terms stands.

    A bitmap of fixed size tells the scan which words may be among the terms, so
    only those are shuffled; the join afterwards is exact.
    """
    wanted = KeyFilter(terms, "term")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1), lower=True)
            hashes = words.hashes.view(np.int64)
            picked = np.flatnonzero(wanted(hashes))
            line = np.cumsum(words.data == 10)[words.starts[picked]] + words.text_of_word()[picked]
            pairs = np.unique(np.stack([hashes[picked], line]), axis=1)
            found, counts = np.unique(pairs[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["term", "lines"])

    counted = docs.mapInArrow(run, "term long, lines long").groupBy("term").agg(F.sum("lines").alias("lines"))
    return counted.join(terms.select("term").distinct(), "term", "left_semi")


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per `key` of `docs`, the spans of all its words that are among the given terms and outside of pattern matches."""
    wanted = KeyFilter(terms, "term")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1), lower=True)
            hashes = words.hashes.view(np.int64)
            picked = np.flatnonzero(wanted(hashes))
            text = words.text_of_word()[picked]
            # Spans count code points: all bytes but those that continue one.
            points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            start, stop = (points[at[picked]] - points[words.offsets[text]] for at in (words.starts, words.ends))
            free = np.ones(len(picked), bool)
            for i in np.unique(text).tolist():
                if found := pattern_spans(batch.column(1)[i].as_py()):
                    own = slice(*np.searchsorted(text, (i, i + 1)))
                    begins, _, ends = np.array(found).T
                    reach = np.concatenate(([0], np.maximum.accumulate(ends)))
                    free[own] = reach[np.searchsorted(begins, stop[own])] <= start[own]
            columns = [batch.column(0).take(pa.array(text[free])), pa.array(hashes[picked[free]])]
            columns += [pa.array(at[free].astype(np.int32)) for at in (start, stop)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "term", "start", "stop"])

    found = docs.mapInArrow(run, "key long, term long, start int, stop int").join(terms, "term", "left_semi")
    term = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "stop")
    return found.groupBy("key").agg(F.collect_set(term).alias("terms"))


def disclosing_terms(plain: DataFrame, found: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """The words that disclose an entity.

    Entities that stand on the same lines are compared once for all of them, and so are words.  So a
    long line with many of both needs few comparisons, unless they also stand apart elsewhere.
    """
    total = float(max(found.agg(F.sum("n_lines")).first()[0] or 0, 1))
    lines = found.select(F.explode("lines").alias("at")).select("at.*")

    def standing(members: str, name: str) -> tuple[DataFrame, DataFrame]:
        """On which lines each member stands and in how many texts; and a mark of its set of lines, with their number."""
        places = saved(lines.select("line", F.explode(members).alias(name)).groupBy("line", name).agg(F.count("*").alias("n")), f"{name}-lines")
        sets = places.groupBy(name).agg(F.bit_xor("line").alias("mark"), F.count("*").alias("contexts"), F.sum("n").alias("beside"))
        return places, sets.where(F.col("contexts") >= contexts).drop("contexts")

    entity_places, entities = standing("entities", "entity")
    term_places, terms = standing("terms", "term")
    entities = entities.groupBy("mark", F.col("beside").alias("entity_lines")).agg(F.min("entity").alias("entity")).drop("mark")
    terms = saved(terms.join(term_lines(plain, terms), "term"), "terms-beside-entities")
    # Even the rarest possible entity needs this share of a word's lines.
    rarest = (1 - disclosure) * math.log(max(contexts, 1) / total) - 1e-9
    likely = terms.where(F.log(F.col("beside") / F.col("lines")) >= rarest).groupBy("mark", "lines").agg(F.min("term").alias("term"))

    def disclosed(together, meetings):
        information = F.log(total / F.col("entity_lines"))
        shared = F.log(total * together / (F.col("entity_lines") * F.col("lines")))
        return (information > 0) & (shared >= disclosure * information) & (meetings * shared >= math.log(total))

    pairs = (
        entity_places.join(entities, "entity")
        .join(term_places.drop("n").join(likely, "term"), "line")
        .where(disclosed(*[F.least("entity_lines", "lines")] * 2))
        .groupBy("entity", "entity_lines", "mark", "lines")
        .agg(F.count("*").alias("contexts"), F.sum("n").alias("together"))
        .where((F.col("contexts") >= contexts) & disclosed(F.col("together"), F.col("contexts")))
    )
    return terms.join(pairs.select("mark", "lines").distinct(), ["mark", "lines"], "left_semi").select("term")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """Per row of `docs`: its `doc_id`, a `key` of id and text, and `spans`, sorted, with pattern matches and disclosing words.

    A word discloses an entity if their mutual information is at least `disclosure` times the
    entity's own information, they share at least `contexts` different lines, and these
    together tell more than it takes to name one line of the corpus.
    """
    plain = texts(docs)
    keyed = plain.select("doc_id", _key(F.col("doc_id"), F.col("text")), "text")
    found = saved(find_patterns(keyed), "personal-data")
    revealing = saved(disclosing_terms(plain, found, disclosure, contexts), "disclosing-terms")
    return found.join(term_spans(keyed.select("key", "text"), revealing), "key", "left").select(
        "key",
        "doc_id",
        F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>")))).alias("spans"),
    )


@F.arrow_udf(T.StringType())
def _masked(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, found in zip(text.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for span in found or ():
            # Two kinds can match the same characters; text resumes after the furthest end so far.
            if span["start"] >= at:
                parts += [value[at : span["start"]], f"[{KINDS[span['kind']].upper()}]"]
            at = max(at, span["stop"])
        out.append("".join([*parts, value[at:]]) if parts else value)
    return pa.array(out, pa.string())


def redact(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """The same rows and columns, with every span in `text` replaced by its kind in square brackets.

    Spans join back by a hash of id and text, so rows that share an id but not a text keep apart.
    """
    found = find_personal_data(docs, disclosure, contexts)
    marked = found.where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    keyed = docs.select(record, _key(docs["doc_id"], docs["text"]))
    masked = keyed.join(marked, "key", "left").withColumn("masked", _masked("record.text", "spans"))
    return masked.select(*[F.col("masked" if c == "text" else f"record.`{c}`").alias(c) for c in docs.columns])


def span_digests(found: DataFrame) -> DataFrame:
    """Per document its counts by pattern, and its spans as `kind:start:end` texts joined by commas."""
    written = F.transform("spans", lambda s: F.concat_ws(":", F.get(_kind_names(), s["kind"]), s["start"], s["stop"]))
    base = F.filter("spans", lambda s: s["kind"] < F.lit(KINDS.index("term")))
    base_written = F.transform(base, lambda s: F.concat_ws(":", F.get(_kind_names(), s["kind"]), s["start"], s["stop"]))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == F.lit(KINDS.index(kind)))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:-1]],
        F.sha2(F.concat_ws(",", base_written).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", written).alias("spans"),
    )


def _kind_names():
    return F.array(*[F.lit(k) for k in KINDS])


def _key(doc_id, text):
    return F.xxhash64(doc_id.cast("long"), text.cast("string")).alias("key")
