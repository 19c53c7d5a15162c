"""Name a text's language in two steps: first its family, then the language within the family.

Texts become normalised counts of hashed letter sequences.  A linear support
vector machine for each pair of families votes on the family; one for each pair
of languages within it votes on the language.  All machines learn from a bounded
sample of labelled texts; every text is predicted in full.

Texts that are null or hold no letter are `und`, with score 0.  Repeated rows,
repeated ids and null ids each get their own result.  If nothing is labelled,
every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import texts
from tickerlake.llm.words import slices, text_bytes

UNKNOWN = "und"
HOLD_OUT = 5
FEATURES = 1 << 12
SAMPLE = 2_000
FEATURE_ROWS = 256
EPOCHS = 30
PENALTY = 1e-4

# ISO 639-1 codes of language families; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi bn ur mr gu pa ne",
    "semitic": "ar he am",
}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed 1- to 3-byte letter sequences, of unit length."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    if not len(data):
        return np.zeros((n, FEATURES), np.float32)
    # Everything but letters reads as one gap, so digits and signs say nothing about the language.
    code = np.where(_LETTER[data], _LOWER[data], 32)
    text = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.zeros(n * FEATURES, np.int64)
    gram = np.zeros(len(code), np.uint32)
    for size in range(3):
        ends = len(code) - size
        gram = gram[:ends] * np.uint32(257) + code[size:] + np.uint32(1)
        slot = ((gram * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        own = (text[:ends] == text[size:]) & (code[:ends] != 32 if size == 0 else True)
        counts += np.bincount((text[:ends] * FEATURES + slot)[own], minlength=n * FEATURES)
    table = np.sqrt(counts.reshape(n, FEATURES).astype(np.float32))
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def has_letter(texts: list[str | None]) -> np.ndarray:
    return np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)


def train_machine(x: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear support vector machine by averaged gradient steps on the hinge loss; both classes weigh the same."""
    weight = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1))
    weight, sign = weight.astype(np.float32), sign.astype(np.float32)
    w, bias, average = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1] + 1)
    steps = EPOCHS * 10
    for t in range(1, steps + 1):
        push = weight * sign * (sign * (x @ w + np.float32(bias)) < 1)
        rate = 20 / t**0.5
        w = w * (1 - rate * PENALTY) + rate * (push @ x)
        bias += rate * float(push.sum())
        if 2 * t > steps:
            average += np.append(w, bias)
    average /= steps - steps // 2
    return average[:-1], float(average[-1])


@dataclass
class Machines:
    """One machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Machines:
        classes = sorted(set(names.tolist()))
        fitted = []
        for a, b in combinations(classes, 2):
            rows = (names == a) | (names == b)
            fitted.append(train_machine(x[rows], np.where(names[rows] == a, 1.0, -1.0)))
        return cls(classes, np.array([w for w, _ in fitted]).reshape(-1, x.shape[1]), np.array([b for _, b in fitted]))

    def vote(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning class of each row, and the mean confidence of the machines that voted for it."""
        n, k = len(x), len(self.classes)
        if k == 1:
            return np.zeros(n, int), np.ones(n)
        sure = 1 / (1 + np.exp(-3 * (x @ self.weights.T + self.biases)))
        votes, trust = np.zeros((n, k)), np.zeros((n, k))
        for i, (a, b) in enumerate(combinations(range(k), 2)):
            votes[:, a] += sure[:, i] >= 0.5
            votes[:, b] += sure[:, i] < 0.5
            trust[:, a] += sure[:, i]
            trust[:, b] += 1 - sure[:, i]
        best = np.argmax(votes + trust / k, axis=1)
        return best, trust[np.arange(n), best] / (k - 1)


def training_row(doc_id: Column, parts: int = HOLD_OUT) -> Column:
    """Whether a document may be learned from; one without an id may not."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts != 0


def labelled_sample(docs: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Features and languages of about `size` labelled texts, as many of each language as there are.

    Each language keeps the texts whose id hash falls under a limit that its count sets.
    """
    labelled = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").isNotNull() & training_row(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0, str)
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, size / len(counts) / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, FEATURE_ROWS):
            rows = [row.tobytes() for row in features(batch.column(2)).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], names=["doc_id", "lang", "x"])

    table = labelled.where(draw < share[F.col("lang")]).mapInArrow(run, "doc_id long, lang string, x binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float16).reshape(-1, FEATURES)
    return x.astype(np.float32), np.array(table.column("lang").to_pylist(), str)


@dataclass
class LanguageModel:
    """Machines between families, and for each family with several languages the machines between those."""

    families: Machines
    languages: dict[str, Machines]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family = np.array([family_of(lang) for lang in langs.tolist()], str)
        return cls(Machines.fit(x, family), {f: Machines.fit(x[family == f], langs[family == f]) for f in sorted(set(family.tolist()))})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.vote(x)
        out = np.empty(len(x), object)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            best, sure = self.languages[name].vote(x[rows])
            out[rows] = np.array(self.languages[name].classes, object)[best]
            score[rows] *= sure
        return out, score


def _predictor(labelled: DataFrame, sample: int):
    """A function from a column of texts to their languages and scores, by machines learned from `labelled`."""
    x, langs = labelled_sample(labelled, sample)
    shared = labelled.sparkSession.sparkContext.broadcast(LanguageModel.fit(x, langs) if len(langs) else None)

    def predict(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        named = has_letter(text.to_pylist()) & (shared.value is not None)
        lang, score = np.full(len(named), UNKNOWN, object), np.zeros(len(named))
        if named.any():
            lang[named], score[named] = (v[named] for v in shared.value.predict(features(text)))
        return lang, score

    return predict


def predict_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Every row's id, whether it was held out of training, its predicted language and how sure the prediction is."""
    predict = _predictor(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, FEATURE_ROWS):
            lang, score = predict(batch.column(1))
            columns = [batch.column(0), pa.array(lang, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    found = texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", (~training_row(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows of `docs` whose text holds a letter, with the predicted language where `lang` is null.

    Scores do not decide which rows stay: real texts in languages without labels score as low as random letters.
    If no row has a language to learn from, null ones stay null.
    """
    predict = _predictor(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, FEATURE_ROWS):
            texts, at = batch.column(batch.schema.get_field_index("text")), batch.schema.get_field_index("lang")
            named, _ = predict(texts)
            langs = pc.coalesce(batch.column(at), pa.array(np.where(named == UNKNOWN, None, named), pa.string()))
            yield batch.set_column(at, "lang", langs).filter(pa.array(has_letter(texts.to_pylist())))

    return docs.mapInArrow(run, docs.schema)
