"""BPE encoding by speculation: propose tokens greedily, verify them in bulk, merge only where that fails.

Text splits into words, and a word's tokens never depend on its neighbours, so
each distinct word is encoded once per task.  For a new word, greedy
longest-match proposes tokens.  A proposal is the true encoding exactly when
every adjacent pair of tokens is compatible: no merge joins a piece from the
left token's right edge with one from the right token's left edge before both
pieces have been absorbed by their own tokens.  NumPy tests all pairs of all
new words together; the few words that fail are merged step by step.

Null text counts as empty and has no tokens.  Repeated rows and extra columns
are kept as they are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickerlake.llm.words import slices

# Words and pieces kept at a time, which bounds the memory of a worker process.
CACHED = 200_000
NEVER = np.iinfo(np.int32).max
_ACCENTED = "ß-öø-ÿ"
# Words of printable ASCII and accented Latin-1 letters: normalising them only lowers their case.
_WESTERN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch


class WordBpe:
    """Encoder for a vocabulary file with an end-of-word suffix."""

    def __init__(self, definition: str):
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer, self.model = library.normalizer, library.pre_tokenizer, library.model
        parts = json.loads(definition)
        model = parts["model"]
        # The file's own split pattern, narrowed to the letters and digits that lower-case western words can have.
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.plain_pieces = re.compile(pattern.replace(r"\p{L}", f"a-z{_ACCENTED}").replace(r"\p{N}", "0-9")).findall
        accented = re.findall(f"[{_ACCENTED}]", "".join(map(chr, range(256))))
        self.byte_texts = {ord(c): self.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accented}
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        tokens = [""] * size
        for text, token in (vocab | special).items():
            tokens[token] = text
        self.tokens, self.special = pa.array(tokens), special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        joined = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        self.size = size
        keys = joined[:, 0] * size + joined[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        closing = {token for text, token in vocab.items() if text.endswith(suffix) and len(text) == len(suffix) + 1}
        self.right_edge, self.left_edge, self.right_used, self.left_used = self._edges(joined)
        own = np.ones(size, bool)
        for _, b, c in joined.tolist():
            if b in closing:
                closing.add(c)
        own[joined[:, 2]] = self.compatible(joined[:, 0], joined[:, 1], np.arange(len(joined)))
        for a, b, c in joined.tolist():
            own[c] &= own[a] and own[b]
        self.inner = {text: token for text, token in vocab.items() if own[token] and token not in closing}
        self.last = {text[: -len(suffix)]: token for text, token in vocab.items() if own[token] and token in closing}
        self.longest = max(map(len, chain(self.inner, self.last)), default=1)
        # The length of the longest token that begins with these four characters.
        self.reach: dict[str, int] = {}
        for text in self.inner:
            if len(text) > 3:
                self.reach[text[:4]] = max(self.reach.get(text[:4], 0), len(text))
        # A piece of ASCII characters is encoded like the word of the same text, so both share one entry.
        self.words: dict[str, tuple[int, ...]] = {}
        self.other_pieces: dict[str, tuple[int, ...]] = {}

    def _edges(self, joined: np.ndarray) -> list[np.ndarray]:
        """Per token, the pieces that ever stood at its right and left edge, and the merge that absorbed each."""
        right: list[list[int]] = [[t] for t in range(self.size)]
        left: list[list[int]] = [[t] for t in range(self.size)]
        right_used: list[list[int]] = [[NEVER] for _ in range(self.size)]
        left_used: list[list[int]] = [[NEVER] for _ in range(self.size)]
        for rank, (a, b, c) in enumerate(joined.tolist()):
            right[c], right_used[c] = [c, *right[b]], [NEVER, rank, *right_used[b][1:]]
            left[c], left_used[c] = [c, *left[a]], [NEVER, rank, *left_used[a][1:]]

        def table(rows: list[list[int]], fill: int) -> np.ndarray:
            out = np.full((self.size, max(map(len, rows))), fill, np.int32)
            for i, row in enumerate(rows):
                out[i, : len(row)] = row
            return out

        return [table(right, -1), table(left, -1), table(right_used, -1), table(left_used, -1)]

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens a and b stay apart when they stand side by side, looking only at merges ranked before `before`."""
        apart = np.ones(len(a), bool)
        for i in range(self.right_edge.shape[1]):
            for j in range(self.left_edge.shape[1]):
                x, y = self.right_edge[a, i].astype(np.int64), self.left_edge[b, j]
                both = np.flatnonzero((x >= 0) & (y >= 0) & apart)
                if not len(both) or not len(self.pair_keys):
                    continue
                keys = x[both] * self.size + y[both]
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
                limit = before if np.isscalar(before) else before[both]
                # Of equal merges the leftmost goes first, so a tie on the right side still joins the pair.
                joins = (rank < self.right_used[a, i][both]) & (rank <= self.left_used[b, j][both]) & (rank < limit)
                apart[both[joins]] = False
        return apart

    def propose(self, piece: str) -> list[int] | None:
        """Greedy longest-match tokens of one piece; None if some character has no token."""
        out, at, end = [], 0, len(piece)
        while at < end:
            if end - at <= self.longest and (token := self.last.get(piece[at:])) is not None:
                out.append(token)
                return out
            for to in range(min(end - 1, at + self.reach.get(piece[at : at + 4], 3)), at, -1):
                if (token := self.inner.get(piece[at:to])) is not None:
                    out.append(token)
                    at = to
                    break
            else:
                return None
        return out

    def merge(self, piece: str) -> list[int]:
        """Exact merging: always the lowest-ranked pair, leftmost first."""
        return [token.id for token in self.model.tokenize(piece)]

    def pieces(self, word: str) -> list[str | int]:
        """A word's pieces in the vocabulary's alphabet; ids stand for special tokens."""
        if _WESTERN(word) and not ("<" in word and self.special_pattern and self.special_pattern.search(word)):
            found = [word.lower()] if word.isalpha() else self.plain_pieces(word.lower())
            return found if word.isascii() else [p.translate(self.byte_texts) for p in found]
        out: list[str | int] = []
        for part in self.special_pattern.split(word) if self.special_pattern else [word]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [p for p, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not seen before and keep the results."""
        pieces = {word: self.pieces(word) for word in words}
        distinct = {p for parts in pieces.values() for p in parts if isinstance(p, str)}
        distinct = [p for p in distinct if p not in (self.words if p.isascii() else self.other_pieces)]
        proposed = [self.propose(p) for p in distinct]
        sizes = np.array([len(p or ()) for p in proposed], np.int64)
        flat = np.fromiter(chain.from_iterable(p or () for p in proposed), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(distinct)), sizes)
        side = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, index = np.unique(flat[side] * self.size + flat[side + 1], return_inverse=True)
        apart = self.compatible(pairs // self.size, pairs % self.size)[index]
        failed = {*owner[side][~apart].tolist(), *(i for i, p in enumerate(proposed) if p is None)}
        for i, piece in enumerate(distinct):
            known = self.words if piece.isascii() else self.other_pieces
            known[piece] = tuple(self.merge(piece) if i in failed else proposed[i])
        for word, parts in pieces.items():
            if len(parts) == 1 and isinstance(parts[0], str):
                self.words[word] = self.piece(parts[0])
            else:
                self.words[word] = tuple(chain.from_iterable([p] if isinstance(p, int) else self.piece(p) for p in parts))

    def piece(self, piece: str) -> tuple[int, ...]:
        return (self.words if piece.isascii() else self.other_pieces)[piece]

    def forget(self) -> None:
        """Free the memory of all words and pieces encoded so far."""
        self.words.clear()
        self.other_pieces.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        split = [words_of(t) if t else [] for t in texts]
        new = set(chain.from_iterable(split)).difference(self.words)
        if len(self.words) + len(self.other_pieces) + len(new) > CACHED:
            self.forget()
            new = set(chain.from_iterable(split))
        self.learn(new)
        known = self.words.__getitem__
        ids = [list(chain.from_iterable(map(known, words))) for words in split]
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids])))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token texts joined by spaces, as the vocabulary file names no other decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


_ODD_SPACE = re.compile("[\x1c-\x1f]")
_WORD = re.compile("[^\x20\x09-\x0d]+")


def words_of(text: str) -> list[str]:
    """Words between white space; the four control characters that only Python counts as space stay in words."""
    return _WORD.findall(text) if _ODD_SPACE.search(text) else text.split()


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document with its token ids (`ids`) and the text that they decode to (`decoded`).

    The vocabulary file is read once by the driver (a few MB) and travels with the tasks.
    Columns of those two names in `docs` are replaced.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    docs = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in slices(batches):
            ids = bpe.encode(batch.column(batch.schema.get_field_index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, ids, bpe.decode(ids)], names=[*batch.schema.names, "ids", "decoded"]
            )
        # The worker process goes on to other work, which needs the memory.
        bpe.forget()

    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(run, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the token count and SHA-256 digests of the ids and the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
