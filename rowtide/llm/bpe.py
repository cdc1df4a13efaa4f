"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Each word's adjacent pairs are the leaves of a small segment tree of minima.
Its root is the leftmost pair of the lowest rank: the next merge.  A merge
changes three leaves, so it costs logarithmic time; it ends when no pair is
left that can merge.  All new words of a batch run through their trees side
by side as numpy rows, and each worker remembers the words it has encoded.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.pieces import PieceTable, lower_case, piece_hashes, piece_starts, ragged, usable
from rowtide.llm.text import SLICE_BYTES, utf8_slices

BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that each worker remembers: of odd texts, and of others.
REMEMBERED_PIECES = 50_000
REMEMBERED_HASHES = 400_000
_NONE = np.int64(1) << 62
_MARKS = frozenset(".,!?;:")
#: A space followed by more white space.
_SPACE_RUN = regex.compile(r" [^\S ]").search


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(1)
def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(plain)))}


class BytePairCodec:
    """Encodes texts and decodes ids by a tokenizer file's vocabulary and merges.

    Two kinds of files are read: byte-level ones that keep white space, and
    lower-casing ones that drop it and mark word ends.  Added tokens found in
    a text become their own ids, unless ``added_tokens`` is off.
    """

    def __init__(self, definition: str, added_tokens: bool = True):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        letters = _byte_letters()
        self.suffix = model.get("end_of_word_suffix") or ""
        self.folds = bool(spec.get("normalizer"))
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = (splits[0].get("pattern") or {}).get("Regex") or BYTE_LEVEL_PATTERN
        self.find = regex.compile(pattern).findall
        self.first_id = np.array([vocab[letters[b]] for b in range(256)])
        self.last_id = np.array([vocab[letters[b] + self.suffix] for b in range(256)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], _NONE), np.append(order, 0)
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if added_tokens}
        self.added = added
        self.find_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")").split if added else None
        byte_of = {c: b for b, c in letters.items()}
        size = max([*vocab.values(), *added.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            end = b" " if self.suffix and token.endswith(self.suffix) else b""
            core = token[: -len(self.suffix)] if end else token
            self.token_bytes[i] = bytes(byte_of[c] for c in core if c in byte_of) + end
        for token, i in added.items():
            self.token_bytes[i] = token.encode()
        self.token_column = pa.array(self.token_bytes, pa.large_binary())
        self.added_ids = {"\0\0" + t: i.to_bytes(4, "little") for t, i in added.items()}
        self.table = PieceTable(REMEMBERED_HASHES)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaves: rank and position of each pair, or _NONE if the pair has no merge."""
        key = left << 32 | right
        i = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[i] == key, self.pair_ranks[i] << 32 | at, _NONE)

    def _merge_rows(self, flat: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most ``width`` bytes, a power of two, and how many each has."""
        n = len(size)
        at = np.arange(width)
        here = at < size[:, None]
        symbol = np.zeros((n, width + 1), np.int64)
        symbol[:, :width][here] = self.first_id[flat]
        symbol[np.arange(n), size - 1] = self.last_id[flat[np.cumsum(size) - 1]]
        after = np.where(at + 1 < size[:, None], at + 1, width)
        before = np.broadcast_to(at - 1, (n, width)).copy()
        before = np.concatenate([before, np.full((n, 1), -1)], axis=1)
        tree = np.full((n, 2 * width), _NONE)
        joined = at + 1 < size[:, None]
        row, col = np.nonzero(joined)
        tree[row, width + col] = self._ranked(symbol[row, col], symbol[row, col + 1], col)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        alive = here.copy()
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            best = tree[row, 1]
            i = best & 0xFFFFFFFF
            new = self.merged[best >> 32]
            gone = after[row, i]
            follow = after[row, gone]
            alive[row, gone] = False
            symbol[row, i] = new
            after[row, i] = follow
            before[row, follow] = i
            prior = before[row, i]
            tree[row, width + gone] = _NONE
            right = np.where(follow < width, self._ranked(new, symbol[row, follow], i), _NONE)
            tree[row, width + i] = right
            r, p, w = row[prior >= 0], prior[prior >= 0], new[prior >= 0]
            tree[r, width + p] = self._ranked(symbol[r, p], w, p)
            for r, leaf in ((row, gone), (row, i), (r, p)):
                node = (width + leaf) >> 1
                while len(node) and node[0]:
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
                    node = node >> 1
            row = row[tree[row, 1] < _NONE]
        return symbol[:, :width][alive].astype("<u4"), alive.sum(axis=1)

    def _merge_words(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at these places, one after another, and how many each has; words of like length share trees."""
        order = np.argsort(size, kind="stable")
        ids, counts, at = [np.zeros(0, "<u4")], np.zeros(len(size), np.int64), 0
        while at < len(order):
            width = max(2, 1 << (int(size[order[at]]) - 1).bit_length())
            end = min(int(np.searchsorted(size[order], width, side="right")), at + max(1, (1 << 16) // width))
            part = order[at:end]
            found, counts[part] = self._merge_rows(data[ragged(start[part], size[part])], size[part], width)
            ids.append(found)
            at = end
        ends = np.cumsum(counts[order])
        place = np.zeros(len(order), np.int64)
        place[order] = ends - counts[order]
        return np.concatenate(ids)[ragged(place, counts)], counts

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of single words by key, as little-endian uint32 bytes; words of like length share trees."""
        if self.folds:
            coded = [w.encode() for w in words]
        else:
            coded = [(w[1:] if w[0] == "\0" else " " + w).encode() for w in words]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        ids, counts = self._merge_words(np.frombuffer(b"".join(coded), np.uint8), np.cumsum(size) - size, size)
        raw, ends = ids.tobytes(), np.cumsum(counts) * 4
        return {w: raw[a:b] for w, a, b in zip(words, (ends - counts * 4).tolist(), ends.tolist(), strict=True)}

    def _parts(self, text: str) -> list[str]:
        """Keys of pieces that encode on their own, one for each word or so.

        Files that drop white space are cut at it.  For the others, a text is
        cut before each single space, and the key leaves out that space; a key
        after NUL is a piece as it stands.
        """
        if self.folds:
            return text.replace("\n", " ").split(" ")
        if "  " in text or "\0" in text or _SPACE_RUN(text):
            return ["\0" + w for w in self.find(text)]
        parts = text.split(" ")
        parts[0] = "\0" + parts[0]
        return parts

    def _plain(self, word: str) -> bool:
        """Whether a word only needs lower-casing where the file folds: Latin-1 letters are composed already."""
        return word.isalpha() and (not self.folds or word.isascii() or max(word) < "\u0100")

    def _words(self, part: str) -> list[str]:
        """The words of a piece, as keys of their own."""
        stem, end = part[:-1], part[-1:]
        if end in _MARKS and self._plain(stem):
            return [stem.lower(), end] if self.folds else [stem, "\0" + end]
        if self.folds:
            return self.find("".join([c.lower() for c in unicodedata.normalize("NFC", part)]))
        found = self.find(part[1:] if part[:1] == "\0" else " " + part)
        return [w[1:] if w[0] == " " and w[1:2] not in ("", "\0") else "\0" + w for w in found]

    def _learn(self, parts: set[str]) -> None:
        """Put the ids of new pieces and their words into ``known``; what was known before the last turn-over comes back."""
        if len(self.known) > REMEMBERED_PIECES:
            self.earlier, self.known = self.known, {}
        known, earlier = self.known, self.earlier
        back = parts & earlier.keys()
        known.update(zip(back, map(earlier.__getitem__, back), strict=True))
        parts = parts - back
        single = [p for p in parts if self._plain(p)]
        mixed = list(parts.difference(single))
        words = [self._words(p) for p in mixed]
        keys = [p.lower() for p in single] if self.folds else single
        known.update(self.encode_words(list(set(keys).union(*words) - known.keys())))
        get = known.__getitem__
        if self.folds:
            known.update(zip(single, map(get, keys), strict=True))
        known.update({p: b"".join(map(get, found)) for p, found in zip(mixed, words, strict=True)})

    def encode_slice(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian uint32 bytes."""
        split = []
        for text in texts:
            if self.find_added and any(t in text for t in self.added):
                parts: list[str] = []
                for piece in self.find_added(text):
                    parts += ["\0" * 2 + piece] if piece in self.added else self._parts(piece)
                split.append(parts)
            else:
                split.append(self._parts(text))
        needed = set().union(*split)
        new = needed - self.known.keys()
        if new:
            if len(self.known) > REMEMBERED_PIECES:
                new = needed
            self._learn(new - self.added_ids.keys())
            self.known.update(self.added_ids)
        get = self.known.__getitem__
        return [b"".join(map(get, parts)) for parts in split]

    def _encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes] | None:
        """As ``encode_slice`` for usable texts; None if two pieces in them can't be told apart by their hashes."""
        if not len(data):
            return [b""] * (len(offsets) - 1)
        table = self.table
        table.next_turn()
        data = lower_case(data) if self.folds else data
        edge, blank = piece_starts(data, offsets, joins_space=not self.folds)
        start, size = edge[:-1], np.diff(edge)
        if self.folds:
            start, size = start[~blank], size[~blank]
        one, two = piece_hashes(data, start, size)
        found = table.find(one)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, at = np.unique(one[missing], return_index=True)
            at = missing[at]
            table.add(new, two[at], *self._merge_words(data, start[at], size[at]))
            found[missing] = table.find(one[missing])
        if (table.two[found] != two).any():
            return None
        table.met[found] = table.turn
        ids = table.ids[ragged(table.start[found], table.size[found])].tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(table.size[found])])[np.searchsorted(start, offsets)]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode_column(self, column: pa.Array) -> list[bytes]:
        """As ``encode_slice`` for a whole Arrow column; null is an empty text.

        Most texts are cut and looked up as numpy arrays, others word by word.
        """
        column = pc.fill_null(column.cast(pa.large_string()), "")
        plain = np.ones(len(column), bool)
        for token in self.added:
            plain &= ~pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        for row, data, offsets in utf8_slices(column):
            plain[row : row + len(offsets) - 1] &= usable(data, offsets)
        out: list[bytes | None] = [None] * len(column)
        rows = np.flatnonzero(plain)
        for row, data, offsets in utf8_slices(column.take(pa.array(rows)), 2 * SLICE_BYTES):
            for i, ids in zip(rows[row:], self._encode_plain(data, offsets) or [], strict=False):
                out[i] = ids
        for i in [i for i, ids in enumerate(out) if ids is None]:
            out[i] = self.encode_slice([column[i].as_py()])[0]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; byte sequences that are not UTF-8 become U+FFFD."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace")


    def decode_column(self, column: pa.Array) -> pa.Array:
        """As ``decode`` for an Arrow column of lists; null is an empty text."""
        found = self.token_column.take(column.flatten())
        if not len(found):
            return pa.array([""] * len(column), pa.string())
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        starts = np.frombuffer(found.buffers()[1], np.int64)[found.offset :]
        edges = starts[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        raw = memoryview(found.buffers()[2])
        return pa.array([str(raw[a:b], "utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())


@lru_cache(4)
def codec(definition: str, added_tokens: bool = True) -> BytePairCodec:
    """The codec of a tokenizer file's text, made once in each Python worker; it can take added tokens for ordinary text."""
    return BytePairCodec(definition, added_tokens)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as an Arrow column of integer lists."""
    ends = np.cumsum([0, *[len(e) // 4 for e in encoded]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(spark: SparkSession, text: Column, definition: str) -> Column:
    """The token ids of a text column as ``array<int>``.

    ``definition`` is the text of a tokenizer file.  Null and empty texts have
    no ids.  Each text is encoded whole, however long.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encoded(column: pa.Array) -> pa.Array:
        return id_lists(codec(shared.value).encode_column(column))

    return encoded(text)


def decode(spark: SparkSession, ids: Column, definition: str) -> Column:
    """The text of an ``array<int>`` column of token ids; null gives an empty text."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return codec(shared.value).decode_column(column)

    return decoded(ids)


def roundtrip(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add each text's token ids and the text that they decode to.

    Columns of the names ``ids`` and ``decoded`` are replaced if ``docs`` has
    them.  Null and empty texts have an empty list and an empty text.
    """
    spark = docs.sparkSession
    docs = docs.withColumn(ids, encode(spark, F.col(text), definition))
    return docs.withColumn(decoded, decode(spark, F.col(ids), definition))
