"""Removal of passages that repeat anywhere in the corpus, by sorted suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.suffixes import deep_shallow_sort
from rowtide.llm.tables import settle, settle_alone
from rowtide.llm.text import load8, utf8_slices

#: Bytes of the short string whose hash chooses an anchor.
GRAM = 32
#: Bytes of text that are cut at once, as numbers of some hundred times that size go along.
SLICE_BYTES = 1 << 18
SUFFIXES_PER_TASK = 50_000
#: An anchor with more different surroundings than this is compared by digests of its strings, spread over all tasks.
SUFFIXES_PER_ANCHOR = 20_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_PLACE = np.uint64((1 << 28) - 1)


def _digests(padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128-bit digests of stretches of bytes, as two integers each."""
    one, two = sizes.astype(np.uint64) * _ODD[0], sizes.astype(np.uint64) + _ODD[1]
    open_, at = np.arange(len(starts)), 0
    while len(open_):
        left = sizes[open_] - at
        part = load8(padded, starts[open_] + at)
        part = np.where(left < 8, part & ((np.uint64(1) << (np.minimum(left, 7) * 8).astype(np.uint64)) - np.uint64(1)), part)
        a, b = (one[open_] ^ part) * _ODD[2], (two[open_] + part) * _ODD[3]
        one[open_], two[open_] = a ^ (a >> np.uint64(32)), b ^ (b >> np.uint64(29))
        at += 8
        open_ = open_[left > 8]
    return one.view(np.int64), two.view(np.int64)


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Stretches that hold all strings of ``length`` bytes, each string in the stretch of its anchor.

    A string's anchor is its short string of least hash, so equal strings have
    equal anchors at the same place.  Neighbouring strings mostly share theirs.
    Returns the text, first byte, number of strings, place of the anchor in the
    stretch, hash of the anchor and digest of the stretch.
    """
    count = len(data) - length + 1
    names = ("text", "first", "strings", "place", "anchor", "one", "two")
    if count < 1:
        return {n: np.zeros(0, np.int64) for n in names}
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,)) * _ODD[0]
    word ^= word >> np.uint64(29)
    grams = len(data) - GRAM + 1
    hashes = word[:grams] * _ODD[1]
    for k in range(1, GRAM // 8):
        hashes += word[8 * k : 8 * k + grams] * _ODD[k + 1]
    hashes ^= hashes >> np.uint64(31)
    wide = length - GRAM + 1
    keys = np.full(-(-grams // wide) * wide, ~np.uint64(0))
    keys[:grams] = (hashes & ~_PLACE) | np.arange(grams, dtype=np.uint64)
    rows = keys.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[wide - 1 : wide - 1 + count]) & _PLACE).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    whole = np.cumsum(crossing[:count]) == 0
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1]])
    first = np.flatnonzero(whole & change)
    last = np.flatnonzero(whole & np.concatenate([(anchor[1:] != anchor[:-1]) | ~whole[1:], [True]]))
    text = np.searchsorted(offsets, first, side="right") - 1
    one, two = _digests(padded, first, last - first + length)
    at = anchor[first]
    return dict(zip(names, (text, first - offsets[text], last - first + 1, at - first, hashes[at].view(np.int64), one, two), strict=True))


def _repeated_strings(pieces: list[bytes], place: np.ndarray, strings: np.ndarray, length: int) -> np.ndarray:
    """Which strings of each piece are in another piece too, by the sorted suffixes on both sides of the anchors.

    Two strings are equal if their anchors lie equally deep in them and they
    agree to the left and to the right of the anchor.
    """
    n = len(pieces)
    size = np.array([len(p) for p in pieces])
    sides = []
    for texts in ([p[:k][::-1] for p, k in zip(pieces, place.tolist(), strict=True)], [p[k:] for p, k in zip(pieces, place.tolist(), strict=True)]):
        sides.append(deep_shallow_sort(texts))
    (left, left_prefix), (right, right_prefix) = sides
    found = np.zeros((n, int(strings.max(initial=0))), bool)
    classes = np.zeros((2, n), np.int64)
    for depth in range(length - GRAM + 1):
        here = np.flatnonzero((place >= depth) & (size - place >= length - depth))
        if len(here) < 2:
            continue
        classes[0, left] = np.cumsum(left_prefix < depth)
        classes[1, right] = np.cumsum(right_prefix < length - depth)
        key = classes[0, here] * (n + 1) + classes[1, here]
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        for hit in (order[1:][same], order[:-1][same]):
            found[here[hit], place[here[hit]] - depth] = True
    return found


def _compare(table: pa.Table, length: int) -> pa.Table:
    """Spans of repeated bytes in the stretches of one group of anchors."""
    pieces = table["piece"].to_pylist()
    found = _repeated_strings(pieces, table["place"].to_numpy(), table["strings"].to_numpy(), length)
    found[table["same"].to_numpy() > 1] = False
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    first = table["first"].to_numpy()[row]
    spans = table.select(["id", "version"]).take(pa.array(row))
    return spans.append_column("start", pa.array(first + start, pa.int64())).append_column("end", pa.array(first + end + length - 1, pa.int64()))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = 200, per_anchor: int = SUFFIXES_PER_ANCHOR) -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that start anywhere else too.

    Returns ``id, version, start, end``; spans may overlap.  ``version`` is a hash of
    the text, which tells apart rows that repeat an id.

    Every string belongs to the stretch around its anchor, so only stretches of
    equal anchors need comparing.  Those that are equal as a whole are found by
    their digests alone.  One of each kind is cut from its text and compared by
    sorted suffixes.  A passage of very many documents has anchors with very
    many surroundings at its edges; their strings are counted by digest.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = ("first", "strings", "place", "anchor", "one", "two")

    def cut(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(2), SLICE_BYTES):
                found = anchored_stretches(data, offsets, length)
                own = batch.select(["id", "version"]).take(pa.array(found["text"] + row))
                yield pa.RecordBatch.from_arrays([*own.columns, *[pa.array(found[f], pa.int64()) for f in fields]], ["id", "version", *fields])

    def meeting() -> DataFrame:
        stretches = rows.mapInArrow(cut, f"id {kind}, version long, " + ", ".join(f"{f} long" for f in fields))
        stretches = settle(stretches, "stretches")
        shared = stretches.groupBy("anchor").agg(F.count("*").alias("met")).where("met > 1").select("anchor")
        shared = settle(shared, "shared")  # a join of written tables can be split where an anchor is hot
        return stretches.join(shared, "anchor")

    met = settle_alone(meeting, "met")
    content = ["anchor", "one", "two"]
    one_of = F.min(F.struct("id", "first", "version", "strings", "place")).alias("one_of")
    kinds = settle(met.groupBy(content).agg(F.count("*").alias("same"), one_of), "kinds")
    alike = met.join(kinds.where("same > 1").select(content), content, "left_semi")
    alike = alike.select("id", "version", F.col("first").alias("start"), (F.col("first") + F.col("strings") + length - 1).alias("end"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "anchor").select("one_of.*", "anchor", "same", "kinds")
    wanted = wanted.select("id", "version", F.struct("first", "strings", "place", "anchor", "same", "kinds").alias("s"))
    wanted = wanted.groupBy("id", "version").agg(F.collect_list("s").alias("stretches"))
    wanted = wanted.withColumnsRenamed({"id": "_id", "version": "_version"}).hint("shuffle_hash")
    own = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    texts = rows.select("id", "version", F.encode("text", "UTF-8").alias("bytes")).join(wanted, own)
    pieces = texts.select("id", "version", "bytes", F.explode("stretches").alias("s"))
    piece = F.expr(f"substring(bytes, cast(s.first as int) + 1, cast(s.strings as int) + {length - 1})")
    pieces = settle(pieces.select("id", "version", "s.*", piece.alias("piece")), "pieces")
    groups = max(1, -(-pieces.count() // SUFFIXES_PER_TASK))
    spans = f"id {kind}, version long, start long, end long"
    few = pieces.where(F.col("kinds") <= per_anchor).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
    def compared(group: pa.Table) -> pa.Table:
        return _compare(group, length)

    def windows(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                strings = part["strings"].to_numpy()
                row = np.repeat(np.arange(len(strings)), strings)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                pad = np.frombuffer(b"".join(part["piece"].to_pylist()) + bytes(8), np.uint8)
                at = np.cumsum(strings + length - 1) - (strings + length - 1)
                one, two = _digests(pad, at[row] + inside, np.full(len(row), length))
                own = part.select(["id", "version", "same"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(part["first"].to_numpy()[row] + inside), pa.array(one), pa.array(two)], ["id", "version", "same", "start", "one", "two"])

    sorted_ = few.applyInArrow(compared, spans)
    many = pieces.where(F.col("kinds") > per_anchor).mapInArrow(windows, f"id {kind}, version long, same long, start long, one long, two long")
    twice = many.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1")
    counted = many.where("same = 1").join(twice, ["one", "two"]).select("id", "version", "start", (F.col("start") + length).alias("end"))
    return alike.unionByName(sorted_).unionByName(counted)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, as_text: bool = False) -> DataFrame:
    """Add to ``docs`` what is left of each text without the bytes that repeat anywhere.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place, in the same text or another one.  Strings are judged on the
    texts as they come, and never cross texts.  Adds ``kept_bytes binary``,
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs); columns of these names are
    replaced.  A null text counts as empty.  Repeated rows lose what they share,
    and rows without an id are treated like any others.  With ``as_text``, what is left
    also comes as ``kept_text``, without characters that a cut has broken.
    """
    def merge() -> DataFrame:
        spans = repeated_spans(docs, id_col, text_col, length)
        return spans.groupBy("id", "version").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    merged = settle_alone(merge, "spans")  # before the texts move, so that the larger tables behind it are gone

    def without(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for raw, found in zip(text.to_pylist(), spans.to_pylist(), strict=True):
            kept, at, runs = [], 0, 0
            for s in sorted(found or [], key=lambda s: s["start"]):
                if s["start"] > at or not runs:
                    kept.append(raw[at : s["start"]])
                    runs += 1
                at = max(at, s["end"])
            kept = b"".join([*kept, raw[at:]])
            readable = kept.decode("utf-8", "ignore") if as_text else None
            out.append({"kept": kept, "text": readable, "removed": len(raw) - len(kept), "spans": runs})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("text", pa.string()), ("removed", pa.int64()), ("spans", pa.int64())]))

    kind = "struct<kept: binary, text: string, removed: long, spans: long>"
    once = F.arrow_udf(without, kind).asNondeterministic()  # a filter on it won't run it again, in another worker
    found = {"kept_bytes": F.col("_cut.kept"), "n_removed": F.col("_cut.removed"), "n_spans": F.col("_cut.spans")}
    if as_text:
        found["kept_text"] = F.col("_cut.text")
    docs = docs.drop("n_bytes", *found).withColumn("_version", F.xxhash64(text_col))
    merged = merged.withColumnsRenamed({"id": "_id", "version": "_version"}).hint("shuffle_hash")
    joined = docs.join(merged, F.col(id_col).eqNullSafe(F.col("_id")) & (docs["_version"] == merged["_version"]), "left").drop("_id", "_version")
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    joined = joined.withColumn("_cut", once(text, F.col("_spans"))).withColumn("n_bytes", F.length(text).cast("long"))
    return joined.withColumns(found).drop("_cut", "_spans")
