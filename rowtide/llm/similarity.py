"""Near duplicates: a grouped prefix join on the Jaccard similarity of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.components import relabel
from rowtide.llm.text import mix, shingle_hashes, utf8_slices, word_hashes
from rowtide.llm.tables import settle, with_few

WORDS = 5
PERCENT = 80
#: Cells of the table of shingle counts, which has one size for any corpus.
CELLS = 1 << 20
_CELL_BLOCK = 1 << 16
#: Bits that tell for how many of a set's shingles each stands, odd or even, in words of 64.
MARKS = 16
#: So many words of marks go along when sets that share a token meet; all of them judge what is left.
FIRST_MARKS = 8
#: So many pairs a row are compared directly; with more, groups are first joined through one of their members.
PAIRS_PER_ROW = 8
#: Leaders take turns as long as each turn joins this share of the components.
JOINED_PER_TURN = 0.01


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingle_hashes(*word_hashes(data, offsets), words)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = np.sort(hashes[a:b])
        out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return out


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """About how many texts hold the shingles of each cell: counts over all rows of ``id, text``."""

    def count(batches):
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, data, offsets in utf8_slices(batch.column(1)):
                found = np.concatenate([*shingle_sets(data, offsets), np.zeros(0, np.uint64)])
                cells += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        part = TaskContext.get().partitionId()
        blocks = cells.reshape(-1, _CELL_BLOCK)
        yield pa.record_batch({"block": range(len(blocks)), "part": [part] * len(blocks), "counts": [b.tobytes() for b in blocks]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in group["counts"])
        return group.slice(0, 1).select(["block", "part"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))

    kind = "block long, part long, counts binary"
    sums = rows.mapInArrow(count, kind)
    for width in (64, 1 << 40):
        sums = sums.withColumn("part", F.expr(f"part div {width}")).groupBy("block", "part").applyInArrow(add, kind)
    done = sums.toArrow().sort_by("block")
    return np.frombuffer(b"".join(done["counts"].to_pylist()), np.int64) if done.num_rows else np.zeros(CELLS, np.int64)


def _described(rows: DataFrame, counts: np.ndarray, kind: str) -> DataFrame:
    """``id, n, one, two, ahead, marks, prefix``: set size, digests of the set and of its prefix, marks and prefix.

    Shingles are ordered by how many texts hold their cell, then by hash.  Two
    sets as similar as asked always share one of the rarest in this order.
    Marks are bits that each shingle flips, by its hash.
    """
    level = rows.sparkSession.sparkContext.broadcast((np.log2(counts + 1.0) * 512).astype(np.uint64) << np.uint64(48))

    def describe(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(1)):
                n, one, two, ahead, marks, prefix = [], [], [], [], [], []
                for own in shingle_sets(data, offsets):
                    n.append(len(own))
                    one.append(mix(own).sum(dtype=np.uint64))
                    two.append(mix(own ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64))
                    bits = np.bincount((own % np.uint64(64 * MARKS)).astype(int), minlength=64 * MARKS) % 2
                    marks.append(np.packbits(bits).view(np.int64))
                    keys = np.sort(level.value[own % np.uint64(CELLS)] | own >> np.uint64(16))
                    prefix.append(keys[: len(own) - -(-PERCENT * len(own) // 100) + 1].view(np.int64))
                    ahead.append(mix(keys[: len(prefix[-1])]).sum(dtype=np.uint64))
                whole = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
                ends = pa.array(np.cumsum([0, *map(len, prefix)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(prefix)))
                columns = [batch.column(0).slice(row, len(n)), pa.array(n, pa.int64()), whole(one), whole(two), whole(ahead), pa.array(marks, pa.list_(pa.int64())), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "one", "two", "ahead", "marks", "prefix"])

    return rows.mapInArrow(describe, f"id {kind}, n long, one long, two long, ahead long, marks array<long>, prefix array<long>")


def _sets_of(rows: DataFrame, ids: DataFrame, kind: str) -> DataFrame:
    """``id, shingles`` for some ids."""

    def collect(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(1)):
                found = [s.view(np.int64) for s in shingle_sets(data, offsets)]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), lists], ["id", "shingles"])

    wanted = with_few(rows, ids, "id", "left_semi")
    return settle(wanted.mapInArrow(collect, f"id {kind}, shingles array<long>"), "shingles")


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        both = np.sort(np.concatenate([x, y]))
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def _marked(described: DataFrame, suffix: str, words: int = MARKS) -> DataFrame:
    """Set sizes and marks by id, all column names with a suffix."""
    marks = [F.col("marks")[k].alias(f"m{k}{suffix}") for k in range(words)]
    return described.select(F.col("id").alias(f"id{suffix}"), F.col("n").alias(f"n{suffix}"), *marks)


def _may_link(words: int = MARKS) -> str:
    """Whether sets ``_a`` and ``_b`` can be similar enough.

    Each mark in which they differ stands for a shingle at least that only one of
    them has, which rules out most pairs and never a link.
    """
    apart = " + ".join(f"bit_count(m{k}_a ^ m{k}_b)" for k in range(words))
    return f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b) and (100 + {PERCENT}) * ({apart}) <= (100 - {PERCENT}) * (n_a + n_b)"


def _verified(pairs: DataFrame, described: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    sized = pairs.withColumnsRenamed({"a": "id_a", "b": "id_b"}).join(_marked(described, "_a"), "id_a").join(_marked(described, "_b"), "id_b")
    likely = settle(sized.where(_may_link()).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "likely")
    ids = settle(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "ids")
    sets = _sets_of(rows, ids, kind)
    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}"))
    joined = likely.join(of("a"), "a").join(of("b"), "b")
    similar = F.arrow_udf(_similar, "boolean")
    return settle(joined.where(similar("of_a", "of_b")).select("a", "b"), "verified")


def _through_leaders(entries: DataFrame, turn: int) -> DataFrame:
    """Each row of a token and size range paired with one row there, another one in each turn."""
    band = F.floor(F.log("n") / np.log(100 / PERCENT) + 0.5 * (turn % 2))
    order = F.struct(F.xxhash64(F.lit(turn // 2), "id") if turn > 1 else F.lit(0).cast("long"), "id")
    ranged = entries.withColumn("band", band)
    leaders = ranged.groupBy("token", "band").agg(F.min(order).alias("least")).select("token", "band", F.col("least.id").alias("a"))
    return ranged.join(leaders, ["token", "band"]).where("a <> id").select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def _all_pairs(entries: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs of ``token, id, place, label`` that share a token, are not in one component and may be similar enough.

    The first token that two sets share tells how much they can have in common:
    no more than what either has from there on.
    """
    own = lambda s: entries.select(*[F.col(c).alias(c + s) for c in ("token", "id", "place", "label")])
    side = lambda s: own(s).join(_marked(described, s, FIRST_MARKS), f"id{s}")
    rest = f"(100 + {PERCENT}) * least(n_a - place_a, n_b - place_b) >= {PERCENT} * (n_a + n_b)"
    apart = F.expr(f"token_a = token_b and id_a < id_b and label_a <> label_b and {rest} and {_may_link(FIRST_MARKS)}")
    return side("_a").join(side("_b"), apart).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id``: groups of texts linked by a shingle similarity of 0.8 or more.

    A text's set has its distinct runs of five words, A-Z lower-cased; a shorter
    text is one run.  ``component_id`` is the smallest id reachable by links.
    Null texts and texts without words have an empty set and no links.  Rows
    that repeat an id count as linked.  Other columns are ignored.

    Equal sets are one class.  Classes of equal size and prefix form a group,
    and groups that share a token of their prefixes are candidates, if their sizes
    are close enough.  A group of
    three classes or more keeps a token that no other has, as its members may
    be linked to each other but not to its leader.  Links
    matter here only for what they connect, so members of a token first meet
    one leader.  What is still apart then is paired in full, unless the pairs
    would be many: then other leaders take their turn as long as they link
    anything.  All pairs that could be links are compared by their whole sets,
    except where both are already in one component.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = settle(_described(rows, shingle_counts(rows), kind), "sets")
    filled = described.where("n > 0")
    classes = filled.groupBy("n", "one", "two").agg(F.min("id").alias("class"), F.first("ahead").alias("ahead"))
    classes = settle(classes, "classes")
    groups = classes.groupBy("n", "ahead").agg(F.min("class").alias("group"), F.count("*").alias("classes"))
    members = settle(classes.join(groups, ["n", "ahead"]).select("class", "group", "n", "classes"), "groups")

    leaders = members.groupBy(F.col("group").alias("id")).agg(F.max("classes").alias("classes")).hint("shuffle_hash")
    tokens = filled.join(leaders, "id").select("id", "n", "classes", F.posexplode("prefix").alias("place", "token"))
    by_size = Window.partitionBy("token").orderBy("n")
    sized = tokens.withColumn("smaller", F.lag("n").over(by_size)).withColumn("larger", F.lead("n").over(by_size))
    fits = f"100 * smaller >= {PERCENT} * n or {PERCENT} * (larger + n) <= (100 + {PERCENT}) * (n - place)"
    wanted = sized.where(f"{fits} or (classes > 2 and place = 0)")
    entries = settle(wanted.select("token", "id", "n", "place"), "entries")
    inside = members.where("classes > 1")
    verified = lambda pairs: _verified(pairs, described.dropDuplicates(["id"]), rows, kind)
    nodes = entries.select(F.col("id").alias("node")).union(members.join(entries, members["group"] == entries["id"], "left_semi").select("class"))
    nodes = nodes.union(inside.select("class"))
    labels = settle(nodes.distinct().withColumn("label", F.col("node")), "labels")

    pairs = _through_leaders(entries, 0).union(inside.where("class <> group").select("group", "class"))
    labels = relabel(labels, verified(pairs))
    grouped = members.select(F.col("group").alias("id"), "class")
    apart = settle(entries.join(grouped, "id").select("token", F.col("class").alias("id"), "n", "place"), "members")
    turn, joining = 1, True
    while True:
        named = apart.select("token", "id", "n", "place").join(labels.withColumnRenamed("node", "id"), "id")
        parts = named.groupBy("token", "label").agg(F.count("*").alias("rows"))
        mixed = parts.groupBy("token").agg(F.count("*").alias("labels"), F.sum("rows").alias("all"), F.sum(F.col("rows") ** 2).alias("own"))
        mixed = mixed.where("labels > 1").withColumn("pairs", (F.col("all") ** 2 - F.col("own")) / 2)
        apart = settle(named.join(mixed.select("token", "pairs", "all"), "token"), "members")
        left, pairs, before = apart.agg(F.count("*"), F.sum(F.col("pairs") / F.col("all")), F.countDistinct("label")).first()
        if not left:
            break
        if pairs <= PAIRS_PER_ROW * left or not joining:
            labels = relabel(labels, verified(_all_pairs(apart, described)))
            break
        labels = relabel(labels, verified(_through_leaders(apart, turn)))
        after = apart.select("id").distinct().join(labels, apart["id"] == labels["node"]).select("label").distinct().count()
        joining = before - after > JOINED_PER_TURN * before
        turn += 1

    named = classes.join(labels.withColumnRenamed("node", "class"), "class", "left")
    named = named.select("n", "one", "two", F.coalesce("label", "class").alias("component"))
    return described.select("id", "n", "one", "two").join(named, ["n", "one", "two"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
