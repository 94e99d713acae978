"""Remove every passage of 200 bytes or more that occurs more than once.

Two places that start the same 200 bytes choose the same anchor inside them:
the 16-byte string with the smallest hash.  So only anchors, about one in a
hundred bytes, are compared.  Anchors whose whole surroundings are equal are
counted by hash.  The others (next to an edit, or where a passage begins or
ends) are grouped twice, with those that have the same 92 bytes before them and
with those that have the same 108 bytes from them on, since each 200-byte
string around an anchor holds one of the two.  In each group the text after and
before the anchor is sorted as suffixes, and common prefixes of neighbours tell
which 200-byte strings occur again.  A phrase that very many texts share makes
large groups; their 200-byte strings are counted by hash, in many tasks.

Sorting is deep-shallow: multikey quicksort to a shallow depth, then a blind
trie for each group that still has a common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import join_by_row, read_documents, stored, with_row_key

ANCHOR = 16
WORD = 8


def common_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    start, end = 0, min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:
        middle = (start + end) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle
    return start


class BlindTrie:
    """Sorts strings by their branching bytes only, comparing each with one other string."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def byte(self, i: int, at: int) -> int:
        return self.strings[i][at] if at < len(self.strings[i]) else -1

    def insert(self, i: int) -> None:
        """Nodes are ``[branching place, {byte: child}]``, leaves lists of equal strings."""
        if self.root is None:
            self.root = [i]
            return
        path, node = [], self.root
        while isinstance(node, tuple):
            path.append(node)
            node = node[1].get(self.byte(i, node[0])) or next(iter(node[1].values()))
        other = node[0]
        same = common_length(self.strings[i], self.strings[other])
        if same == len(self.strings[i]) == len(self.strings[other]):
            node.append(i)
            return
        above = [n for n in path if n[0] < same]
        below = path[len(above)] if len(above) < len(path) else node
        if isinstance(below, tuple) and below[0] == same:
            below[1][self.byte(i, same)] = [i]
            return
        split = (same, {self.byte(other, same): below, self.byte(i, same): [i]})
        if above:
            above[-1][1][self.byte(i, above[-1][0])] = split
        else:
            self.root = split

    def ordered(self) -> Iterator[int]:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield from node


def deep_shallow_sort(strings: list[bytes], shallow: int = 4 * WORD) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings, and the common prefix of each with the one before it (-1 for the first)."""
    order = np.arange(len(strings))
    head = np.frombuffer(b"".join(s[:shallow].ljust(shallow, b"\0") for s in strings), ">u8").reshape(-1, shallow // WORD)
    groups = [(0, len(strings), 0)]
    while groups:
        start, end, depth = groups.pop()
        own = order[start:end]
        if depth == shallow or end - start < 8:
            trie = BlindTrie(strings)
            for i in own.tolist():
                trie.insert(i)
            order[start:end] = list(trie.ordered())
            continue
        # one step of multikey quicksort, with eight bytes as the key
        keys = head[own, depth // WORD]
        by_key = keys.argsort(kind="stable")
        order[start:end], keys = own[by_key], keys[by_key]
        cuts = (np.flatnonzero(keys[1:] != keys[:-1]) + 1 + start).tolist()
        groups += [(a, b, depth + WORD) for a, b in zip([start, *cuts], [*cuts, end]) if b - a > 1]
    ordered = [strings[i] for i in order.tolist()]
    return order, np.array([-1, *map(common_length, ordered, ordered[1:])])


def sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours, from running values of blocks."""
    padded = np.append(values, np.full(-len(values) % width, values[-1])).reshape(-1, width)
    ahead = function.accumulate(padded, axis=1).ravel()
    behind = function.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return function(behind[:n], ahead[width - 1:width - 1 + n])


def anchors_of(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the anchors: each string of ``length`` bytes has its last smallest one."""
    n = len(data) - ANCHOR + 1
    words = np.ndarray((n + WORD,), "<u8", data, strides=(1,))
    names = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ (words[WORD:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    names = (names ^ names >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(n, dtype=np.uint64)
    # hash first, then later places first: no two keys of a text are equal
    keys = (names >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - places)
    width = length - ANCHOR + 1
    least = sliding(np.minimum, keys, width)
    chosen = np.unique(np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return chosen, names[chosen].view(np.int64)


def repeated_offsets(names: list[int], befores: list[bytes], afters: list[bytes], length: int) -> np.ndarray:
    """For each anchor and offset: does the ``length``-byte string that starts so far before it occur again?"""
    tags = [n.to_bytes(WORD, "big", signed=True) for n in names]
    ranks = []
    for sides in (befores, afters):
        order, common = deep_shallow_sort([t + s for t, s in zip(tags, sides)])
        ranks.append((order, common - WORD))
    have_before, have_after = (np.array([len(s) for s in sides]) for sides in (befores, afters))
    found = np.zeros((len(names), length - ANCHOR + 1), bool)
    for offset in range(found.shape[1]):
        inside = np.flatnonzero((have_before >= offset) & (have_after >= length - offset))
        if len(inside) < 2:
            continue
        key = np.zeros(len(names), np.int64)
        for (order, common), least in zip(ranks, (offset, length - offset)):
            kind = np.empty(len(names), np.int64)
            kind[order] = np.cumsum(common < least)
            key = key * (len(names) + 1) + kind
        _, back, count = np.unique(key[inside], return_inverse=True, return_counts=True)
        found[inside, offset] = count[back] > 1
    return found


def remove_repeated_passages(docs: DataFrame, length: int = 200, sorted_most: int = 20_000,
                             whole_characters: bool = False) -> DataFrame:
    """``row``, ``doc_id``, ``kept`` (UTF-8 bytes), ``n_bytes``, ``n_removed``, ``n_spans`` for every row.

    All occurrences go, also those within one text and in repeated rows.
    Matches are judged on the input.  A null text is an empty one; texts
    shorter than ``length`` have nothing to remove; an empty table stays empty.
    Groups of more than ``sorted_most`` anchors are counted by hash, not sorted.
    With ``whole_characters``, characters that a run holds in part go whole.
    """
    spark, before = docs.sparkSession, length - ANCHOR
    left = before // 2
    right = length - left
    rows = with_row_key(docs)

    def find(batches):
        for batch in batches:
            out = [[], [], [], [], [], [], []]
            for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes()
                if len(data) >= length:
                    places, names = anchors_of(data, length)
                    out[0] += [doc_id] * len(places)
                    out[1] += [key] * len(places)
                    out[2] += places.tolist()
                    out[3] += names.tolist()
                    out[4] += [xxhash.xxh3_64_intdigest(data[max(0, p - before):p + length], min(p, before)) >> 1
                               for p in places.tolist()]
                    # short hashes do: a group may hold more than it must; -1 where the text is too short
                    out[5] += [xxhash.xxh32_intdigest(data[p - left:p]) >> 1 if p >= left else -1 for p in places.tolist()]
                    out[6] += [xxhash.xxh32_intdigest(data[p:p + right]) >> 1 if p + right <= len(data) else -1
                               for p in places.tolist()]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in out[:5]] + [pa.array(c, pa.int32()) for c in out[5:]],
                                  ["doc_id", "text_key", "place", "name", "around", "left", "right"])

    def find_names(batches):
        for batch in batches:
            texts = (text.as_buffer().to_pybytes() for text in batch["text"])
            found = [anchors_of(data, length)[1] for data in texts if len(data) >= length]
            yield pa.record_batch([np.concatenate([np.empty(0, np.int64), *found])], ["name"])

    anchors = rows.select(F.col("doc_id").cast("long"), "text_key", "text").mapInArrow(
        find, "doc_id long, text_key long, place long, name long, around long, left int, right int")
    # Most names occur once.  They are found first, by themselves, so that only the other anchors are stored.
    # The counts are combined before the shuffle, so a common name is no large task.
    again = rows.select("text").mapInArrow(find_names, "name long").groupBy("name").agg(
        F.count("*").alias("n")).where("n > 1").select("name")
    anchors = stored(spark, anchors.join(again, "name"), "repeated-anchors")
    alike = stored(spark, anchors.groupBy("name", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "place", "left", "right")).alias("one")), "alike")
    # equal surroundings: every string around the anchor occurs again
    whole = anchors.join(alike.where("n > 1").select("name", "around"), ["name", "around"]).select(
        "doc_id", "text_key", F.greatest(F.col("place") - before, F.lit(0)).alias("start"),
        (F.col("place") + length).alias("end"))

    members = alike.select("one.*", "name").select("doc_id", "text_key", "place", F.explode(F.array(
        F.struct(F.lit(True).alias("is_left"), F.col("left").alias("half"), F.xxhash64("name", F.lit(0), "left").alias("group")),
        F.struct(F.lit(False).alias("is_left"), F.col("right").alias("half"), F.xxhash64("name", F.lit(1), "right").alias("group")),
    )).alias("at")).where("at.half >= 0").select("doc_id", "text_key", "place", "at.is_left", "at.group")
    groups = members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(spark, members.join(groups.select("group", (F.col("n") > sorted_most).alias("large")), "group"), "members")

    def sides(members: DataFrame) -> DataFrame:
        """The text before and after each anchor, as far as the strings of its group reach."""
        places = members.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("place", "is_left", "group")).alias("places"))
        return join_by_row(rows.select("doc_id", "text_key", "text"), places, "inner").select(
            "doc_id", "text_key", F.col("text").cast("binary").alias("data"), F.explode("places").alias("at")).select(
            "doc_id", "text_key", "at.place", "at.group",
            F.expr(f"least(at.place, if(at.is_left, {before}, {left - 1}))").alias("reach"),
            F.expr(f"if(at.is_left, {length - left}, {length})").alias("ahead"), "data").select(
            "doc_id", "text_key", "place", "group",
            F.expr("substring(data, int(place - reach) + 1, int(reach))").alias("before"),
            F.expr("substring(data, int(place) + 1, ahead)").alias("after"))

    def compare(batches):
        def spans(rows: list[dict]) -> pa.RecordBatch:
            found = repeated_offsets([r["group"] for r in rows], [r["before"][::-1] for r in rows],
                                     [r["after"] for r in rows], length)
            edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (at, first), (_, past) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            own = [rows[i] for i in at.tolist()]
            place = np.array([r["place"] for r in own], np.int64)
            return pa.record_batch([pa.array([r[c] for r in own], pa.int64()) for c in ("doc_id", "text_key")] + [
                pa.array(place - past + 1), pa.array(place - first + length)], ["doc_id", "text_key", "start", "end"])

        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            last = held[-1]["group"] if held else None
            cut = next((i for i in range(len(held), 0, -1) if held[i - 1]["group"] != last), 0)
            if cut >= 20_000:  # whole groups only
                yield spans(held[:cut])
                held = held[cut:]
        if held:
            yield spans(held)

    # stored by itself, so the texts shuffled for it are gone before the spans are put together
    partial = stored(spark, sides(members.where("not large")).repartition("group").sortWithinPartitions("group").mapInArrow(
        compare, "doc_id long, text_key long, start long, end long"), "compared")

    def strings(batches):
        for batch in batches:
            for a in range(0, len(batch), 500):
                out = [[], [], [], [], []]
                for r in batch.slice(a, 500).to_pylist():
                    data, reach = r["before"] + r["after"], len(r["before"])
                    starts = range(len(data) - length + 1)
                    for column, value in zip(out, (r["doc_id"], r["text_key"], r["group"])):
                        column += [value] * len(starts)
                    out[3] += [r["place"] - reach + i for i in starts]
                    # with the place of the anchor, or a string with two equal anchors would count twice
                    out[4] += [xxhash.xxh3_64_intdigest(data[i:i + length], reach - i) >> 1 for i in starts]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in out], ["doc_id", "text_key", "group", "start", "string"])

    if not members.where("large").isEmpty():
        found = stored(spark, sides(members.where("large")).mapInArrow(
            strings, "doc_id long, text_key long, group long, start long, string long"), "strings")
        twice = found.groupBy("group", "string").agg(F.count("*").alias("n")).where("n > 1").select("group", "string")
        partial = partial.union(found.join(twice, ["group", "string"]).select(
            "doc_id", "text_key", "start", (F.col("start") + length).alias("end")))
    removed = stored(spark, whole.union(partial).distinct().groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "removed")

    def cut_out(batches):
        for batch in batches:
            kept, counts, runs = [], [], []
            for data, spans in zip(batch["data"], batch["spans"].to_pylist()):
                data, parts, end, n = data.as_buffer().to_pybytes(), [], 0, 0
                for span in spans or []:
                    start, past = span["start"], min(span["end"], len(data))
                    if whole_characters:
                        while start > 0 and data[start] & 0xC0 == 0x80:
                            start -= 1
                        while past < len(data) and data[past] & 0xC0 == 0x80:
                            past += 1
                    if start > end or not n:
                        parts.append(data[end:start])
                        n += 1
                    end = max(end, past)
                kept.append(b"".join([*parts, data[end:]]))
                counts.append(len(data) - len(kept[-1]))
                runs.append(n)
            yield pa.record_batch([batch["row"], batch["doc_id"], pa.array(kept, pa.binary()), pa.array(
                [len(k) + c for k, c in zip(kept, counts)], pa.int64()), pa.array(counts, pa.int64()), pa.array(runs, pa.int64())],
                ["row", "doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = join_by_row(rows.select("row", "doc_id", "text_key"), removed).select(
        "row", "doc_id", F.coalesce("row.text", F.lit("")).cast("binary").alias("data"), "spans")
    schema = joined.select("row", "doc_id").schema.add("kept", "binary").add("n_bytes", "long").add(
        "n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(cut_out, schema)


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the digest of what is left."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
