"""Exact removal of passages that an earlier document holds already.

Every byte string of a given length (the window) that also starts in a document
with a smaller id is removed.  The work is that of a suffix array over the
whole collection, cut into groups that Spark can spread:

1. Each window contains one anchor, the 16-byte string with the smallest hash
   in it.  Equal windows have equal anchors, so only places with the same
   anchor are ever compared.  Neighbouring windows mostly share their anchor
   and form one region.
2. A region that occurs whole in an earlier document is removed at once.
3. What is left are anchors with different surroundings, as at the ends of a
   shared passage.  For each anchor, the text after it and the reversed text
   before it are suffix-sorted: prefix polynomial hashes and binary search find
   the common extension of two strings, which a merge sort compares by.  The
   common extensions of neighbours are verified byte by byte and then tell
   which windows are equal.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import byte_blocks
from moodgrid.session import new_run_dir

ANCHOR = 16
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
PLACE_BITS = 31  # of a byte's place in a block
PLACES = (1 << PLACE_BITS) - 1
RESULT = "n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A fixed random number for each byte value."""
    return np.frombuffer(hashlib.shake_256(b"byte values").digest(2048), np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def regions(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, for texts laid end to end.

    Returns text, number within the text, first window, windows, anchor place,
    anchor hash and region hash of each run.
    """
    n, width = len(data), window - ANCHOR + 1
    if n < window:
        return (np.zeros(0, np.int64),) * 5 + (np.zeros(0, np.uint64),) * 2
    size = 1 << n.bit_length()
    inverse = _powers(pow(BASE, -1, 1 << 64), size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(BASE, size)[:n], out=sums[1:])
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:n - ANCHOR + 1])
    least = (grams & ~np.uint64(PLACES)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(PLACES)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    anchor[np.arange(len(anchor)) + window > offsets[text + 1]] = -1  # reaches into the next text
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[first, len(anchor)])
    whole = anchor[first] >= 0
    first, count = first[whole], count[whole]
    text, anchor = text[first], anchor[first]
    number = np.arange(len(first)) - np.searchsorted(text, text)
    region = _mixed((sums[first + count - 1 + window] - sums[first]) * inverse[first])
    return text, number, first - offsets[text], count, anchor - offsets[text], grams[anchor], region


def _tags(region: np.ndarray, number: np.ndarray) -> np.ndarray:
    """One value for a region's hash and its number in its text."""
    return (region + number.astype(np.uint64) * np.uint64(BASE)).view(np.int64)


def _first_in_run(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For sorted rows, the first value of each run of equal keys, on every row of the run."""
    new = np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]
    return values[np.flatnonzero(new)[np.cumsum(new) - 1]]


def _anchor_rows(window: int):
    """(gram, region, number, doc, part, known) of every region; `known` ones repeat an
    earlier text of the same block, and go to any task instead of their anchor's."""
    def run(batches):
        for batch in batches:
            docs, parts, row = batch.column(0).to_numpy(), batch.column(1).to_numpy(), 0
            for data, offsets in byte_blocks(batch.column(2), 1 << 19):
                text, number, _, _, _, gram, region = regions(data, offsets, window)
                doc, part = (x[row:row + len(offsets) - 1][text] for x in (docs, parts))
                row += len(offsets) - 1
                if len(doc):
                    order = np.lexsort((doc, region))
                    known = np.empty(len(doc), bool)
                    known[order] = doc[order] > _first_in_run(doc[order], region[order])
                    yield pa.RecordBatch.from_pydict({
                        "gram": np.where(known, _tags(region, number), gram.view(np.int64)),
                        "region": region.view(np.int64), "number": number.astype(np.int32), "doc": doc, "part": part,
                        "known": known})
    return run


def _whole_groups(batches, key: str, rows: int = 200_000):
    """Tables of about `rows` rows or more that never split a key; input is sorted by it."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, count = table.slice(cut).to_batches(), len(table) - cut
    if count:
        yield pa.Table.from_batches(held)


def _compare_regions(batches):
    """(doc, part, tag, gram): regions found whole in an earlier document (gram null),
    and those whose anchor an earlier document has with other surroundings."""
    for table in _whole_groups(batches, "gram"):
        columns = [table[c].to_numpy() for c in ("gram", "region", "number", "doc", "part", "known")]
        gram, region, _, doc, _, known = columns
        order = np.lexsort((doc, region, known, gram))
        gram, region, number, doc, part, known = (x[order] for x in columns)
        first = _first_in_run(doc, gram, known, region)
        start = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (known[1:] != known[:-1])])
        sizes = np.diff(np.r_[start, len(gram)])
        mixed = np.repeat(np.maximum.reduceat(first, start) > np.minimum.reduceat(doc, start), sizes) & ~known
        whole = known | (doc > first)
        out = whole | mixed
        tag = _tags(region[out].view(np.uint64), number[out])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[out]), pa.array(part[out]), pa.array(tag), pa.array(gram[out], mask=whole[out])],
            ["doc", "part", "tag", "gram"])


def _cut_regions(window: int):
    """Surroundings of the wanted anchors of each text: the bytes before (in
    reverse) and after them, as far as windows with the anchor reach."""
    kind = pa.list_(pa.struct([("tag", pa.int64()), ("gram", pa.int64()), ("before", pa.binary()),
                               ("after", pa.binary()), ("shortest", pa.int32())]))

    def run(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out, row = [], 0
        for data, offsets in byte_blocks(texts, 1 << 19):
            text, number, first, count, anchor, gram, region = regions(data, offsets, window)
            tags = _tags(region, number)
            bounds = np.searchsorted(text, np.arange(len(offsets)))
            for i in range(len(offsets) - 1):
                asked = wanted[row + i].values.to_numpy()
                mine = slice(bounds[i], bounds[i + 1])
                hits = np.flatnonzero(np.isin(tags[mine], asked)) + bounds[i]
                rows = []
                for r in hits.tolist():
                    at, start = int(offsets[i]) + int(anchor[r]), int(offsets[i]) + int(first[r])
                    end = start + int(count[r]) - 1 + window
                    rows.append({"tag": int(tags[r]), "gram": int(gram[r:r + 1].view(np.int64)[0]),
                                 "before": data[start:at][::-1].tobytes(), "after": data[at + ANCHOR:end].tobytes(),
                                 "shortest": at - (start + int(count[r]) - 1)})
                out.append(rows)
            row += len(offsets) - 1
        return pa.array(out, kind)

    return F.arrow_udf(run, "array<struct<tag:bigint,gram:bigint,before:binary,after:binary,shortest:int>>")


def suffix_sort(strings: list[bytes], group: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings within their groups, and the bytes each shares
    with the one before it in that order (none across groups).

    `group` is sorted.  Strings have at most `longest` bytes.
    """
    n = len(strings)
    length = np.fromiter(map(len, strings), np.int64, n)
    text = np.frombuffer(b"".join(s.ljust(longest, b"\0") for s in strings), np.uint8).reshape(n, longest)
    prefix = np.zeros((n, longest + 1), np.uint64)
    np.cumsum(_byte_values()[text] * _powers(BASE, longest), axis=1, out=prefix[:, 1:])

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.minimum(length[a], length[b])
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = prefix[a, middle] == prefix[b, middle]
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as a sorts before, like or after b."""
        at = common(a, b)
        ends = (at == length[a]) | (at == length[b])
        here = np.minimum(at, longest - 1)
        return np.sign(np.where(ends, length[a] - length[b], text[a, here].astype(np.int64) - text[b, here]))

    start = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - start
    order, width = np.arange(n), 1
    while len(busy := np.flatnonzero(size > width)):  # places in groups not yet in one run
        base = start[busy] + (busy - start[busy]) // (2 * width) * (2 * width)
        end = start[busy] + size[busy]
        second = busy >= base + width
        low = np.where(second, base, np.minimum(base + width, end))
        high = np.where(second, base + width, np.minimum(base + 2 * width, end))
        other = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            sign = before(order[middle], order[busy[open_]])
            earlier = (sign < 0) | (sign == 0) & second[open_]  # ties keep their order
            low[open_[earlier]] = middle[earlier] + 1
            high[open_[~earlier]] = middle[~earlier]
        merged = order.copy()
        merged[busy - np.where(second, width, 0) + low - other] = order[busy]
        order, width = merged, 2 * width
    lcp = np.zeros(n, np.int64)
    if n > 1:
        a, b = order[:-1], order[1:]
        claimed = common(a, b)
        differ = text[a] != text[b]
        exact = np.minimum(np.where(differ.any(1), differ.argmax(1), longest), np.minimum(length[a], length[b]))
        if (exact[group[1:] == group[:-1]] != claimed[group[1:] == group[:-1]]).any():
            # Two different strings had one hash: sort by the bytes themselves.
            order = np.array(sorted(range(n), key=lambda i: (group[i], strings[i])))
            differ = text[order[:-1]] != text[order[1:]]
            exact = np.minimum(np.where(differ.any(1), differ.argmax(1), longest),
                               np.minimum(length[order[:-1]], length[order[1:]]))
        lcp[1:] = np.where(group[1:] == group[:-1], exact, -1)
    lcp[:1] = -1
    return order, lcp


def _match_windows(window: int):
    """(doc, part, tag, windows): for each region, a bit for each window that an
    earlier document has."""
    around = window - ANCHOR

    def run(batches):
        for table in _whole_groups(batches, "gram", 50_000):
            gram, tag, doc, part, shortest = (table[c].to_numpy() for c in ("gram", "tag", "doc", "part", "shortest"))
            before, after = table["before"].to_pylist(), table["after"].to_pylist()
            left, right = suffix_sort(before, gram, around), suffix_sort(after, gram, around)
            furthest = np.fromiter(map(len, before), np.int64, len(gram))
            found = np.zeros(len(gram), np.uint64)
            classes = np.zeros((2, len(gram)), np.int64)
            for reach in range(around + 1):  # bytes of the window before the anchor
                for side, (order, lcp), depth in ((0, left, reach), (1, right, around - reach)):
                    classes[side, order] = np.cumsum(lcp < depth) if depth else gram[order]
                rows = np.flatnonzero((shortest <= reach) & (reach <= furthest))
                if len(rows):
                    rows = rows[np.lexsort((doc[rows], *classes[:, rows]))]
                    later = doc[rows] > _first_in_run(doc[rows], *classes[:, rows])
                    bit = (furthest[rows[later]] - reach).astype(np.uint64)
                    found[rows[later]] |= np.uint64(1) << bit
            some = found > 0
            yield pa.RecordBatch.from_pydict({"doc": doc[some], "part": part[some], "tag": tag[some],
                                              "windows": found[some].view(np.int64)})
    return run


def _remove(window: int):
    """What is left of each text without the windows marked in `marks`."""
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("kept", pa.binary())])

    def run(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out, row = [], 0
        for data, offsets in byte_blocks(texts, 1 << 19):
            marked = [marks[row + i].values for i in range(len(offsets) - 1)]
            row += len(marked)
            if any(m is not None and len(m) for m in marked):
                text, number, first, count, _, _, region = regions(data, offsets, window)
                tags, bounds = _tags(region, number), np.searchsorted(text, np.arange(len(offsets)))
            for i, mine in enumerate(marked):
                body = data[offsets[i]:offsets[i + 1]]
                edges = np.zeros(0, np.int64)
                if mine is not None and len(mine):
                    asked = mine.field("tag").to_numpy()
                    own = tags[bounds[i]:bounds[i + 1]]
                    # Rows with one id get each other's marks; those of regions that this text lacks are not its own.
                    order = np.argsort(own)
                    place = np.searchsorted(own, asked, sorter=order)
                    held = np.isin(asked, own)
                    change = np.zeros(len(body) + 1, np.int64)
                    for r, bits in zip(order[place[held]], mine.field("windows").to_numpy().view(np.uint64)[held]):
                        r += bounds[i]
                        windows = np.arange(count[r], dtype=np.uint64)
                        at = first[r] + np.flatnonzero(bits >> windows & np.uint64(1))
                        change[at] += 1
                        change[at + window] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    body = body[~gone]
                out.append({"n_bytes": int(offsets[i + 1] - offsets[i]), "kept": body.tobytes(),
                            "n_removed": int((edges[1::2] - edges[::2]).sum()),
                            "spans": [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]})
        return pa.array(out, kind)

    return F.arrow_udf(run, RESULT)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept), one row for each row of `docs`.

    Texts are UTF-8 bytes and null ones are empty.  `spans` are the removed
    byte ranges, `kept` the remaining bytes in order.  Strings are judged on
    the input, not on what is left of earlier documents.  Rows with one id never
    remove each other's text; rows with a null id count as the last documents.

    `window` is 16 to 64 bytes above the anchor at most.
    """
    if not ANCHOR <= window < ANCHOR + 63:
        raise ValueError(f"window must be from {ANCHOR} to {ANCHOR + 62} bytes")
    no_id = F.lit(2 ** 63 - 1)
    known_id = F.col(doc_id).cast("bigint").isNotNull()
    # Texts without an id share one, and are told apart by `part` so that they don't meet in one task.
    texts = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), no_id).alias("doc"),
                        F.when(known_id, F.lit(0)).otherwise(F.hash(text)).alias("part"), F.col(text).alias("text"))
    rows = texts.mapInArrow(
        _anchor_rows(window), "gram bigint, region bigint, number int, doc bigint, part int, known boolean")
    marks = _stored(rows.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _compare_regions, "doc bigint, part int, tag bigint, gram bigint"), "marks")

    # Both joins below read this one exchange of the texts.
    row = ["doc", "part"]
    spread = texts.repartition(*row)
    wanted = marks.filter("gram is not null").groupBy(*row).agg(F.collect_set("tag").alias("wanted"))
    cut = (spread.join(wanted, row)
           .select(*row, F.explode(_cut_regions(window)("text", "wanted")).alias("r")).select(*row, "r.*"))
    matched = cut.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _match_windows(window), "doc bigint, part int, tag bigint, windows bigint")
    found = (marks.filter("gram is null").select(*row, "tag", F.lit(-1).cast("bigint").alias("windows"))
             .unionByName(matched).groupBy(*row).agg(F.collect_set(F.struct("tag", "windows")).alias("marks")))
    return (spread.join(found, row, "left")
            .select(F.nullif("doc", no_id).alias("doc_id"), _remove(window)("text", "marks").alias("r"))
            .select("doc_id", "r.*"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back."""
    path = new_run_dir(df.sparkSession, f"repeats/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
