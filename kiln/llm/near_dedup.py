"""Near duplicates by ProbMinHash signatures, banding and exact verification.

A document is the set of its runs of five words (shingles).  Each shingle sends
points of a Poisson process, whose rate is its weight, to random signature
places; a place keeps the shingle whose point arrives first.  Shingles stop as
soon as all places have earlier points.  Two signatures agree in a place with the
probability Jaccard similarity of the weighted shingles.  With equal weights that
is the similarity which links are defined by.  A text in which shingles repeat
has a second signature, where these weigh more.

Texts with the same shingles count once.  Documents that agree in a whole band of
places become candidates, and these are compared exactly, by shared shingles.
A connected group of candidates meets in one task if it fits; a larger one is
dealt over tasks so that all texts that share a band still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.steps import stored
from kiln.llm.words import combine, scramble, text_steps, whole_windows, window_names, word_names, word_spans
from kiln.workspace import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share a band of 7 places with probability 0.21; that none of 40 bands is shared has 1 : 12,000.
BANDS, PLACES = 40, 7
#: Shingles in one block of a group that is too large for one task.
BLOCK_SHINGLES = 250_000


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each row, in order of row and value: (row,
    shingle, times it occurs).  A text of fewer words is one shingle."""
    begins, ends, rows = word_spans(data, offsets)
    names = word_names(data, begins, ends)
    at, row = whole_windows(rows, width)
    found, owners = [window_names(names, width)[at]], [row]
    counts = np.diff(rows)
    for short in range(1, width):
        own = np.flatnonzero(counts == short)
        found.append(scramble(window_names(names, short)[rows[own]] + np.uint64(short)) if len(own) else names[:0])
        owners.append(own)
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])])[:len(found)])
    return owners[first], found[first], np.diff(first, append=len(found))


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, rows: int, places: int) -> np.ndarray:
    """ProbMinHash of ``rows`` weighted sets: for each place the low half of the
    element whose point came first (``rows`` x ``places``)."""
    best = np.full(rows * places, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner, element, weight = owners, elements, weights
    time, sent, batch = np.zeros(len(elements)), 0, 1
    while len(owner):
        numbers = np.arange(sent + 1, sent + batch + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = scramble(element[:, None] + numbers)
        waits = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        place = ((scramble(random) >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        # the arrival time's bits order like the time itself; the element breaks ties
        points = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
            element & np.uint64(0xFFFFFFFF))[:, None]
        np.minimum.at(best, (owner[:, None] * places + place).ravel(), points.ravel())
        open_rows = np.unique(owner)
        latest = np.zeros(rows, dtype=np.uint64)
        latest[open_rows] = best.reshape(rows, places)[open_rows].max(axis=1)
        going = points[:, -1] < latest[owner]
        owner, element, weight, time = owner[going], element[going], weight[going], times[going, -1]
        sent, batch = sent + batch, min(batch * 2, 512)
    return (best & np.uint64(0xFFFFFFFF)).reshape(rows, places)


def _bands(owners: np.ndarray, elements: np.ndarray, times: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the bands of each row, and where each row's bands begin and end.
    Without repeated shingles both signatures are the same, and one is enough."""
    repeating = np.unique(owners[times > 1])
    own = np.isin(owners, repeating)
    places = np.concatenate([
        signatures(owners, elements, np.ones(len(elements)), rows, BANDS * PLACES),
        signatures(np.searchsorted(repeating, owners[own]), elements[own], 1 + np.log(times[own]), len(repeating), BANDS * PLACES),
    ]).reshape(-1, BANDS, PLACES)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), places.shape[:2])
    for i in range(PLACES):
        bands = combine(bands, places[:, :, i])
    row = np.concatenate([np.arange(rows), repeating])
    order = np.argsort(row, kind="stable")
    return bands[order].ravel(), np.searchsorted(row[order], np.arange(rows + 1)) * BANDS


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, print, row, alike (digest of the shingle set), size, bands."""
    schema = pa.schema([("row", pa.int64()), ("alike", pa.binary()), ("size", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_steps(batch.column(3)):
                rows = len(offsets) - 1
                owners, found, times = shingles(data, offsets)
                bands, ends = _bands(owners, found, times, rows)
                cuts = np.searchsorted(owners, np.arange(rows + 1))
                sizes = np.diff(cuts)
                digests = [hashlib.blake2b(found[a:b].tobytes(), digest_size=16).digest() if b > a else None
                           for a, b in zip(cuts[:-1], cuts[1:])]
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), bands.astype(np.int64))
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), lists],
                    names=["doc_id", "print", "row", *schema.names[1:]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "print", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        sign, f"doc_id {id_type}, print long, row long, alike binary, size long, bands array<long>")


def _similar(members: list[tuple[int, np.ndarray]], least: float) -> Iterator[tuple[int, int]]:
    """Links that connect the same members as all pairs of at least the given
    similarity: each reached member is compared with all that are not reached."""
    ids = np.array([m[0] for m in members])
    sizes = np.array([len(m[1]) for m in members])
    owners = np.repeat(np.arange(len(members)), sizes)
    found = np.concatenate([m[1] for m in members])
    order = np.argsort(found, kind="stable")
    found, owners = found[order], owners[order]
    unseen = np.ones(len(members), dtype=bool)
    for start in range(len(members)):
        if not unseen[start]:
            continue
        unseen[start], queue = False, [start]
        while queue and unseen.any():
            at = queue.pop()
            own = members[at][1]
            low, high = np.searchsorted(found, own, "left"), np.searchsorted(found, own, "right")
            counts = high - low
            places = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
            common = np.bincount(owners[places], minlength=len(members))
            near = np.flatnonzero(unseen & (common >= least * (sizes + sizes[at] - common) - 1e-9))
            unseen[near] = False
            queue += near.tolist()
            for other in near:
                yield int(ids[at]), int(ids[other])


def meeting_units(groups: DataFrame) -> DataFrame:
    """Where the texts of candidate groups (row, doc_id, print, size, bands, label)
    meet: doc_id, print, row, unit.  All texts that share a band share a unit.

    A group that fits a task is one unit.  The texts of a larger one meet either
    band by band, where its chains are long, or as a whole, where nearly all of them
    share bands: whichever sends fewer rows.  What is still too large for a task is
    dealt as pairs of blocks.
    """
    blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES)
    totals = groups.groupBy("label").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("texts"))
    sized = groups.join(totals, "label")
    banded = sized.where("blocks > 1").select("doc_id", "print", "row", "size", "label", F.explode(F.array_distinct("bands")).alias("band"))
    # bands with the same texts need to meet once
    met = (banded.groupBy("label", "band").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("row")).alias("which"))
           .where("texts > 1").groupBy("label", "which", "texts", "blocks").agg(F.min("band").alias("band")))
    met = stored(met.drop("which"), "bands")
    sent = F.col("texts") * F.greatest(F.lit(1), F.col("blocks") - 1)
    chained = (met.groupBy("label").agg(F.sum(sent).alias("by_band")).join(totals.withColumn("whole", sent), "label")
               .where("by_band < whole").select("label"))
    chained = stored(chained, "chained-groups")
    places = sized.join(chained, "label", "left_anti").select("doc_id", "print", "row", F.col("label").alias("place"), "blocks").unionByName(
        banded.join(met.join(chained, "label", "left_semi").drop("texts"), ["label", "band"])
        .select("doc_id", "print", "row", F.col("band").alias("place"), "blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks"))
    units = places.withColumn("own", own).withColumn("other", F.explode(
        F.when(F.col("blocks") > 1, F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own")))
        .otherwise(F.array(F.lit(0).cast("long")))))
    return units.select("doc_id", "print", "row", F.struct("place", F.least("own", "other").alias("low"),
                                                           F.greatest("own", "other").alias("high")).alias("unit"))


def _verified_links(groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between the similar texts of each candidate group (see ``meeting_units``)."""
    units = meeting_units(groups)
    units = units.groupBy("doc_id", "print", "row").agg(F.collect_list("unit").alias("units"))
    # candidates grow with the corpus: no broadcast, at any size
    units = units.withColumnsRenamed({"doc_id": "own_id", "print": "own_print"}).hint("shuffle_hash")
    rows = (texts.join(units, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("print") == F.col("own_print")))
            .select("row", "units", "text").mapInArrow(_with_shingles, "row long, units array<struct<place long, low long, high long>>, found binary")
            .select(F.explode("units").alias("unit"), "row", "found"))
    parts = rows.select(F.xxhash64("unit").alias("unit"), "row", "found").repartition("unit").sortWithinPartitions("unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, members, seen = None, [], set()
        links: list[tuple[int, int]] = []

        def close() -> None:
            if len(members) > 1:
                links.extend(_similar(members, least))

        for batch in batches:
            for key, row, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != unit:
                    close()
                    unit, members, seen = key, [], set()
                if row not in seen:
                    seen.add(row)
                    members.append((row, np.frombuffer(found, np.uint64)))
            yield _link_batch(links)
            links.clear()
        close()
        yield _link_batch(links)

    return parts.mapInArrow(compare, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        # copies without ids, or with the same one, all meet the row that stands for them
        batch = batch.filter(pa.array([not (row in seen or seen.add(row)) for row in batch.column(0).to_pylist()], pa.bool_()))
        for first, data, offsets in text_steps(batch.column(2)):
            owners, found, _ = shingles(data, offsets)
            cuts = np.searchsorted(owners, np.arange(len(offsets)))
            part = batch.slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["row", "units", "found"])


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Give every row of ``docs`` the class of its near duplicates.

    Two texts are linked when the Jaccard similarity of their five-word shingles
    is at least ``similarity``; a class is what links connect.  Result: doc_id,
    class_id (the smallest id in the class), kept (true for one row of each
    class, one with that id), text_print (xxhash64 of the text, which tells rows
    with the same id apart).  A text without words, null included, is a class of its
    own; a text of one to four words is one shingle.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    rows = stored(_signed(texts), "signatures")
    # one row for each set of shingles, the others follow it
    firsts = stored(rows.where("alike IS NOT NULL").groupBy("alike").agg(
        F.min_by(F.struct("row", "doc_id", "print", "size", "bands"), "row").alias("r")).select("alike", "r.*"), "distinct-sets")
    bands = firsts.select("row", F.explode(F.array_distinct("bands")).alias("band"))
    shared = bands.groupBy("band").agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least < most")
    candidates = components(bands.join(shared, "band").where("row <> least").select("row", "least"))
    groups = stored(firsts.drop("alike").join(candidates.withColumnRenamed("node", "row"), "row"), "candidates")
    labels = components(_verified_links(groups, texts, similarity))

    classes = rows.select("row", "doc_id", "print", "alike").join(firsts.select("alike", F.col("row").alias("node")), "alike", "left").join(
        labels, "node", "left").select("doc_id", "print", "row", F.coalesce("label", "node", "row").alias("label"))
    classes = stored(classes, "classes")
    best = classes.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best"))
    return classes.join(best, "label").select("doc_id", F.col("best.doc_id").alias("class_id"),
                                              (F.col("row") == F.col("best.row")).alias("kept"), F.col("print").alias("text_print"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).drop("text_print")
