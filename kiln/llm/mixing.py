"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents are aggregated by membership pattern (the set of sources that hold
them).  In the flow network each source has a quota of words, each pattern
offers its words once, twice, up to ``MOST_COPIES`` times, and every further
copy costs more, so that fresh text goes first and repetition is spread
evenly.  The network has one node per source and pattern, whatever the number
of documents.  The flow gives each pattern a number of words; whole copies of
all its documents and a seeded selection of one more copy fill it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.steps import stored
from kiln.llm.words import WORD_PATTERN
from kiln.workspace import read_table

MOST_COPIES = 3
#: About so many documents of a pattern are fitted together to end its selection.
FITTED = 2000
#: Weights of the sources in the order of their names, null last, repeating.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def capped_targets(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Share the total of ``sizes`` by weight; a source stops at ``most`` times
    its size, and the others share what it leaves, until none is above."""
    targets, left = {}, float(sum(sizes.values()))
    while open_ := [s for s in sizes if s not in targets]:
        unit = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if unit * weights[s] > most * sizes[s]]
        targets |= {s: float(most * sizes[s]) if over else unit * weights[s] for s in over or open_}
        left -= sum(targets[s] for s in over)
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict, copies: int = MOST_COPIES) -> dict[tuple, int]:
    """Words that each membership pattern supplies: a minimum-cost flow from
    the patterns' sizes to the sources' quotas, where copy ``c`` of a word costs
    ``2c - 1``.  Successive cheapest paths, each filled to its capacity."""
    supplied = dict.fromkeys(patterns, 0)
    sent: dict[tuple, dict] = {p: defaultdict(int) for p in patterns}  # pattern -> source -> words
    holders = defaultdict(list)
    for pattern in patterns:
        for source in pattern:
            holders[source].append(pattern)
    for source, quota in quotas.items():
        need = int(round(quota))
        while need > 0:
            # cheapest pattern with room, reached directly or by rerouting others' words
            best, queue, seen = None, [(0, 0, source, ())], set()
            order = 0
            while queue:
                cost, _, at, path = heapq.heappop(queue)
                if best is not None and cost >= best[0]:
                    break
                if at in seen:
                    continue
                seen.add(at)
                for pattern in holders[at]:
                    used = supplied[pattern]
                    if patterns[pattern] and used < copies * patterns[pattern]:
                        copy = used // patterns[pattern]
                        total = cost + 2 * copy + 1
                        if best is None or total < best[0]:
                            best = (total, path + ((at, pattern),), (copy + 1) * patterns[pattern] - used)
                    for other, words in sent[pattern].items():
                        if words and other not in seen:
                            order += 1
                            heapq.heappush(queue, (cost, order, other, path + ((at, pattern),)))
            if best is None:
                break  # every copy that this source can reach is in use
            _, path, room = best
            moved = [(path[i][1], path[i + 1][0]) for i in range(len(path) - 1)]
            step = min(need, room, *(sent[p][s] for p, s in moved))
            for at, pattern in path:
                sent[pattern][at] += step
            for pattern, other in moved:
                sent[pattern][other] -= step
            supplied[path[-1][1]] += step
            need -= step
    return supplied


def mix_sources(docs: DataFrame, members: Column, weigh, id_col: str = "doc_id", text_col: str = "text",
                seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document.

    ``members`` is the array of sources that hold a document (null elements
    name the source null; a null or empty array counts as that source too);
    ``weigh(source names)`` gives their weights.  Result: doc_id, text_print
    (xxhash64 of the text), members, size (words), source_size and target (both of
    the first member), taken.  Words
    are taken in whole copies of a document, at most ``MOST_COPIES``.  A document
    without words adds none.  Selection follows a seeded hash of id and text,
    so that reruns agree; an empty table gives an empty result.
    """
    pattern = F.array_sort(F.array_distinct(F.transform(
        F.when(F.size(members) > 0, members).otherwise(F.array(F.lit(None).cast("string"))),
        lambda s: F.struct(s.isNull().alias("unnamed"), s.alias("name")))))
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_print"), pattern.alias("pattern"),
                          word_count(F.col(text_col)).alias("size"))
    rows = stored(ordered.withColumn("at", F.xxhash64("doc_id", "text_print", F.lit(seed))), "mix-sizes")

    totals = {tuple(m.name for m in r.pattern): (r.words, r.docs) for r in
              rows.groupBy("pattern").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")).collect()}
    sizes = defaultdict(int)
    for names, (words, _) in totals.items():
        for name in names:
            sizes[name] += words
    targets = capped_targets(sizes, weigh(sizes)) if sizes else {}
    supplied = route_words({p: words for p, (words, _) in totals.items()}, targets)

    plan = [([(n is None, n) for n in p], supplied[p] // words if words else 0, supplied[p] % words if words else 0,
             max(1, count // FITTED), sizes[p[0]], targets[p[0]]) for p, (words, count) in totals.items()]
    shares = docs.sparkSession.createDataFrame(
        plan, "pattern array<struct<unnamed boolean, name string>>, copies long, rest long, parts long, "
              "source_size long, target double").withColumn("part_of", F.xxhash64("pattern"))
    rows = rows.join(F.broadcast(shares), "pattern").withColumn(
        "part", F.pmod(F.shiftright("at", 20), F.col("parts")))

    # the parts before the one where the rest runs out are taken once more as a whole
    running = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (rows.where("rest > 0").groupBy("pattern", "part", "rest").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(running) - F.col("words"))
             .where("before < rest")
             .select("pattern", "part", (F.col("rest") - F.col("before")).alias("room"),
                     (F.col("before") + F.col("words") <= F.col("rest")).alias("whole")))
    rows = rows.join(parts, ["pattern", "part"], "left")
    columns = ["doc_id", "text_print", "pattern", "size", "source_size", "target", "taken"]
    settled = rows.where("room IS NULL OR whole").withColumn(
        "taken", F.col("size") * (F.col("copies") + F.coalesce("whole", F.lit(False)).cast("long")))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["at", "doc_id", "size"])
        room, more = int(part["room"].iloc[0]), np.zeros(len(part), dtype=np.int64)
        for i, size in enumerate(part["size"]):
            if size <= room:
                more[i], room = size, room - size
        return part.assign(taken=part["size"] * part["copies"] + more)[["doc_id", "text_print", "part_of", "size", "taken"]]

    id_type = rows.schema["doc_id"].dataType.simpleString()
    last = (rows.where("NOT whole").select("doc_id", "text_print", "part_of", "size", "at", "copies", "room").groupBy("part_of")
            .applyInPandas(fit, f"doc_id {id_type}, text_print long, part_of long, size long, taken long")
            .join(F.broadcast(shares), "part_of"))
    return settled.select(columns).unionByName(last.select(columns)).withColumn(
        "pattern", F.transform("pattern", lambda m: m["name"])).withColumnRenamed("pattern", "members")


def repeating_weights(names) -> dict:
    """The weights 5, 2, 1, 5, ... in the order of code points, null last."""
    ordered = sorted(names, key=lambda n: (n is None, n or ""))
    return {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(ordered)}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table: doc_id, size, source_size, target,
    taken, for sources that weigh 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, F.array("source"), repeating_weights).drop("members", "text_print")
