"""Damped, fixed-round link ranking on DataFrames.

A rank vector is a DataFrame ``(id, rank)``.  Every round each id that holds a
rank sends ``rank / out_degree`` along each of its links, and a receiving id
gets ``(1 - d) / N + d * inflow``.  Two membership rules exist:

* ``prune``  -- the new rank set is exactly the ids that received a share; ids
  that received nothing drop out, and targets without a page record join in.
* ``retain`` -- the rank set is always the declared pages; a page that
  received nothing falls to ``(1 - d) / N`` and shares sent to undeclared ids
  are lost.

Layout, chosen so a round costs one shuffle of bare numbers:

* Ids are dealt to parts by their hash.  A part knows its ids by their place in
  it, and its links by the places of their two ends, so that rounds handle
  arrays of numbers and ids come back only with the result.
* In a round each part adds up what it sends to each target and writes one
  letter to every other part: the sums, in an order that both know.  Letters are
  the only shuffle, 8 bytes for each target that a part links to.
* Sources whose out-degree exceeds ``total_links / (4 * parts)`` are hubs.  There
  are fewer than ``4 * parts`` of them (their degrees cannot add up to more than
  all links).  Their links are kept by the parts of the targets, and a hub sends
  its share once to each part.  A hub holding a third of all links therefore
  never lands in one task.
* How much ranks change comes with the round itself, without comparing vectors.
* Several rounds run as one Spark job, a stage for each, since planning and
  starting a job takes longer than a round on small parts.  Lineage is cut after
  each such job with written ranks, in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root, shuffle_partitions, work_dir

PRUNE = "prune"
RETAIN = "retain"
MODES = (PRUNE, RETAIN)

LINKS_PER_PART = 2_000_000
PLACES = {
    "declared": bool, "degree": float, "source": np.int32, "position": np.int32, "receivers": np.int32, "targets": np.int64,
    "taken": np.int32, "hub_places": np.int64, "hub_links": np.int64,
}


def part_count(spark: SparkSession, links: int) -> int:
    """As few parts as keep all cores busy and each part small.

    A part takes a task in every round, and more parts send more letters, so Spark's number of shuffle partitions,
    which suits whole tables, would be too many.
    """
    return max(min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)), math.ceil(links / LINKS_PER_PART))


@dataclass
class Change:
    """What a round did to the ranks; an id missing before or after counts as 0 there."""

    l1: float
    largest: float
    ranked: int


@dataclass
class RankGraph:
    """Cached links of each part, reused by every round, and the ids that a part's places stand for."""

    parts: RDD
    ids: DataFrame
    keys: list[int]
    total_links: int
    hub_count: int

    def release(self) -> None:
        self.parts.unpersist()
        self.ids.unpersist()

    @property
    def places(self) -> dict[int, int]:
        return {key: at for at, key in enumerate(self.keys)}

    @property
    def partitions(self) -> int:
        return len(self.keys)

    def part_of(self, id: str) -> Column:
        return part_for(id, self.keys)


def part_for(id: str, keys: list[int]) -> Column:
    return F.element_at(F.lit(keys), F.pmod(F.hash(id), F.lit(len(keys))) + 1)


def part_keys(spark: SparkSession, parts: int) -> list[int]:
    """A number for each part, such that Spark's hash puts every part into a partition of its own."""
    numbers = spark.range(40 * parts).select(F.col("id").cast("int").alias("key"))
    found = numbers.groupBy(F.pmod(F.hash("key"), F.lit(parts)).alias("at")).agg(F.min("key").alias("key"))
    return [r["key"] for r in found.orderBy("at").collect()]


def flat(lists: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([pa.array([], lists.type.value_type), *(chunk.flatten() for chunk in lists.chunks)])


def one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(sender, part, src, dst)`` of one sender: a row for each part they lead to, with its distinct targets."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    links = pa.Table.from_batches(batches).sort_by("part").combine_chunks()
    part = links["part"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    src, dst = links["src"].combine_chunks(), links["dst"].combine_chunks()
    for a, b in zip(cuts, cuts[1:]):
        to = dst[a:b].dictionary_encode()
        position = to.indices.to_numpy().astype(np.int32).tobytes()
        columns = [links["sender"][a : a + 1].combine_chunks(), links["part"][a : a + 1].combine_chunks(), one_list(pa.concat_arrays([src[a:b]])), pa.array([position]), one_list(to.dictionary)]
        yield pa.RecordBatch.from_arrays(columns, names=["sender", "part", "sources", "position", "ids"])


def _placed(sent: pa.Table, known: pa.Table) -> pa.Table:
    """One part's ids, and its links by the places of their ends among these.

    ``sent`` has the links that leave the part, ``known`` the ids that others link to, declared pages and hubs.
    """
    sent, known = sent.sort_by("part"), known.sort_by([("sender", "ascending"), ("hub", "ascending")])
    sources = flat(sent["sources"])
    ids = pc.unique(pa.concat_arrays([sources, flat(known["ids"])]))
    places = lambda values: pc.index_in(values, ids).to_numpy(zero_copy_only=False).astype(np.int32)
    of = lambda kind: known.filter(pc.equal(known["kind"], kind))
    declared = np.zeros(len(ids), bool)
    declared[places(flat(of("page")["ids"]))] = True
    source = places(sources)
    degree = np.bincount(source, minlength=len(ids)).astype(float)
    hubs, hub_links = of("hub"), of("hub link")
    own = places(flat(hubs["ids"]))
    degree[own] = flat(hubs["links"]).to_numpy()
    numbers = np.repeat(hub_links["hub"].to_numpy(), pc.list_value_length(hub_links["ids"]).to_numpy())
    targets = pc.list_value_length(sent["ids"]).to_numpy().astype(np.int64)
    position = np.frombuffer(b"".join(sent["position"].to_pylist()), np.int32)
    position = position + np.repeat(np.cumsum(targets) - targets, pc.list_value_length(sent["sources"]).to_numpy())
    arrays = [
        declared, degree, source, position.astype(np.int32), sent["part"].to_numpy().astype(np.int32), targets,
        places(flat(of("target")["ids"])), np.stack([hubs["hub"].to_numpy(), own]).astype(np.int64),
        np.stack([numbers, places(flat(hub_links["ids"])), flat(hub_links["links"]).to_numpy()]).astype(np.int64),
    ]
    part = (sent["sender"] if len(sent) else known["part"])[:1].combine_chunks()
    names = ["part", "ids", *PLACES]
    return pa.Table.from_arrays([part, one_list(ids), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], names=names)


def build_rank_graph(
    links: DataFrame,
    pages: DataFrame | None = None,
    partitions: int | None = None,
    min_hub_degree: int = 65536,
) -> RankGraph:
    """Prepare links ``(src, dst)`` (one row per link occurrence) for ranking.

    ``pages`` holds the declared ids ``(id)`` that the retain mode keeps; the
    prune mode does not need it.  Out-degrees count every occurrence.
    """
    spark = links.sparkSession
    links = saved(links.select("src", "dst"))
    total = links.count()
    p = partitions or part_count(spark, total)
    keys = part_keys(spark, p)
    kind = links.schema["src"].dataType.simpleString()
    threshold = max(min_hub_degree, math.ceil(total / (4 * p)))
    # Fewer than 4 * p sources can exceed total / (4 * p) links.
    hubs = links.groupBy("src").agg(F.count("*").alias("links")).where(F.col("links") > threshold).collect() if total > threshold else []
    known = []
    if hubs:
        table = F.broadcast(spark.createDataFrame([(i, *h) for i, h in enumerate(hubs)], f"hub int, src {kind}, out_degree bigint"))
        of_hubs = links.join(table, "src").groupBy("hub", "dst").agg(F.count("*").alias("links")).groupBy("hub", part_for("dst", keys).alias("part"))
        of_hubs = of_hubs.agg(F.collect_list(F.struct("dst", "links")).alias("to"))
        known.append(of_hubs.select("part", F.lit(None).cast("int").alias("sender"), F.lit("hub link").alias("kind"), "hub", F.col("to.dst").alias("ids"), F.col("to.links").alias("links")))
        known.append(table.select(part_for("src", keys), F.lit(None), F.lit("hub"), "hub", F.array("src"), F.array("out_degree")))
        links = links.join(table, "src", "left_anti")
    none = [F.lit(None).cast("int").alias("hub"), F.col("ids"), F.lit(None).cast("array<bigint>").alias("links")]
    with static_plans(spark, p):
        ends = links.select(part_for("src", keys).alias("sender"), part_for("dst", keys).alias("part"), "src", "dst").repartition(p, "sender")
        sent = ends.mapInArrow(_addressed, f"sender int, part int, sources array<{kind}>, position binary, ids array<{kind}>").persist(StorageLevel.MEMORY_AND_DISK)
        known.append(sent.select("part", "sender", F.lit("target").alias("kind"), *none))
        if pages is not None:
            declared = pages.groupBy(part_for("id", keys).alias("part")).agg(F.collect_list("id").alias("ids"))
            known.append(declared.select("part", F.lit(None).cast("int").alias("sender"), F.lit("page").alias("kind"), *none))
        all_known = known[0]
        for more in known[1:]:
            all_known = all_known.union(more)
        all_known = all_known.toDF(*all_known.columns)  # columns of its own, as both sides come from the same table
        parts = sent.groupBy("sender").cogroup(all_known.groupBy("part")).applyInArrow(_placed, ", ".join([f"part int, ids array<{kind}>", *(f"{name} binary" for name in PLACES)]))
        parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
        ids = parts.select("part", "ids").repartition(p, "part").persist(StorageLevel.MEMORY_AND_DISK)
        ids.count()
        graph = RankGraph(parts, ids, keys, total, len(hubs))
        graph.parts = parts.drop("ids").rdd.map(_numbers(graph.places)).partitionBy(p, int).persist(StorageLevel.MEMORY_AND_DISK)
        graph.parts.count()
        parts.unpersist()
        sent.unpersist()
    return graph


def uniform_rank(n: float) -> float:
    """Each page's equal share of rank; 0 when there are no pages."""
    return 1.0 / n if n else 0.0


@contextmanager
def static_plans(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Give every part a task of its own; adaptive execution would put several parts into one."""
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def saved(ranks: DataFrame) -> DataFrame:
    """Cut the lineage with a written table; unlike a checkpoint, plans over it still find their cached results."""
    path = work_dir(ranks.sparkSession, "ranks")
    ranks.write.parquet(path)
    return ranks.sparkSession.read.schema(ranks.schema).parquet(path)


def _started(start: pa.Table, parts: pa.Table) -> pa.Table:
    """The start ranks of a part in the order of its ids; NaN stands for none."""
    if not len(parts):
        return pa.table({"part": pa.array([], pa.int32()), "ranks": pa.array([], pa.binary())})
    ids = parts["ids"].combine_chunks().flatten()
    ranks = np.full(len(ids), np.nan)
    places = pc.index_in(start["id"], ids)
    known = places.is_valid()
    ranks[places.filter(known).to_numpy()] = start["rank"].filter(known).to_numpy()
    return pa.table({"part": parts["part"].combine_chunks(), "ranks": pa.array([ranks.tobytes()], pa.binary())})


def _numbers(places: dict[int, int]) -> Callable[[Row], tuple[int, dict[str, np.ndarray]]]:
    """A part's arrays, under its place among the parts."""

    def read(row: Row) -> tuple[int, dict[str, np.ndarray]]:
        part = {name: np.frombuffer(row[name], kind) for name, kind in PLACES.items()}
        part["receivers"] = np.array([places[key] for key in part["receivers"].tolist()], np.int32)
        return places[row["part"]], part | {"key": row["part"]}

    return read


@dataclass
class Held:
    """The ranks that a part holds, and what the rounds since the last written ranks did to them."""

    ranks: np.ndarray
    changes: list[Change]


@dataclass
class Letter:
    """What a part sends to another: sums for targets in an agreed order, NaN if no source has a rank, and shares of hubs."""

    sender: int
    sums: np.ndarray
    hubs: np.ndarray


def _letters(part: dict[str, np.ndarray], ranks: np.ndarray, parts: int) -> Iterator[tuple[int, Letter]]:
    share = ranks / np.maximum(part["degree"], 1)
    position, targets = part["position"], part["targets"]
    sent = share[part["source"]]
    there = ~np.isnan(sent)
    if there.all():
        sums = np.bincount(position, sent, targets.sum())
    else:
        sums = np.bincount(position[there], sent[there], targets.sum()).astype(float)  # without entries, NumPy counts in whole numbers
        sums[np.bincount(position[there], minlength=len(sums)) == 0] = np.nan
    ends = np.cumsum(targets)
    own = dict(zip(part["receivers"].tolist(), zip(ends - targets, ends)))
    hubs, places = part["hub_places"].reshape(2, -1)
    shares = np.stack([hubs, share[places]])
    for to in range(parts) if len(hubs) else own:
        begin, end = own.get(to, (0, 0))
        yield to, Letter(part["key"], sums[begin:end], shares)


def _received(part: dict[str, np.ndarray], held: Held, letters: list[Letter], mode: str, base: float, damping: float) -> Held:
    """A part's ranks after the letters of a round."""
    count = len(held.ranks)
    letters.sort(key=lambda letter: letter.sender)
    sums = np.concatenate([np.empty(0), *(letter.sums for letter in letters)])
    taken = part["taken"]
    reached = ~np.isnan(sums)
    inflow = np.bincount(taken[reached], sums[reached], count).astype(float)
    kept = np.bincount(taken[reached], minlength=count) > 0
    hub, place, links = part["hub_links"].reshape(3, -1)
    if len(hub):
        shares = np.full(hub.max() + 1, np.nan)
        for letter in letters:
            number, share = letter.hubs
            here = number < len(shares)
            shares[number[here].astype(int)] = share[here]
        given = shares[hub] * links
        reached = ~np.isnan(given)
        inflow += np.bincount(place[reached], given[reached], count)
        kept[place[reached]] = True
    if mode == RETAIN:
        kept = part["declared"]
    ranks = np.where(kept, base + damping * inflow, np.nan)
    moved = np.abs(np.nan_to_num(ranks) - np.nan_to_num(held.ranks))
    return Held(ranks, [*held.changes, Change(float(moved.sum()), float(moved.max(initial=0)), int(kept.sum()))])


def _in_all(changes: list[list[Change]]) -> list[Change]:
    """The changes of each round, from those that each part saw."""
    return [Change(math.fsum(c.l1 for c in of), max(c.largest for c in of), sum(c.ranked for c in of)) for of in zip(*changes)]


def _table(graph: RankGraph, held: RDD) -> DataFrame:
    """The ``(id, rank)`` rows that the parts hold."""
    keys = graph.keys
    ranks = graph.ids.sparkSession.createDataFrame(held.map(lambda of: (keys[of[0]], of[1].ranks.tobytes())), "part int, ranks binary", verifySchema=False)

    def rows(ranks: pa.Table, parts: pa.Table) -> pa.Table:
        ids = flat(parts["ids"])
        found = np.frombuffer(b"".join(ranks["ranks"].to_pylist()))
        there = ~np.isnan(found)
        return pa.table({"id": ids.filter(pa.array(there)), "rank": found[there]})

    kind = graph.ids.schema["ids"].dataType.elementType.simpleString()
    return ranks.groupBy("part").cogroup(graph.ids.groupBy("part")).applyInArrow(rows, f"id {kind}, rank double")


def run_rounds(
    graph: RankGraph,
    start: DataFrame,
    mode: str,
    iterations: int,
    n: float,
    damping: float = 0.85,
    observe: Callable[[int, DataFrame, Change], None] | None = None,
    checkpoint_every: int = 10,
    stop: Callable[[int, Change], bool] | None = None,
) -> DataFrame:
    """Run up to ``iterations`` rounds from ``start`` ``(id, rank)``.

    ``observe(round, ranks, change)`` may run small aggregates over the ranks
    after each round.  ``stop`` ends the loop early after a round when it
    returns True.  The result is a written table.

    Up to ``checkpoint_every`` rounds run as one Spark job, whose end writes the ranks.  Ranks of a round before
    it come from the letters of that round, which Spark keeps.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    spark: SparkSession = start.sparkSession
    checkpoint_root(spark)
    base = (1.0 - damping) * uniform_rank(n)
    p, places = graph.partitions, graph.places

    def turn(state: RDD, arrived: bool, send: bool) -> RDD:
        """One step of every part: take in a round's letters if they ``arrived``, and ``send`` the next ones."""

        def of_part(rows: Iterator[tuple]) -> Iterator[tuple]:
            parts, held, letters = {}, {}, {}
            for at, row in rows:
                if isinstance(row, Letter):
                    letters.setdefault(at, []).append(row)
                else:
                    (held if isinstance(row, Held) else parts)[at] = row
            for at, part in parts.items():
                now = _received(part, held[at], letters.get(at, []), mode, base, damping) if arrived else held[at]
                yield at, now
                if send:
                    yield from _letters(part, now.ranks, p)

        after = graph.parts.union(state).mapPartitions(of_part)
        return after.partitionBy(p, int) if send else after

    with static_plans(spark, p):
        first = start.select(graph.part_of("id").alias("part"), "id", F.col("rank").cast("double").alias("rank"))
        first = first.groupBy("part").cogroup(graph.ids.groupBy("part")).applyInArrow(_started, "part int, ranks binary")
        held = first.rdd.map(lambda row: (places[row["part"]], Held(np.frombuffer(row["ranks"]), [])))
        done, ended = 0, False
        while done < iterations and not ended:
            states = [turn(held.partitionBy(p, int), arrived=False, send=True)]
            count = min(checkpoint_every or iterations, iterations - done)
            for _ in range(count - 1):
                states.append(turn(states[-1], arrived=True, send=True))
            path = work_dir(spark, "rounds")
            turn(states[-1], arrived=True, send=False).saveAsPickleFile(path)
            last = spark.sparkContext.pickleFile(path)
            for k, change in enumerate(_in_all(last.map(lambda of: of[1].changes).collect())):
                held = last if k == count - 1 else turn(states[k], arrived=True, send=False)
                done += 1
                if observe is not None:
                    observe(done, _table(graph, held), change)
                if stop is not None and stop(done, change):
                    ended = True
                    break
            held = held.mapValues(lambda of: Held(of.ranks, []))
        return saved(_table(graph, held))


def rank_pages(
    links: DataFrame,
    pages: DataFrame,
    mode: str,
    iterations: int = 20,
    damping: float = 0.85,
    n: float | None = None,
    start: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rank a graph given as link rows ``(src, dst)`` and declared pages ``(id[, rank])``.

    Without ``start`` every declared page starts at ``1 / N``; with it, the
    given ``(id, rank)`` vector is used unchanged.  ``n`` defaults to the
    number of declared pages.
    """
    if n is None:
        n = float(pages.count())
    graph = build_rank_graph(links, pages if mode == RETAIN else None, partitions)
    if start is None:
        start = pages.select("id", F.lit(uniform_rank(n)).alias("rank"))
    out = run_rounds(graph, start, mode, iterations, n, damping)
    graph.release()
    return out
