"""How deep nodes sit in densely linked groups of an undirected graph."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ranking import flat, one_list, part_count, part_for, part_keys, saved, static_plans

ROUNDS_HELD = 20
"""Rounds after which the state is written, which cuts its lineage."""


def _placed(links: pa.Table) -> pa.Table:
    """One part's nodes ``a`` and neighbours ``b``, its links by their places, and the parts that each node is linked to."""
    nodes, near = (links[end].combine_chunks().dictionary_encode() for end in "ab")
    source, target = (end.indices.to_numpy().astype(np.int32) for end in (nodes, near))
    order = np.argsort(source, kind="stable")
    told = np.unique(np.stack([links["to"].to_numpy(), source]).astype(np.int32), axis=1)
    arrays = [pa.array([a.tobytes()], pa.binary()) for a in (source[order], target[order], told)]
    return pa.Table.from_arrays([links["part"][:1].combine_chunks(), one_list(nodes.dictionary), one_list(near.dictionary), *arrays], names=["part", "nodes", "near", "source", "target", "told"])


def _lowered(bounds: np.ndarray, source: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Each bound, or the largest h for which h neighbours have one of h or more; ``beside`` has a neighbour's for each link."""
    order = np.lexsort((-beside.astype(np.int64), source))
    source = source[order]
    first = np.flatnonzero(np.diff(source, prepend=-1))
    place = np.arange(len(source)) - np.repeat(first, np.diff(np.append(first, len(source)))) + 1
    result = bounds.copy()
    result[source[first]] = np.minimum(bounds[source[first]], np.maximum.reduceat(np.minimum(beside[order], place), first))
    return result


def _turn(most: int, kind: pa.DataType, start: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One round for one part: take in its neighbours' new bounds, lower its own, and tell those that moved."""
    number = np.min_scalar_type(most)
    schema = pa.schema([("part", pa.int32()), ("own", pa.binary()), ("beside", pa.binary()), ("ids", pa.list_(kind)), ("bounds", pa.binary()), ("moved", pa.int64())])

    def turn(letters: pa.Table, parts: pa.Table) -> pa.Table:
        source, target = (np.frombuffer(parts[name][0].as_buffer(), np.int32) for name in ("source", "target"))
        nodes, near = flat(parts["nodes"]), flat(parts["near"])
        if start:
            own, beside = np.minimum(np.bincount(source), most).astype(number), np.zeros(len(near), number)
            moved = np.ones(len(own), bool)
        else:
            own, beside = (np.frombuffer(letters[name].drop_null()[0].as_buffer(), number).copy() for name in ("own", "beside"))
            told = letters.filter(pc.is_valid(letters["ids"]))
            places = pc.index_in(flat(told["ids"]), near).to_numpy()
            beside[places] = np.frombuffer(b"".join(told["bounds"].to_pylist()), number)
            new = np.zeros(len(near), bool)
            new[places] = True
            touched = np.zeros(len(own), bool)
            touched[source[new[target]]] = True
            links = touched[source]
            before, own = own, _lowered(own, source[links], beside[target[links]]) if links.any() else own
            moved = own < before
        rows = [{"part": parts["part"][0].as_py(), "own": own.tobytes(), "beside": beside.tobytes(), "moved": int(moved.sum())}]
        to, node = np.frombuffer(parts["told"][0].as_buffer(), np.int32).reshape(2, -1)
        to, node = to[moved[node]], node[moved[node]]
        cuts = np.flatnonzero(np.diff(to)) + 1
        result = [pa.Table.from_pylist(rows, schema)]
        for some in np.split(node, cuts) if len(node) else []:
            part = pa.array(to[:1])
            to = to[len(some) :]
            letter = [part, pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), one_list(nodes.take(pa.array(some))), pa.array([own[some].tobytes()], pa.binary()), pa.nulls(1, pa.int64())]
            result.append(pa.Table.from_arrays(letter, schema=schema))
        return pa.concat_tables(result)

    return turn


def core_numbers(links: DataFrame) -> DataFrame:
    """``(node, neighbours, core_number)`` for every node with a neighbour, from links ``(a, b)`` in any direction.

    The core number is the largest k for which the node is in a set whose members all have k neighbours in it.
    Every node starts with its number of neighbours as a bound and lowers it to the largest h for which h
    neighbours have a bound of h or more; when no bound moves, the bounds are the core numbers.

    Nodes are dealt to parts, which keep their links as arrays.  Only bounds that moved are sent on, once to each
    part that has a neighbour, and only nodes beside them are looked at again.  No bound needs to exceed the square
    root of twice the number of links, as a deeper group would have more links than there are.
    """
    spark = links.sparkSession
    ends = links.select("a", "b").where("a <> b")
    both = saved(ends.union(ends.select("b", "a")).distinct())
    total = both.count()
    degrees = both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("neighbours"))
    if not total:
        return degrees.select("node", "neighbours", F.lit(0).alias("core_number"))
    count, most = part_count(spark, total), math.isqrt(total) + 1
    keys, kind = part_keys(spark, count), both.schema["a"].dataType.simpleString()
    letters = f"part int, own binary, beside binary, ids array<{kind}>, bounds binary, moved bigint"
    with static_plans(spark, count):
        parts = both.select(part_for("a", keys).alias("part"), "a", "b", part_for("b", keys).alias("to")).groupBy("part")
        parts = parts.applyInArrow(_placed, f"part int, nodes array<{kind}>, near array<{kind}>, source binary, target binary, told binary")
        parts = parts.repartition(count, "part").persist(StorageLevel.MEMORY_AND_DISK)
        arrow = both.limit(0).toArrow().schema.field("a").type
        turn = lambda state, start: state.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(_turn(most, arrow, start), letters)
        state = turn(parts.select("part"), True).persist(StorageLevel.MEMORY_AND_DISK)
        rounds = 0
        while state.agg(F.sum("moved")).first()[0]:
            rounds += 1
            after = turn(state, False)
            after = saved(after) if rounds % ROUNDS_HELD == 0 else after.persist(StorageLevel.MEMORY_AND_DISK)
            after.count()
            state.unpersist()
            state = after
        number = np.min_scalar_type(most)
        held = state.where("own IS NOT NULL").select("part", "own").groupBy("part").cogroup(parts.select("part", "nodes", "source").groupBy("part"))

        def result(own: pa.Table, part: pa.Table) -> pa.Table:
            bounds = np.frombuffer(own["own"][0].as_buffer(), number).astype(np.int32)
            neighbours = np.bincount(np.frombuffer(part["source"][0].as_buffer(), np.int32))
            return pa.table({"node": flat(part["nodes"]), "neighbours": neighbours, "core_number": bounds})

        cores = saved(held.applyInArrow(result, f"node {kind}, neighbours bigint, core_number int"))
        state.unpersist()
        parts.unpersist()
    return cores

