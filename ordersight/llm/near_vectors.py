"""Near-duplicate embeddings by counting collisions on random lines.

Every vector is projected on many random lines. Around each query a window is
laid on every line, wide enough to hold a vector at the wanted cosine nearly
always; two vectors whose windows collide on enough lines are compared exactly.
The number of lines that is enough follows from the recall asked for. The order
on one further line deals the vectors out to tasks: only neighbours on it can be
near each other.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.components import connected
from ordersight.llm.storage import stored

LINES = 24
SPREADS = 2.0  # half a window, in standard deviations of the distance of two vectors at the wanted cosine
REACH = 3.5  # the same on the line that deals out the vectors
BLOCK = 2000  # vectors compared with each other in one group


def enough(lines: int, recall: float) -> int:
    """The largest number of collisions that a pair at the wanted cosine reaches with probability ``recall``."""
    p, above = erf(SPREADS / sqrt(2)), 0.0
    for count in range(lines, 0, -1):
        above += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if above >= recall:
            return count
    return 1


def near_groups(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Link vectors of one label with a cosine of ``cosine`` or more, and group them by links.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns one row per vector: ``vec_id``, ``n_links`` (other vectors
    linked with it directly), ``component_id`` (the smallest id that links
    reach) and ``kept`` (it is that id). Null, empty and zero vectors, those
    with null or non-finite parts and those without a label or an id link with
    nothing; vectors of different lengths don't link either. A row repeated
    with its id counts as another vector.
    """
    spread = sqrt(2 - 2 * cosine)

    def project(x: pd.Series) -> pd.Series:
        size = x.map(len)
        out = np.zeros(len(x))
        for n in size.unique():
            rows = np.flatnonzero(size == n)
            unit = units(x.iloc[rows])
            out[rows] = unit @ np.random.default_rng(n).standard_normal(n)
        return pd.Series(np.floor(out / (REACH * spread)).astype(np.int64))

    def units(x: pd.Series) -> np.ndarray:
        m = np.stack(x.to_list()).astype(np.float64)
        m /= np.abs(m).max(axis=1, keepdims=True)
        return m / np.sqrt((m * m).sum(axis=1, keepdims=True))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        unit, n = units(group["embedding"]), len(group)
        lines = unit @ np.random.default_rng(unit.shape[1] + 1).standard_normal((unit.shape[1], LINES))
        lines = np.ascontiguousarray(lines.T, dtype=np.float32)
        home, slot = group["home"].to_numpy(), group["slot"].to_numpy()
        first, second = group["low"][0], group["high"][0]
        times, least = group["times"].to_numpy(), enough(LINES, recall)
        links, a, b = np.zeros(n, dtype=np.int64), [], []
        for i in range(n - 1):
            hits = (np.abs(lines[:, i + 1 :] - lines[:, i : i + 1]) <= SPREADS * spread).sum(axis=0)
            j = np.flatnonzero(hits >= least) + i + 1
            j = j[(home[i] | home[j]) & ((first == second) | (slot[j] != slot[i]))]
            j = j[unit[j] @ unit[i] >= cosine]
            links[i] += times[j].sum()
            links[j] += times[i]
            a.append(np.full(len(j), i))
            b.append(j)
        root = np.arange(n)
        a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (a, b))
        while len(a):  # the smallest index that links reach; ids are in order
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        return pd.DataFrame({"id": group["id"], "links": links, "root": group["id"].to_numpy()[root]})[links > 0]

    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding"), F.col("label"))
    sound = "id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    kinds = ["label", "embedding"]
    copies = vectors.where(sound).groupBy(*kinds).agg(F.min("id").alias("id"), F.count("*").alias("times"))
    copies = copies.withColumn("tile", F.pandas_udf(project, "long")("embedding")).withColumn("length", F.size("embedding"))
    copies = stored(copies, "distinct-vectors")
    visits = copies.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("step"))
    visits = visits.withColumn("tile", F.col("tile") + F.col("step")).withColumn("home", F.col("step") == 0)
    cell = ["label", "length", "tile"]
    blocks = visits.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("home").alias("any"))
    visits = visits.join(blocks.where("any"), cell).withColumn("slot", F.expr("pmod(xxhash64(id), blocks)"))
    visits = visits.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    visits = visits.withColumn("low", F.least("slot", "other")).withColumn("high", F.greatest("slot", "other"))
    found = visits.select(*cell, "id", "embedding", "times", "home", "slot", "low", "high")
    found = stored(found.groupBy(*cell, "low", "high").applyInPandas(compare, "id long, links long, root long"), "near-vectors")
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id")
    links = copies.select("id", "times", *kinds).join(links, "id", "left").withColumnRenamed("id", "first")
    linked = vectors.where(sound).join(links, kinds).select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = vectors.where(f"not coalesce({sound}, false)").select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
