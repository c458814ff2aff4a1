"""Exact search for the vectors with the largest inner products with each query.

Candidates are dealt out by length, longest first. A task takes a block of them in that order and keeps
the best scores so far of each query in a block. An inner product cannot exceed the product of both lengths, so a
query is done with a task's remaining vectors once that falls below its worst kept score. Before
that, a bound from few numbers spares full products: in coordinates rotated to the candidates'
main directions, the first ones are multiplied out and the rest bounded by their lengths.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscan.llm.stored import stored

#: Numbers in a block of queries and in one of candidates; a task holds one of each at a time.
QUERIES, CANDIDATES = 1 << 18, 1 << 19
#: Longest candidates, compared with the queries first, so every task starts with a good bound.
HEAD = 1_024
#: Candidates compared at once.
CHUNK = 1_024


def whole_numbers(vector: Column, scale: int = 1_024) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def matrix(rows, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros. Doubles hold such whole numbers exactly."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def main_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all candidates, strongest first, from their sums of products."""

    def products(parts):
        for part in parts:
            x = matrix(part.column("vector").to_numpy(zero_copy_only=False), width)
            yield pa.RecordBatch.from_arrays([pa.array([(x.T @ x).ravel()], pa.list_(pa.float64()))], ["products"])

    sums = vectors.select("vector").mapInArrow(products, "products array<double>")
    sums = sums.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas()
    gram = np.zeros(width * width)
    gram[sums["pos"]] = sums["sum"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def best_rows(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best, ties to the smaller id."""
    return rows.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)


def blocks(vectors: DataFrame, width: int, numbers: int, least: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Vectors in their order as blocks of about so many numbers: ids, matrix, and the longest length.

    ``least`` gives the score below which each is done, and ``reach`` is the length that a
    candidate needs to interest any of the block's queries.
    """
    rows = max(1, numbers // width)

    def pack(parts):
        for part in parts:
            for at in range(0, part.num_rows, rows):
                own = part.slice(at, rows)
                ids, x = own.column("vec_id").to_numpy(), matrix(own.column("vector").to_numpy(zero_copy_only=False), width)
                size, worst = np.linalg.norm(x, axis=1), least(ids, x)
                reach = np.divide(worst, size, out=np.full(len(size), -np.inf), where=size > 0).min()
                values = [ids.tobytes(), x.tobytes(), worst.tobytes(), float(size.max()), float(reach)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], pa.binary() if isinstance(v, bytes) else pa.float64()) for v in values],
                    ["ids", "matrix", "least", "longest", "reach"],
                )

    return vectors.select("vec_id", "vector").mapInArrow(pack, "ids binary, matrix binary, least binary, longest double, reach double")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best candidates for every query: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; a query's own id is no
    candidate for it. Shorter vectors count as filled up with zeros. Equal rows count once, ties
    go to the smaller id, and all candidates are returned where there are fewer than ``k``. Products
    that doubles can't hold exactly raise an error.

    Queries and candidates are packed into blocks, and every block of queries meets every block of
    candidates that its bounds leave open. Spark deals these pairs of blocks to tasks, so the plan stays
    the same however many queries there are, and a task holds one pair at a time.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    vectors = stored(vectors.distinct().withColumn("length", length), "vectors")
    queries = stored(queries.distinct().withColumn("length", length), "queries")
    width, longest = vectors.union(queries).agg(F.max(F.size("vector")), F.max("length")).first()
    width = width or 1
    if (longest or 0) ** 2 >= 2**53:
        raise ValueError("these vectors are too long for exact products")
    turn = main_directions(vectors, width)
    first = max(1, width // 4)
    head = vectors.orderBy(F.desc("length"), "vec_id").limit(HEAD).toPandas()
    head_ids, head_rows = head["vec_id"].to_numpy(np.int64), matrix(head["vector"], width)

    def early(ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The k-th best score of each query among the longest candidates."""
        scores = np.where(ids[:, None] == head_ids, -np.inf, x @ head_rows.T)
        return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)

    ordered = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    candidates = stored(blocks(ordered, width, CANDIDATES, lambda ids, _: np.zeros(len(ids))), "candidate-blocks")
    asked = stored(blocks(queries, width, QUERIES, early), "query-blocks")

    def search(parts):
        for part in parts:
            for at in range(part.num_rows):
                (pair,) = part.slice(at, 1).to_pylist()
                ids, rows, least = (np.frombuffer(pair[c], t) for c, t in (("ids", np.int64), ("matrix", float), ("least", float)))
                own, x = np.frombuffer(pair["candidate_ids"], np.int64), np.frombuffer(pair["candidates"], float).reshape(-1, width)
                yield best_of_pair(ids, rows.reshape(-1, width), least.copy(), own, x)

    def best_of_pair(ids, rows, least, candidate_ids, candidates):
        turned = rows @ turn
        size, rest = np.linalg.norm(rows, axis=1), np.linalg.norm(turned[:, first:], axis=1)
        kept = pd.DataFrame({"query": np.zeros(0, int), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        for at in range(0, len(candidates), CHUNK):
            x, own = candidates[at : at + CHUNK], candidate_ids[at : at + CHUNK]
            longest = float(np.linalg.norm(x[0]))
            active = np.flatnonzero(size * longest * (1 + 1e-9) >= least)
            if not len(active):
                break
            y = x @ turn
            bound = turned[active, :first] @ y[:, :first].T + rest[active][:, None] * np.linalg.norm(y[:, first:], axis=1)
            slack = 1e-9 * size[active][:, None] * longest + 1e-6
            maybe = (bound + slack >= least[active][:, None]) & (ids[active][:, None] != own)
            open_rows, near = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
            score = rows[active[open_rows]] @ x[near].T
            i, j = np.nonzero(maybe[np.ix_(open_rows, near)] & (score >= least[active[open_rows]][:, None]))
            more = pd.DataFrame({"query": active[open_rows[i]], "vec_id": own[near[j]], "score": score[i, j]})
            kept = best_rows(pd.concat([kept, more]), k)
            count = np.bincount(kept["query"], minlength=len(ids))
            worst = kept.groupby("query")["score"].min()
            full = worst[count[worst.index] >= k]
            least[full.index] = np.maximum(least[full.index], full)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[kept["query"].to_numpy(int)]), pa.array(kept["vec_id"].to_numpy(np.int64)),
             pa.array(kept["score"].to_numpy().astype(np.int64))],
            ["query_id", "vec_id", "score"],
        )

    others = candidates.select(F.col("ids").alias("candidate_ids"), F.col("matrix").alias("candidates"), F.col("longest").alias("candidate_length"))
    pairs = asked.crossJoin(others).where(F.col("candidate_length") * (1 + 1e-9) >= F.col("reach"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, in steps of 1/1024."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
