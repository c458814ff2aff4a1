"""Language model on word classes: exchange clustering, class transitions and word emissions.

The most frequent words are dealt into classes so that a word's class is well predicted by the
class before it (Brown clustering by exchange). Each round counts, in Spark, how often every word
follows and precedes every class, and then moves each word to the class it fits best. Every other
word then joins the class that its neighbours fit best. The probability of a word is that of its
class after the class before, times the word's share of its class, mixed with its plain frequency.

Counts cover the whole corpus. Only tables bounded by the numbers of exchanged words and classes
reach the driver; the classes of the other words are found and joined to the documents by shuffles.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscan.llm.quality import held_out
from cohortscan.llm.stored import stored
from cohortscan.llm.words import per_text, text_blocks, words_of

#: Words that are exchanged between classes: the most frequent ones. The others join the finished classes.
CLUSTERED = 50_000
#: Classes they are dealt into.
CLASSES = 32
#: Rounds of exchange.
ROUNDS = 4
#: Weight of the class model in the mixture; the rest is the word's plain frequency.
MIX = 0.9
#: Transitions count as if so many more had followed the classes' overall shares.
PRIOR = 50.0


class ClassModel(NamedTuple):
    """``word`` holds the exchanged words' hashes in ascending order; ``others`` (word, n, group) has all other words.

    Class 0 is the end of a text, which also stands before its first word; class 1 has the words
    that the training texts lack. A word of class g that occurs n times has the probability
    ``link[c, g] * n`` after class c, with n = 1 in class 1. ``total`` and ``kinds`` count the
    tokens and distinct tokens of the training texts, ends included.
    """

    word: np.ndarray
    count: np.ndarray
    group: np.ndarray
    others: DataFrame
    link: np.ndarray
    total: int
    kinds: int
    ends: int


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word's hash occurs in ``text``."""

    def batches(parts):
        for part in parts:
            found = [words_of(block).hash for block in text_blocks(part.column("text"))]
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def places(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Each hash's place among the exchanged words, -1 for others."""
    if not len(word):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(word, hashes), len(word) - 1)
    return np.where(word[at] == hashes, at, -1)


def count_pairs(docs: DataFrame, word: np.ndarray) -> DataFrame:
    """(a, b, n): how often b follows a. -2 is the end of a text, -1 any word that is not exchanged."""

    def batches(parts):
        for part in parts:
            codes = [np.zeros(0, np.int64)]
            for block in text_blocks(part.column("text")):
                words = words_of(block)
                own = np.insert(places(words.hash, word), per_text(words, len(block.offsets) - 1), -2)
                codes.append((own[:-1] + 2) * (len(word) + 2) + own[1:] + 2)
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            a, b = np.divmod(code, len(word) + 2)
            yield pa.RecordBatch.from_arrays([pa.array(a - 2), pa.array(b - 2), pa.array(n)], ["a", "b", "n"])

    pairs = docs.select("text").mapInArrow(batches, "a long, b long, n long")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def neighbours(pairs: DataFrame, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each word follows each class, and is followed by it; two rows up front for end and other words."""
    size, classes = len(group) + 2, CLASSES + 2
    rows = pa.table({"id": np.arange(-2, len(group)), "class": np.concatenate([[0, 1], group])})
    groups = F.broadcast(pairs.sparkSession.createDataFrame(rows))
    out = []
    for own, other in (("b", "a"), ("a", "b")):
        counts = pairs.join(groups, F.col(other) == F.col("id")).groupBy(own, "class").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros((size, classes))
        table[counts[own].to_numpy() + 2, counts["class"].to_numpy()] = counts["n"].to_numpy()
        out.append(table)
    return out[0], out[1]


def transitions(after: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Counts of (class, next class) from how often each word follows each class."""
    out = np.zeros((CLASSES + 2, CLASSES + 2))
    np.add.at(out.T, np.concatenate([[0, 1], group]), after)
    return out


def attraction(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the classes' transition probabilities and of their sizes."""
    smooth = joint + 0.1
    return np.log(smooth / smooth.sum(1, keepdims=True)), np.log(smooth.sum(0))


def exchange(pairs: DataFrame, word_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the exchanged words, and counts of (class, next class) with all other words as class 1.

    The first deal gives words of similar frequency to different classes. A round moves every
    second word to where the likelihood is highest with the others in place.
    """
    rank = np.argsort(np.argsort(-word_count, kind="stable"), kind="stable")
    group = 2 + rank % CLASSES
    for turn in range(ROUNDS + 1):
        after, before = neighbours(pairs, group)
        joint = transitions(after, group)
        if turn == ROUNDS:
            break
        follow, size = attraction(joint)
        fit = after[2:] @ follow + before[2:] @ follow.T - word_count[:, None] * size
        moving = rank % 2 == turn % 2
        group = np.where(moving, 2 + fit[:, 2:].argmax(1), group)
    return group, joint


def around(groups: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes before and after each word, 0 at the ends of texts."""
    filled = np.diff(bounds) > 0
    before, after = np.concatenate([[0], groups])[:-1], np.concatenate([groups, [0]])[1:]
    before[bounds[:-1][filled]] = 0
    after[bounds[1:][filled] - 1] = 0
    return before, after


def other_words(docs: DataFrame, word: np.ndarray, group: np.ndarray) -> DataFrame:
    """(word, before, after, next): each occurrence of a word that is not exchanged, between its neighbours' classes.

    ``next`` is the following word if that is not exchanged either.
    """

    def batches(parts):
        for part in parts:
            for block in text_blocks(part.column("text")):
                words = words_of(block)
                own = np.append(group, 1)[places(words.hash, word)]
                before, after = around(own, per_text(words, len(block.offsets) - 1))
                at = np.flatnonzero(own == 1)
                following = np.append(words.hash, np.uint64(0))[at + 1].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.hash[at].view(np.int64)), pa.array(before[at], pa.int32()),
                    pa.array(after[at], pa.int32()), pa.array(following, mask=after[at] != 1),
                ], ["word", "before", "after", "next"])

    return docs.select("text").mapInArrow(batches, "word long, before int, after int, next long")


def join_classes(occurrences: DataFrame, joint: np.ndarray) -> DataFrame:
    """``occurrences`` with ``group``, the class that fits all neighbours of the word best.

    ``n`` is how often the word occurs, in one of its rows, and 0 in the others.
    """
    follow, size = attraction(joint)
    gain = (follow[:, None, 2:] + follow.T[None, :, 2:] - size[2:]).reshape(-1, CLASSES)

    def batches(parts):
        rows = None
        for part in chain(parts, [None]):
            ready = [pa.Table.from_batches([part])] if part is not None else []
            rows = pa.concat_tables([*([] if rows is None else [rows]), *ready]) if rows is not None or ready else None
            if not rows:
                continue
            word = rows["word"].to_numpy()
            # The last word may go on in the next batch.
            end = len(word) if part is None else int(np.searchsorted(word, word[-1]))
            if end:
                first = np.flatnonzero(np.concatenate([[True], word[1:end] != word[: end - 1]]))
                often = np.diff(np.append(first, end))
                code = rows["before"].to_numpy()[:end] * (CLASSES + 2) + rows["after"].to_numpy()[:end]
                best = 2 + np.add.reduceat(gain[code], first).argmax(1)
                n = np.zeros(end, np.int64)
                n[first] = often
                done = rows.slice(0, end).append_column("n", pa.array(n))
                yield from done.append_column("group", pa.array(np.repeat(best, often), pa.int32())).combine_chunks().to_batches()
                rows = rows.slice(end)

    return occurrences.repartition("word").sortWithinPartitions("word").mapInArrow(
        batches, "word long, before int, after int, next long, n long, group int"
    )


def joint_of_all(joint: np.ndarray, placed: DataFrame, others: DataFrame) -> np.ndarray:
    """``joint`` with the other words counted in their own classes instead of class 1."""
    joint = joint.copy()
    joint[1] = joint[:, 1] = 0
    near = placed.groupBy("before", "group", "after").count().toArrow()
    before, group, after, n = (near[c].to_numpy() for c in ("before", "group", "after", "count"))
    np.add.at(joint, (before[before != 1], group[before != 1]), n[before != 1])
    np.add.at(joint, (group[after != 1], after[after != 1]), n[after != 1])
    following = others.select(F.col("word").alias("next"), F.col("group").alias("after"))
    both = placed.where("next is not null").select("group", "next").join(following, "next").groupBy("group", "after").count().toArrow()
    np.add.at(joint, (both["group"].to_numpy(), both["after"].to_numpy()), both["count"].to_numpy())
    return joint


def links(joint: np.ndarray) -> np.ndarray:
    """Probability of one occurrence of a word of each class after each class.

    The classes together keep one count for words that the training texts lack.
    """
    share = joint.sum(0) + 1
    share[1] = 0
    share /= share.sum()
    transition = (joint + PRIOR * share) / (joint.sum(1, keepdims=True) + PRIOR)
    new = np.concatenate([[0, 0], np.full(CLASSES, 1 / CLASSES)])
    link = transition / np.maximum(joint.sum(0) + new, new + (new == 0))
    link[:, 1] = link @ new
    return link


def fit_classes(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """The class model of ``docs`` (text), whose words ``counts`` (word, n) counts."""
    ends = docs.count()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(CLUSTERED).toArrow()
    word = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    word, count = word[order], top["n"].to_numpy()[order]
    group, joint = exchange(stored(count_pairs(docs, word), "word-pairs"), count)
    placed = stored(join_classes(other_words(docs, word, group), joint), "other-words")
    others = placed.where("n > 0").select("word", "n", "group")
    link = links(joint_of_all(joint, placed, others))
    return ClassModel(word, count, group, others, link, int(tokens) + ends, int(kinds) + int(ends > 0), ends)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """The columns of ``docs`` other than ``text``, with n_tokens, n_known, base_score and score.

    A task adds up the logarithms for the exchanged words that follow one another. Those for the
    other words, and for what follows them, need a join on the word. Columns named like those
    added are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(others=None))
    plain = 1 / (model.total + model.kinds + 1)
    usual = (1 - MIX) * plain

    def batches(parts):
        m = shared.value
        groups, counts = np.append(m.group, 1), np.append(m.count, 0)
        for part in parts:
            for block in text_blocks(part.column("text")):
                n = len(block.offsets) - 1
                words = words_of(block)
                bounds = per_text(words, n)
                at = places(words.hash, m.word)
                group, count = groups[at], counts[at]
                before, after = around(group, bounds)
                known = group != 1
                own = known & (before != 1)
                chance = MIX * m.link[before[own], group[own]] * count[own] + usual * (count[own] + 1)
                last = np.where(np.diff(bounds) > 0, np.concatenate([group, [0]])[bounds[1:] - 1], 0)
                end = np.log10(MIX * m.link[last, 0] * max(m.ends, 1) + usual * (m.ends + 1))
                following = np.where(after == 0, m.ends, np.append(count, 0)[1:])
                rest = pa.StructArray.from_arrays([
                    pa.array(words.hash[~known].view(np.int64)), pa.array(before[~known], pa.int32()),
                    pa.array(after[~known], pa.int32()), pa.array(following[~known], pa.int64()),
                ], ["word", "before", "after", "after_n"])
                starts = np.concatenate([[0], np.cumsum(~known)])[bounds]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(name).slice(block.first, n) for name in names),
                    pa.array(np.diff(bounds) + 1),
                    pa.array(np.bincount(words.text, known, n).astype(np.int64) + int(m.ends > 0)),
                    pa.array(np.bincount(words.text, np.log10(count + 1.0), n) + np.log10(m.ends + 1.0)),
                    pa.array(np.bincount(words.text[own], np.log10(chance), n) + np.where(last != 1, end, 0)),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rest),
                ], [*names, "n_tokens", "known", "base", "own", "rest"])

    added = {"key", "n_tokens", "n_known", "known", "base", "own", "rest", "base_score", "score"}
    fields = [f for f in docs.schema.fields if f.name != "text" and f.name not in added]
    names = ["key", *(f.name for f in fields)]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    keyed = docs.withColumn("key", F.monotonically_increasing_id()).select(*names, "text")
    sums = keyed.mapInArrow(
        batches,
        f"key long, {schema}n_tokens long, known long, base double, own double, "
        "rest array<struct<word: long, before: int, after: int, after_n: long>>",
    )
    sums = stored(sums, "text-sums")
    link = F.lit(model.link.ravel())
    chance = lambda before, group, n: F.log10(
        MIX * F.get(link, before * (CLASSES + 2) + group) * F.greatest(n, F.lit(1)) + usual * (n + 1)
    )
    rest = sums.select("key", F.posexplode("rest").alias("at", "other")).select("key", "at", "other.*")
    rest = rest.join(model.others, "word", "left").select(
        "key", "at", "before", "after", "after_n",
        F.coalesce("group", F.lit(1)).alias("group"), F.coalesce("n", F.lit(0)).alias("n"),
    )
    previous = F.lag("group").over(Window.partitionBy("key").orderBy("at"))
    rest = rest.withColumn("before", F.when(F.col("before") == 1, previous).otherwise(F.col("before")))
    own = chance(F.col("before"), F.col("group"), F.col("n"))
    following = F.when(F.col("after") != 1, chance(F.col("group"), F.col("after"), F.col("after_n"))).otherwise(0.0)
    rest = rest.groupBy("key").agg(
        F.count_if(F.col("n") > 0).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.sum(own + following).alias("others")
    )
    or_none = lambda name: F.coalesce(name, F.lit(0))
    return sums.drop("rest").join(rest, "key", "left").select(
        *names[1:],
        "n_tokens",
        (F.col("known") + or_none("more")).alias("n_known"),
        (F.col("base") + or_none("logs") + F.col("n_tokens") * float(np.log10(plain))).alias("base_score"),
        (F.col("own") + or_none("others")).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (plain frequencies) and
    score (the class model), as base-10 logarithms. A null text counts as empty: its end alone.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    training = docs.where(F.coalesce(~held_out(7, 2), F.lit(True)))
    counts = stored(count_words(training), "word-counts")
    model = fit_classes(training, counts)
    return score_texts(docs, model).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )
