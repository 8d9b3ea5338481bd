"""Recommend items by what people with similar purchases bought.

Who bought the same items gets the same recommendations.  People are therefore
grouped by the set of their items first, and pairs of items are counted and
candidates scored once per distinct set.  Most people buy one or two items, so
there are far fewer sets than people.

Items that sell often are similar to many others, so the candidates of all sets
are far more than the purchases.  They are therefore never moved between tasks:
each task gets the similarities to its share of the items and all sets, and
gives only those items that can be among a set's best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import rank_distributed

#: Similarities that one task holds at most, about; and entries of their lists that it adds up at once.
HELD, AT_ONCE = 8_000_000, 2_000_000
#: A least score is taken from the so many greatest similarities of an item.
RANKED = 100
#: Scores are compared after rounding to six decimals, so what is less than a least score by no more than this may equal it.
SLACK = 2e-6


def item_similarities(sets: DataFrame) -> DataFrame:
    """(item, other, similarity) for every two items that someone bought both of, in both directions.

    ``sets`` has (owner, item, people), each item of each set once.  The similarity is the number of people with both
    items over the root of the product of how many have each.
    """
    buyers = sets.groupBy("item").agg(F.sum("people").alias("buyers"))
    several = sets.join(sets.groupBy("owner").agg(F.count("*").alias("items")).where("items > 1").select("owner"), "owner")
    pairs = several.join(several.select("owner", F.col("item").alias("other")), "owner").where("item < other")
    both = pairs.groupBy("item", "other").agg(F.sum("people").alias("both")) \
        .join(buyers, "item").join(buyers.select(F.col("item").alias("other"), F.col("buyers").alias("other_buyers")), "other") \
        .select("item", "other", (F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))).alias("similarity"))
    both = checkpointed(both)
    return both.union(both.select("other", "item", "similarity"))


class Similarities:
    """Similarities of all items, numbered from 0 to ``items`` - 1, to some of them."""

    def __init__(self, item: np.ndarray, other: np.ndarray, value: np.ndarray, items: int):
        keys = item * items + other
        order = np.argsort(keys)
        self.items, self.keys, self.other, self.value = items, keys[order], other[order], value[order]
        self.starts = np.searchsorted(self.keys, np.arange(items + 1) * items)
        self.sizes, self.greatest = np.diff(self.starts), np.zeros(items)
        if len(keys):
            filled = np.flatnonzero(self.sizes)
            self.greatest[filled] = np.maximum.reduceat(self.value, self.starts[filled])

    def best(self, owner: np.ndarray, item: np.ndarray, least: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(owner, item, score) of up to ``most`` items for each set, all that score at least the set's ``least`` if there are fewer.

        ``owner`` numbers the sets from 0 in ascending order, beside each ``item`` of theirs; ``least`` is by set.
        """
        own, floor = np.sort(owner * self.items + item), least - SLACK
        # The longest lists come first.  While their greatest similarities don't add up to the least score, an item
        # that is in no other list can't reach it.  These lists aren't read, only asked for the items found in the others.
        item = item[np.lexsort((-self.sizes[item], owner))]
        first = np.searchsorted(owner, np.arange(len(least)))
        sums = np.append(0, np.cumsum(self.greatest[item]))
        reach = sums[1:] - sums[first[owner]]
        read = np.flatnonzero((reach >= floor[owner]) & (self.sizes[item] > 0))
        load = np.bincount(owner[read], self.sizes[item[read]], len(least))
        part = ((np.cumsum(load) - load) // AT_ONCE)[owner[read]]
        for some in np.split(read, np.flatnonzero(np.diff(part)) + 1) if len(read) else []:
            sizes = self.sizes[item[some]]
            place = np.arange(sizes.sum()) + np.repeat(self.starts[item[some]] - np.cumsum(sizes) + sizes, sizes)
            keys = np.repeat(owner[some], sizes) * self.items + self.other[place]
            order = np.argsort(keys, kind="stable")
            keys, new = keys[order], np.flatnonzero(np.diff(keys[order], prepend=-1))
            keys, score = keys[new], np.add.reduceat(self.value[place[order]], new)
            fresh = own[np.minimum(np.searchsorted(own, keys), len(own) - 1)] != keys
            who, other, score = keys[fresh] // self.items, keys[fresh] % self.items, score[fresh]
            asked = np.zeros(len(least), int)
            asked[owner[some[::-1]]] = some[::-1] - 1
            yield self._ranked(*self._completed(who, other, score, asked[who], item, first, reach, floor), most)

    def _completed(self, who, other, score, asked, item, first, reach, floor):
        """Add what the lists at ``asked`` and before it have, dropping items as soon as they can't reach the least score."""
        whole = []
        while len(who):
            more = asked >= first[who]
            able = score + np.where(more, reach[asked], 0) >= floor[who]
            whole.append([x[able & ~more] for x in (who, other, score)])
            who, other, score, asked = (x[able & more] for x in (who, other, score, asked))
            keys = item[asked] * self.items + other
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            score, asked = score + np.where(self.keys[at] == keys, self.value[at], 0), asked - 1
        return [np.concatenate(x) for x in zip(*whole)] if whole else [who, other, score]

    @staticmethod
    def _ranked(who, other, score, most):
        """The first ``most`` of each set by rounded score, then by item."""
        order = np.lexsort((other, -np.floor(np.round(score * 1e6, 8) + 0.5), who))
        who, other, score = who[order], other[order], score[order]
        kept = np.arange(len(who)) - np.searchsorted(who, who) < most
        return who[kept], other[kept], score[kept]


def set_candidates(sets: DataFrame, similar: DataFrame, items: int, most: int) -> DataFrame:
    """(owner, item, score): the items that can be among the ``most`` best of each set, with their whole scores.

    ``sets`` has (owner, item, size), ``similar`` (item, other, similarity); items are numbers below ``items``.
    """
    # At most size - 1 of the items most similar to one of the set's are in the set, so ``most`` others score as much as this.
    nearest = similar.withColumn("position", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity")))) \
        .where(F.col("position") <= RANKED).select("item", "position", "similarity")
    whole = sets.withColumn("position", (F.col("size") + most - 1).cast("int")).join(nearest, ["item", "position"], "left") \
        .groupBy("owner").agg(F.collect_list("item").alias("items"), F.coalesce(F.max("similarity"), F.lit(0.0)).alias("value"))
    parts = max(sets.sparkSession.sparkContext.defaultParallelism, similar.count() // HELD + 1)
    lists = similar.select(F.pmod("other", F.lit(parts)).cast("int").alias("part"), F.col("item").alias("id"), "other",
                           F.col("similarity").alias("value"), F.lit(None).cast("array<bigint>").alias("items"))
    asked = whole.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("owner").alias("id"),
                         F.lit(None).cast("bigint").alias("other"), "value", "items")

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]], None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            near = rows.filter(rows["other"].is_valid())
            held.append([near[c].to_numpy() for c in ("id", "other", "value")])
            rows = rows.filter(rows["other"].is_null()).combine_chunks()
            if not len(rows):
                continue
            if known is None:
                known, held = Similarities(*[np.concatenate(x) for x in zip(*held)], items), []
            ids, lists = rows["id"].to_numpy(), rows["items"].combine_chunks()
            owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            for who, other, score in known.best(owner, lists.flatten().to_numpy(), rows["value"].to_numpy(), most):
                yield pa.RecordBatch.from_arrays([pa.array(ids[who]), pa.array(other), pa.array(score)], ["owner", "item", "score"])

    # Each task gets the similarities first, then the sets.  Similarities get an empty list here: while an Arrow batch is
    # written, Spark goes through all null lists at its end again for each further row.
    filled = F.coalesce("items", F.array().cast("array<bigint>")).alias("items")
    return lists.union(asked).repartitionById(parts, "part").sortWithinPartitions(F.col("items").isNotNull()) \
        .select("id", "other", "value", filled).mapInArrow(best, "owner long, item long, score double")


def recommend(purchases: DataFrame, most: int = 10) -> DataFrame:
    """(person, position, item, score): up to ``most`` items for every person of ``purchases`` (person, item).

    An item's score is the sum of its similarities to the person's items,
    rounded to six decimals; items that the person has are left out, and so are
    scores of 0.  Equal scores are ordered by item.  Repeated purchases change
    nothing, and rows without person or item are ignored.
    """
    bought = checkpointed(purchases.where("person is not null and item is not null").select("person", "item").distinct())
    # Two independent 64-bit sums and the number of items stand for a set, whose size has no bound.
    members = checkpointed(bought.groupBy("person").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("item")).alias("mark"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("mark2")))
    owners = checkpointed(members.groupBy("size", "mark", "mark2").agg(F.min("person").alias("person"), F.count("*").alias("people"))
                          .withColumn("owner", F.monotonically_increasing_id()))
    # Items are numbered in their order, so that numbers decide between equal scores as the items do.
    numbers = checkpointed(rank_distributed(bought.select("item").distinct(), ["item"], None, "number")
                           .select("item", (F.col("number") - 1).alias("number")))
    sets = checkpointed(bought.join(owners.select("person", "owner", "people", "size"), "person").join(numbers, "item")
                        .select("owner", F.col("number").alias("item"), "people", "size"))

    scores = set_candidates(sets, item_similarities(sets), numbers.count(), most).withColumn("score", F.round("score", 6)).where("score > 0")
    best = scores.withColumn("position", F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("score"), "item"))) \
        .where(F.col("position") <= most).withColumnRenamed("item", "number").join(numbers, "number") \
        .groupBy("owner").agg(F.collect_list(F.struct("position", "item", "score")).alias("best"))
    return members.join(owners.drop("person"), ["size", "mark", "mark2"]).select("person", "owner").join(best, "owner") \
        .select("person", F.inline("best"))
