"""The most similar documents of a collection, for many documents at once.

Documents are compared by the cosine of their token weights: occurrences times ``ln(N / df)``, with ``df``
of the collection's ``N`` documents having the token. Nearly all documents share some common token, so
a join on tokens would write a row for nearly every pair. Instead both sides are packed into blocks of
documents, and each block of one side meets each block of the other in memory. Only the best
neighbours leave a task, so what is shuffled grows with the documents, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small
from textbayes.operators.analysis import with_global_position
from textbayes.operators.scoring import is_token, terms_of_texts

BLOCK = 2_000
# Each of these parts of the collection returns k neighbours of every document.
MAX_PARTS = 32
# Tokens of a block that are multiplied as columns of a dense matrix, and products of other tokens held at once.
COMMON_TOKENS = 256
MAX_PRODUCTS = 4_000_000


def _vectors(terms: DataFrame, idf: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(_key, ids, weights): each document's token weights, scaled to length 1."""
    weighted = terms.join(idf, "term").select(*keys, "_id", (F.col("tf") * F.col("_idf")).alias("_w"))
    listed = F.collect_list(F.struct("_id", "_w")).alias("_tokens")
    length = F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_length")
    return weighted.groupBy(*keys).agg(listed, length).select(
        F.struct(*keys).alias("_key"),
        F.col("_tokens._id").alias("ids"),
        F.transform("_tokens._w", lambda w: w / F.col("_length")).alias("weights"),
    )


def _blocks(vectors: DataFrame, name: str, n: int, max_parts: int | None = None) -> DataFrame:
    """One row for each block of about ``BLOCK`` of the ``n`` vectors, in ``max_parts`` partitions at most."""
    blocks = max(1, -(-n // BLOCK))
    parts = min(blocks, max_parts or blocks)
    packed = F.sort_array(F.collect_list(F.struct("_key", "ids", "weights"))).alias(name)
    number = F.pmod(F.xxhash64("_key"), F.lit(blocks)).cast("int").alias(f"{name}_block")
    rows = vectors.groupBy(number).agg(packed)
    return rows.repartitionById(parts, F.col(f"{name}_block") % parts).persist(StorageLevel.MEMORY_AND_DISK)


def _entries(block: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place in its block of each token's document, the token's id and its weight."""
    ids, weights = block.field("ids"), block.field("weights")
    place = np.repeat(np.arange(len(block)), ids.value_lengths().to_numpy())
    return place, ids.flatten().to_numpy(), weights.flatten().to_numpy()


def _cosines(asked: pa.Array, known: pa.Array, common_tokens: int) -> np.ndarray:
    """The cosine of each vector of ``asked`` with each of ``known``."""
    (row, row_id, row_w), (col, col_id, col_w) = _entries(asked), _entries(known)
    ids, col_token, uses = np.unique(col_id, return_inverse=True, return_counts=True)
    row_token = np.minimum(np.searchsorted(ids, row_id), len(ids) - 1)
    shared = ids[row_token] == row_id
    row, row_token, row_w = row[shared], row_token[shared], row_w[shared]

    common = np.argsort(-uses, kind="stable")[:common_tokens]
    column = np.full(len(ids), -1)
    column[common] = np.arange(len(common))

    def dense(n: int, place: np.ndarray, token: np.ndarray, w: np.ndarray) -> np.ndarray:
        out, use = np.zeros((n, len(common))), column[token] >= 0
        out[place[use], column[token[use]]] = w[use]
        return out

    cosines = dense(len(asked), row, row_token, row_w) @ dense(len(known), col, col_token, col_w).T

    # Each use of another token meets that token's documents, which lie together in this order.
    order = np.argsort(col_token, kind="stable")
    col, col_w, first = col[order], col_w[order], np.cumsum(uses) - uses
    rare = column[row_token] < 0
    row, row_token, row_w = row[rare], row_token[rare], row_w[rare]
    slices = np.cumsum(uses[row_token]) // MAX_PRODUCTS
    for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(slices)) + 1):
        n = uses[row_token[part]]
        met = np.repeat(first[row_token[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cell = np.repeat(row[part] * len(known), n) + col[met]
        products = np.repeat(row_w[part], n) * col_w[met]
        cosines += np.bincount(cell, products, minlength=cosines.size).reshape(cosines.shape)
    return cosines


def _best(pairs: pd.DataFrame, k: int) -> pd.DataFrame:
    return pairs.sort_values(["asked", "millionths", "key"], ascending=[True, False, True]).groupby("asked").head(k)


def _nearest_in_blocks(batches: Iterable[pa.RecordBatch], k: int, common_tokens: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best neighbours of each document asked for among all blocks of a partition."""
    keys, best, kind = {}, {}, None
    for batch in batches:
        for i, number in enumerate(batch["asked_block"].to_pylist()):
            asked, known = (batch[side].slice(i, 1).flatten() for side in ("asked", "known"))
            millionths = np.floor(_cosines(asked, known, common_tokens) * 1e6 + 0.5)
            # Vectors of a block are sorted by key, so the first of equal ones wins.
            places = np.arange(len(known))
            order = millionths * len(known) - places
            top = np.argpartition(-order, min(k, len(known)) - 1, axis=1)[:, :k]
            found = np.take_along_axis(millionths, top, axis=1)
            row, rank = np.nonzero(found > 0)
            names = known.field("_key").field(0)
            kind, names = names.type, names.take(pa.array(top[row, rank])).to_numpy(zero_copy_only=False)
            pairs = pd.DataFrame({"asked": row, "millionths": found[row, rank], "key": names})
            if number in best:
                last = best[number].groupby("asked")["millionths"].agg(["min", "size"])
                bound = last["min"].where(last["size"] == k, 0).reindex(pairs["asked"], fill_value=0).to_numpy()
                pairs = pd.concat([best[number], pairs[pairs["millionths"] >= bound]])
            else:
                # A copy, as a slice would keep the whole batch in memory.
                keys[number] = asked.field("_key").take(pa.array(np.arange(len(asked))))
            best[number] = _best(pairs, k)
    for number, pairs in best.items():
        yield pa.RecordBatch.from_arrays(
            [
                keys[number].take(pa.array(pairs["asked"].to_numpy())),
                pa.array(pairs["key"], kind),
                pa.array(pairs["millionths"].to_numpy() / 1e6),
            ],
            ["_asked", "_known", "similarity"],
        )


def nearest_documents(
    asked: DataFrame, asked_keys: Sequence[str], collection: DataFrame, key: str, k: int = 5, common_tokens: int = COMMON_TOKENS
) -> DataFrame:
    """(asked_keys, rank, key, similarity): for each document of ``asked`` the ``k`` most similar ones of
    ``collection`` with a similarity above 0, exactly. Both have their ``text``.

    Similarities are rounded to 6 decimals; ties go to the smallest ``key``. Tokens that the
    collection doesn't have are ignored. Every pair is compared, so the time grows with their number.
    """
    q = list(asked_keys)
    # Texts are smaller than their terms, which then need no shuffle to be added up.
    terms_of = lambda docs, keys: terms_of_texts(docs.select(*keys, "text").repartition(*keys), keys).where(is_token(F.col("term")))
    terms = terms_of(collection, [key]).persist(StorageLevel.MEMORY_AND_DISK)
    n = terms.select(key).distinct().count()
    uses = terms.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") < n)
    idf = with_global_position(uses, ["term"], "_id").select("term", "_id", F.log(F.lit(float(n)) / F.col("_df")).alias("_idf"))
    idf = broadcast_if_small(idf)

    known = _blocks(_vectors(terms, idf, [key]), "known", n, MAX_PARTS)
    wanted = _blocks(_vectors(terms_of(asked, q), idf, q), "asked", asked.count())
    # This join reads the blocks where they are kept, without another shuffle.
    pairs = known.crossJoin(wanted.hint("shuffle_replicate_nl"))
    asked_type = wanted.schema["asked"].dataType.elementType["_key"].dataType.simpleString()
    found = pairs.mapInArrow(
        lambda batches: _nearest_in_blocks(batches, k, common_tokens),
        f"_asked {asked_type}, _known {collection.schema[key].dataType.simpleString()}, similarity double",
    ).select("_asked.*", F.col("_known").alias(key), "similarity")
    rank = F.row_number().over(Window.partitionBy(*q).orderBy(F.desc("similarity"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(*q, "rank", key, "similarity")
