"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Two sets with similarity of at least t must share one of the first
``n - ceil(t * n) + 1`` n-grams of each, whatever the common order is. With
the rarest first, few documents share those, so only they are compared:

1. every set posts its n-grams below a fixed hash bound, at least its prefix.
   These come first in the order, the rarest in front. A shuffle by n-gram
   counts exactly in how many sets each occurs;
2. n-grams of one set alone have no partner. They fill the front of each
   prefix, so a set with enough of them is compared with nothing;
3. tie the sets that share one of the other prefix n-grams and are of like
   size, and take connected components: every possible link lies inside one;
4. gather each component's sets once and verify its pairs with a local
   prefix index, the length, positional and suffix filters, skipping pairs
   that are connected already. A component too large for one task is cut
   into blocks, and every pair of blocks is compared.

The links found, at most one per document and task, are joined into the
final components. Where the similar pairs themselves are wanted, no pair is
skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexipi.llm.arrays import blocks, mix, windows, words
from lexipi.llm.components import connected_components
from lexipi.session import checkpoint_root, new_work_folder, ship_package
from lexipi.tables import read_table

# Posted n-grams for each one that a prefix needs: more make the prefixes rarer, and the shuffle larger.
CHOICE = 2
BLOCK_NGRAMS = 1 << 22
ID_BITS = 1 << 26


def _ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes; A-Z count as a-z.

    A text of fewer than ``n`` words has its whole word sequence as one.
    """
    for _, data, bounds in blocks(texts):
        found = words(data, bounds, lower=True)
        hashes = windows(found.hash, n)
        for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            if last - first >= n:
                yield np.unique(hashes[first : last - n + 1])
            elif last > first:
                yield windows(found.hash[first:last], last - first) ^ np.uint64(last - first)
            else:
                yield np.zeros(0, np.uint64)


def _set_key(grams: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([mix(grams).sum(), mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()], np.uint64).tobytes()


def _node(key: bytes) -> int:
    """The first half of a set's key. Sets that agree in it are merely compared, not joined."""
    return int.from_bytes(key[:8], "little", signed=True)


def _required(n: int, share: Fraction) -> int:
    """ceil(share * n) in whole numbers."""
    return -(-n * share.numerator // share.denominator)


def _posted(grams: np.ndarray, share: Fraction) -> np.ndarray:
    """The n-grams that a set's prefix is chosen from: those below a common hash bound, at least as many as the prefix has."""
    bound = min(int(CHOICE * (1 - share) * 2**64), 2**64 - 1)
    return grams[: max(int(np.searchsorted(grams, np.uint64(bound))), len(grams) - _required(len(grams), share) + 1)]


def _suffix_allows(own: np.ndarray, at: np.ndarray, end: np.ndarray, flat: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Whether sorted sets, cut in two at each candidate's middle n-gram, can overlap as much as needed.

    The overlap is at most the smaller left part plus the smaller right part.
    """
    middle = (at + end) // 2
    left = np.searchsorted(own, flat[middle])
    return np.minimum(left, middle - at) + np.minimum(len(own) - left, end - middle) >= needed


def _link(sets: list[np.ndarray], side: np.ndarray, share: Fraction, every: bool) -> list[tuple[int, int]]:
    """Pairs of similar sets by index: every one, or just enough to connect the same sets.

    With two sides, only pairs across them are compared.
    """
    top, bottom = share.numerator, share.denominator
    root = np.arange(len(sets))
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(1, 0)] if bottom * both >= top * (len(sets[0]) + len(sets[1]) - both) else []
    pairs = []
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    side = side[order]
    across = side.min() != side.max()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(order)), sizes)
    _, code, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    flat = rank[code]
    flat = flat[np.lexsort((flat, owner))]

    # The prefix index: entries of one n-gram stand together, owners ascending.
    place = np.arange(len(flat)) - bounds[owner]
    least = -(-sizes * top // bottom)
    entries = np.flatnonzero(place <= (sizes - least)[owner])
    entries = entries[np.argsort(flat[entries], kind="stable")]
    posted, posted_at = owner[entries], place[entries]
    begin = np.searchsorted(flat[entries], flat[entries])
    by_owner = np.argsort(entries)  # back to (owner, place)
    first = np.searchsorted(np.sort(entries), bounds)

    marked = np.zeros(len(counts), bool)
    for x in range(1, len(order)):
        mine = by_owner[first[x] : first[x + 1]]
        runs = [np.arange(b, e) for b, e in zip(begin[mine].tolist(), mine.tolist()) if b < e]
        if not runs:
            continue
        found = np.concatenate(runs)
        wanted = np.full(len(found), True) if every else root[posted[found]] != root[x]
        found = found[wanted]
        y, at = np.unique(posted[found], return_index=True)  # where each first meets x
        i = np.repeat(np.arange(len(mine)), mine - begin[mine])
        i = i[wanted][at]
        j = posted_at[found[at]]
        needed = -(-(sizes[x] + sizes[y]) * top // (top + bottom))
        keep = (sizes[y] >= least[x]) & (1 + np.minimum(sizes[x] - i - 1, sizes[y] - j - 1) >= needed)
        if across:
            keep &= side[y] != side[x]
        y, needed = y[keep], needed[keep]
        own = flat[bounds[x] : bounds[x + 1]]
        y = y[_suffix_allows(own, bounds[y], bounds[y + 1], flat, needed)]
        marked[own] = True
        for k in y.tolist():
            if every or root[k] != root[x]:
                both = int(np.count_nonzero(marked[flat[bounds[k] : bounds[k + 1]]]))
                if bottom * both >= top * (sizes[x] + sizes[k] - both):
                    pairs.append((int(order[x]), int(order[k])))
                    if not every:
                        low, high = sorted((root[k], root[x]))
                        root[root == high] = low
        marked[own] = False
    return pairs


def _prefix_ties(docs: DataFrame, classes: DataFrame, n: int, share: Fraction) -> DataFrame:
    """Pairs (a, b) that tie all sets of like size sharing a prefix n-gram together.

    ``classes`` has each set's ``node``, ``n_shingles`` and ``spare``, the
    number of n-grams it posts beyond its prefix. In order of size, a set is
    tied to the one before it unless that is too short to be similar; any two
    that could link are thus tied, without listing all pairs.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posts: dict[int, np.ndarray] = {}
            for grams in _ngram_sets(batch.column(0), n):
                if len(grams):
                    posts[_node(_set_key(grams))] = _posted(grams, share)
            if posts:
                nodes = np.repeat(np.array(list(posts), np.int64), [len(g) for g in posts.values()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(posts.values())).view(np.int64)), pa.array(nodes)], names=["gram", "node"]
                )

    posted = docs.select("_text").mapInArrow(post, "gram long, node long").repartition("gram").distinct()
    shared = posted.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("sets > 1")
    of_set = Window.partitionBy("node")
    prefixes = (
        shared.join(classes.select("node", "n_shingles", "spare"), "node")
        .withColumn("place", F.row_number().over(of_set.orderBy("sets", "gram")))
        .withColumn("shared", F.count(F.lit(1)).over(of_set))
        .where("place <= shared - spare")
    )
    by_size = Window.partitionBy("gram").orderBy("n_shingles", "node")
    return (
        prefixes.select("gram", "node", "n_shingles")
        .withColumn("b", F.lag("node").over(by_size))
        .withColumn("shorter", F.lag("n_shingles").over(by_size))
        .where(F.col("shorter") * share.denominator >= F.col("n_shingles") * share.numerator)
        .select(F.col("node").alias("a"), "b")
    )


def _id_bits(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size with the bits of all ``_spot`` values set."""
    spot = F.col("_spot") + 1  # Spark numbers the values of its bitmaps from one
    parts = ids.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    table = np.zeros((ID_BITS // 32768, 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _linked_sets(
    docs: DataFrame, id_col: str, text_col: str, n: int, share: float | str | Fraction, block_ngrams: int, every: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every document's set, each distinct set's smallest id, and links (a, b) between the keys of similar sets."""
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    share = Fraction(str(share))
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    id_type = docs.schema["_id"].dataType.simpleString()
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, spare = [], [], []
            for grams in _ngram_sets(batch.column(1), n):
                keys.append(_set_key(grams) if len(grams) else None)
                counts.append(len(grams))
                spare.append(len(_posted(grams, share)) - (len(grams) - _required(len(grams), share) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array([k and _node(k) for k in keys], pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(spare, pa.int64())],
                names=["_id", "key", "node", "n_shingles", "spare"],
            )

    folder = new_work_folder(spark, "ngram-join")
    docs.mapInArrow(identify, f"_id {id_type}, key binary, node long, n_shingles long, spare long").write.parquet(f"{folder}/documents")
    members = spark.read.parquet(f"{folder}/documents")
    # One class for each distinct set; its first document stands for it.
    classes = members.where("key IS NOT NULL").groupBy("key", "node", "n_shingles", "spare").agg(F.min("_id").alias("_id"))
    groups = connected_components(_prefix_ties(docs, classes, n, share))

    # Written, so that Spark knows its size when it joins the texts.
    classes.join(groups, "node").select("key", "_id", "n_shingles", F.col("component").alias("group")).write.parquet(f"{folder}/groups")
    grouped = spark.read.parquet(f"{folder}/groups")
    cuts = grouped.groupBy("group").agg(F.ceil(F.sum("n_shingles") / F.lit(block_ngrams)).cast("int").alias("cuts"))
    grouped = grouped.join(cuts, "group").withColumn("cut", F.pmod(F.xxhash64("key"), F.col("cuts")).cast("int"))

    # Most texts are in no group. A bit for each grouped id passes over them before anything is shuffled;
    # the few that a shared bit lets through find no partner in the join.
    spot = F.pmod(F.xxhash64("_id"), F.lit(ID_BITS)).alias("_spot")
    wanted = spark.sparkContext.broadcast(_id_bits(grouped.select(spot)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column(2).to_numpy()
            at = np.flatnonzero(wanted.value[spots >> 3] >> (spots & 7).astype(np.uint8) & 1)
            for few in np.array_split(at, -(-len(at) // 1000) or 1):
                held = batch.take(pa.array(few))
                sets = [(i, grams) for i, grams in enumerate(_ngram_sets(held.column(1), n)) if len(grams)]
                yield pa.RecordBatch.from_arrays(
                    [held.column(0).take(pa.array([i for i, _ in sets], pa.int64())), pa.array([_set_key(g) for _, g in sets], pa.binary()),
                     pa.array([g.tobytes() for _, g in sets], pa.binary())],
                    names=["_id", "key", "grams"],
                )

    # Joined by key too, as another text can stand under the same id.
    found = docs.select("_id", "_text", spot).mapInArrow(gather, f"_id {id_type}, key binary, grams binary")
    sets = found.join(grouped.hint("shuffle_hash"), ["_id", "key"]).select("key", "group", "cut", "cuts", "grams")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    spread = sets.withColumn("other", other).select(
        "group", F.least("cut", "other").alias("i"), F.greatest("cut", "other").alias("j"), "cut", "key", "grams"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, np.ndarray]] = {}
        current = None
        out: tuple[list[bytes], list[bytes]] = ([], [])

        def close() -> None:
            # Sets of one block are compared where that block meets itself.
            if len(held) < 2 or current[1] != current[2] and len({c for c, _ in held.values()}) < 2:
                return
            keys = list(held)
            for a, b in _link([g for _, g in held.values()], np.array([c for c, _ in held.values()]), share, every):
                out[0].append(keys[a])
                out[1].append(keys[b])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in range(6)]
            for group, i, j, cut, key, grams in zip(*columns):
                if (group, i, j) != current:
                    close()
                    held, current = {}, (group, i, j)
                held[key] = (cut, np.frombuffer(grams, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(o, pa.binary()) for o in out], names=["a", "b"])
            out = ([], [])
        close()
        yield pa.RecordBatch.from_arrays([pa.array(o, pa.binary()) for o in out], names=["a", "b"])

    links = spread.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j").mapInArrow(verify, "a binary, b binary")
    return members, classes, links


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 3,
    share: float | str | Fraction = "0.9",
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """One row per document: (id, n_shingles, component_id).

    Documents link when the Jaccard similarity of their sets of distinct word
    ``n``-grams is at least ``share``; ``component_id`` is the smallest id
    that links lead to. Texts of fewer than ``n`` words have their whole word
    sequence as one n-gram. A null, empty or blank text has no n-grams and
    links with nothing. Repeated rows give one row each, in one component. A
    row with a null id belongs where documents with an equal set belong; if
    there are none with an id, its component is null. ``block_ngrams`` bounds the n-grams that one task compares.
    """
    members, classes, links = _linked_sets(docs, id_col, text_col, n, share, block_ngrams, every=False)
    linked = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("group"))

    ids = classes.select("key", F.col("_id").alias("low_id")).join(linked, "key", "left")
    smallest = ids.where("group IS NOT NULL").groupBy("group").agg(F.min("low_id").alias("component_id"))
    named = ids.join(smallest, "group", "left").select("key", F.coalesce("component_id", "low_id").alias("component_id"))
    found = members.where("key IS NOT NULL").join(named, "key").select("_id", "n_shingles", "component_id")
    blank = members.where("key IS NULL").select("_id", "n_shingles", F.col("_id").alias("component_id"))
    return found.union(blank).withColumnRenamed("_id", id_col)


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 3,
    share: float | str | Fraction = "0.9",
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Every two documents that link as in ``near_duplicate_components``, once, as ids (a, b) with a < b.

    Documents with equal sets are pairs too, so a group of copies gives as
    many rows as it has pairs. Rows without an id are in no pair.
    """
    members, _, links = _linked_sets(docs, id_col, text_col, n, share, block_ngrams, every=True)
    named = members.where("key IS NOT NULL AND _id IS NOT NULL").select("key", "_id").distinct()
    left, right = (named.select(F.col("key").alias(side), F.col("_id").alias(f"_{side}")) for side in "ab")
    similar = links.join(left, "a").join(right, "b")
    equal = left.join(right, F.col("a") == F.col("b"))
    pairs = similar.select("_a", "_b").where("_a != _b").union(equal.select("_a", "_b").where("_a < _b"))
    return pairs.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), n=3, share="0.9")
