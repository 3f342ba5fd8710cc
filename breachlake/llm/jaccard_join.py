"""Documents linked by the Jaccard similarity of their word n-grams.

The documents and their n-grams form a sparse 0/1 matrix A with a row per document and a
column per distinct n-gram; A times its transpose holds the overlap of every pair. Only
tiles of that product that can hold a similar pair are computed:

1. Documents are put into size classes, and the columns are dealt into column blocks by
   the leading bits of their hash. Two rows of a class that are similar enough differ in
   fewer places than there are blocks, so they agree on at least one whole block. Most
   agree on several, so each row leaves out the blocks that most others share. Rows that
   still agree on a block form a candidate group; no other pair can reach the threshold.
2. A candidate group becomes a square tile of bounded size. A task multiplies its tile
   column block by column block, adds up the overlap counts, and drops the pairs whose
   count is below the bound that their two sizes imply.
3. A tile returns links that connect what it found similar, not the pairs themselves;
   connected components over all links give the groups of documents.
4. The rows of a group beyond one tile are first dealt twice into tiles at random. That
   connects nearly all copies of one text, in time proportional to their number. Rows
   that are connected need no more links, so only the rows outside the group's largest
   component are then multiplied with all others.

Equal sets are joined by a fingerprint beforehand and enter the product once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.components import connected_components
from breachlake.llm.tables import ROW_FILE, ROW_INDEX, read_table, with_row_key
from breachlake.llm.words import SPACED_WORDS, U64, Texts, hash_words, mix, text_chunks
from breachlake.session import materialize

#: Size classes grow by this factor. Wider classes repeat fewer signatures but need more blocks.
CLASS_GROWTH = 1.25
#: A tile of the product has at most about so many rows, and its rows so many n-grams in all.
TILE_ROWS, TILE_GRAMS = 2048, 2_000_000
#: Columns of a tile that are multiplied at a time.
COLUMN_BLOCK = 2048
#: The last bits of a node's id, free for the number of agreements that it can leave out.
MOST_LEFT_OUT = 0xFFF


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams.

    A text with fewer words than ``words`` has one n-gram, the whole sequence; a text
    without words has none.
    """
    hashes, offsets = hash_words(texts, SPACED_WORDS)
    grams = np.full(max(0, len(hashes) - words + 1), words, U64)
    for k in range(words):
        grams = mix(grams + hashes[k : k + len(grams)])
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= words:
            yield np.unique(grams[start : end - words + 1])
        elif end > start:
            short = np.full(1, end - start, U64)
            for k in range(start, end):
                short = mix(short + hashes[k : k + 1])
            yield short
        else:
            yield np.zeros(0, U64)


def spare_share(percent: int) -> float:
    """Blocks to add, as a share of the places that may differ, so that few sets leave more blocks empty."""
    if percent < 75:
        raise ValueError("the threshold must be 75 % or more: below it, column blocks are too small to tell sets apart")
    grams_per_place, share = percent / (100 - percent) / CLASS_GROWTH, 0.0
    for _ in range(20):
        share = 1.5 * math.exp(-grams_per_place * (1 - share))
    return share


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The size classes in which a set meets similar ones, with the most places in which they differ.

    A pair belongs to the class of its smaller set, so a set is in its own class and in
    those of the smaller sets that are still within the threshold. If ``a`` is the
    smaller size, similar sets differ in at most ``a * (100 - percent) / percent`` places.
    """
    smallest = -(-size * percent // 100)
    low, number = 1, 0
    while low <= size:
        high = max(low, int(low * CLASS_GROWTH))
        if high >= smallest:
            yield number, high * (100 - percent) // percent
        low, number = high + 1, number + 1


def block_signatures(grams: np.ndarray, number: int, most_different: int, spare: int) -> tuple[np.ndarray, int]:
    """Hashes of a set's non-empty column blocks in one size class, and how many of them can be left out: similar sets still agree on one of the others.

    With more blocks than differing places, two similar sets agree on more blocks than
    the spare ones. A block that is empty in both proves nothing, so a set with more
    empty blocks than spare ones has its columns dealt again by another hash, until the
    agreement must show in a block that is not empty. Both sets of a pair do this alike.
    """
    blocks = most_different + 1 + spare
    edges = (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(U64)
    found, deal = [], 0
    while True:
        bounds = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
        sums = np.concatenate((np.zeros(1, U64), np.cumsum(mix(grams + U64(1)), dtype=U64)))
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        block = sums[bounds[filled + 1]] - sums[bounds[filled]]
        found.append(mix(mix(block + U64(number)) + filled.astype(U64) + U64(deal << 32)))
        if blocks - len(filled) <= spare:
            return np.concatenate(found), 0 if deal else len(filled) - most_different - 1
        deal += 1
        grams = np.sort(mix(grams + U64(deal)))


def set_key(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return int(grams.sum(dtype=U64)) ^ len(grams), int(mix(grams).sum(dtype=U64))


def class_nodes(high: np.ndarray, low: np.ndarray, number: np.ndarray) -> np.ndarray:
    """An id for a set in a size class. Sets that share one by chance are compared for nothing, no more."""
    return mix(mix(high + U64(1)) + low + number.astype(U64) * U64(0x9E3779B97F4A7C15)).view(np.int64) & ~MOST_LEFT_OUT


def measure_sets(words: int):
    """A function for ``mapInArrow``: the size and the key of every document's n-gram set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for texts in text_chunks(batch.column("text")):
                for grams in shingle_sets(texts, words):
                    sizes.append(len(grams))
                    keys.append(set_key(grams))
            keys = np.array(keys, U64).reshape(-1, 2).view(np.int64)
            columns = [batch.column("row_file"), batch.column("row_index"), batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["row_file", "row_index", "doc_id", "n_shingles", "set_high", "set_low"])

    return run


def sign_sets(words: int, percent: int):
    """A function for ``mapInArrow``: the block signatures of every set, with its node in their size class.

    Copies of a set within a batch sign once, so a hot group of copies sends few rows.
    """
    share = spare_share(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for texts in text_chunks(batch.column("text")):
                signatures, keys, numbers, left_out = [np.zeros(0, U64)], [], [], []
                for grams in shingle_sets(texts, words):
                    key = set_key(grams)
                    for number, different in () if key in seen else size_classes(len(grams), percent):
                        if different:
                            found, beyond = block_signatures(grams, number, different, int(different * share))
                            signatures.append(found)
                            left_out.append(min(beyond, MOST_LEFT_OUT))
                            keys.append(key)
                            numbers.append(number)
                    seen.add(key)
                high, low = np.array(keys, U64).reshape(-1, 2).T
                nodes = np.repeat(class_nodes(high, low, np.array(numbers, U64)) | np.array(left_out, np.int64), [len(s) for s in signatures[1:]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signatures).view(np.int64)), pa.array(nodes)], ["signature", "node"])

    return run


def place_sets(percent: int):
    """A function for ``mapInArrow`` over distinct sets: each with its node in every size class it is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [(k, number) for k, size in enumerate(batch.column("n_shingles").to_pylist()) for number, _ in size_classes(size, percent)]
            row, number = np.array(places, np.int64).reshape(-1, 2).T
            high, low = (batch.column(c).to_numpy().view(U64)[row] for c in ("set_high", "set_low"))
            yield pa.RecordBatch.from_arrays([pa.array(class_nodes(high, low, number)), *(batch.column(c).take(pa.array(row)) for c in ("set", "n_shingles"))], ["node", "set", "n_shingles"])

    return run


def link_equal_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over rows sorted by signature: link every entry to the first one with its signature, and name that."""
    last, hub = None, None
    for batch in batches:
        signature, entry = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(signature):
            continue
        begins = np.concatenate(([signature[0] != last], signature[1:] != signature[:-1]))
        heads = np.where(begins, np.arange(len(entry)), -1)
        heads = np.maximum.accumulate(heads)
        hubs = np.where(heads < 0, entry[0] if hub is None else hub, entry[np.maximum(heads, 0)])
        last, hub = signature[-1], hubs[-1]
        linked = hubs != entry
        yield pa.RecordBatch.from_arrays([pa.array(entry[linked]), pa.array(hubs[linked]), pa.array(signature[linked])], ["a", "b", "signature"])


def tile_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Multiply one tile: for each of its sets the place of the first set that similar ones connect it to."""
    sizes = np.array([len(s) for s in sets])
    columns, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(columns)) > 1  # a column of one row adds to no pair
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMN_BLOCK):
        first, last = np.searchsorted(column, (start, start + COLUMN_BLOCK))
        block = np.zeros((len(sets), min(COLUMN_BLOCK, int(shared.sum()) - start)), np.float32)
        block[row[first:last], column[first:last] - start] = 1
        overlap += block @ block.T
    # overlap / (size + size - overlap) >= percent / 100, without the division
    similar = overlap.astype(np.int64) * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(similar, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(similar, label[None, :], len(sets)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower[lower]


def multiply_tiles(words: int, percent: int):
    """A function for ``mapInArrow`` over texts sorted by tile: the links that each tile finds between their sets."""

    def links(tile: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows = dict(tile)  # a row that came twice counts once
        names = np.array(list(rows), np.int64)
        label = tile_links(list(rows.values()), percent)
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[label[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, at = [], None
        for batch in batches:
            sets = (grams for texts in text_chunks(batch.column("text")) for grams in shingle_sets(texts, words))
            for *key, node, grams in zip(*(batch.column(c).to_pylist() for c in ("component", "p", "q", "set")), sets):
                if key != at and len(tile) > 1:
                    yield links(tile)
                if key != at:
                    tile, at = [], key
                tile.append((node, grams))
        if len(tile) > 1:
            yield links(tile)

    return run


#: Bits of the filter that spares most sets the way to the tiles: 8 MB, enough for some ten million wanted rows.
FILTER_BITS = 1 << 26


def row_filter(rows: DataFrame) -> np.ndarray:
    """A bit for every wanted row, at a place given by its key; a full filter lets everything through."""
    place = F.pmod(F.xxhash64("row_file", "row_index"), F.lit(FILTER_BITS))
    words = rows.select(F.floor(place / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def pass_filter(wanted: np.ndarray):
    """A function for ``mapInArrow``: the rows that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            yield batch.filter(pa.array((wanted[place // 64] >> (place % 64)) & 1 == 1)).select(["row_file", "row_index", "text"])

    return run


def half_tiles(rows: Column, grams: Column) -> Column:
    """The number of parts of about half a tile that so many rows and n-grams make."""
    return F.greatest(F.ceil(F.greatest(rows / TILE_ROWS, grams / TILE_GRAMS) * 2), F.lit(1)).cast("int")


def tiles_of_unconnected(members: DataFrame, linked: DataFrame) -> DataFrame:
    """The tiles that hold every pair of a candidate group but those inside its largest component.

    ``members(component, set, place, size)`` are candidate groups, ``linked(node, component)``
    says which sets are connected already. Groups that are wholly connected have no tiles.
    """
    members = members.join(linked.toDF("set", "joined"), "set", "left").withColumn("joined", F.coalesce("joined", "set"))
    counts = members.groupBy("component", "joined").agg(F.count("*").alias("rows"), F.sum("size").alias("grams"))
    groups = counts.groupBy("component").agg(F.sum("rows").alias("rows"), F.sum("grams").alias("grams"), F.max(F.struct("rows", "grams", "joined")).alias("largest"))
    groups = groups.where("rows > largest.rows").select(
        "component", F.col("largest.joined").alias("largest"),
        half_tiles(F.col("rows") - F.col("largest.rows"), F.col("grams") - F.col("largest.grams")).alias("outer"),
        half_tiles(F.col("largest.rows"), F.col("largest.grams")).alias("inner"),
    )
    inside = F.col("joined") == F.col("largest")
    place = F.xxhash64("set")
    part = F.when(inside, F.col("outer") + F.pmod(place, F.col("inner"))).otherwise(F.pmod(place, F.col("outer"))).cast("int")
    others = F.when(inside, F.sequence(F.lit(0), F.col("outer") - 1)).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1), F.col("part")))
    tile = F.transform(others, lambda other: F.struct(F.col("component"), F.least(other, "part").alias("p"), F.greatest(other, "part").alias("q")))
    return members.join(groups, "component").withColumn("part", part).select("set", "place", tile.alias("tiles"))


def rarest_blocks(shared: DataFrame) -> DataFrame:
    """``(node, signature)``: the agreements in which every similar pair must still meet.

    Similar sets agree on all their filled blocks but the few that may differ. So a set can
    leave out as many agreements as it has filled blocks beyond those and one more. It leaves
    out those that most sets share, such as common lines, which tie unlike texts together.
    ``shared(a, b, signature)`` holds the nodes that have a signature, with the number to leave out in their last bits.
    """
    entries = shared.select("signature", F.explode(F.array("a", "b")).alias("entry")).distinct()
    entries = entries.join(entries.groupBy("signature").agg(F.count("*").alias("sets")), "signature")
    common_first = Window.partitionBy("entry").orderBy(F.desc("sets"), "signature")
    kept = entries.withColumn("place", F.row_number().over(common_first)).where(F.col("place") > F.col("entry").bitwiseAND(MOST_LEFT_OUT))
    return kept.select(F.col("entry").bitwiseAND(~MOST_LEFT_OUT).alias("node"), "signature")


def tile_products(texts: DataFrame, tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """The links found in all tiles of ``tiles(set, place, tiles)``; only the texts of the sets named there are sent.

    Texts go to the tiles as they are, because they take less than half the room of their n-grams.
    """
    wanted = tiles.groupBy("set").agg(F.first("place").alias("place"), F.flatten(F.collect_list("tiles")).alias("tiles"))
    wanted = materialize(wanted.select("place.*", "set", "tiles"), "wanted-sets")
    keyed = texts.select("row_file", "row_index", F.pmod(F.xxhash64("row_file", "row_index"), F.lit(FILTER_BITS)).alias("place"), "text")
    found = keyed.mapInArrow(pass_filter(row_filter(wanted)), "row_file long, row_index long, text string")
    # Joined by a shuffle at every size, as large inputs need it.
    dealt = found.join(wanted.hint("merge"), ["row_file", "row_index"]).select(F.explode("tiles").alias("tile"), "set", "text").select("tile.*", "set", "text")
    tile = ["component", "p", "q"]
    return dealt.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(multiply_tiles(words, percent), "a long, b long")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-grams have a Jaccard similarity of ``percent`` % or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    per input row: its key (``_row_file``, ``_row_index``, see ``with_row_key``), ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to, its own
    included) and ``first_of_group`` (true for one row of each group, one with that id).
    Texts that are null, empty or without words have no n-grams and no links. Rows that
    repeat an id or a text are kept apart and linked by their texts; a null ``doc_id``
    becomes a ``component_id`` only where a group has no other.
    """
    keyed = with_row_key(documents.select("doc_id", "text"))
    renamed = keyed.select(F.col(ROW_FILE).alias("row_file"), F.col(ROW_INDEX).alias("row_index"), "doc_id", "text")
    described = renamed.mapInArrow(measure_sets(words), "row_file long, row_index long, doc_id long, n_shingles long, set_high long, set_low long")
    # Written once, so that the numbers given here stay the same for all that follows.
    measured = materialize(described.withColumn("row", F.monotonically_increasing_id()), "ngram-sets")
    same_set = ["set_high", "set_low", "n_shingles"]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    place = F.min(F.struct("row_file", "row_index")).alias("place")
    sets = materialize(measured.where("n_shingles > 0").groupBy(same_set).agg(F.min("row").alias("set"), first, place), "distinct-sets")

    signed = renamed.select("text").mapInArrow(sign_sets(words, percent), "signature long, node long")
    together = signed.repartition("signature").sortWithinPartitions("signature", "node")
    shared = materialize(together.mapInArrow(link_equal_signatures, "a long, b long, signature long"), "shared-blocks")
    # A signature stands for all that have it, so that it links them without a join.
    groups = connected_components(rarest_blocks(shared).toDF("a", "b"))
    placed = sets.select("set", *same_set).mapInArrow(place_sets(percent), "node long, set long, n_shingles long")
    members = placed.join(groups, "node").join(sets.select("set", "place"), "set").select("component", "set", "place", F.col("n_shingles").alias("size"))
    members = materialize(members, "candidates")
    group_size = members.groupBy("component").agg(F.count("*").alias("rows"), F.sum("size").alias("grams")).where("rows > 1")
    fits = (F.col("rows") <= TILE_ROWS) & (F.col("grams") <= TILE_GRAMS)
    group_size = group_size.select("component", F.when(fits, F.lit(1)).otherwise(half_tiles(F.col("rows"), F.col("grams"))).alias("parts"))
    dealt = F.transform(
        F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))),
        lambda deal: F.struct(F.col("component"), deal.alias("p"), F.pmod(F.xxhash64("set", deal), F.col("parts")).cast("int").alias("q")),
    )
    found = tile_products(renamed, members.join(group_size, "component").select("set", "place", dealt.alias("tiles")), words, percent)
    linked = connected_components(found)
    rest = materialize(tiles_of_unconnected(members.join(group_size.where("parts > 1").select("component"), "component"), linked), "unconnected-sets")
    if not rest.isEmpty():
        linked = connected_components(linked.toDF("a", "b").union(tile_products(renamed, rest, words, percent)))

    sets = sets.join(linked.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = sets.groupBy("component").agg(F.min("first").alias("first"))
    sets = sets.drop("first").join(least, "component").select(*same_set, F.col("first.row").alias("first_row"), F.col("first.doc_id").alias("component_id"))
    return measured.join(sets, same_set, "left").select(
        F.col("row_file").alias(ROW_FILE), F.col("row_index").alias(ROW_INDEX), "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        ((F.col("n_shingles") == 0) | (F.col("row") == F.col("first_row"))).alias("first_of_group"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word n-grams are 90 % the same or more, over all of ``documents``.

    A row per document: ``doc_id``, ``n_shingles``, ``component_id``.
    """
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90).select("doc_id", "n_shingles", "component_id")
