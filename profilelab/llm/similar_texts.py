"""Near duplicates: an exact Jaccard join of documents on their five-word shingles.

Documents with the same shingles form a class, and classes are compared.  Two
sets that share at least three quarters of their union share a shingle among the
first quarter of each, in any common order.  The order puts rare shingles first,
so these prefixes seldom meet by chance.  Pairs that meet pass filters on their
sizes, on the place where they met, and on the sections of the hash range that
hold an odd number of their shingles; those left are compared in full, once.

A large group of near duplicates has too many pairs.  Each prefix shingle
therefore first ties its classes to one leader, then to another; afterwards only
pairs that the links found do not connect yet are compared, which loses no
component.  The first leader is the class with the fewest rarer shingles: edited
copies have rare shingles of their own, the text that they come from has not, and
it is closer to each of them than they are to one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches
from profilelab.llm.components import connected_components
from profilelab.llm.shingles import shingle_set
from profilelab.session import scratch_path
from profilelab.sources.tables import read_table

#: Shingles are counted in this many groups (a power of two) to tell rare from common ones: 8 MB, whatever the corpus.
GROUP_BITS, SUM_ROWS = 20, 256
#: So many ids, 8 bytes each, may be sent to every executor; beyond that they are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: Overlap that a pair with these sizes needs: 100 * overlap >= 75 * union, written without the union.
ENOUGH = "7 * ({overlap}) >= 3 * ({a} + {b})"


def odd_sections(found: np.ndarray) -> bytes:
    """One bit for each section of the hash range: whether it holds an odd number of the shingles.

    There are two to four sections for each shingle, so two differences seldom hide each other.
    """
    bits = max(3, (2 * len(found)).bit_length())
    places, times = np.unique(found >> np.uint64(64 - bits), return_counts=True)
    odd = np.zeros(1 << bits, dtype=np.uint8)
    odd[places[times % 2 == 1].astype(np.int64)] = 1
    return np.packbits(odd).tobytes()


def measure_sets(docs: DataFrame) -> DataFrame:
    """One pass over all texts, with two kinds of rows.

    Per document: ``doc_id``, its number of shingles ``n``, its ``class`` (a
    hash of the set, null without words) and the set's ``sections``.  Per task:
    ``row`` and ``loads``, how many shingles fell into each group of hashes.
    """
    names, kinds = ["doc_id", "n", "class", "sections", "row", "loads"], [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << GROUP_BITS, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(text.as_py())
                np.add.at(totals, found >> np.uint64(64 - GROUP_BITS), 1)
                rows.append((doc_id, len(found), xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63 if len(found) else None, odd_sections(found), None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        if totals.any():
            none = [None] * SUM_ROWS
            short = totals.astype(np.min_scalar_type(totals.max())).reshape(SUM_ROWS, -1)
            columns = [none, none, none, none, range(SUM_ROWS), [row.tobytes() for row in short]]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)

    return map_batches(docs, measure, "doc_id bigint, n bigint, class bigint, sections binary, row int, loads binary")


def shingle_loads(measured: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each group of hashes."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, loads in zip(batch.column("row").to_pylist(), batch.column("loads"), strict=True):
                loads = loads.as_py()
                counts = np.frombuffer(loads, dtype=f"u{len(loads) * SUM_ROWS >> GROUP_BITS}").astype(np.int64)
                totals[row] = totals.get(row, 0) + counts
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([total.tobytes() for total in totals.values()])], names=["row", "loads"])

    schema = "row int, loads binary"
    summed = map_batches(measured.where("row is not null").select("row", "loads").repartition("row"), add, schema).orderBy("row").collect()
    return np.concatenate([np.frombuffer(row["loads"], dtype=np.int64) for row in summed] or [np.zeros(1 << GROUP_BITS, dtype=np.int64)])


def prefix_shingles(docs: DataFrame, loads: np.ndarray) -> DataFrame:
    """The rarest quarter of each class's shingles: ``shingle``, its place ``at``, ``class`` and the size ``n`` of that.

    A task gives the prefix of a class once, however many copies it reads.  The
    columns that differ from row to row come first: shuffled rows then compress better.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(loads)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts = []
            for text in batch.column(0):
                found = shingle_set(text.as_py())
                own = xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63
                if len(found) and own not in seen:
                    seen.add(own)
                    order = np.lexsort((found, shipped.value[found >> np.uint64(64 - GROUP_BITS)]))[:len(found) // 4 + 1]
                    parts.append((found[order].view(np.int64), np.arange(len(order)), np.full(len(order), own), np.full(len(order), len(found))))
            if parts:
                columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
                yield from pa.Table.from_arrays(columns, names=["shingle", "at", "class", "n"]).to_batches(max_chunksize=100_000)

    return map_batches(docs.select("text"), prefixes, "shingle bigint, at bigint, class bigint, n bigint")


def differ_too_much(a: bytes, b: bytes, sizes: int) -> bool:
    """Whether odd sections alone show that two sets can't be linked.

    At most as many sections differ as there are shingles that only one of the
    sets has, and linked sets have at most a seventh of both sizes there.
    """
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        halves = np.unpackbits(np.frombuffer(b, dtype=np.uint8)).reshape(-1, 2)
        b = np.packbits(halves[:, 0] ^ halves[:, 1]).tobytes()
    return 7 * (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() > sizes


def only_listed(df: DataFrame, column: str, listed: DataFrame, path: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the only column of ``listed``, which is stored under ``path``."""
    listed.toDF(column).distinct().write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return df.join(F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored, column, "left_semi")


def linked_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a`` and ``b``, classes) whose sets overlap enough, each tested once.

    ``classes`` has one document for each class.  Whole sets are only made for
    pairs that pass the filters.
    """
    spark = pairs.sparkSession
    path = scratch_path(spark, "pairs")
    pairs.write.parquet(f"{path}/met")
    pairs = spark.read.parquet(f"{path}/met")
    only_listed(classes, "class", pairs.select("a").union(pairs.select("b")), f"{path}/ends").write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    side = lambda name: classes.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("sections").alias(f"sections_{name}"), F.col("member").alias(f"doc_{name}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(ENOUGH.format(overlap="least(n_a, n_b)", a="n_a", b="n_b"))

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()).tolist()
            sections = zip(batch.column("sections_a"), batch.column("sections_b"), sizes, strict=True)
            near = [not differ_too_much(a.as_py(), b.as_py(), size) for a, b, size in sections]
            yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(near, pa.bool_()))

    map_batches(sized, filtered, "a bigint, b bigint, doc_a bigint, doc_b bigint").write.parquet(f"{path}/left")
    left = spark.read.parquet(f"{path}/left")
    wanted = only_listed(docs.select("doc_id", "text"), "doc_id", left.select("doc_a").union(left.select("doc_b")), f"{path}/documents")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "set"])

    map_batches(wanted, sets, "doc_id bigint, set binary").write.parquet(f"{path}/sets")
    whole = spark.read.parquet(f"{path}/sets").dropDuplicates(["doc_id"])
    both = left.join(whole.withColumnsRenamed({"doc_id": "doc_a", "set": "set_a"}), "doc_a").join(whole.withColumnsRenamed({"doc_id": "doc_b", "set": "set_b"}), "doc_b")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                keep.append(7 * len(np.intersect1d(a, b, assume_unique=True)) >= 3 * (len(a) + len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    map_batches(both.select("a", "b", "set_a", "set_b"), verified, "a bigint, b bigint").write.parquet(f"{path}/linked")
    return spark.read.parquet(f"{path}/linked")


def possible_pairs(met: DataFrame, other: str, n: str, at: str) -> DataFrame:
    """Pairs of classes that met at a shingle and may still overlap enough, by their sizes and the places where they met.

    Two sets share nothing before the first shingle that they share, so what
    follows it in each bounds their overlap.  Linked sets pass at that shingle;
    that they may fail at later ones loses nothing.
    """
    overlap = f"least(n - at, {n} - {at})"
    return met.where(ENOUGH.format(overlap=overlap, a="n", b=n)).select(F.least("class", other).alias("a"), F.greatest("class", other).alias("b")).distinct()


def with_components(met: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``, the class itself where no link leads anywhere, and store the result."""
    path = scratch_path(met.sparkSession, "components-met")
    known = connected_components(links).withColumnRenamed("node", "class")
    met.join(known, "class", "left").withColumn("component", F.coalesce("component", "class")).write.parquet(path)
    return met.sparkSession.read.parquet(path)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles and the smallest doc_id that links lead to, its own included.

    Documents without words have no shingles and stay alone; a null text counts
    as one.  Repeated rows are answered each, rows with a null doc_id are left
    out, and other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "similar-texts")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    measure_sets(docs).write.parquet(f"{path}/documents")
    measured = spark.read.parquet(f"{path}/documents")
    loads, measured = shingle_loads(measured), measured.where("row is null")
    members = measured.where("class is not null").groupBy("class", "n", "sections").agg(F.min("doc_id").alias("member"))
    members.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    # Partitioned by shingle once, for the lists and the rows to tie to them.  The filter drops nothing; without it the
    # join would add it on its side alone, and the two would no longer share the shuffle.
    prefixes = prefix_shingles(docs, loads).where("shingle is not null").repartition("shingle")
    lists = prefixes.groupBy("shingle").agg(F.min(F.struct("at", "class", "n")).alias("leader"), F.min("class").alias("first"), F.max("class").alias("last")).where("first < last")
    prefixes.join(lists.select("shingle", "leader"), "shingle").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    links = linked_pairs(possible_pairs(met.where("leader.class != class"), "leader.class", "leader.n", "leader.at"), classes, docs)

    # Once more with a leader drawn for each shingle, which ties most of those that the first leader is too far from.
    tied = with_components(met.drop("leader"), links)
    drawn = tied.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("class", "shingle"), "class", "component", "n", "at")).alias("leader"))
    others = tied.join(drawn, "shingle").where("component != leader.component")
    links = links.union(linked_pairs(possible_pairs(others, "leader.class", "leader.n", "leader.at"), classes, docs))

    tied = with_components(met.drop("leader"), links)
    open_lists = tied.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("shingle")
    tied = tied.join(open_lists, "shingle")
    other = tied.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("class", "component", "n", "at")))
    rest = tied.join(other, "shingle").where("class < other_class and component != other_component")
    links = links.union(linked_pairs(possible_pairs(rest, "other_class", "other_n", "other_at"), classes, docs))

    groups = connected_components(links)
    joined = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = joined.groupBy("component").agg(F.min("member").alias("component_id"))
    answers = joined.join(smallest, "component").select("class", "component_id")
    return measured.join(answers, "class", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents table by near-duplicate links."""
    return similar_groups(read_table(spark, data_dir, "documents"))
