"""An exact Jaccard self-join on word shingles, by T-occurrence search in a sharded inverted index.

1. Documents with too many shingles found nowhere else cannot match and are pruned, which removes
   most of them. Identical sets are deduplicated into one node, so they are never compared.
2. Each remaining set is indexed in one shard of about ``SHARD_SETS`` sets, with its likely matches.
3. With shingles ordered from rare to common, similar sets share one in their prefixes. Each set
   therefore probes only the shards selected by this prefix filter, as a DivideSkip query.

Components are found in two passes, so near duplicates cost one search each rather than one per
pair. Each set first probes only its most promising shard, then every shard that may hold a match
to which it is not yet connected. Nothing is capped, but shingles and sets are compared by 64-bit
hashes. Many sets with similarities just below the threshold still cost one comparison per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from votegaps.llm.bloom import BloomFilter
from votegaps.llm.divide_skip import InvertedIndex
from votegaps.llm.documents import ROW_KEY, drop_duplicate_members, id_sort_keys, texts
from votegaps.llm.shingle_sets import get_distinct_shingle_sets, profile_documents
from votegaps.operators.components import connected_components
from votegaps.operators.joins import join_lookup, join_skewed
from votegaps.scratch import materialize

# Target number of indexed sets per shard, and of probes per shard replica.
SHARD_SETS = 64
# A set counts as one extra set per this many shingles, which bounds the memory of a shard.
_SHINGLES_PER_SET = 10_000

_VISITOR = ("node", "label", "size")
_LINK_COLUMNS = ("high", "low", "overlap", "union")


class _ShingleSet(NamedTuple):
    shard: int
    copy: int
    stored: bool
    visiting: bool
    node: int
    label: int
    shingles: np.ndarray


def near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Documents are connected if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. The component id is the smallest ``doc_id``, and is null only if all
    ids are null. A row whose text is null or has no words matches only duplicates of that row.
    """
    return _assign_components(docs, threshold, width).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` component, once if repeated."""
    members = _assign_components(docs, threshold, width).filter(
        col("component_size") > 1
    )
    return drop_duplicate_members(
        docs, members.withColumn("kept", struct(*id_sort_keys()) == col("first"))
    )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    The first table has the ``set_id`` of both sides as ``high`` and ``low``, and the sizes of their
    ``overlap`` and ``union``. The second has ``doc_id`` and ``set_id``. Near duplicates produce one
    edge per pair, so use ``near_duplicates`` if only the components are needed.
    """
    min_similarity = _as_fraction(threshold)
    profiles = materialize(profile_documents(docs, width))
    shingles = _candidate_sets(docs, profiles, min_similarity, width)
    sets = _assign_shards(shingles, min_similarity)
    probes = materialize(_remaining_probes(sets, min_similarity))
    edges = _search(
        sets, probes, shingles, partial(_find_all_edges, threshold=min_similarity)
    )
    return edges, profiles.select("doc_id", col("node").alias("set_id"))


def _assign_components(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each row's profile with the ``first`` row of its component and ``component_size``."""
    min_similarity = _as_fraction(threshold)
    profiles = materialize(profile_documents(docs, width))
    labels = _label_sets(
        _candidate_sets(docs, profiles, min_similarity, width), min_similarity
    )
    node = when(col("size") > 0, col("node")).otherwise(xxhash64(*ROW_KEY))
    profiles = materialize(_relabel(profiles.withColumn("node", node), labels))
    components = profiles.groupBy("label").agg(
        F.min(struct(*id_sort_keys())).alias("first"),
        F.count("*").alias("component_size"),
    )
    return join_skewed(profiles, components, ["label"])


def _label_sets(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""

    def find_edges(sets: DataFrame, visits: DataFrame) -> DataFrame:
        edges = _search(
            sets, visits, shingles, partial(_find_spanning_edges, threshold=threshold)
        )
        return edges.select("high", "low")

    sets = _assign_shards(shingles, threshold)
    labels = connected_components(
        find_edges(sets, materialize(_initial_probes(sets, threshold)))
    )
    sets = _relabel(sets, labels)
    probes = materialize(_remaining_probes(sets, threshold))
    if probes.isEmpty():
        return labels
    known_edges = labels.toDF("high", "low").filter(col("high") != col("low"))
    return connected_components(known_edges.union(find_edges(sets, probes)))


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels, "node", "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _as_fraction(threshold: float) -> Fraction:
    if not 0.01 <= threshold <= 1:
        raise ValueError("the threshold must be from 0.01 to 1")
    return Fraction(threshold).limit_denominator(10_000)


def _multiply_floor(count: Column, factor: Fraction) -> Column:
    return call_function(
        "div", count.cast("long") * factor.numerator, lit(factor.denominator)
    )


def _required_shard_count() -> Column:
    """Return an aggregate expression for the number of shards needed to hold a group's sets."""
    return ceil(F.sum(1 + floor(col("size") / _SHINGLES_PER_SET)) / SHARD_SETS)


def _candidate_sets(
    docs: DataFrame, rows: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the distinct shingle sets of the rows that could still have a match."""
    max_unique = _multiply_floor(col("size"), 1 - threshold)
    candidates = rows.filter((col("size") > 0) & (col("n_unique") <= max_unique))
    representatives = candidates.groupBy("node").agg(F.min("id_key").alias("id_key"))
    _, candidate_docs = BloomFilter.of(representatives, col("id_key")).split(
        texts(docs), xxhash64("doc_id")
    )
    return materialize(
        get_distinct_shingle_sets(candidate_docs, width).join(
            representatives, "node", "left_semi"
        )
    )


def _assign_shards(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``shard`` to each set with shared prefix shingles, and return those as ``prefix``.

    ``n_shared`` counts the shingles that also occur in another set; unique shingles sort first.
    """
    postings = shingles.select("node", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_shingles = (
        postings.join(frequencies, "shingle")
        .groupBy("node")
        .agg(by_frequency.alias("shared"))
    )
    size = col("size")
    n_shared = array_size("shared")
    prefix_length = (_multiply_floor(size, 1 - threshold) + 1 - (size - n_shared)).cast(
        "int"
    )
    keyed_sets = materialize(
        shingles.join(shared_shingles, "node")
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            n_shared.alias("n_shared"),
            F.slice("shared", 1, prefix_length).alias("prefix"),
            # Shard by the minimum hash of the frequent shingles, which near duplicates tend to share.
            array_min(F.slice("shared", prefix_length, n_shared)).alias("home"),
        )
    )
    shard_counts = keyed_sets.groupBy("home").agg(
        _required_shard_count().alias("shards")
    )
    hot_keys = materialize(shard_counts.filter(col("shards") > 1))
    shard = xxhash64("home", pmod("node", "shards"))
    joined = join_lookup(keyed_sets, hot_keys, ["home"], "left")
    return joined.withColumns({"shard": shard, "label": col("node")}).drop(
        "home", "shards"
    )


def _prefix_entries(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return one probe entry per prefix ``shingle``, and the subset indexed for larger sets to find.

    ``reach`` is the maximum size of a matching set if this is their first shingle in common.
    """
    entries = sets.select("*", posexplode("prefix").alias("place", "shingle"))
    max_match_size = _multiply_floor(
        col("n_shared") - col("place"), 1 + 1 / threshold
    ) - col("size")
    entries = entries.select(
        "node", "label", "size", "shard", "shingle", max_match_size.alias("reach")
    )
    return entries, entries.filter(col("reach") >= col("size"))


def _initial_probes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each set, select the shard with the longest posting list for any of its prefix shingles."""
    probe_entries, index_entries = _prefix_entries(sets, threshold)
    posting_counts = index_entries.groupBy("shingle", "shard").count()
    longest_lists = posting_counts.groupBy("shingle").agg(
        F.max(struct("count", "shard")).alias("list")
    )
    candidates = join_skewed(probe_entries, longest_lists, ["shingle"])
    return candidates.groupBy(*_VISITOR).agg(F.max("list")["shard"].alias("shard"))


def _remaining_probes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each set, select all shards that may hold a match of another ``label`` and no larger size.

    A shingle's posting lists are grouped by ``owner``: the label shared by all their sets, or
    otherwise their shard. This lets a set skip all shards of its own component in one comparison.
    """
    probe_entries, index_entries = _prefix_entries(sets, threshold)
    owner = when(F.min("label") == F.max("label"), F.min("label")).otherwise(
        col("shard")
    )
    bounds = (F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    posting_bounds = materialize(
        index_entries.groupBy("shingle", "shard").agg(owner.alias("owner"), *bounds)
    )
    owner_bounds = posting_bounds.groupBy("shingle", "owner").agg(
        F.min("least_size").alias("least_size"), F.max("most_reach").alias("most_reach")
    )
    size = col("size")
    size_filter = (col("least_size") <= least(size, "reach")) & (
        size <= col("most_reach")
    )
    candidates = (
        join_skewed(probe_entries.drop("shard"), owner_bounds, ["shingle"])
        .filter((col("owner") != col("label")) & size_filter)
        .drop("least_size", "most_reach")
    )
    probes = candidates.join(posting_bounds, ["shingle", "owner"]).filter(size_filter)
    return probes.select(*_VISITOR, "shard").distinct()


def _search(
    sets: DataFrame, visits: DataFrame, shingles: DataFrame, find: Callable
) -> DataFrame:
    """Co-partition probes with their shards and run ``find`` on each shard replica.

    A shard gets one replica per ``SHARD_SETS`` probes. The destinations of each set are computed
    before its shingles are shuffled.
    """
    replica_counts = visits.groupBy("shard").agg(
        _required_shard_count().alias("copies")
    )
    replica_ids = explode(sequence(lit(0), col("copies") - 1))
    indexed_sets = sets.join(replica_counts, "shard").withColumns(
        {"stored": lit(True), "copy": replica_ids}
    )
    probes = join_skewed(visits, replica_counts, ["shard"]).withColumns(
        {"stored": lit(False), "copy": pmod("node", "copies")}
    )
    key_cols = ("shard", "copy", "node", "label")
    assignments = materialize(
        indexed_sets.select(*key_cols, "stored")
        .union(probes.select(*key_cols, "stored"))
        .groupBy(*key_cols)
        .agg(
            bool_or("stored").alias("stored"), bool_or(~col("stored")).alias("visiting")
        )
    )
    _, filtered_shingles = BloomFilter.of(assignments, col("node")).split(
        shingles, col("node")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replicas = (
            list(rows) for _, rows in groupby(_read_sets(batches), lambda row: row[:2])
        )
        edges = chain.from_iterable(
            find(
                [row for row in rows if row.stored],
                [row for row in rows if row.visiting],
            )
            for rows in replicas
        )
        while edge_batch := list(islice(edges, 10_000)):
            yield pa.record_batch(list(np.array(edge_batch, np.int64).T), _LINK_COLUMNS)

    max_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, assignments.count() // SHARD_SETS + 1)
    # Assign a shard's replicas to consecutive partitions to avoid hash collisions between them.
    partition_id = pmod(
        pmod("shard", lit(n_partitions)) + col("copy"), lit(n_partitions)
    ).cast("int")
    return (
        assignments.join(filtered_shingles, "node")
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("shard", "copy", "label", "node")
        .mapInArrow(
            search_partition, ", ".join(f"`{name}` long" for name in _LINK_COLUMNS)
        )
    )


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShingleSet]:
    for batch in batches:
        shingle_lists = batch["shingles"]
        values, offsets = (
            shingle_lists.values.to_numpy(),
            shingle_lists.offsets.to_pylist(),
        )
        shingles = (values[start:end] for start, end in pairwise(offsets))
        yield from map(
            _ShingleSet,
            *(batch[name].to_pylist() for name in _ShingleSet._fields[:-1]),
            shingles,
        )


def _find_all_edges(
    members: list[_ShingleSet], visitors: list[_ShingleSet], threshold: Fraction
) -> Iterator[tuple]:
    """Yield each similar pair from its larger set, which always probes the smaller set's shard."""
    index = InvertedIndex([member.shingles for member in members])
    sort_keys = [(len(member.shingles), member.node) for member in members]
    for probe in visitors:
        probe_key = len(probe.shingles), probe.node
        is_smaller = [sort_key < probe_key for sort_key in sort_keys]
        for match_idx, overlap in index.similar(
            probe.shingles, threshold, is_smaller.__getitem__
        ):
            size, node = sort_keys[match_idx]
            yield max(node, probe.node), min(
                node, probe.node
            ), overlap, size + probe_key[0] - overlap


def _find_spanning_edges(
    members: list[_ShingleSet], visitors: list[_ShingleSet], threshold: Fraction
) -> Iterator[tuple]:
    """Link each label to its component's minimum by union-find, skipping already connected sets."""
    index = InvertedIndex([member.shingles for member in members])
    parent = {row.label: row.label for row in (*members, *visitors)}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    for probe in visitors:

        def in_other_component(member_idx: int) -> bool:
            return find_root(members[member_idx].label) != find_root(probe.label)

        for match_idx, _ in index.similar(
            probe.shingles, threshold, in_other_component
        ):
            low, high = sorted(
                (find_root(members[match_idx].label), find_root(probe.label))
            )
            parent[high] = low
    return (
        (label, find_root(label), 0, 0) for label in parent if parent[label] != label
    )
