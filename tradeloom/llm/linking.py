"""Group similar documents from LSH-banded sketches without enumerating each bucket's pairs.

Any two documents that share a band are either verified on their full texts or already known to be
connected, so the result is the same as verifying all candidate pairs. Bucket sizes are not capped.

1. Documents with the same digest are deduplicated into a single node.
2. The nodes in each bucket are verified against one representative, the hub. This resolves a
   bucket of near-duplicates with one comparison per node.
3. If a bucket still contains several groups, the nodes outside its largest group are verified
   against all the others.

Both verification steps run in tiles of bounded size, and a tile only emits links that merge two
groups. Per-digest, per-bucket and per-group values are aggregated first, then joined back to their
rows with a salted join.

The larger the corpus, the more tiles a node lands in through chance collisions. Full texts are
therefore shuffled once into storage, and from there only to the tiles where they pass the size
filter and the outline prefilter.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.llm.components import LINK_SCHEMA, connected_components
from tradeloom.llm.rows import AddressedTable
from tradeloom.llm.scratch import ScratchStorage, persist_in_scope, temporary_tables
from tradeloom.llm.text import make_arrow_udf, clean_text_column
from tradeloom.operators.joins import Lookup, join_lookups, has_hot_key
from tradeloom.operators.sizing import estimate_size_bytes, get_shuffle_partitions

# Approximate limits on the number of texts, and on their total size, for each side of a tile.
TILE_TEXTS = 256
TILE_SIZE = 500_000

# Approximate maximum number of source bytes per partition of the stored candidate texts.
_PART_BYTES = 32 << 20

_SKETCH = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64())}
)

Sketch = tuple[int, bytes | None, Sequence[int]]
Matcher = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Prefilter:
    """A filter on compact text summaries (outlines), with no false negatives.

    Few dissimilar texts should pass. `matcher(outlines)` works like `Similarity.matcher`.
    """

    outline: Callable[[str], bytes]
    matcher: Callable[[list[bytes]], Matcher]


@dataclass(frozen=True)
class Similarity:
    """A similarity measure for texts.

    `sketcher()` returns a function that maps a text to its size, digest and band keys. Texts with
    the same digest are interchangeable, and a text without a digest matches nothing.
    `matcher(texts)` returns a function that takes the index of one text and the indices of its
    candidates, and reports which candidates are similar to it. For any two similar texts, the
    smaller is at least `size_ratio` times the size of the larger.
    """

    sketcher: Callable[[], Callable[[str], Sketch]]
    matcher: Callable[[list[str]], Matcher]
    size_ratio: float = 0.0
    screen: Prefilter | None = None


def find_duplicate_groups(
    source: AddressedTable, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `address`, sketch `size`, `component_id` and `kept` flag.

    `component_id` is the group's smallest id. Exactly one row per group is `kept`, and has that id.
    """
    doc_id = column(id_column)
    text = clean_text_column(text_column)
    sketches = source.select(
        id=doc_id, sketch=make_arrow_udf(similarity.sketcher, _SKETCH)(text)
    )
    with temporary_tables(sketches.sparkSession) as scratch:
        row_key = F.struct(F.isnull("id").alias("lacks_id"), "id", "address").alias(
            "row"
        )
        sketches = scratch.store(sketches.select(row_key, "sketch.*"))
        nodes = sketches.filter("digest IS NOT NULL").groupBy("digest")
        sketch_aggs = [F.first(name).alias(name) for name in ("size", "bands")]
        nodes = nodes.agg(F.min("row").alias("leader"), *sketch_aggs)
        nodes = scratch.store(nodes.withColumn("node", F.monotonically_increasing_id()))

        bucket_members = _build_bucket_members(nodes, scratch)
        hub_pairs = scratch.store(
            bucket_members.select("hub", "hub_size", "node", "size").distinct()
        )
        candidates = hub_pairs.select(
            F.explode(F.array("node", "hub")).alias("node")
        ).distinct()
        candidates = nodes.join(candidates, "node", "left_semi")
        text_store = _TextStore(
            source.select(text=text), candidates, similarity.screen, scratch
        )

        links = _verify_candidates(
            _build_hub_tiles(hub_pairs, similarity.size_ratio, scratch),
            text_store,
            similarity,
        )
        components = connected_components(links, scratch)
        links = _verify_candidates(
            _build_cross_group_tiles(bucket_members, components, scratch),
            text_store,
            similarity,
        )
        components = connected_components(links.union(components), scratch)
        return persist_in_scope(_assign_groups(sketches, nodes, components, scratch))


class _TextStore:
    """Texts and outlines of the given nodes, bucketed so that joins do not shuffle or sort them."""

    def __init__(
        self,
        df: DataFrame,
        nodes: DataFrame,
        prefilter: Prefilter | None,
        scratch: ScratchStorage,
    ):
        self._places = scratch.store(
            nodes.selectExpr("node", "string(leader.address) AS place")
        )
        num_partitions = max(
            get_shuffle_partitions(df), estimate_size_bytes(df) // _PART_BYTES
        )
        df = df.selectExpr("string(address) AS place", "text")
        join_keys = self._places[["place"]]
        if Lookup(join_keys, ["place"], grows=True).fits_broadcast():
            df = df.join(F.broadcast(join_keys), "place").repartition(
                num_partitions, "place"
            )
        else:
            df = df.repartition(num_partitions, "place").join(
                join_keys.hint("shuffle_hash"), "place"
            )
        if prefilter:
            df = df.withColumn(
                "outline",
                make_arrow_udf(lambda: prefilter.outline, pa.binary())("text"),
            )
        self._stored = scratch.store_bucketed(df, "place", num_partitions)

    def add(self, column_name: str, tiles: DataFrame) -> DataFrame:
        """Join the stored `text` or `outline` column onto each node in `tiles`."""
        keyed_tiles = tiles.join(self._places, "node").hint("shuffle_hash")
        return (
            self._stored.select("place", column_name)
            .join(keyed_tiles, "place")
            .drop("place")
        )


def _left_join_stored(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join two materialized tables, handling key skew. `table` must be unique on `key`."""
    return join_lookups(df, Lookup(table, [key], grows=True), is_scan=True)


def _build_bucket_members(nodes: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Pair each non-hub node in a bucket with the bucket's hub, including the sizes of both.

    Most buckets contain a single node, so pre-aggregating them would only add a shuffle. Only the
    few hot buckets that are too large for one task are pre-aggregated.
    """
    entries = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    is_hot = has_hot_key(entries, ["bucket"])
    bucket_window = Window.partitionBy("bucket")
    aggs = {"first": F.min(F.struct("node", "size")), "nodes": F.count("*")}
    cold_entries = entries.filter(~is_hot)
    hot_entries = entries.filter(is_hot)
    cold_entries = cold_entries.withColumns(
        {name: agg.over(bucket_window) for name, agg in aggs.items()}
    )
    hot_hubs = hot_entries.groupBy("bucket").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    members = cold_entries.unionByName(
        hot_entries.join(F.broadcast(hot_hubs), "bucket")
    )
    members = members.withColumns(
        {"hub": F.col("first.node"), "hub_size": F.col("first.size")}
    )
    return scratch.store(members.filter("node != hub").drop("first"))


def _load() -> Column:
    """Return the fraction of one side of a tile that a node occupies."""
    return F.least(
        F.greatest(F.col("size") / TILE_SIZE, F.lit(1 / TILE_TEXTS)), F.lit(1.0)
    )


def _slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_slices)


def _placed(
    tile: Sequence[Column], group: Column, asks: Column, answers: Column
) -> list[Column]:
    """Return the columns that assign a node to a tile.

    Within a tile, query nodes (`asks`) are compared with candidate nodes (`answers`).
    """
    tile = F.array([part.cast("bigint") for part in tile])
    columns = {"tile": tile, "group": group, "asks": asks, "answers": answers}
    return [F.col("node"), *(value.alias(name) for name, value in columns.items())]


def _build_hub_tiles(
    hub_pairs: DataFrame, size_ratio: float, scratch: ScratchStorage
) -> DataFrame:
    """Filter each hub's candidates by size, split them into slices, and add the hub to each."""
    # Add 1 so that rounding cannot drop a pair that is exactly at the size ratio.
    size_columns = ("size", "hub_size")
    hub_pairs = hub_pairs.filter(
        F.least(*size_columns) + 1 >= size_ratio * F.greatest(*size_columns)
    )
    hubs = scratch.store(
        hub_pairs.groupBy("hub").agg(F.ceil(F.sum(_load())).alias("slices"))
    )
    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    members = _left_join_stored(hub_pairs, hubs, "hub").withColumn(
        "slice", _slice_id(F.col("slices"))
    )
    members = members.select("hub", "node", "slice").union(
        hubs.select("hub", "hub", all_slices)
    )
    is_hub = F.col("node") == F.col("hub")
    return members.select(
        _placed([F.col("hub"), F.col("slice")], F.col("node"), is_hub, ~is_hub)
    )


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.select(*df.columns, F.coalesce("other", "node").alias("group"))


def _build_cross_group_tiles(
    bucket_members: DataFrame, components: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Pair each slice of the nodes outside a bucket's largest group with every slice of the bucket.

    Buckets with the same largest group and the same nodes outside it are deduplicated under one
    `case` key, so a pair that shares many bands is rarely compared twice.
    """
    members = _with_group(
        bucket_members.filter("nodes > 2").select("bucket", "node", "size"), components
    )
    members = scratch.store(members)
    checksum = F.bit_xor(F.xxhash64("node")).alias("roll")
    groups = members.groupBy("bucket", "group").agg(
        F.count("*").alias("nodes"), checksum
    )
    buckets = groups.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.bit_xor("roll").alias("roll"),
        F.max(F.struct("nodes", "group", "roll")).alias("largest"),
    )
    outer_checksum = F.col("roll").bitwiseXOR(F.col("largest.roll"))
    case_key = F.struct(
        outer_checksum.alias("outsiders"), F.col("largest.group").alias("inside")
    )
    unresolved = scratch.store(
        buckets.filter("groups > 1").select("bucket", case_key.alias("case"))
    )
    members = _left_join_stored(members, unresolved, "bucket").filter(
        F.isnotnull("case")
    )
    members = scratch.store(members.drop("bucket").distinct())

    is_outer = F.col("group") != F.col("case.inside")
    slice_counts = members.groupBy("case").agg(
        F.ceil(F.sum(F.when(is_outer, _load()))).alias("outer"),
        F.ceil(F.sum(F.when(~is_outer, _load()))).alias("inner"),
    )
    num_outer, num_inner, node_slice, paired_slice = map(
        F.col, ("outer", "inner", "own", "met")
    )
    assigned_slice = F.when(is_outer, _slice_id(num_outer)).otherwise(
        num_outer + _slice_id(num_inner)
    )
    num_paired = F.when(is_outer, num_outer + num_inner).otherwise(num_outer)
    members = _left_join_stored(
        members, scratch.store(slice_counts), "case"
    ).withColumn("own", assigned_slice)
    members = members.withColumn("met", F.explode(F.sequence(F.lit(0), num_paired - 1)))
    tile = [
        F.col("case.outsiders"),
        F.col("case.inside"),
        F.least(node_slice, paired_slice),
        F.greatest(node_slice, paired_slice),
    ]
    return members.select(
        _placed(
            tile, F.col("group"), node_slice <= paired_slice, node_slice >= paired_slice
        )
    )


def _prefilter_tiles(
    tiles: DataFrame, text_store: _TextStore, prefilter: Prefilter
) -> DataFrame:
    """Keep the nodes that pass the prefilter against a node of another group in the same tile."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        may_match = prefilter.matcher(tile["outline"].to_pylist())
        group = tile["group"].to_numpy()
        is_candidate = tile["answers"].to_numpy().copy()
        keep_mask = np.zeros(len(tile), bool)
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate[row] = False
            candidates = np.flatnonzero(is_candidate & (group != group[row]))
            if keep_mask[row]:
                candidates = candidates[~keep_mask[candidates]]
            if len(candidates) and len(
                candidates := candidates[may_match(row, candidates)]
            ):
                keep_mask[row] = keep_mask[candidates] = True
        return tile.drop_columns("outline").filter(keep_mask)

    return (
        text_store.add("outline", tiles)
        .groupBy("tile")
        .applyInArrow(filter_tile, tiles.schema)
    )


def _verify_candidates(
    tiles: DataFrame, text_store: _TextStore, similarity: Similarity
) -> DataFrame:
    """Compare full texts within each tile and return links, skipping pairs already in one group."""

    def find_links(tile: pa.Table) -> pa.Table:
        matches = similarity.matcher(tile["text"].to_pylist())
        group = tile["group"].to_numpy().copy()
        is_candidate = tile["answers"].to_numpy().copy()
        links = []
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate[row] = False
            candidates = np.flatnonzero(is_candidate & (group != group[row]))
            if len(candidates):
                matched_groups = np.unique(group[candidates[matches(row, candidates)]])
                links += [(group[row], other_group) for other_group in matched_groups]
                group[np.isin(group, matched_groups)] = group[row]
        return pa.table(
            [*np.array(links, np.int64).reshape(-1, 2).T], names=["node", "other"]
        )

    if similarity.screen:
        tiles = _prefilter_tiles(tiles, text_store, similarity.screen)
    return (
        text_store.add("text", tiles)
        .groupBy("tile")
        .applyInArrow(find_links, LINK_SCHEMA)
    )


def _assign_groups(
    sketches: DataFrame,
    nodes: DataFrame,
    components: DataFrame,
    scratch: ScratchStorage,
) -> DataFrame:
    """Propagate each group's representative row to its nodes, then to all rows by digest."""
    grouped = scratch.store(
        _with_group(nodes.select("node", "digest", "leader"), components)
    )
    representatives = scratch.store(
        grouped.groupBy("group").agg(F.min("leader").alias("leader"))
    )
    by_digest = _left_join_stored(
        grouped.select("digest", "group"), representatives, "group"
    ).drop("group")
    representative = F.coalesce("leader", "row")
    return _left_join_stored(
        sketches.drop("bands"), scratch.store(by_digest), "digest"
    ).select(
        "row.address",
        "size",
        representative["id"].alias("component_id"),
        (representative["address"] == F.col("row.address")).alias("kept"),
    )
