"""Group texts into connected components of verified near-duplicate pairs.

1. Exact duplicates are collapsed into a single node, however many there are.
2. Each bucket's members are compared with its most central node. This costs one comparison per
   member and merges most near-duplicate groups, including very large ones.
3. If the other members still span several components, those outside the largest are compared with
   all of them, tile by tile. No two texts in a bucket stay in separate groups without a comparison.

Only step 3 can be quadratic, in the number of dissimilar texts that share a bucket. Longer bands
reduce these false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.documents import DIGEST_COLUMNS, digest, has_words
from kerfline.llm.common.staging import staged_job
from kerfline.llm.similarity.minhash import SimilarityConfig, find_shared_buckets
from kerfline.llm.similarity.union_find import (
    compose_labels,
    connected_components,
    relabel,
)
from kerfline.llm.similarity.verification import (
    SIDE_BYTES,
    verify_candidates,
    text_weight,
)
from kerfline.operators.joins import lookup
from kerfline.workspace import stage

_GROUP_KEY = ["group_high", "group_low"]


@staged_job
def later_copies(
    units: DataFrame, config: SimilarityConfig, side_bytes: int = SIDE_BYTES
) -> DataFrame:
    """Return the ``place`` of each later duplicate, along with the ``first`` place in its group.

    ``units`` has columns ``(place, text)``, where ``place`` can be any orderable type. Null and
    blank texts are ignored.
    """
    units = units.filter(has_words(F.col("text")))
    occurrences = stage(units.select("place", *digest("text")), "occurrences")
    nodes = _build_nodes(units, occurrences.count(), config)

    members = _get_bucket_members(nodes)
    centre_tiles = _build_centre_tiles(members, side_bytes)
    initial_labels = connected_components(
        verify_candidates(centre_tiles, nodes, config)
    )
    cross_component_tiles = _build_cross_component_tiles(
        _with_component(members, initial_labels), side_bytes
    )
    merge_labels = connected_components(
        verify_candidates(cross_component_tiles, nodes, config)
    )

    components = _with_component(
        nodes.select(*DIGEST_COLUMNS, "node"),
        compose_labels(initial_labels, merge_labels),
    )
    grouped = stage(
        lookup(occurrences, _assign_groups(occurrences, components), DIGEST_COLUMNS),
        "grouped",
    )
    first_occurrences = stage(
        grouped.groupBy(*_GROUP_KEY).agg(F.min("place").alias("first")), "firsts"
    )
    return (
        lookup(grouped, first_occurrences, _GROUP_KEY)
        .filter("place != first")
        .select("place", "first")
    )


def _build_nodes(units: DataFrame, n_units: int, config: SimilarityConfig) -> DataFrame:
    """Assign a node id to each distinct text that shares an LSH bucket with another."""
    hashed = units.withColumn("handle", F.xxhash64("text"))
    buckets = stage(
        find_shared_buckets(hashed.drop("place"), n_units, config), "buckets"
    )
    candidates = lookup(hashed, buckets.select("handle"), ["handle"], "left_semi")
    distinct_texts = candidates.select("handle", "text").distinct()
    nodes = distinct_texts.join(buckets, "handle").select(
        F.monotonically_increasing_id().alias("node"),
        text_weight("text").alias("weight"),
        *digest("text"),
        "buckets",
        "text",
    )
    return stage(nodes, "nodes")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each bucket's nodes, excluding its ``centre`` (the node in the most shared buckets)."""
    tie_breaker = F.shiftrightunsigned("digest_low", 24)
    centrality = F.shiftleft(F.size("buckets").cast("long"), 40) + tie_breaker
    members = nodes.withColumn("centrality", centrality).withColumn(
        "bucket", F.explode("buckets")
    )
    centres = members.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("centre")
    )
    with_centres = lookup(
        members["bucket", "node", "weight"], stage(centres, "centres"), ["bucket"]
    )
    return stage(with_centres.filter("node != centre"), "members")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel(df.withColumn("component", F.col("node")), "component", labels)


def _build_centre_tiles(members: DataFrame, side_bytes: int) -> DataFrame:
    """Build tiles that pair each centre with the members of its buckets."""
    pairs = stage(members.drop("bucket").distinct(), "pairs")
    block_counts = pairs.groupBy("centre").agg(
        _block_count(F.sum("weight"), side_bytes).alias("blocks")
    )
    block_counts = stage(block_counts, "centre-sizes")
    targets = lookup(
        pairs, block_counts.filter("blocks > 1"), ["centre"], "left"
    ).select(
        F.xxhash64("centre", _assign_block(F.coalesce("blocks", F.lit(1)))).alias(
            "tile"
        ),
        F.lit(False).alias("probe"),
        "node",
    )
    probes = block_counts.withColumn("block", _explode_blocks("blocks")).select(
        F.xxhash64("centre", "block"), F.lit(True), "centre"
    )
    return targets.union(probes).withColumn("component", F.col("node"))


def _build_cross_component_tiles(members: DataFrame, side_bytes: int) -> DataFrame:
    """Build tiles that pair members outside a bucket's largest component with all its members.

    Similar texts collide in many bands, so buckets with identical members are deduplicated.
    """
    multi_component_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("nodes"),
        )
        .groupBy("bucket")
        .agg(
            F.bit_xor("nodes").alias("nodes"),
            F.min("component").alias("smallest"),
            F.max_by("component", "weight").alias("largest"),
            _block_count(F.sum("weight"), side_bytes).alias("target_blocks"),
            _block_count(F.sum("weight") - F.max("weight"), side_bytes).alias(
                "probe_blocks"
            ),
        )
        .filter("probe_blocks > 0")
        .dropDuplicates(["smallest", "nodes"])
    )
    members = stage(
        lookup(members, stage(multi_component_buckets, "divided"), ["bucket"]),
        "divided-members",
    )
    targets = members.withColumn("facing", _explode_blocks("probe_blocks")).select(
        F.xxhash64("bucket", "facing", _assign_block(F.col("target_blocks"))).alias(
            "tile"
        ),
        F.lit(False).alias("probe"),
        "node",
        "component",
    )
    probe_members = members.filter("component != largest")
    probes = probe_members.withColumn(
        "facing", _explode_blocks("target_blocks")
    ).select(
        F.xxhash64("bucket", _assign_block(F.col("probe_blocks")), "facing"),
        F.lit(True),
        "node",
        "component",
    )
    return targets.union(probes)


def _assign_groups(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each potential duplicate a group key: its component if it has one, else its digest."""
    component_key = F.array(F.col("component"), F.lit(0))
    group_key = F.when(F.isnull("component"), F.array(*DIGEST_COLUMNS)).otherwise(
        component_key
    )
    groups = (
        occurrences.groupBy(*DIGEST_COLUMNS)
        .count()
        .filter("count > 1")
        .join(components, DIGEST_COLUMNS, "full")
        .select(
            *DIGEST_COLUMNS,
            *[group_key[i].alias(name) for i, name in enumerate(_GROUP_KEY)],
        )
    )
    return stage(groups, "groups")


def _block_count(total_weight: Column, side_bytes: int) -> Column:
    return F.ceil(total_weight / side_bytes)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1))
