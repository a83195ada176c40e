"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu, Koudas, 2021).

1. Distinct texts that could have a match are partitioned into groups of bounded size, with similar
   texts placed together. Each group stores the union of its members' shingles.
2. The matrix maps rare shingles to the groups that contain them. A text probes only the groups that
   share one of its rarest shingles and have members of a compatible size.
3. A probe's overlap with the group's union is an upper bound on its overlap with every member.
   Exact overlaps are computed only if that bound is high enough.

Tasks emit link counts and a spanning forest instead of all matching pairs.

A bucket of near duplicates that spans several groups would still need pairwise comparisons. To
avoid that, each of its texts is first compared with the bucket's most representative text, its
centre. Texts close to the centre form a cluster whose members are never compared with each other:
Jaccard distance is a metric, so all texts within half the maximum distance of the centre match one
another. If link counts aren't needed, the cluster radius is the full distance, since links to the
centre are enough to keep the cluster connected.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    ColumnArrays,
    map_groups,
    pack_segments,
    sum_segments,
    unpack_segments,
)
from stallbook.llm.shingle_sets import (
    TEXT_BUCKET_BYTES,
    min_overlap,
    build_ranked_shingle_sets,
    text_digest,
)
from stallbook.operators.components import connected_components
from stallbook.operators.joins import look_up
from stallbook.operators.sizing import broadcast_if_small
from stallbook.storage.scratch import materialize

_GROUP_SCHEMA = (
    "group long, centre string, union binary, digest array<string>, n_shingles array<long>, "
    "copies array<long>, places array<binary>, rarest array<array<long>>"
)
_MEMBER_COLUMNS = ("digest", "n_shingles", "copies", "places", "rarest")
_MATCH_SCHEMA = "digest string, links long, partners array<string>"
# Each text counts as at least this many shingles, which caps the number of members per group.
_MIN_MEMBER_COST = 128
_PROBE_GROUPS_PER_TASK = 4


def find_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **sizing_options
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter text is a single shingle. Shingles are compared by 64-bit hash. Two rows are linked if
    the Jaccard similarity of their sets is greater than or equal to `threshold`. `component_id` is
    the smallest id in the row's connected component.

    A text that is null or has no words has an empty set and no links. Duplicate rows are all
    returned and are linked to each other. A row with a null id is linked like any other, but is
    ignored when choosing the component id. `sizing_options` accepts `group_shingles` and
    `shelf_bytes`, which don't affect results.
    """
    text_components = _cluster_distinct_texts(
        docs, shingle_words, threshold, count_links=True, **sizing_options
    )
    component_id = F.expr("if(n_shingles = 0, doc_id, leader.first_id)")
    return look_up(
        docs.select("doc_id", text_digest()), text_components, ["digest"]
    ).select("doc_id", "n_shingles", component_id.alias("component_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **sizing_options
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_similar_documents` component, unchanged.

    If several rows have that id and the same text, an arbitrary one is kept. Rows without words are
    never treated as duplicates and are all kept.
    """
    text_components = _cluster_distinct_texts(
        docs, shingle_words, threshold, count_links=False, **sizing_options
    )
    keys = ["doc_id", "digest"]
    rows = docs.select("doc_id", text_digest(), F.struct("*").alias("row"))
    is_leader = F.expr("doc_id <=> leader.first_id AND digest = leader.digest")
    duplicate_keys = materialize(
        look_up(
            rows.groupBy(*keys).count(),
            text_components.filter("n_links > 0"),
            ["digest"],
            "inner",
        )
        .filter(~is_leader | (F.col("count") > 1))
        .select(*keys, is_leader.alias("leads")),
        "duplicates",
    )
    unique_rows = look_up(rows, broadcast_if_small(duplicate_keys), keys, "left_anti")
    repeated_leaders = look_up(
        rows, broadcast_if_small(duplicate_keys.filter("leads")), keys, "left_semi"
    )
    return unique_rows.unionByName(repeated_leaders.dropDuplicates(keys)).select(
        "row.*"
    )


def _cluster_distinct_texts(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    group_shingles: int = 1 << 17,
    shelf_bytes: int = TEXT_BUCKET_BYTES,
) -> DataFrame:
    """Return `digest`, `n_shingles`, `n_links` and the component `leader` for each distinct text.

    If `count_links` is false, `n_links` may overcount, but is still 0 only for texts with no links.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingles need a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = materialize(
        build_ranked_shingle_sets(docs, shingle_words, exact_threshold, shelf_bytes),
        "shingle-sets",
    )
    candidates = shingle_sets.filter(F.isnotnull("affinities")).selectExpr(
        "*", "affinities[0] AS affinity"
    )
    closeness = (1 + exact_threshold) / 2 if count_links else exact_threshold
    groups = materialize(
        _build_candidate_groups(candidates, group_shingles, closeness), "token-groups"
    )
    probe_plan = materialize(_plan_probes(groups, exact_threshold), "visits")
    probe_matches = _partition_probes(
        groups, probe_plan, candidates, exact_threshold, group_shingles
    )
    matches = materialize(
        probe_matches.unionByName(_link_within_clusters(groups)).filter("links > 0"),
        "links",
    )

    edges = matches.select(F.col("digest").alias("a"), F.explode("partners").alias("b"))
    components = connected_components(edges).toDF("digest", "component")
    link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
    leader_sort_key = F.struct(
        F.isnull("first_id").alias("nameless"), "first_id", "digest"
    )
    texts = shingle_sets.select(
        "digest", "n_shingles", "copies", leader_sort_key.alias("itself")
    )
    members = texts.join(components, "digest")
    leaders = members.groupBy("component").agg(F.min("itself").alias("leader"))
    linked_texts = look_up(components, leaders, ["component"]).join(
        link_counts, "digest"
    )
    exact_duplicate_links = F.when(
        F.col("n_shingles") > 0, F.col("copies") - 1
    ).otherwise(0)
    return texts.join(linked_texts, "digest", "left").select(
        "digest",
        "n_shingles",
        (exact_duplicate_links + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("leader", "itself").alias("leader"),
    )


def _build_candidate_groups(
    candidates: DataFrame, group_shingles: int, closeness: Fraction
) -> DataFrame:
    """Return one row per group, with its shingle `union` and each member's indices in it (`places`).

    Small buckets share groups and oversized buckets are split. If a group has a `centre`, all its
    members have a similarity of at least `closeness` to that text.
    """
    oversized = _find_oversized_buckets(candidates, group_shingles)
    oversized = broadcast_if_small(materialize(oversized, "large-families"))
    n_shared_groups = (
        candidates.agg(F.ceil(F.sum(_member_cost()) / group_shingles)).first()[0] or 1
    )
    shared_group_id = F.pmod(F.xxhash64("affinity"), F.lit(n_shared_groups))
    salted_group_id = F.xxhash64("centre", F.pmod(F.hash("digest"), "parts"))
    group_id = (
        F.when(F.isnull("parts"), shared_group_id)
        .otherwise(salted_group_id)
        .alias("group")
    )
    members = look_up(candidates, oversized, ["affinity"]).select(
        group_id, "digest", "n_shingles", "copies", "shared", "rarest"
    )
    centres = (
        candidates.selectExpr(
            "digest AS centre", "n_shingles AS size", "shared AS shingles"
        )
        .join(oversized.select("centre", "parts").distinct(), "centre")
        .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select(
            F.xxhash64("centre", "part").alias("group"), "centre", "size", "shingles"
        )
    )
    return map_groups(
        [members, centres],
        ["group"],
        partial(_split_by_center_similarity, closeness=closeness),
        _GROUP_SCHEMA,
    )


def _member_cost() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_MEMBER_COST))


def _find_oversized_buckets(candidates: DataFrame, group_shingles: int) -> DataFrame:
    """Return `affinity`, `centre` and split count (`parts`) for buckets too large for one group.

    Texts with the same affinity form a bucket. An oversized bucket is merged with the buckets of
    its centre's other affinities, since edits move some of its texts there. If several oversized
    buckets claim the same affinity, the largest takes precedence.
    """
    most_typical = F.max(F.struct("typicality", "digest", "affinities")).alias("text")
    buckets = candidates.groupBy("affinity").agg(
        F.sum(_member_cost()).alias("room"), most_typical
    )
    centre_by_affinity = (
        buckets.filter(F.col("room") > group_shingles)
        .select("room", "text.digest", F.explode("text.affinities").alias("affinity"))
        .groupBy("affinity")
        .agg(F.max(F.struct("room", "digest"))["digest"].alias("centre"))
    )
    n_splits = F.ceil(F.sum("room").over(Window.partitionBy("centre")) / group_shingles)
    return buckets.join(centre_by_affinity, "affinity").select(
        "affinity", "centre", n_splits.alias("parts")
    )


def _split_by_center_similarity(
    members: pa.Table, centres: pa.Table, closeness: Fraction
) -> ColumnArrays:
    """Split members into a group near their bucket's centre, if any, and a group of the rest."""
    groups = []
    for centre in centres[:1].to_pylist():
        shingles, offsets = unpack_segments(members["shared"], np.uint64)
        in_centre = np.isin(shingles, np.frombuffer(centre["shingles"], np.uint64))
        size_sums = members["n_shingles"].to_numpy() + centre["size"]
        is_near = _meets_jaccard_threshold(
            sum_segments(in_centre, offsets), size_sums, closeness
        )
        if is_near.any():
            groups.append(
                _build_group_index(
                    members.filter(is_near), ~centre["group"], centre["centre"]
                )
            )
            members = members.filter(~is_near)
    if members.num_rows:
        groups.append(_build_group_index(members, members["group"][0].as_py(), None))
    columns = ("group", "centre", "union", *_MEMBER_COLUMNS)
    return {name: [group[name] for group in groups] for name in columns}


def _build_group_index(
    members: pa.Table, group: int, centre: str | None
) -> ColumnArrays:
    members = members.sort_by("n_shingles")
    shingles, offsets = unpack_segments(members["shared"], np.uint64)
    union, union_indices = np.unique(shingles, return_inverse=True)
    members = members.append_column(
        "places", pack_segments(union_indices.astype(np.int32), offsets)
    )
    member_arrays = {name: members[name].to_numpy() for name in _MEMBER_COLUMNS}
    return {"group": group, "centre": centre, "union": union.tobytes(), **member_arrays}


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return threshold.denominator * overlap >= threshold.numerator * (
        size_sums - overlap
    )


def _link_within_clusters(groups: DataFrame) -> DataFrame:
    """Return matches within clusters. Only a group's first member gets an edge to the centre."""
    rows_in_group = F.aggregate("copies", F.lit(0).cast("long"), lambda acc, x: acc + x)
    cluster_groups = groups.filter(F.isnotnull("centre")).select(
        "centre", "digest", "copies"
    )
    cluster_sizes = cluster_groups.groupBy("centre").agg(
        F.sum(rows_in_group).alias("total")
    )
    return (
        look_up(cluster_groups, cluster_sizes, ["centre"])
        .select(
            "*", F.posexplode(F.arrays_zip("digest", "copies")).alias("member", "text")
        )
        .selectExpr(
            "text.digest",
            "total - text.copies AS links",
            "array(if(member = 0, centre, digest[0])) AS partners",
        )
    )


def _plan_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the other groups that each text must be compared with.

    The matrix is joined at group level. In each pair of groups, the one with fewer candidate texts
    is the probe side, and those texts are compared with the other group.
    """
    exploded_members = F.posexplode(
        F.arrays_zip("digest", "n_shingles", "rarest")
    ).alias("member", "text")
    members = groups.select("*", exploded_members).select(
        "group", "centre", "member", "text.*"
    )
    matrix = (
        members.withColumn("token", F.explode("rarest"))
        .groupBy("token", "group", "centre")
        .agg(
            F.collect_list("member").alias("members"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
    )

    def build_probe_side(source: str, host: str) -> Column:
        probe_members = F.array_distinct(F.flatten(F.collect_set(f"{source}.members")))
        group_ids = (
            F.col(f"{source}.group").alias("home"),
            F.col(f"{host}.group").alias("group"),
        )
        return F.struct(
            F.size(probe_members), *group_ids, probe_members.alias("members")
        )

    numerator, denominator = threshold.as_integer_ratio()
    probes = (
        _join_groups_on_token(materialize(matrix, "token-matrix"))
        .filter(f"{denominator} * a.largest >= {numerator} * b.smallest")
        .filter(f"{denominator} * b.largest >= {numerator} * a.smallest")
        .groupBy("a.group", "b.group")
        .agg(
            F.least(build_probe_side("a", "b"), build_probe_side("b", "a")).alias(
                "party"
            )
        )
        .select("party.home", "party.group", F.explode("party.members").alias("member"))
    )
    source_members = members.withColumnRenamed("group", "home")
    return probes.join(source_members, ["home", "member"]).select(
        "group", "digest", "n_shingles"
    )


def _join_groups_on_token(matrix: DataFrame) -> DataFrame:
    """Self-join the matrix on token as `a` and `b`, never pairing groups of the same cluster."""
    entry = F.struct("group", "members", "smallest", "largest")
    left = matrix.select("token", F.col("centre").alias("own_centre"), entry.alias("a"))
    right = matrix.select("token", "centre", entry.alias("b"))
    unclustered_pairs = (
        left.filter(F.isnull("own_centre"))
        .join(right, "token")
        .filter("centre IS NOT NULL OR a.group < b.group")
    )
    cross_cluster_pairs = (
        left.join(matrix.select("token", "centre").distinct(), "token")
        .filter("own_centre < centre")
        .join(right, ["token", "centre"])
    )
    return unclustered_pairs.unionByName(cross_cluster_pairs).select("a", "b")


def _partition_probes(
    groups: DataFrame,
    probe_plan: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    group_shingles: int,
) -> DataFrame:
    """Salt each group's probes into bounded partitions and compare each with a copy of the group."""
    shingles_per_partition = group_shingles * _PROBE_GROUPS_PER_TASK
    partition_counts = probe_plan.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / shingles_per_partition).alias("lanes")
    )
    partition_counts = broadcast_if_small(partition_counts)
    replicated_groups = (
        groups.drop("rarest")
        .join(partition_counts, "group", "left")
        .filter("centre IS NULL OR lanes IS NOT NULL")
        .withColumn("lane", F.explode(F.expr("sequence(0L, coalesce(lanes, 1) - 1)")))
        .drop("lanes")
    )
    salted_probes = (
        shingle_sets.select("digest", "copies", "shared")
        .join(broadcast_if_small(probe_plan), "digest")
        .transform(look_up, partition_counts, ["group"])
        .withColumn("lane", F.pmod(F.xxhash64("digest"), "lanes"))
        .drop("lanes")
    )
    compare = partial(_compare_probes, threshold=threshold)
    return map_groups(
        [replicated_groups, salted_probes], ["group", "lane"], compare, _MATCH_SCHEMA
    )


class _CandidateGroup:
    """A group's members in ascending order of size, with their running link counts."""

    def __init__(self, host: pa.Table, threshold: Fraction):
        self.union, _ = unpack_segments(host["union"], np.uint64)
        self.digests = pc.list_flatten(host["digest"]).to_numpy()
        self.sizes = pc.list_flatten(host["n_shingles"]).to_numpy()
        self.copies = pc.list_flatten(host["copies"]).to_numpy()
        self.places, self.offsets = unpack_segments(
            pc.list_flatten(host["places"]), np.int32
        )
        self.links = np.zeros(len(self.sizes), np.int64)
        self._tree = np.arange(len(self.sizes))
        self._threshold = threshold

    def places_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of `shingles` in the union, skipping any that are absent."""
        indices = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        return indices[self.union[indices] == shingles]

    def link(
        self, places: np.ndarray, size: int, copies: int, end: int
    ) -> tuple[int, list[str]]:
        """Link a text to members before `end`; return its link count and each matched tree's root."""
        numerator, denominator = self._threshold.as_integer_ratio()
        required_overlap = min_overlap(size, self._threshold)
        start, stop = np.searchsorted(
            self.sizes[:end],
            [required_overlap, len(places) * denominator // numerator + 1],
        )
        if len(places) < required_overlap or start >= stop:
            return 0, []
        probe_mask = np.zeros(len(self.union), np.uint8)
        probe_mask[places] = 1
        bounds = self.offsets[start : stop + 1]
        hits = probe_mask.take(self.places[bounds[0] : bounds[-1]])
        overlap = np.add.reduceat(hits, bounds[:-1] - bounds[0], dtype=np.int64)
        size_sums = size + self.sizes[start:stop]
        matched = start + np.flatnonzero(
            _meets_jaccard_threshold(overlap, size_sums, self._threshold)
        )

        self.links[matched] += copies
        roots = np.unique(self._tree[matched])
        if len(roots) > 1:
            self._tree[np.isin(self._tree, roots)] = roots[0]
        return int(self.copies[matched].sum()), self.digests[roots].tolist()


def _compare_probes(
    host: pa.Table, visitors: pa.Table, threshold: Fraction
) -> ColumnArrays:
    """Compare one partition of probes (`visitors`) with a group (`host`).

    Partition 0 also compares the members with each other, unless the group is part of a cluster.
    """
    group = _CandidateGroup(host, threshold)
    matches = []
    if host["lane"][0].as_py() == 0 and not host["centre"][0].is_valid:
        for member, digest in enumerate(group.digests):
            union_indices = group.places[
                group.offsets[member] : group.offsets[member + 1]
            ]
            result = group.link(
                union_indices, group.sizes[member], group.copies[member], member
            )
            matches.append((digest, *result))
    for probe in visitors.to_pylist():
        union_indices = group.places_of(np.frombuffer(probe["shared"], np.uint64))
        result = group.link(
            union_indices, probe["n_shingles"], probe["copies"], len(group.sizes)
        )
        matches.append((probe["digest"], *result))
    matches += [
        (*member, []) for member in zip(group.digests, group.links, strict=True)
    ]
    digests, link_counts, neighbours = zip(*matches, strict=True)
    return {"digest": digests, "links": link_counts, "partners": neighbours}
