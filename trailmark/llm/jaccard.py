"""Exact Jaccard similarity self-join on the word shingles of documents, using a token-group matrix.

Sets with the same minimum shingle tend to be similar, so they are stored together in groups of bounded
size, each with the union of its shingles. The token-group matrix records which groups contain which
shingles and narrows each set's search to a few candidate groups. A set's overlap with a group's union is
an upper bound on its overlap with any member, so members are compared only if that bound is high enough.

Words are runs of characters other than ASCII whitespace, with A to Z lowercased. A text shorter than a
shingle yields a single shingle. A text that is null or has no words has an empty set and matches nothing.
Rows with identical sets, including duplicate rows, form one equivalence class and are compared only once.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import lane
from trailmark.llm.frames import row_key, unique_column_name, join_lookup_table
from trailmark.llm.shingle_sets import build_shingle_tables, with_shingles
from trailmark.llm.token_groups import (
    GROUP,
    LINK_SCHEMA,
    PROBE_SCHEMA,
    ShingleGroup,
    choose_probes,
    form_groups,
    open_groups,
)
from trailmark.operators.components import connected_components
from trailmark.operators.joins import lookup_join, skew_join
from trailmark.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two sets are linked if their Jaccard similarity is at least ``percent`` percent.

    The target group sizes bound memory use per task and do not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    group_members: int = 128
    group_shingles: int = 100_000

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.group_members, self.group_shingles) < 1
        ):
            raise ValueError(
                "percent must lie above 0 and up to 100, and all sizes must be positive"
            )


def _build_groups(
    docs: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Group the sets by minimum shingle, salted to meet the target group sizes, and materialize the groups."""
    groups_needed = F.greatest(
        F.count("*") / rule.group_members, F.sum("n_shingles") / rule.group_shingles
    )
    group_counts = sets.groupBy("least").agg(F.ceil(groups_needed).alias("n_groups"))
    group_id = F.xxhash64("least", lane(F.col("n_groups"), "digest")).alias("group")
    assignments = materialize(
        skew_join(sets, group_counts, ["least"]).select("key", "digest", group_id)
    )

    texts = lookup_join(
        docs.select(row_key().alias("key"), "text"), assignments, ["key"]
    )
    members = F.sort_array(F.collect_set(F.struct("digest", "shingles"))).alias(
        "members"
    )
    members_by_group = (
        with_shingles(texts, rule.shingle_words).groupBy("group").agg(members)
    )
    groups = members_by_group.selectExpr(
        "group", "members.digest AS digests", "members.shingles AS sets"
    ).mapInArrow(partial(form_groups, percent=rule.percent), f"group long, {GROUP}")
    return materialize(
        groups.select("group", F.struct(*ShingleGroup._fields).alias("content"))
    )


def _build_probes(groups: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Select the token-group matrix entries needed to find similar sets across different groups."""
    matrix = groups.select("group", F.explode("content.union").alias("shingle"))
    shingle_counts = matrix.groupBy("shingle").count().filter("count > 1")
    cells = (
        skew_join(matrix, shingle_counts, ["shingle"])
        .groupBy("group")
        .agg(F.collect_list(F.struct("shingle", "count")).alias("cells"))
    )
    groups_with_counts = groups.join(
        cells.selectExpr("group", "cells.shingle AS shared", "cells.count AS counts"),
        "group",
    )
    return materialize(
        groups_with_counts.mapInArrow(
            partial(choose_probes, percent=rule.percent), PROBE_SCHEMA
        )
    )


def _distinct_group_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.selectExpr(
        "least(group, other) AS group", "greatest(group, other) AS other"
    )
    return pairs.filter("group != other").distinct()


def _find_top_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Pair each group with two candidates per probe: the largest group and the one with the smallest set."""
    top_groups = (
        probes.filter("indexed")
        .groupBy("shingle")
        .agg(
            F.max(F.struct("n_members", "group")).alias("largest"),
            F.max(F.struct(-F.col("size"), "reach", "n_members", "group")).alias(
                "smallest"
            ),
        )
    )
    matches = skew_join(probes, top_groups, ["shingle"])
    return _distinct_group_pairs(
        matches.selectExpr(
            "group",
            "explode(array_distinct(array(largest.group, smallest.group))) AS other",
        )
    )


def _find_all_candidate_pairs(probes: DataFrame, cluster: Column) -> DataFrame:
    """Return all group pairs that share a probe shingle and pass the size filter (``size`` within ``reach``).

    A pair is skipped if all of the shingle's probes in both groups belong to one ``cluster``. A group's probes
    in the shingle's dominant cluster are aggregated separately, so they don't loosen the bounds of its others.
    """
    cluster_counts = (
        probes.filter("indexed").groupBy("shingle", cluster.alias("main")).count()
    )
    dominant_clusters = cluster_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "main"))["main"].alias("main")
    )
    grouped_probes = skew_join(probes, dominant_clusters, ["shingle"]).groupBy(
        "shingle", "group", (cluster == F.col("main")).alias("part")
    )
    cluster_label = F.when(F.min(cluster) == F.max(cluster), F.min(cluster)).otherwise(
        F.col("group").cast("string")
    )
    bounds = (
        F.bool_or("indexed").alias("indexed"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    cells = materialize(grouped_probes.agg(cluster_label.alias("cluster"), *bounds))
    index = cells.filter("indexed").selectExpr(
        "shingle",
        "cluster AS other_cluster",
        "size AS other_size",
        "reach AS other_reach",
        "group AS other",
    )
    index_keys = index.drop("other").distinct()
    candidate_filter = (
        "cluster != other_cluster AND other_size <= reach AND size <= other_reach"
    )
    return _distinct_group_pairs(
        skew_join(
            skew_join(cells, index_keys, ["shingle"]).filter(candidate_filter),
            index,
            index_keys.columns,
        )
    )


def _links(
    groups: DataFrame,
    pairs: DataFrame,
    rule: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Join the materialized candidate pairs to their groups and verify qualifying members to produce links.

    To limit skew, each group is replicated across salt buckets in proportion to the square root of its pair count.
    """
    endpoints = pairs.select(F.explode(F.array("group", "other")).alias("group"))
    salt_counts = materialize(
        endpoints.groupBy("group").agg(
            F.ceil(F.sqrt(F.count("*")) / 4).cast("int").alias("lanes")
        )
    )
    replicas = lookup_join(groups, salt_counts, ["group"]).selectExpr(
        "group", "content", "explode(sequence(0, lanes - 1))"
    )
    roles = {"group": "queries", "other": "target"}
    joined = pairs
    for side in roles:
        joined = lookup_join(joined, salt_counts.toDF(side, f"{side}_lanes"), [side])
    for side, role in roles.items():
        salted = joined.withColumn("lane", lane(F.col(f"{side}_lanes"), *roles))
        joined = skew_join(
            salted, replicas.toDF(side, role, "lane").hint("merge"), [side, "lane"]
        )
    kernel = partial(open_groups, percent=rule.percent, every_link=every_link)
    return joined.select("queries", "target").mapInArrow(kernel, LINK_SCHEMA)


def _find_components(
    groups: DataFrame, probes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` for the ``digest`` of each linked set.

    The first pass verifies only the top candidates per probe, which connects most near-duplicates. The
    second verifies the remaining pairs, skipping those already known to share a component. The cost of a
    cluster of near-duplicates is therefore proportional to its size rather than its number of links.
    """
    first_pass_pairs = materialize(_find_top_candidate_pairs(probes))
    members = groups.selectExpr(
        "content.digests", "posexplode(content.roots) AS (member, root)"
    )
    intra_group_edges = members.filter("member != root").selectExpr(
        "digests[root] AS a", "digests[member] AS b"
    )
    components = connected_components(
        intra_group_edges.union(_links(groups, first_pass_pairs, rule).select("a", "b"))
    )
    labeled_probes = lookup_join(
        probes, components.withColumnRenamed("node", "root"), ["root"], "left"
    )
    pairs = _find_all_candidate_pairs(labeled_probes, F.coalesce("component", "root"))
    second_pass_pairs = materialize(
        pairs.join(first_pass_pairs, ["group", "other"], "left_anti")
    )
    if not second_pass_pairs.isEmpty():
        edges = components.selectExpr("component AS a", "node AS b")
        components = connected_components(
            edges.union(_links(groups, second_pass_pairs, rule).select("a", "b"))
        )
    return components.withColumnRenamed("node", "digest")


def _find_all_links(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row shingle metadata and all links between distinct sets, once per pair of digests."""
    rows, sets = build_shingle_tables(docs, rule.shingle_words, rule.percent)
    groups = _build_groups(docs, sets, rule)
    self_pairs = groups.filter("size(content.digests) > 1").selectExpr(
        "group", "group AS other"
    )
    cross_pairs = _find_all_candidate_pairs(_build_probes(groups, rule), F.col("root"))
    return rows, _links(
        groups, materialize(self_pairs.union(cross_pairs)), rule, every_link=True
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between equivalence classes of identical sets, and the class of each row.

    Links have ``class_a``, ``class_b``, ``n_common`` and ``n_either``, once per pair. Rows have ``doc_id``,
    ``n_shingles`` and ``class_id``, the smallest id with the same set. The number of links is quadratic in
    the size of a near-duplicate cluster; ``near_duplicates`` avoids enumerating them.
    """
    rows, links = _find_all_links(docs, rule)
    classes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    for side in ("a", "b"):
        links = lookup_join(
            links,
            classes.selectExpr(f"digest AS {side}", f"class_id AS {side}_id"),
            [side],
        )
    return (
        links.selectExpr(
            "least(a_id, b_id) AS class_a",
            "greatest(a_id, b_id) AS class_b",
            "n_common",
            "n_either",
        ),
        lookup_join(rows, classes, ["digest"], "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
        ),
    )


def count_similar_documents(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_links`` (the number of other similar rows) for each row.

    Exact copies and duplicate rows are included, counted from class sizes rather than pairwise. Rows without
    words have no links, and other columns are ignored. The cost is the same as ``find_similar_pairs``.
    """
    rows, links = _find_all_links(docs, rule)
    class_sizes = materialize(
        rows.filter("n_shingles > 0").groupBy(F.col("digest").alias("other")).count()
    )
    neighbors = lookup_join(
        links.selectExpr("stack(2, a, b, b, a) AS (digest, other)"),
        class_sizes,
        ["other"],
    )
    match_counts = neighbors.select("digest", "count").union(
        class_sizes.selectExpr("other", "count - 1")
    )
    rows_with_counts = skew_join(
        rows,
        match_counts.groupBy("digest").agg(F.sum("count").alias("n_links")),
        ["digest"],
        "left",
    )
    return rows_with_counts.selectExpr(
        "doc_id", "n_shingles", "zeroifnull(n_links) AS n_links"
    )


def _assign_components(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    rows, sets = build_shingle_tables(docs, rule.shingle_words, rule.percent)
    groups = _build_groups(docs, sets, rule)
    joined = lookup_join(
        rows,
        _find_components(groups, _build_probes(groups, rule), rule),
        ["digest"],
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "digest", "key"))


def near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each row.

    Each row is a separate document, regardless of its id. ``component_id`` is null only if every id in the
    component is null. The similarity threshold is inclusive. Other columns are ignored.
    """
    rows = _assign_components(docs, rule)
    component_ids = rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")
    )
    joined = skew_join(rows, component_ids.filter("rows > 1"), ["component"], "left")
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each component, with all its columns.

    Rows without words are deduplicated only on identical id and text.
    """
    rows = _assign_components(docs, rule)
    canonical_keys = rows.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias("first")
    )
    key_counts = skew_join(
        rows.groupBy("component", "key").count(), canonical_keys, ["component"]
    )
    duplicate_keys = materialize(
        key_counts.filter("key != first OR count > 1").selectExpr(
            "key", "key = first AS stays"
        )
    )
    unique_docs = join_lookup_table(docs, row_key(), duplicate_keys, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "_key")
    repeated_docs = join_lookup_table(
        docs, row_key(), repeated_canonical_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))
