"""An exact Jaccard self-join on word shingles, using a token-group matrix.

The matrix follows Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (2021):

1. Similar texts are partitioned into groups of bounded size, each stored with its token union.
2. The matrix maps each token to the groups containing it. Only each text's prefix (its rarest
   tokens) is looked up, which finds every candidate group without scanning all groups.
3. A text's overlap with a group's union is an upper bound on its overlap with any member.
4. Only groups whose upper bound reaches the threshold are verified member by member.

Identical texts are deduplicated first, and texts with too many unique shingles to match are pruned.
Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.columns import (
    MAX_DOC_ID,
    WORD_PATTERN,
    doc_id_nulls_last,
    is_first_row,
    row_hash,
    text_or_empty,
    temp_column_names,
)
from georec.llm.shingles import ranked_sets, text_digest
from georec.llm.token_groups import (
    GROUP_SCHEMA,
    EDGE_SCHEMA,
    build_groups,
    query_groups,
)
from georec.operators.graphs import connected_components
from georec.plans.joins import lookup_join
from georec.plans.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
    shuffles_released,
)
from georec.plans.partitions import hash_bucket

GROUP_TEXTS = 128
GROUP_TOKENS = 2**18
QUERIES_PER_TILE = 4096
NO_FAMILY = -1


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose ``width``-word shingles have Jaccard similarity >= ``threshold``.

    Adds ``n_shingles``, ``text_id`` (the smallest id with identical text) and ``component_id``
    (the smallest id in the connected component). A document with null text or no words has no
    shingles or edges, and uses its own id for both. Either id is null only if no non-null id is
    available.
    """
    digest_col, match_col = temp_column_names(docs, "digest", "found")
    components = (
        _label_components(docs, width, threshold)
        .select("digest", F.struct("*"))
        .toDF(digest_col, match_col)
    )
    id_columns = {
        name: F.nullif(
            F.coalesce(F.col(match_col)[name], doc_id_nulls_last()), F.lit(MAX_DOC_ID)
        )
        for name in ("text_id", "component_id")
    }
    return (
        lookup_join(
            docs.withColumn(digest_col, text_digest()), components, digest_col, "left"
        )
        .withColumns(
            {"n_shingles": F.coalesce(F.col(match_col)["size"], F.lit(0)), **id_columns}
        )
        .drop(digest_col, match_col)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, preserving the input schema.

    The row with the smallest id is kept; a content hash breaks ties between duplicate or null
    ids. Rows without words never match, so they are all kept.
    """
    digest_col, id_col, hash_col, keep_col = temp_column_names(
        docs, "digest", "number", "content", "stays"
    )
    representatives = (
        _label_components(docs, width, threshold)
        .filter("is_first")
        .select("digest", "text_id")
    )
    return (
        docs.withColumns(
            {
                digest_col: text_digest(),
                id_col: doc_id_nulls_last(),
                hash_col: row_hash(),
            }
        )
        .join(representatives.toDF(digest_col, id_col), [digest_col, id_col])
        .withColumn(keep_col, is_first_row([digest_col, id_col], hash_col))
        .filter(F.col(keep_col))
        .drop(digest_col, id_col, hash_col, keep_col)
        .union(docs.filter(~text_or_empty().rlike(WORD_PATTERN)))
    )


def jaccard_pairs(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return all similar pairs of distinct texts as ``text_a <= text_b`` with their ``similarity``.

    Texts are identified by the ``text_id`` of ``jaccard_components``. Unlike the components, the
    output is quadratic in the number of near-duplicates of a text.
    """
    exact_threshold = _validate_params(width, threshold)
    with shuffles_released(docs.sparkSession):
        sets = _materialize_shingle_sets(docs, width, exact_threshold)
        edges = _similarity_edges(sets, exact_threshold, spanning=False)
        text_ids = materialize(_with_text_ids(sets, docs).select("node", "text_id"))
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target"),
    ]
    edges = edges.select(*endpoints, F.col("common") / F.col("either")).distinct()
    edges = edges.toDF("source", "target", "similarity")
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, text_ids.toDF(endpoint, f"{endpoint}_id"), endpoint)
    return edges.select(
        F.nullif(F.least("source_id", "target_id"), F.lit(MAX_DOC_ID)).alias("text_a"),
        F.nullif(F.greatest("source_id", "target_id"), F.lit(MAX_DOC_ID)).alias(
            "text_b"
        ),
        "similarity",
    )


def _validate_params(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _materialize_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    return materialize_and_clean_up(
        docs.sparkSession, partial(ranked_sets, docs, width, threshold)
    )


def _with_text_ids(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct text with its smallest document id as ``text_id``."""
    text_ids = docs.groupBy(text_digest().alias("digest")).agg(
        F.min(doc_id_nulls_last()).alias("text_id")
    )
    return sets.select("digest", "node", "size").join(text_ids, "digest")


def _label_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Label each distinct text with its ``component_id``; ``is_first`` marks the representative."""
    exact_threshold = _validate_params(width, threshold)

    def compute_components() -> DataFrame:
        sets = _materialize_shingle_sets(docs, width, exact_threshold)
        components = connected_components(
            _similarity_edges(sets, exact_threshold, spanning=True)
        )
        return _with_text_ids(sets, docs).join(components, "node", "left")

    with shuffles_released(docs.sparkSession):
        texts = materialize_and_clean_up(docs.sparkSession, compute_components)
    sort_key = F.struct("text_id", "digest")
    connected = texts.filter(F.col("component").isNotNull())
    representatives = connected.groupBy("component").agg(F.min(sort_key).alias("first"))
    singletons = texts.filter(F.col("component").isNull()).withColumn("first", sort_key)
    return (
        lookup_join(connected, representatives, "component")
        .unionByName(singletons)
        .withColumns(
            {
                "component_id": F.col("first.text_id"),
                "is_first": F.col("first") == sort_key,
            }
        )
        .select("digest", "size", "text_id", "component_id", "is_first")
    )


def _similarity_edges(
    sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return edges between similar nodes; with ``spanning``, only enough to preserve components."""
    members = _assign_groups(sets.filter(F.size("prefix") > 0), threshold, spanning)
    candidates = materialize(_candidate_node_group_pairs(members, threshold))

    # Replicate heavily queried groups across several tasks to avoid skew.
    tile_counts = candidates.groupBy("group").agg(
        F.ceil(F.count("*") / QUERIES_PER_TILE).alias("tiles")
    )
    groups = (
        members.groupBy("group")
        .agg(F.collect_list(F.struct("node", "tokens")).alias("members"))
        .mapInArrow(build_groups, GROUP_SCHEMA)
        .join(tile_counts, "group")
        .withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles").cast("int") - 1))
        )
    )
    queries = lookup_join(candidates, tile_counts, "group")
    queries = lookup_join(queries, members.select("node", "tokens"), "node")
    queries = queries.withColumn("tile", hash_bucket(F.col("tiles"), "node"))
    edges = (
        groups.unionByName(queries, allowMissingColumns=True)
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", F.col("node").asc_nulls_first())
        .mapInArrow(
            partial(query_groups, threshold=threshold, spanning=spanning), EDGE_SCHEMA
        )
    )
    leader_edges = members.filter(F.col("family") != NO_FAMILY).select("node", "family")
    return edges.unionByName(
        leader_edges.toDF("source", "target"), allowMissingColumns=True
    )


def _assign_groups(sets: DataFrame, threshold: Fraction, spanning: bool) -> DataFrame:
    """Assign each set to a ``group`` of bounded size whose members share a leader.

    A set's leader is the set with the highest ``typicality`` among those sharing a prefix token
    with it. When a leader's followers span several groups and only components are needed, the
    followers similar to the leader form a ``family``. They are already connected through the leader
    and need no pairwise comparison, which keeps the work linear for a text with millions of
    near-duplicates.

    That leader's remaining followers are outliers (flagged ``stray``), often copies of other
    versions of the text. A second pass selects leaders among the outliers, so that each version
    gets its own family.
    """
    members, metrics = materialize_with_metrics(
        _group_by_leader(sets, _leader_candidates(sets), threshold, spanning),
        strays=F.count_if("stray"),
    )
    if metrics["strays"] <= GROUP_TEXTS:
        return members
    outliers = members.filter("stray")
    regrouped = _group_by_leader(
        outliers, _verified_leader_candidates(outliers, threshold), threshold, spanning
    )
    # An outlier can be a leader in both passes, so rehash the group ids to keep its groups separate.
    regrouped = materialize(regrouped.withColumn("group", F.xxhash64("group")))
    return members.filter(~F.col("stray")).unionByName(regrouped)


def _leader_candidates(sets: DataFrame) -> DataFrame:
    """Return a candidate leader (``choice``) per set and prefix token: the token's most typical set."""
    sort_key = F.struct((-F.col("typicality")).alias("rarity"), "node")
    postings = sets.select(
        "node", "size", sort_key.alias("odd"), F.explode("prefix").alias("token")
    )
    token_leaders = postings.groupBy("token").agg(F.min("odd").alias("choice"))
    return lookup_join(postings, token_leaders, "token").select(
        "node", "size", "choice"
    )


def _verified_leader_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Rank ``_leader_candidates``, preferring those shared by many sets and verified as similar."""

    def with_rank(df: DataFrame, rank: int) -> DataFrame:
        choice = F.struct(F.lit(rank).alias("rank"), "choice.rarity", "choice.node")
        return df.select("node", "size", choice.alias("choice"))

    candidates = materialize(_leader_candidates(sets).distinct()).withColumn(
        "leader", F.col("choice.node")
    )
    frequent = lookup_join(
        candidates,
        _summarise_leaders(candidates, sets).filter(F.col("parts") > 1),
        "leader",
    )
    verified = frequent.join(sets.select("node", "tokens"), "node").filter(
        _is_similar_to_leader(threshold)
    )
    return with_rank(verified, 0).union(with_rank(candidates, 1))


def _group_by_leader(
    sets: DataFrame, candidates: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Assign each set a group and family, using its minimum ``choice`` in ``candidates`` as leader."""
    followers = materialize(
        candidates.groupBy("node", "size").agg(F.min("choice")["node"].alias("leader"))
    )
    is_hot_leader = (F.col("parts") > 1) & spanning
    leaders = _summarise_leaders(followers, sets).withColumn(
        "model", F.when(is_hot_leader, F.col("model"))
    )
    base_sets = sets.select("node", "size", "shared", "typicality", "tokens", "prefix")
    return (
        lookup_join(base_sets.join(followers.drop("size"), "node"), leaders, "leader")
        .withColumn(
            "family",
            F.when(_is_similar_to_leader(threshold), F.col("leader")).otherwise(
                NO_FAMILY
            ),
        )
        .withColumn(
            "group", F.xxhash64("leader", "family", hash_bucket(F.col("parts"), "node"))
        )
        .withColumn("stray", is_hot_leader & (F.col("family") == NO_FAMILY))
        .select(*base_sets.columns, "family", "group", "stray")
    )


def _summarise_leaders(followers: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each ``leader`` with its tokens (``model``) and required group count (``parts``)."""
    num_groups = F.ceil(
        F.greatest(F.count("*") / GROUP_TEXTS, F.sum("size") / GROUP_TOKENS)
    )
    leader_tokens = sets.select("node", "tokens").toDF("leader", "model")
    return (
        followers.groupBy("leader")
        .agg(num_groups.alias("parts"))
        .join(leader_tokens, "leader")
    )


def _is_similar_to_leader(threshold: Fraction) -> Column:
    """Check whether ``tokens`` is similar to the leader's ``model``; null if ``model`` is null."""
    overlap = F.array_size(F.array_intersect("tokens", "model")).cast("long")
    total_size = F.col("size") + F.array_size("model")
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _candidate_node_group_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``node``, ``group``) pairs that the token-group matrix cannot prune.

    Applies a positional filter: the overlap of two sets is at most the number of tokens either has
    ``left`` from their rarest common token onwards. Groups with the same bounds are pruned
    together. Each pair of texts is probed in only one direction.
    """
    postings = members.select(
        "node",
        "size",
        "shared",
        "family",
        "group",
        F.posexplode("prefix").alias("at", "token"),
    ).withColumn("left", F.col("shared") - F.col("at"))
    matrix = postings.groupBy("token", "family", "group").agg(
        F.min("size").alias("size"),
        F.max("left").alias("left"),
        F.max("node").alias("last"),
    )
    pruning_key = F.struct("family", "size", "left")
    target_group = F.struct("group", "last")
    matrix = matrix.select("token", pruning_key.alias("kind"), target_group.alias("to"))

    overlap_bound = F.least("left", "kind.left") * (
        threshold.numerator + threshold.denominator
    )
    required_overlap = (F.col("size") + F.col("kind.size")) * threshold.numerator
    is_cross_family = F.col("family") < F.col("kind.family")
    candidates = lookup_join(
        postings, matrix.select("token", "kind").distinct(), "token"
    ).filter(
        (overlap_bound >= required_overlap)
        & (is_cross_family | (F.col("family") == NO_FAMILY))
    )
    return (
        lookup_join(candidates, matrix, ["token", "kind"])
        .filter(
            is_cross_family
            | (F.struct("group", F.col("node").alias("last")) < F.col("to"))
        )
        .select("node", "to.group")
        .distinct()
    )
