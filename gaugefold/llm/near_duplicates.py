"""Cluster documents into near-duplicate classes.

1. Exact duplicates are reduced to one original each.
2. Originals with a matching Order MinHash sample share a bucket. Each is aligned with the bucket's leader,
   its most representative member, so the number of alignments is linear in the size of a near-duplicate group.
3. If a bucket's other members (its followers) still span several classes, as when unrelated documents share a
   passage, they are paired by prefix filtering on their rarest shingles. This filter has no false negatives.

As a result, no bucket is capped, collected in a single task or expanded into all of its pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.llm.components import connected_components, replace_with_roots
from gaugefold.llm.joins import prepare_lookup
from gaugefold.llm.order_minhash import OrderMinHash
from gaugefold.llm.texts import whole_text
from gaugefold.operators.combine import join_lookup
from gaugefold.sources.files import materialize


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and a ``keep`` flag.

    ``class_id`` is the smallest ID in the document's connected component of near-duplicates. Null, empty and
    blank texts are duplicates of each other. Rows with the same ID are treated as one document, using the text
    with the smallest digest, and are counted in ``n_rows``. Rows with a null ID are excluded, other columns
    are ignored, and empty input returns no rows. Long texts are not truncated.
    """
    texts = docs.select("doc_id", whole_text("text").alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    sketches = texts.select(
        "doc_id", _text_digest().alias("digest"), method.sketch("text").alias("sketch")
    )
    id_aggs = (
        F.min("digest").alias("digest"),
        F.min_by("sketch", "digest").alias("sketch"),
        F.count("*").alias("n_rows"),
    )
    documents = materialize(sketches.groupBy("doc_id").agg(*id_aggs), "sketches")
    digest_aggs = F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    originals = materialize(documents.groupBy("digest").agg(*digest_aggs), "originals")

    members = materialize(_find_shared_buckets(originals), "buckets")
    candidate_texts = materialize(
        _select_texts(texts, originals.join(members, "doc_id", "left_semi")), "suspects"
    )
    followers = materialize(_attach_bucket_leaders(members), "followers")
    leader_components = connected_components(
        _aligned(_pairs_with_leaders(followers, method), candidate_texts, method)
    )

    unresolved_docs = candidate_texts.join(
        _find_unresolved_docs(followers, leader_components), "doc_id"
    )
    rare_shingles = materialize(
        _rarest_shingles(unresolved_docs, method), "rare-shingles"
    )
    cross_class_pairs = _aligned(
        _pairs_across_classes(rare_shingles, method), candidate_texts, method
    )
    merged_components = connected_components(
        replace_with_roots(
            replace_with_roots(cross_class_pairs, leader_components, "one"),
            leader_components,
            "other",
        )
    )

    exact_classes = join_lookup(
        documents,
        originals.select("digest", F.col("doc_id").alias("class_id")),
        ["digest"],
    )
    classes = replace_with_roots(
        replace_with_roots(
            exact_classes.select("doc_id", "class_id", "n_rows"),
            leader_components,
            "class_id",
        ),
        merged_components,
        "class_id",
    )
    return classes.select(
        "doc_id",
        "class_id",
        (F.col("doc_id") == F.col("class_id")).alias("keep"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate to one row per class of `near_duplicate_classes`, keeping the smallest ID and all columns.

    Rows with a null ID pass through unchanged.
    """
    classes = near_duplicate_classes(docs, method)
    duplicates = materialize(
        classes.filter("NOT keep OR n_rows > 1").select("doc_id", "keep"), "copies"
    )
    unique_rows = docs.join(
        prepare_lookup(duplicates), docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    duplicate_id_rows = docs.join(
        prepare_lookup(duplicates.filter("keep")),
        docs["doc_id"] == duplicates["doc_id"],
        "left_semi",
    )
    with_digest = duplicate_id_rows.select(
        "doc_id", F.struct("*").alias("row"), _text_digest().alias("digest")
    )
    deduplicated = with_digest.groupBy("doc_id").agg(
        F.min_by("row", F.struct("digest", F.to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(whole_text("text"), 256))


def _find_shared_buckets(originals: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, with the bucket size as ``count``."""
    entries = originals.select(
        "doc_id", "sketch.length", F.explode("sketch.buckets").alias("bucket")
    )
    return join_lookup(
        entries, entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )


def _select_texts(texts: DataFrame, originals: DataFrame) -> DataFrame:
    """Select the texts of the given originals so that later steps avoid scanning the full corpus."""
    lookup = prepare_lookup(materialize(originals.select("doc_id", "digest"), "wanted"))
    return (
        texts.join(lookup, "doc_id")
        .filter(_text_digest() == F.col("digest"))
        .drop("digest")
        .dropDuplicates(["doc_id"])
    )


def _attach_bucket_leaders(members: DataFrame) -> DataFrame:
    """Add each bucket's ``leader``, the member with the largest total bucket size, and drop the leader's own row."""
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    priority = F.struct(
        total_bucket_size.alias("company"),
        (-F.col("length")).alias("brevity"),
        "doc_id",
        "length",
    )
    leaders = (
        members.select("bucket", priority.alias("claim"))
        .groupBy("bucket")
        .agg(F.max("claim").alias("leader"))
    )
    return join_lookup(members.drop("count"), leaders, ["bucket"]).filter(
        "doc_id != leader.doc_id"
    )


def _pairs_with_leaders(followers: DataFrame, method: OrderMinHash) -> DataFrame:
    length_cols = "length", "leader.length"
    candidates = followers.filter(
        F.least(*length_cols) >= method.least_overlap(F.greatest(*length_cols))
    )
    return _distinct_pairs(candidates, "doc_id", "leader.doc_id")


def _distinct_pairs(rows: DataFrame, *ids: str) -> DataFrame:
    return rows.select(
        F.least(*ids).alias("one"), F.greatest(*ids).alias("other")
    ).distinct()


def _aligned(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the pairs whose texts meet the similarity threshold."""
    for side in ("one", "other"):
        pairs = pairs.join(
            texts.select(
                F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    return pairs.filter(method.aligns("one_text", "other_text")).select("one", "other")


def _find_unresolved_docs(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with a follower from another class, with their current class IDs."""
    with_classes = replace_with_roots(
        followers.selectExpr("bucket", "doc_id", "doc_id AS class_id"),
        components,
        "class_id",
    )
    mixed_buckets = (
        with_classes.groupBy("bucket")
        .agg((F.min("class_id") != F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_lookup(with_classes, mixed_buckets, ["bucket"])
        .select("doc_id", "class_id")
        .distinct()
    )


def _rarest_shingles(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each document's shingles that could be the rarest one shared with a near-duplicate in another class.

    ``remaining`` counts the shingle and all more frequent ones, which is an upper bound on such a pair's overlap.
    A document with enough shingles unique to its own class produces no rows.
    """
    shingle_arrays = materialize(
        docs.select(
            "doc_id", "class_id", method.labelled_shingles("text").alias("all")
        ),
        "shingles",
    )
    shingles = shingle_arrays.select(
        "doc_id",
        "class_id",
        F.size("all").alias("length"),
        F.explode("all").alias("shingle"),
    )
    in_multiple_classes = (F.min("class_id") != F.max("class_id")).alias("shared")
    doc_frequencies = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), in_multiple_classes)
        .filter("shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    ranked = join_lookup(shingles, doc_frequencies, ["shingle"]).withColumn(
        "remaining", F.row_number().over(frequency_window)
    )
    return ranked.filter(
        F.col("remaining") >= method.least_overlap(F.col("length"))
    ).drop("holders", "shared")


def _pairs_across_classes(rare_shingles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return cross-class pairs that share a rare shingle, avoiding a self-join of each shingle's largest class."""
    class_sizes = rare_shingles.groupBy("shingle", "class_id").count()
    largest_classes = class_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest")
    )
    minority_rows = (
        join_lookup(rare_shingles, largest_classes, ["shingle"])
        .filter("class_id != largest")
        .hint("rebalance")
    )
    partners = rare_shingles.select(
        "shingle",
        F.struct("doc_id", "class_id", "length", "remaining").alias("partner"),
    )
    is_canonical_order = F.expr(
        "partner.class_id = largest OR partner.class_id < class_id"
    )
    min_overlap = method.least_overlap(F.greatest("length", "partner.length"))
    pairs = minority_rows.join(partners, "shingle").filter(
        is_canonical_order & (F.least("remaining", "partner.remaining") >= min_overlap)
    )
    return _distinct_pairs(pairs, "doc_id", "partner.doc_id")
