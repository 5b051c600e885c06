"""Cluster exact and near-duplicate documents by weighted Jaccard similarity of TF-IDF shingles.

Exact duplicates are removed first. Texts whose MinHash signatures share a band fall into the same LSH
bucket, and are matched in two passes that avoid enumerating all pairs in a group of near duplicates:

1. Compare each text with the representative of each of its buckets. This connects nearly all of a
   group, regardless of its size, in a linear number of comparisons.
2. In buckets that still span multiple clusters, prune texts whose weight bounds rule out a match with any
   member, such as pages that share only a template. Regroup the rest by their rarest shingles (prefix
   filtering), and compare each text outside the largest cluster with texts from other clusters that pass
   the weight bounds. A heavily edited copy is thus compared only with texts that share one of its edits.
   This pruning introduces no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import decompress_array
from staycourse.llm.components import connected_components
from staycourse.llm.runtime import (
    clean_text,
    select_id_and_text,
    map_batches,
    choose_num_partitions,
)
from staycourse.llm.weighted_minhash import (
    ROUNDING,
    MinHashSettings,
    weighted_jaccard,
    weighted_vectors,
)
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.operators.rows import get_latest_per_key
from staycourse.sources.workspace import staged

BLOCK_BYTES = 4 * 2**20
TEXTS_PER_LANE = 128
VECTOR_COLUMNS = ("total", "shingles", "weights")


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id`, the smallest id in its cluster, and `kept`, true for that id.

    Shingles are built from lowercased words without punctuation, and a text shorter than the shingle size
    forms a single shingle. Null text is treated as empty, and texts without words match only exact duplicates.
    Rows that share an id count as one document, represented by the text with the greatest SHA-256. Rows
    with a null id are excluded, and other columns are ignored.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    hashed = texts.select(
        "doc_id",
        _text_digest().alias("digest"),
        F.octet_length("text").alias("n_bytes"),
    )
    doc_digests = staged(get_latest_per_key(hashed, ["doc_id"], ["digest"]))
    canonical_ids = staged(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies")
        )
    )
    n_docs, n_bytes = doc_digests.agg(F.count("*"), F.sum("n_bytes")).first()

    n_blocks = choose_num_partitions(docs.sparkSession, n_bytes or 0, BLOCK_BYTES)
    vectors = staged(
        weighted_vectors(
            _deduplicate_into_blocks(texts, canonical_ids, n_blocks),
            n_blocks,
            n_docs,
            settings,
        )
    )
    clusters = connected_components(
        _verified(_pairs_with_centres(vectors), vectors, settings)
    )
    cross_cluster_edges = _verified(
        _unsettled_pairs(_find_candidates(vectors, clusters, settings)),
        vectors,
        settings,
    )
    clusters = connected_components(clusters.unionByName(cross_cluster_edges))

    with_canonical_id = join_by_key(
        doc_digests, "digest", DimensionTable(canonical_ids)
    )
    clustered = join_by_key(
        with_canonical_id, "id", DimensionTable(clusters.toDF("id", "class_id"))
    )
    cluster_id = F.coalesce("class_id", "id")
    return clustered.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per cluster from `cluster_near_duplicates`, with all columns. Rows with a null id are all kept."""
    duplicate_ids = (
        cluster_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.struct("*").alias("row"), _text_digest().alias("digest")
    )
    unique_docs = (
        rows.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max_by("row", "digest").alias("row"))
    )
    return (
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _text_digest() -> Column:
    return F.sha2(clean_text(), 256)


def _deduplicate_into_blocks(
    texts: DataFrame, canonical_ids: DataFrame, n_blocks: int
) -> DataFrame:
    """Remove exact duplicates and partition the texts into blocks in a single shuffle."""
    combined = texts.unionByName(
        canonical_ids.selectExpr("id AS doc_id", "copies"), allowMissingColumns=True
    )
    partitioned = combined.withColumn(
        "block", F.pmod(F.hash("doc_id"), n_blocks)
    ).repartitionById(n_blocks, "block")
    text = F.max_by("text", F.sha2("text", 256)).alias("text")
    return (
        partitioned.groupBy("block", "doc_id")
        .agg(text, F.max("copies").alias("copies"))
        .filter("copies IS NOT NULL")
    )


def _pairs_with_centres(vectors: DataFrame) -> DataFrame:
    """Pair each text with the representative of each of its buckets: the member with the highest shared weight ratio.

    In a large group even edits recur, so many texts have no unique weight. Ties favour the most common shingles.
    """
    rank_key = F.expr(
        "struct(shared / total AS share, -rarity AS commonness) AS typical"
    )
    entries = vectors.select("id", rank_key, F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.max(F.struct("typical", "id")).id.alias("b"), F.count("*").alias("size")
    )
    paired = join_by_key(
        entries, "bucket", DimensionTable(staged(buckets.filter("size > 1")), "inner")
    )
    return paired.filter("id != b").selectExpr("id AS a", "b").distinct()


def _find_candidates(
    vectors: DataFrame, clusters: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return texts whose weight bounds allow a match in a multi-cluster bucket, along with their prefix bounds.

    At threshold t, a match requires `(1 + t) * overlap >= t * (total_a + total_b)`, where `overlap` is at most
    either text's shared weight. So each text's `offer`, `(1 + t) * shared - t * total`, must be at least
    the other text's `need`, `t * total`.
    """
    threshold = settings.threshold - ROUNDING
    required_weight = (threshold * F.col("total")).alias("need")
    available_weight = ((1 + threshold) * F.col("shared") - required_weight).alias(
        "offer"
    )
    clustered = vectors.join(clusters.toDF("id", "label"), "id", "left")
    texts = staged(
        clustered.select(
            "id",
            F.coalesce("label", "id").alias("label"),
            required_weight,
            available_weight,
            "bands",
        )
    )
    candidates = (
        _prune_bucket_entries(texts.withColumn("bucket", F.explode("bands")))
        .select("id", "label", "need")
        .distinct()
    )
    return staged(
        _with_prefix_bounds(
            candidates.join(vectors.select("id", "bands", "shingles", "weights"), "id"),
            threshold,
        )
    )


def _prune_bucket_entries(entries: DataFrame) -> DataFrame:
    """Keep entries of multi-cluster buckets that pass the bucket's aggregate weight bounds, avoiding a self-join."""
    buckets = entries.groupBy("bucket").agg(
        F.expr("min(label) != max(label) AS mixed"),
        F.expr(
            "struct(min(need) AS need, max(offer) AS offer, max(offer - need) AS surplus) AS best"
        ),
    )
    members = join_by_key(
        entries,
        "bucket",
        DimensionTable(staged(buckets.filter("mixed AND best.surplus >= 0")), "inner"),
    )
    within_bounds = (
        "offer >= best.need AND need <= best.offer AND need - offer <= best.surplus"
    )
    return members.filter(within_bounds).drop("mixed", "best")


def _with_prefix_bounds(texts: DataFrame, threshold: float) -> DataFrame:
    """Compute each text's prefix shingles (`rarest`) and bounds (`offers`) for prefix filtering (Xiao et al., 2008).

    Each bound assumes its shingle is the rarest one a pair shares, so only that shingle and more common ones
    add to the overlap. No match is possible once their total weight falls below the text's own `need`, so
    the prefix excludes most shingles.
    """

    def compute_prefix_bounds(batch: pa.RecordBatch) -> dict:
        prefixes, bounds = [], []
        for row in batch.select(["need", "shingles", "weights"]).to_pylist():
            suffix_weights = decompress_array(row["weights"], float)[::-1].cumsum()[
                ::-1
            ]
            in_prefix = suffix_weights >= row["need"]
            prefixes.append(np.frombuffer(row["shingles"], np.int64)[in_prefix])
            bounds.append((1 + threshold) * suffix_weights[in_prefix] - row["need"])
        return {name: batch[name] for name in ("id", "label", "need", "bands")} | {
            "rarest": prefixes,
            "offers": bounds,
        }

    schema = "id long, label long, need double, bands array<long>, rarest array<long>, offers array<double>"
    return map_batches(texts, compute_prefix_bounds, schema)


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Merge buckets with identical members, such as shingles from one passage, keeping each text's maximum `offer`."""
    fingerprints = staged(
        entries.groupBy("bucket").agg(F.bit_xor(F.xxhash64("id")).alias("members"))
    )
    with_fingerprint = join_by_key(
        entries, "bucket", DimensionTable(fingerprints, "inner")
    )
    return with_fingerprint.groupBy("id", F.col("members").alias("bucket")).agg(
        F.max("offer").alias("offer")
    )


def _unsettled_pairs(contenders: DataFrame) -> DataFrame:
    """Return distinct cross-cluster pairs that share an LSH band and a prefix shingle and pass the weight bounds."""
    by_shingle = contenders.selectExpr(
        "id", "label", "need", "inline(arrays_zip(rarest, offers)) AS (bucket, offer)"
    )
    merged = _deduplicate_buckets(staged(_prune_bucket_entries(by_shingle)))
    entries = staged(merged.join(contenders.drop("rarest", "offers"), "id"))
    cluster_sizes_by_bucket = (
        entries.groupBy("bucket", "label").count().groupBy("bucket")
    )
    buckets = cluster_sizes_by_bucket.agg(
        F.max(F.struct("count", "label")).label.alias("main"),
        F.ceil(F.sum("count") / TEXTS_PER_LANE).alias("lanes"),
        F.count("*").alias("n_classes"),
    )
    members = join_by_key(
        entries,
        "bucket",
        DimensionTable(staged(buckets.filter("n_classes > 1")), "inner"),
    )
    replicated_minority = members.filter("label != main").withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    salted_members = members.withColumn("lane", F.expr("pmod(xxhash64(id), lanes)"))
    join_condition = F.expr(
        """x.bucket = y.bucket AND x.lane = y.lane AND x.label != y.label AND (y.label = y.main OR x.id < y.id)
        AND x.offer >= y.need AND y.offer >= x.need AND arrays_overlap(x.bands, y.bands)"""
    )
    pairs = replicated_minority.alias("x").join(
        salted_members.alias("y"), join_condition
    )
    return pairs.selectExpr(
        "least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b"
    ).distinct()


def _verified(
    pairs: DataFrame, vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs `(a, b)` whose exact weighted Jaccard similarity reaches the threshold."""
    paired = staged(pairs)
    for side in ("a", "b"):
        side_vectors = vectors.select("id", *VECTOR_COLUMNS).toDF(
            side, *(f"{side}_{name}" for name in VECTOR_COLUMNS)
        )
        paired = join_by_key(paired, side, DimensionTable(side_vectors, "inner"))

    def filter_similar_pairs(batch: pa.RecordBatch) -> dict:
        left, right = (
            batch.select([f"{side}_{name}" for name in VECTOR_COLUMNS])
            .rename_columns(VECTOR_COLUMNS)
            .to_pylist()
            for side in ("a", "b")
        )
        is_similar = (
            np.fromiter(map(weighted_jaccard, left, right), float)
            >= settings.threshold - ROUNDING
        )
        return {side: batch[side].filter(is_similar) for side in ("a", "b")}

    return map_batches(paired, filter_similar_pairs, "a long, b long")
