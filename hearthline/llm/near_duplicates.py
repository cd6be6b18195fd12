"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles.

1. Deduplicate exact copies and count each shingle's document frequency over the distinct texts.
2. Compute MinHash signatures and split them into LSH bands. Texts with too much of their weight in unique
   shingles cannot reach the threshold with any other text and are skipped.
3. Verify each text against one leader, the text with the lowest mean IDF among those sharing a band with it.
   This resolves most of a cluster of any size with one comparison per member.
4. Verify the candidates that are still unconnected in tiles of bounded size, so that no link is missed.
5. Compute the clusters as the connected components of the verified links.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.frames import (
    aggregate,
    stack,
    explode_variants,
    unique_column_name,
    with_columns,
)
from hearthline.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    offsets_to_group_ids,
)
from hearthline.llm.corpus import (
    DistinctTexts,
    join_text_results,
    discarding_shuffle_files,
    deduplicate_texts,
    exclude_texts,
)
from hearthline.llm.hashing import hash_ngrams, hash_words
from hearthline.llm.tallies import FingerprintCounts, map_with_fingerprint_counts
from hearthline.llm.weighted_sampling import (
    compute_band_keys,
    consistent_weighted_samples,
)
from hearthline.operators.graphs import connected_components
from hearthline.operators.joins import broadcast_if_small, join_lookup
from hearthline.scratch import fits_broadcast, materialize, release

# Weights are fixed-point multiples of 1 / WEIGHT_SCALE, so sums do not depend on summation order.
WEIGHT_SCALE = 1024

# Target number of shingles on each side of a tile. Each text counts as at least MIN_TEXT_LOAD shingles.
TILE_LOAD = 65_536
MIN_TEXT_LOAD = 512

_VECTORS_SCHEMA = "text_id long, total long, rarity double, load long, shared array<long>, weights array<long>, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss fewer than 1 in 10,000 pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the document's cluster, and ``class_size``, the cluster's row count.

    Texts are linked if the weighted Jaccard similarity of their shingles reaches the threshold, and each cluster is
    a connected component. Tokenization is the same as in decontamination, and a text shorter than a shingle counts
    as one shingle. Texts without words match only their exact copies, with null treated as empty. Duplicate rows
    count as copies, and a cluster with only null ids gets a null id. Existing ``class_id`` and ``class_size``
    columns are replaced, and other columns pass through.
    """
    clusters = _build_clusters(documents, similarity)
    labelled = join_text_results(
        documents, clusters.select("text_key", "class_id", "class_size")
    )
    return with_columns(
        labelled,
        class_id="coalesce(class_id, doc_id)",
        class_size="coalesce(class_size, 1L)",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the smallest id, nulls last, with ties broken by hash."""
    clusters = _build_clusters(documents, similarity)
    canonical_col = unique_column_name("keeper", documents)
    rank_col = unique_column_name("rank", documents)
    canonical_texts = clusters.filter("is_first").selectExpr(
        "text_key", f"struct(text_id, class_id) AS {canonical_col}"
    )
    candidates = join_text_results(documents, canonical_texts).filter(
        f"{canonical_col} IS NOT NULL AND doc_id <=> {canonical_col}.class_id"
    )
    ranked = with_columns(
        with_columns(
            candidates,
            **{rank_col: f"xxhash64(to_json(struct(* EXCEPT ({canonical_col}))))"},
        ),
        **{
            rank_col: f"row_number() OVER (PARTITION BY {canonical_col}.text_id ORDER BY {rank_col})"
        },
    )
    return exclude_texts(documents, clusters.select("text_key")).union(
        ranked.filter(f"{rank_col} = 1").drop(canonical_col, rank_col)
    )


def compute_shingle_weights(
    occurrences: np.ndarray, holders: np.ndarray, texts: int
) -> np.ndarray:
    """Compute fixed-point TF-IDF weights with an inverse document frequency of 1 + log(texts / holders) / log(texts).

    ``occurrences`` is the term frequency, ``holders`` the document frequency and ``texts`` the corpus size.
    The logarithm is scaled so that a shingle unique to one text weighs twice as much as one found in every text.
    Without scaling, frequently copied text would weigh less, making the largest clusters the most likely to be missed.
    """
    return occurrences * np.rint(
        WEIGHT_SCALE * (2 - np.log(holders) / math.log(max(texts, 2)))
    ).astype(np.int64)


def _build_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one row for each distinct text whose cluster has more than one document."""
    if not 0 < similarity.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = deduplicate_texts(documents)
    with discarding_shuffle_files(documents.sparkSession):
        vectors = _build_weighted_vectors(texts, similarity)
        links = _find_verified_links(vectors, similarity)
        components = connected_components(stack(links))
    text_components = explode_variants(
        components, ["component"], [{"text_id": "node"}, {"text_id": "component"}]
    ).distinct()
    duplicated_texts = (
        texts.table.drop("text")
        .join(text_components, "text_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
    )
    members = materialize(
        with_columns(duplicated_texts, component="coalesce(component, text_id)")
    )
    release(texts.table, vectors, *links)
    first_text_expr = (
        "min(struct(first_doc_id IS NULL, first_doc_id, text_key, text_id)).text_id"
    )
    cluster_stats = materialize(
        aggregate(
            members,
            ["component"],
            class_id="min(first_doc_id)",
            class_size="sum(copies)",
            first_text=first_text_expr,
        )
    )
    clusters = materialize(
        join_lookup(members, cluster_stats, ["component"]).selectExpr(
            "text_key",
            "text_id",
            "class_id",
            "class_size",
            "text_id = first_text AS is_first",
        )
    )
    release(members, cluster_stats)
    return clusters


def _build_weighted_vectors(
    texts: DistinctTexts, similarity: SimilarityConfig
) -> DataFrame:
    def distinct_shingles(column: pa.Array) -> np.ndarray:
        return _count_shingles(column, similarity.shingle_words)[0]

    return map_with_fingerprint_counts(
        texts,
        distinct_shingles,
        partial(_compute_signatures, similarity, texts.count),
        _VECTORS_SCHEMA,
    )


def _count_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their counts as flat arrays, plus the offsets of each text."""
    words, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    offsets = sizes_to_offsets(np.maximum(word_counts - size + 1, word_counts > 0))
    ngrams = hash_ngrams(
        np.insert(words, np.repeat(word_offsets[1:], size - 1), 0), size
    )
    shifts = word_offsets - offsets + (size - 1) * np.arange(len(offsets))
    shingles = ngrams[np.arange(offsets[-1]) + np.repeat(shifts[:-1], np.diff(offsets))]
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def _compute_signatures(
    similarity: SimilarityConfig,
    count: int,
    chunk: pa.RecordBatch,
    tally: FingerprintCounts,
) -> Iterator[pa.RecordBatch]:
    """Yield the LSH band keys of each text that could reach the threshold, with its shared shingles for verification."""
    shingles, term_freqs, offsets = _count_shingles(
        chunk["text"], similarity.shingle_words
    )
    doc_freqs = tally.of(shingles)
    weights = compute_shingle_weights(term_freqs, doc_freqs, count)
    is_shared = doc_freqs > 1

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[offsets])

    total_weights = sum_per_text(weights)
    is_candidate = (
        sum_per_text(weights * is_shared) / np.maximum(total_weights, 1)
        >= similarity.threshold
    )
    if not is_candidate.any():
        return
    num_samples = similarity.bands * similarity.samples_per_band
    bands = [
        compute_band_keys(
            consistent_weighted_samples(
                shingles[start:stop], weights[start:stop], num_samples
            ),
            similarity.bands,
        )
        for start, stop in zip(offsets[:-1][is_candidate], offsets[1:][is_candidate])
    ]
    output_mask = is_shared & is_candidate[offsets_to_group_ids(offsets)]
    shared_counts = sum_per_text(is_shared)[is_candidate]
    yield pa.record_batch(
        {
            "text_id": chunk["text_id"].filter(is_candidate),
            "total": total_weights[is_candidate],
            "rarity": total_weights[is_candidate]
            / sum_per_text(term_freqs)[is_candidate],
            "load": np.maximum(shared_counts, MIN_TEXT_LOAD),
            "shared": to_list_array(
                shingles[output_mask].view(np.int64), sizes_to_offsets(shared_counts)
            ),
            "weights": to_list_array(
                weights[output_mask], sizes_to_offsets(shared_counts)
            ),
            "bands": to_list_array(
                np.concatenate(bands).view(np.int64),
                similarity.bands * np.arange(len(bands) + 1),
            ),
        }
    )


def _find_verified_links(
    vectors: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Materialize links that give the same connected components as linking all similar pairs that share a band."""
    banded = vectors.selectExpr("text_id", "rarity", "load", "explode(bands) AS bucket")
    buckets = aggregate(
        banded, ["bucket"], texts="count(*)", best="min(struct(rarity, text_id))"
    )
    buckets = materialize(buckets.filter("texts > 1"))
    collisions = join_lookup(banded, buckets, ["bucket"])
    followers = materialize(
        aggregate(
            collisions,
            ["text_id", "load"],
            leader="min(best).text_id",
            buckets="collect_list(bucket)",
        )
    )
    leader_links = _verify_tiles(_build_leader_tiles(followers), vectors, similarity)

    verified = followers.join(
        leader_links.selectExpr("target AS text_id", "probe"), "text_id", "left"
    )
    marked = with_columns(
        verified, is_linked="text_id = leader OR probe IS NOT NULL"
    ).drop("probe")
    grouped_followers = materialize(
        with_columns(marked, party="2 * leader + int(is_linked)")
    )
    remaining_links = _verify_tiles(
        _build_remaining_tiles(grouped_followers), vectors, similarity
    )
    release(buckets, followers, grouped_followers)
    return [leader_links, remaining_links]


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build one tile per partition of a leader's followers, with the leader as the only probe."""
    tiled_followers = with_columns(
        _split_groups(followers.filter("text_id != leader"), "leader"),
        tile="xxhash64(leader, part)",
    )
    sides = [
        {
            "text_id": name,
            "star": name,
            "is_probe": str(name == "leader"),
            "is_target": str(name != "leader"),
        }
        for name in ("leader", "text_id")
    ]
    return explode_variants(tiled_followers, ["tile"], sides).distinct()


def _build_remaining_tiles(grouped_followers: DataFrame) -> DataFrame:
    """Build tiles for each pair of follower groups that share an LSH bucket.

    The ``party`` column splits a leader's followers into two groups: those linked to it, which need not be
    compared with each other, and the rest. The bucket self-join runs on groups rather than texts, so even a very
    large set of followers contributes at most two rows per bucket.
    """
    members = _split_groups(grouped_followers, "party")
    bucket_members = members.selectExpr(
        "explode(buckets) AS bucket", "party", "parts", "is_linked"
    )
    bucket_groups = aggregate(bucket_members, bucket_members.columns, texts="count(*)")
    other_groups = bucket_groups.selectExpr(
        "bucket", "party AS other", "parts AS other_parts"
    )
    group_pairs = bucket_groups.join(other_groups, "bucket").filter(
        "party < other OR party = other AND texts > 1 AND NOT is_linked"
    )
    tiles = (
        group_pairs.select("party", "parts", "other", "other_parts")
        .distinct()
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr(
            "*",
            "explode(sequence(if(party = other, part, 0), other_parts - 1)) AS other_part",
        )
        .selectExpr("*", "xxhash64(party, part, other, other_part) AS tile")
    )
    is_self_pair = "(party = other AND part = other_part)"
    sides = [
        {
            "party": "party",
            "part": "part",
            "is_probe": "true",
            "is_target": is_self_pair,
        },
        {
            "party": "other",
            "part": "other_part",
            "is_probe": "false",
            "is_target": f"NOT {is_self_pair}",
        },
    ]
    tile_sides = explode_variants(tiles, ["tile"], sides).filter(
        "is_probe OR is_target"
    )
    return tile_sides.join(members, ["party", "part"]).selectExpr(
        "tile",
        "text_id",
        "if(is_linked, leader, text_id) AS star",
        "is_probe",
        "is_target",
    )


def _split_groups(members: DataFrame, group: str) -> DataFrame:
    """Hash-partition each group into ``parts`` sized for one side of a tile, and assign each member a ``part``."""
    part_counts = materialize(
        aggregate(
            members,
            [group],
            parts=f"int(least(ceil(sum(load) / {TILE_LOAD}), count(*)))",
        )
    )
    return with_columns(
        join_lookup(members, part_counts, [group]),
        part="int(pmod(xxhash64(text_id), parts))",
    )


def _verify_tiles(
    tiles: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify all tiles and materialize their links.

    The leader of a large cluster appears in many tiles, so the join must avoid sending all of them to one task.
    """

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.combine_chunks().to_batches()[0], similarity.threshold)

    tiles = materialize(tiles)
    if fits_broadcast(tiles):
        tile_vectors = vectors.join(broadcast_if_small(tiles), "text_id")
    else:
        tile_vectors = join_lookup(tiles, vectors, ["text_id"])
    links = materialize(
        tile_vectors.drop("rarity", "load")
        .groupBy("tile")
        .applyInArrow(find_links, "probe long, target long")
    )
    release(tiles)
    return links


def _link_tile(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    """Compare each probe with the targets that share a band with it, and link similar pairs not yet connected.

    ``star`` is a component label: texts that share it are already connected, so a tile yields fewer links than texts.
    """
    ids = tile["text_id"].to_numpy()
    total_weights = tile["total"].to_numpy()
    components = tile["star"].to_numpy().copy()
    is_probe, is_target = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("is_probe", "is_target")
    )
    bands = flatten_lists(tile["bands"])[0].reshape(len(tile), -1)
    weights, offsets = flatten_lists(tile["weights"])
    shingles = tile["shared"].flatten().dictionary_encode()
    codes = shingles.indices.to_numpy()
    probe_weights = np.zeros(len(shingles.dictionary), np.int64)
    links = []
    for probe in np.flatnonzero(is_probe):
        candidates = (
            is_target
            & (components != components[probe])
            & (bands == bands[probe]).any(axis=1)
        )
        if not candidates.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_weights[codes], weights), offsets[:-1]
        )
        probe_weights[codes[probe_slice]] = 0
        for target in np.flatnonzero(
            candidates
            & (
                intersection / (total_weights + total_weights[probe] - intersection)
                >= threshold
            )
        ):
            if components[target] != components[probe]:
                links.append((ids[probe], ids[target]))
                components[components == components[target]] = components[probe]
    probes, targets = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"probe": probes, "target": targets})
