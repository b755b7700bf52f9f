"""Near-duplicate detection using b-bit MinHash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets are linked up front and reduced to one representative. Sets
that share a band key are candidates. Candidate pairs are never materialized. Instead, each
candidate is a *resident* of one size-bounded partition (a *cell*), co-located where possible with
the other members of its buckets, and is replicated to other cells as a *probe*:

1. The residents of a cell are compared with each other and with the first set in each of their
   buckets. This resolves a cluster of close copies in linear work, however many cells it spans.
2. If a bucket still contains several groups, the sets outside its largest group probe its other
   cells. After this pass, every candidate pair has been compared or is transitively connected.

Each comparison first filters on signatures alone. Texts are joined only for sets with a likely
match, and verification emits one edge per set rather than one per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    nvl,
    struct,
    xxhash64,
)

from cardrisk.llm.arrays import matrix, lengths_to_offsets, iter_text_slices
from cardrisk.llm.columns import row_struct
from cardrisk.llm.minhash import MinHashConfig, sketch_documents, select_versioned_texts
from cardrisk.llm.rows import GroupSplits
from cardrisk.operators.components import connected_components
from cardrisk.operators.joins import lookup_join, salted_join
from cardrisk.sources.workspace import ScratchSpace, materialize

DEFAULT_MINHASH_CONFIG = MinHashConfig()
SETS_PER_BUCKET = 1024

# A large set counts as several toward a cell's capacity: one per this many shingles.
_SHINGLES_PER_CANDIDATE = 1024
_CANDIDATE_SCHEMA = (
    """cell long, piece long, set_id long, label long, resides boolean, seeks boolean"""
)
_MATCH_RESULT_SCHEMA = (
    "set_id long, label long, resides boolean, doc_id long, linked long"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    sets_per_cell: int = SETS_PER_BUCKET,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is marked ``kept``. Texts without words are never linked. Rows sharing a ``doc_id``
    count as one document, which can be linked through any of their texts. Rows with a null id have
    no component and are kept. ``sets_per_cell`` bounds task memory and does not affect the result.
    """
    with ScratchSpace() as scratch:
        sketches = scratch.materialize(sketch_documents(documents, config), "sketches")
        sets, exact_edges = _deduplicate_shingle_sets(sketches, scratch)
        near_edges = _CandidateSearch(config, sets_per_cell, scratch).links(
            sets, documents
        )
        components = connected_components(
            exact_edges.union(near_edges).filter("doc_id != linked")
        )
        component_id = coalesce("component", "doc_id")
        groups = sketches.join(components, col("doc_id") == col("node"), "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving its columns.

    If several rows share the kept id, one whose text sorts first is retained.
    """
    groups = find_near_duplicate_groups(documents, config).dropna(subset="doc_id")
    id_counts = groups.groupBy(col("doc_id").alias("judged"), "kept").count()
    duplicates = materialize(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "duplicates"
    )
    flagged = lookup_join(
        documents.select("doc_id", row_struct()), duplicates, {"doc_id": "judged"}
    )
    deduped = flagged.filter("kept IS NULL").select("row")
    if not duplicates.filter("kept").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduped = deduped.union(
            flagged.filter("kept")
            .withColumn("n", row_number)
            .filter("n = 1")
            .select("row")
        )
    return deduped.select("row.*")


def _deduplicate_shingle_sets(
    sketches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return distinct shingle sets with ids, and edges from duplicates to each set's first document."""
    valid = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(
        struct("doc_id", "version", "n_shingles", "signature", "bands")
    )
    sets = valid.groupBy("digest").agg(
        representative.alias("first"), count("*").alias("copies")
    )
    set_id = monotonically_increasing_id().alias("set_id")
    sets = scratch.materialize(
        sets.select(set_id, "first.*", "digest", "copies"), "shingle-sets"
    )
    duplicated = (
        sets.filter("copies > 1").select("digest", "doc_id").toDF("copied", "linked")
    )
    edges = lookup_join(
        valid.select("doc_id", "digest"), duplicated, {"digest": "copied"}, "inner"
    )
    return sets, edges.select("doc_id", "linked")


class _CandidateSearch:
    """Two-pass search for near duplicates among LSH candidates."""

    def __init__(
        self, config: MinHashConfig, sets_per_cell: int, scratch: ScratchSpace
    ):
        self._scheme = config
        self._cell_sets = sets_per_cell
        self._scratch = scratch

    def links(self, sets: DataFrame, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, linked)`` edges connecting all near duplicates among distinct sets."""
        members = self._bucket_members(sets)
        candidates = self._with_texts(
            sets.join(members, "set_id", "left_semi"), documents
        )

        def init_labels(df: DataFrame, id_col: str) -> DataFrame:
            return df.select(
                "cell", col(id_col).alias("set_id"), col(id_col).alias("label")
            )

        residents = init_labels(members, "set_id").distinct()
        probes = init_labels(members, "hub").subtract(residents)
        first_pass = self._meet(residents, probes, candidates, among_residents=True)
        second_pass = self._meet(
            *self._unsettled(members, first_pass), candidates, among_residents=False
        )
        return first_pass.union(second_pass).select("doc_id", "linked")

    def _bucket_members(self, sets: DataFrame) -> DataFrame:
        """Return ``(bucket, set_id, hub, cell)`` for buckets with more than one set.

        ``hub`` is the smallest set id in the bucket.
        """
        entries = sets.select("set_id", "n_shingles", explode("bands").alias("bucket"))
        shared_buckets = (
            entries.groupBy(col("bucket").alias("shared"))
            .agg(F.min("set_id").alias("hub"), count("*").alias("size"))
            .filter("size > 1")
        )
        members = salted_join(
            entries, shared_buckets.drop("size"), {"bucket": "shared"}, "inner"
        )
        # Set ids are consecutive, so this bins small clusters into the same id range.
        range_id = floor(
            F.min("hub").over(Window.partitionBy("set_id")) / self._cell_sets
        )
        members = members.drop("shared").withColumn("district", range_id)
        members = self._scratch.materialize(members, "bucket-members")
        set_ranges = members.select("district", "set_id", "n_shingles").distinct()
        assigned = self._pieces(set_ranges, "district").one_of(members, "set_id")
        cell = xxhash64("district", "piece").alias("cell")
        return assigned.select("bucket", "set_id", "hub", cell)

    def _with_texts(self, sets: DataFrame, documents: DataFrame) -> DataFrame:
        sets = self._scratch.materialize(
            sets.drop("digest", "copies"), "candidate-sketches"
        )
        set_lookup = sets.select("set_id", "doc_id", "version").toDF(
            "set_id", "its_id", "its_version"
        )
        join_keys = {"doc_id": "its_id", "version": "its_version"}
        texts = lookup_join(
            select_versioned_texts(documents), set_lookup, join_keys, "inner"
        )
        texts = texts.select("set_id", "text").distinct()
        return self._scratch.materialize(sets.join(texts, "set_id"), "candidates")

    def _unsettled(
        self, members: DataFrame, results: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the residents and probes for the second pass, taken from unresolved buckets."""
        labels = results.filter("resides").select("set_id", "label")
        members = members.join(labels, "set_id", "left")
        members = members.withColumn("label", nvl("label", "set_id"))
        members = self._scratch.materialize(members.drop("hub"), "labelled-members")
        unresolved_buckets = (
            members.groupBy("bucket", "label")
            .agg(count("*"), F.min("cell"), F.max("cell"))
            .toDF("divided", "label", "size", "low", "high")
            .groupBy("divided")
            .agg(
                F.max(struct("size", "label"))["label"].alias("largest"),
                ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_divided"),
            )
            .filter("is_divided")
        )
        members = salted_join(
            members, unresolved_buckets, {"bucket": "divided"}, "inner"
        )
        members = self._scratch.materialize(members, "unsettled-members")
        bucket_cells = (
            members.select("bucket", "cell").distinct().toDF("host_bucket", "host")
        )
        minority_members = members.filter("label != largest")
        replicated = salted_join(
            minority_members, bucket_cells, {"bucket": "host_bucket"}, "inner"
        )
        probes = replicated.filter("host != cell").select(
            col("host").alias("cell"), "set_id", "label"
        )
        return members.select(probes.columns).distinct(), probes.distinct()

    def _meet(
        self,
        residents: DataFrame,
        probes: DataFrame,
        candidates: DataFrame,
        among_residents: bool,
    ) -> DataFrame:
        """Compare probes with residents, in several batches for cells with many probes."""
        probes = probes.join(candidates.select("set_id", "n_shingles"), "set_id")
        probes = self._scratch.materialize(probes, "guests")
        batches = self._pieces(probes, "cell")
        config = self._scheme

        def with_role_flags(
            df: DataFrame, is_resident: bool, is_query: Column
        ) -> DataFrame:
            return df.withColumns(
                {"resides": lit(is_resident), "seeks": is_query}
            ).drop("n_shingles")

        def filter_batch(batch: pa.Table) -> pa.Table:
            return _filter_candidates(batch, config)

        def verify_batch(batch: pa.Table) -> pa.Table:
            return _verify_candidates(batch, config)

        results = (
            with_role_flags(
                batches.all_of(residents), True, (col("piece") == 0) & among_residents
            )
            .unionByName(
                with_role_flags(
                    batches.one_of(probes, "cell", "set_id"), False, lit(True)
                )
            )
            .join(candidates.select("set_id", "signature", "bands"), "set_id")
            .groupBy("cell", "piece")
            .applyInArrow(filter_batch, _CANDIDATE_SCHEMA)
            .join(candidates, "set_id")
            .groupBy("cell", "piece")
            .applyInArrow(verify_batch, _MATCH_RESULT_SCHEMA)
        )
        return self._scratch.materialize(results, "confirmed-links")

    def _pieces(self, sets: DataFrame, key: str) -> GroupSplits:
        weight = ceil(col("n_shingles") / _SHINGLES_PER_CANDIDATE)
        return GroupSplits(sets, key, weight, self._cell_sets, self._scratch)


def _iter_candidate_matches(
    batch: pa.Table, labels: np.ndarray, config: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query set with its likely matches among other groups' residents, best first.

    The caller may update ``labels`` between iterations to skip pairs that are already connected.
    """
    bands = matrix(batch["bands"])
    signatures = matrix(batch["signature"])
    is_resident = batch["resides"].to_numpy()
    is_query = batch["seeks"].to_numpy()
    is_searchable = is_resident & ~is_query
    for query in [
        *np.flatnonzero(is_query & is_resident),
        *np.flatnonzero(~is_resident),
    ]:
        candidates = np.flatnonzero(is_searchable & (labels != labels[query]))
        candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
        is_searchable[query] = is_resident[query]
        if len(candidates):
            estimates = config.estimate(signatures[query], signatures[candidates])
            match_count = np.count_nonzero(estimates >= config.lowest_estimate)
            yield query, candidates[np.argsort(-estimates)[:match_count]]


def _filter_candidates(batch: pa.Table, config: MinHashConfig) -> pa.Table:
    """Keep the rows whose signatures indicate at least one likely match."""
    has_match = np.zeros(len(batch), bool)
    for query, matches in _iter_candidate_matches(
        batch, batch["label"].to_numpy(), config
    ):
        has_match[query] |= len(matches) > 0
        has_match[matches] = True
    return batch.drop_columns(["signature", "bands"]).filter(has_match)


def _verify_candidates(batch: pa.Table, config: MinHashConfig) -> pa.Table:
    """Merge groups by exact Jaccard similarity and link each set to its group's smallest ``doc_id``."""
    texts = batch["text"].combine_chunks()
    sets = [
        shingles
        for chunk in iter_text_slices(texts)
        for shingles in config.shingle_sets(texts[chunk])
    ]
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(
        codes, lengths_to_offsets([len(shingles) for shingles in sets])[1:-1]
    )

    labels = batch["label"].to_numpy().copy()
    in_query = np.zeros(len(unique_shingles), bool)
    for query, candidates in _iter_candidate_matches(batch, labels, config):
        in_query[sets[query]] = True
        for candidate in candidates.tolist():
            if labels[candidate] == labels[query]:
                continue
            overlap = np.count_nonzero(in_query[sets[candidate]])
            if 100 * overlap >= config.percent * (
                len(sets[query]) + len(sets[candidate]) - overlap
            ):
                min_label, max_label = sorted(labels[[query, candidate]])
                labels[labels == max_label] = min_label
        in_query[sets[query]] = False

    results = batch.select(["set_id", "resides", "doc_id"]).append_column(
        "label", [labels]
    )
    representatives = results.group_by("label", use_threads=False).aggregate(
        [("doc_id", "min")]
    )
    representatives = representatives.rename_columns({"doc_id_min": "linked"})
    return results.join(representatives, "label", use_threads=False)
