"""Mix sources to target weights using systematic sampling.

Every document in a source has the same sampling rate: the source's target divided by its size.
Rates are accumulated over the source from a single random offset, and a document is sampled once
for each integer the cumulative sum crosses at that document. Documents are sorted by size, so a
source's sampled word count differs from its target by at most the size of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cardrisk.llm.columns import row_struct, text_or_empty, words
from cardrisk.llm.rows import repeat_rows, hash_uniform
from cardrisk.operators.joins import lookup_join, salted_join
from cardrisk.operators.positions import with_group_row_number, with_global_row_number
from cardrisk.sources.workspace import ScratchSpace, materialize

MAX_REPEATS = 3


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, key, size)`` for each row, where ``size`` is the word count."""
    size = F.size(words(text_or_empty())).cast("long")
    sizes = documents.select(
        "doc_id", "source", _row_key().alias("key"), size.alias("size")
    )
    return materialize(sizes, "document-sizes")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sorted sources, nulls last."""
    with ScratchSpace() as scratch:
        sources = documents.select("source").distinct()
        ranked = with_global_row_number(
            sources, [asc_nulls_last("source")], "rank", scratch
        )
        weight = get(
            lit([float(w) for w in weights]), (col("rank") % len(weights)).cast("int")
        )
        return materialize(
            ranked.select("source", weight.alias("weight")), "source-weights"
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to the output of :func:`compute_document_sizes`.

    A budget of ``total_fraction`` of all words is allocated to sources according to ``weights``, a
    table of ``(source, weight)``. Each source's target is capped at ``max_repeats`` times its size,
    and the excess is redistributed to the others. A null source is treated like any other. Sources
    without a positive weight are excluded, and duplicate weight entries are summed. Every row
    counts as a document, including duplicates; ties in size are broken by a hash.
    """
    with ScratchSpace() as scratch:
        targets = _compute_source_targets(
            sizes, weights, total_fraction, max_repeats, scratch
        )
        order = ["size", xxhash64("key", lit(seed))]
        ranked = with_group_row_number(sizes, ["source"], order, "position", scratch)
        with_rates = lookup_join(
            ranked, targets, {"source": "listed"}, match_nulls=True
        )

        # Accumulate only the fractional part of the rate, so rounding cannot add or drop a full copy.
        base_copies = floor("rate")
        offset = hash_uniform("source", lit(seed))
        before, after = [
            offset + (col("position") + n) * (col("rate") - base_copies) for n in (0, 1)
        ]
        copies = (base_copies + floor(after) - floor(before)).alias("copies")
        return materialize(
            with_rates.select(*sizes.columns, "source_size", "target", copies), "mix"
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document the number of times given in ``plan``, preserving its columns.

    Rows with the same id, source and text are indistinguishable. Their copies are split evenly
    between them, and one of them supplies the remainder.
    """
    copy_counts = plan.groupBy(
        col("doc_id").alias("planned_id"), col("key").alias("planned")
    ).agg(
        expr("sum(copies) div count(*)").alias("each"),
        (F.sum("copies") % count("*")).alias("remainder"),
    )
    copy_counts = materialize(copy_counts.filter("each + remainder > 0"), "copies")
    rows = documents.select("doc_id", _row_key().alias("key"), row_struct())
    join_keys = {"doc_id": "planned_id", "key": "planned"}

    def join_copy_counts(count_col: str) -> DataFrame:
        positive_counts = copy_counts.filter(col(count_col) > 0)
        return salted_join(
            rows,
            positive_counts,
            join_keys,
            "inner",
            match_nulls=True,
            skewed_like=plan,
        )

    mixed = (
        join_copy_counts("each")
        .select("row", explode(sequence(lit(1), "each")))
        .select("row")
    )
    if not copy_counts.filter("remainder > 0").isEmpty():
        remainder_rows = join_copy_counts("remainder").dropDuplicates(list(join_keys))
        mixed = mixed.union(repeat_rows(remainder_rows, "remainder").select("row"))
    return mixed.select("row.*")


def _row_key() -> Column:
    return xxhash64("doc_id", col("source").isNull(), "source", text_or_empty())


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    total_fraction: float,
    max_repeats: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    sources = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy(col("source").alias("listed"))
        .agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
    )
    sources = scratch.materialize(sources, "sources")
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        capped_count, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * total_fraction
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not remaining_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_capped_count = capped_count
    target = least(col("weight") * words_per_weight, cap.cast("double"))
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources.select(
        "listed", "source_size", target.alias("target"), rate.alias("rate")
    )
