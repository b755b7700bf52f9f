"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages preserve the document columns except the last, which returns the sequence pieces.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardrisk.llm import jobs, line_dedup, mixing, near_duplicates, quality_rules
from cardrisk.sources.workspace import ScratchSpace, materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped."""
    return quality_rules.keep_passing(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of them."""
    return line_dedup.strip_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster that shares 80% or more of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to weight sources 1, 2, 3 cyclically by word count."""
    return mixing.apply_mix(docs, jobs.build_cyclic_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the token IDs into pieces of 4,096-token sequences."""
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in a folder.

    Each result is written to the shared folder and read again, so a lost executor repeats part of
    one stage at most. Only the last result is kept.
    """
    docs = jobs.read_table(spark, sf_dir)
    previous_outputs = []
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line. The Spark config comes from the launcher."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="a new Parquet dataset for the pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
