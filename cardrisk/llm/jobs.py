"""Jobs that run each operator on a directory of Parquet tables with production settings.

Outputs contain digests instead of texts and token ids, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cardrisk.llm import chat, line_dedup, mixing, packing, quality_model, quality_rules
from cardrisk.llm.columns import text_or_empty
from cardrisk.llm.encoding import Encoder, resolve_tokenizer_path
from cardrisk.llm.minhash import MinHashConfig
from cardrisk.llm.near_duplicates import find_near_duplicate_groups
from cardrisk.llm.pii import detect_pii
from cardrisk.llm.pii_examples import bootstrap_examples
from cardrisk.llm.pii_patterns import PII_KINDS
from cardrisk.llm.tagger import train_tagger
from cardrisk.sources.workspace import materialize

QUALITY_CUTOFF = 0.3
HELD_OUT_FOLDS = 5
NEAR_DUPLICATE_PERCENT = 85
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tree-based quality model with a 20% holdout, then score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    features = quality_model.with_features(read_table(spark, data_dir))
    features = features.select("doc_id", is_held_out.alias("held_out"), "features")
    features = materialize(features, "text-statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_model.train_quality_model(
        features.filter("NOT held_out").join(labels, "doc_id")
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    scored = quality_model.score_quality(features, model)
    return scored.select("doc_id", "held_out", "score", predicted)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of every conversation and render it as ChatML."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), MinHashConfig(NEAR_DUPLICATE_PERCENT)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and hash the remaining text."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    deduplicated = line_dedup.dedup_lines(documents, line_dedup.index_lines(documents))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 5
              AND doc_id < max(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and report each document's sampled word count."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = build_cyclic_mix_plan(read_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    return pack_into_pieces(read_table(spark, data_dir)).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII (emails, IPs, card and phone numbers) with patterns and a newly trained tagger."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    detections = detect_pii(documents, train_tagger(bootstrap_examples(documents)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the default quality rules."""
    base_rule_names = lit([rule.measure for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(read_table(spark, data_dir)).select(
        "doc_id",
        *quality_rules.REPORTED_COUNTS,
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def build_cyclic_mix_plan(documents: DataFrame) -> DataFrame:
    """Build a mix plan that assigns the repeating weights 1, 2, 3 to the sources in order."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    )


def pack_into_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids and their checksum."""
    encoder = Encoder(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), special_as_text=False
    )
    pieces = packing.explode_sequence_pieces(packing.pack_documents(documents, encoder))
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset", "copy"
    return pieces.select("doc_id", "start", "length", checksum, *position_cols, "ids")
