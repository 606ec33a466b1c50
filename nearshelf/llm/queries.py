"""Predefined queries, each applying one operator to a full table in a data directory and returning the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from nearshelf.llm import (
    bpe,
    filter_audit,
    jaccard_join,
    language_id,
    line_dedup,
    minhash_dedup,
    packing,
    secret_scan,
    segment_search,
    text_filters,
    token_counts,
    tool_calls,
)
from nearshelf.llm.batches import sanitize_text
from nearshelf.llm.learned_partitions import LearnedIndex
from nearshelf.llm.pretokens import resolve_tokenizer_path
from nearshelf.llm.vector_codes import Codebooks
from nearshelf.operators.joins import lookup_join
from nearshelf.sources.storage import checkpoint

# The same vocabulary in two formats, and the token id that terminates each document in a training sequence.
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(RANKS_FILE)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the maximum sequence length."""
    with_token_counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return with_token_counts.select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > packing.MAX_SEQUENCE_TOKENS).alias("over_limit"),
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its placement in a training sequence."""
    chunks = packing.tokenize_and_chunk(
        documents, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).placements


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for every 50th embedding, reporting probe count and measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = LearnedIndex.build(embeddings)
    queries = embeddings.where("vec_id % 50 = 0")
    n_probe, recall = index.probes_for_recall(queries, k=5)
    search_stats = {
        "n_probe": n_probe,
        "n_partitions": index.router.partitions,
        "measured_recall": recall,
    }
    return index.search(queries, 5, n_probe).withColumns(
        {name: lit(value) for name, value in search_stats.items()}
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten inner products for every 100th embedding, with components quantised in steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised = embeddings.withColumn(
        "embedding", segment_search.quantise(col("embedding"), 1024)
    )
    return segment_search.find_top_k_inner_products(
        quantised.where("vec_id % 100 = 0"), quantised, k=10
    )


def held_out() -> Column:
    """Return a predicate selecting the quarter of documents held out from training the language ID model."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the document was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents, language_id.fit_language_model(documents.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from each document and report which lines were removed."""
    cleaned = line_dedup.remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component."""
    return jaccard_join.find_near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as canonical JSON records, assuming the assistants have no tools."""
    return tool_calls.format_chats(
        read_table(spark, data_dir, "conversations"), tools={}
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each finite embedding as eight codes, with its quantisation error and the total error for its label."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = Codebooks.train(embeddings)
    encoded = checkpoint(codebooks.encode(embeddings).drop("embedding"))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def minhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component based on word bigrams, and whether the document is kept."""
    return minhash_dedup.find_minhash_components(
        read_table(spark, data_dir, "documents"), words=2
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each of the five text filters removes at each step of every filter ordering."""
    filter_results = text_filters.evaluate_quality_filters(
        read_table(spark, data_dir, "documents")
    )
    labelled = text_filters.with_labels(
        filter_results, read_table(spark, data_dir, "labels")
    )
    return filter_audit.audit_filters(
        labelled, text_filters.FILTERS, labels=text_filters.LABELS
    )
