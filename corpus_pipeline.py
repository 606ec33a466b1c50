"""Pipeline from raw documents to training sequences. Each of the five stages writes Parquet for the next to read.

Every stage accepts full texts of any length and returns an empty table for empty input. All stages
except the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    isnotnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from nearshelf.llm import jaccard_join, language_id, line_dedup, packing, secret_scan
from nearshelf.llm.batches import small_batches, configure_small_batches
from nearshelf.llm.pretokens import resolve_tokenizer_path
from nearshelf.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, held_out, read_table
from nearshelf.sources.storage import is_file, list_dir, new_scratch_dir


def _apply_text_edits(edited_df: DataFrame) -> DataFrame:
    """Return each ``original`` row with the edited ``text`` and, if present, an updated ``n_chars``."""
    columns = edited_df.select("original.*").columns
    document = col("original").withField("text", col("text"))
    if "n_chars" in columns:
        document = document.withField(
            "n_chars",
            expr("IF(text <=> original.text, original.n_chars, length(text))"),
        )
    return edited_df.select(document.alias("document")).select("document.*")


def _prepare_for_editing(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("original"), "doc_id", "text")


def _restore_private_key_headers(cleaned_df: DataFrame) -> DataFrame:
    """Restore removed private key header lines, without which the secret scan would miss the key body."""
    header_pattern = secret_scan.PRIVATE_KEY_HEADER
    needs_restore = (size("removed_lines") > 0) & col("original.text").rlike(
        header_pattern
    )
    lines_df = cleaned_df.withColumn(
        "lines", when(needs_restore, split("original.text", "\n"))
    )
    removed_indices = F.filter(
        "removed_lines", lambda i: ~col("lines")[i].rlike(header_pattern)
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    restored_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return lines_df.withColumn(
        "text", when(isnotnull("lines"), restored_text).otherwise(col("text"))
    )


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the corpus labels and drop documents that match no known language.

    Texts that are null, empty or contain no letters are dropped. If no row has a label, all rows are
    dropped. A row's label and id may be null. Duplicate rows are kept or dropped together.
    """
    configure_small_batches(spark)
    return language_id.filter_by_language_confidence(
        docs, language_id.fit_language_model(docs.where(~held_out()))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank as a result.

    Private key headers are always preserved so that the secret scan can still detect the key.
    Null and empty texts are unchanged. Rows with the same id and text count as one document, and
    null ids sort first.
    """
    cleaned_df = line_dedup.remove_repeated_runs(_prepare_for_editing(docs))
    return _apply_text_edits(
        _restore_private_key_headers(
            cleaned_df.where((size("removed_lines") == 0) | col("text").rlike(r"\S"))
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates, comparing both edited and original texts.

    Texts with no words, including null texts, are always kept. Rows with the same id and text are
    kept or dropped together, and null ids sort last.
    """
    configure_small_batches(spark)
    return jaccard_join.drop_edited_near_duplicates(
        docs, read_table(spark, sf_dir, "documents")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. All rows are kept and scanned independently; text may be null or empty."""
    return _apply_text_edits(secret_scan.redact_secrets(_prepare_for_editing(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, recording the documents, chunks and offsets in each.

    A null or empty text yields only the EOS token. All rows are packed, including duplicates and null ids.
    """
    configure_small_batches(spark)
    return packing.build_training_sequences(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def _count_completed_stages(spark: SparkSession, folder: str) -> int:
    """Return the number of stages completed in ``folder``. Spark writes ``_SUCCESS`` only after a full write."""
    for stage_number, (name, _) in reversed(list(enumerate(STAGES, 1))):
        if is_file(spark, f"{folder}/{name}/_SUCCESS"):
            return stage_number
    raise FileNotFoundError(f"{folder} holds no finished stage")


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage writes to its own subdirectory of ``out_dir``, which defaults to a new shared scratch
    directory. Existing output is never overwritten: a name conflict raises before any stage runs.
    ``resume_from`` is the ``out_dir`` of an interrupted run on the same documents; the pipeline then
    resumes after that run's last completed stage.
    """
    out_dir = out_dir or new_scratch_dir(spark)
    num_completed = _count_completed_stages(spark, resume_from) if resume_from else 0
    pending_stages = STAGES[num_completed:]
    existing_names = list_dir(spark, out_dir)
    if conflicts := [name for name, _ in pending_stages if name in existing_names]:
        raise FileExistsError(
            f"{out_dir} already holds {', '.join(conflicts)}; choose another output folder"
        )

    if num_completed:
        docs = spark.read.parquet(f"{resume_from}/{STAGES[num_completed - 1][0]}")
    else:
        docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in pending_stages:
            stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
            docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
