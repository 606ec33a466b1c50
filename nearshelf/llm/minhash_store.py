"""Persisted bottom-k sketches for incrementally deduplicating new documents against an existing corpus.

A new document is dropped if a path of matches connects it to a corpus document. The first corpus document
on such a path directly matches a new one, so their sketches share most of their hashes. Therefore, only
corpus documents that share enough hashes with the batch as a whole need to be shingled again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, xxhash64

from nearshelf.llm.bottom_k import SketchConfig
from nearshelf.llm.minhash_dedup import (
    MIN_JACCARD_PERCENT,
    FALSE_NEGATIVE_RATE,
    SHINGLE_WORDS,
    SKETCH_SIZE,
    compute_document_sketches,
    deduplicate_by_cost,
)
from nearshelf.llm.relational import join_lookup
from nearshelf.sources.storage import checkpoint

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SETTINGS_SCHEMA = "words int, sketch_size int"


@dataclass(frozen=True)
class CorpusSketches:
    """The output of ``compute_document_sketches`` for a corpus (``rows``) and the settings used to compute it."""

    rows: DataFrame
    words: int
    sketch_size: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        words: int = SHINGLE_WORDS,
        sketch_size: int = SKETCH_SIZE,
    ) -> CorpusSketches:
        return cls(
            compute_document_sketches(documents, words, sketch_size), words, sketch_size
        )

    def save(self, path: str) -> None:
        """Write the sketches to a new directory. Settings are written last so a partial write cannot be loaded."""
        self.rows.write.parquet(f"{path}/sketches")
        settings = self.rows.sparkSession.createDataFrame(
            [(self.words, self.sketch_size)], _SETTINGS_SCHEMA
        )
        settings.coalesce(1).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> CorpusSketches:
        """Load sketches from one or more directories, e.g. one per batch. Raise ``ValueError`` if settings differ."""
        settings = (
            spark.read.parquet(*(f"{path}/settings" for path in paths))
            .distinct()
            .take(2)
        )
        if len(settings) != 1:
            raise ValueError(
                f"sketches that were made in different ways cannot be compared: {settings}"
            )
        return cls(
            spark.read.parquet(*(f"{path}/sketches" for path in paths)), *settings[0]
        )

    def near(
        self,
        batch: DataFrame,
        percent: int = MIN_JACCARD_PERCENT,
        miss_rate: float = FALSE_NEGATIVE_RATE,
    ) -> DataFrame:
        """Return ``doc_id`` and ``text_hash`` of the corpus documents that may match a document in ``batch``.

        Overlap is counted per corpus document rather than per pair, so frequent hashes cost no more than rare ones.
        """
        min_overlap = SketchConfig.of(
            self.sketch_size, percent, miss_rate
        ).least_overlap("size")
        batch_hashes = compute_document_sketches(
            batch, self.words, self.sketch_size
        ).selectExpr("explode(sketch) AS value")
        corpus_hashes = self.rows.selectExpr(
            *_DOCUMENT_KEY, "size", "explode(sketch) AS value"
        )
        overlaps = (
            join_lookup(corpus_hashes, batch_hashes.distinct(), ["value"], "inner")
            .groupBy(*_DOCUMENT_KEY, "size")
            .count()
        )
        return overlaps.where(col("count") >= min_overlap).select(*_DOCUMENT_KEY)

    def novel_documents(
        self,
        batch: DataFrame,
        corpus: DataFrame,
        percent: int = MIN_JACCARD_PERCENT,
        miss_rate: float = FALSE_NEGATIVE_RATE,
    ) -> DataFrame:
        """Return the rows of ``batch`` left after deduplicating it together with ``corpus``, which takes precedence.

        ``corpus`` holds the sketched texts and is scanned once to verify matches on full shingle sets. Corpus
        texts that have no sketch, or have changed since they were sketched, are ignored.

        All columns are preserved regardless of name. Texts can be any length; those that are null or have no words
        are always kept. Among duplicates within the batch, the smallest id is kept and null ids rank last. Rows with
        the same id and text are kept or dropped together, and dropped if already in the corpus. Either input may be empty.
        """
        texts = corpus.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        corpus_candidates = join_lookup(
            texts, self.near(batch, percent, miss_rate), _DOCUMENT_KEY, "inner"
        ).select("doc_id", "text")
        new_documents = batch.select(struct("*").alias("row"), "doc_id", "text")
        combined = new_documents.unionByName(
            checkpoint(corpus_candidates), allowMissingColumns=True
        )
        deduplicated = deduplicate_by_cost(
            combined, isnotnull("row"), self.words, percent, self.sketch_size, miss_rate
        )
        return deduplicated.where("row IS NOT NULL").select("row.*")
