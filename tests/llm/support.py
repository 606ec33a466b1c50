"""Shared test data and helpers for the training-data operator tests."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from nearshelf.llm.pretokens import resolve_tokenizer_path
from nearshelf.llm.queries import RANKS_FILE, TOKENIZER_FILE

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip(
        "set TOKENIZER_DIR to the folder that holds the vocabulary files",
        allow_module_level=True,
    )

RANKS = resolve_tokenizer_path(RANKS_FILE)
TOKENIZER = resolve_tokenizer_path(TOKENIZER_FILE)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Synthetic edge cases for pre-tokenization, encoding and decoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "same text",
    "same text",
    "it's  we'll 've ''d I'M don't'sx '",
    "tabs\t\tand\r\nbreaks \u00a0x\u2003\u2003y\x1c\x85 ",
    "\ufeffnaïve café 日本語のテキスト 🙂👩\u200d👩\u200d👧 ١٢٣ ½ \x00\x7f",
    "before<|endoftext|>after <|endoftext|> 's<|endoftext|><|endoftext",
    "a" * 5000 + " " * 3000 + "=" * 2000,
    "a rather long text, número 7. " * 80_000,
]


def make_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame with sequential IDs starting at 0, unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *names):
    """Add columns that may collide with an operator's internal columns, plus two whose names need escaping."""
    extra_columns = [
        "document",
        "original",
        "text_hash",
        "_salt",
        "lowest",
        "count",
        "with.dot",
        "with`tick",
        *names,
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def collect_column_by_id(df, column):
    return dict(df.select("doc_id", column).collect())


def stored(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def words(seed, count):
    """Generate random words that, in practice, do not overlap between seeds."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def has_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPy", "Pandas", "Arrow"))
