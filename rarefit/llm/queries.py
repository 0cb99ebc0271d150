"""Predefined corpus jobs over a directory of Parquet tables: documents, labels, pages and embeddings."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.llm.language import LanguageIdentifier
from rarefit.llm.licenses import scan_licenses
from rarefit.llm.main_text import MainTextExtractor
from rarefit.llm.mixing import Mix, Source, Weights, mix_sources
from rarefit.llm.near_duplicates import NearDuplicates
from rarefit.llm.packing import (
    pack_pieces,
    tokenize_into_pieces,
    replace_ids_with_checksum,
)
from rarefit.llm.quality import FrequentLineFilter, text_statistics
from rarefit.llm.toxicity import ClassifierChain
from rarefit.llm.vector_duplicates import VectorDuplicates

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two labelled categories: spam (low quality), then toxic."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("spam"), "toxic"
    )
    return ClassifierChain.fit(
        read_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )


def standard_mix(documents: DataFrame) -> Mix:
    """Mix sources with weights cycling through 3, 1, 2, a budget of 150% of all words and at most two epochs."""

    def assign_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(documents, assign_weights, MIX_BUDGET_SHARE, MIX_EPOCHS)


def standard_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(
        replace_ids_with_checksum(
            tokenize_into_pieces(documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
        ),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities; ``kept`` is false for toxic documents."""
    scored = fit_toxicity(spark, data_dir).predict(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scored.selectExpr(
        "doc_id",
        "spam_probability",
        "toxic_probability",
        "is_toxic",
        "NOT is_toxic AS kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with a checksum of its token IDs and its position in a training sequence."""
    return standard_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` to measure accuracy."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    identifier = LanguageIdentifier.fit(documents.filter("NOT held_out"))
    return identifier.predict(documents).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the most restrictive terms among them."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return MainTextExtractor().extract(read_table(spark, data_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents; ``kept`` is true for the first document in each cluster."""
    return NearDuplicates().classes(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics; ``kept`` is false for short, repetitive or mostly boilerplate documents."""
    documents = read_table(spark, data_dir, "documents")
    with_stats = documents.select(
        "doc_id", "source", "text", F.inline(F.array(text_statistics(F.col("text"))))
    )
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        FrequentLineFilter()
        .remove(with_stats, host="source")
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            failed.alias("base_failed"),
            (~failed & ~F.col("depleted")).alias("kept"),
            *("n_removed_lines", "removed_share"),
        )
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.95."""
    return VectorDuplicates().components(read_table(spark, data_dir, "embeddings"))
