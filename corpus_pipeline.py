"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Both classifiers are
trained on the labelled tables in ``sf_dir``. All stages except the last return the documents table's columns and
drop any others. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rarefit.llm.language import LanguageIdentifier
from rarefit.llm.near_duplicates import NearDuplicates
from rarefit.llm.queries import fit_toxicity, read_table, standard_layout, standard_mix
from rarefit.session import build_session
from rarefit.sources.folders import list_names, new_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, including null texts and texts with no letters."""
    identifier = LanguageIdentifier.fit(read_table(spark, sf_dir, "documents"))
    return identifier.keep_identified(docs.select(*DOCUMENT_COLUMNS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null and empty texts are kept."""
    return fit_toxicity(spark, sf_dir).drop_flagged(
        docs.select(*DOCUMENT_COLUMNS), "toxic"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster and one row per id. Texts with no words are all kept."""
    return NearDuplicates().drop(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the data mixture. Texts with no words are dropped."""
    return standard_mix(docs.select(*DOCUMENT_COLUMNS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. A document sampled twice is packed twice."""
    return standard_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the final stage's output.

    Each output is written as Parquet under ``out_dir`` (default: a new shared folder) and read by the next stage.
    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = out_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = list_names(spark, f"{output_root}/{name}")
        if not attempts or "_SUCCESS" not in list_names(
            spark, f"{output_root}/{name}/{attempts[-1]}"
        ):
            attempts.append(f"attempt-{len(attempts):04}")
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_root}/{name}/{attempts[-1]}"
            )
        docs = spark.read.parquet(f"{output_root}/{name}/{attempts[-1]}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for every stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.out)
