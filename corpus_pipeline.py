"""From raw documents to token ids for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. All stages but the last only filter rows and preserve the
input schema, including extra columns of any name. Empty input produces empty output. Texts are
never truncated, regardless of length.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm.decontamination import (
    split_questions_and_answers,
    keep_uncontaminated,
)
from tierhouse.llm.language_id import fit_language_model, keep_identified
from tierhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tierhouse.llm.quality_rules import filter_by_quality, learn_quality_rules
from tierhouse.llm.queries import load_default_piece_model
from tierhouse.llm.sentence_pieces import with_token_ids
from tierhouse.llm.tables import read_table, with_label
from tierhouse.llm.text_statistics import with_statistics
from tierhouse.session import build_session
from tierhouse.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including null texts and those without letters.

    The model is trained on documents that have a ``lang`` label; the rest are only classified.
    """
    return keep_identified(docs, fit_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or rejected by rules learned from the labels.

    Null and empty texts count as short. Without labelled documents, only the base rules apply.
    """
    labels_df = read_table(spark, sf_dir, "labels")
    training_df = with_statistics(
        with_label(docs.select("doc_id", "text"), labels_df, "quality")
    )
    return filter_by_quality(docs, learn_quality_rules(training_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact or near duplicates.

    Identical rows are also deduplicated. Rows with a null id or no words are ungrouped and kept.
    """
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item; null and empty texts are kept."""
    items_df = split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return keep_uncontaminated(docs, items_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids; null and empty texts yield no tokens."""
    return with_token_ids(docs, load_default_piece_model()).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
