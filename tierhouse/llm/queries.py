"""Named queries that apply each operator to a full input table with production settings.

Each query takes a Spark session and the directory containing the tables described in
:mod:`tierhouse.llm.tables`.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm.decontamination import (
    split_questions_and_answers,
    detect_contamination,
)
from tierhouse.llm.language_id import fit_language_model, with_language
from tierhouse.llm.near_duplicates import find_near_duplicate_groups
from tierhouse.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from tierhouse.llm.quality_rules import learn_quality_rules, with_quality_verdict
from tierhouse.llm.sentence_labels import derive_sentence_labels
from tierhouse.llm.sentence_pieces import PieceModel, load_piece_model, with_token_ids
from tierhouse.llm.tables import in_fold, read_table, with_label
from tierhouse.llm.text_statistics import with_statistics
from tierhouse.llm.toxicity import fit_toxicity_model, with_toxicity
from tierhouse.llm.url_filters import UrlRule, label_page_quality, classify_urls
from tierhouse.llm.warc import WarcCollection, build_payload_report
from tierhouse.sources.scratch import materialize, create_session_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, verdict and the learned rule that rejected it, if any."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    statistics = materialize(with_statistics(docs).drop("text"))
    labelled = with_label(statistics, read_table(spark, sf_dir, "labels"), "quality")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = with_quality_verdict(statistics, learn_quality_rules(labelled))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_token_ids(docs, load_default_piece_model()).drop("text")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by ``URL_RULES`` or its host's page quality."""
    pages = read_table(spark, sf_dir, "pages")
    return classify_urls(pages, label_page_quality(pages), URL_RULES)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.75, five-word shingles)."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return with_language(texts, model).drop("text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity, with 20% ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    labelled = with_label(
        texts, read_table(spark, sf_dir, "labels").filter(~held_out), "toxic"
    )
    return with_toxicity(
        texts, fit_toxicity_model(derive_sentence_labels(labelled))
    ).drop("text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items leaked by each document."""
    items = split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return detect_contamination(read_table(spark, sf_dir, "documents"), items)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, and read each back through the capture index."""
    pages = read_table(spark, sf_dir, "pages")
    collection = WarcCollection(spark, create_session_folder(spark, "warc"))
    collection.write(pages)
    return build_payload_report(collection, pages)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood under a masked model fit on the whole corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_pseudo_likelihood(docs, fit_masked_model(docs)).drop("text")


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load ``PIECE_MODEL_FILE`` from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement in ``sql/`` that independently computes a query's expected result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
