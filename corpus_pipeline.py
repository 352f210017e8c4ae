"""Cleaning of a document corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the stage before
kept, and the folder of the other tables; ``run`` applies them to the ``documents`` table and saves
each result, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import decontamination, line_dedup, pieces, simhash, toxicity
from cirrus.llm.queries import table, tokenizer_file
from cirrus.llm.shared import saved

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't find toxic."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs, model, score_col="__toxic")
    return scored.filter(F.col("__toxic") < TOXIC).select(*[f"`{c}`" for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that are equal or similar to an earlier one."""
    return counted(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return simhash.keep_first(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    return counted(decontamination.remove_passages(docs, table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their pieces, the training input, and whether these decode to the same text."""
    path = tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_texts(docs, path, decoded_again=True).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


def counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the texts after a stage that cuts them."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
