"""Jobs over the corpus tables: each reads whole tables from a folder and reports on every document.

Long results of the operators (ids, spans, texts) are given as SHA-256 digests, so that runs can be
compared without keeping them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import (decontamination, disclosure, licences, line_dedup, phrases, pieces, repeats, simhash, token_counts, toxicity,
                        url_filters)

CONTEXT_TOKENS = 1024
PHRASES = 2000  # of each language
URL_RULES = [
    url_filters.Rule("allow", "org", "/"),
    url_filters.Rule("block", "example.org", "/es/"),
    url_filters.Rule("block", "example.org", "/en/1"),
    url_filters.Rule("allow", "com", "/fr/"),
    url_filters.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items."""
    found = decontamination.find_passages(texts(spark, tables_dir), table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x.e - x.s)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt without the fifth of the ids that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = texts(spark, tables_dir)
    model = toxicity.train(documents.filter(~held_out), table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(texts(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of each document, and the text that they decode to."""
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(texts(spark, tables_dir), path).drop("text")
    return pieces.decode_ids(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def context_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and whether it is longer than the context."""
    documents = texts(spark, tables_dir).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    labels = lambda *found: F.array_join(F.array_sort(F.array_distinct(F.concat(*found))), ",")
    return licences.find_licences(texts(spark, tables_dir)).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "notices.label").alias("labels"), "score",
        "notices")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that repeat a passage of a smaller one."""
    cut = repeats.remove_repeats(texts(spark, tables_dir))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x.end - x.start)
    return cut.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with the first line like it, and whether it is kept."""
    return line_dedup.group_lines(texts(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document, and the words that reveal it."""
    found = disclosure.find_disclosures(texts(spark, tables_dir))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda *spans: F.array_join(F.concat(*[F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
                                                    for s in spans]), ",")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(joined("personal"), 256).alias("base_sha256"), joined("personal", "revealing").alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = phrases.collocations(table(spark, tables_dir, "documents"))
    return phrases.top_per_language(found, PHRASES).select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of each page is allowed, by rule or by the template of its path."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, URL_RULES).drop("url")
