"""Jobs of the corpus operators: read the tables of a folder, apply one operator
with its production settings, return its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import fingerprints, leaks, mixing, near_copies, pages, passages, pieces, quality, secrets, sharding, urls
from reviewlake.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every
    document, sources weighing 3, 1, 2 in turn."""
    return mixing.mix_sources(_read(spark, tables_dir, "documents"))[1]


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, with equal
    texts in the same shard."""
    placed = sharding.shard_documents(_read(spark, tables_dir, "documents"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents"))
    kinds = F.array(*[F.lit(r.kind) for r in secrets.RULES])
    told = F.coalesce(F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","), F.lit(""))
    number = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    return (found.withColumn("spans", F.coalesce("spans", F.from_json(F.lit("[]"), found.schema["spans"].dataType)))
            .select("doc_id", *[number(i).alias(f"n_{r.kind}") for i, r in enumerate(secrets.RULES)],
                    F.sha2(told, 256).alias("base_sha256"), told.alias("spans")))


#: The site list of allowed and blocked sections.
URL_RULES = [
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
]


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict: by the longest matching rule of the
    site list, or else by its path template."""
    return urls.judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near-copies of each other, at a similarity of 0.85."""
    return near_copies.near_copies(_read(spark, tables_dir, "documents"), percent=85)


#: Documents scored below this are of low quality.
LEAST_QUALITY = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_voters(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.Voters:
    """Voters from the quality labels that are not held out."""
    labels = _read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return quality.fit_voters(docs, labels.select("doc_id", F.col("quality").alias("label")))


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by the votes of the nearest labelled texts."""
    docs = _read(spark, tables_dir, "documents")
    scored = quality.score_documents(docs, quality_voters(spark, docs, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the documents."""
    return leaks.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(_read(spark, tables_dir, "documents"))


def run_compare_with_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it stays to that of a text of
    which the second half was replaced."""
    return fingerprints.compare_with_edits(_read(spark, tables_dir, "documents"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return pages.main_text(_read(spark, tables_dir, "pages"))


def run_encode_texts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The number of token ids of every document, with digests of the ids and of the text
    they stand for. ``vocabulary`` is a sentencepiece model file; by default the one in
    the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = pieces.read_vocabulary(path)
    encoded = pieces.encode_texts(_read(spark, tables_dir, "documents").select("doc_id", "text"), known).drop("text")
    return pieces.decode_texts(encoded, known).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "checked")
