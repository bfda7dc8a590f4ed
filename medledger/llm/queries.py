"""Jobs that apply the operators of ``medledger.llm`` to whole tables of a folder.

Each takes a Spark session and the folder that holds ``documents.parquet`` and the other
tables, and returns one row per document (or page) with figures and digests that let two
runs be compared without moving the texts.  Vocabulary files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import bpe, decontaminate, language_model, quality, repeats, secrets, simhash, templates, token_counts, toxicity, warc
from medledger.sources.storage import new_work_dir

#: Tokens that fit in one training sequence.
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with a word-level BPE and decode it again."""
    coded = bpe.encode(_table(spark, source_dir, "documents"), _vocabulary("word_bpe_49k.json"), decoded=True)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, and all spans as ``kind:start:end``."""
    found = secrets.scan(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS),
        F.sha2(_listed(_of_kinds(*secrets.PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def token_counts_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    documents = _table(spark, source_dir, "documents")
    return token_counts.count_tokens(documents, _vocabulary("piece_bpe_32k.model"), CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training to measure it."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = _table(spark, source_dir, "labels").where(~held_out)
    scored = toxicity.score(documents, toxicity.learn(documents, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.passages").alias("passages"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they are from."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    leaks = decontaminate.find_passages(documents, _table(spark, source_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, up to 4 bits apart)."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), distance=4, shingle_words=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is worth training on."""
    return quality.judge(_table(spark, source_dir, "documents"))


def line_deduplication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of the text that is left."""
    documents = _table(spark, source_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines")
    )
    left = templates.drop_recurring_lines(documents, count="n_dropped")
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def web_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back, repeated payloads stored once."""
    pages = _table(spark, source_dir, "pages")
    folder = new_work_dir(spark, "warc") + "/archives"
    warc.write_archives(warc.records(pages), folder)
    found = warc.payload_digests(warc.read_archives(spark, folder))
    kind = pages.schema["page_id"].dataType
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def repeated_string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when all 200-byte strings that occur elsewhere are removed."""
    cut = repeats.remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the ids is held out of what the model learns from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = language_model.score(_table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
