"""From raw documents to training tokens, in stages that each work on what the one before kept.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last have the columns of
`docs`, whatever these are called. Between stages the documents are written to the shared folder, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import decode_bpe, encode_bpe
from marquee.llm.decontaminate import find_benchmark
from marquee.llm.quality import classify_quality
from marquee.llm.secrets import find_secrets, mask_secrets
from marquee.llm.simhash import near_duplicates
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

SHINGLE_WORDS, MAX_BITS = 3, 2  # near duplicates: words in a shingle, bits that may differ
BENCHMARK_WINDOW = 10           # words in a row that give away a benchmark item


def _packed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and all other columns in one, so that none clashes with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> list:
    return [packed[c] if c in ("doc_id", "text") else packed["others"][c].alias(c) for c in columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier takes for good text; it learns from the labelled ones among them.

    Empty texts are judged by the share of good labels. Without usable labels every document stays.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = classify_quality(_packed(docs), labels).where("predicted = 1")
    return judged.select(*_unpacked(judged, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, no doc_id being smallest.

    Every row counts as a document of its own, also where several have the same doc_id or none. The rows are
    saved with their numbers first, so that each keeps its number however often it is read.
    """
    numbered = write_version(_packed(docs).withColumn("row", F.monotonically_increasing_id()),
                             new_run_dir(spark, "numbered-documents"), "documents")
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text"), SHINGLE_WORDS, MAX_BITS)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    kept = numbered.join(first, "row", "left_semi")
    return kept.select(*_unpacked(kept, docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    clean = find_benchmark(_packed(docs), benchmark, BENCHMARK_WINDOW).where(F.size("hit_spans") == 0)
    return clean.select(*_unpacked(clean, docs.columns))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their text masked and `n_chars` brought up to date."""
    masked = mask_secrets(find_secrets(_packed(docs)))
    out = masked.select(*_unpacked(masked, docs.columns))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))
    return out


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as token ids: `token_ids`, `n_tokens`, and `intact` if decoding gives the text back.

    Columns of `docs` with one of these names give way to them.
    """
    packed = decode_bpe(encode_bpe(_packed(docs)))
    new = {"token_ids": F.col("token_ids"), "n_tokens": F.size("token_ids"),
           "intact": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")}
    kept = [c for c in docs.columns if c not in new]
    return packed.select(*_unpacked(packed, kept), *(column.alias(name) for name, column in new.items()))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns what the last one wrote."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, tables_dir), folder, name.replace(" ", "-"))
    return docs
