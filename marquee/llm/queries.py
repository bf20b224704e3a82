"""The text jobs, each applied to the tables in a folder."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns
from marquee.llm.bpe import Spelling, decode_ids, default_ranks_path, encode_bpe, id_arrays, read_ranks
from marquee.llm.decontaminate import find_benchmark, hit_words
from marquee.llm.language_model import add_text_scores, learn_language_model
from marquee.llm.merkle import fold_proof, prove_rows, row_digest
from marquee.llm.prefix_trie import conversation_turns, prefix_trie
from marquee.llm.quality import classify_quality, held_out
from marquee.llm.repeats import remove_repeats
from marquee.llm.secrets import find_secrets
from marquee.llm.simhash import near_duplicates
from marquee.llm.token_edits import add_token_trees, count_after_edits, mask_personal_data
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.url_rules import SiteRule, judge_urls
from marquee.llm.vector_search import top_inner_products
from marquee.session import new_run_dir


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def _joined(items: Column | str, separator: str = ",") -> Column:
    return F.sha2(F.array_join(items, separator), 256)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document's fingerprint and the smallest id of its group."""
    groups = near_duplicates(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as tokens and back: token counts, and digests of the ids and of the decoded text."""
    encoded = encode_bpe(_read(spark, tables_dir, "documents", "doc_id", "text")).drop("text")
    path, digits = default_ranks_path(), []

    def digests(batch: pa.RecordBatch) -> list[pa.Array]:
        if not digits:
            digits.append(Spelling({i: b"%d " % i for i in range(len(read_ranks(path)))}))
        ids = id_arrays(batch)
        written = (digits[0].write(i)[:-1] for i in ids), (decode_ids(i, path) for i in ids)
        return [pa.array([hashlib.sha256(text).hexdigest() for text in texts]) for texts in written]

    return add_columns(encoded, "ids_sha256 string, decoded_sha256 string", digests).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones outside the held-out third."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    scored = classify_quality(docs, _read(spark, tables_dir, "labels", "doc_id", "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in a benchmark item, and in which items."""
    found = find_benchmark(_read(spark, tables_dir, "documents", "doc_id", "text"),
                           _read(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"),
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        _joined("item_ids").alias("items_sha256"), (hit_words() > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets stand in every document: counts by kind, a digest of the certain ones, and all spans."""
    found = find_secrets(_read(spark, tables_dir, "documents", "doc_id", "text")).drop("text")
    basic = ["assign", "access", "hex"]

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        _joined(listed(F.filter("secrets", lambda s: s["kind"].isin(basic)))).alias("base_sha256"),
                        F.array_join(listed(F.col("secrets")), ",").alias("spans"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: where each one's ids start, how many, and a checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_read(spark, tables_dir, "documents", "doc_id", "text"), path)

    def checksums(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in id_arrays(batch)], pa.int64())]

    return add_columns(read_token_files(spark, path), "ids_crc32 bigint", checksums).select(
        "doc_id", "start", F.size("token_ids").cast("bigint").alias("n_tokens"), "ids_crc32")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors to every fiftieth one, with exact scores."""
    embeddings = _read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return top_inner_products(embeddings, F.col("vec_id") % 50 == 0, k=5)


SITE_RULES = [
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that says so."""
    judged = judge_urls(_read(spark, tables_dir, "pages", "page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def masking_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What masking personal data does to the token count of every document."""
    docs = mask_personal_data(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return count_after_edits(add_token_trees(docs)).select(
        "doc_id", F.size("edits").cast("bigint").alias("n_edits"), "n_tokens", "n_tokens_edited")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that stand anywhere else."""
    kept = remove_repeats(_read(spark, tables_dir, "documents", "doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proof of every document in a tree of hashes, tried on documents of which some were tampered with.

    About a seventh of the documents pretend to be one character longer than they are; their proofs must fail.
    """
    docs = _read(spark, tables_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(tampered, leaf(F.col("n_chars") + 1)).alias("tampered"))
    proved = prove_rows(leaves, tree="lang", order="doc_id").withColumn(
        "folded_root", fold_proof(F.coalesce("tampered", "leaf"), F.col("proof")))
    siblings = F.transform("proof", lambda s: F.coalesce(s["left"], s["right"], F.lit("")))
    return proved.select("doc_id", "leaf", "subroot", "root", _joined(siblings, "").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


BRANCHES = 5    # conversations that begin with the same turns
BRANCH_AT = 9   # fewer turns than this are taken over


def shared_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much text conversations share when several branch off from the same first turns.

    Of every five conversations, the later ones take over up to eight turns from the first before they go on with
    their own, as in trees of answers to one prompt.
    """
    own = conversation_turns(_read(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"))
    firsts = own.select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, BRANCH_AT - 1).alias("first_turns"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % BRANCH_AT).cast("int")
    both = own.join(firsts, F.col("conv_id") - F.col("conv_id") % BRANCHES == F.col("first_id"), "left")
    branched = both.select("conv_id", F.concat(
        F.coalesce(F.slice("first_turns", 1, taken), F.slice("turns", 1, 0)),
        F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))
    nodes = prefix_trie(branched).withColumnRenamed("saved", "saved_tokens")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        "ends_sha256")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds every document, learnt from all but a seventh of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _read(spark, tables_dir, "documents", "doc_id", "text").withColumn("held_out", held)
    model = learn_language_model(docs.where("not held_out"))
    return add_text_scores(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")
