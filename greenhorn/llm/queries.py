"""Predefined queries. Each runs one operator on a full table in a data directory and summarizes the output with hashes.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
)

from greenhorn.llm.chat import ChatTemplate, format_conversations, read_conversations
from greenhorn.llm.documents import read_table
from greenhorn.llm.exact_dedup import duplicate_groups
from greenhorn.llm.jaccard import Similarity, near_duplicate_groups
from greenhorn.llm.licenses import labels_of, scan_licenses
from greenhorn.llm.manifest import Manifest, siblings_of
from greenhorn.llm.packing import pack_documents
from greenhorn.llm.pieces import PieceModel, encode_documents
from greenhorn.llm.quality import score_quality
from greenhorn.llm.search import search_documents
from greenhorn.llm.token_counts import count_tokens
from greenhorn.llm.tokenizer import TextTokenizer, resolve_vocabulary_path
from greenhorn.llm.toxicity import score_toxicity
from greenhorn.llm.url_filter import DEFAULT_PATTERNS, SiteRule, classify_urls
from greenhorn.llm.warc import read_archives, write_archives
from greenhorn.sources.scratch import Scratch

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count (including EOS) and hashes of its token IDs and decoded text."""
    model = PieceModel.load(resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return encode_documents(
        read_table(spark, data_dir, "documents"), model, add_end=True, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the largest ID in each group as kept."""
    return duplicate_groups(
        read_table(spark, data_dir, "documents"), Scratch(spark), keep="largest"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base quality metrics, keep flag and probability of being high quality."""
    scored_df = score_quality(read_table(spark, data_dir, "documents"), Scratch(spark))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each page's record."""
    archive_dir = Scratch(spark).folder("archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by at least 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, Scratch(spark), Similarity(words=4, percent=85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the site rules, falling back to the default patterns."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + DEFAULT_PATTERNS
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return sizes and hashes of each conversation's turns and loss text, as read back from its prefix tree."""
    template = ChatTemplate.load(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    prefix_trees = format_conversations(turns, template, Scratch(turns.sparkSession))
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return read_conversations(prefix_trees, template).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding out the labels of one of four folds."""
    return toxicity_verdicts(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def toxicity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the :func:`toxicity_scores` output for the given documents and labels."""
    scores = score_toxicity(
        docs, labels.filter(~_is_held_out()), Scratch(docs.sparkSession)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count and byte-level BPE token count, flagging those over 512 tokens."""
    tokenizer = TextTokenizer.load(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, Scratch(spark)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each document piece with a checksum of its token IDs."""
    return piece_checksums(read_table(spark, data_dir, "documents"), tokenizer_dir)


def piece_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the :func:`packed_pieces` output for the given documents."""
    tokenizer = TextTokenizer.load(
        resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    pieces = pack_documents(
        docs, tokenizer, Scratch(docs.sparkSession), end_id=END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def audit_digests(manifest_docs: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Verify each of ``candidate_docs`` against the manifest of ``manifest_docs`` and hash its inclusion proof."""
    scratch = Scratch(manifest_docs.sparkSession)
    proof_hash = sha2(siblings_of(col("witness")), 256).alias("proof_sha256")
    audited_df = Manifest.of(manifest_docs, scratch).audit(candidate_docs, scratch)
    return audited_df.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each item in the ``benchmark`` table."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return search_documents(docs, items, Scratch(spark))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, restrictiveness score and first and last ``BASE_NOTICES`` positions."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_findings
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(labels_of(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
