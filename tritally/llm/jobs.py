"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a table."""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.llm import markup
from tritally.llm.conversations import ConversationRepair
from tritally.llm.divergence import audit_sources
from tritally.llm.exact_dedup import find_exact_duplicates
from tritally.llm.jaccard_join import JaccardJoin
from tritally.llm.language_id import identify_languages
from tritally.llm.language_model import TextModel
from tritally.llm.line_dedup import drop_repeated_lines
from tritally.llm.mixing import temperature_mixture
from tritally.llm.nearest_neighbors import calibrated_search
from tritally.llm.packing import pack_documents
from tritally.llm.quality import score_quality
from tritally.llm.repeats import remove_duplicate_substrings
from tritally.llm.surrogates import replace_personal_data
from tritally.llm.tables import read_table
from tritally.llm.warc import read_warc, write_warc
from tritally.sources.scratch import new_scratch_path


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by co-training, starting from the labeled documents."""
    line_count = F.regexp_count("text", F.lit("\n")) + 1
    metadata = ["source", "lang", "n_chars", line_count, F.col("n_chars") / line_count]
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, metadata)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a corpus-sized sample that rebalances the sources, with at most four epochs of each."""
    return temperature_mixture(read_table(spark, data_dir, "documents"), min_gain=0.75)


def nearest_neighbors(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return calibrated_search(vectors, vectors.filter("vec_id % 50 = 0"), k)


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum.

    A sequence also holds at most 256 documents, so texts under 8 tokens leave it partly empty.
    """
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, tokenizer_path or default_tokenizer(), digest=F.crc32)
    return chunks.withColumnRenamed("token_ids", "ids_crc32")


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back, verify and list the records."""
    output = output or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return read_warc(spark, output, max_header_bytes=math.inf).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on the documents.
    Pages use their URL and the language declared in their markup as additional signals; documents
    use ``source`` and ``lang`` instead.
    """
    docs = read_table(spark, data_dir, "documents")
    html = F.col("html")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        markup.extract_visible_text(html).alias("text"),
        markup.extract_language_tag(html).alias("lang"),
        F.col("url").alias("source"),
    )
    texts = docs.select("doc_id", "text", "lang", "source")
    return identify_languages(
        texts.unionByName(pages, allowMissingColumns=True),
        TextModel.fit(docs),
        address=F.col("source"),
        declared=F.col("lang"),
        keys=["doc_id", "page_id"],
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Replace PII and secrets in every document with realistic surrogate values.

    If ``key`` is omitted, it is derived from all original texts, so the result is reproducible for
    the same corpus. Pass an explicit key to keep surrogates stable as the corpus changes.
    """
    docs = read_table(spark, data_dir, "documents")
    if key is None:
        hash_sums = (
            F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(38)"))
            for seed in range(2)
        )
        key = repr(tuple(docs.agg(*hash_sums).first()))
    return replace_personal_data(docs, key)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at 5-gram Jaccard >= 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes_with_links()


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make roles alternate."""
    return ConversationRepair(read_table(spark, data_dir, "conversations")).turns()


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergence per language, and each source's most distinctive terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least ten documents.

    Returns each document's total and dropped line counts and a digest of its remaining text.
    """
    docs = read_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs, min_documents=10, keep_first=False).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
