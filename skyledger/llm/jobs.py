"""Jobs that run each operator on a full table with production settings and return output that is easy to audit.

The input folder contains the Parquet tables ``documents``, ``pages``, ``embeddings``, ``benchmark``, ``conversations``
or ``chat_records``. Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import host_rules, mixing, search, sharding
from skyledger.llm.alignment import TokenAlignment
from skyledger.llm.bpe import BytePairCodec
from skyledger.llm.chat_layouts import with_canonical_turns, collect_turns
from skyledger.llm.chat_template import ChatTemplate
from skyledger.llm.decontamination import Benchmark
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.frames import read_table
from skyledger.llm.infilling import FillInMiddle
from skyledger.llm.jaccard import JaccardJoin
from skyledger.llm.quality import QualityClassifier
from skyledger.llm.token_store import TokenStore
from skyledger.operators.frames import pin_as_table
from skyledger.session import scratch_folder

SOURCE_MIX = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_copies=3)


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    return BytePairCodec.from_file(
        _vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard after scaling to ``shards + 1``."""
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digest_cols = [
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    ]
    documents = read_table(spark, folder, "documents").select(
        "doc_id", *digest_cols, F.lit("key").alias("law")
    )
    sharded_df = sharding.assign_shards(documents, shards, ties=["size", "text_crc32"])
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", shards + 1)
    )


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, the host-level result for its source, and whether it passes the rules."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    evaluated_df = host_rules.evaluate_rules(
        pin_as_table(host_rules.with_text_metrics(documents).drop("text"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    plan_df = mixing.plan_mix(
        pin_as_table(mixing.with_sizes(documents).drop("text")), SOURCE_MIX
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "pareto_rank",
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    ).components()


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    codec = load_multilingual_codec(tokenizer_dir)
    return codec.encode(
        read_table(spark, folder, "documents").select("doc_id", "text"), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset and checksum through the index."""
    documents = read_table(spark, folder, "documents")
    tokenizer_path = _vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    store = TokenStore.write(
        documents, output or scratch_folder(spark), tokenizer_path, end_id=0
    )
    return store.fetch(documents).select(
        "doc_id", "start", "n_tokens", F.crc32("payload").alias("ids_crc32")
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation in ``chat_records`` as training text with a loss mask, regardless of input layout."""
    return (
        ChatTemplate()
        .format(with_canonical_turns(read_table(spark, folder, "chat_records")))
        .drop("record", "turns")
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations stored as one row per turn, and compute digests of the parsed output."""
    conversations = collect_turns(read_table(spark, folder, "conversations"))
    return compute_chat_digests(
        conversations.select("conv_id", F.to_json(F.struct("turns")).alias("record"))
    )


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format each ``conv_id``'s JSON ``record``, parse it back, and hash the turns and the text used for the loss."""
    template = ChatTemplate()
    parsed_df = template.format(with_canonical_turns(records)).withColumns(
        {
            "turns": template.parse("formatted"),
            "trained": F.array_join(
                template.trained_texts("formatted", "loss_mask"), ""
            ),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def best_inner_products(
    spark: SparkSession, folder: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each id that is a multiple of ``query_every``."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a weakly supervised quality classifier and flag whether to keep it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return QualityClassifier.fit(documents).score(documents).drop("text")


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report its links' corpus-wide frequency."""
    tokenizer_paths = [
        _vocabulary_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    alignment = TokenAlignment(read_table(spark, folder, "documents"), *tokenizer_paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    digests_df = (
        alignment.groups(as_text=True)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    joined_df = digests_df.join(alignment.agreement(), "doc_id", "left").fillna(0)
    return joined_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: matched word count, spans and items."""
    overlaps = Benchmark(read_table(spark, folder, "benchmark")).overlaps(
        read_table(spark, folder, "documents")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split sizes, with output and restored text digests."""
    infilling = FillInMiddle()
    return infilling.transform(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


JOBS = (
    page_main_texts,
    document_shards,
    host_rule_verdicts,
    source_mix,
    similar_document_groups,
    bpe_round_trip,
    stored_token_ids,
    formatted_chats,
    formatted_conversations,
    best_inner_products,
    quality_scores,
    tokenizer_alignment,
    benchmark_overlaps,
    infilling_examples,
)
