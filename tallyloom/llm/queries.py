"""Queries that run the LLM operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html), ``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text). Each query
returns checksums in place of large outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
)

from tallyloom.frames import small_table
from tallyloom.llm import (
    bpe,
    exact_dedup,
    mixing,
    packing,
    pii,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from tallyloom.llm.checksums import compute_id_list_digests
from tallyloom.llm.documents import limit_arrow_batch_size, text_or_empty
from tallyloom.llm.embedding_dedup import find_embedding_duplicates
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.pii_examples import generate_synthetic_examples
from tallyloom.llm.pii_rules import RULE_BASED_KINDS
from tallyloom.llm.prefix_trie import PrefixTrie, build_prefix_trie
from tallyloom.llm.spelling import group_variants, extract_words
from tallyloom.llm.tokens import Vocabulary
from tallyloom.sources.tables import read_table
from tallyloom.storage import resolve_output_folder

__all__ = [
    "archived_pages",
    "conversation_prefixes",
    "document_shards",
    "document_tokens",
    "embedding_near_copies",
    "exact_copies",
    "packed_pieces",
    "personal_data_spans",
    "source_mix",
    "spelling_variants",
    "text_near_copies",
    "toxicity_scores",
    "url_verdicts",
]

NUM_SHARDS = 16
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
SHORTEST_WORD, FEWEST_OCCURRENCES = 5, 3


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    docs = read_table(spark, data_dir, "documents")
    size = sharding.line_bytes("text")
    sharded = sharding.assign_shards(
        docs, NUM_SHARDS, size, group=text_or_empty("text")
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL; unmatched pages are allowed."""
    rules = small_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label_column="label"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def text_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts, keeping the document with the largest id."""
    dedup_results = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for a mix the same size as the corpus."""
    return plan_training_mix(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive, then read it back and return each record's metadata."""
    folder = resolve_output_folder(spark, output_dir, "archived_pages")
    records = warc.read_records(
        warc.write_archive(read_table(spark, data_dir, "pages"), folder), folder
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document for toxicity, flagging the third held out from :func:`train_production_toxicity_model`.

    If ``model_dir`` is given, load the saved model instead of training a new one.
    """
    model = (
        toxicity.ToxicityModel.load(spark, model_dir)
        if model_dir
        else train_production_toxicity_model(spark, data_dir)
    )
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Detect PII spans in each document. The checksum covers only rule-based spans.

    Each rule-based kind has a count column; ``n_spans`` counts all spans and ``n_secrets`` counts keys and passwords.
    If ``model_dir`` is given, load the saved model instead of training a new one.
    """
    docs = read_table(spark, data_dir, "documents")
    model = (
        pii.SpanModel.load(spark, model_dir)
        if model_dir
        else pii.train_span_model(generate_synthetic_examples(docs))
    )
    detections = pii.detect_pii(docs, model)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.size(filter_spans("secret")).cast("bigint").alias("n_secrets"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it and how much text that saves."""
    return describe_trie(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE encoding and decoding."""
    limit_arrow_batch_size(spark)
    vocabulary = bpe.ByteBpe.from_file(BYTE_VOCABULARY_FILE)
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to a word at edit distance 1 that is at least twice as frequent, if any."""
    words = extract_words(read_table(spark, data_dir, "documents"), SHORTEST_WORD)
    return group_variants(words, shortest=SHORTEST_WORD, fewest=FEWEST_OCCURRENCES)


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a checksum of the ids of conversations that end at it."""
    nodes = trie.nodes.join(
        compute_id_list_digests(trie.ends, "node", "conv_id"), "node", "left"
    )
    return nodes.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved").alias("saved_tokens"),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def train_production_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """The production toxicity model, trained on the labelled documents that are not held out."""
    limit_arrow_batch_size(spark)
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan the production mix: cyclic source weights of 1, 2, 3, at most three epochs per source, prose preferred."""
    return mixing.plan_mix(docs, *_get_mix_config(docs))


def mix_for_training(docs: DataFrame) -> DataFrame:
    """Return each document as many times as the production mix samples it."""
    return mixing.mix_documents(docs, *_get_mix_config(docs))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with production settings, returning each piece's position, token ``ids`` and their checksum."""
    pieces = packing.pack_documents(
        docs, Vocabulary.from_file(VOCABULARY_FILE, END_ID, by_word=True), WINDOW
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _get_mix_config(docs: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return the source weights and the size and quality expressions for the production mix."""
    return (
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        mixing.word_count("text"),
        mixing.prose_quality("text"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
