"""Batch document retrieval: keyword, TF-IDF passage and embedding search, plus prompt assembly.

Documents have ``document_id``, ``collection_id``, ``file_name`` and ``text``; questions have
``question_id``, ``collection_id`` and ``text``. Search is scoped to each question's collection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    inline,
    lit,
    ln,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from tallyloom.frames import repartition_if_small, with_columns_computed_once
from tallyloom.functions.arrays import is_nonzero_vector
from tallyloom.functions.numeric import share
from tallyloom.functions.text import (
    keyword_tokens,
    null_to_empty,
    strip_to_null,
    strip,
    terms,
    words,
)
from tallyloom.operators.joins import GROUP_ROWS, lookup_join, salted_join
from tallyloom.operators.neighbours import knn_join
from tallyloom.operators.ranking import collect_ordered_list
from tallyloom.operators.term_search import (
    DOCUMENT_KEY,
    TERM_KEY,
    TermIndex,
    number_documents,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.index_tables import IndexTable, load_index, save_index
from tallyloom.storage import checkpoint

NO_MATCH = "None found"
PASSAGE_KEY = ["document_id", "chunk_no"]
CONTEXT_PROMPT = (
    "Answer the question using only the sources between the lines. "
    "If they do not hold the answer, say so.\n-----\n%s\n-----\nQuestion: %s\nAnswer:"
)


@dataclass(frozen=True)
class KeywordIndex:
    """A persisted index of document keywords."""

    keywords: TermIndex

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> KeywordIndex:
        """Build the index and save it under ``folder``."""
        sort_cols = ["file_name", "document_id"]
        tokenised = documents.select(
            "collection_id", *sort_cols, keyword_tokens("text").alias("tokens")
        )
        numbered = number_documents(tokenised, sort_cols, greatest_wins=True)
        postings = numbered.select(
            *DOCUMENT_KEY, explode("tokens").alias("term"), lit(1.0).alias("weight")
        )
        keywords = TermIndex.build(numbered.drop("tokens"), postings, folder)
        save_index(documents.sparkSession, folder, **vars(keywords))
        return cls(keywords)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeywordIndex:
        """Load an index saved by :meth:`build`."""
        return cls(TermIndex(**load_index(spark, folder, "keyword index")))

    def best_documents(self, questions: DataFrame) -> DataFrame:
        """Return each question's best document, with the number of matching keywords as ``score``.

        Ties are broken by greatest file name, then document id. A question with no matching keywords
        gets the file name :data:`NO_MATCH` and a score of 0.
        """
        queries = with_columns_computed_once(
            questions, id=col("question_id"), terms=keyword_tokens("text")
        )
        top_hits = self.keywords.search(
            queries.withColumn("weights", array_repeat(lit(1.0), array_size("terms"))),
            1,
        )
        return questions.join(
            top_hits.withColumnRenamed("id", "question_id"), "question_id", "left"
        ).select(
            "question_id",
            "document_id",
            coalesce("file_name", lit(NO_MATCH)).alias("file_name"),
            coalesce(col("score").cast("int"), lit(0)).alias("score"),
        )


def chunk_documents(
    documents: DataFrame, size: int = 100, overlap: int = 20
) -> DataFrame:
    """Split each ``text`` into passages of ``size`` words that overlap by ``overlap`` words.

    Adds ``chunk_no``, ``first_word`` and ``n_words``, and replaces ``text`` with the passage's words
    joined by single spaces. Chunking stops at the first passage that includes the final word.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            "The overlap must be at least 0 and smaller than the passage size."
        )
    stride = size - overlap
    max_start = greatest(array_size("text") - overlap - 1, lit(0))
    starts = sequence(lit(0), max_start, lit(stride))
    passages = transform(starts, lambda start: F.slice("text", start + 1, size))
    return (
        with_columns_computed_once(documents, text=words("text"))
        .where(array_size("text") > 0)
        .select("*", posexplode(passages).alias("chunk_no", "_words"))
        .withColumns(
            {
                "first_word": col("chunk_no") * stride,
                "n_words": array_size("_words"),
                "text": array_join("_words", " "),
            }
        )
        .drop("_words")
    )


def term_counts(
    rows: DataFrame, key: Sequence[str], tokeniser: Callable[[str], Column] = terms
) -> DataFrame:
    """Return one row per input row and distinct ``term`` in its ``text``, with its ``term_count``.

    Terms are sorted and run-length encoded within each row to avoid a shuffle.
    """
    sorted_terms = with_columns_computed_once(
        rows.select(*key, "text"), terms=sort_array(tokeniser("text"))
    )
    run_ends = expr(
        "array_compact(transform(terms, (term, at) -> if(term <=> get(terms, at + 1), null, at)))"
    )
    exploded_counts = expr(
        "inline(transform(ends, (last, run) ->"
        " struct(terms[last] as term, last - coalesce(get(ends, run - 1), -1) as term_count)))"
    )
    return with_columns_computed_once(sorted_terms, ends=run_ends).select(
        *key, exploded_counts
    )


def smooth_idf(n_documents: Column | int) -> Column:
    """Compute the smoothed inverse document frequency from the ``df`` column."""
    return 1 + ln((1 + n_documents) / (1 + col("df")))


def build_tfidf_vectors(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate rows of ``term``, ``term_count`` and ``idf`` into one L2-normalized TF-IDF vector per key.

    Each vector is stored as the parallel arrays ``terms``, ``term_counts`` and ``weights``.
    """
    raw_weight = (col("term_count") * col("idf")).alias("raw")
    entries = sort_array(collect_list(struct("term", "term_count", raw_weight)))
    grouped = counts.groupBy(*key).agg(entries.alias("entries"))
    l2_norm = expr(
        "sqrt(aggregate(entries.raw, 0D, (total, raw) -> total + raw * raw))"
    )
    return with_columns_computed_once(grouped, length=l2_norm).selectExpr(
        *key,
        "entries.term as terms",
        "entries.term_count as term_counts",
        "transform(entries.raw, raw -> raw / length) as weights",
    )


def explode_vectors(vectors: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode :func:`build_tfidf_vectors` output into rows of ``term``, ``term_count`` and ``weight`` per key."""
    entries = inline(arrays_zip("terms", "term_counts", "weights"))
    return vectors.select(*key, entries.alias("term", "term_count", "weight"))


def resolve_search_collection(shared_collection: int | None) -> Column:
    """Return the collection to search: ``shared_collection`` if set, else the question's ``collection_id``."""
    return coalesce(lit(shared_collection).cast("bigint"), "collection_id")


@dataclass(frozen=True)
class PassageIndex:
    """A persisted TF-IDF index. Matching is lexical, so synonyms do not match.

    ``passages`` holds each passage's text, file name and L2-normalized term weights, ``collections`` the passage
    count per collection, and ``vocabulary`` the document frequencies used to weight queries like passages.
    If ``shared_collection`` is set, all questions are searched against that collection.
    """

    passages: TermIndex
    collections: IndexTable
    vocabulary: IndexTable
    shared_collection: int | None

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        document_key: str = "document_id",
        shared_collection: int | None = None,
    ) -> PassageIndex:
        """Chunk the documents, compute TF-IDF weights and save the index under ``folder``.

        ``document_key`` identifies a document within its collection and is also the tie-breaker.
        """
        spark = documents.sparkSession
        key = [document_key, "chunk_no"]
        chunks = chunk_documents(documents).select(
            *dict.fromkeys([*key, "collection_id", "file_name", "text"])
        )
        numbered = number_documents(checkpoint(chunks), key)
        collection_sizes = numbered.groupBy("collection_id").agg(
            count("*").alias("n_passages")
        )
        counts = checkpoint(term_counts(repartition_if_small(numbered), DOCUMENT_KEY))
        doc_freqs = lookup_join(
            counts.groupBy(TERM_KEY).agg(count("*").alias("df")),
            collection_sizes,
            ["collection_id"],
            "term",
        )
        vocabulary = checkpoint(
            doc_freqs.select(
                *TERM_KEY, "df", smooth_idf(col("n_passages")).alias("idf")
            )
        )

        def index_passages() -> TermIndex:
            counts_with_idf = salted_join(
                counts,
                vocabulary,
                TERM_KEY,
                "number",
                counts=vocabulary.withColumn(GROUP_ROWS, col("df")),
            )
            weight = (col("term_count") * col("idf")).alias("weight")
            postings = counts_with_idf.select(
                *DOCUMENT_KEY, "term", "term_count", weight, "df"
            )
            return TermIndex.build(
                numbered,
                postings,
                folder,
                vocabulary.agg(F.sum("df")).first()[0] or 0,
                unit_length=True,
            )

        def write_table(name: str, rows: DataFrame, key_cols: list[str]) -> IndexTable:
            return IndexTable.write(rows, folder, name, key_cols, rows.count())

        write_tasks = [
            partial(write_table, "collections", collection_sizes, ["collection_id"]),
            partial(write_table, "vocabulary", vocabulary, TERM_KEY),
        ]
        index = cls(
            *run_concurrently(spark, [index_passages, *write_tasks]), shared_collection
        )
        extra_fields = {
            name: value for name, value in vars(index).items() if name != "passages"
        }
        save_index(spark, folder, **extra_fields, **vars(index.passages))
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PassageIndex:
        """Load an index saved by :meth:`build`."""
        fields = load_index(spark, folder, "passage index")
        extra_fields = {
            name: fields.pop(name)
            for name in ("collections", "vocabulary", "shared_collection")
        }
        return cls(TermIndex(**fields), **extra_fields)

    def weights(self) -> DataFrame:
        """Return one row per passage and ``term``, with its ``term_count``, ``df`` and ``weight``."""
        postings = self.passages.entries()
        if "df" in postings.columns:
            return postings
        # Indexes saved by earlier versions store document frequencies only in the vocabulary.
        vocabulary = self.vocabulary.rows
        key_counts = vocabulary.withColumn(GROUP_ROWS, col("df"))
        return salted_join(postings, vocabulary, TERM_KEY, "number", counts=key_counts)

    def search(self, questions: DataFrame, k: int) -> DataFrame:
        """Return each question's top ``k`` passages with a positive cosine ``score``, and their ``rank``."""
        key = ["id", "collection_id"]
        queries = questions.select(
            "question_id", resolve_search_collection(self.shared_collection), "text"
        ).toDF(*key, "text")
        counts_with_idf = self.vocabulary.attach_to(
            checkpoint(term_counts(queries, key)), "id"
        )
        return self.passages.search(
            build_tfidf_vectors(counts_with_idf, key), k
        ).withColumnRenamed("id", "question_id")

    def with_coverage(self, questions: DataFrame) -> DataFrame:
        """Add ``has_passages``: whether the collection searched for each question has indexed passages."""
        lookup_cols = {
            "_own": col("collection_id"),
            "collection_id": resolve_search_collection(self.shared_collection),
        }
        joined = self.collections.attach_to(
            questions.withColumns(lookup_cols), "question_id", "left"
        )
        restored = joined.withColumn("collection_id", col("_own"))
        return restored.select(
            *questions.columns, col("n_passages").isNotNull().alias("has_passages")
        )


def embedding_vectors(rows: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Convert rows with a valid, non-zero ``embedding`` to a vector table with one space per collection."""
    return rows.where(is_nonzero_vector("embedding", dimensions)).selectExpr(
        "collection_id as space", f"{key} as id", "embedding as vector"
    )


def embedding_retrieve(
    questions: DataFrame,
    documents: DataFrame,
    k: int,
    dimensions: int,
    key: str = "document_id",
) -> DataFrame:
    """Return the ``key`` of each question's top ``k`` documents, using exact cosine k-NN on embeddings."""
    query_vectors = embedding_vectors(questions, "question_id", dimensions)
    neighbours = knn_join(
        query_vectors, embedding_vectors(documents, key, dimensions), k, "cosine"
    )
    return neighbours.selectExpr(
        "id as question_id", "rank", f"neighbour_id as {key}", "score"
    )


def assemble_context(questions: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each question's ``source_files``, concatenated ``context`` and final ``prompt``.

    ``sources`` holds each question's top hits with ``rank``, ``file_name`` and ``text``.
    """
    contexts = (
        sources.withColumn("text", strip_to_null("text"))
        .where(col("text").isNotNull())
        .groupBy("question_id")
        .agg(
            collect_ordered_list("file_name").alias("source_files"),
            array_join(collect_ordered_list("text"), "\n\n").alias("context"),
        )
    )
    context = null_to_empty("context")
    return questions.join(contexts, "question_id", "left").select(
        "question_id",
        coalesce("source_files", array()).alias("source_files"),
        context.alias("context"),
        format_string(CONTEXT_PROMPT, context, strip(null_to_empty("text"))).alias(
            "prompt"
        ),
    )


def evaluate_answers(
    questions: DataFrame,
    answer_col: str,
    sources: DataFrame,
    depths: Sequence[int],
    threshold: float = 0.5,
) -> DataFrame:
    """Score the answers in ``answer_col`` by keyword overlap, a lexical proxy for an LLM judge.

    ``sources`` holds each question's top hits with ``rank`` and ``text``. Returns one row per
    question and ``depth``: ``faithfulness`` is the fraction of answer keywords found in the top
    ``depth`` sources, and ``relevancy`` is the fraction of question keywords found in the answer.
    """

    def extract_keywords(text_col: str) -> Column:
        return array_remove(keyword_tokens(text_col), "")

    def overlap_ratio(tokens_col: str, reference_tokens: Column) -> Column:
        return share(
            array_size(array_intersect(tokens_col, reference_tokens)),
            array_size(tokens_col),
        )

    source_keywords = sources.groupBy("question_id").agg(
        collect_ordered_list(extract_keywords("text")).alias("support")
    )
    scores = (
        with_columns_computed_once(
            questions, asked=extract_keywords("text"), said=extract_keywords(answer_col)
        )
        .join(source_keywords, "question_id", "left")
        .withColumn("depth", explode(lit(list(depths))))
        .select(
            "question_id",
            "collection_id",
            "depth",
            overlap_ratio("said", flatten(F.slice("support", 1, "depth"))).alias(
                "faithfulness"
            ),
            overlap_ratio("asked", col("said")).alias("relevancy"),
        )
    )
    return scores.withColumns(
        {
            "faithful": col("faithfulness") >= threshold,
            "relevant": col("relevancy") >= threshold,
        }
    )
