"""Semantic search, retrieval-augmented answer generation and LLM-as-a-judge evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    format_string,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    split,
    when,
)

from tallyloom.frames import repartition_if_small, with_columns_computed_once
from tallyloom.functions.text import keyword_tokens, null_to_empty
from tallyloom.models.term_vectors import embed_texts, learn_term_vectors
from tallyloom.operators.generation import LanguageModel, generate
from tallyloom.operators.ranking import collect_ordered_list, top_per_group
from tallyloom.operators.retrieval import (
    PASSAGE_KEY,
    PassageIndex,
    assemble_context,
    chunk_documents,
    embedding_retrieve,
)
from tallyloom.plans.knowledge.indexing import documents
from tallyloom.plans.knowledge.search import (
    EMBEDDING_SIZE,
    SOURCES_PER_ANSWER,
    answered_questions,
    nearest_documents,
    questions,
)
from tallyloom.sources.sinks import write_reports, write_table
from tallyloom.storage import checkpoint, resolve_output_folder

QUOTED_SENTENCES = 2
NO_ANSWER = "The documents do not cover this question."
_ANSWER_SYSTEM_PROMPT = (
    "You answer questions about a business from its own documents, briefly."
)
_JUDGE_SYSTEM_PROMPT = (
    "You check answers strictly. Reply with YES or NO and nothing else."
)
JUDGE_PROMPTS = {
    "faithful": "Sources:\n%1$s\n\nAnswer:\n%3$s\n\nDo the sources support everything in the answer?",
    "relevant": "Question:\n%2$s\n\nAnswer:\n%3$s\n\nDoes the answer address the question?",
}


def semantic_passage_embedding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed passages and questions in a shared vector space so that search also matches synonyms.

    The encoder is distilled from the language-model embeddings stored with documents and earlier
    questions, and needs only text to embed new inputs. Writes the encoder and both sets of
    embeddings, and returns each question's three nearest passages. A question with no in-vocabulary
    terms, or whose collection has no passages, gets a single row with rank 0.
    """
    output_path = resolve_output_folder(spark, output_dir, "semantic_passage_embedding")
    documents_df = repartition_if_small(documents(spark, data_dir))
    questions_df = questions(spark, data_dir)
    training_df = documents_df.select("text", "embedding").unionByName(
        questions_df.select("text", "embedding")
    )
    term_vectors_df = write_table(
        learn_term_vectors(training_df, EMBEDDING_SIZE), f"{output_path}/term_vectors"
    )

    # The generated IDs are nondeterministic, so checkpoint them before any downstream use.
    passage_key = ["passage_id", *PASSAGE_KEY, "collection_id", "file_name"]
    chunks_df = chunk_documents(documents_df).withColumn(
        "passage_id", monotonically_increasing_id()
    )
    passages_df = checkpoint(chunks_df.select(*passage_key, "text"))
    embeddings = write_reports(
        spark,
        output_path,
        passages=embed_texts(passages_df, passage_key, term_vectors_df, EMBEDDING_SIZE),
        questions=embed_texts(
            questions_df,
            ["question_id", "collection_id"],
            term_vectors_df,
            EMBEDDING_SIZE,
        ),
    )
    hits_df = embedding_retrieve(
        embeddings["questions"],
        embeddings["passages"],
        SOURCES_PER_ANSWER,
        EMBEDDING_SIZE,
        key="passage_id",
    )
    citations_df = hits_df.join(passages_df, "passage_id").select(
        "question_id", "rank", *PASSAGE_KEY, "file_name", "score"
    )
    return (
        questions_df.select("question_id")
        .join(citations_df, "question_id", "left")
        .fillna({"rank": 0})
    )


def _build_requests(prompts_df: DataFrame, system_prompt: str) -> DataFrame:
    settings = {
        "system_text": lit(system_prompt),
        "temperature": lit(0.0),
        "max_tokens": lit(400),
    }
    return prompts_df.withColumns(settings)


def _build_extractive_answers(
    questions_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Build each question's ``reply`` from the source sentences with the highest keyword overlap."""
    keywords_df = questions_df.select(
        "question_id", array_remove(keyword_tokens("text"), "").alias("wanted")
    )
    sentences_df = sources_df.join(keywords_df, "question_id").withColumn(
        "sentence", explode(split("text", r"(?<=[.!?]) "))
    )
    overlap_count = array_size(array_intersect("wanted", keyword_tokens("sentence")))
    matched_df = with_columns_computed_once(sentences_df, shared=overlap_count).where(
        "shared > 0"
    )
    distinct_df = matched_df.groupBy("question_id", "sentence", "shared").agg(
        F.min("rank").alias("source_rank")
    )
    top_df = top_per_group(
        distinct_df,
        ["question_id"],
        [desc("shared"), "source_rank", "sentence"],
        QUOTED_SENTENCES,
    )
    return top_df.groupBy("question_id").agg(
        array_join(collect_ordered_list("sentence"), " ").alias("reply")
    )


def grounded_answer_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Generate an answer from the retrieved passages for each unanswered question.

    Prompts ``model`` with the passages and the question, or extracts the best-matching sentences if
    no model is given. Questions without sources get ``NO_ANSWER`` and are not sent to the model.
    """
    output_path = resolve_output_folder(spark, output_dir, "grounded_answer_generation")
    unanswered_df = questions(spark, data_dir).where(col("logged_reply").isNull())
    index = PassageIndex.build(
        repartition_if_small(documents(spark, data_dir)), f"{output_path}/passage_index"
    )
    sources_df = checkpoint(index.search(unanswered_df, SOURCES_PER_ANSWER))
    prompts_df = assemble_context(unanswered_df, sources_df)
    if model is None:
        replies_df = _build_extractive_answers(unanswered_df, sources_df).withColumn(
            "error", lit(None).cast("string")
        )
    else:
        requests_df = _build_requests(
            prompts_df.where("context != ''"), _ANSWER_SYSTEM_PROMPT
        )
        replies_df = generate(
            requests_df, "question_id", model, f"{output_path}/replies"
        )

    answers_df = prompts_df.join(
        replies_df.select("question_id", "reply", "error"), "question_id", "left"
    ).select(
        "question_id",
        "source_files",
        when(col("error").isNull(), coalesce("reply", lit(NO_ANSWER))).alias("answer"),
        lit(model.name if model else "quotation").alias("written_by"),
        "error",
    )
    return write_table(answers_df, f"{output_path}/answers")


def model_judged_answers(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate each logged reply for faithfulness and relevance using an LLM judge.

    A verdict is null if the request failed or the response starts with neither yes nor no.
    """
    answered_df = answered_questions(spark, data_dir)
    sources_df = nearest_documents(
        answered_df, documents(spark, data_dir), SOURCES_PER_ANSWER
    )
    eval_df = answered_df.join(assemble_context(answered_df, sources_df), "question_id")
    prompt_args = ["context", null_to_empty("text"), "logged_reply"]
    prompts_by_aspect = map_from_arrays(
        lit(list(JUDGE_PROMPTS)),
        array(
            *(
                format_string(template, *prompt_args)
                for template in JUDGE_PROMPTS.values()
            )
        ),
    )
    prompts_df = eval_df.select(
        "question_id",
        "collection_id",
        explode(prompts_by_aspect).alias("aspect", "prompt"),
    )
    output_path = resolve_output_folder(spark, output_dir, "model_judged_answers")
    replies_df = generate(
        _build_requests(prompts_df, _JUDGE_SYSTEM_PROMPT),
        "question_id",
        model,
        f"{output_path}/replies",
    )

    verdict = regexp_extract("reply", r"(?i)\A\W*(yes|no)\b", 1).try_cast("boolean")
    verdict_aggs = (
        F.max(when(col("aspect") == aspect, verdict)).alias(aspect)
        for aspect in JUDGE_PROMPTS
    )
    return replies_df.groupBy("question_id", "collection_id", "model").agg(
        *verdict_aggs
    )
