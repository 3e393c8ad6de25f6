"""Knowledge base indexing and question answering jobs."""

from tallyloom.plans.knowledge.answering import (
    grounded_answer_generation,
    model_judged_answers,
    semantic_passage_embedding,
)
from tallyloom.plans.knowledge.citing import folder_cited_passages
from tallyloom.plans.knowledge.indexing import (
    chunk_vector_index,
    corpus_folder_load,
    document_chunks,
    keyword_index_refresh,
)

__all__ = [
    "chunk_vector_index",
    "corpus_folder_load",
    "document_chunks",
    "folder_cited_passages",
    "grounded_answer_generation",
    "keyword_index_refresh",
    "model_judged_answers",
    "semantic_passage_embedding",
]
