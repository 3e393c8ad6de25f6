"""A compact, persisted embedding index that searches quantized codes and reranks by exact cosine similarity.

Codes are stored by bundle, using a metric tree over their reconstructed vectors. A search reads only
the bundles its queries need, shuffles only codes, and fetches full embeddings only for the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, expr

from tallyloom.frames import repartition_if_small
from tallyloom.functions.arrays import from_matrix, is_nonzero_vector, unpack_rows
from tallyloom.functions.numeric import round_for_ranking
from tallyloom.models.quantizer import ProductQuantizer, fit_quantizer
from tallyloom.operators.cells import to_point_matrix
from tallyloom.operators.neighbours import NeighbourIndex, knn_join
from tallyloom.operators.ranking import top_per_group
from tallyloom.session import run_concurrently
from tallyloom.sources.index_tables import IndexTable, load_index, save_index
from tallyloom.storage import checkpoint


@dataclass(frozen=True)
class DenseIndex:
    """An index of ``documents`` with their embeddings and codes, the ``quantizer``, and the searchable ``codes``."""

    documents: IndexTable
    quantizer: ProductQuantizer
    codes: NeighbourIndex

    @staticmethod
    def build(
        documents_df: DataFrame,
        folder: str,
        dimensions: int,
        code_bytes: int = 16,
        n_candidates: int = 50,
    ) -> None:
        """Index every document whose ``embedding`` is a nonzero vector of ``dimensions`` finite values.

        Documents must also have a ``document_id`` and a ``collection_id``. Searches cover all collections.
        """
        spark = documents_df.sparkSession
        valid_df = documents_df.where(is_nonzero_vector("embedding", dimensions))
        vectors_df = valid_df.selectExpr(
            "document_id as id", "collection_id", "embedding as vector"
        )
        quantizer = fit_quantizer(vectors_df, dimensions, code_bytes)
        encoded_df = checkpoint(
            repartition_if_small(vectors_df).withColumn(
                "code", quantizer.encode("vector")
            )
        )
        reconstructed_df = encoded_df.withColumn("vector", quantizer.rebuild("code"))
        write_tasks = [
            lambda: {
                "documents": IndexTable.write(
                    encoded_df, folder, "documents", ["id"], encoded_df.count()
                )
            },
            lambda: NeighbourIndex.build(
                reconstructed_df, n_candidates, "cosine"
            ).write(folder),
        ]
        document_parts, code_parts = run_concurrently(spark, write_tasks)
        save_index(
            spark,
            folder,
            centres=quantizer.centres.tolist(),
            **document_parts,
            **code_parts,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DenseIndex:
        """Load an index saved by :meth:`build`."""
        parts = load_index(spark, folder, "embedding index")
        documents = parts.pop("documents")
        quantizer = ProductQuantizer(np.array(parts.pop("centres")))
        return cls(
            documents, quantizer, NeighbourIndex.read(**parts, decode=quantizer.decode)
        )

    def contents(self) -> DataFrame:
        """Return each document's ids, its ``code`` as integers, and its reconstructed unit vector as ``rebuilt``."""

        @arrow_udf("array<int>")
        def unpack_codes(codes: pa.Array) -> pa.Array:
            return from_matrix(unpack_rows(codes, np.uint8).astype(np.int32))

        contents_df = self.documents.rows.select(
            "id", "collection_id", unpack_codes("code"), self.quantizer.rebuild("code")
        )
        return contents_df.toDF("document_id", "collection_id", "code", "rebuilt")

    def search(self, questions_df: DataFrame, k: int, recall: float = 1.0) -> DataFrame:
        """Return the ``rank``, ``document_id`` and exact cosine ``score`` of each question's top ``k`` candidates.

        Candidates are the documents with the nearest reconstructed vectors; ties go to the smaller id. A ``recall``
        below 1 is cheaper but finds only about that fraction of them. Questions without a valid embedding are omitted.
        """
        valid_df = self._usable(questions_df)
        neighbours_df = replace(self.codes, recall=recall).search(
            valid_df.selectExpr("question_id as id", "embedding as vector")
        )
        candidates_df = checkpoint(
            neighbours_df.selectExpr("id as question_id", "neighbour_id as id")
        )
        pairs_df = self.documents.attach_to(candidates_df, "question_id").join(
            valid_df, "question_id"
        )
        cosine = arrow_udf(_cosine_similarities, "double")("embedding", "vector")
        scored_df = pairs_df.select(
            "question_id", col("id").alias("document_id"), cosine.alias("score")
        )
        top_k_df = top_per_group(
            scored_df,
            ["question_id"],
            [round_for_ranking("score").desc(), "document_id"],
            k,
        )
        return top_k_df.select("question_id", "rank", "document_id", "score")

    def audit(
        self, questions_df: DataFrame, results_df: DataFrame, k: int
    ) -> DataFrame:
        """Evaluate :meth:`search` results for these questions against an exact search of the stored embeddings.

        Returns one row per true ``rank``, with ``n_questions`` and the ``recall`` of the documents at that rank.
        """
        queries_df = self._usable(questions_df).selectExpr(
            "question_id as id", "embedding as vector"
        )
        exact_df = knn_join(
            queries_df, self.documents.rows.select("id", "vector"), k, "cosine"
        )
        expected_df = exact_df.selectExpr(
            "id as question_id", "neighbour_id as document_id", "rank"
        )
        by_rank = expected_df.join(
            results_df.drop("rank"), ["question_id", "document_id"], "left"
        ).groupBy("rank")
        return by_rank.agg(
            count("*").alias("n_questions"), expr("count(score) / count(*) AS recall")
        )

    def _usable(self, questions_df: DataFrame) -> DataFrame:
        return questions_df.where(
            is_nonzero_vector("embedding", self.quantizer.centres[:, 0].size)
        )


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        (
            to_point_matrix(left, by_direction=True)
            * to_point_matrix(right, by_direction=True)
        ).sum(axis=1)
    )
