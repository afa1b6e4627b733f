"""Latent semantic analysis via distributed randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflife.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    Batches,
    scatter_add_rows,
    flatten_bytes,
    encode_partial_sum,
    gather_sum,
    reduce_partial_sums,
)
from shelflife.llm.passages import HALF_PASSAGE_WORDS

OVERSAMPLING = 16
POWER_ITERATIONS = 2
ROW_BATCH_SIZE = 256
HALF_PASSAGE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings, indexed as ``basis[rows[term]]``. Out-of-vocabulary terms use zero row 0."""

    idf: np.ndarray
    rows: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        idf: np.ndarray,
        vocabulary: np.ndarray,
        rank: int,
        corpus: DataFrame | None = None,
    ) -> "LatentSpace":
        """Fit the top ``rank`` right singular vectors of the passage-by-``vocabulary`` matrix.

        All rows must have the same number of ``terms``. Each TF-IDF vector is scaled to a squared
        norm of ``mass``. An optional ``corpus`` from ``pack_passages`` adds all of its passages,
        each with its document's ``mass``. The matrix stays on the executors, and only
        vocabulary-by-rank sketches are factorised.
        """
        rows = np.zeros(len(idf), np.int32)
        rows[vocabulary] = np.arange(1, len(vocabulary) + 1)
        sketch = np.random.default_rng(0).standard_normal(
            (len(vocabulary) + 1, rank + OVERSAMPLING)
        )
        for iteration in range(POWER_ITERATIONS + 1):
            basis = np.pad(np.linalg.qr(sketch[1:]).Q, ((1, 0), (0, 0))).astype(
                np.float32
            )
            space = cls(idf, rows, basis)
            partial_sums = passages.mapInArrow(space._gram_product, PARTIAL_SUM_SCHEMA)
            if corpus is not None:
                gram_product = partial(
                    space._packed_gram_product, projected=iteration == POWER_ITERATIONS
                )
                partial_sums = partial_sums.union(
                    corpus.mapInArrow(gram_product, PARTIAL_SUM_SCHEMA)
                )
            sketch = reduce_partial_sums(partial_sums, basis)
        eigenvectors = np.linalg.eigh(basis.T @ sketch).eigenvectors[:, ::-1][:, :rank]
        return replace(space, basis=(basis @ eigenvectors).astype(np.float32))

    def _gram_product(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield one partition's partial sum of ``A.T @ A @ basis`` for the passage matrix ``A``."""
        product = np.zeros_like(self.basis)
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                chunk = batch.slice(start, ROW_BATCH_SIZE)
                terms = chunk["terms"].flatten().to_numpy().reshape(len(chunk), -1)
                weights = (
                    self.unit_weights(terms)
                    * np.sqrt(chunk["mass"].to_numpy())[:, None]
                )
                active_rows, columns = np.unique_inverse(self.rows[terms])
                matrix = np.zeros((len(chunk), len(active_rows)), np.float32)
                np.put_along_axis(matrix, columns, weights, axis=1)
                product[active_rows] += matrix.T @ (matrix @ self.basis[active_rows])
        if product.any():
            yield encode_partial_sum(product)

    def _packed_gram_product(
        self, batches: Batches, projected: bool
    ) -> Iterator[pa.RecordBatch]:
        """Like ``_gram_product``, for packed passages. Adjacent passages reuse their shared half.

        The last iteration only needs the product ``projected`` onto the basis, which is cheaper.
        """
        vectors = self.term_vectors()
        product = np.zeros_like(self.basis)
        projected_gram = np.zeros((self.basis.shape[1],) * 2)
        for batch in batches:
            terms = (
                flatten_bytes(batch["halves"])[0]
                .view(np.int32)
                .reshape(-1, HALF_PASSAGE_WORDS)
            )
            scales, offsets = flatten_bytes(batch["scales"])
            masses = np.repeat(batch["mass"].to_numpy(), np.diff(offsets) // 4)
            scales = (scales.view(np.float32) * masses).astype(np.float32)[:-1, None]
            for start in range(0, len(scales), HALF_PASSAGE_BATCH_SIZE):
                rows = self.rows.take(
                    terms[start : start + HALF_PASSAGE_BATCH_SIZE + 1]
                )
                halves = gather_sum(vectors, rows)
                latent = halves[:-1] + halves[1:]
                if projected:
                    latent *= np.sqrt(scales[start : start + HALF_PASSAGE_BATCH_SIZE])
                    projected_gram += latent.T @ latent
                    continue
                latent *= scales[start : start + HALF_PASSAGE_BATCH_SIZE]
                halves[0], halves[-1] = latent[0], latent[-1]
                np.add(latent[:-1], latent[1:], out=halves[1:-1])
                scatter_add_rows(product, rows, halves)
        if projected_gram.any():
            yield encode_partial_sum(self.basis @ projected_gram.astype(np.float32))
        elif product.any():
            yield encode_partial_sum(replace(self, basis=product).term_vectors())

    def unit_weights(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2-normalised TF-IDF weights for each row of distinct terms."""
        weights = self.idf[terms]
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
        )

    def term_vectors(self) -> np.ndarray:
        """Return the IDF-weighted basis, so that a passage vector is a plain sum of rows."""
        weights = np.zeros(len(self.basis), np.float32)
        weights[self.rows] = self.idf
        return self.basis * weights[:, None]

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project the normalised TF-IDF vector of each row of distinct terms onto the basis."""
        return np.einsum(
            "pt,ptk->pk", self.unit_weights(terms), self.basis[self.rows[terms]]
        )
