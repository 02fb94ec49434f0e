"""Embed descriptions by running a pretrained language model on the executors.

The model is a transformer encoder exported to ONNX, such as a Sentence-BERT model (Reimers and
Gurevych, 2019). Executors need the ``onnxruntime`` and ``tokenizers`` packages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from debutcast.functions.vectors import to_list_array, normalize_rows

WINDOWS_PER_CALL = 32


@dataclass(frozen=True)
class SentenceEncoder:
    """``model.onnx`` and ``tokenizer.json`` in a ``folder`` that every executor can open.

    On a cluster that is a mounted folder, or the name given to ``spark-submit --archives``. The
    model's first output holds a vector per token; it reads at most ``window`` tokens at a time.
    """

    folder: str
    window: int = 256

    def embed(self, products_df: DataFrame) -> DataFrame:
        """Replace ``description`` with a mean-pooled, L2-normalized ``embedding``, or null if it is blank.

        Long texts are split into windows rather than truncated.
        """

        @arrow_udf("array<double>")
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._load()
            for texts in batches:
                yield to_list_array(encode(texts.fill_null("").to_pylist()))

        embedding = when(col("description").rlike(r"\S"), embed_batches("description"))
        return products_df.withColumn("embedding", embedding).drop("description")

    def _load(self) -> Callable[[list[str]], np.ndarray]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)

        def split_into_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(self.window - tokenizer.num_special_tokens_to_add(False))
            encoding = tokenizer.post_process(tokens)
            return [window.ids for window in (encoding, *encoding.overflowing)]

        def sum_token_embeddings(windows: tuple[list[int], ...]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            token_embeddings = model.run(
                None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
            )[0]
            return token_embeddings.sum(
                axis=1, where=mask[:, :, None], dtype=np.float64
            )

        def encode(texts: list[str]) -> np.ndarray:
            # Batch windows of similar length together to minimize padding.
            windows = [
                (row_idx, window)
                for row_idx, text in enumerate(texts)
                for window in split_into_windows(text)
            ]
            row_indices, windows = zip(
                *sorted(windows, key=lambda entry: len(entry[1]))
            )
            batch_starts = range(0, len(windows), WINDOWS_PER_CALL)
            sums = np.concatenate(
                [
                    sum_token_embeddings(windows[start : start + WINDOWS_PER_CALL])
                    for start in batch_starts
                ]
            )
            embeddings = np.zeros((len(texts), sums.shape[1]))
            np.add.at(embeddings, list(row_indices), sums)
            return normalize_rows(embeddings)

        return encode
