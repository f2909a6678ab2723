"""Text encoders. Each maps a DataFrame of ``(text_id, text)`` to one of ``(text_id, vector)``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.matrices import build_sparse_rows, with_weighted_sums
from tillwise.schemas import VECTOR
from tillwise.sources.files import qualify_path, resolve_executor_path

Encoder = Callable[[DataFrame], DataFrame]

UNKNOWN_TOKEN = "[unk]"

# Lowercase through Java: the first call to Spark's ``lower`` stalls each JVM for many seconds while
# it builds ICU tables, unless ICU case mappings are disabled for the whole session.
_LOWERCASE_EXPR = (
    "reflect('org.apache.commons.lang3.StringUtils', 'toRootLowerCase', text)"
)

# A word is a run of Unicode letters and digits.
_TOKENIZE_EXPR = rf"regexp_extract_all({_LOWERCASE_EXPR}, r'[\p{{L}}\p{{N}}]+', 0)"


@dataclass(frozen=True)
class WordVectorEncoder:
    """Encodes a text of any length as the sum of its words' ``weights`` from a token lookup table.

    Out-of-vocabulary words and texts without words use the '[unk]' weights.
    """

    token_vectors: DataFrame

    def __call__(self, texts: DataFrame) -> DataFrame:
        words = texts.selectExpr("text_id", f"explode_outer({_TOKENIZE_EXPR}) AS word")
        tokens = words.join(
            self.token_vectors.select("token"), F.expr("word = token"), "left"
        )
        counts = (
            tokens.fillna(UNKNOWN_TOKEN, "token").groupBy("text_id", "token").count()
        )
        vectors = self.token_vectors.selectExpr("token", "weights AS vector")
        sums = with_weighted_sums(
            build_sparse_rows(counts, "text_id", "token", "count"), vectors
        )
        return sums.select("text_id", "vector")


@dataclass(frozen=True)
class TransformerEncoder:
    """A pretrained sentence transformer, exported as ``model.onnx`` and ``tokenizer.json``.

    ``model_dir`` must lie on storage that all executors share. The vector is the mean of the token
    states. A text longer than ``window`` tokens is encoded window by window, so all of it counts.
    Needs the ``transformer`` extra.
    """

    model_dir: str
    window: int = 256
    batch_size: int = 32

    def __call__(self, texts: DataFrame) -> DataFrame:
        spark = texts.sparkSession
        load_model = partial(
            _Transformer,
            qualify_path(spark, self.model_dir),
            self.window,
            self.batch_size,
        )
        encode_udf = predict_batch_udf(
            load_model, return_type=VECTOR, batch_size=self.batch_size
        )
        repartitioned = texts.repartition(
            spark.sparkContext.defaultParallelism, "text_id"
        )
        # Batch texts of similar length together to reduce padding.
        sorted_texts = repartitioned.sortWithinPartitions(F.length("text"))
        return sorted_texts.select("text_id", encode_udf("text").alias("vector"))


class _Transformer:
    """The loaded model. Spark creates one per Python worker and caches it across tasks."""

    def __init__(self, model_dir: str, window: int, batch_size: int):
        import onnxruntime
        from tokenizers import Tokenizer

        filesystem, path = resolve_executor_path(model_dir)
        with filesystem.open_input_stream(f"{path}/tokenizer.json") as file:
            self.tokenizer = Tokenizer.from_buffer(file.read())
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        with filesystem.open_input_stream(f"{path}/model.onnx") as file:
            self.network = onnxruntime.InferenceSession(file.read(), options)
        self.room = window - self.tokenizer.num_special_tokens_to_add(False)
        self.batch_size = batch_size

    def __call__(self, texts: np.ndarray) -> np.ndarray:
        indexed_windows = [
            (i, window)
            for i, text in enumerate(texts)
            for window in self._windows(text)
        ]
        text_indices, windows = map(list, zip(*indexed_windows))
        starts = range(0, len(windows), self.batch_size)
        window_sums = np.vstack(
            [
                self._state_sums(windows[start : start + self.batch_size])
                for start in starts
            ]
        )
        text_sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(text_sums, text_indices, window_sums)
        return (
            text_sums
            / np.maximum(np.bincount(text_indices, list(map(len, windows))), 1)[:, None]
        )

    def _windows(self, text: str) -> list[list[int]]:
        tokens = self.tokenizer.encode(text, add_special_tokens=False)
        # Truncated tokens are preserved as additional windows in ``overflowing``.
        tokens.truncate(self.room)
        encoding = self.tokenizer.post_process(tokens)
        return [window.ids for window in [encoding, *encoding.overflowing]]

    def _state_sums(self, windows: list[list[int]]) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        tensors = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self.network.get_inputs()}
        return (self.network.run(None, inputs)[0] * mask[:, :, None]).sum(axis=1)
