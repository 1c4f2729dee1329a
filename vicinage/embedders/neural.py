"""A pretrained transformer encoder that runs on the executors."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path, PurePosixPath
from typing import Any, Literal, Self

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from vicinage.embedders.base import DEFAULT_DIMENSION, Encoder
from vicinage.functions.matrices import normalize_rows


@dataclass(frozen=True)
class OnnxEmbedder:
    """Runs `model.onnx` with `tokenizer.json`; requires `onnxruntime` and `tokenizers`.

    The model's first output must contain one hidden state per token. To avoid truncation, texts
    longer than `window_tokens` are split into windows and combined by length-weighted average.
    """

    folder: str
    name: str
    dimension: int = DEFAULT_DIMENSION
    pooling: Literal["first", "mean"] = "first"
    window_tokens: int = 512
    batch_size: int = 16

    @classmethod
    def distribute(cls, spark: SparkSession, folder: str, **kwargs: Any) -> Self:
        """Distribute the model directory to all executors, including those added later."""
        spark.sparkContext.addFile(folder, recursive=True)
        folder_name = PurePosixPath(folder).name
        return cls(folder_name, **{"name": folder_name, **kwargs})

    def open(self) -> Encoder:
        tokenizer, session = self._load()

        def encode(texts: Sequence[str]) -> np.ndarray:
            windows = [
                (row, window.ids)
                for row, encoding in enumerate(map(tokenizer.encode, texts))
                for window in (encoding, *encoding.overflowing)
                if window.ids
            ]
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(texts), self.dimension))
            for batch in batched(windows, self.batch_size):
                rows, token_ids = zip(*batch)
                np.add.at(sums, list(rows), self._weighted_states(session, token_ids))
            return normalize_rows(sums)

        return encode

    def _load(self) -> tuple[Any, Any]:
        try:
            import onnxruntime
            import tokenizers
        except ImportError as error:
            raise ImportError(
                "OnnxEmbedder needs the 'neural' extra on every executor"
            ) from error
        model_dir = Path(SparkFiles.get(self.folder))
        tokenizer = tokenizers.Tokenizer.from_file(str(model_dir / "tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(
            model_dir / "model.onnx", options
        )

    def _weighted_states(
        self, session: Any, windows: Sequence[list[int]]
    ) -> np.ndarray:
        """Return each window's pooled hidden state, multiplied by its token count."""
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        token_ids = np.zeros(mask.shape, np.int64)
        token_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": token_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(token_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name] for spec in session.get_inputs()
        }
        hidden_states = session.run(None, inputs)[0]
        if self.pooling == "first":
            return hidden_states[:, 0] * lengths[:, None]
        return (hidden_states * mask[:, :, None]).sum(axis=1)
