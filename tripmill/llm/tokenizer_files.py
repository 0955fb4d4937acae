"""Locate tokenizer files and broadcast them to the executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

T = TypeVar("T")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(directory) / filename)


def share_tokenizer(
    spark: SparkSession, path: str, wrapper: Callable[[Tokenizer], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer and return a getter for `wrapper(tokenizer)`, cached per Python worker.

    The file only needs to exist on the driver. Truncation and padding are disabled.
    """

    def load_tokenizer(tokenizer_json: str) -> T:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return wrapper(tokenizer)

    tokenizer_json = Path(path).read_text(encoding="utf-8")
    # Fail fast on the driver if the file is unsupported, rather than in every task.
    load_tokenizer(tokenizer_json)
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_tokenizer() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = load_tokenizer(state["definition"])
        return state["built"]

    return get_tokenizer
