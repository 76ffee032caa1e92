"""Load public tokenizer files once per process. Texts are always encoded whole: stored
truncation and padding settings are switched off."""

from __future__ import annotations

import os
from functools import cache

from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` inside ``folder``, which defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
