"""Reading the vocabulary files of public tokenizers.

The files are read where the program starts and their content travels to the
tasks, so the executors need no folder of their own.
"""

from __future__ import annotations

import os


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of tokenizer file `name` in `folder`, which the variable TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others, in order, get the
    characters from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
