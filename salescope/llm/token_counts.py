"""Token counts of a word-based BPE tokenizer, without encoding most words.

Most words of a text are tokens of their own.  Which strings of the vocabulary
these are is settled once, by encoding every one of them: a string that gives
one token counts one wherever it occurs as a pre-token.  Only other pre-tokens
go through the merges, once for as long as they stay in a task's bounded table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from salescope.llm import wordscan
from salescope.llm.staging import map_texts

# The pre-token pattern of the tokenizer files this module reads.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
TABLE_ENTRIES = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's word-final strings that encode alone as one token."""
    words = [token.removesuffix(WORD_END) for token in tokenizer.get_vocab()
             if token.endswith(WORD_END) and len(token) > len(WORD_END)]
    words = [word for word in words if word.isascii()]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return sorted(word for word, found in zip(words, encoded) if len(found.ids) == 1)


class _Lengths(dict):
    """Tokens of each pre-token; the merges run for those not yet known."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole = tokenizer, whole

    def __missing__(self, word: str) -> int:
        if len(self) >= TABLE_ENTRIES + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return n


class TokenCounter:
    """Counts the tokens of texts for a tokenizer definition in JSON."""

    def __init__(self, definition: str, whole: tuple[str, ...] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.lengths = _Lengths(self.tokenizer, list(whole or whole_tokens(self.tokenizer)))
        self.words = regex.compile(PRE_TOKEN).findall
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = special
        self.split = regex.compile("|".join(map(regex.escape, special)) or r"(?!)").split

    def normal(self, text: str) -> str:
        """The tokenizer's normal form.  Latin-1 text is composed already, so
        only its case changes."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.tokenizer.normalizer.normalize_str(text)
        return text.lower()

    def count(self, text: str) -> int:
        """Tokens of ``text``; an added token's string counts one."""
        parts = self.split(text) if any(s in text for s in self.special) else [text]
        return len(parts) - 1 + sum(
            sum(map(self.lengths.__getitem__, self.words(self.normal(part)))) for part in parts)


@lru_cache(maxsize=2)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(definition, whole)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text as the tokenizer in ``tokenizer_file``
    gives them, without begin and end tokens.

    The file is read by the session and sent to the tasks.  Returns one row for
    each input row: doc_id as it is, n_bytes (UTF-8), n_tokens, and over_limit
    (n_tokens > ``limit``).  A null text counts as empty.
    """
    spark: SparkSession = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast(
        (definition, tuple(whole_tokens(Tokenizer.from_str(definition)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(*shared.value).count
        for block in wordscan.blocks(batches):
            _, at = wordscan.text_bytes(block.column("text"))
            tokens = [count(text.as_py() or "") for text in block.column("text")]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(at[1:] - at[:-1]), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"), run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
