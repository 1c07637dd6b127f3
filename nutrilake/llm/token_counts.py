"""Token counts under a byte-level BPE vocabulary, mostly by table lookup.

Most pre-tokens of ordinary text are vocabulary entries that the tokenizer
returns as one token.  Which entries those are is proved by encoding each of
them alone; a text's pre-tokens are then looked up, and only the rest is merged.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nutrilake.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"
# The split that byte-level BPE vocabularies of this family prescribe.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for ASCII texts, on which the standard library's engine is faster.
ASCII_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
# Merged pre-tokens that a worker remembers; beyond that, they are merged anew.
REMEMBERED = 500_000
# Byte-level vocabularies write each byte as a printable character: itself, or the next one from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
LONG_TEXT = 1 << 20


class TokenCounter(dict):
    """Token count of each pre-token: one for the proven whole tokens, and what merging gives for others."""

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or parts["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without normaliser or prefix space are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.pre_token = regex.compile(PRE_TOKEN)
        self.ascii_pre_token = re.compile(ASCII_PRE_TOKEN, re.ASCII)
        # Unicode versions disagree on characters that one of them does not know; all characters up to U+0377 are known.
        self.beyond = regex.compile(r"[^\x00-\u0377]")
        self.unsettled = regex.compile(f"[{_unassigned()}]")
        entries = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        entries = [e for e in entries if e not in self.special and self.pre_token.fullmatch(e)]
        encoded = self.tokenizer.encode_batch(entries, add_special_tokens=False)
        self.update({e: 1 for e, tokens in zip(entries, encoded) if len(tokens.ids) == 1})

    def __missing__(self, pre_token: str) -> int:
        n = len(self.tokenizer.model.tokenize(pre_token.encode().decode("latin-1").translate(BYTE_NAMES)))
        if len(self) < REMEMBERED and len(pre_token) < 50:
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special) or not text.isascii() and self.beyond.search(text) and self.unsettled.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        split = self.ascii_pre_token if text.isascii() else self.pre_token
        if len(text) > LONG_TEXT:
            return sum(self[m.group()] for m in split.finditer(text))
        return sum(map(self.__getitem__, split.findall(text)))


def _unassigned() -> str:
    """Unassigned code points as ranges of a character class."""
    out, start = [], None
    for c in range(sys.maxunicode + 2):
        if c <= sys.maxunicode and unicodedata.category(chr(c)) == "Cn":
            start = c if start is None else start
        elif start is not None:
            out.append(rf"\U{start:08x}-\U{c - 1:08x}")
            start = None
    return "".join(out)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``documents``.

    ``definition`` is the content of a tokenizer JSON file.  Counts equal the
    tokenizer's own, without added begin or end tokens; a special token's
    string inside a text is that token.  Null and empty texts count 0.
    """
    rows = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").fill_null("")
                tokens = [counter.count(t) for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
