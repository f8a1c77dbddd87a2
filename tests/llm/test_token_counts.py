import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catbayes.llm.token_blocks import tokenizer_path
from catbayes.llm.token_counts import PrefixCounts, longest_prefix, with_prefix_counts

FILE = tokenizer_path("byte_bpe_50k.json", os.environ.get("TOKENIZER_DIR"))


def test_every_prefix_equals_its_own_encoding():
    tokenizer = Tokenizer.from_file(FILE)
    known, rng = PrefixCounts(tokenizer), random.Random(4)
    parts = ["the", "don't", "'re", "'r", "e", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "é", "中文", "🙂",
             "<|endoftext|>", "<|endof", ".", "...", "!", "'ll", "123", "------", "re.\nSo,"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        counts = np.cumsum(np.frombuffer(known.of(text), np.int8)).tolist()
        assert counts == [len(tokenizer.encode(text[:i]).ids) for i in range(1, len(text) + 1)], text


def test_odd_rows_and_budgets(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(FILE)
    counted = with_prefix_counts(odd_docs, FILE)
    rows = counted.select("text", "tokens.n_tokens", longest_prefix(F.col("tokens.steps"), 3).alias("fits")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r.text or ""
        assert r.n_tokens == len(tokenizer.encode(text).ids)
        assert r.n_tokens <= 3 and r.fits == len(text) or len(tokenizer.encode(text[:r.fits]).ids) <= 3 < r.n_tokens
    assert with_prefix_counts(no_docs, FILE).count() == 0
