import os
import random

import numpy as np
from tokenizers import Tokenizer

from catbayes.llm import token_blocks
from catbayes.llm.token_blocks import from_planes, read_token_ids, to_planes, tokenizer_path, write_token_blocks

FILE = tokenizer_path("word_bpe_49k.json", os.environ.get("TOKENIZER_DIR"))


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 24, 5000).astype("<u4")
    assert (from_planes(to_planes(ids, 3), len(ids)) == ids).all()


def check_round_trip(docs, path):
    tokenizer = Tokenizer.from_file(FILE)
    rows = sorted(read_token_ids(write_token_blocks(docs, path, FILE, end_id=1)).collect(), key=lambda r: r.start)
    own = docs.collect()
    assert len(rows) == len(own)
    start, texts = 0, {}
    for r in own:
        texts.setdefault(r.doc_id, []).append(
            [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in own), key=lambda i: (i is not None, i))
    for r in rows:
        assert r.start == start
        texts[r.doc_id].remove(np.frombuffer(r.ids, "<u4").tolist())
        start += r.n_tokens


def test_ids_equal_the_tokenizers(spark, out_dir):
    rng = random.Random(2)
    parts = ["The", "don't", " ", "\n", "\x1c", "é", "中文", "🙂", "<|endoftext|>", "...", "!", "12", "x,", "Σ", "İ"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(800)]
    check_round_trip(spark.createDataFrame(rows, "doc_id long, text string"), f"{out_dir}/blocks")


def test_odd_rows_and_documents_across_blocks(odd_docs, no_docs, out_dir):
    assert token_blocks.BLOCK_IDS < 2 * 30_000 + 20_000
    check_round_trip(odd_docs, f"{out_dir}/odd")
    assert read_token_ids(write_token_blocks(no_docs, f"{out_dir}/none", FILE, end_id=1)).count() == 0
