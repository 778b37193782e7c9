"""Token files: ids and offsets read back equal the tokenizer's own output for each text."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emberflow.llm.token_files import Encoder, read_tokens, token_index, write_token_files

TEXTS = ["Hello,  world's\tend", None, "", "  ", "día ÉTÉ İstanbul <|endoftext|> x<|ENDOFTEXT|>", "a" * 5000, "Hello,  world's\tend",
         "a b ́c don't 12 34%", "ﬁ ẖ H̱   z"]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [(100 - i, text, "extra") for i, text in enumerate(TEXTS)]
    manifest = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, end_id=2)
    plain = Tokenizer.from_file(path)
    start, want = 0, []
    for doc_id, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_index(manifest).collect())) == want
    assert {r.doc_id: len(r.ids) for r in read_tokens(manifest).collect()} == {w[0]: w[2] for w in want}


def test_files_grow_batch_by_batch(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(40)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        found = read_tokens(write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, end_id=2)).collect()
    finally:
        spark.conf.set(setting, before)
    plain = Tokenizer.from_file(path)
    assert {r.doc_id: r.ids for r in found} == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_index(write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, 2)).count() == 0


def test_words_are_only_remembered_where_white_space_is_dropped():
    folder = os.environ["TOKENIZER_DIR"]
    found = {}
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(folder, file), encoding="utf-8") as spec:
            found[file] = Encoder(spec.read(), 2)
    assert found["word_bpe_49k.json"].by_word and not found["byte_bpe_50k.json"].by_word
    ids, counts = found["word_bpe_49k.json"].encode(pa.array(["a b", None]))
    assert counts.tolist() == [3, 1] and ids.tolist()[-1] == 2
