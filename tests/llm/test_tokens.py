"""Token ids against the sentencepiece library; all texts here are made up for the tests."""

import os
import random

import pytest
import sentencepiece

from formline.llm.tokens import read_vocabulary, text_of_ids, token_ids
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(pieces):
    pick = random.Random(3)
    odd = [" ", "  ", "▁", "\n", "\r\n", "\t", "\0", "0", "12", "</s>", "<0x0A>", "é", "é", "ﬁ", "中国", "हि", "😀", "​", "'s"]
    texts = ["".join(pick.choice(odd if k % 3 else pieces) for _ in range(pick.randint(1, 15))) for k in range(3000)]
    return texts + ["", None, " " * 5000, "x" * 4000 + "ing" * 4000, "中国" * 4000, "the same", "the same"]


def test_ids_and_texts_equal_the_library(spark, model_file):
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file), read_vocabulary(model_file)
    texts = odd_texts([p.replace("▁", " ") for p in vocabulary.pieces[259:]])
    table = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")
    found = table.withColumn("tokens", token_ids(F.col("text"), vocabulary))
    found = found.withColumn("decoded", text_of_ids(F.col("tokens"), vocabulary)).orderBy("ids").collect()
    assert [r.tokens for r in found] == [library.encode(t or "", add_eos=True) for t in texts]
    assert [r.decoded for r in found] == [library.decode(r.tokens) for r in found]
    assert table.limit(0).select(token_ids(F.col("text"), vocabulary)).count() == 0


def test_any_ids_decode_as_in_the_library(spark, model_file):
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file), read_vocabulary(model_file)
    pick = random.Random(5)
    lists = [[pick.choice([pick.randrange(3, 32_000), pick.randrange(3, 259), 0]) for _ in range(8)] for _ in range(2000)]
    lists += [[], [2], [259, 261], [2, 259, 261], [35, 261], [3 + 0xE2, 3 + 0x82, 262]]
    table = spark.createDataFrame([(i, x) for i, x in enumerate([*lists, None])], "i long, x array<int>")
    found = [r.t for r in table.select("i", text_of_ids(F.col("x"), vocabulary).alias("t")).orderBy("i").collect()]
    assert found[:-1] == [library.decode(x) for x in lists]
    assert found[-1] is None
