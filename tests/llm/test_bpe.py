import hashlib
import os
import random
import struct

import pytest
from made_up import documents, rows_by_id
from tokenizers import Tokenizer

from shelfrank.llm import bpe


def odd_texts():
    rng = random.Random(3)
    alphabet = "aAbeénß漢字🙂' .,\t\n\r  ́가İIı0123456789-_/<|>\x00\x1f\x85"
    texts = {i: "".join(rng.choices(alphabet, k=rng.randrange(80))) for i in range(400)}
    texts |= {
        1_000: None,
        1_001: "",
        1_002: " \n\t ",
        1_003: "supercalifragilistic" * 2_000,  # one word without a space
        1_004: "<|endoftext|> a<|startoftext|>b <|endoftext|" * 5,
        1_005: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)),
        1_006: "漢字かな交じり文" * 3_000,
        1_007: "don't we'll " * 4_000,
    }
    return texts


def test_same_ids_and_text_as_the_tokenizer(spark):
    path = bpe.tokenizer_path()
    whole = Tokenizer.from_file(path)
    whole.no_truncation()
    whole.no_padding()
    texts = odd_texts()
    docs = bpe.encode_documents(documents(spark, texts), path)
    found = rows_by_id(docs.withColumn("decoded", bpe.decode(docs.ids, path)))
    for i, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(found[i].ids) // 4}I", found[i].ids)) == ids, text
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == whole.decode(ids, skip_special_tokens=False)


def test_report_has_digests(spark):
    path = bpe.tokenizer_path()
    docs = documents(spark, odd_texts())
    apart = docs.select("doc_id", bpe.encode(docs.text, path).alias("ids"))
    apart = rows_by_id(apart.withColumn("decoded", bpe.decode(apart.ids, path)))
    for i, r in rows_by_id(bpe.token_report(docs, path)).items():
        assert r.ids_sha256 == hashlib.sha256(apart[i].ids).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(apart[i].decoded.encode()).hexdigest()
    row = bpe.token_report(documents(spark, {7: "Hello world"}), path).first()
    ids = Tokenizer.from_file(path).encode("Hello world", add_special_tokens=False).ids
    assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()


def test_odd_tables(spark):
    assert bpe.encode_documents(documents(spark, []), bpe.tokenizer_path()).count() == 0
    twice = documents(spark, [(None, "a"), (1, "a"), (1, "a")]).withColumnRenamed("lang", "ids")
    assert bpe.encode_documents(twice, bpe.tokenizer_path()).count() == 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_path_comes_from_the_environment():
    assert os.path.exists(bpe.tokenizer_path())
