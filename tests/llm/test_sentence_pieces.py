import hashlib
import random

import pytest
import sentencepiece
from made_up import documents, rows_by_id

from shelfrank.llm import sentence_pieces as sp


def field(number: int, value: bytes) -> bytes:
    size, out = len(value), bytearray([number << 3 | 2])
    while size > 127:
        out.append(size & 127 | 128)
        size >>= 7
    return bytes(out) + bytes([size]) + value


def odd_texts():
    rng = random.Random(5)
    alphabet = "aAbe énß漢字🙂' .,\t\n\r  　ﬁ①Ａｶﾞ가각́̈\xa0​İ½™…\x00\x07\x85▁<0x41>"
    texts = {i: "".join(rng.choices(alphabet, k=rng.randrange(60))) for i in range(600)}
    return texts | {
        1_000: None, 1_001: "", 1_002: "   ", 1_003: "a" * 50_000, 1_004: "</s> <unk> <s>a", 1_005: "漢字かな 交じり文" * 3_000,
    }


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    """The model as it is, and the same pieces under two rules that change texts."""
    with open(sp.model_path(), "rb") as f:
        model = f.read()
    paths = {"as it is": sp.model_path()}
    for rule in ("nmt_nfkc", "nfkc_cf"):
        built_in = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        spec = dict(sp.message_fields(dict(sp.message_fields(built_in))[sp.NORMALIZER]))
        flags = b"".join(bytes([f << 3, rule == "nmt_nfkc"]) for f in (sp.DROP_EXTRA_SPACES, sp.ADD_PREFIX))
        path = tmp_path_factory.mktemp("models") / f"{rule}.model"
        path.write_bytes(model + field(sp.NORMALIZER, field(sp.CHARACTER_MAP, spec[sp.CHARACTER_MAP]) + flags))
        paths[rule] = str(path)
    return paths


@pytest.mark.parametrize("name", ["as it is", "nmt_nfkc", "nfkc_cf"])
def test_same_ids_as_the_library_and_spans_of_the_source(models, name):
    library = sentencepiece.SentencePieceProcessor(model_file=models[name])
    encoder = sp.PieceEncoder(models[name])
    for text in odd_texts().values():
        text = text or ""
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()
        if name == "as it is" and len(text) < 100:
            for i, a, b in zip(ids.tolist(), starts, ends):
                piece, source = library.id_to_piece(i), text.encode()[a:b].decode()
                if not library.is_byte(i):
                    assert piece.replace("▁", " ").removeprefix(" " if a == 0 else "") in (
                        source.replace("▁", " "), source.replace("▁", " ").removeprefix(" "))


def test_compiled_map_gives_longest_prefixes():
    built_in = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    normalize = sp.Normalizer(built_in.serialized_model_proto())
    assert normalize.map.longest("xｶﾞ", 1) == (2, "ガ") and normalize.map.longest("xｶ", 1) == (1, "カ")
    assert normalize.map.longest("x", 0) is None
    new, starts, ends = normalize("x ﬁｶﾞ")
    assert new == "▁x▁fiガ"
    assert starts.tolist() == [0, 0, 1, 2, 2, 3] and ends.tolist() == [0, 1, 2, 3, 3, 5]


def test_documents_and_report(spark):
    path, texts = sp.model_path(), odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, texts)
    coded = rows_by_id(sp.encode_documents(docs.withColumnRenamed("lang", "ids"), path))
    report = rows_by_id(sp.piece_report(docs, path))
    for i, text in texts.items():
        ids = library.encode(text or "")
        assert [p.ids for p in coded[i].pieces] == ids
        assert report[i].n_tokens == len(ids)
        assert report[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert report[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert report[i].bytes_reached == len((text or "").encode())
    ids = spark.createDataFrame([(1, library.encode("Hello wörld")), (2, []), (3, None)], "doc_id long, ids array<int>")
    assert [r[0] for r in ids.select(sp.decode(ids.ids, path)).collect()] == ["Hello wörld", "", ""]


def test_odd_tables(spark):
    assert sp.encode_documents(documents(spark, []), sp.model_path()).count() == 0
    assert sp.piece_report(documents(spark, [(None, "a"), (1, "a"), (1, "a")]), sp.model_path()).count() == 3
