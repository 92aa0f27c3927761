import hashlib

from made_up import rows_by_id

from shelfrank.llm import chat

TURNS = "conv_id long, turn long, role string, text string"

# Made-up turns; some hold the template's own marks.
SAID = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi <|end|>\n"), (1, 2, "assistant", "\\<|user|>\\\\ ok"),
    (2, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 2, "assistant", "c"),
    (3, 0, "user", None), (3, 1, "assistant", ""), (3, None, None, "no role"),
    (4, 0, "<|x|>", "\\"), (4, 0, "<|x|>", "\\"), (4, 1, "assistant", "🙂é\r\n" * 50_000),
    (None, 0, "user", "lost"),
]


def by_hand(conv_id):
    turns = sorted(
        ((t is not None, t, r or "", x or "") for c, t, r, x in SAID if c == conv_id), key=lambda x: (x[0], x[1] or 0, x[2:])
    )
    said = "".join(f"{r}\n{x}\n" for _, _, r, x in turns)
    trained = "".join(x for _, _, r, x in turns if r == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), digest(said), len(trained), digest(trained)


def test_turns_can_be_read_back(spark):
    formatted = chat.format_turns(spark.createDataFrame(SAID, TURNS).repartition(4))
    found = rows_by_id(chat.read_back(formatted), "conv_id")
    assert found.keys() == {1, 2, 3, 4}
    for i, r in found.items():
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == by_hand(i)
    assert {i: r.in_order for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False}
    written = "".join(s.text for r in formatted.where("conv_id = 2").orderBy("position").collect() for s in r.segments)
    assert found[2].formatted_chars == len(written)


def test_no_turns(spark):
    assert chat.read_back(chat.format_turns(spark.createDataFrame([], TURNS))).count() == 0


def test_another_template(spark):
    template = chat.Template(opening="[", closing="]", trained=("user", "assistant"))
    found = chat.read_back(chat.format_turns(spark.createDataFrame(SAID, TURNS), template), template)
    assert rows_by_id(found, "conv_id")[2].loss_chars == 3
