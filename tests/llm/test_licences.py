import random
import re

import pytest
from made_up import documents, rows_by_id

from shelfrank.llm import licences

NOTICE = next(p for p, label in licences.NOTICES.items() if label == "bsd")


def scan_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = []
    for phrase, label in licences.NAMES.items():
        p = phrase.split()
        at += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in at]
    labels = ",".join(sorted({label for _, label in at}))
    return len(words), len(at), min(starts, default=None), max(starts, default=None), labels


def test_names_are_found_wherever_their_words_stand(spark):
    rng = random.Random(1)
    pieces = ["GNU", "General", "Public", "License", "Apache", "cc", "BY", "MIT", "license", "é", "É", "x9", "cc by"]
    texts = {i: rng.choice([" ", "-", "\n", " "]).join(rng.choices(pieces, k=rng.randrange(60))) for i in range(200)}
    texts |= {900: None, 901: "", 902: "...", 903: "MIT", 904: "mit license", 905: "cc by cc by cc-by " * 3_000}
    found = rows_by_id(licences.licence_report(documents(spark, texts)))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == scan_by_hand(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_may_differ_in_a_few_words(spark):
    words = NOTICE.split()
    dropped = " ".join(words[:6] + words[7:])
    added = " ".join([*words[:6], "really", *words[6:]])
    half = " ".join(words[: len(words) // 2])
    shuffled = " ".join(sorted(words))
    found = rows_by_id(licences.licence_report(documents(spark, {1: dropped, 2: added, 3: half, 4: shuffled})))
    assert [found[i].labels for i in (1, 2, 3, 4)] == ["bsd", "bsd", "", ""]


def test_word_pairs_in_another_order_are_no_copy(spark):
    rng, words = random.Random(7), NOTICE.split()
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    once = " ".join(rng.sample(pairs, len(pairs)))
    anew = " ".join(" ".join(rng.sample(pairs, len(pairs))) for _ in range(20))
    spread = " ".join(" ".join([*words[i : i + 4], "and", "so", "on"]) for i in range(0, len(words), 4))
    texts = {1: once, 2: " ".join([once] * 20), 3: anew, 4: spread, 5: f"{anew} {NOTICE} {anew}"}
    found = rows_by_id(licences.licence_report(documents(spark, texts)))
    assert [found[i].labels for i in texts] == ["", "", "", "", "bsd"]


def test_later_clauses_tell_the_licence(spark):
    texts = {
        "mit": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
            LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
        "bsd": """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
            WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
            PARTICULAR PURPOSE ARE DISCLAIMED.""",
        "isc": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
            INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
        "apache": "See the License for the specific language governing permissions and limitations under the License.",
    }
    found = rows_by_id(licences.licence_report(documents(spark, dict(enumerate(texts.values())))))
    assert [found[i].labels for i in range(len(texts))] == list(texts)


def test_every_clause_is_found_alone_under_its_own_label(spark):
    assert max(len(phrase.split()) for phrase in licences.NOTICES) <= 64
    found = rows_by_id(licences.licence_report(documents(spark, dict(enumerate(licences.NOTICES)))))
    for i, label in enumerate(licences.NOTICES.values()):
        assert set(found[i].labels.split(",")) - set(found[i].base_labels.split(",")) <= {label}
        assert label in found[i].labels.split(",") and found[i].score == 1


def test_spans_tell_where_a_phrase_starts(spark):
    spans = licences.licence_spans(documents(spark, {1: "see the MIT License and the mit-license"}))
    assert sorted(r.start for r in spans.where("exact and cover = 1").collect()) == [2, 6]


@pytest.mark.parametrize("rows", [[], [(None, "mit license"), (5, "mit license"), (5, "mit license")]])
def test_odd_tables(spark, rows):
    report = licences.licence_report(documents(spark, rows)).collect()
    assert {r.doc_id: r.labels for r in report} == {i: "mit" for i, _ in rows}
