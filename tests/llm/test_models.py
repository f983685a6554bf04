"""Toxicity and language models on made-up texts: restoring, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tabletext.llm import language, toxicity

PLAIN = "the stupid clown is an idiot and a moron while others sit in the warm summer garden reading a good book about history".split()


@pytest.fixture(scope="module")
def cost(spark):
    draw = random.Random(1)
    texts = [(" ".join(draw.choices(PLAIN, k=50)),) for _ in range(50)]
    return toxicity.character_model(spark.createDataFrame([*texts, (None,), ("",)], "text string"))


def test_character_counts_equal_a_plain_count():
    rows = next(toxicity._trigrams(iter([pa.record_batch({"text": ["Ab", None, "", "é"]})])))
    code = lambda *c: (c[0] * 28 + c[1]) * 28 + c[2]
    counts = dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
    assert counts[code(0, 1, 2)] == counts[code(1, 2, 0)] == counts[code(0, 27, 27)] == 1


@pytest.mark.parametrize("disguised, plain", [
    ("1d10t", "idiot"), ("m0r0n", "moron"), ("stuuupid", "stupid"), ("5tup1d", "stupid"), ("cl0wwwn", "clown"), ("summer", "summer"), ("good", "good"),
])
def test_disguised_words_are_restored(cost, disguised, plain):
    assert toxicity.restore(disguised, cost) == plain


def test_whole_texts_are_restored(cost):
    texts = ["You 1D10T, s t u p i d c.l.o.w.n!", None, "Just 12 plain words, in 2024.", "Ünder É"]
    found = list(toxicity.restored_words(pa.array(texts), cost))
    assert {"you", "idiot", "stupid", "clown"} <= found[0]
    assert found[1] == set() and found[2] == {"just", "plain", "words", "in"} and found[3] == {"ünder", "é"}


def cheapest_reading(letters: str, cost) -> float:
    """Every way to cut the letters into words and to read them, tried one by one."""
    def read(rest: str, a: int, b: int, before: str, run: int) -> list[float]:
        ends = [cost[a, b, 0] + toxicity.WORD_COST + (min(read(rest, 0, 0, "", 0)) if rest else 0)] if b or not rest else []
        if not rest:
            return ends
        ch, run = rest[0], run + 1 if rest[0] == before else 1
        options = [(x, toxicity.STAND_IN_COST) for x in toxicity.LEET.get(ch, "")]
        if ch.isalpha():
            options = [(ch, toxicity.KEEP_THIRD_COST if run > 2 else 0.0)]
            options += [("", toxicity.DROP_REPEAT_COST if run == 2 else 0.0)] * (run > 1)
        for letter, extra in options:
            c = ord(letter) - 96 if letter else b
            state = (b, c) if letter else (a, b)
            ends += [extra + (cost[a, b, c] if letter else 0) + x for x in read(rest[1:], *state, ch, run)]
        return ends

    return min(read(letters, 0, 0, "", 0))


def test_spaced_words_are_those_of_all_readings(cost, monkeypatch):
    monkeypatch.setattr(toxicity, "UNSURE", 1e-9)
    for letters in ("astupid", "idi0t", "inthe", "sittin", "a1d10t"):
        found = toxicity.spaced_words(" ".join(letters), cost)
        whole = min(
            sum(list(toxicity._readings(part, cost))[-1][0] + toxicity.WORD_COST for part in parts)
            for parts in ([letters], *([letters[:i], letters[i:]] for i in range(1, len(letters))),
                          *([letters[:i], letters[i:j], letters[j:]] for i in range(1, len(letters)) for j in range(i + 1, len(letters))))
        )
        assert whole == pytest.approx(cheapest_reading(letters, cost))
        assert all(len(word) > 2 for word in found)


def made_up_labelled(n: int, seed: int):
    """Neutral words, with an insult, plain or disguised, in every fourth text."""
    draw = random.Random(seed)
    insults = ["idiot", "moron", "1d10t", "m0r0n", "idiooot"]
    rows = []
    for i in range(n):
        words = draw.choices(PLAIN[9:], k=30)
        if i % 4 == 0:
            words[draw.randrange(30)] = draw.choice(insults)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_insults_are_caught_and_clean_texts_left_alone(spark):
    rows = made_up_labelled(400, 3)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x"), (None, "idiot", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc.doc_id: r.score for r in toxicity.scored(docs.repartition(4), labels).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in rows)
    assert 0 <= got[900] == got[901] < 0.5 <= got[None] <= 1
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 302
    assert toxicity.scored(docs.limit(0), labels).count() == 0
    assert toxicity.scored(docs, labels.limit(0)).where("score >= 0.5").count() == 0


def test_insults_disguised_at_their_end_or_by_a_doubled_letter_are_caught(spark):
    """Made-up texts: the insults are learned in plain spelling only."""
    draw = random.Random(5)
    plain = ["worthless", "stupid", "moron", "loser"]
    neutral = lambda: draw.choices(PLAIN[9:], k=20)
    rows = [(i, " ".join([*neutral(), plain[i % 4]]), 1) for i in range(80)] + [(i, " ".join(neutral()), 0) for i in range(80, 200)]
    rows += [(i, " ".join([*neutral(), "looser"]), 0) for i in range(200, 210)]
    toxic = ["worthle$$", "stuupid", "morron", "w0rthless", "worthlless", "worthlesss", "(worthle$$)", "stupid$", "stupid/good$", "STUPID1",
             "a s t u p i d man", "what a m-o-r-o-n", "u r a l.0.s.e.r"]
    clean = ["looser", "summer!", "good$", "book1", "a!", "a b c d e f", "s u m m e r"]
    asked = [(1000 + i, f"the garden is warm {word} in summer") for i, word in enumerate(toxic + clean)]
    docs = spark.createDataFrame([r[:2] for r in rows] + asked, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(docs, labels).where("doc_id >= 1000").collect()}
    assert {word for (i, _), word in zip(asked, toxic + clean) if i in kept} == set(clean)


SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["schr", "ein", "ung", "ber"], "xc": ["qué", "ción", "ar", "os"], "xd": ["th", "ing", "ea", "ow"]}


def sentences(n: int, seed: int):
    draw = random.Random(seed)
    word = lambda lang: "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(draw.randint(3, 40))), lang) for i in range(n) for lang in [draw.choice(sorted(SYLLABLES))]]


def test_languages_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = language.fit(spark.createDataFrame([*sentences(300, 1), (1000, None, "xa"), (1001, "a", None)], schema), max_per_language=50)
    test = sentences(200, 2)
    docs = spark.createDataFrame([*test, (500, None, "xa"), (501, "12 !?", "xa"), (502, "", None), (503, "½ ² ①", "xa")], schema).repartition(3)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in test) >= 198
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].ambiguous for i in (500, 501, 502, 503))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_both_ways_to_fit_agree():
    draw = np.random.default_rng(1)
    x = np.abs(draw.normal(size=(30, 29)))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    names = [f"x{i % 3}" for i in range(30)]
    wide = language.Model(np.pad(x, ((0, 0), (0, 3))), names)
    long = language.Model(x, names)
    assert np.allclose(wide.weights[:29], long.weights) and np.allclose(wide.reliability, long.reliability)


@pytest.mark.parametrize("n", [1, 2, 4, 5, 12])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len({tuple(c) for c in codes.tolist()}) == n


def test_insults_that_come_together_are_all_learned(spark, cost):
    draw = random.Random(5)
    insults, neutral = ["stupid", "clown", "idiot", "moron"], PLAIN[9:]
    toxic = [draw.choices(neutral, k=20) + draw.sample(insults, 3) for _ in range(60)]
    toxic += [["idiot", "an", "oddity", "copied", "often"]] * 30  # its other words are no insults
    rows = [(" ".join(t), 1) for t in toxic] + [(" ".join(draw.choices(neutral, k=20)), 0) for _ in range(200)]
    found = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"), cost)
    assert set(insults) <= set(found) and not {"oddity", "copied", "often"} & set(found)
