import random

from nutrilake.llm import toxicity
from nutrilake.llm.toxicity import Lexicon, abuse_features, allowed_edits, fit_toxicity, held_out, quotations, score_toxicity
from tests.llm.conftest import ODD_TEXTS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, old = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(old[j] + (x != y), old[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_lexicon_equals_edit_distance():
    r = random.Random(3)
    terms = ["".join(r.choice("abé") for _ in range(r.randint(3, 11))) for _ in range(12)]
    lexicon = Lexicon(terms)
    for _ in range(4000):
        word = list(r.choice(terms))
        for _ in range(r.randint(0, 3)):
            i = r.randrange(len(word) + 1)
            word[i : i + r.randint(0, 1)] = r.choice(["", "a", "b", "é", "z"])
            word = word or ["a"]
        word = "".join(word)
        assert lexicon[word] == min((d for t in terms if (d := distance(word, t)) <= allowed_edits(t)), default=-1), word


def test_quoted_terms_weigh_less():
    lexicon = Lexicon(["grumblefish"])
    direct, quoted = (abuse_features(t, lexicon) for t in ("You grumblefish, you grumblfish!", 'They wrote "you grumblefish" to us.'))
    assert direct[:3] == [1, 1, 0] and quoted[:3] == [0, 0, 1] and direct[3] > quoted[3]


def test_held_out_accuracy(spark, texts):
    # Invented words stand for abuse.
    r = random.Random(7)
    bad = ["grumblefish", "snorkwit", "plonkard"]
    bodies = []
    for i, t in enumerate(texts(900, 40, seed=11)):
        words = t.split()
        for _ in range(r.randint(1, 3) if i % 3 == 0 else 0):
            term = r.choice(bad)
            words.insert(r.randrange(len(words) + 1), term if r.random() < 0.8 else term.replace("r", "", 1))
        bodies.append(" ".join(words))
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(bodies + ODD_TEXTS)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(901, None)], "doc_id long, toxic int")
    terms, model = fit_toxicity(documents, labels, ~held_out())
    assert set(bad) <= set(terms)
    got = score_toxicity(documents, terms, model).withColumn("held_out", held_out()).collect()
    judged = [(x.score >= 0.3) == (x.doc_id % 3 == 0) for x in got if x.held_out and x.doc_id < 900]
    assert len(got) == len(bodies) + len(ODD_TEXTS) and all(0 <= x.score <= 1 for x in got)
    assert sum(judged) / len(judged) > 0.98


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    terms, model = fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert terms == [] and [x.score for x in score_toxicity(documents, terms, model).collect()] == [0.5, 0.5]


def test_quotations_of_any_length_weigh_as_such():
    lexicon = Lexicon(["vile"])
    long = "word " * 300 + "\n"
    for a, b in ['""', "“”", "«»", "„“"]:
        text = f"He said: {a}{long}vile {long}{b} and left."
        assert abuse_features(text, lexicon)[:3] == [0, 0, 1]
    # A mark without a partner, such as that for inches, quotes nothing.
    assert abuse_features('A 5" vile thing, “vile', lexicon)[:3] == [2, 0, 0]
    assert quotations('"a “b” c" d "e"') == [(0, 8), (12, 14)]


def test_forgotten_states_do_not_change_matches(monkeypatch):
    words = [w for t in ("horrible", "nasty", "awful") for w in (t, t[:-1], "x" + t, t[::-1], t * 2)]
    want = [Lexicon(["horrible", "nasty"])[w] for w in words]
    monkeypatch.setattr(toxicity, "MOST_STATES", 1)
    lexicon = Lexicon(["horrible", "nasty"])
    assert [lexicon[w] for w in words] == want
