"""Surrogates: format, distinctness and coreference. All personal data here is made up for the test."""

import os
import re

import pytest

from cohortkit.llm import surrogates
from cohortkit.llm.surrogates import _luhn, entities, surrogate, with_surrogates

SCHEMA = "doc_id long, text string, kind string, n_replaced int"
KEY = b"test"


def test_formats_are_kept():
    card = "4111 1111 1111 111" + str(_luhn("411111111111111"))
    for kind, value in [("email", "Anna.12@mail.example.com"), ("ip", "10.200.3.4"), ("phone", "+1 (017) 555-7713"), ("number", card), ("hex", "0a" * 20), ("iban", "DE89 3704 0044 0532 0130 00")]:
        new = surrogate(value, kind, KEY)
        assert new != value and [k for *_, k in entities(new)] == [kind]
        if kind not in ("ip", "hex"):
            shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s)))
            assert shape(new) == shape(value)
    digits = surrogate(card, "number", KEY).replace(" ", "")
    assert int(digits[-1]) == _luhn(digits[:-1])
    assert len({surrogate(f"{i:03d}", "secret", KEY) for i in range(1000)}) == 1000


def test_names_match_gender_and_script():
    found = entities("Frau Anna Schmidt met Mr. Schmidt and Госпожа Анна Иванова.")
    assert [k for *_, k in found] == ["female", "family", "family", "female", "family"]
    assert surrogate("Anna", "female", KEY).endswith("a") and re.fullmatch("[А-Я][а-я]+а", surrogate("Анна", "female", KEY))


def test_distinct_and_coreferent(spark, monkeypatch):
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "_name", lambda word, kind, key, attempt: "Same" if attempt == 0 else f"New{word}{attempt}")
    assert real("Anna", "female", KEY) == "Same"
    rows = [(1, "Ms Anna Berg wrote a@x.example.com, then b@x.example.com."), (2, "Mail a@x.example.com or call +1 (017) 555-7713!"), (3, "Frau Anna Berg"), (4, None), (5, ""), (6, "no data, 3 words"), (2, "Mail a@x.example.com or call +1 (017) 555-7713!"), (None, "8.8.4.4")]
    frame = spark.createDataFrame([(i, t, "k", 9) for i, t in rows], SCHEMA)
    out = with_surrogates(frame, KEY)
    assert out.columns == ["doc_id", "text", "kind", "n_replaced"]
    got = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in out.collect()}
    assert out.count() == 8 and got[4] == (None, 0) and got[5] == ("", 0) and got[6] == ("no data, 3 words", 0)
    assert got[1][1] == 4 and got[2][1] == 2 and got[None][1] == 1 and "8.8.4.4" not in got[None][0]
    mails = re.findall(r"\S+@[\w.]+\w", got[1][0])
    assert len(set(mails)) == 2 and mails[0] in got[2][0] and "a@x.example.com" not in got[1][0] + got[2][0]
    assert got[3][0].split()[1:] == got[1][0].split()[1:3] and with_surrogates(frame.limit(0), KEY).count() == 0


def test_names_are_replaced_wherever_they_recur(spark):
    rows = [(1, "Mrs Anna Keller called. Keller will write again, said KELLER's office; Anna agreed."), (2, "Prof. Dr. Anna Keller, Mme Durand and Sra. Ruiz met. Durand left; Ruiz stayed.")]
    got = {r["doc_id"]: r for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    assert not re.search("(?i)anna|keller|durand|ruiz", got[1]["text"] + got[2]["text"])
    given, family = re.match(r"Mrs (\w+) (\w+) called", got[1]["text"]).groups()
    assert got[1]["text"] == f"Mrs {given} {family} called. {family} will write again, said {family.upper()}'s office; {given} agreed."
    assert got[2]["text"].startswith(f"Prof. Dr. {given} {family}, Mme ") and (got[1]["n_replaced"], got[2]["n_replaced"]) == (5, 6)


def test_spellings_of_a_name_share_a_surrogate_after_a_clash(spark, monkeypatch):
    real = surrogates._name
    monkeypatch.setattr(surrogates, "_name", lambda word, kind, key, attempt: "Ladaker" if attempt == 0 else real(word, kind, key, attempt))
    rows = [(1, "Mr Keller wrote. KELLER signed, and Mr LADAKER too."), (2, "Ms Ruiz met Mr. KELLER")]
    got = {r["doc_id"]: r["text"] for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    first, second, third = re.fullmatch(r"Mr (\w+) wrote. (\w+) signed, and Mr (\w+) too.", got[1]).groups()
    assert second == first.upper() != third and got[2].endswith(f"Mr. {second}")
    assert not re.search("(?i)keller|ladaker|ruiz", got[1] + got[2])


def test_full_names_are_replaced_in_documents_without_a_title(spark):
    rows = [(1, "Dear Mrs Anna Keller, hello."), (2, "Yesterday Anna Keller left. Then Keller slept."), (3, "Anna Smith and Peter Keller stay.")]
    got = {r["doc_id"]: r for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    given, family = re.search(r"Mrs (\w+) (\w+),", got[1]["text"]).groups()
    assert got[2]["text"] == f"Yesterday {given} {family} left. Then {family} slept." and got[2]["n_replaced"] == 3
    assert got[3]["text"] == rows[2][1] and got[3]["n_replaced"] == 0


def test_dates_of_birth_and_passports(spark):
    found = entities("Born on 12.03.1980, passport no. AB1234567, DOB: 1979-12-31; built 1980-01-01")
    assert [k for *_, k in found] == ["born", "passport", "born"]
    assert re.fullmatch(r"\d\d\.\d\d\.19\d\d", surrogate("12.03.1980", "born", KEY)) and surrogate("31.02.1980", "born", KEY)
    assert len({surrogate(f"1980-03-{d:02d}", "born", KEY) for d in range(1, 32)}) == 31


@pytest.fixture
def own_checkpoints(spark, tmp_path):
    """A checkpoint folder that holds nothing of other tests, whose made-up texts name people too."""
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    yield
    spark.sparkContext.setCheckpointDir(os.path.dirname(before))


def test_no_personal_data_is_written(spark, own_checkpoints):
    rows = [(1, "Mrs Anna Keller, anna.keller@mail.example.com"), (2, "Yesterday Anna Keller left.")]
    with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    for where, _, files in os.walk(folder):
        for name in files:
            with open(os.path.join(where, name), "rb") as f:
                assert not re.search(rb"(?i)anna|keller", f.read())


def test_a_key_is_required(spark):
    with pytest.raises(ValueError):
        with_surrogates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), b"")
