"""License wording: templates with optional and replaceable regions, and places of names."""

import re

import pytest

from cohortkit.llm import licenses, queries

MIT = next(t for x, t in licenses.read_templates(licenses.TEMPLATES.read_text()) if x == "mit" and "hereby granted" in t)


def filled(template, optional=True, replaced=None):
    """A text that ``template`` describes, with or without its optional wording."""
    if not optional:
        while "<<beginOptional>>" in template:
            template = re.sub(r"<<beginOptional>>(?:(?!<<beginOptional>>).)*?<<endOptional>>", " ", template, flags=re.DOTALL)
    template = re.sub(r"<<(?:begin|end)Optional>>", " ", template)
    return re.sub(r'<<var;.*?original="(.*?)".*?>>', lambda m: replaced or m[1], template, flags=re.DOTALL)


def accepted(text, templates=None):
    automaton = licenses.compiled(templates or licenses.read_templates(licenses.TEMPLATES.read_text()))
    return automaton.passages(licenses.words_of(text.encode()), lambda w: automaton.step(automaton.starts, w))


def test_every_template_accepts_its_own_text_with_and_without_optional_wording():
    for label, template in licenses.read_templates(licenses.TEMPLATES.read_text()):
        for optional in (True, False):
            text = filled(template, optional)
            n = len(licenses.words_of(text.encode()))
            assert (label, 3, 3 + n) in accepted(f"Some other words. {text.upper()}; and more"), (label, optional)


def test_mandatory_wording_must_match_exactly():
    assert accepted(filled(MIT, replaced="Jane Doe or her heirs"))
    assert not accepted(filled(MIT).replace("free of charge", "for a charge"))
    assert not accepted(filled(MIT).replace("without restriction", "restriction"))
    assert not accepted(filled(MIT, replaced="word " * 13))


def test_passages_of_small_templates():
    templates = [("x", 'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="n";original="1";match="[0-9]+">> d')]
    assert accepted("a b c 1 d a 2 3 D, a c 4 d a b 5 d", templates) == [("x", 0, 5), ("x", 5, 9), ("x", 13, 17)]
    for wrong in ("<<beginOptional>>a", "<<beginOptional>>a<<endOptional>>", "a <<other>>"):
        with pytest.raises(ValueError):
            accepted("a", [("x", wrong)])


def test_scan_counts_words_and_places(spark):
    texts = ["The MIT-License, mit license", None, "", "General public. license! GENERAL PUBLIC", "Released under the MIT License.", "İMIT licensé"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs, queries.LICENSE_NAMES).collect()}
    assert [found[i]["n_words"] for i in range(6)] == [5, 0, 0, 5, 5, 2]
    assert [[tuple(x) for x in found[i]["named"]] for i in range(6)] == [[("mit", 1, 3), ("mit", 3, 5)], [], [], [("gpl", 0, 3)], [("mit", 3, 5)], []]
    assert [tuple(x) for x in found[4]["worded"]] == [("mit", 0, 5)] and not found[0]["worded"]
