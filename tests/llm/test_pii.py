"""Surrogates on made-up personal data; no person, key or number is real."""

import re

from tickframe.llm import pii

TEXTS = [
    "Mail anna.k@mail.example.com or ANNA.K@mail.example.com, call +1 (076) 555-8046.",
    "anna.k@mail.example.com again; +1 076 555 8046; from 10.20.30.40, card 4111 1111 1111 1111",
    'token = "00112233445566778899aabbccddeeff00112233" and Frau Petrova met Herr Müller. SSN 123-45-6789',
    "4111111111111111",
    "1.2.3 costs 12345 and 555",
    None,
    "",
    "x" * 200_000 + " bob@example.org",
]


def run(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, entities int")
    return {r.row.doc_id: r for r in pii.replace_personal_data(docs).collect()}


def test_surrogates_keep_kind_format_and_coreference(spark):
    found = run(spark, [*TEXTS, TEXTS[0]])
    assert len(found) == len(TEXTS) + 1
    a, b, c = (found[i].text for i in range(3))
    mails = re.findall(r"[\w.]+@[\w.]+", a.lower() + " " + b.lower())
    assert len(set(m.strip(".") for m in mails)) == 1 and "anna" not in a.lower() + b.lower()
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", a)[0]
    assert phone != "+1 (076) 555-8046"
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", re.search(r"\+1 \d{3} \d{3} \d{4}", b)[0])
    assert re.search(r"from \d+\.\d+\.\d+\.\d+, card \d{4} \d{4} \d{4} \d{4}$", b)
    assert re.search(r"\d{4} \d{4} \d{4} \d{4}$", b)[0].replace(" ", "") == found[3].text != TEXTS[3]
    assert re.fullmatch(r'token = "[0-9a-f]{40}" and Frau [A-Z]\w+a met Herr [A-Z]\w+r\. SSN \d{3}-\d{2}-\d{4}', c)
    assert "Petrova" not in c and "0011" not in c and "Müller" not in c
    assert [found[i].text for i in (4, 5, 6)] == [TEXTS[i] for i in (4, 5, 6)]
    assert found[7].text.startswith("x" * 200_000 + " ") and "bob@" not in found[7].text
    assert found[8].text == a and found[8].row.entities == 5
    assert [e.kind for e in found[2].entities] == ["secret", "name", "name", "ssn"]


def test_different_entities_stay_different(spark):
    """Addresses of one letter leave so few surrogates that draws collide."""
    texts = [f"{v}{w}@a.example.com" for v in "aeiou" for w in "aei"]
    found = [r.text for r in run(spark, texts).values()]
    assert len(set(found)) == len(texts) and not set(found) & set(texts)


def test_short_names_find_free_surrogates(spark):
    """All names of two letters: none is free before surrogates get longer."""
    names = ["Mr. Yu", "Ms. Xu"] + [f"Mr. {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    found = {names[i]: r.text for i, r in run(spark, names).items()}
    assert all(re.fullmatch(r"M[rs]\. [A-Z][a-z]+", t) for t in found.values())
    bare = {name[4:]: text[4:] for name, text in found.items()}
    assert len(set(bare.values())) == len(bare) == 105 and not set(bare.values()) & set(bare)


def test_keys_in_capitals(spark):
    key = "00AA11BB22CC33DD44EE55FF6677889900AABBCC"
    upper, lower, mixed = (r.text for _, r in sorted(run(spark, [f'TOKEN = "{key}"', key.lower(), key[:20] + key[20:].lower()]).items()))
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{40}"', upper) and key not in upper
    assert lower == upper[9:-1].lower() == mixed.lower()


def test_neighbouring_and_international_numbers(spark):
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 000000 00009", "4111111111111111", "6200000000000000003"]
    phones = ["+14155552671", "+44 20 7946 0958", "0171 2345678", "020 7946 0958", "+33 6 12 34 56 78", "+49 (0)30 123456"]
    texts = [" ".join(cards), "4111 1111 1111 1111 2027", "; ".join(phones), "0171 2345678 4111 1111 1111 1111", "on 06.12.24 or 06/2024"]
    found = run(spark, texts)
    kinds = {i: [e.kind for e in r.entities] for i, r in found.items()}
    assert kinds == {0: ["card"] * 5, 1: ["card"], 2: ["phone"] * 6, 3: ["phone", "card"], 4: []}
    assert all(re.sub(r"\d", "0", found[i].text) == re.sub(r"\d", "0", t) for i, t in enumerate(texts))
    assert found[1].text.endswith(" 2027") and not any(n in found[i].text for n in cards + phones for i in range(4))


def test_every_letter_has_others(spark):
    texts = ["Frau Yyßy", "Mr. Qjxÿ", "Господин Йъщь", "石@例え.example.com", "Mr. Ѹѡѯ"]
    assert not set(texts) & {r.text for r in run(spark, texts).values()}


def test_names_leave_no_part_behind(spark):
    texts = [
        "Mr. John Smith wrote; Mr. Smith signed. John Smith left, and SMITH's hat with him.",
        "Dr. Adams met Prof. Lee, Anna Petrova and Herr Dr. von Braun-Vogel. The Adams file.",
        "Smith and sons sell lead.",
        "Frau Anna Petrova. Anna called. Господин Иванов и Анна Каренина.",
    ]
    found = {i: r.text for i, r in run(spark, texts).items()}
    given, last = re.match(r"Mr\. (\w+) (\w+) wrote", found[0]).groups()
    assert found[0] == f"Mr. {given} {last} wrote; Mr. {last} signed. {given} {last} left, and {last.upper()}'s hat with him."
    assert not re.search("Adams|Lee|Anna|Petrova|Braun|Vogel", found[1]) and " von " in found[1]
    assert re.fullmatch(r"Dr\. (\w+) met .*\. The \1 file\.", found[1])
    assert found[2] == texts[2]
    anna = re.match(r"Frau (\w+a) \w+a\. \1 called\. Господин [а-яА-Я]+ и [а-яА-Я]+ [а-яА-Я]+а\.$", found[3])
    assert anna and f" {anna[1]} " in found[1] and "Анна" not in found[3]


def test_cards_stay_valid_and_country_codes_do_not_matter(spark):
    cards = [str(4000000000000000 + 7919 * i) for i in range(40)]
    found = run(spark, [*cards, "+1 415 555 2671", "415-555-2671"])
    for i in range(40):
        digits = [int(c) for c in reversed(found[i].text)]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert found[40].text.startswith("+1 ") and found[40].text[3:] == found[41].text.replace("-", " ") != "415 555 2671"


def test_key_comes_from_the_caller(spark):
    docs = spark.createDataFrame([(1, "bob.miller@example.org")], "doc_id long, text string")
    once = lambda key: pii.replace_personal_data(docs, key=key).first().text
    assert once("a") == once("a") != once("b") and once(None) != once(None)


def test_empty_table(spark):
    assert run(spark, []) == {}
