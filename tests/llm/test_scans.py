import random
import re

from strata.llm import personal_data, secret_scan
from strata.llm.personal_data import find_personal_data, luhn
from strata.llm.secret_scan import find_secrets, random_strings
from tests.llm.rows import documents


def digits(text):
    return re.sub("[^0-9]", "", text)


# Plain patterns and conditions for the base kinds.
PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
               lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}
# Made-up fragments that the test joins to strings which look like personal data or credentials.
PERSONAL_BITS = ["@", ".", "+", "1", "23", "456", "255", "300", " ", "-", "(", ")", "a", "b.c", "x@y.z", "4111111111111111", "10.0.0.1", "é", "%", "0"]
SECRET_BITS = ["password", "Secret", "api_key", "=", ":", " ", "'", '"', "AKIA", "0123456789abcdef", "deadbeef", "QWERTY12345678", "x", "_", "tok", "token", "ſecret"]


def expected(patterns, text):
    return sorted((kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in pattern.finditer(text) if holds(m))


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(15_000):
        text = "".join(rng.choices(PERSONAL_BITS, k=rng.randrange(22)))
        assert sorted(s for s in find_personal_data(text) if s[0] in PERSONAL) == expected(PERSONAL, text), text
        text = "".join(rng.choices(SECRET_BITS, k=rng.randrange(14)))
        assert sorted(s for s in find_secrets(text) if s[0] in SECRET) == expected(SECRET, text), text


def test_cues_and_schemes():
    # Made up; the account number is the usual example of its format.
    text = "IBAN: DE89 3704 0044 0532 0130 00, or https://user:pw123@host.example/x; iban DE00 3704 0044 0532 0130 00"
    found = [(kind, text[a:b]) for kind, a, b in find_personal_data(text) if kind in ("account", "login")]
    assert found == [("account", "DE89 3704 0044 0532 0130 00"), ("login", "user:pw123")]


def test_account_numbers_among_other_words():
    # Made up; the account numbers are the usual examples of their formats.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947"
    for before, number, after in [("IBAN: ", german, " BIC: COBADEFFXXX"), ("IBAN ", german, " 2024 05 12"), ("IBAN No. ", german, ""),
                                  ("account number: ", british, " A1"), ("Account (IBAN) of the holder is ", norwegian, " OK"),
                                  ("IBAN" + " " * 99, german, "."), ("IBAN", british, ""), ("KONTO\n", norwegian, " 12 34 56")]:
        text = before + number + after
        assert [text[a:b] for kind, a, b in find_personal_data(text) if kind == "account"] == [number], text
    for text in [f"IBAN {german}1", "account " + "word " * 9 + german, german, "IBAN DE89 3704 0044 0532 0130 01 BIC"]:
        assert not [s for s in find_personal_data(text) if s[0] == "account"], text


def test_random_strings_of_every_encoding_and_length():
    rng = random.Random(7)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (lower, upper, lower + "234567", upper + "234567", lower + digits, upper + digits, lower + upper,
                     lower + upper + digits, lower + upper + digits + "+/", lower + upper + digits + "-_"):
        for size in (20, 32, 48, 64, 100, 128, 200):
            keys = ["".join(rng.choices(alphabet, k=size)) for _ in range(100)]
            assert sum(random_strings([k])[0] for k in keys) >= (80 if size == 20 else 90), (alphabet, size)
    words = ["order", "customer", "information", "from", "the", "international", "list", "between"]
    for year in ("", "2019"):
        plain = ["".join(rng.choices(words, k=5)) + year for _ in range(200)]
        assert not any(random_strings([w])[0] or random_strings([w.upper()])[0] for w in plain)


def test_random_strings_are_told_from_words():
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=32)) for _ in range(200)]
    words = ["".join(rng.choices(["get", "User", "Name", "From", "the", "/list", "path", "-with", "Order", "2021"], k=8)) for _ in range(200)]
    assert sum(random_strings([k])[0] for k in keys) > 185
    assert not any(random_strings([w])[0] for w in words)
    assert random_strings([]) == [] and random_strings(["1" * 30, "a" * 40]) == [False, False]


def test_scans_of_odd_tables(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "a@b.cd password=abcdefabcdef12"), (2, "9" * 60_000)])
    for scan in (personal_data.personal_data, secret_scan.secrets):
        rows = scan(docs).collect()
        assert len(rows) == 4 and scan(docs.limit(0)).count() == 0
        assert [bool(r.spans) for r in sorted(rows, key=lambda r: r.doc_id or 0)][:3] == [True, False, False]
