import hashlib
import re

from pricelens.llm import disclosure
from pricelens.llm.disclosure import personal_data, sanitised

# Made up for the test; no real person's data.
TEXTS = [
    None,
    "",
    "é🙂 mail ann.lee@mail.example.com, or a@b.cc_x@y.zz a@b @c.dd x@y..z",
    "from 10.0.0.255 and 10.0.0.256 to 1.2.3.4.5.6.7.8.9 or 000255.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 0810992847249404 and 12",
    "+1 (678) 555-5272 +12 +1234567 +49 30 1234567890123456",
    "1" * 5000 + "." + "a" * 5000 + " +" + "1 " * 3000,
]


def _luhn(value):
    digits = [int(c) for c in re.sub("[ -]", "", value)][::-1]
    return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def _known(text):
    """The known forms by plain regular expressions."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
    }
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (pattern, keep) in kinds.items()
        for m in re.finditer(pattern, text)
        if keep(m[0])
    ]


def test_known_forms_match_plain_search(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    texts = [*TEXTS, *[row.text for row in docs]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data(spark, str(tmp_path)).collect():
        expected = _known(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[row.doc_id]
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert row.spans == ",".join(expected)


def test_telling_terms_are_generalised(spark):
    """Made-up texts: one nickname stands by one address in several texts, other words by many."""
    rows = [(k, f"number {k} of the Stormcrow letters: write to ann@a.example soon {k * 7}") for k in range(100, 105)]
    rows += [(k, f"number {k} of the letters: write to user{k}@a.example soon {k * 7}") for k in range(200, 260)]
    rows += [(300, None), (301, "the Stormcrow flies"), (301, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, known string")
    found = {row.doc_id: row.text for row in sanitised(docs).collect()}
    assert found[100] == "number 100 of the [TERM] letters: write to [EMAIL] soon 700"
    assert found[200] == "number 200 of the letters: write to [EMAIL] soon 1400"
    assert found[300] is None


def test_terms_far_from_the_value_are_weighed_over_the_whole_corpus(spark):
    """Made-up texts: a nickname far from its address, and a word that is frequent in texts without one."""
    far = "plain words " * 20
    rows = [(k, f"Stormcrow {k} {far} ann@a.example with pleasure {k}") for k in range(5)]
    rows += [(k, f"with pleasure {k} {far}") for k in range(10, 60)]
    docs = spark.createDataFrame(rows + rows[:1] * 3, "doc_id long, text string")
    found = {row.doc_id: row.text for row in sanitised(docs).collect()}
    assert found[3] == f"[TERM] 3 {far} [EMAIL] with pleasure 3"
    assert found[10] == rows[5][1]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert personal_data(spark, str(tmp_path)).collect() == []


def test_long_lists_of_values_do_not_multiply_with_terms(spark, monkeypatch):
    """Made-up texts: a list of addresses that is copied with a nickname, in each text with other words."""
    store, rows = disclosure.stored, {}

    def counting(df, name):
        table = store(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(disclosure, "stored", counting)

    def stored_rows(addresses):
        listed = " ".join(f"user{k}@a.example word{k}" for k in range(addresses))
        texts = [(k, f"Stormcrow {listed} {k}") for k in range(4)] + [(k, f"plain letter {k}") for k in range(10, 40)]
        found = {row.doc_id: row.text for row in sanitised(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
        assert found[0] == "[TERM] " + "[EMAIL] [TERM] " * addresses + "0"
        assert found[10] == "plain letter 10"
        return rows["term-counts"]

    assert stored_rows(80) <= 2 * stored_rows(40)
