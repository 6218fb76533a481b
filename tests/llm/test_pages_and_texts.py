"""Web archives, benchmark items and personal data, on made-up rows."""

import hashlib
import random
import re
import time
from base64 import b32encode

import pytest

from draftwise.llm import decontamination, personal_data, warc


def test_archives_give_back_selected_pages(spark, scratch_dir):
    rows = [(1, "u", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "a\r\nX: y", ""), (4, "u", None), (None, "u", "alone"), (6, "u", "\r\n\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, scratch_dir)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    holders = {1: 2, 3: 4}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.refers_to) == (len(payload), holders.get(page_id))
        assert row.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (None if page_id in holders else payload)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 6")).collect()] == [6]
    assert warc.read_records(index.limit(0)).count() == 0


ITEM = "If Anna buys 12 apples for 3 dollars then how much must Anna pay for 24 apples at that price today"


def test_benchmark_items_are_found_with_other_values(spark):
    texts = {
        1: f"Before it. {ITEM}. And after.",
        2: "If Peter buys 10 apples for 5 euros then how much must Peter pay for 20 apples at that price today",
        3: "If Peter buys 10 apples for 5 euros then how much must Maria pay for 20 apples at that price today",
        4: "If Anna buys 12 apples for 3 dollars she is happy", 5: "", 6: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "'x' as share")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id bigint, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    kept = decontamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_values_must_agree_within_one_copy_only(spark):
    other = "If Peter buys 10 apples for 5 euros then how much must Peter pay for 20 apples at that price today"
    mixed = "If Peter buys 10 apples for 5 euros then how much must Maria pay for 30 apples at that price today"
    texts = [f"{mixed}. {ITEM}.", f"{ITEM[:50]} and so on. {other}.", f"{other}. {ITEM}.", f"{mixed}. " * 300, f"{mixed}. " * 300 + ITEM]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, ITEM)], "item_id bigint, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2, 4]


def test_items_of_values_short_items_and_unspaced_scripts_are_found(spark):
    items = {
        1: "What is 12 + 35 * 7 - 4?",
        2: "Anna, Peter, Maria, Tom, Rosa, Ivan",
        3: "小明有12个苹果,他吃了3个。还剩几个?",
        4: "りんごはいくつありますか",
        5: "Define entropy briefly",
    }
    texts = {i: f"Before it. {item} And after." for i, item in items.items()}
    texts |= {
        11: "What is 12 + 35 * 8 - 4?", 12: "Anna, Peter, Maria, Rosa, Tom, Ivan", 13: "前文。小明有20个苹果,他吃了5个。还剩几个?后文。",
        14: "りんごはどこにありますか", 15: "Define entropy", 16: "Define entropy. Then briefly", 17: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in items), (13, 3)]


def test_short_items_are_reported_but_drop_no_text(spark):
    docs = spark.createDataFrame([(1, "It is true that rain falls."), (2, f"True. {ITEM}")], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, "True"), (7, ITEM)], "item_id bigint, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.short) for r in found) == [(1, 5, True), (2, 5, True), (2, 7, False)]
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items).collect()] == [1]


def test_names_that_open_sentences_can_be_replaced(spark):
    item = "Anna buys 12 apples. Anna eats 3 apples. Anna gives 2 apples to Tom. How many apples does Anna have now?"
    texts = [item.replace("Anna", "Peter"), f"Before it, {item.replace('Anna', 'Peter')}", "Peter has 12 apples. How many apples does Anna have now?", item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert sorted((r.doc_id, r.share) for r in found.collect()) == [(0, 1.0), (1, 1.0), (3, 1.0)]


def test_long_stretches_of_items_are_found(spark):
    words = [f"{a}{b}" for a in ("ab", "cd", "ef", "gh", "ij", "kl") for b in "abcdefghijklmnopqrstuvwxy"] * 2
    words = [w + ("x" if i >= 150 else "") for i, w in enumerate(words)]
    item = " ".join(words)
    question = f"{ITEM}? (a) six dollars and nothing more (b) nine dollars and some small change (c) whatever the seller likes to ask"
    renamed = ITEM.replace("Anna", "Peter").replace("12", "10").replace("24", "20")
    texts = [" ".join(words[50:250]), " ".join(words[50:62]), " ".join(words[1:40]), f"Before it. {ITEM}?", f"{renamed}?", renamed.replace("Peter", "Maria", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item), (8, question)], "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 7), (2, 7), (3, 8), (4, 8)]


@pytest.fixture(scope="module")
def judge(spark):
    return personal_data.SpanJudge(spark)


RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    luhn = lambda d: sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
    found = []
    for rank, (kind, pattern) in enumerate(RULES.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: max(map(int, m[0].split("."))) <= 255,
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 10 <= len(digits) <= 15,
            }[kind]
            if good():
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_exact_spans_equal_the_plain_rules(spark, judge):
    draw = random.Random(3)  # invented addresses and numbers
    parts = ["a", "@", "b.c", ".", "-", "_", "+", " ", "1", "25", "256", "4111 1111 1111 1111", "+1 (555) 123-4567", "😀", "a@b.co", "1.2.3.4"]
    texts = [None, "", " "] + ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.personal_data(docs, judge).collect():
        want = _plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))


def test_long_runs_of_one_kind_of_sign(spark, judge):
    texts = {"x@" + "a." * 50_000 + "a": (1, 0), "1" * 100_000: (0, 0), "+1" + " (2)" * 30_000: (0, 0), "1.2.3.4 " * 8000: (0, 8000), "a@b.cd, " * 8000: (8000, 0)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    start = time.monotonic()
    found = {r.doc_id: (r.n_email, r.n_ip) for r in personal_data.personal_data(docs, judge).collect()}
    assert list(texts.values()) == [found[i] for i in range(len(texts))]
    assert time.monotonic() - start < 60


def test_redaction_adds_judged_spans_and_leaves_the_rest(spark, judge):
    text = "call me at (555) 123-4567 or a.b@c.de. mail: jo.doe [at] example [dot] org! on 2024-05-06 at home. then"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "in 1999-2004", "z")], "doc_id bigint, text string, kind string")
    found = {r.doc_id: r for r in personal_data.redact(docs, judge).collect()}
    assert found[1].text == "call me at [PHONE] or [EMAIL]. mail: [EMAIL]! on 2024-05-06 at home. then"
    assert (found[2].text, found[3].text, found[3].kind) == (None, "in 1999-2004", "z")
