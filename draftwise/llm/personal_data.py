"""Personal data in whole texts, found and redacted with DataFrame functions alone.

Exact rules find e-mail addresses, IP addresses, card and phone numbers. Looser
generators propose further spans, boosted trees judge them by format and
context, and those above a calibrated threshold are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.materialize import computed_once
from draftwise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Each run of characters is tried once, from its start or where the last match ended.
# Repeated groups never give back what they took, so that long runs need no deep stack.
_OPEN = r"(?:\G|(?<![{0}]))[{0}]++"
PATTERNS = {
    "email": _OPEN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _OPEN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Spans that may be personal data although no exact rule takes them.
LOOSE = {
    "email": r"(?i)(?<![\w.%+-])[a-z0-9][a-z0-9._%+-]{0,63}\s?(?:@|\(at\)|\[at\]|\sat\s)\s?[a-z0-9-]{1,63}"
    r"(?:\s?(?:\.|\(dot\)|\[dot\]|\sdot\s)\s?[a-z0-9-]{2,63}){1,4}",
    "phone": r"(?<![\w.+-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![\w-])",
}

# What personal data and its look-alikes look like: context, span (# is any
# digit), kind, and whether the span is personal. All invented for the fit.
EXAMPLES = [
    ("call me at ", "(###) ###-####", "phone", 1), ("phone: ", "###-###-####", "phone", 1),
    ("tel. ", "0## ### ## ##", "phone", 1), ("mobile ", "07### ######", "phone", 1),
    ("fax ", "0##/#######", "phone", 1), ("reach her on ", "(###) ### ####", "phone", 1),
    ("card number ", "#### #### #### ####", "phone", 1), ("visa ", "####-####-####-####", "phone", 1),
    ("whatsapp ", "###.###.####", "phone", 1), ("number is ", "(0##) #### ####", "phone", 1),
    ("on ", "####-##-##", "phone", 0), ("from ", "####/####", "phone", 0), ("order ", "##########", "phone", 0),
    ("about ", "### ### ###", "phone", 0), ("isbn ", "978-#-###-#####-#", "phone", 0), ("id ", "############", "phone", 0),
    ("the years ", "####-####", "phone", 0), ("version ", "#.#.####.####", "phone", 0), ("pages ", "####-####", "phone", 0),
    ("sum of ", "#######", "phone", 0), ("date: ", "##.##.####", "phone", 0), ("results ", "## ## ## ## ##", "phone", 0),
    ("population ", "# ### ###", "phone", 0), ("part no. ", "###-####-##", "phone", 0), ("at ", "########", "phone", 0),
    ("write to ", "ann## (at) mail#.example (dot) com", "email", 1), ("mail: ", "jo.doe [at] example [dot] org", "email", 1),
    ("contact ", "sam# (at) example.net", "email", 1), ("e-mail ", "kim at example dot com", "email", 1),
    ("look ", "at home. then", "email", 0), ("we met ", "them at noon. after", "email", 0),
    ("he is ", "good at chess. he", "email", 0), ("see ", "you at ##.##", "email", 0), ("was ", "there at last. so", "email", 0),
]
_COPIES = 40
PRECISION = 0.99  # that the added spans must reach on held-out examples
_BEFORE = 24  # characters of context

FEATURES = {
    "is_email": lambda s, before: s["kind"] == "email",
    "digits": lambda s, before: F.length(F.regexp_replace(s["value"], "[^0-9]", "")),
    "groups": lambda s, before: F.size(F.regexp_extract_all(s["value"], F.lit("[0-9]+"), F.lit(0))),
    "longest": lambda s, before: F.array_max(
        F.transform(F.regexp_extract_all(s["value"], F.lit("[0-9]+|^"), F.lit(0)), F.length)
    ),
    "brackets": lambda s, before: s["value"].rlike(r"[(\[]"),
    "dashes": lambda s, before: s["value"].contains("-"),
    "dots": lambda s, before: s["value"].contains("."),
    "zero": lambda s, before: s["value"].startswith("0"),
    "spelt_dot": lambda s, before: s["value"].rlike(r"(?i)\Wdot\W"),
    "asked": lambda s, before: before.rlike(
        r"(?i)\b(tel|phone|call|mobile|fax|whatsapp|card|visa|reach|number is|e-?mail|mail|contact|write)\b"
    ),
    "counted": lambda s, before: before.rlike(r"(?i)\b(order|id|isbn|version|pages?|no|date|sum|year|years|population)\b"),
}


_SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"
_BLOCK = 128  # more than loose spans that can overlap one span


def _blocks(items: Column) -> Column:
    """An array cut into short ones, so that work that grows with the square of an array stays small."""
    last = F.floor((F.size(items) - 1) / _BLOCK).cast("int")
    return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * _BLOCK + 1, _BLOCK))).otherwise(F.array())


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, leftmost first, as structs of start, end, kind and value."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    span = lambda acc, x: F.struct(
        F.concat(
            acc["spans"],
            F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).cast("int").alias("start"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).cast("int").alias("end"),
                F.lit(kind).alias("kind"),
                x["hit"].alias("value"),
            )),
        ).alias("spans"),
        (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).cast("int").alias("at"),
    )
    none = F.from_json(F.lit("[]"), _SPANS)
    zipped = F.filter(F.arrays_zip(hits.alias("hit"), gaps.alias("gap")), lambda x: x["hit"].isNotNull())
    blocks = F.transform(_blocks(zipped), lambda block: F.aggregate(block, F.struct(none.alias("spans"), F.lit(0).alias("at")), span))
    # Each block counts from its own start; it is moved to where the last one ended.
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))
    join = lambda acc, block: F.struct(
        F.concat(acc["spans"], F.array(F.transform(block["spans"], lambda s: moved(s, acc["at"])))).alias("spans"),
        (acc["at"] + block["at"]).alias("at"),
    )
    start = F.struct(F.from_json(F.lit("[]"), f"array<{_SPANS}>").alias("spans"), F.lit(0).alias("at"))
    return F.when(text.rlike(pattern), F.aggregate(blocks, start, join, lambda acc: F.flatten(acc["spans"]))).otherwise(none)


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(span["kind"] == "card", count.between(14, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", count.between(10, 15))
        .otherwise(True)
    )


def exact_spans(text: Column) -> Column:
    """Spans of the exact rules; a failed match is dropped and not tried again."""
    return F.filter(F.concat(*(matches(text, PATTERNS[k], k) for k in KINDS)), _valid)


def _examples(spark: SparkSession) -> DataFrame:
    """Every example in ``_COPIES`` versions with digits drawn by a hash."""
    rows = spark.createDataFrame(EXAMPLES, "before string, form string, kind string, label int")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(_COPIES))))
    digit = lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("form", "copy", i), F.lit(10)).cast("string")).otherwise(c)
    value = F.array_join(F.transform(F.split("form", ""), digit), "")
    return rows.select("before", F.struct("kind", value.alias("value")).alias("span"), "label", "copy")


def _tree(node, names: list[str], features: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = (_tree(n, names, features) for n in (node.leftChild(), node.rightChild()))
    return F.when(features[names[split.featureIndex()]] <= float(split.threshold()), left).otherwise(right)


class SpanJudge:
    """Boosted trees over format and context, with the threshold that gives ``PRECISION``."""

    def __init__(self, spark: SparkSession):
        names = list(FEATURES)
        rows = _examples(spark).select(
            "label", "copy", *(f(F.col("span"), F.col("before")).cast("double").alias(n) for n, f in FEATURES.items())
        )
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows.coalesce(1)).cache()
        model = GBTClassifier(maxIter=12, maxDepth=3, seed=3).fit(rows.where("copy % 4 != 0"))
        held = model.transform(rows.where("copy % 4 = 0")).select("label", vector_to_array("probability")[1].alias("p"))
        judged = sorted(held.collect(), key=lambda r: -r.p)
        rows.unpersist()
        self.trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
        right, self.threshold = 0, 1.0
        for i, row in enumerate(judged, 1):
            right += row.label
            if right >= PRECISION * i and (i == len(judged) or judged[i].p < row.p):
                self.threshold = max(0.5, row.p)

    def probability(self, span: Column, before: Column) -> Column:
        features = F.struct(*(f(span, before).cast("double").alias(n) for n, f in FEATURES.items()))
        margin = lambda f: reduce(lambda a, b: a + b, (_tree(t, list(FEATURES), f) * w for w, t in self.trees))
        return F.transform(F.array(features), lambda f: 1 / (1 + F.exp(-2 * margin(f))))[0]


def with_spans(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """``docs`` with ``_exact`` and ``_added``: spans by the rules, and further ones by the trees.

    Both are sorted arrays of start and end (in characters, end exclusive),
    kind and value. Null and empty texts have none. An added span overlaps no
    other span.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    empty = F.from_json(F.lit("[]"), _SPANS)
    base = F.when(text.rlike("[0-9@]"), exact_spans(text)).otherwise(empty)
    rows = computed_once(docs, base.alias("_found"))
    rows = computed_once(rows, _in_order(F.col("_found")).alias("_exact")).drop("_found")
    meets = lambda s, x: (x["start"] < s["end"]) & (s["start"] < x["end"])
    reach = lambda b: F.struct(b[0]["start"].alias("start"), F.array_max(F.transform(b, lambda x: x["end"])).alias("end"), b.alias("spans"))
    rows = computed_once(rows, F.transform(_blocks(F.col("_exact")), reach).alias("_near"))
    apart = lambda s: ~F.exists("_near", lambda b: _and_then(meets(s, b), F.exists(b["spans"], lambda x: meets(s, x))))
    before = lambda s: F.substring(text, F.greatest(s["start"] - _BEFORE + 1, F.lit(1)), F.least(s["start"], F.lit(_BEFORE)))
    personal = lambda s: _and_then(apart(s), judge.probability(s, before(s)) >= judge.threshold)
    loose = F.concat(*(matches(text, pattern, kind) for kind, pattern in LOOSE.items()))
    hint = text.rlike(r"(?i)[0-9][^a-z]{5,}[0-9]|@|[(\[]at[)\]]|\sat\s\S+\sdot\s")
    rows = computed_once(rows, F.when(hint, loose).otherwise(empty).alias("_loose"))
    rows = computed_once(rows, F.filter("_loose", personal).alias("_found")).drop("_loose", "_near")
    # Of two added spans that overlap, the later one goes.
    rows = computed_once(rows, _in_order(F.col("_found")).alias("_sorted")).drop("_found")
    earlier = lambda i: F.slice("_sorted", F.greatest(i - _BLOCK, F.lit(0)) + 1, F.least(i, F.lit(_BLOCK)))
    clear = lambda s, i: ~F.exists(earlier(i), lambda x: x["end"] > s["start"])
    return rows.withColumn("_added", F.filter("_sorted", clear)).drop("_sorted")


def _and_then(first: Column, second: Column) -> Column:
    """``second`` where ``first`` holds, without computing it elsewhere."""
    return F.when(first, second).otherwise(False)


def _listed(spans: Column) -> Column:
    name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, name), ",")


def _in_order(spans: Column) -> Column:
    """Spans by start, then by kind as in ``KINDS``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def redact(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named for the first. Null texts stay null.
    """
    step = lambda acc, s: F.struct(
        F.when(
            s["start"] >= acc["at"],
            F.concat(acc["text"], F.array(
                F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            )),
        ).otherwise(acc["text"]).alias("text"),
        F.greatest(acc["at"], s["end"]).alias("at"),
    )
    finish = lambda acc: F.concat(
        F.array_join(acc["text"], ""), F.substring(F.col("text"), acc["at"] + 1, F.length("text"))
    )
    start = lambda at: F.struct(F.from_json(F.lit("[]"), "array<string>").alias("text"), at.alias("at"))
    spans = _in_order(F.concat("_exact", "_added"))

    def add_block(acc, block):
        done = F.aggregate(block, start(acc["at"]), step, lambda x: F.struct(F.array_join(x["text"], "").alias("text"), x["at"].alias("at")))
        return F.transform(F.array(done), lambda x: F.struct(F.concat(acc["text"], F.array(x["text"])).alias("text"), x["at"].alias("at")))[0]

    clean = F.when(F.size(spans) > 0, F.aggregate(_blocks(spans), start(F.lit(0)), add_block, finish)).otherwise(F.col("text"))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    return with_spans(rows, judge).select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """Counts of exact spans by kind, a digest of them, and all spans, of every row of ``docs``."""
    found = with_spans(docs.select("doc_id", "text"), judge)
    count = lambda kind: F.size(F.filter("_exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_listed(F.col("_exact")), 256).alias("base_sha256"),
        _listed(_in_order(F.concat("_exact", "_added"))).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(read_table(spark, data_dir, "documents"), SpanJudge(spark))
