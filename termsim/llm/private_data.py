"""Removing personal data, and words that give it away, with DataFrame functions only.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked (value ranges, Luhn digit, length). Then the collection
tells which words reveal one of these values: a word that several documents
have together with the same value, anywhere in their texts, while few other
documents have it. The disclosure of value e by word t is
log2(P(e | t) / P(e)) bits, over documents; every row is one document. Words
above the threshold are replaced wherever they occur.

Null texts count as empty. Spans are in code points, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.llm.tables import BROADCAST_ROWS, broadcast_if_small, free_name, is_small, other_columns
from termsim.operators.skew import join_key_stats, materialize

# Written so that a failed attempt is never repeated from inside the same run of characters;
# the matches are those of the plain patterns, such as [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ for e-mail.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
MIN_DOCUMENTS = 3
MIN_POSTERIOR = 0.5
MIN_BITS = 8.0
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_BYTE = r"^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


# What a match of each kind must also fulfil.
_VALID = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: F.forall(F.split(span["value"], r"\."), lambda part: part.rlike(_BYTE)),
    "card": lambda span: F.length(_digits(span)).between(13, 19) & F.call_function("luhn_check", _digits(span)),
    "phone": lambda span: F.length(_digits(span)).between(9, 15),
}


def matches(text: Column, kind: str, pattern: Column) -> Column:
    """``kind, start, end, value`` of the leftmost non-overlapping matches of a pattern."""

    def located(found: Column) -> Column:
        # The text between the matches gives their places.
        between = F.transform(F.split(text, pattern, -1), F.length)
        widths = F.transform(found, F.length)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

        def move(state: Column, gap: Column) -> Column:
            begin = state["at"] + gap
            width = F.coalesce(F.get(widths, F.size(state["starts"])), F.lit(0))
            return F.struct((begin + width).alias("at"), F.concat(state["starts"], F.array(begin)).alias("starts"))

        starts = F.aggregate(between, start, move, lambda state: state["starts"])
        return F.zip_with(found, F.slice(starts, F.lit(1), F.size(found)), lambda value, begin: F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value")
        ))

    every = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = F.get(F.transform(F.array(every), located), F.lit(0))
    return F.when(F.regexp_like(text, pattern), spans).otherwise(F.array().cast(_SPANS))


def personal_spans(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, cards and phone numbers, in this order of kinds, then by place."""
    return F.concat(*[F.filter(matches(text, kind, F.lit(p)), _VALID[kind]) for kind, p in PATTERNS.items()])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0))


def _shared_documents(docs: DataFrame, text: str, total: int) -> DataFrame:
    """``value, with_value, word, both``: documents with a personal value, and those of them that have a word beside it."""
    # The row number also keeps the filter from searching every text a second time.
    found = docs.select(F.monotonically_increasing_id().alias("row"), text, personal_spans(F.col(text)).alias("spans"))
    found = found.where(F.size("spans") > 0)
    names = F.transform("spans", lambda span: F.concat_ws(":", span["kind"], F.lower(span["value"])))
    rest = _replaced(F.col(text), F.col("spans"), lambda span: F.lit(" "))
    held = materialize(found.select("row", F.array_distinct(names).alias("values"), F.array_distinct(_words(rest)).alias("words")))
    values = held.select("row", F.explode("values").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    # As P(e | t) is at most 1, no word gives MIN_BITS on a value that more documents have.
    counts = materialize(counts.where(F.col("with_value").between(MIN_DOCUMENTS, total / 2**MIN_BITS)))
    shared = materialize(join_key_stats(values, counts, "value", "with_value"))
    pairs = held.select("row", "words").join(broadcast_if_small(shared), "row")
    pairs = pairs.select("value", "with_value", F.explode("words").alias("word"))
    both = pairs.groupBy("value", "with_value", "word").agg(F.count(F.lit(1)).alias("both"))
    return both.where(F.col("both") >= MIN_DOCUMENTS)


def revealing_words(docs: DataFrame, doc_id: str, text: str, most_candidates: int = BROADCAST_ROWS) -> DataFrame:
    """``doc_id, word`` for every occurrence in a document of a word that reveals some personal value.

    Up to `most_candidates` candidate words are broadcast. More are joined by
    word, after common words have been left out: as a value stands in at most
    total / 2^MIN_BITS documents, a word in more than 1 / MIN_POSTERIOR times
    as many reveals none. So no word brings a large share of the documents to
    one task, and the words left out are few: each stands in many documents.
    """
    total = docs.count()
    beside = materialize(_shared_documents(docs, text, total))
    candidates = materialize(beside.select("word").distinct())
    words = docs.select(F.col(doc_id).alias("doc_id"), F.explode_outer(F.array_distinct(_words(F.col(text)))).alias("word"))
    if is_small(candidates, most_candidates):
        words = words.join(F.broadcast(candidates), "word")
    else:
        common = words.groupBy("word").count().where(F.col("count") > total / 2**MIN_BITS / MIN_POSTERIOR)
        words = words.join(F.broadcast(materialize(common.select("word"))), "word", "left_anti").join(candidates, "word")
    documents = words.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    posterior = F.col("both") / F.col("documents")
    bits = F.log2(posterior * F.lit(float(total)) / F.col("with_value"))
    revealing = beside.join(documents, "word").where((posterior >= MIN_POSTERIOR) & (bits >= MIN_BITS)).select("word").distinct()
    return words.join(broadcast_if_small(materialize(revealing)), "word")


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", spans: str = "spans") -> DataFrame:
    """`docs` with `spans`: kind, start, end and value of all personal data, then of revealing words.

    A column of `docs` already called `spans` is replaced. Rows with equal ids
    get the revealing words of all of them; rows without an id get none.
    """
    docs = docs.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    of, revealing = free_name(docs, "_id"), free_name(docs, "_words")
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    by_doc = revealing_words(plain, "doc_id", "text").groupBy(F.col("doc_id").alias(of))
    by_doc = materialize(by_doc.agg(F.array_sort(F.collect_set("word")).alias(revealing)))
    joined = docs.join(broadcast_if_small(by_doc), F.col(doc_id) == F.col(of), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(revealing, "|"), F.lit(r")(?!\p{L})"))
    words = F.when(F.col(revealing).isNull(), F.array().cast(_SPANS)).otherwise(matches(F.col(text), TERM, pattern))
    return joined.select(*other_columns(docs, spans.lower()), F.concat(personal_spans(F.col(text)), words).alias(spans))


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with a label in place of every span; overlapping spans become one, labelled by the first."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, label(span)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), added.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(by_place, start, replace, finish))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    return _replaced(text, spans, lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
