"""Detection and sanitisation of personal data.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by pattern. Words
can reveal a protected identifier too: a nickname that comes with one phone number in every text
that has it gives the number's owner away, wherever in the text it stands. How much a word tells
is measured over the corpus. With ``p(e)`` the share of different texts that hold identifier
``e``, ``p(w)`` the share that hold word ``w`` and ``p(w, e)`` the share that hold both, the
disclosure is

    log(p(w, e) / (p(w) * p(e))) / -log(p(e))

It is 1 when the word occurs only together with the identifier, and 0 when the two are independent.
Words above the upper threshold are removed, words between the thresholds are generalised.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import attach, stored, text_of
from lakeshore.llm.spans import find_spans, where_present

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds only save the regex engine from trying starts that must
# fail; the matches are those of the plain patterns.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_WORD = r"\p{L}[\p{L}\p{M}'-]*+"


@dataclass(frozen=True)
class Disclosure:
    """When a word gives an identifier away.

    ``support``: different texts that must hold both; copies of a text count once.
    """

    support: int = 5
    generalise_at: float = 0.7
    remove_at: float = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """Spans of the direct identifiers in ``text``, ordered by start and then kind."""
    digits = text.rlike("[0-9]")
    found = F.concat(
        where_present(text, text.contains("@"), find_spans(text, "email", 0, EMAIL, lambda v: F.lit(True))),
        where_present(text, text.rlike(r"[0-9]\.[0-9]"), find_spans(
            text, "ip", 1, IP, lambda v: v.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))),
        where_present(text, digits, find_spans(text, "card", 2, CARD, lambda v: (
            F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v))))),
        where_present(text, text.contains("+") & digits, find_spans(
            text, "phone", 3, PHONE, lambda v: F.length(_digits(v)).between(10, 15))),
    )
    return F.array_sort(found)


def _identity(span: Column) -> Column:
    """What an identifier stands for: letter case and the separators between digits change nothing."""
    number = span["kind"].isin("card", "phone")
    return F.when(number, F.regexp_replace(span["value"], "[^+0-9]", "")).otherwise(F.lower(span["value"]))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of each of the sorted ``spans``; all else keeps its position."""

    def step(state: Column, s: Column) -> Column:
        begin, end = (F.greatest(state["at"], s[edge]) for edge in ("start", "end"))
        before = F.substring(text, state["at"] + 1, begin - state["at"])
        return F.struct(end.alias("at"), F.concat(state["out"], before, F.repeat(F.lit(" "), end - begin)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def _words(text: Column) -> Column:
    """The different words of ``text`` in lower case."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))
    return F.filter(words, lambda w: F.length(w) > 2)


def texts_with_words(documents: DataFrame) -> DataFrame:
    """``word, with_word``: in how many different texts each word stands.

    Only the different words of a text are sent to find its copies: they are shorter than the text.
    """
    # No word holds a space.
    words = documents.select("text_hash", F.array_join(_words(F.col("text")), " ").alias("words"))
    different = words.dropDuplicates(["text_hash"]).select(F.explode(F.split("words", " ")).alias("word"))
    return different.where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))


def find_personal_data(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """The identifiers and revealing words of every row of ``docs``.

    Returns ``doc_id, text_hash, spans`` (identifiers) and ``terms`` (revealing words, of kind
    ``removed`` or ``generalised``), both arrays of spans in code points.

    A NULL text is read as empty and holds nothing. Rows that repeat a document get the same
    result; repeats do not add to a word's support. An empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    documents = docs.select("doc_id", text_of().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    scanned = documents.withColumn("spans", identifiers(F.col("text")))
    # Words are looked for in all of a text but its identifiers.
    rest = F.when(F.size("spans") > 0, _blanked(F.col("text"), F.col("spans")))
    found = stored(scanned.select("doc_id", "text_hash", "spans", rest.alias("rest")), "identifiers")
    revealing = _revealing_words(documents, found, disclosure)
    told = F.col("told")
    terms = F.transform(
        find_spans(F.col("rest"), "word", 0, _WORD, lambda v: F.map_contains_key(told, F.lower(v))),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), s["end"].alias("end"),
            F.when(told[F.lower(s["value"])] >= disclosure.remove_at, "removed").otherwise("generalised").alias("kind"),
            F.lower(s["value"]).alias("value"),
        ),
    )
    return found.join(revealing, "text_hash", "left").select(
        "doc_id", "text_hash", "spans", where_present(F.col("rest"), told.isNotNull(), terms).alias("terms")
    )


def _revealing_words(documents: DataFrame, found: DataFrame, disclosure: Disclosure) -> DataFrame:
    """``text_hash, told``: for each text its words whose disclosure passes a threshold, with that disclosure.

    Words, identifiers and pairs are all counted in different texts, so copies change no share.
    """
    total = max(found.select("text_hash").distinct().count(), 1)
    p_entity = F.col("with_entity") / F.lit(total)
    holding = found.select("text_hash", F.explode(F.transform("spans", _identity)).alias("entity")).distinct()
    # A pair is in no more texts than its word or its identifier.
    known = holding.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") >= disclosure.support)
    holding = stored(holding.join(known, "entity"), "known-identifiers")
    word_texts = texts_with_words(documents).where(F.col("with_word") >= disclosure.support)
    words = (
        found.join(holding.select("text_hash").distinct(), "text_hash", "left_semi")
        .select("text_hash", F.explode(_words(F.col("rest"))).alias("word")).distinct()
    )
    # The most texts a word can be in and still pass, if all texts of the identifier hold it; a little more for rounding.
    most = F.col("with_entity") * F.pow(p_entity, F.lit(disclosure.generalise_at - 1)) * 1.000001
    together = stored(words.join(word_texts, "word").join(holding, "text_hash").where(F.col("with_word") <= most), "words-with-identifiers")
    disclosed = F.when(p_entity < 1, F.log(F.col("together") / F.col("with_word") / p_entity) / -F.log(p_entity)).otherwise(0.0)
    revealing = (
        together.groupBy("word", "entity", "with_word", "with_entity").agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= disclosure.support)
        .select("word", "entity", disclosed.alias("disclosure")).where(F.col("disclosure") >= disclosure.generalise_at)
    )
    return (
        together.select("text_hash", "word", "entity").join(revealing, ["word", "entity"])
        .groupBy("text_hash", "word").agg(F.max("disclosure").alias("disclosure"))
        .groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "disclosure"))).alias("told"))
    )


def sanitised_text(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; ``removed`` words leave nothing.

    Where spans overlap, the first one names the replacement of both.
    """

    def step(state: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        fresh = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), mark)).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(F.array_sort(spans), start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def sanitise(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; a NULL text stays NULL."""
    found = find_personal_data(docs, disclosure).select("doc_id", "text_hash", F.concat("spans", "terms").alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    text = F.when(F.col("__spans__").isNull(), docs["text"]).otherwise(sanitised_text(docs["text"], F.col("__spans__")))
    return attach(docs, found).select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
