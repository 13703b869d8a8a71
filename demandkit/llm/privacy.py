"""Find personal data, and terms that give it away, and take both out of a text.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Whoever they belong to
can also be revealed by words that keep turning up in the same texts. The corpus shows which: a term's
disclosure of an entity is their pointwise mutual information as a share of the entity's own
information, 1 when the term implies the entity. Terms above one limit are generalised, above a
higher one removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import beside, documents, let, stored

KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Possessive forms, and starts at the first character of a run alone, keep the search linear in long runs.
_PATTERNS = {
    "email": "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9]++(?:[ -][0-9]++)*+",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for the full pattern to be tried.
_HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){11}", "phone": "\\+[0-9]"}
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _placed(text: Column, pattern: Column, rank: int, kind: str, valid) -> Column:
    """Spans of all matches: the parts between matches and the matches themselves add up to places."""
    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")
    )

    def spans(p: Column) -> Column:
        def move(state: Column, found: Column) -> Column:
            start = state.at + F.length(F.get(p.gaps, state.i))
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(found)).alias("end"), F.lit(kind).alias("kind")
            )
            return F.struct(
                (start + F.length(found)).alias("at"),
                (state.i + 1).alias("i"),
                F.when(valid(found), F.concat(state.out, F.array(span))).otherwise(state.out).alias("out"),
            )

        none = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), F.array().cast(_SPANS).alias("out"))
        return F.aggregate(p.found, none, move, lambda state: state.out)

    return let(parts, spans)


def entity_spans(text: Column) -> Column:
    """Personal data in ``text``: start, end (code points, end exclusive), kind; sorted by start, then kind.

    Matches of one kind don't overlap; a match that fails its kind's test (parts of an IP address up to
    255, check digit and length of a card number, length of a phone number) is dropped as a whole.
    """
    none = F.array().cast(_SPANS)
    by_kind = [
        F.when(text.rlike(_HINTS[k]), _placed(text, F.lit(_PATTERNS[k]), i, k, lambda x, k=k: _valid(k, x))).otherwise(none)
        for i, k in enumerate(KINDS)
    ]
    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*by_kind))).otherwise(none)


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("\\p{L}{3,}"), F.lit(0)))


def _entity(text: Column, span: Column) -> Column:
    """Which entity a span names: its kind and value, without case and separators."""
    value = F.substring(text, span.start + 1, span.end - span.start)
    return F.xxhash64(span.kind, F.when(span.kind == "email", F.lower(value)).otherwise(F.regexp_replace(value, "[^0-9.]|[.](?=[^0-9])", "")))


def _entities_and_terms(text: Column) -> Column:
    """The entities of a text and its terms; ``only`` is set where a term stands in that entity alone."""

    def found(spans: Column) -> Column:
        outside = F.transform(
            _terms(_replaced(text, spans, lambda _: F.lit(" "))), lambda t: F.struct(t.alias("term"), F.lit(None).cast("long").alias("only"))
        )
        inside = F.transform(
            spans,
            lambda s: F.transform(
                _terms(F.substring(text, s.start + 1, s.end - s.start)), lambda t: F.struct(t.alias("term"), _entity(text, s).alias("only"))
            ),
        )

        def marked(ranked: Column) -> Column:
            def beside_equal(x: Column, k: Column) -> Column:
                return F.coalesce(F.get(ranked, k - 1).term == x.term, F.lit(False)) | F.coalesce(F.get(ranked, k + 1).term == x.term, F.lit(False))

            return F.transform(ranked, lambda x, k: F.struct(x.term.alias("term"), F.when(~beside_equal(x, k), x.only).alias("only")))

        terms = F.array_distinct(let(F.sort_array(F.array_distinct(F.concat(outside, F.flatten(inside)))), marked))
        return F.struct(
            F.array_distinct(F.transform(spans, lambda s: _entity(text, s))).alias("entities"),
            F.when(F.size(spans) > 0, terms).alias("terms"),
        )

    return let(entity_spans(text), found)


def disclosing_terms(docs: DataFrame, text: str = "text", support: int = 3, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """Terms (words of three letters or more) that reveal a protected entity: entity, term, removed.

    A term and an entity occur together when they are in the same text, however far apart; a term
    inside the entity itself doesn't count. All counts are of different texts, so copies of a document
    are no evidence, and ``support`` texts that hold both are needed.
    """
    own = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("of_text", F.xxhash64("text"))
    texts = stored(own.groupBy("of_text").agg(F.count(F.lit(1)).alias("copies")), "text-copies")
    total = float(texts.count())
    # The copies of a text weigh 1 together, so sums of weights count different texts.
    weight = F.lit(1.0) / F.coalesce("copies", F.lit(1))
    weighed = own.join(beside(texts.filter("copies > 1")), "of_text", "left").select("text", weight.alias("weight"))
    different = F.round(F.sum("weight")).cast("long")

    held = weighed.filter(F.col("text").rlike("[0-9@]")).select("weight", _entities_and_terms(F.col("text")).alias("held"))
    held = stored(held.select("weight", "held.entities", "held.terms"), "entities-and-terms")
    often = held.select("weight", F.explode("entities").alias("entity")).groupBy("entity").agg(different.alias("n_entity"))
    often = stored(often.filter(F.col("n_entity") >= support), "entity-counts")
    most = often.agg(F.max("n_entity")).first()[0] or 0

    def highest(n_entity: Column) -> Column:
        """A term in more texts than this can't reach the limit, even if the entity is never without it."""
        return 1.000001 * total ** (1 - generalise) * F.pow(n_entity, F.lit(generalise))

    common = weighed.select("weight", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(different.alias("n_term"))
    common = stored(common.filter((F.col("n_term") >= support) & (F.col("n_term") <= highest(F.lit(most)))), "term-counts")
    together = (
        held.select("weight", "terms", F.explode("entities").alias("entity"))
        .join(beside(often), "entity")
        .select("weight", "entity", "n_entity", F.inline("terms"))
        .filter("only is null or only != entity")
        .join(beside(common), "term")
        .filter(F.col("n_term") <= highest(F.col("n_entity")))
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(different.alias("n_both"))
        .filter(F.col("n_both") >= support)
    )
    mutual = F.log(F.col("n_both") * F.lit(total) / (F.greatest("n_term", "n_both") * F.col("n_entity")))
    share = mutual / F.log(F.greatest(F.lit(total) / F.col("n_entity"), F.lit(1.0001)))
    found = together.withColumn("share", share).filter(F.col("share") >= generalise)
    return found.select("entity", "term", (F.col("share") >= remove).alias("removed"))


def private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: float) -> DataFrame:
    """Add ``spans``: all personal data and disclosing terms of each text, sorted by start.

    Spans are structs of start, rank, end and kind; terms have the kinds term (to generalise) and
    removed_term. Terms count where the entity that they reveal is in the same document. A null text has
    no spans. Rows with the same id share their terms, and so do rows without an id that have the same text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    own_key = F.coalesce(F.col(doc_id).cast("string"), F.concat(F.lit("text "), F.xxhash64(whole).cast("string")))
    telling = stored(disclosing_terms(docs, text, **limits), "disclosing-terms")
    entities = docs.select(own_key.alias("of_doc"), whole.alias("text")).filter(F.col("text").rlike("[0-9@]"))
    entities = entities.select(
        "of_doc", F.explode(F.transform(entity_spans(F.col("text")), lambda s: _entity(F.col("text"), s))).alias("entity")
    )

    def words(removed: bool) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(F.col("removed") == removed, F.col("term")))), "|")

    by_doc = stored(
        entities.join(telling, "entity")
        .groupBy("of_doc", "term")
        .agg(F.max("removed").alias("removed"))
        .groupBy("of_doc")
        .agg(words(False).alias("generalise"), words(True).alias("remove")),
        "terms-by-document",
    )

    def term_spans(column: str, rank: int, kind: str) -> Column:
        pattern = F.concat(F.lit("(?iu)(?<!\\p{L})(?:"), F.col(column), F.lit(")(?!\\p{L})"))
        spans = _placed(whole, pattern, rank, kind, lambda _: F.lit(True))
        return F.when(F.col(column) != "", spans).otherwise(F.array().cast(_SPANS))

    every = F.concat(entity_spans(whole), term_spans("generalise", 4, "term"), term_spans("remove", 5, "removed_term"))
    return (
        docs.drop("spans")
        .join(by_doc, own_key == F.col("of_doc"), "left")
        .withColumn("spans", F.when(F.col("of_doc").isNull(), entity_spans(whole)).otherwise(F.sort_array(every)))
        .drop("of_doc", "generalise", "remove")
    )


def _replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with the mark of each span in its place."""

    def move(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, state.at + 1, span.start - state.at), mark(span))
        return F.struct(
            F.greatest(state.at, span.end).alias("at"),
            F.when(span.start >= state.at, F.concat(state.out, F.array(piece))).otherwise(state.out).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(
        spans, start, move, lambda s: F.concat(F.array_join(s.out, ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, or left out if it is a removed term."""
    return _replaced(
        text,
        spans,
        lambda span: F.when(span.kind == "removed_term", F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))),
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return private_spans(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
