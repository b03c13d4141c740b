"""Finding and masking personal data, by patterns and by bootstrapped contexts.

Addresses, card and phone numbers have a form of their own.  They are the
seeds: words that stand before many of them, and seldom before anything else,
are lexical patterns for an identifier.  Patterns and the identifiers that
they introduce score one another in a few rounds, and the best patterns then
find identifiers that no form describes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlwatch.spark import store

# Possessive groups give the same matches without trying a long run again from each of its characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A group that follows another after one space, unless punctuation ends the other.
NEXT_GROUP = r"(?<![,;:.!?])\x20(?=[A-Za-z]*+[0-9])"
#: Words with digits, alone or in groups, can be identifiers that no form describes if they have four digits or more.
IDENTIFIER = rf"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+(?:[0-9](?:[^0-9\x20\x09-\x0D]++|{NEXT_GROUP})*+){{4,}}+"
#: A text without an at sign and with fewer than four digits holds nothing that the patterns above match.
POSSIBLE = r"@|[0-9](?:[^0-9]*+[0-9]){3}"
#: Numbers that are added up together before they are put into one array.
BLOCK = 256
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class ContextRules:
    """When a word counts as a pattern for an identifier."""

    rounds: int = 3
    #: Distinct identifiers that a pattern has to introduce.
    min_instances: int = 3
    #: Smallest share of the word's uses that introduce a known identifier.
    min_score: float = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _true_ones(kind: str) -> Column:
    return F.filter(kind, lambda s: _holds(kind, s["value"])).alias(kind)


def _holds(kind: str, text: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    if kind == "ip":
        # Leading zeros aside, a part of more than three digits is over 255.
        parts = F.transform(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each number in the array ``values`` what ``step`` makes of 0 and all numbers before it.

    Adding to an array copies it, so long ones are worked through in blocks.
    """

    def walk(block: Column, start: Column) -> Column:
        first = F.struct(start.alias("now"), F.expr("cast(array() as array<int>)").alias("out"))
        add = lambda done, x: F.struct(step(done["now"], x).alias("now"), F.concat(done["out"], F.array(done["now"])).alias("out"))
        return F.aggregate(block, first, add, lambda done: done["out"])

    def in_blocks(all_: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")), lambda k: F.slice(all_, k * BLOCK + 1, F.lit(BLOCK)))
        totals = lambda held: walk(F.transform(held, lambda b: F.aggregate(b, F.lit(0), step)), F.lit(0))
        return _once(blocks, lambda held: F.flatten(F.zip_with(held, totals(held), walk)))

    return _once(values, in_blocks)


def _spans(text: Column, pattern: str) -> Column:
    """Array of ``start, end, value, before`` for every match; ``before`` is the text that leads up to it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    nothing = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")

    def span(match: Column, at: Column) -> Column:
        start = at + F.length(match["between"])
        end, before = start + F.length(match["found"]), F.right(match["between"], F.lit(64))
        return F.struct(start.alias("start"), end.alias("end"), match["found"].alias("value"), before.alias("before"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    lengths = lambda held: F.transform(held, lambda m: F.length(m["between"]) + F.length(m["found"]))
    placed = _once(pairs, lambda held: F.zip_with(held, _before(lengths(held), lambda a, b: a + b), span))
    return F.when(text.rlike(pattern), placed).otherwise(nothing)


def _covered(formed: Column) -> Column:
    """For each character up to the last of the spans in ``formed`` whether one covers it."""

    def part(span: Column, done: Column) -> Column:
        gap = F.array_repeat(F.lit(False), F.greatest(F.lit(0), span["start"] - done))
        return F.concat(gap, F.array_repeat(F.lit(True), F.greatest(F.lit(0), span["end"] - F.greatest(done, span["start"]))))

    places = F.array_sort(F.transform(formed, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    reached = lambda held: _before(F.transform(held, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return _once(places, lambda held: F.flatten(F.zip_with(held, reached(held), part)))


def _outside(run: Column, covered: Column) -> Column:
    """The identifiers that are left of ``run`` without the words that have ``covered`` characters."""

    def overlaps(start: Column, end: Column) -> Column:
        return F.exists(F.slice(covered, start + 1, end - start), lambda c: c)

    def blank(word: Column) -> Column:
        taken = overlaps(run["start"] + word["start"], run["start"] + word["end"])
        return F.when(taken, F.repeat(F.lit("-"), F.length(word["value"]))).otherwise(word["value"])

    def moved(part: Column) -> Column:
        before = F.right(F.concat(run["before"], F.left(run["value"], part["start"])), F.lit(64))
        start, end = run["start"] + part["start"], run["start"] + part["end"]
        return F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))

    rest = F.array_join(F.transform(_spans(run["value"], WORD), blank), " ")
    return F.when(overlaps(run["start"], run["end"]), F.transform(_spans(rest, IDENTIFIER), moved)).otherwise(F.array(run))


def _with_tail(run: Column) -> Column:
    """``run``, and what follows its first group if that has letters and so may be the word before an identifier."""
    first = F.regexp_extract(run["value"], r"^[^\x20]*[A-Za-z][^\x20]*\x20", 0)
    value = F.substring(run["value"], F.length(first) + 1, F.length(run["value"]))
    before = F.right(F.concat(run["before"], first), F.lit(64))
    tail = F.struct((run["start"] + F.length(first)).alias("start"), run["end"].alias("end"), value.alias("value"), before.alias("before"))
    return F.when((first != "") & value.rlike(IDENTIFIER), F.array(run, tail)).otherwise(F.array(run))


def _row(id_: Column, text: Column) -> Column:
    """Names a row by its content, so that repeated rows share their findings."""
    return F.struct(F.xxhash64(id_, text).alias("a"), F.xxhash64(text, F.lit("row"), id_).alias("b"))


def formed_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row, id`` and, for each kind, the spans that have its form; ``others`` has further words and groups that may be identifiers."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(_row(F.col(id_column), text).alias("row"), F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select("row", "id", *(_spans(F.col("text"), p).alias(k) for k, p in PATTERNS.items()), _spans(F.col("text"), IDENTIFIER).alias("others"))
    return rows.select("row", "id", *map(_true_ones, PATTERNS), "others")


def learn_patterns(candidates: DataFrame, uses: DataFrame, rules: ContextRules) -> DataFrame:
    """``word, score`` of the words that introduce identifiers.

    ``candidates`` has one row ``word, value, seed`` for each possible
    identifier and the word before it, ``uses`` how often each ``word`` occurs.
    In each round a pattern scores the share of its uses that introduce
    identifiers, these counted by their own score, and an identifier that is
    no seed scores as the best pattern before it.
    """
    links = candidates.where("word <> ''").groupBy("word", "value").agg(F.count("*").alias("n"), F.max(F.col("seed").cast("double")).alias("seed"))
    totals = links.select("word").distinct().join(uses, "word")
    links = store(links.join(totals, "word"), "identifier-links")
    scores = links.groupBy("value").agg(F.max("seed").alias("known"))
    for _ in range(rules.rounds):
        scored = links.join(scores, "value")
        share = F.sum(F.col("n") * F.col("known")) / F.max("uses")
        instances = F.count(F.when(F.col("known") > 0, 1))
        patterns = scored.groupBy("word").agg(share.alias("score"), instances.alias("instances"))
        patterns = store(patterns.where((F.col("score") >= rules.min_score) & (F.col("instances") >= rules.min_instances)), "identifier-patterns")
        found = links.join(patterns, "word", "left").groupBy("value")
        scores = found.agg(F.greatest(F.max("seed"), F.coalesce(F.max("score"), F.lit(0.0))).alias("known"))
    return patterns.select("word", "score")


def _all_spans(docs: DataFrame, rules: ContextRules, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`formed_spans`, and ``row, found`` with the further identifiers of rows that have any."""
    rows = store(formed_spans(docs, id_column, text_column), "formed-spans")
    formed = F.flatten(F.array(*PATTERNS))
    outside = _once(_covered(formed), lambda covered: F.flatten(F.transform("others", lambda o: _outside(o, covered))))
    other = F.when(F.size("others") > 0, F.flatten(F.transform(outside, _with_tail)))
    word = F.lower(F.regexp_extract("span.before", r"([^\x20\x09-\x0D]+)[\x20\x09]+$", 1)).alias("word")
    seeds = rows.select(F.explode(formed).alias("span")).select(word, "span.value", F.lit(True).alias("seed"))
    others = rows.select("row", F.explode(other).alias("span")).select("row", "span.start", "span.end", word, "span.value")
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_column), F.lit(WORD), F.lit(0))).alias("word"))
    uses = words.groupBy("word").agg(F.count("*").alias("uses"))
    patterns = learn_patterns(seeds.union(others.select("word", "value", F.lit(False))), uses, rules)
    hits = others.join(patterns, "word").groupBy("row", "end").agg(F.min("start").alias("start"))
    return rows, store(hits.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found")), "found-identifiers")


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _tagged(kind: str, spans: Column) -> Column:
    """``start, minus_end, kind``, which sort by start and then from the longest."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), F.lit(kind).alias("kind")))


def personal_data(docs: DataFrame, rules: ContextRules = ContextRules(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_id`` for every row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by kind
    and start, joined by commas; identifiers found by their context come last
    with kind ``id``.  ``base_sha256`` is the SHA-256 of the same list without
    them.  A null text counts as empty.  Repeated rows get equal results.
    """
    rows, found = _all_spans(docs, rules, id_column, text_column)
    base = F.flatten(F.array(*(_listed(k, F.col(k)) for k in PATTERNS)))
    more = F.coalesce(_listed("id", F.col("found")), F.expr("cast(array() as array<string>)"))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_column),
        *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", base, more).alias("spans"),
        F.size(more).cast("long").alias("n_id"),
    )


def mask_personal_data(docs: DataFrame, rules: ContextRules = ContextRules(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every span of :func:`personal_data` replaced by its kind in brackets.

    Where spans overlap, no character of any is left, and each kind is named.
    Null texts stay null; all other columns stay as they are, whatever their names.
    """
    rows, found = _all_spans(docs, rules, id_column, text_column)
    kinds = {**{k: F.col(k) for k in PATTERNS}, "id": F.coalesce("found", F.expr("cast(array() as array<struct<start:int,end:int>>)"))}
    tagged = [_tagged(k, s) for k, s in kinds.items()]
    spans = rows.join(found, "row", "left").select("row", F.array_sort(F.flatten(F.array(*tagged))).alias("masked_spans")).where(F.size("masked_spans") > 0)
    spans = store(spans.dropDuplicates(["row"]), "masked-spans")
    text, own = docs[text_column], _row(docs[id_column], F.coalesce(docs[text_column], F.lit("")))

    def masked(chars: Column) -> Column:
        """What no span covers, and the kind of every span that covers more than those before it."""
        cut = lambda start, end: F.when(end > start, F.array_join(F.slice(chars, start + 1, end - start), "")).otherwise("")
        name = lambda s, done: F.when(-s["minus_end"] > done, F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        ends = F.transform(covered, lambda s: -s["minus_end"])
        parts = F.zip_with(covered, _before(ends, lambda a, b: F.greatest(a, b)), lambda s, done: F.concat(cut(done, s["start"]), name(s, done)))
        return F.concat(F.array_join(parts, ""), cut(F.array_max(ends), F.size(chars)))

    covered = spans["masked_spans"]
    new = F.when(covered.isNull(), text).otherwise(_once(F.split(text, ""), masked)).alias(text_column)
    # Texts are large, so only those that can hold personal data are joined.
    possible = F.coalesce(text.rlike(POSSIBLE), F.lit(False))
    joined = docs.where(possible).join(spans, own == spans["row"], "left")
    return joined.select(*(new if c == text_column else docs[c] for c in docs.columns)).union(docs.where(~possible))
