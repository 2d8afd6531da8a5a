"""Personal data in texts: strict rules, and boosted trees that judge broader candidates.

Strict rules find e-mail addresses, IP addresses, payment cards and phone
numbers.  Broad generators propose further spans, which may overlap: anything
around an ``@``, long numbers in any grouping, long random-looking strings.
Where numbers stand side by side, the whole run and each number in it are candidates.
Gradient-boosted trees judge a candidate by its format and what stands before
it.  They learn from the candidates that a strict rule confirms, without seeing
the rule's own test (a card's checksum, a secret's label), so they also find
those that only look alike.  Each generator's threshold is calibrated on all its
confirmed candidates that the trees have not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved

# In these patterns a match can begin only where a run of its characters begins,
# or where the last match ended, and runs are never given back: the matches are
# the same as of the plain patterns, in time that grows with the text alone.
#: Strict rules, in the order in which spans are listed.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number that is complete as it stands: four parts with dots, a card in fours, or eight digits and more without a space.
_COMPLETE = (r"(?:[0-9]++(?:\.[0-9]++){3}+(?![().-]{0,3}[0-9])|[0-9]{4}(?:\x20[0-9]{4}){3}(?![().-]{0,3}[0-9])"
             r"|[0-9](?:[().-]{0,3}+[0-9]){7,}+)")
#: One number: a complete one, or groups of digits up to the next complete one.
_ONE_NUMBER = rf"(?:{_COMPLETE}|[0-9](?:[\x20().-]{{0,3}}+(?!(?<=\x20){_COMPLETE})[0-9]){{6,}}+)(?![A-Za-z0-9])"
#: A number with others beside it: the first of a run, the next after a match, or any complete one after a space.
NUMBER_IN_RUN = (rf"(?<![A-Za-z0-9])(?:(?<![0-9][\x20().-]{{1,3}}){_ONE_NUMBER}(?=[\x20().-]{{1,3}}[0-9])"
                 rf"|(?<=[0-9]\G[\x20().-]{{1,3}}){_ONE_NUMBER}|(?<=[0-9][().-]{{0,2}}\x20){_COMPLETE}(?![A-Za-z0-9]))")
#: Generators of candidates.
GENERATORS = {
    "address": r"(?:(?<![^\x20\x09-\x0D])|\G)[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D]++",
    "number": r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+(?![A-Za-z0-9])",
    "secret": r"(?:(?<![A-Za-z0-9/+_-])|\G)[A-Za-z0-9/+_-]{20,}+",
}
#: What a text must hold to have a match at all: quickly tested, so that most texts are not searched.
SIGNS = {
    "email": "@", "address": "@", "phone": r"\+", "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){12}", "number": r"[0-9](?:[\x20().-]{0,3}[0-9]){6}", "secret": "[A-Za-z0-9/+_-]{20}",
}
#: What stands before a string that is certainly a secret.
SECRET_LABEL = r"(?i)(?:token|secret|password|api.?key)[\x20\"'=:]*$"
#: Candidates that the trees are fitted on, about: an equal part for each generator's confirmed and unconfirmed ones.
SAMPLE = 20_000
#: Share of a generator's confirmed or unconfirmed candidates that the trees may see, and how many are too few to keep any back.
SEEN, FEW = 0.75, 100
#: Share of confirmed candidates that a threshold may miss.
MISSED = 0.05
TREES, DEPTH = 10, 3
FEATURES = ["length", "digits", "capitals", "letters", "marks", "dots", "gaps", "plus", "quoted", "after_word"]


def _matches(text: Column, pattern: str, source: int, sign: str) -> Column:
    """Every match of a pattern, leftmost first: the length and the end of the text since the one before, and the match.

    What stands behind the last match is one more, with a NULL match.
    """
    def one(gap: Column, match: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), F.coalesce(F.length(gap), F.lit(0)).alias("gap"),
                        F.right(gap, F.lit(16)).alias("before"), match.alias("match"))

    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), one)
    return F.when(text.rlike(sign), found).otherwise(F.filter(F.array(one(F.lit(""), F.lit(""))), lambda m: F.lit(False)))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    weighed = F.transform(F.split(F.reverse(_digits(match)), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int"))
                          .otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _length_between(least: int, most: int):
    return lambda match: F.length(_digits(match)).between(least, most)


#: What a match of each kind must pass.
_CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda m: F.when(_length_between(13, 19)(m), _passes_luhn(m)).otherwise(False),
    "phone": _length_between(9, 15),
}


#: What each pattern finds: its kind, and whether that is a strict rule.
SOURCES = [*[(kind, pattern, True) for kind, pattern in KINDS.items()],
           *[(kind, pattern, False) for kind, pattern in [*GENERATORS.items(), ("number", NUMBER_IN_RUN)]]]


def _features() -> dict[str, Column]:
    """The format of a candidate and what stands before it."""
    match, before = F.col("match"), F.coalesce("before", F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern))

    values = {"length": F.length(match), "digits": count("[0-9]"), "capitals": count("[A-Z]"), "letters": count("[a-z]"),
              "marks": count("[^A-Za-z0-9]"), "dots": count(r"\."), "gaps": count(r"[\x20-]"), "plus": before.rlike(r"\+$"),
              "quoted": before.rlike("[\"'=:]$"), "after_word": before.rlike(r"(?:^|[A-Za-z0-9])\x20$")}  # or after another match
    return {name: F.when(~F.col("strict"), value.cast("int").cast("double")) for name, value in values.items()}


def _found(docs: DataFrame) -> DataFrame:
    """Per row the matches of all patterns; saved, so that the texts are read once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    matches = F.concat(*[_matches(text, pattern, i, SIGNS[kind]) for i, (kind, pattern, _) in enumerate(SOURCES)])
    return saved(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), matches.alias("matches")), "personal-data")


def _spans(found: DataFrame) -> DataFrame:
    """Strict spans and candidates with start and end in code points; candidates with features, and whether strict spans cover them.

    A match begins where the gaps and matches before it end: a running sum.
    Strict spans that touch or overlap form an island, and a candidate is covered
    if the last island that begins before it also ends behind it.  The marks at a
    candidate's ends need no cover.  All this orders a text's matches within one
    task, so memory grows with the matches of a text and no faster.
    """
    each = (found.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("place", "m"))
            .select("row", "place", "m.*").repartition("row"))
    so_far = Window.partitionBy("row", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    kind, strict, right = (F.element_at(F.array(*[F.lit(v) for v in values]), F.col("source") + 1) for values in (
        [s[0] for s in SOURCES], [s[2] for s in SOURCES], [True] * len(SOURCES)))
    for i, (name, _, is_strict) in enumerate(SOURCES):
        right = F.when(F.col("source") == i, F.coalesce(_CHECKS[name](F.col("match")), F.lit(False))).otherwise(right) if is_strict else right
    each = (each.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(so_far).cast("int"))
            .where("match IS NOT NULL").withColumn("right", right).where("right")
            .withColumns({"kind": kind, "strict": strict, "start": F.col("end") - F.length("match")}))
    head, tail = F.length(F.regexp_extract("match", r"^[^\p{L}\p{N}]++(?=.)", 0)), F.length(F.regexp_extract("match", r"(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++$", 0))
    each = each.withColumns({"first": F.col("start") + F.when(F.col("strict"), 0).otherwise(head),
                             "last": F.col("end") - F.when(F.col("strict"), 0).otherwise(tail)})
    order = Window.partitionBy("row").orderBy("first", F.desc("strict"), "last", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(F.col("strict"), F.col("last"))).over(before)
    each = each.withColumn("opens", F.when(F.col("strict") & (F.col("first") > F.coalesce(reached, F.lit(-1))), 1).otherwise(0))
    each = each.withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    shore = F.max(F.when(F.col("strict"), F.col("last"))).over(Window.partitionBy("row", "island"))
    labelled = F.coalesce(F.col("before").rlike(SECRET_LABEL), F.lit(False))
    return saved(each.withColumn("covered", F.coalesce(shore >= F.col("last"), F.lit(False)) | (F.col("last") <= F.col("first")))
                 .select("row", "source", "kind", "strict", "start", "end", "covered", labelled.alias("labelled"),
                         *[value.alias(name) for name, value in _features().items()]), "personal-spans")


def judged_candidates(spans: DataFrame) -> DataFrame:
    """Candidates that are confirmed or that the trees select, unless strict spans cover all of them: ``row``, ``kind``, ``start``, ``end``.

    Only the fit uses a sample.  A generator's threshold comes from all its
    confirmed candidates outside the sample, or from all it has if they are few.
    A generator without a confirmed candidate in all texts selects nothing.
    """
    each = (spans.where("NOT strict")
            .withColumn("label", (F.col("covered") | (F.col("labelled") & (F.col("kind") == "secret"))).cast("double")))
    each = saved(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(each), "candidates")
    sizes = each.groupBy("kind", "label").agg(F.count("*").alias("n")).collect()
    if len({size["label"] for size in sizes}) < 2:
        return each.where("label = 1 AND NOT covered").select("row", "kind", "start", "end")

    def by_group(value) -> Column:
        return F.coalesce(*[F.when((F.col("kind") == size["kind"]) & (F.col("label") == size["label"]), F.lit(value(size["n"]))) for size in sizes])

    order = F.xxhash64("row", "start", "end", "kind")
    share = by_group(lambda n: 1.0 if n < FEW else min(SEEN, SAMPLE / (2 * len(GENERATORS)) / n))
    each = each.withColumn("order", order).withColumn("seen", F.shiftrightunsigned("order", 11) / 2.0**53 < share)
    sample = saved(each.where("seen").select("order", "features", "label").repartition(1).sortWithinPartitions("order"), "candidate-sample")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(sample)
    scored = saved(model.transform(each).select("row", "kind", "start", "end", "covered", "label", (~F.col("seen") | by_group(lambda n: n < FEW)).alias("calibrates"),
                                                vector_to_array("probability")[1].alias("score")), "scored-candidates")
    limits = scored.where("label = 1 AND calibrates").groupBy("kind").agg(F.percentile_approx("score", MISSED, 10_000).alias("limit"))
    return (scored.join(F.broadcast(limits), "kind").where("NOT covered AND (label = 1 OR score >= limit)")
            .select("row", "kind", "start", "end"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text, whole.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row: ``doc_id``, the number of strict spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` over their list, ``spans``
    (strict ones as kind:start:end by kind and start, then those the trees add,
    likewise) and the same as an array in ``found``.  Starts and ends are code
    points.  A NULL or empty text has none.
    """
    found = _found(docs)
    spans = _spans(found)
    added = judged_candidates(spans).select("row", F.lit(len(KINDS)).alias("rank"), "kind", "start", "end").distinct()
    both = spans.where("strict").select("row", F.col("source").alias("rank"), "kind", "start", "end").unionByName(added)
    lists = both.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "kind", "start", "end"))).alias("all"))
    nothing = F.filter(F.array(F.struct(F.lit(0).alias("rank"), F.lit("").alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end"))), lambda s: F.lit(False))
    whole = found.select("doc_id", "row").join(lists, "row", "left").withColumn("all", F.coalesce("all", nothing))
    return whole.select(
        "doc_id", *[F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.filter("all", lambda s: s["rank"] < len(KINDS))), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"),
        F.transform("all", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("found"))


def redacted(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        fresh = F.concat(state["text"], gap, F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], fresh).otherwise(state["text"]).alias("text"))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents")).drop("found")
