"""The language of texts by Bayesian fusion of several kinds of evidence.

A text's letters give a likelihood for each language.  The language that its
markup declares, the suffix of its address and its host add what they usually
go with: grouped counts of the languages that the letters alone suggest.  A
host's share of each language is smoothed towards that of its domain, and the
domain's towards that of all texts, so a rare host says little and a large one much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved, without_ids
from odocheck.llm.words import text_bytes

#: Cells that triples of bytes are hashed to.
CELLS = 1 << 16
#: Every letter stands in three triples, so each counts a third.
WEIGHT = 1 / 3
#: What says nothing of a language: numbers, codes of Latin letters and digits, marks.
NOT_WORDS = r"(?:(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+|[^\p{L}\p{M}])++"
#: Share of triples in any text that are taken for noise, such as names.
NOISE = 0.1
#: Texts that a wider group's shares count for when a narrower one's are smoothed.
SMOOTHING = 10.0
#: Bytes scored at once, unless one text has more.
CHUNK_BYTES = 1 << 20
#: The name for texts that random bytes explain better than the languages, all evidence taken together.
UNKNOWN = "und"


@dataclass
class LetterModel:
    """Languages, and per language the log probability of each cell."""

    languages: list[str]
    logs: np.ndarray


def _triples(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Stretches of texts: the first, the one after the last, the cells of all their triples, and where each text's end."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        piece = data[offsets[first]:offsets[last]].astype(np.uint32)
        cells = ((piece[:-2] * np.uint32(0x9E3779B1) + piece[1:-1] * np.uint32(0x85EBCA77) + piece[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16))
        sizes = np.maximum(np.diff(offsets[first:last + 1]) - 2, 0)
        begins = offsets[first:last] - offsets[first]
        inside = np.zeros(len(piece) + 1, np.int8)  # no triple reaches into the next text
        np.add.at(inside, begins[sizes > 0], 1)
        np.add.at(inside, (begins + sizes)[sizes > 0], -1)
        keep = np.cumsum(inside, dtype=np.int8)[:len(cells)] > 0
        yield first, last, cells[keep], np.concatenate([[0], np.cumsum(sizes)])
        first = last


def _words(text: str) -> Column:
    """The words of a text in small letters, with a space between them."""
    return F.regexp_replace(F.lower(text), NOT_WORDS, " ")


def train_letters(texts: DataFrame) -> LetterModel:
    """Count the triples of all labelled texts: columns ``text`` and ``lang``; NULL labels are left out."""
    labelled = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", _words("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, last, cells, ends in _triples(batch["text"]):
                codes = {lang: k for k, lang in enumerate(sorted(set(langs[first:last])))}
                code = np.repeat([codes[x] for x in langs[first:last]], np.diff(ends))
                counts = np.bincount(code * CELLS + cells, minlength=len(codes) * CELLS).reshape(-1, CELLS)
                for lang, k in codes.items():
                    totals[lang] = totals.get(lang, 0) + counts[k]
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())],
                                  ["lang", "cell", "n"])

    rows = labelled.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, rows["lang"].to_pylist()) if languages else [], rows["cell"].to_numpy()] += rows["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    return LetterModel(languages, np.log((1 - NOISE) * shares + NOISE / CELLS).astype(np.float32))


def _text_evidence(records: DataFrame, model: LetterModel) -> DataFrame:
    """Every record without its text, but with its log likelihood under each language and under random bytes."""
    rest = [c for c in records.columns if c != "text"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema if f.name != "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.zeros((len(batch), len(model.languages) + 1))
            for first, last, cells, ends in _triples(batch["text"]):
                some = np.diff(ends) > 0
                if some.any():
                    for k, table in enumerate(model.logs):
                        logs[first:last, k][some] = np.add.reduceat(table[cells], ends[:-1][some], dtype=np.float64)
                    logs[first:last, -1] = -np.diff(ends) * np.log(CELLS)
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * logs.shape[1], pa.int32()), pa.array(logs.ravel() * WEIGHT))
            yield pa.record_batch([*[batch[c] for c in rest], values], [*rest, "logs"])

    return records.withColumn("text", _words("text")).mapInArrow(score, f"{kinds}, logs array<double>")


def _shares(scored: DataFrame, key: str, n: int, above: Column) -> tuple[DataFrame, Column]:
    """Counts of the languages per value of a key, and their shares, smoothed towards ``above``."""
    counts = F.array(*[F.count(F.when(F.col("letters") == k, 1)) for k in range(n)])
    table = scored.where(f"{key} IS NOT NULL").groupBy(key).agg(counts.alias(f"{key}_counts"))
    total = F.aggregate(f"{key}_counts", F.lit(0).cast("long"), lambda a, b: a + b)
    share = F.zip_with(F.col(f"{key}_counts"), above, lambda c, p: (c + SMOOTHING * p) / (total + SMOOTHING))
    return table, F.when(F.col(f"{key}_counts").isNull(), above).otherwise(share)


def identify(records: DataFrame, model: LetterModel) -> DataFrame:
    """The most probable language of every record.

    ``records`` has ``text``, ``declared`` (the language its markup names),
    ``host`` (any name of where it comes from), and other columns, which are
    returned with ``language`` and ``probability``.  Missing evidence of any kind
    says nothing.  Texts whose words random bytes explain better than the languages
    do with all evidence, texts of numbers and marks alone, and texts under three
    bytes without other evidence, are ``und``.
    """
    n = len(model.languages)
    keep = [c for c in records.columns if c not in ("text", "declared", "host", "language", "probability")]
    parts = F.split("host", r"\.")
    records = records.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("record"), "text",
        F.coalesce(F.octet_length(F.btrim("text", F.lit(" \t\r\n"))) > 2, F.lit(False)).alias("written"), F.lower(F.substring_index("declared", "-", 1)).alias("declared"), "host",
        F.when(F.size(parts) > 1, F.element_at(parts, -1)).alias("suffix"),
        F.when(F.size(parts) > 1, F.substring_index("host", ".", -2)).alias("domain"))
    none = F.array(F.lit(UNKNOWN))
    if not n:
        return records.select("record.*", none[0].alias("language"), F.lit(0.0).alias("probability"))
    scored = _text_evidence(records, model)
    own = F.slice("logs", 1, n)
    letters = F.when((F.array_max(own) > F.element_at("logs", -1)), F.array_position(own, F.array_max(own)) - 1)
    scored = saved(scored.withColumn("letters", letters), "letter-evidence")
    totals = {r["letters"]: r["n"] for r in scored.where("letters IS NOT NULL").groupBy("letters").agg(F.count("*").alias("n")).collect()}
    share = [(totals.get(k, 0) + 1) / (sum(totals.values()) + n) for k in range(n)]
    overall = F.array(*[F.lit(s) for s in share])
    domains, by_domain = _shares(scored, "domain", n, overall)
    hosts, by_host = _shares(scored, "host", n, by_domain)
    suffixes, by_suffix = _shares(scored, "suffix", n, overall)
    declared, by_declared = _shares(scored, "declared", n, overall)
    joined = scored
    for table, key in ((domains, "domain"), (hosts, "host"), (suffixes, "suffix"), (declared, "declared")):
        joined = joined.join(table, key, "left")
    # By Bayes, evidence e multiplies the odds of a language by P(language | e) / P(language).
    evidence = F.zip_with(F.zip_with(by_host, F.zip_with(by_suffix, by_declared, lambda s, d: F.log(s) + F.log(d)), lambda h, e: F.log(h) + e),
                          overall, lambda e, p: e - 2 * F.log(p))
    fused = F.zip_with(own, evidence, lambda t, e: t + e)
    best = F.array_max("fused")
    name = F.element_at(F.array(*[F.lit(x) for x in model.languages]), F.array_position("fused", best).cast("int"))
    weight = F.aggregate("fused", F.lit(0.0), lambda a, b: a + F.exp(b - best))
    # Random bytes are as probable beforehand as all languages together.
    unknown = (F.when(F.element_at("logs", -1) < 0, F.element_at("logs", -1) > best + F.log(weight))
               .otherwise(F.col("written") | F.coalesce("declared", "host").isNull()))
    return (joined.withColumn("fused", fused)
            .select("record.*", F.when(unknown, UNKNOWN).otherwise(name).alias("language"), F.when(unknown, 0.0).otherwise(1 / weight).alias("probability")))


def page_records(pages: DataFrame) -> DataFrame:
    """Pages as records: their visible text, declared language and host."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(F.lit(None).cast("long").alias("doc_id"), F.col("page_id").cast("long"), visible.alias("text"),
                        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z-]+)", 1), F.lit("")).alias("declared"),
                        F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: their source stands for the host."""
    return docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("page_id"), "text", F.lit(None).cast("string").alias("declared"),
                       F.col("source").alias("host"))


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every page: ``doc_id`` or ``page_id``, ``language``, ``probability``."""
    docs = read_table(spark, tables_dir, "documents")
    records = document_records(docs).unionByName(page_records(read_table(spark, tables_dir, "pages")))
    return identify(records, train_letters(docs))


def in_a_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the labelled languages."""
    unknown = identify(document_records(docs), train_letters(docs)).where(F.col("language") == UNKNOWN)
    return without_ids(docs, unknown.select("doc_id"), "no-language")
